"""RFC 4180 CSV records from text lines, each file read with its own header.

Spark's CSV reader maps columns by position using one header for all files,
and in multi-line mode reads each file in a single task. Here a folder of CSV
files is read as text lines instead (files split across tasks as usual) and
records are rebuilt with column expressions:

1. A line can start outside quotes or inside a quoted field. Its effect on
   either state is known from its text alone, so the state at every line is a
   running composition: a window within each file split, and a table with one
   row per split to carry the state over.
2. The lines are stored once with their number and state. Headers, records on
   one line and the few records of several lines are then read from there.
3. Outside quotes, only a quote at the start of a field opens a quoted field;
   any other one is text (``5" pipe``). A quote that is never closed, or that
   swallows lines up to the next quoted field, costs its own record: those
   lines are read again one by one.
4. A record whose quotes or field count are wrong goes to the quarantine with
   its file and line number. Fields are looked up by header name, whatever the
   column order; a leading byte-order mark is not part of the first name.

A record is identified by its file and line number, which do not depend on how
Spark splits the files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewkit.schema import REVIEW_COLUMNS
from reviewkit.sources.tables import new_work_folder

# The inside of a quoted field, up to its closing quote.
_QUOTED = r'(?:[^"]++|"")*+'
# One field after a comma: quoted, unquoted, or empty.
_FIELD = rf'\G,("{_QUOTED}"(?=,|\z)|[^,"][^,]*+|(?=,|\z))'
# Whole fields, then a quoted field that the line does not close.
_LEFT_OPEN = rf'\A(?:(?:"{_QUOTED}"[^,]*+|[^,"][^,]*+|),)*+"{_QUOTED}\z'
_BOM = "﻿"


@dataclass(frozen=True)
class CsvRead:
    """Parsed records (one row per record) and the records set aside."""

    records: DataFrame
    quarantine: DataFrame


def split_fields(record: Column) -> Column:
    """Raw field texts of one record (quotes still on), or NULL when its quotes are malformed."""
    text = F.concat(F.lit(","), record)
    fields = F.regexp_extract_all(text, F.lit(_FIELD), 1)
    consumed = F.aggregate(fields, F.lit(0), lambda total, field: total + F.length(field) + 1)
    return F.when(consumed == F.length(text), fields)


def unquote(field: Column) -> Column:
    """Field value: quotes removed and doubled quotes made single; an empty unquoted field is NULL."""
    quoted = field.startswith('"')
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(body, '""', '"')).when(F.length(field) > 0, field)


def _without_line_end(text: Column) -> Column:
    return F.regexp_replace(text, r"\r\z", "")


def _settle(rows: DataFrame, order) -> DataFrame:
    """Compose quote states along ``order``.

    Each row either fixes the state (``_fixed`` is 0 or 1) or flips it ``_flips`` times. Afterwards
    the state behind a row is ``_state_after(state before the first row)``.
    """
    flips = rows.withColumn("_flipped", F.sum("_flips").over(order))
    fixed = F.when(F.col("_fixed").isNotNull(), F.col("_fixed") + F.col("_flipped"))
    return flips.withColumn("_settled", F.last(fixed, ignorenulls=True).over(order))


def _state_after(start: Column) -> Column:
    return (F.coalesce(F.col("_settled"), start) + F.col("_flipped")) % 2


def number_lines(lines: DataFrame, file_cols: Sequence[str]) -> DataFrame:
    """Number each file's lines and mark those that start or end inside a quoted field.

    ``lines`` holds ``file_cols``, ``_block`` (a contiguous run of a file's lines), ``_seq`` (the
    order inside the block) and ``line``. The result has ``line_no`` (from 1), ``_starts_open``,
    ``_ends_open`` and ``_record``, the line number at which the line's record starts, NULL if that
    is in an earlier block.
    """
    files = list(file_cols)
    has_quote = F.col("line").contains('"')
    from_outside = F.when(has_quote, F.col("line").rlike(_LEFT_OPEN).cast("int")).otherwise(0)
    from_inside = F.when(has_quote, F.concat(F.lit('"'), "line").rlike(_LEFT_OPEN).cast("int")).otherwise(1)
    effects = lines.withColumn("_out", from_outside).withColumn("_in", from_inside)
    effects = effects.select(
        *files, "_block", "_seq", "line",
        F.when(F.col("_out") == F.col("_in"), F.col("_out")).alias("_fixed"),
        (F.col("_out") > F.col("_in")).cast("long").alias("_flips"),
    )
    in_block = Window.partitionBy(*files, "_block").orderBy("_seq")
    up_to_here = in_block.rowsBetween(Window.unboundedPreceding, 0)
    settled = _settle(effects, up_to_here)

    last = F.max_by(F.struct("_settled", "_flipped"), "_seq")
    blocks = settled.groupBy(*files, "_block").agg(last.alias("_last"), F.count(F.lit(1)).alias("_lines"))
    blocks = blocks.select(
        *files, "_block", "_lines",
        ((F.col("_last._settled") + F.col("_last._flipped")) % 2).alias("_fixed"),
        F.col("_last._flipped").alias("_flips"),
    )
    in_file = Window.partitionBy(*files).orderBy("_block")
    blocks = _settle(blocks, in_file.rowsBetween(Window.unboundedPreceding, 0)).withColumn("_end", _state_after(F.lit(0)))
    before = blocks.select(
        *files, "_block",
        F.lag("_end", 1, 0).over(in_file).alias("_block_open"),
        F.coalesce(F.sum("_lines").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_lines_before"),
    )

    numbered = (
        settled.join(before, [*files, "_block"])
        .withColumn("_end", _state_after(F.col("_block_open")))
        .withColumn("_start", F.coalesce(F.lag("_end").over(in_block), F.col("_block_open")))
        .withColumn("line_no", F.col("_lines_before") + F.row_number().over(in_block))
    )
    return numbered.select(
        *files, "_block", "line_no", "line",
        (F.col("_start") == 1).alias("_starts_open"),
        (F.col("_end") == 1).alias("_ends_open"),
        F.last(F.when(F.col("_start") == 0, F.col("line_no")), ignorenulls=True).over(up_to_here).alias("_record"),
    )


def records_from_lines(numbered: DataFrame, file_cols: Sequence[str]) -> DataFrame:
    """One row per record of ``number_lines``' result: ``file_cols``, ``line_no`` of its first line, ``record``."""
    files = list(file_cols)
    columns = [*files, "line_no", F.col("line").alias("record")]
    on_one_line = ~F.col("_starts_open") & ~F.col("_ends_open")
    single = numbered.where(on_one_line).select(*columns)

    # Per block: the record that runs into it, and the record that its file never closes.
    in_file = Window.partitionBy(*files)
    blocks = numbered.groupBy(*files, "_block").agg(
        F.max("_record").alias("_last_record"), F.max(F.struct("line_no", "_ends_open")).alias("_last_line")
    )
    blocks = blocks.select(
        *files, "_block",
        F.max("_last_record").over(in_file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"),
        F.when(F.max("_last_line").over(in_file)["_ends_open"], F.max("_last_record").over(in_file)).alias("_unclosed"),
    )
    several = (
        numbered.where(~on_one_line)
        .join(blocks, [*files, "_block"])
        .withColumn("_record", F.coalesce("_record", "_carried"))
        .withColumn("_never_closed", F.coalesce(F.col("_record") == F.col("_unclosed"), F.lit(False)))
    )
    unclosed = several.where("_never_closed").select(*columns)

    grouped = several.where(~F.col("_never_closed")).groupBy(*files, "_record").agg(
        F.array_sort(F.collect_list(F.struct("line_no", F.col("line").alias("record")))).alias("_lines")
    )
    whole = F.array_join(F.transform("_lines", lambda line: line["record"]), "\n")
    joined = F.array(F.struct(F.col("_record").alias("line_no"), whole.alias("record")))
    well_quoted = split_fields(_without_line_end(whole)).isNotNull()
    regrouped = grouped.select(*files, F.inline(F.when(well_quoted, joined).otherwise(F.col("_lines"))))
    return single.unionByName(unclosed).unionByName(regrouped)


def parse_lines(
    spark: SparkSession, lines: DataFrame, file_cols: Sequence[str], columns: Sequence[str] = REVIEW_COLUMNS
) -> CsvRead:
    """Records of ``lines`` (see ``number_lines``) by their file's header, malformed ones set aside.

    The numbered lines are stored in the session's work folder first. Blank lines are no records.
    Header names outside ``columns`` are dropped; ``columns`` missing from a header come out NULL.
    """
    files = list(file_cols)
    staged = new_work_folder(spark, "csv-lines")
    number_lines(lines, files).write.parquet(staged)
    numbered = spark.read.parquet(staged)

    header = F.regexp_replace(_without_line_end(F.col("line")), "^" + _BOM, "")
    names = numbered.where(F.col("line_no") == 1).select(*files, F.transform(split_fields(header), unquote).alias("_names"))
    body = (
        records_from_lines(numbered, files)
        .where(F.col("line_no") > 1)
        .withColumn("record", _without_line_end(F.col("record")))
        .where(F.length("record") > 0)
        .join(names, files, "left")
        .withColumn("_raw", split_fields(F.col("record")))
    )
    well_formed = F.coalesce(F.size("_raw") == F.size("_names"), F.lit(False)) & F.col("_raw").isNotNull()
    # Later filters may run before the one on well-formed records, so a short record must not raise an error.
    fields = [unquote(F.get("_raw", F.array_position("_names", name).cast("int") - 1)).alias(name) for name in columns]
    reason = (
        F.when(F.col("_raw").isNull(), "malformed_quotes").when(F.col("_names").isNull(), "no_header").otherwise("field_count")
    )
    return CsvRead(
        body.where(well_formed).select(*files, "line_no", *fields),
        body.where(~well_formed).select(
            *files, "line_no", "record", reason.alias("reason"),
            F.size("_raw").alias("fields"), F.size("_names").alias("header_fields"),
        ),
    )


def read_csv_folder(spark: SparkSession, folder: str | Sequence[str], columns: Sequence[str] = REVIEW_COLUMNS) -> CsvRead:
    """Read every CSV file below ``folder`` (or the given files), each with its own header.

    Output rows carry ``file_path``, any partition columns of the folder layout
    (``key=value`` directories) and ``line_no``, then ``columns`` as text.
    """
    paths = [folder] if isinstance(folder, str) else list(folder)
    text = spark.read.option("lineSep", "\n").text(paths)
    partition_cols = [c for c in text.columns if c != "value"]
    lines = text.select(
        *partition_cols,
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    return parse_lines(spark, lines, ["file_path", *partition_cols], columns)


def read_csv_lines_table(lines: DataFrame, columns: Sequence[str] = REVIEW_COLUMNS, block_size: int = 1 << 16) -> CsvRead:
    """Parse a table of physical lines (file_id, line_no, line); copies of a line count once."""
    distinct = lines.dropDuplicates(["file_id", "line_no"]).select(
        "file_id", F.floor(F.col("line_no") / block_size).alias("_block"), F.col("line_no").alias("_seq"), "line"
    )
    return parse_lines(lines.sparkSession, distinct, ["file_id"], columns)
