"""Stored tables and document collections: plain folders that Spark writes and reads.

* Keyed tables take rows by ``upsert``: a new row replaces the stored one with the same key,
  and all others stay. Each load is a partition of its own, named for its time. Readers take
  each key's row of the latest load, so nothing stored is rewritten, and a load that stopped
  partway is made good by running it again. The clocks of machines that load data must agree.
  A load may hold many steps, say one a delivery, each of which replaces rows of those before
  it. So the cost of a backlog depends on its rows, not on the number of its deliveries.
* A stream may bring a count in parts. Readers add up the parts of one stream, so none of its
  totals is kept in memory or written again.
* Collections and reports are replaced whole.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewkit.functions.dates import review_month
from reviewkit.sources.cleaned_csv import CSV_ROUND_TRIP_OPTIONS, read_written_csv

# Writer options that keep every value, NULL and empty text included.
WRITER_OPTIONS = {"json": {"ignoreNullFields": "false"}, "csv": CSV_ROUND_TRIP_OPTIONS}

# Column that numbers the steps of a load.
STEP = "step"


@dataclass(frozen=True)
class Layout:
    """How a table's rows are stored.

    A table with a ``key`` is a keyed table. Its Parquet files are sorted by that key, so that a
    lookup skips most row groups; it may also be kept as JSON documents. With ``by_month`` each load is split by the month of ``review_date``.
    Rows that meet the condition ``gone`` only tell that their key has no row any more.
    ``total`` names the column, if any, that streams may bring in parts.
    Tables without a key may have any ``file_format`` of Spark's, with its ``options``.
    """

    key: tuple[str, ...] = ()
    by_month: bool = False
    gone: str = "false"
    total: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.key and self.file_format not in ("parquet", "json"):
            raise ValueError("keyed tables are kept as Parquet or JSON")


class TableStore:
    """A folder of stored tables, on any file system that Spark can use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- reading ---------------------------------------------------------------------------
    def read(
        self, table: str, schema: StructType, layout: Layout = Layout(), start: dt.date | None = None, end: dt.date | None = None
    ) -> DataFrame:
        """The current rows of ``table`` with ``schema``; an empty table if never written.

        With ``start`` and ``end`` only that period of a table kept by month is read, from the files of its months.
        """
        try:
            if layout.key:
                return self._latest(self._loads(table, schema, layout, start, end), schema, layout)
            if layout.file_format == "csv":
                return read_written_csv(self.spark, self.table_path(table), schema, layout.options)
            reader = self.spark.read.schema(schema).options(**layout.options).format(layout.file_format)
            return reader.load(self.table_path(table)).select(*schema.fieldNames())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _loads(self, table: str, schema: StructType, layout: Layout, start: dt.date | None, end: dt.date | None) -> DataFrame:
        stored = StructType(list(schema.fields)).add(STEP, "long").add("stream", "long").add("loaded", "long")
        if layout.by_month:
            stored = stored.add("review_month", "string")
        loads = self.spark.read.schema(stored).format(layout.file_format).load(self.table_path(table))
        if start is None:
            return loads
        months = F.col("review_month").between(start.strftime("%Y-%m"), end.strftime("%Y-%m"))
        return loads.where(months & F.col("review_date").between(start, end))

    @staticmethod
    def _latest(loads: DataFrame, schema: StructType, layout: Layout) -> DataFrame:
        # A step holds a key once, so all columns come from the same row. Loads are named in nanoseconds:
        # the steps of one have passed long before the next begins.
        loads = loads.withColumn("version", F.col("loaded") + F.coalesce(STEP, F.lit(0)))
        if layout.total:
            # Both groupings are done within the partitions made here. Streams have negative numbers.
            parts = loads.repartition(*layout.key).groupBy(*layout.key, F.coalesce("stream", "version").alias("stream"))
            loads = parts.agg(F.sum(layout.total).alias(layout.total), F.max("version").alias("version"))
        others = [F.max_by(name, "version").alias(name) for name in schema.fieldNames() if name not in layout.key]
        rows = loads.groupBy(*layout.key).agg(*others) if others else loads.select(*layout.key).distinct()
        return rows.where(~F.expr(layout.gone)).select(*schema.fieldNames())

    def count(self, table: str, schema: StructType, layout: Layout = Layout()) -> int:
        return self.read(table, schema, layout).count()

    # -- writing ---------------------------------------------------------------------------
    def add_part(self, table: str, rows: DataFrame, layout: Layout, stream: int, arrived: int) -> None:
        """Add ``rows``, unique on the table's key and range-partitioned by it, to what ``stream`` brought before.

        The stream's total replaces what others stored under the same keys. ``stream`` is a negative number and
        ``arrived`` the part's time in milliseconds. A part that comes again with the same time takes its own place.
        """
        self._write(table, rows.withColumn("stream", F.lit(stream)), layout, arrived * 1_000_000 + stream % 1_000_000, "overwrite")

    def upsert(self, table: str, rows: DataFrame, layout: Layout, in_ranges: bool = False) -> None:
        """Add ``rows``, unique on the table's key, in place of the stored rows with the same keys.

        With a column ``step`` (counted from 0) they are unique within each step, and a step's rows
        also replace those of earlier steps. ``in_ranges`` says that they are range-partitioned by the key already.
        """
        if layout.file_format == "parquet" and not in_ranges:
            rows = rows.repartitionByRange(*layout.key)
        self._write(table, rows, layout, time.time_ns(), "errorifexists")

    def _write(self, table: str, rows: DataFrame, layout: Layout, loaded: int, mode: str) -> None:
        months = ["review_month"] if layout.by_month else []
        out = rows.withColumn("review_month", review_month("review_date")) if months else rows
        if layout.file_format == "parquet":
            out = out.sortWithinPartitions(*months, *layout.key)
        writer = out.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(*months)
        writer = writer.format(layout.file_format).options(**WRITER_OPTIONS.get(layout.file_format, {}))
        writer.save(f"{self.table_path(table)}/loaded={loaded}")

    def replace(self, table: str, rows: DataFrame, layout: Layout = Layout(), in_ranges: bool = False) -> None:
        """Make ``rows``, which must not come from ``table``, the whole table."""
        if layout.key:
            # Overwriting with no rows leaves no files, those of earlier loads included.
            nothing = rows.limit(0).withColumn("loaded", F.lit(0))
            overwrite = nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("loaded")
            overwrite.format(layout.file_format).save(self.table_path(table))
            self.upsert(table, rows, layout, in_ranges)
            return
        options = {**WRITER_OPTIONS.get(layout.file_format, {}), **layout.options}
        rows.write.mode("overwrite").format(layout.file_format).options(**options).save(self.table_path(table))

    def remove_own_folder(self, path: str) -> None:
        """Delete a scratch folder that the calling job created below this store in the same run."""
        if not path.startswith(f"{self.root}/_"):
            raise ValueError(f"not a scratch folder of this store: {path}")
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
