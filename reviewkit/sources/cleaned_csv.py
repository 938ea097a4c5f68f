"""Writing and reading the cleaned-review CSV folder.

The folder is written by many tasks in parallel (one part file per task,
each with a header) and read back with the cleaned-review schema given, never
inferred, so ids keep their leading zeros. Values holding commas, quotes, tabs
or line breaks are quoted with doubled quotes (RFC 4180) and read back whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewkit.schema import CLEAN_REVIEW_SCHEMA

# Options shared by writer and reader so that every value survives a round trip.
CSV_ROUND_TRIP_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_cleaned_csv(rows: DataFrame, folder: str, single_file: bool = False) -> None:
    """Replace ``folder``'s content with ``rows`` as CSV with a header.

    ``single_file`` funnels the rows into one task to get one part file; leave
    it off for large inputs.
    """
    out = rows.coalesce(1) if single_file else rows
    out.write.mode("overwrite").options(**CSV_ROUND_TRIP_OPTIONS).csv(folder)


def read_cleaned_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned CSV folder as a typed table (any number of part files, each with a header)."""
    return read_written_csv(spark, folder, CLEAN_REVIEW_SCHEMA)


def read_written_csv(
    spark: SparkSession, folder: str, schema: StructType, options: Mapping[str, str] = {}
) -> DataFrame:
    """A CSV folder written with ``CSV_ROUND_TRIP_OPTIONS`` and the given ``options``.

    Spark's reader takes quoted empty text for NULL, so it is told to mark such text; the
    mark is new for each read, so that no stored text can equal it.
    """
    empty_text = f"empty-{uuid.uuid4().hex}"
    marked = (
        spark.read.schema(schema)
        .options(**{**CSV_ROUND_TRIP_OPTIONS, **options})
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("emptyValue", empty_text)
        .csv(folder)
    )
    return marked.replace(empty_text, "")
