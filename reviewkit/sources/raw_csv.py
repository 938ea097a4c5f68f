"""Raw review CSV files with types inferred from the values."""

from __future__ import annotations

from pyspark.sql import SparkSession

from reviewkit.schema import REVIEW_COLUMNS
from reviewkit.sources.csv_records import CsvRead, read_csv_folder
from reviewkit.sources.tables import new_work_folder


def read_csv_inferred(spark: SparkSession, path: str) -> CsvRead:
    """Raw review CSV with column types inferred (ids made of digits lose leading zeros).

    Each file is read by its own header first. The records are then stored under one header, from
    which Spark infers the types of all files together.
    """
    read = read_csv_folder(spark, path)
    folder = new_work_folder(spark, "csv-one-header")
    one_header = read.records.select(*REVIEW_COLUMNS).write.option("header", True).option("escape", '"')
    one_header.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder)
    records = spark.read.csv(folder, header=True, inferSchema=True, multiLine=True, escape='"')
    return CsvRead(records, read.quarantine)
