"""Reading the input tables of a data folder, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewkit.schema import REVIEW_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a data folder holding one ``<name>.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw review export: ten text columns, one row per exported record."""
    return read_table(spark, data_dir, "raw_reviews").select(*REVIEW_COLUMNS)


def read_review_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later delivery batches: the ten review columns plus batch_id and received_at."""
    return read_table(spark, data_dir, "review_updates")


def read_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review API's request log, parameters as received."""
    return read_table(spark, data_dir, "api_requests")


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and intermediate tables.

    This is the session's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). A local session without one gets a
    fresh temporary folder; a cluster session without one is an error, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="reviewkit-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder below the shared work folder."""
    base = shared_work_dir(spark).rstrip("/")
    return f"{base}/reviewkit-{purpose}-{uuid.uuid4().hex[:12]}"
