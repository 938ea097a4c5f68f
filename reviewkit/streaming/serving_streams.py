"""Streaming loads of the serving tables.

Each micro-batch's daily counts are stored as one more part of the stream's
counts, and readers add the parts up. So a row dated any day in the past still
counts, and no totals are held in memory, however many keys there are. A
micro-batch that Spark runs again after a stop has the same time as before,
by which its part takes its own place: no row counts twice.

Give a stream a new checkpoint after a daily table was replaced whole, and for
counts stored as running totals before: its parts must all be in the table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from reviewkit.operators import cleaning, summaries
from reviewkit.plans import jobs
from reviewkit.schema import DAILY_PRODUCT_SCHEMA, RAW_REVIEW_SCHEMA, REVIEW_COLUMNS
from reviewkit.sources.csv_records import read_csv_folder
from reviewkit.sources.store import STEP, Layout, TableStore

CUSTOMER_TABLES = jobs.CUSTOMER_TABLES


def raw_review_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw review rows arriving as Parquet files in ``folder``, every field as text."""
    reader = spark.readStream.schema(RAW_REVIEW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).select(*REVIEW_COLUMNS)


def _start(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str, available_now: bool
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


ARRIVED = "arrived"


def _stream_number(batch: DataFrame) -> int:
    """A negative number of the running stream, which stays the same when it starts again from its checkpoint."""
    return -int(batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId").replace("-", "")[:15], 16)


def _count_arrivals(
    rows: DataFrame, tables: Mapping[str, jobs.ServingTable], key: list[str], store_root: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Store how often each ``key`` arrives in ``rows``, whose ``kind`` tells to which of ``tables`` they belong."""
    spark = rows.sparkSession

    def add(batch: DataFrame, _epoch: int) -> None:
        first = batch.select(F.unix_millis(ARRIVED)).first()
        if first is None:
            return
        store = TableStore(spark, store_root)
        # Put into key ranges together, so that each table is written without a shuffle of its own.
        counts = batch.repartitionByRange(*key).groupBy(*key).agg(F.count(F.lit(1)).alias("review_count"))
        counts = counts.persist() if len(tables) > 1 else counts
        try:
            for kind, table in tables.items():
                part = counts.where(F.col("kind") == kind) if len(tables) > 1 else counts
                store.add_part(table.name, part.select(*table.schema.fieldNames()), table.layout, _stream_number(batch), first[0])
        finally:
            counts.unpersist()

    # While a micro-batch runs, the current time is that of its start, also when it runs again.
    return _start(rows.select(*key, F.current_timestamp().alias(ARRIVED)), add, checkpoint, "append", available_now)


def stream_daily_product_counts(
    raw_stream: DataFrame, store_root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep product_review_counts_by_date current as raw rows arrive."""
    clean, table = cleaning.clean_all_rows(raw_stream), jobs.PRODUCT_COUNTS
    return _count_arrivals(clean, {"product": table}, list(table.key), store_root, checkpoint, available_now)


def stream_daily_customer_counts(
    raw_stream: DataFrame, store_root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep the verified, hater and backer daily tables current; one count feeds all three."""
    rows = summaries.customer_kinds(cleaning.clean_all_rows(raw_stream))
    return _count_arrivals(rows, CUSTOMER_TABLES, ["kind", "review_date", "customer_id"], store_root, checkpoint, available_now)


def stream_review_tables(raw_stream: DataFrame, store_root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Upsert arriving rows into reviews_by_product and reviews_by_customer by key."""
    spark = raw_stream.sparkSession
    clean = cleaning.clean_all_rows(raw_stream)

    def upsert(batch: DataFrame, _epoch: int) -> None:
        batch = batch.persist()
        try:
            tables = (jobs.REVIEWS_BY_PRODUCT, jobs.REVIEWS_BY_CUSTOMER)
            jobs.upsert_serving_tables(TableStore(spark, store_root), batch, tables)
        finally:
            batch.unpersist()

    return _start(clean, upsert, checkpoint, "append", available_now)


def update_batch_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Delivery batches arriving as files, each file holding whole batches."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def stream_review_updates(updates_stream: DataFrame, store_root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Apply each arriving delivery batch to all six serving tables, in batch_id order.

    A batch already recorded as applied is skipped, so a batch delivered twice
    (or a micro-batch re-run) is applied once.
    """
    spark = updates_stream.sparkSession

    def apply(batch: DataFrame, _epoch: int) -> None:
        store = TableStore(spark, store_root)
        batch = batch.persist()
        try:
            jobs.apply_review_batches(store, batch, jobs.batch_ids(batch))
        finally:
            batch.unpersist()

    return _start(updates_stream, apply, checkpoint, "append", available_now)


FILE_COUNTS = jobs.ServingTable(
    "csv_file_review_counts",
    StructType([StructField("file_path", StringType()), *DAILY_PRODUCT_SCHEMA.fields]),
    Layout(key=("review_date", "product_id", "file_path"), by_month=True),
)


def stream_csv_files(spark: SparkSession, folder: str, store_root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Watch ``folder`` for new review CSV files and keep daily product counts current.

    Spark's file source lists each new file once. Per micro-batch, the new
    files' records are parsed with their own headers (malformed ones go to
    the ``malformed_records`` table) and counted per file. These counts replace any
    that the file has already, and the counts they touch are summed anew over all
    files. So a micro-batch that runs again changes nothing. Each new file is a step of its
    own in the daily table, though files that landed together are read and written together.
    """
    # The file source only tells which files are new; they are then read in full, per file.
    arrivals = spark.readStream.option("lineSep", "\n").text(folder).select(F.col("_metadata.file_path").alias("file_path"))
    table = jobs.PRODUCT_COUNTS

    def load(batch: DataFrame, _epoch: int) -> None:
        paths = sorted({r["file_path"] for r in batch.select("file_path").distinct().collect()})
        if not paths:
            return
        store = TableStore(spark, store_root)
        read = read_csv_folder(spark, paths)
        store.upsert(jobs.MALFORMED_RECORDS, read.quarantine, jobs.MALFORMED_LAYOUT)
        clean = cleaning.clean_all_rows(read.records, ["file_path"])
        counts = clean.groupBy(*FILE_COUNTS.key).agg(F.count(F.lit(1)).alias("review_count")).persist()
        try:
            store.upsert(FILE_COUNTS.name, counts.select(*FILE_COUNTS.schema.fieldNames()), FILE_COUNTS.layout)
            first, last = counts.agg(F.min("review_date"), F.max("review_date")).first()
            if first is None:
                return
            stored = store.read(FILE_COUNTS.name, FILE_COUNTS.schema, FILE_COUNTS.layout, first, last)
            touched = stored.join(counts.select(*table.key).distinct(), list(table.key), "left_semi")
            so_far = Window.partitionBy(*table.key).orderBy(STEP)
            by_file = jobs.in_steps(touched, "file_path", paths).groupBy(*table.key, STEP)
            sums = by_file.agg(F.sum(F.sum("review_count")).over(so_far).alias("review_count"))
            store.upsert(table.name, sums.select(*table.schema.fieldNames(), STEP), table.layout)
        finally:
            counts.unpersist()

    return _start(arrivals, load, checkpoint, "append", available_now)
