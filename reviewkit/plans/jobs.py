"""The review jobs: cleaning to CSV, publishing summaries, loading serving tables.

Each job takes its input path and an output location and can be submitted on
its own (see ``python -m reviewkit.plans.jobs --help``). Jobs that read one
cleaned input several times persist it once and release it at the end.
"""

from __future__ import annotations

import argparse
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reviewkit.functions.dates import review_month
from reviewkit.operators import cleaning, serving, summaries
from reviewkit.schema import (
    CLEAN_REVIEW_SCHEMA,
    DAILY_CUSTOMER_SCHEMA,
    DAILY_PRODUCT_SCHEMA,
    RAW_REVIEW_SCHEMA,
    REVIEW_COLUMNS,
    REVIEWS_BY_CUSTOMER_KEY,
    REVIEWS_BY_PRODUCT_KEY,
)
from reviewkit.sources.cleaned_csv import read_cleaned_csv, write_cleaned_csv
from reviewkit.sources.csv_records import read_csv_folder
from reviewkit.sources.reviewer_counts import store_deliveries
from reviewkit.sources.store import STEP, Layout, TableStore

log = logging.getLogger(__name__)

# --- raw input ---------------------------------------------------------------------------------


MALFORMED_RECORDS = "malformed_records"
MALFORMED_LAYOUT = Layout(key=("file_path", "line_no"))


def read_raw_input(spark: SparkSession, path: str, store_root: str, file_format: str | None = None) -> DataFrame:
    """The raw review export with every field as text: CSV files, or Parquet.

    CSV files are read with each file's own header and RFC 4180 quoting, split
    across tasks like any text file (``reviewkit.sources.csv_records``);
    malformed records become the table ``malformed_records`` below
    ``store_root``, each with its file and line number.
    """
    fmt = file_format or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")
    if fmt == "parquet":
        df = spark.read.parquet(path)
        return df.select(*[F.col(c).cast("string") for c in REVIEW_COLUMNS])
    if fmt == "csv":
        read = read_csv_folder(spark, path)
        TableStore(spark, store_root).replace(MALFORMED_RECORDS, read.quarantine, MALFORMED_LAYOUT)
        return read.records.select(*REVIEW_COLUMNS)
    raise ValueError(f"unsupported raw input format {fmt!r}")


# --- flow A: clean verified reviews to CSV -----------------------------------------------------


@dataclass(frozen=True)
class CleaningReport:
    raw_rows: int
    cleaned_rows: int


def clean_verified_reviews_job(
    spark: SparkSession, raw_path: str, output_folder: str, single_file: bool = False
) -> CleaningReport:
    """Flow A: read the raw export as text, keep complete verified rows, write them as CSV.

    Malformed CSV records are set aside in the folder ``<output_folder>-rejected``.
    The counts come from one aggregate over the raw rows; the write is a
    second, fully parallel scan.
    """
    raw = read_raw_input(spark, raw_path, f"{output_folder.rstrip('/')}-rejected")
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(cleaning.is_complete("a") & cleaning.is_verified()).alias("kept"),
    ).first()
    write_cleaned_csv(cleaning.clean_verified_rows(raw), output_folder, single_file=single_file)
    report = CleaningReport(int(counts["raw"]), int(counts["kept"]))
    log.info("raw rows: %d, cleaned rows: %d", report.raw_rows, report.cleaned_rows)
    return report


# --- flow A: publish the three summaries as document collections -------------------------------

DOCUMENTS = Layout(file_format="json")
SUMMARY_KEYS = {
    "product_stats": ("product_id",), "verified_reviews": ("customer_id",), "monthly_trends": ("product_id", "review_month"),
}
SUMMARY_COLLECTIONS = tuple(SUMMARY_KEYS)


def summary_layout(collection: str) -> Layout:
    """JSON documents, of which those that a delivery changes are written anew."""
    return Layout(key=SUMMARY_KEYS[collection], file_format="json")


def summary_tables(cleaned: DataFrame) -> dict[str, DataFrame]:
    return {
        "product_stats": summaries.product_stats(cleaned),
        "verified_reviews": summaries.verified_reviews_per_customer(cleaned),
        "monthly_trends": summaries.monthly_product_trends(cleaned),
    }


def replace_documents(store: TableStore, collection: str, rows: DataFrame) -> DataFrame:
    """Replace a collection with one JSON document per row (NULL fields written); read it back."""
    store.replace(collection, rows, DOCUMENTS)
    return store.read(collection, rows.schema, DOCUMENTS)


def publish_in_formats(
    store: TableStore, collection: str, rows: DataFrame, formats: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Replace one collection per file format, each with its own options; read all of them back.

    The collections are named ``<collection>_<format>``. Returns their rows with the ``format``.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = []
        for file_format, options in formats.items():
            name, layout = f"{collection}_{file_format}", Layout(file_format=file_format, options=options)
            store.replace(name, rows, layout)
            found.append(store.read(name, rows.schema, layout).select(F.lit(file_format).alias("format"), "*"))
    finally:
        rows.unpersist()
    return reduce(DataFrame.unionByName, found)


def read_collection(store: TableStore, collection: str) -> DataFrame:
    """The documents of one published summary."""
    no_reviews = store.spark.createDataFrame([], CLEAN_REVIEW_SCHEMA)
    return store.read(collection, summary_tables(no_reviews)[collection].schema, summary_layout(collection))


def publish_summaries_job(spark: SparkSession, cleaned_folder: str, store_root: str) -> DataFrame:
    """Read the cleaned CSV folder with its schema, replace the three summary collections.

    Returns one row per collection with the number of documents it holds.
    """
    store = TableStore(spark, store_root)
    cleaned = read_cleaned_csv(spark, cleaned_folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = []
        for name, rows in summary_tables(cleaned).items():
            store.replace(name, rows, summary_layout(name))
            counts.append((name, store.count(name, rows.schema, summary_layout(name))))
    finally:
        cleaned.unpersist()
    return spark.createDataFrame(counts, "collection string, documents bigint")


# --- summaries kept up to date across deliveries -------------------------------------------------

SUMMARY_PARTS = "summary_parts"


def summary_parts(cleaned: DataFrame) -> DataFrame:
    """What each ``delivery`` adds to the three summaries: counts and sums per collection and key."""
    part = lambda name, ident, month: F.struct(
        F.lit(name).alias("collection"), F.col(ident).alias("id"), month.cast("string").alias("review_month")
    )
    parts = F.array(
        part("product_stats", "product_id", F.lit(None)),
        part("verified_reviews", "customer_id", F.lit(None)),
        part("monthly_trends", "product_id", review_month("review_date")),
    )
    return (
        cleaned.select("delivery", "star_rating", F.inline(parts))
        .groupBy("delivery", "collection", "id", "review_month")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("star_rating").alias("ratings"),
            F.coalesce(F.sum("star_rating"), F.lit(0).cast("bigint")).alias("stars"),
        )
    )


def refresh_from_deliveries(store: TableStore, cleaned: DataFrame, deliveries: Sequence[str]) -> None:
    """Bring the three collections up to date with each of ``deliveries`` (column ``delivery``), in this order.

    The parts of each delivery are stored under its name, and the collections are added up
    from all parts, so earlier rows are never read again and a repeated delivery changes nothing.
    A delivery is a step of its own in each collection: the documents that it changes, with their
    totals so far. So a backlog of deliveries costs as much as its rows, however many they are.
    """
    new = summary_parts(cleaned)
    in_order = new.repartitionByRange("delivery", "collection", "id")
    by_delivery = in_order.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery")
    by_delivery.parquet(store.table_path(SUMMARY_PARTS))
    key = ["collection", "id", "review_month"]
    steps = in_steps(store.read(SUMMARY_PARTS, new.schema), "delivery", deliveries).groupBy(*key, STEP)
    so_far = Window.partitionBy(*key).orderBy(STEP)
    total = lambda name: F.sum(F.sum(name)).over(so_far)
    totals = steps.agg(
        total("reviews").alias("reviews"), (total("stars") / F.nullif(total("ratings"), F.lit(0))).alias("avg_rating")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    columns = {
        "product_stats": [F.col("id").alias("product_id"), F.col("reviews").alias("total_reviews"), "avg_rating"],
        "verified_reviews": [F.col("id").alias("customer_id"), F.col("reviews").alias("verified_reviews")],
        "monthly_trends": [F.col("id").alias("product_id"), "review_month", F.col("reviews").alias("monthly_review_count")],
    }
    try:
        for name in SUMMARY_COLLECTIONS:
            store.replace(name, totals.where(F.col("collection") == name).select(*columns[name], STEP), summary_layout(name))
    finally:
        totals.unpersist()


def refresh_summaries(store: TableStore, cleaned: DataFrame, delivery: str) -> None:
    """Bring the three collections up to date with one delivery of cleaned verified rows."""
    refresh_from_deliveries(store, cleaned.withColumn("delivery", F.lit(delivery)), [delivery])


def refresh_summaries_job(store: TableStore, raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Publish the summaries of the export, then refresh them with every delivery batch; returns the product stats."""
    deliveries = ["export", *(f"batch {batch_id}" for batch_id in batch_ids(updates))]
    refresh_from_deliveries(store, cleaning.clean_verified_rows(named_deliveries(raw, updates), ["delivery"]), deliveries)
    return read_collection(store, "product_stats")


# --- flow B: serving tables --------------------------------------------------------------------


@dataclass(frozen=True)
class ServingTable:
    name: str
    schema: StructType
    layout: Layout

    @property
    def key(self) -> tuple[str, ...]:
        return self.layout.key


def _review_table_schema(columns: Sequence[str]) -> StructType:
    by_name = {f.name: f for f in CLEAN_REVIEW_SCHEMA.fields}
    return StructType([by_name[c] for c in columns])


REVIEWS_BY_PRODUCT = ServingTable(
    "reviews_by_product",
    _review_table_schema(["product_id", "star_rating", "review_id", "customer_id", "review_headline", "review_body"]),
    Layout(key=tuple(REVIEWS_BY_PRODUCT_KEY)),
)
REVIEWS_BY_CUSTOMER = ServingTable(
    "reviews_by_customer",
    _review_table_schema(["customer_id", "review_id", "product_id", "star_rating", "review_headline", "review_body"]),
    Layout(key=tuple(REVIEWS_BY_CUSTOMER_KEY)),
)


def _daily_table(name: str, id_column: str, schema: StructType) -> ServingTable:
    return ServingTable(name, schema, Layout(("review_date", id_column), by_month=True, gone="review_count = 0", total="review_count"))


PRODUCT_COUNTS = _daily_table("product_review_counts_by_date", "product_id", DAILY_PRODUCT_SCHEMA)
VERIFIED_COUNTS = _daily_table("verified_review_counts_by_date", "customer_id", DAILY_CUSTOMER_SCHEMA)
HATER_COUNTS = _daily_table("haters_review_counts_by_date", "customer_id", DAILY_CUSTOMER_SCHEMA)
BACKER_COUNTS = _daily_table("backers_review_counts_by_date", "customer_id", DAILY_CUSTOMER_SCHEMA)

SERVING_TABLES = (REVIEWS_BY_PRODUCT, REVIEWS_BY_CUSTOMER, PRODUCT_COUNTS, VERIFIED_COUNTS, HATER_COUNTS, BACKER_COUNTS)


CUSTOMER_TABLES = {"verified": VERIFIED_COUNTS, "hater": HATER_COUNTS, "backer": BACKER_COUNTS}
DAILY_TABLES = {"product": PRODUCT_COUNTS} | CUSTOMER_TABLES


def serving_rows(clean: DataFrame, daily_counts: DataFrame, steps: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The rows each serving table receives from a set of cleaned flow B rows.

    ``daily_counts`` is ``summaries.stacked_daily_counts(clean, kinds, steps)``, which all daily
    tables come from. The review tables are range-partitioned on their key before repeated keys are
    merged, so that one shuffle serves both the merge and the sorted files. ``steps`` names the
    column that tells the deliveries of a backlog apart, if any: each then has rows of its own.
    """
    def in_ranges(table: ServingTable) -> DataFrame:
        return clean.select(*table.schema.fieldNames(), *steps).repartitionByRange(*table.key)

    return {
        REVIEWS_BY_PRODUCT.name: serving.reviews_by_product_table(in_ranges(REVIEWS_BY_PRODUCT), steps),
        REVIEWS_BY_CUSTOMER.name: serving.reviews_by_customer_table(in_ranges(REVIEWS_BY_CUSTOMER), steps),
    } | {
        table.name: daily_counts.where(F.col("kind") == kind).drop("kind").withColumnRenamed("id", table.key[1])
        for kind, table in DAILY_TABLES.items()
    }


def upsert_serving_tables(
    store: TableStore, clean: DataFrame, tables: Iterable[ServingTable] = SERVING_TABLES, replace: bool = False
) -> None:
    """Upsert the rows derived from ``clean`` into each serving table, by key, or ``replace`` its rows with them.

    If ``clean`` has the column ``step``, the rows of each step are derived and upserted apart, in its order.
    The daily tables are counted and put into key ranges together, so each is written without a shuffle of its own.
    """
    tables = list(tables)
    write = store.replace if replace else store.upsert
    steps = [STEP] if STEP in clean.columns else []
    kinds = [kind for kind, table in DAILY_TABLES.items() if table in tables]
    counts = summaries.stacked_daily_counts(clean, kinds or list(DAILY_TABLES), steps)
    counts = counts.repartitionByRange("kind", "review_date", "id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = serving_rows(clean, counts, steps)
        for table in tables:
            write(table.name, rows[table.name].select(*table.schema.fieldNames(), *steps), table.layout, in_ranges=True)
    finally:
        counts.unpersist()


def stored_row_counts(store: TableStore) -> DataFrame:
    """One row per serving table with its number of stored rows, counted when the result is read."""
    counts = [
        read_serving_table(store, t).agg(F.count(F.lit(1)).alias("stored_rows")).select(F.lit(t.name).alias("table_name"), "stored_rows")
        for t in SERVING_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def publish_serving_tables_job(
    spark: SparkSession,
    raw: DataFrame,
    store_root: str,
    tables: Iterable[ServingTable] = SERVING_TABLES,
    replace: bool = False,
) -> DataFrame:
    """Flow B load: clean once, upsert the two review tables and four daily count tables.

    Every write is an upsert by key, so running the job again, or again after
    it stopped partway, leaves the same tables. With ``replace`` nothing stored earlier stays.
    Returns one row per table with its stored row count.
    """
    store = TableStore(spark, store_root)
    tables = list(tables)
    clean = cleaning.clean_all_rows(raw)
    if all(table in DAILY_TABLES.values() for table in tables):
        # All daily tables come from one pass over the rows.
        upsert_serving_tables(store, clean, tables, replace)
        return stored_row_counts(store)
    # The cleaned rows are written once as Parquet: each table then reads only
    # its columns, and a lost executor costs a re-read, not a re-parse.
    staged = f"{store.root}/_cleaned-{uuid.uuid4().hex}"
    clean.drop("helpful_votes", "total_votes").write.parquet(staged)
    try:
        upsert_serving_tables(store, spark.read.parquet(staged), tables, replace)
    finally:
        store.remove_own_folder(staged)
    return stored_row_counts(store)


def batch_ids(updates: DataFrame) -> list[int]:
    """Distinct delivery batch ids in increasing order (one small value per batch)."""
    return [int(r["batch_id"]) for r in updates.select("batch_id").distinct().orderBy("batch_id").collect()]


APPLIED_BATCHES = "applied_batches"
APPLIED_SCHEMA = StructType([StructField("batch_id", LongType())])
APPLIED_LAYOUT = Layout(key=("batch_id",))


def applied_batch_ids(store: TableStore) -> set[int]:
    return {int(r["batch_id"]) for r in store.read(APPLIED_BATCHES, APPLIED_SCHEMA, APPLIED_LAYOUT).collect()}


def in_steps(rows: DataFrame, column: str, values: Sequence) -> DataFrame:
    """The rows with the place of their ``column`` among ``values`` as ``step``, from 1; all others have step 0."""
    kind = rows.schema[column].dataType.simpleString()
    places = rows.sparkSession.createDataFrame(list(zip(values, range(1, len(values) + 1))), f"{column} {kind}, {STEP} bigint")
    return rows.join(F.broadcast(places), column, "left").withColumn(STEP, F.coalesce(STEP, F.lit(0)))


def apply_review_batches(
    store: TableStore, updates: DataFrame, ids: Sequence[int], tables: Iterable[ServingTable] = SERVING_TABLES
) -> list[int]:
    """Clean the delivery batches ``ids`` (in this order) of ``updates`` and upsert each into the serving tables.

    Daily counts of a batch alone replace stored counts of the same key. Every batch is a step of its
    own in each table, but all are written together, so many small batches cost no more than a large
    one. A batch recorded as applied is skipped, so delivering it twice applies it once. Returns the
    batches applied now.
    """
    applied = applied_batch_ids(store)
    new = [batch_id for batch_id in ids if batch_id not in applied]
    if not new:
        return []
    batches = in_steps(updates.withColumn("batch_id", F.col("batch_id").cast("bigint")), "batch_id", new)
    clean = cleaning.clean_all_rows(batches.where(F.col(STEP) > 0), [STEP]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        upsert_serving_tables(store, clean, tables)
    finally:
        clean.unpersist()
    store.upsert(APPLIED_BATCHES, store.spark.createDataFrame([(batch_id,) for batch_id in new], APPLIED_SCHEMA), APPLIED_LAYOUT)
    return new


def apply_review_batch(
    store: TableStore, batch: DataFrame, batch_id: int, tables: Iterable[ServingTable] = SERVING_TABLES
) -> bool:
    """Apply one delivery batch, as ``apply_review_batches`` does. Returns whether it was applied now."""
    return bool(apply_review_batches(store, batch.withColumn("batch_id", F.lit(batch_id)), [batch_id], tables))


def named_deliveries(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """The rows of the export and of every batch, with the name of their ``delivery``."""
    batch = F.concat(F.lit("batch "), F.col("batch_id").cast("bigint").cast("string"))
    export = raw.select(*REVIEW_COLUMNS, F.lit("export").alias("delivery"))
    return export.unionByName(updates.select(*REVIEW_COLUMNS, batch.alias("delivery")))


def apply_review_batches_job(
    spark: SparkSession, updates: DataFrame, store_root: str, tables: Iterable[ServingTable] = SERVING_TABLES
) -> DataFrame:
    """Apply every delivery batch, in increasing batch_id, to serving tables already loaded.

    Returns the final reviews_by_customer table.
    """
    store = TableStore(spark, store_root)
    apply_review_batches(store, updates, batch_ids(updates), tables)
    return store.read(REVIEWS_BY_CUSTOMER.name, REVIEWS_BY_CUSTOMER.schema, REVIEWS_BY_CUSTOMER.layout)


def read_serving_table(store: TableStore, table: ServingTable) -> DataFrame:
    return store.read(table.name, table.schema, table.layout)


def read_daily_counts_for_day(store: TableStore, table: ServingTable, day) -> DataFrame:
    """One day's rows of a stored daily count table, reading that month's files only."""
    return store.read(table.name, table.schema, table.layout, day, day)


# --- repair of daily counts ---------------------------------------------------------------------

REPAIRED_COUNTS = "repaired_counts"
REPAIRED_SCHEMA = "table_name string, review_date date, id string, stored_count bigint, true_count bigint"


def repair_daily_counts_job(store: TableStore, delivered: DataFrame) -> DataFrame:
    """Correct the stored daily counts from all raw rows delivered so far.

    A batch's own counts replace the stored counts of the same day and id, so a late review
    leaves a count too low. Every count that differs is reported, with NULL for a count that is
    stored but has no rows, or the other way round; then these counts alone are upserted.
    The report is stored before any table changes. A second run finds nothing to correct.
    """
    tables = list(DAILY_TABLES.values())
    names = F.create_map(*[F.lit(text) for kind, table in DAILY_TABLES.items() for text in (kind, table.name)])
    counted = summaries.stacked_daily_counts(cleaning.clean_all_rows(delivered.select(*REVIEW_COLUMNS)), list(DAILY_TABLES))
    key = ["table_name", "review_date", "id"]
    none = F.lit(None).cast("bigint")
    sides = [counted.select(names[F.col("kind")].alias("table_name"), "review_date", "id", none.alias("stored_count"), F.col("review_count").alias("true_count"))]
    for table in tables:
        stored = read_serving_table(store, table).withColumnRenamed(table.key[1], "id").withColumn("table_name", F.lit(table.name))
        sides.append(stored.select(*key, F.col("review_count").alias("stored_count"), none.alias("true_count")))
    # Each side has a key once, so the largest value is the only one.
    both = reduce(DataFrame.unionByName, sides).groupBy(*key).agg(*[F.max(name).alias(name) for name in ("stored_count", "true_count")])
    found = both.where(~F.col("stored_count").eqNullSafe(F.col("true_count"))).to(StructType.fromDDL(REPAIRED_SCHEMA))
    store.replace(REPAIRED_COUNTS, found)
    report = store.read(REPAIRED_COUNTS, found.schema)
    for table in tables:
        true_count = F.coalesce("true_count", F.lit(0)).alias("review_count")
        right = report.where(F.col("table_name") == table.name).select("review_date", F.col("id").alias(table.key[1]), true_count)
        store.upsert(table.name, right, table.layout)
    return report


# --- incremental daily product counts -----------------------------------------------------------


def incremental_daily_counts_job(spark: SparkSession, raw: DataFrame, updates: DataFrame, store_root: str) -> DataFrame:
    """Daily product counts kept true across delivery batches.

    The table is first counted from the export. Each batch, in increasing batch_id, then stores
    every count that it changes, over all rows delivered so far (export plus batches up to this one).
    A delivery's rows are counted once; its counts are added to those before it. Each batch is a
    step of its own in the table. Returns the final stored table.
    """
    store = TableStore(spark, store_root)
    table = PRODUCT_COUNTS
    delivered = in_steps(serving.cleaned_deliveries(raw, updates), "batch_id", batch_ids(updates))
    so_far = Window.partitionBy(*table.key).orderBy(STEP)
    counts = summaries.daily_product_counts(delivered, [STEP])
    store.replace(table.name, counts.withColumn("review_count", F.sum("review_count").over(so_far)), table.layout)
    return read_serving_table(store, table)


# --- erasing customers ---------------------------------------------------------------------------


def erase_customers_job(
    spark: SparkSession,
    raw: DataFrame,
    customer_ids: Sequence[str],
    store_root: str,
    cleaned_folder: str,
    updates: DataFrame | None = None,
) -> None:
    """Remove everything that came from the given customers from the cleaned CSV folder and all stored tables.

    A mean or a shared review id can't be corrected from what is stored, and a file can't lose single
    rows. So all is loaded anew from ``raw`` without these customers, then from the delivery batches
    ``updates`` if any were applied, and the files of earlier loads go. One run for many requests costs
    as much as for one. Ids match exactly; rows without a customer stay. If the job stops partway, run
    it again. Quarantines and reviewer counts belong to other jobs and are not touched.
    """
    def others(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("customer_id").isNull() | ~F.col("customer_id").isin(list(customer_ids)))

    store = TableStore(spark, store_root)
    write_cleaned_csv(cleaning.clean_verified_rows(others(raw)), cleaned_folder)
    publish_summaries_job(spark, cleaned_folder, store_root)
    store.replace(APPLIED_BATCHES, spark.createDataFrame([], APPLIED_SCHEMA), APPLIED_LAYOUT)
    publish_serving_tables_job(spark, others(raw), store_root, replace=True)
    if updates is not None:
        apply_review_batches_job(spark, others(updates), store_root)


# --- different reviewers per product -------------------------------------------------------------


def store_reviewer_counts_job(spark: SparkSession, raw: DataFrame, updates: DataFrame, folder: str) -> None:
    """Store the daily reviewer sketches of the export and of every delivery batch."""
    store_deliveries(cleaning.clean_all_rows(named_deliveries(raw, updates), ["delivery"]), folder)


# --- one load from CSV files to all outputs ------------------------------------------------------

LOADED_FILES = "loaded_files"


def load_csv_folder_job(spark: SparkSession, folder: str, store_root: str, cleaned_folder: str) -> DataFrame:
    """Load raw review CSV files into the serving tables, the cleaned CSV folder and the summaries.

    Malformed records are set aside with their file and line, and well-formed ones that the serving
    tables don't take with their reason. Returns one row per file, stored as ``loaded_files``:
    records = malformed + rejected + loaded, and how many of them are verified reviews. All tables are
    upserted or replaced, so loading the same files again changes nothing.
    """
    store = TableStore(spark, store_root)
    read = read_csv_folder(spark, folder)
    staged = f"{store.root}/_records-{uuid.uuid4().hex}"
    read.records.select("file_path", *REVIEW_COLUMNS).write.parquet(staged)
    try:
        records = spark.read.parquet(staged)
        store.replace(MALFORMED_RECORDS, read.quarantine, MALFORMED_LAYOUT)
        store.replace(REJECTED_REVIEWS, cleaning.quarantine_rejected(records))
        publish_serving_tables_job(spark, records.select(*REVIEW_COLUMNS), store_root)
        write_cleaned_csv(cleaning.clean_verified_rows(records), cleaned_folder)
        publish_summaries_job(spark, cleaned_folder, store_root)
        kept = records.select(
            "file_path",
            F.lit(0).alias("malformed"),
            cleaning.rejection_reason().isNotNull().cast("int").alias("rejected"),
            cleaning.rejection_reason().isNull().cast("int").alias("loaded"),
            (cleaning.is_complete("a") & cleaning.is_verified()).cast("int").alias("verified"),
        )
        none = [F.lit(0).alias(name) for name in ("rejected", "loaded", "verified")]
        malformed = store.read(MALFORMED_RECORDS, read.quarantine.schema, MALFORMED_LAYOUT).select("file_path", F.lit(1).alias("malformed"), *none)
        # Files with nothing but a header have a row too; only their names are read here.
        files = spark.read.format("binaryFile").load(folder).select(F.col("_metadata.file_path").alias("file_path"))
        files = files.select("file_path", F.lit(0).alias("malformed"), *none)
        counted = kept.unionByName(malformed).unionByName(files).groupBy("file_path")
        sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("malformed", "rejected", "loaded", "verified")]
        totals = counted.agg(*sums).withColumn("records", F.col("malformed") + F.col("rejected") + F.col("loaded"))
        report = totals.select("file_path", "records", "malformed", "rejected", "loaded", "verified")
        store.replace(LOADED_FILES, report)
    finally:
        store.remove_own_folder(staged)
    return store.read(LOADED_FILES, report.schema)


# --- quarantine --------------------------------------------------------------------------------

REJECTED_REVIEWS = "rejected_reviews"
QUARANTINE_SCHEMA = StructType(list(RAW_REVIEW_SCHEMA.fields)).add("reason", "string")


def quarantine_job(spark: SparkSession, raw: DataFrame, store_root: str) -> DataFrame:
    """Write the raw rows flow B rejects, with their reason, as their own table; read it back."""
    store = TableStore(spark, store_root)
    store.replace(REJECTED_REVIEWS, cleaning.quarantine_rejected(raw))
    return store.read(REJECTED_REVIEWS, QUARANTINE_SCHEMA)


# --- command line ------------------------------------------------------------------------------


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reviewkit.plans.jobs", description="Run a review job.")
    sub = parser.add_subparsers(dest="job", required=True)
    a = sub.add_parser("clean-verified", help="flow A: raw export -> cleaned CSV folder")
    a.add_argument("--input", required=True)
    a.add_argument("--output", required=True)
    a.add_argument("--single-file", action="store_true")
    b = sub.add_parser("publish-summaries", help="cleaned CSV folder -> three document collections")
    b.add_argument("--cleaned", required=True)
    b.add_argument("--store", required=True)
    c = sub.add_parser("publish-serving", help="raw export -> six keyed serving tables")
    c.add_argument("--input", required=True)
    c.add_argument("--store", required=True)
    d = sub.add_parser("apply-batches", help="delivery batches -> serving tables")
    d.add_argument("--updates", required=True)
    d.add_argument("--store", required=True)
    f = sub.add_parser("load-csv", help="CSV files -> serving tables, cleaned CSV folder and collections")
    f.add_argument("--input", required=True)
    f.add_argument("--store", required=True)
    f.add_argument("--cleaned", required=True)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.WARNING)
    logging.getLogger("reviewkit").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"reviewkit-{args.job}").getOrCreate()
    if args.job == "clean-verified":
        report = clean_verified_reviews_job(spark, args.input, args.output, args.single_file)
        print(f"raw rows: {report.raw_rows}, cleaned rows: {report.cleaned_rows}")
    elif args.job == "publish-summaries":
        publish_summaries_job(spark, args.cleaned, args.store).show()
    elif args.job == "publish-serving":
        publish_serving_tables_job(spark, read_raw_input(spark, args.input, args.store), args.store).show()
    elif args.job == "apply-batches":
        apply_review_batches_job(spark, spark.read.parquet(args.updates), args.store)
    elif args.job == "load-csv":
        load_csv_folder_job(spark, args.input, args.store, args.cleaned).show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
