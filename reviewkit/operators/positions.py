"""Numbering rows of a DataFrame by a global order, without funnelling it into one task.

``first_rows`` is the top-k path: for a bounded k Spark plans a
``TakeOrderedAndProject`` (each task keeps its own best k rows, one task merges
them), so only k rows per task ever move. Above ``TOP_K_IN_MEMORY`` rows, or when
every row needs its position, ``number_rows`` range-partitions and sorts the
data across all tasks, then adds each partition's offset from a table with one
row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewkit.sources.tables import shared_work_dir

# Largest k served by a per-task top-k heap; above it the distributed sort is used.
TOP_K_IN_MEMORY = 100_000


def _numbered_small(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    # Only for inputs already cut to a bounded number of rows.
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def number_rows(df: DataFrame, order: Sequence[Column], groups: Sequence[str] = ()) -> DataFrame:
    """All rows with ``position`` (1-based) in ``order``, which must be a total order.

    With ``groups`` (columns without NULLs) every group is numbered for itself, however
    many tasks its rows are spread over. Adds ``row_total``, the number of rows (of the
    group), so callers can cut rows from the end. The sorted, tagged rows are checkpointed
    to the shared folder so that both uses below see one fixed partitioning even if a task
    is re-run.
    """
    shared_work_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(*groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    keys = [*groups, "_part"]
    by_part = Window.partitionBy(*groups).orderBy("_part")
    before = by_part.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sizes = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    offsets = sizes.select(
        *keys,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(everything).alias("row_total"),
    )
    if not groups:
        # One row per partition, so its size is bounded by the partition count.
        offsets = F.broadcast(offsets)
    numbered = tagged.join(offsets, keys).withColumn(
        "position", (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int")
    )
    return numbered.drop("_part", "_row", "_first", "_offset")


def first_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``position``; ``n <= 0`` gives no rows."""
    if n <= 0:
        return df.limit(0).withColumn("position", F.lit(None).cast("int"))
    if n <= TOP_K_IN_MEMORY:
        return _numbered_small(df.orderBy(*order).limit(n), order)
    return number_rows(df, order).where(F.col("position") <= n).drop("row_total")


def rows_by_limit(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Cut a ranking like a slice ``[:limit]``: positive keeps the first ``limit`` rows,
    zero none, negative all but the last ``|limit|``."""
    if limit >= 0:
        return first_rows(df, order, limit)
    numbered = number_rows(df, order)
    return numbered.where(F.col("position") <= F.col("row_total") + F.lit(limit)).drop("row_total")
