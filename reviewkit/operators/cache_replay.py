"""Replaying a request log against a time-to-live cache, as Spark joins.

A key's first read is a miss and stores the key; a later read is a hit while
the latest miss is less than ``ttl`` seconds old, else it is a miss that
stores the key anew. Hits never extend the lifetime. So a key's misses form a
chain: each miss is followed by the first read at least ``ttl`` after it.

The chain is sequential, and a hot key may hold a third of all reads, so
instead of scanning each key in one task:

1. ``next`` pointers: every read finds the first read of its key at or after
   its own time plus ``ttl``. This as-of lookup runs per (key, hour bucket)
   with a running window; reads whose target falls past their bucket take the
   first read of the key's next non-empty bucket from a table with one row
   per bucket.
2. Pointer doubling: starting from each key's first read, the set of known
   misses is extended with the reads 1, 2, 4, ... pointer steps ahead, while
   the pointers themselves are squared. After k rounds the set holds the
   first 2^k misses of every chain, so the loop ends after about log2 of the
   longest chain. Each round is two joins on unique read ids and is
   checkpointed to cut the lineage.

Every read not in the miss set is a hit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewkit.sources.tables import shared_work_dir

DEFAULT_TTL_SECONDS = 300
BUCKET_SECONDS = 3600


def _bucket(ts):
    return F.floor(F.unix_micros(ts) / F.lit(BUCKET_SECONDS * 1_000_000)).cast("long")


def next_reads(reads: DataFrame, key: str, ts: str, read_id: Sequence[str], ttl_seconds: int) -> DataFrame:
    """(read, nxt): the first read of the same key at or after ts + ttl, ordered by (ts, read id)."""
    rid = F.struct(*[F.col(c) for c in read_id])
    ev = reads.select(F.col(key).alias("_key"), F.col(ts).alias("_t"), rid.alias("_rid"))
    target = F.col("_t") + F.make_interval(secs=F.lit(ttl_seconds))
    events = ev.select("_key", _bucket(F.col("_t")).alias("_b"), "_t", F.lit(1).alias("_kind"), "_rid", F.lit(None).cast(ev.schema["_rid"].dataType).alias("_src"))
    probes = ev.select("_key", _bucket(target).alias("_b"), target.alias("_t"), F.lit(0).alias("_kind"), F.col("_rid"), F.col("_rid").alias("_src"))

    # Inside the target's bucket: the nearest read at or after the target time.
    w = (
        Window.partitionBy("_key", "_b")
        .orderBy(F.col("_t").desc(), F.col("_kind").desc(), F.col("_rid").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = (
        events.unionByName(probes)
        .withColumn("_next", F.last(F.when(F.col("_kind") == 1, F.col("_rid")), ignorenulls=True).over(w))
        .where(F.col("_kind") == 0)
        .select("_key", "_b", "_src", "_next")
    )

    # Past the bucket: the first read of the key's next non-empty bucket.
    firsts = ev.groupBy("_key", _bucket(F.col("_t")).alias("_b")).agg(F.min(F.struct("_t", "_rid")).alias("_f"))
    missing = found.where(F.col("_next").isNull())
    stacked = firsts.select("_key", "_b", F.lit(0).alias("_kind"), F.col("_f._rid").alias("_first"), F.lit(None).cast(ev.schema["_rid"].dataType).alias("_src")).unionByName(
        missing.select("_key", "_b", F.lit(1).alias("_kind"), F.lit(None).cast(ev.schema["_rid"].dataType).alias("_first"), "_src")
    )
    w2 = (
        Window.partitionBy("_key")
        .orderBy(F.col("_b").desc(), F.col("_kind").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    later = (
        stacked.withColumn("_later", F.last("_first", ignorenulls=True).over(w2))
        .where(F.col("_kind") == 1)
        .select("_src", F.col("_later").alias("_next"))
    )
    resolved = found.where(F.col("_next").isNotNull()).select("_src", "_next").unionByName(later)
    return resolved.select(F.col("_src").alias("read"), F.col("_next").alias("nxt"))


def replay_ttl_cache(
    reads: DataFrame, key: str, ts: str, read_id: Sequence[str], ttl_seconds: int = DEFAULT_TTL_SECONDS
) -> DataFrame:
    """``reads`` with a boolean ``hit`` column; ``read_id`` columns must identify a read.

    Reads of one key are ordered by ``ts``, ties by ``read_id``.
    """
    spark = reads.sparkSession
    shared_work_dir(spark)
    rid = F.struct(*[F.col(c) for c in read_id])
    pointers = next_reads(reads, key, ts, read_id, ttl_seconds).where(F.col("nxt").isNotNull()).checkpoint()
    roots = reads.groupBy(key).agg(F.min(F.struct(F.col(ts).alias("t"), rid.alias("r"))).alias("_m"))
    misses = roots.select(F.col("_m.r").alias("read")).checkpoint()
    known = misses.count()
    while True:
        stepped = misses.join(pointers, "read").select(F.col("nxt").alias("read"))
        grown = misses.unionByName(stepped).distinct().checkpoint()
        size = grown.count()
        misses = grown
        if size == known:
            break
        known = size
        a = pointers.alias("a")
        b = pointers.alias("b")
        pointers = (
            a.join(b, F.col("a.nxt") == F.col("b.read"))
            .select(F.col("a.read").alias("read"), F.col("b.nxt").alias("nxt"))
            .checkpoint()
        )
    flagged = reads.withColumn("_read", rid).join(
        misses.select(F.col("read").alias("_read"), F.lit(True).alias("_miss")), "_read", "left"
    )
    return flagged.withColumn("hit", F.col("_miss").isNull()).drop("_read", "_miss")
