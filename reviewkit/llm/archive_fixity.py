"""Fixity audit of web-archive replicas with Merkle trees over record offsets.

Every record of an archive file is hashed. The hashes of the records that start within
one range of offsets, in order, give the hash of the range; sixteen ranges, in order,
give the next node, up to one root per archive. Replicas with equal roots are equal.
Below different roots only the nodes that differ are opened, down to the records.

Input tables hold one row per record: archive, offset, record (its bytes) and an
identifier. NULL bytes count as an empty record; repeated rows count each time.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewkit.sources.tables import shared_work_dir

# Offsets per lowest range (1 MiB), and children per node above, as powers of two.
RANGE_BITS = 20
CHILD_BITS = 4


def hash_records(records: DataFrame, ident: str) -> DataFrame:
    """archive, offset, ident, length and digest of every record."""
    data = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    return records.select(
        "archive", "offset", F.col(ident).alias("ident"), F.octet_length(data).alias("length"), F.sha2(data, 256).alias("digest")
    )


def build_tree(leaves: DataFrame, levels: int) -> DataFrame:
    """archive, level, node and digest of all nodes above the records; the root has the highest level."""
    ordered = lambda *keys: F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct(*keys)))), 256).alias("digest")
    nodes = leaves.groupBy("archive", F.shiftright("offset", RANGE_BITS).alias("node")).agg(ordered("offset", "digest"))
    tree = nodes.withColumn("level", F.lit(0))
    for level in range(1, levels + 1):
        nodes = nodes.groupBy("archive", F.shiftright("node", CHILD_BITS).alias("_parent")).agg(ordered("node", "digest"))
        nodes = nodes.withColumnRenamed("_parent", "node")
        tree = tree.unionByName(nodes.withColumn("level", F.lit(level)))
    return tree


def _equal(keys: list[str]) -> Column:
    """Join condition of the sides l and r; NULL keys are equal."""
    return reduce(and_, (F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}")) for key in keys))


def _within(side: DataFrame, nodes: DataFrame, keys: list[str]) -> DataFrame:
    return side.alias("l").join(nodes.alias("r"), _equal(keys), "left_semi")


def _differences(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of either side whose digest the other side lacks or has otherwise."""
    joined = left.alias("l").join(right.alias("r"), _equal(keys), "full")
    return joined.where(~F.col("l.digest").eqNullSafe(F.col("r.digest")))


def compare_replicas(first: DataFrame, second: DataFrame, ident: str = "record_id") -> DataFrame:
    """The records in which two replicas differ.

    Returns archive, offset, record_id, status (changed, missing in the first or second
    replica), and the length and digest in each. Two equal or empty tables give no rows.
    """
    shared_work_dir(first.sparkSession)
    leaves = [hash_records(replica, ident).checkpoint() for replica in (first, second)]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in leaves)
    levels = 0
    while last >> (RANGE_BITS + CHILD_BITS * levels):
        levels += 1
    trees = [build_tree(side, levels).checkpoint() for side in leaves]
    suspects = None
    for level in range(levels, -1, -1):
        sides = [tree.where(F.col("level") == level) for tree in trees]
        if suspects is not None:
            inside = suspects.withColumnRenamed("node", "_parent")
            sides = [
                _within(side.withColumn("_parent", F.shiftright("node", CHILD_BITS)), inside, ["archive", "_parent"])
                for side in sides
            ]
        suspects = _differences(*sides, ["archive", "node"]).select(
            F.coalesce("l.archive", "r.archive").alias("archive"), F.coalesce("l.node", "r.node").alias("node")
        )
    inside = suspects.checkpoint()
    opened = [
        _within(side.withColumn("node", F.shiftright("offset", RANGE_BITS)), inside, ["archive", "node"]).drop("node") for side in leaves
    ]
    # Equal copies cancel out one by one; what is left of a record on both sides is paired.
    record = ["archive", "offset", "ident"]
    copy = F.row_number().over(Window.partitionBy(*record).orderBy("digest"))
    unmatched = [side.exceptAll(other).withColumn("copy", copy) for side, other in (opened, opened[::-1])]
    status = F.when(F.col("l.digest").isNull(), "missing in first").when(F.col("r.digest").isNull(), "missing in second")
    return _differences(*unmatched, [*record, "copy"]).select(
        F.coalesce("l.archive", "r.archive").alias("archive"),
        F.coalesce("l.offset", "r.offset").alias("offset"),
        F.coalesce("l.ident", "r.ident").alias(ident),
        status.otherwise("changed").alias("status"),
        F.col("l.length").alias("first_length"),
        F.col("r.length").alias("second_length"),
        F.col("l.digest").alias("first_digest"),
        F.col("r.digest").alias("second_digest"),
    )
