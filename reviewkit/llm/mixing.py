"""Mixing sources to target weights along a curriculum that changes during training.

Each source has a schedule: its weight at points of the training, from 0 (start)
to 1 (end), straight in between. The integral of the schedule is the source's
weight in the whole mix and sets its target in words. A source with more words
than its target is used in part, one with fewer is repeated, up to a limit.
The running word count of a source, taken in a fixed random order, is mapped back
through the integrated schedule to the moment of training at which the mix needs
it: the document's position. Sorting by position gives the training order.

Every step is a DataFrame operation. Running counts come from totals of hash
ranges, so a source holding most of the corpus is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewkit.llm.text import WHITE_SPACE

# Hash ranges per source over which running word counts are spread.
RANGES = 4096


def count_words(text: str = "text") -> Column:
    """Words of a text; NULL has none."""
    words = F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), WHITE_SPACE)
    return F.size(F.array_remove(words, "")).cast("long")


def rising_and_falling_weights(position: Column) -> Column:
    """Schedules for sources numbered from 0: weights 1, 2, 3, repeating.

    Even sources start at one and a half times their weight and end at half of it;
    odd ones do the opposite, so every integral equals the weight.
    """
    weight = F.pmod(position, F.lit(3)) + F.lit(1.0)
    early = position % 2 == 0
    start = F.when(early, 1.5 * weight).otherwise(0.5 * weight)
    end = F.when(early, 0.5 * weight).otherwise(1.5 * weight)
    return F.array(
        F.struct(F.lit(0.0).alias("at"), start.alias("weight")),
        F.struct(F.lit(1.0).alias("at"), end.alias("weight")),
    )


def integrate_schedule(schedule: Column) -> Column:
    """Segments of a schedule: start, length, weights at both ends, area before and of the segment."""
    pairs = F.arrays_zip(
        F.slice(schedule, 1, F.size(schedule) - 1).alias("a"), F.slice(schedule, 2, F.size(schedule) - 1).alias("b")
    )
    segments = F.transform(
        pairs,
        lambda p: F.struct(
            p["a"]["at"].alias("at"),
            (p["b"]["at"] - p["a"]["at"]).alias("length"),
            p["a"]["weight"].alias("first"),
            p["b"]["weight"].alias("last"),
            ((p["b"]["at"] - p["a"]["at"]) * (p["a"]["weight"] + p["b"]["weight"]) / 2).alias("area"),
        ),
    )
    return F.transform(
        segments,
        lambda s, i: F.struct(
            s["at"].alias("at"),
            s["length"].alias("length"),
            s["first"].alias("first"),
            s["last"].alias("last"),
            s["area"].alias("area"),
            F.aggregate(F.slice(segments, F.lit(1), i), F.lit(0.0), lambda sum_, x: sum_ + x["area"]).alias("before"),
        ),
    )


def invert_schedule(segments: Column, share: Column) -> Column:
    """The moment of training by which a source has met ``share`` (0 to 1) of its demand."""
    total = F.element_at(segments, -1)["before"] + F.element_at(segments, -1)["area"]
    wanted = share * total
    reached = F.filter(segments, lambda s: (s["before"] + s["area"] >= wanted) & (s["area"] > 0))
    segment = F.coalesce(F.get(reached, F.lit(0)), F.element_at(segments, -1))
    # first * x + (last - first) / (2 * length) * x**2 = area still wanted, in the form that is safe for equal weights
    area = F.greatest(wanted - segment["before"], F.lit(0.0))
    slope = (segment["last"] - segment["first"]) / segment["length"]
    root = F.sqrt(F.greatest(segment["first"] * segment["first"] + 2 * slope * area, F.lit(0.0)))
    step = F.when(area > 0, 2 * area / (segment["first"] + root)).otherwise(0.0)
    return F.least(segment["at"] + F.least(step, segment["length"]), F.lit(1.0))


def source_targets(sizes: DataFrame, schedules=rising_and_falling_weights, most_repeats: float = 3.0) -> DataFrame:
    """Targets in words for sources with columns source and source_size.

    Sources are numbered by code point, NULL last. The targets share the corpus size
    by weight; none is above ``most_repeats`` times its source, and what is cut off is
    shared by weight among the others. The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    numbered = sizes.withColumn("segments", integrate_schedule(schedules(F.row_number().over(by_name) - 1)))
    last = F.element_at("segments", -1)
    weighed = numbered.select(
        "*",
        (last["before"] + last["area"]).alias("_weight"),
        (most_repeats * F.col("source_size")).alias("_most"),
        F.sum("source_size").over(everything).alias("_total"),
    )
    # Sources reach their limits in order of limit per weight; the level is what one unit of weight gets.
    in_order = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    after = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("_total") - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    levels = weighed.withColumn("_level", level)
    # The first source that stays below its limit has the highest such level.
    open_level = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level"))).over(everything)
    target = F.least(F.col("_most"), F.coalesce(open_level, F.lit(float("inf"))) * F.col("_weight"))
    return levels.select("source", "source_size", "segments", target.cast("double").alias("target"))


def mix_order(ident: str, text: str) -> Column:
    """The fixed random order in which a source's documents are used."""
    return F.xxhash64(F.col(text), F.col(ident), F.lit("mix"))


def plan_mix(
    docs: DataFrame, ident: str = "doc_id", text: str = "text", source: str = "source", schedules=rising_and_falling_weights
) -> DataFrame:
    """For every document: how often the mix uses it, and where in training.

    Returns ``ident``, size, source_size, target, repeats, taken and positions (one
    moment of training per use, 0 to 1). Documents without words are used as often
    as their neighbours and take no words. Reruns give the same plan; rows that are
    equal in every column read here may swap places. An empty table gives no rows.
    """
    sized = docs.select(
        F.col(ident), F.col(source).cast("string").alias("source"), count_words(text).alias("size"), mix_order(ident, text).alias("_order")
    ).withColumn("_range", F.shiftright("_order", 64 - (RANGES.bit_length() - 1)))
    ranges = sized.groupBy("source", "_range").agg(F.sum("size").alias("_range_size"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("_start", F.coalesce(F.sum("_range_size").over(earlier), F.lit(0)))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_range_size").alias("source_size")), schedules)
    spans = (
        starts.alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.source", "s._range", "s._start", "t.source_size", "t.target", "t.segments")
    )
    within = Window.partitionBy("source", "_range").orderBy("_order", F.col(ident)).rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("_inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .alias("d")
        .join(spans.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d._range") == F.col("s._range")))
        .select("d.*", "s._start", "s.source_size", "s.target", "s.segments")
        .withColumn("_offset", F.col("_start") + F.col("_inside"))
    )
    full = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    rest = F.col("target") - full * F.col("source_size")
    repeats = (full + (F.col("_offset") + F.col("size") / 2 < rest).cast("int")).cast("int")
    share = lambda use: F.least((use * F.col("source_size") + F.col("_offset")) / F.greatest(F.col("target"), F.lit(1e-9)), F.lit(1.0))
    uses = F.when(F.col("repeats") > 0, F.sequence(F.lit(0), F.col("repeats") - 1)).otherwise(F.array().cast("array<int>"))
    return placed.withColumn("repeats", repeats).select(
        ident,
        "_order",
        "size",
        "source_size",
        "target",
        "repeats",
        (F.col("repeats") * F.col("size")).cast("long").alias("taken"),
        F.transform(uses, lambda use: invert_schedule(F.col("segments"), share(use))).alias("positions"),
    )


def in_training_order(rows: DataFrame, *position: Column) -> DataFrame:
    """``rows`` range-sorted by a moment of training; rows without one come first.

    A second column spreads many rows of the same moment, or without one, over tasks.
    """
    return rows.repartitionByRange(*position).sortWithinPartitions(*position)


def mix_documents(docs: DataFrame, ident: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents of the mix in training order, one row per use, with the columns of ``docs``."""
    # Rows equal in identifier and text share a key, so each takes part in the mix once.
    plan = plan_mix(docs, ident, text, source).dropDuplicates([ident, "_order"]).where("repeats > 0")
    uses = plan.select(F.struct(F.col(ident).alias("id"), "_order").alias("_row"), F.explode("positions").alias("_position"))
    key = F.struct(F.col(ident).alias("id"), mix_order(ident, text).alias("_order"))
    placed = docs.select(F.struct("*").alias("_doc"), key.alias("_row")).join(uses, "_row").select("_doc", "_position")
    return in_training_order(placed, F.col("_position")).select("_doc.*")
