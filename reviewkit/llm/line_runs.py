"""Runs of lines that repeat in a corpus, found with a suffix array over line ids.

The corpus is one sequence of line ids with a gap after every document; lines without a
word are skipped. Prefix doubling sorts all suffixes: ranks by the first line become ranks
by the first two, four and so on, each round a distributed sort of the different rank pairs,
until no two suffixes share their lines. A suffix that differs from all others is left out
of deeper rounds, so their cost follows the repeats. Going back from the deepest ranks to the
first, every suffix then gets the length of the longest run that also starts earlier in the
corpus. Such later copies are deleted, single lines too; the first occurrence stays.

NULL texts count as empty. Documents come in the order of their identifiers, NULL last.
Rows equal in identifier and text count as one document and are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewkit.llm.storage import store

MIN_LINES = 1
WORDED = r"[^\x20\x09-\x0D]"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), "\n")


def number_lines(docs: DataFrame, ident: str, text: str) -> DataFrame:
    """_row, nth, code and place of every line with a word; places follow the order of the corpus.

    A document's lines have neighbouring places, and a place without a code follows its last line.
    """
    codes = F.transform(F.filter(_lines(text), lambda line: line.rlike(WORDED)), lambda line: F.xxhash64(line))
    row = F.xxhash64(F.col(text), F.col(ident)).alias("_row")
    with_gap = F.concat(codes, F.array(F.lit(None).cast("long")))
    lines = docs.select(F.col(ident).isNull().alias("_unknown"), F.col(ident).alias("_id"), row, F.posexplode(with_gap).alias("nth", "code"))
    document = ["_unknown", "_id", "_row"]
    # A document's lines are in one partition, where a row's id grows by one; storing it fixes it.
    ordered = lines.distinct().repartitionByRange(*document).sortWithinPartitions(*document, "nth")
    return store(ordered.select("_row", "nth", "code", F.monotonically_increasing_id().alias("place")), "lines")


def _rank(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """place and ``rank`` of the ``suffixes`` whose keys occur again: equal for equal keys, and in their order."""
    shared = suffixes.groupBy(*keys).count().where("count > 1").select(*keys)
    # A range-sorted row's id grows with its place in the sort; storing it fixes it.
    ordered = shared.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranks = store(ordered.withColumn("rank", F.monotonically_increasing_id()), "line-ranks")
    return store(suffixes.join(ranks, keys).select("place", "rank"), "line-suffixes")


def rank_suffixes(lines: DataFrame) -> list[DataFrame]:
    """place and rank of the suffixes that share their first line with another, then the first 2, 4, 8 and so on."""
    levels = []
    ranked = _rank(lines.where("code IS NOT NULL").select("place", "code"), ["code"])
    while not ranked.isEmpty():
        ahead = ranked.select((F.col("place") - 2 ** len(levels)).alias("place"), F.col("rank").alias("second"))
        levels.append(ranked)
        ranked = _rank(ranked.withColumnRenamed("rank", "first").join(ahead, "place"), ["first", "second"])
    return levels


def measure_copies(levels: list[DataFrame]) -> DataFrame:
    """place and ``length`` of the longest run from there that also starts at an earlier place, 0 if none does.

    Lengths grow by halving steps. ``source`` is the first place of the run found so far. Of the
    suffixes with one source, those that agree on the next lines too have a longer run in common,
    except for the first of them.
    """
    copies = levels[0].select("place", F.lit(0).cast("long").alias("length"), F.lit(-1).cast("long").alias("source"))
    run = ["length", "source", "rank"]
    for level in reversed(range(len(levels))):
        sources = copies.where("length > 0").select(F.col("source").alias("place"), "length", "source").distinct()
        following = levels[level].select(F.col("place").alias("_next"), "rank")
        agreeing = copies.unionByName(sources).withColumn("_next", F.col("place") + F.col("length")).join(following, "_next")
        firsts = agreeing.groupBy(*run).agg(F.min("place").alias("first"), F.count("*").alias("_places")).where("_places > 1")
        # Stored, so that the join has a stage of its own, in which Spark can split a very common run.
        longer = agreeing.join(store(firsts, "line-firsts"), run).where("place > first")
        longer = longer.select("place", (F.col("length") + 2**level).alias("length"), F.col("first").alias("source"))
        longest = copies.unionByName(longer).groupBy("place").agg(F.max(F.struct("length", "source")).alias("run"))
        copies = store(longest.select("place", "run.*"), "line-copies")
    return copies.select("place", "length")


def find_repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document with later copies: _row and ``copies``, where they start (nth line with a word, from 0) and their length."""
    lines = number_lines(docs, ident, text)
    levels = rank_suffixes(lines)
    if not levels:
        return lines.limit(0).groupBy("_row").agg(F.collect_list(F.struct("nth", F.col("place").alias("length"))).alias("copies"))
    later = measure_copies(levels).where(F.col("length") >= min_lines)
    copies = F.sort_array(F.collect_list(F.struct("nth", "length"))).alias("copies")
    return lines.select("place", "_row", "nth").join(later, "place").groupBy("_row").agg(copies)


def _runs(numbers: Column) -> Column:
    """Sorted line numbers as runs of neighbours: the first line and the number of lines."""
    neighbour = lambda at, i, step: F.coalesce(F.get(numbers, i + step) == at + step, F.lit(False))
    first = F.filter(numbers, lambda at, i: ~neighbour(at, i, -1))
    last = F.filter(numbers, lambda at, i: ~neighbour(at, i, 1))
    return F.zip_with(first, last, lambda a, b: F.struct(a.alias("first"), (b - a + 1).alias("length")))


def _longest(copies: Column, worded: Column) -> Column:
    """The first and last line of the ``copies`` that are not the rest of the copy one line before."""
    before = lambda i: F.get(copies, i - 1)
    rest = lambda copy, i: F.coalesce((before(i)["nth"] == copy["nth"] - 1) & (before(i)["length"] > copy["length"]), F.lit(False))
    last = lambda copy: (copy["nth"] + copy["length"] - 1).cast("int")
    return F.transform(
        F.filter(copies, lambda copy, i: ~rest(copy, i)),
        lambda copy: F.struct(F.get(worded, copy["nth"]).alias("first"), F.get(worded, last(copy)).alias("last")),
    )


def delete_repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ident, n_lines, n_removed, runs, repeats and kept_text.

    ``runs`` are the deleted lines (first line, length). ``repeats`` are the longest runs that
    occur as a whole earlier in the corpus (first and last line); they can overlap.
    """
    repeats = store(find_repeated_runs(docs, min_lines, ident, text), "repeated-lines")
    rows = docs.select(F.col(ident), F.xxhash64(F.col(text), F.col(ident)).alias("_row"), _lines(text).alias("_lines"))
    marked = rows.join(repeats, "_row", "left")
    numbers = F.sequence(F.lit(0), F.size("_lines") - 1)
    worded = F.when(F.col("copies").isNotNull(), F.filter(numbers, lambda at: F.get("_lines", at).rlike(WORDED)))
    marked = marked.withColumn("_worded", worded)
    # A longer copy's rest is a copy too, so the first min_lines lines of all copies cover them.
    covered = F.flatten(F.transform("copies", lambda copy: F.slice("_worded", copy["nth"] + 1, min_lines)))
    none = F.array().cast("array<int>")
    marked = marked.withColumn("_removed", F.coalesce(F.sort_array(F.array_distinct(covered)), none))
    kept = F.array_except(numbers, "_removed")
    return marked.select(
        ident,
        F.size("_lines").cast("long").alias("n_lines"),
        F.size("_removed").cast("long").alias("n_removed"),
        _runs(F.col("_removed")).alias("runs"),
        F.coalesce(_longest(F.col("copies"), F.col("_worded")), F.array()).alias("repeats"),
        F.array_join(F.transform(kept, lambda at: F.get("_lines", at)), "\n").alias("kept_text"),
    )
