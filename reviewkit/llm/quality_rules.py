"""Document quality rules, run as a cascade that stops at the first rejection.

Each rule costs time and rejects some documents. Both are measured on a small
sample, and the rules then run in order of rejections per second, so most bad
documents are settled by a cheap check. Texts are split into words once, for all
rules. The order changes the cost, never the verdict: a document is kept if no rule
rejects it.

All rules are column expressions. NULL texts count as empty.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewkit.llm.storage import store
from reviewkit.llm.text import WHITE_SPACE

SYMBOLS = "#*$%&|<>"

# Rows of the sample on which rules are timed.
SAMPLE_ROWS = 500
SAMPLE_FRACTION = 0.1


def _text(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: str = "text") -> Column:
    return F.array_remove(F.split(_text(text), WHITE_SPACE), "")


def count_word_chars(text: str = "text") -> Column:
    return F.length(F.translate(_text(text), " \t\n\x0b\x0c\r", "")).cast("long")


def count_symbols(text: str = "text") -> Column:
    return (F.length(_text(text)) - F.length(F.translate(_text(text), SYMBOLS, ""))).cast("long")


def count_repeated_lines(text: str = "text") -> Column:
    """Lines holding a word that equal an earlier line of the text."""
    lines = F.filter(F.split(_text(text), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long")


def count_repeated_words(words: Column, size: int = 3, least: Column | int = 1) -> Column:
    """Words inside windows of ``size`` words that the text holds twice or more.

    Texts that have fewer than ``least`` can count as 0, which saves looking for the places.
    """

    def hashes(codes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(codes) - size)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(codes, i + k) for k in range(size))))

    def covered(windows: Column) -> Column:
        in_order = F.array_sort(F.transform(windows, lambda code, i: F.struct(code.alias("code"), i.alias("at"))))
        repeated = _let(
            in_order,
            lambda w: F.filter(
                w,
                lambda x, i: F.coalesce(x["code"] == F.get(w, i - 1)["code"], F.lit(False))
                | F.coalesce(x["code"] == F.get(w, i + 1)["code"], F.lit(False)),
            ),
        )
        starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
            lambda done, start: F.struct(
                (start + size).alias("end"), (done["total"] + start + size - F.greatest(done["end"], start)).alias("total")
            ),
            lambda done: done["total"],
        )

    def count(windows: Column) -> Column:
        # Of k equal windows k - 1 are surplus, so at most twice the surplus repeats.
        surplus = F.size(windows) - F.size(F.array_distinct(windows))
        return F.when(2 * size * surplus < least, 0).otherwise(covered(windows))

    codes = F.transform(words, lambda word: F.xxhash64(word))
    counted = _let(codes, lambda c: _let(hashes(c), count))
    return F.when(F.size(words) > size, counted).otherwise(0).cast("long")


def text_counts(text: str = "text", words: Column | None = None) -> dict[str, Column]:
    """The counts that rules look at, by name; ``words`` are those of the text, if they are known."""
    words = words_of(text) if words is None else words
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": count_word_chars(text),
        "n_symbols": count_symbols(text),
        "n_dup_lines": count_repeated_lines(text),
        "n_repeat_words": count_repeated_words(words),
    }


def production_rules(text: str = "text", counts: Mapping[str, Column] | None = None) -> dict[str, Column]:
    """Rules by name; each is true for a document to reject.

    ``counts`` names columns that already hold ``text_counts``; without it each rule
    computes just the counts it needs.
    """
    counts = counts or text_counts(text)
    letters = F.regexp_replace(_text(text), r"[^\p{L}]+", "")
    return {
        "too_short": counts["n_words"] < 50,
        "repeated_words": 100 * counts["n_repeat_words"] > 50 * counts["n_words"],
        "symbols": 10 * counts["n_symbols"] > counts["n_words"],
        "repeated_lines": 2 * counts["n_dup_lines"] > F.size(F.split(_text(text), "\n")),
        "upper_case": _let(letters, lambda x: 2 * F.length(F.regexp_replace(x, r"\p{Lu}+", "")) < F.length(x)),
        "word_length": counts["word_chars"] > 20 * counts["n_words"],
    }


def order_rules(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second, most first, as measured on a sample.

    The sample holds at most ``sample_rows`` rows. On an empty table the given order stays.
    """
    sample = store(docs.select(text).sample(SAMPLE_FRACTION, seed=7).limit(sample_rows), "rule-sample").coalesce(1)
    if sample.isEmpty():
        sample = store(docs.select(text).limit(sample_rows), "rule-sample").coalesce(1)

    def measure(name: str | None) -> tuple[int, float]:
        """Rejections and seconds of one rule, or of just splitting the texts into words."""
        rule = rejection([name] if name else [], text).isNotNull()
        begun = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        return rejected, time.perf_counter() - begun

    measure(None)
    idle = measure(None)[1]
    worth = {}
    for name in production_rules(text):
        rejected, seconds = measure(name)
        worth[name] = rejected / max(seconds - idle, 0.001)
    return sorted(worth, key=lambda name: -worth[name])


def first_rejection(rules: Mapping[str, Column], order: Iterable[str]) -> Column:
    """Name of the rule that rejects a document, or NULL; later rules aren't computed for it."""
    verdict = F.lit(None).cast("string")
    for name in reversed(list(order)):
        verdict = F.when(rules[name], F.lit(name)).otherwise(verdict)
    return verdict


def rejection(order: Iterable[str], text: str = "text") -> Column:
    """The cascade over a text: its words are found once, then the rules run in ``order``."""

    def judge(words: Column) -> Column:
        most_words = count_repeated_words(words, least=F.size(words) / 2)
        return first_rejection(production_rules(text, text_counts(text, words) | {"n_repeat_words": most_words}), order)

    return _let(words_of(text), judge)


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    return docs.where(rejection(order_rules(docs, text), text).isNull())
