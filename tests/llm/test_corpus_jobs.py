"""Corpus jobs on small made-up tables, against brute force, with odd rows in each."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from functools import reduce
from operator import and_

import pytest
from pyspark.sql import functions as F

from reviewkit.llm import (
    archive_fixity,
    bpe,
    components,
    compression_classifier,
    exact_dedup,
    language_model,
    line_runs,
    mixing,
    near_duplicates,
    quality_rules,
    repeated_passages,
)

SPACE = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, _row string, code string, size string, component string"


def words_of(text):
    return [word for word in SPACE.split(text or "") if word]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, a shared passage, a long text, NULL, empty and repeated rows."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéßñ", k=pick.randint(2, 7))) for _ in range(600)]
    prose = lambda n: " ".join(pick.choices(vocabulary, k=n))
    passage, near = prose(45), prose(200)
    texts = [prose(pick.randint(1, 120)) for _ in range(30)]
    texts += [f"{prose(20)}\n{passage}\n{prose(9)}" for _ in range(4)]
    texts += [near.replace(near.split()[k * 30], "changed", 1) for k in range(5)]
    texts += [texts[0], texts[0].replace(" ", "  \n"), "a b c", "a  b c", prose(20_000), "same " * 90, None, "", "", " \t\n"]
    texts += ["one line here\nanother line here\n\nthird line here"] * 3 + ["x\none line here\nanother line here"]
    found = [(i, text, f"s{i % 3}" if i % 7 else None, "r", "c", None, "k") for i, text in enumerate(texts)]
    return [*found, found[3], found[3], (None, texts[1], "s1", None, None, None, None), (4, texts[5], "s1", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, nothing, rows):
    groups = defaultdict(list)
    for row in rows:
        groups[SPACE.sub(" ", row[1] or "")].append(row[0])
    marked = exact_dedup.mark_copies(docs).collect()
    expected = Counter()
    for text, ids in groups.items():
        smallest = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update((i, smallest, len(ids), digest) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in marked) == expected
    assert sum(r.kept for r in marked) == len(groups)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(SPACE.sub(" ", r.text or "") for r in kept.collect()) == sorted(groups)
    assert exact_dedup.mark_copies(nothing).count() == exact_dedup.drop_copies(nothing).count() == 0


@pytest.mark.parametrize("memory", [None, 60])
def test_trie_with_and_without_spilling(memory):
    pick = random.Random(1)
    keys = [bytes(pick.choices(b"ab", k=pick.randint(0, 9))) for _ in range(2000)]
    trie = exact_dedup.PatriciaTrie(memory)
    for number, key in enumerate(keys):
        trie.add(key, number)
    first = {key: number for number, key in reversed(list(enumerate(keys)))}
    found = list(trie.drain())
    assert sorted(found) == sorted((key, first[key], count) for key, count in Counter(keys).items())


def test_repeated_passages(docs, nothing, rows):
    words = [words_of(row[1]) for row in rows]
    windows = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = Counter()
    for row, own in zip(rows, words):
        gone = {k for i in range(len(own) - 34) if windows[tuple(own[i : i + 35])] > 1 for k in range(i, i + 35)}
        expected[row[0], len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)] += 1
    assert any(key[2] for key in expected)
    assert Counter(tuple(row) for row in repeated_passages.find_repeats(docs).collect()) == expected
    assert repeated_passages.find_repeats(nothing).count() == 0


def test_near_duplicates(docs, nothing, rows):
    sets = []
    for row in rows:
        own = words_of(row[1])
        sets.append({tuple(own[i : i + 5]) for i in range(len(own) - 4)} or ({tuple(own)} if own else set()))
    links = [
        {j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)
    ]
    expected = Counter()
    for start in range(len(rows)):
        group, new = set(), {start}
        while new:
            group |= new
            new = set().union(*(links[i] for i in new)) - group
        smallest = min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        expected[rows[start][0], smallest, len(links[start])] += 1
    assert any(key[2] > 3 for key in expected)
    found = near_duplicates.join_similar(docs).collect()
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in found) == expected
    kept = near_duplicates.drop_near_copies(docs)
    assert kept.columns == docs.columns
    classes = {row[1] for row in expected if row[2]} | {row[0] for row in expected}
    assert {r.doc_id for r in kept.collect()} == {i for i, smallest, _ in expected if i == smallest} & classes
    assert near_duplicates.join_similar(nothing).count() == near_duplicates.drop_near_copies(nothing).count() == 0


def test_component_labels(spark):
    pick = random.Random(9)
    nodes = [pick.randrange(-(2**62), 2**62) for _ in range(400)]
    # A path, a star, single pairs, and an edge from a node to itself.
    edges = [*zip(nodes[:150], nodes[1:151]), *((nodes[200], other) for other in nodes[201:300]), *zip(nodes[300:390:2], nodes[301:391:2])]
    expected = {node: min(nodes[:151]) for node in nodes[:151]} | {node: min(nodes[200:300]) for node in nodes[200:300]}
    expected |= {node: min(pair) for pair in zip(nodes[300:390:2], nodes[301:391:2]) for node in pair}
    table = spark.createDataFrame([*edges, *edges[:5], (nodes[395], nodes[395])], "a long, b long")
    found = components.label_components(table).collect()
    assert len(found) == len(expected) and {row.node: row.component for row in found} == expected
    assert components.label_components(table.limit(0)).count() == 0


def test_near_duplicates_across_blocks(docs, monkeypatch):
    whole = Counter(near_duplicates.join_similar(docs).drop("keep", "_row").collect())
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 900)
    assert Counter(near_duplicates.join_similar(docs).drop("keep", "_row").collect()) == whole


def test_language_model(docs, nothing, rows):
    lower = lambda text: ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words_of(text)] + [None]
    learn = lambda ident: ident is not None and ident % 4 != 1
    counts = Counter(token for row in rows if learn(row[0]) for token in lower(row[1]))
    size, types = sum(counts.values()), len(counts)
    found = language_model.score_texts(docs, F.col("doc_id") % 4 != 1).collect()
    expected = Counter(
        (row[0], len(lower(row[1])), sum(t in counts for t in lower(row[1])), size,
         round(sum(math.log10((counts[t] + 0.5) / (size + 0.5 * (types + 1))) for t in lower(row[1])), 6))
        for row in rows
    )
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    held_out = [r for r in found if not learn(r.doc_id)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_texts(nothing, F.lit(True)).count() == 0


def test_compression_classifier(spark, nothing):
    pick = random.Random(2)
    letters = lambda alphabet: " ".join("".join(pick.choices(alphabet, k=5)) for _ in range(80))
    made = [(i, letters("aeioulmnr") if i % 2 else letters("$%&#XYZQ!"), i % 2) for i in range(240)]
    table = spark.createDataFrame(made, "doc_id long, text string, quality int")
    model = compression_classifier.train(table.drop("quality"), table.where("doc_id < 180"))
    score = model.score(F.coalesce("text", F.lit("")).cast("binary"))
    held_out = table.where("doc_id >= 180").select("quality", score.alias("score")).collect()
    assert all((row.score >= 0.3) == row.quality for row in held_out)
    odd = spark.createDataFrame([(None,), ("",), ("word " * 50_000,)], "text string").select(score.alias("score")).collect()
    assert all(0 <= row.score <= 1 for row in odd)
    unlabelled = compression_classifier.train(nothing, table.limit(0))
    assert table.select(unlabelled.score(F.col("text").cast("binary"))).first()[0] == 0.5


def test_scores_follow_the_share_of_good_labels_when_sampled(spark, monkeypatch):
    monkeypatch.setattr(compression_classifier, "SAMPLE_DOCS", 90)
    pick = random.Random(3)
    # Texts of both classes are alike, so the best score is the share of good ones, 0.9.
    made = [(i, " ".join("".join(pick.choices("aeioulmnr", k=5)) for _ in range(80)), int(i % 10 > 0)) for i in range(1000)]
    table = spark.createDataFrame(made, "doc_id long, text string, quality int")
    model = compression_classifier.train(table.drop("quality"), table.drop("text"))
    score = table.select(F.avg(model.score(F.col("text").cast("binary")))).first()[0]
    assert score == pytest.approx(0.9, abs=0.08)


def test_quality_rules(docs, nothing, rows):
    def counts(text):
        own, text = words_of(text), text or ""
        windows = Counter(zip(own, own[1:], own[2:]))
        covered = {k for i in range(len(own) - 2) if windows[tuple(own[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if words_of(line)]
        return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    found = docs.select("doc_id", *quality_rules.text_counts().values()).collect()
    assert Counter(map(tuple, found)) == Counter((row[0], *counts(row[1])) for row in rows)
    rules = quality_rules.production_rules()
    assert sorted(quality_rules.order_rules(docs)) == sorted(rules)
    good = reduce(and_, (~rule for rule in rules.values()))
    expected = Counter(docs.select("doc_id", good).collect())
    for order in (list(rules), list(rules)[::-1]):
        assert Counter(docs.select("doc_id", quality_rules.rejection(order).isNull()).collect()) == expected
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert quality_rules.keep_good_documents(nothing).count() == 0


def test_source_mix(docs, nothing, rows, spark):
    plan = mixing.plan_mix(docs).collect()
    assert len(plan) == len(rows) and sorted(map(str, plan)) == sorted(map(str, mixing.plan_mix(docs).collect()))
    assert sum({r.source_size: r.target for r in plan}.values()) == pytest.approx(sum(r["size"] for r in plan))
    assert all(r.taken == r.repeats * r["size"] <= 3 * r["size"] and len(r.positions) == r.repeats for r in plan)
    assert all(0 <= at <= 1 for r in plan for at in r.positions)
    sizes = spark.createDataFrame([("b", 900), ("a", 10), (None, 90), ("c", 0)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a and NULL stop at three times their size, c has no words to give, and b takes what is left of 1,000.
    assert targets == pytest.approx({"a": 30, "b": 700, "c": 0, None: 270})
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.plan_mix(nothing).count() == mixing.mix_documents(nothing).count() == 0


def test_repeated_lines(docs, nothing, rows):
    found = {r.doc_id: r for r in line_runs.delete_repeated_runs(docs).collect() if r.doc_id is not None}
    assert len(found) == len({row[0] for row in rows} - {None})
    same = [row[0] for row in rows if row[1] and row[1].startswith("one line here")]
    assert [found[i].n_removed for i in same] == [0, 3, 3]
    assert found[same[1]].kept_text == "" and [tuple(run) for run in found[same[1]].runs] == [(0, 2), (3, 1)]
    later = next(row[0] for row in rows if row[1] and row[1].startswith("x\n"))
    assert found[later].kept_text == "x"
    assert line_runs.delete_repeated_runs(nothing).count() == 0


@pytest.mark.parametrize("min_lines", [1, 2, 3, 5])
def test_repeated_lines_against_brute_force(spark, min_lines):
    pick = random.Random(min_lines)
    texts = ["\n".join(pick.choices(["a", "b", "c", " ", f"only {i}"], [4, 4, 2, 1, 1], k=pick.randint(1, 30))) for i in range(25)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        worded = [at for at, line in enumerate(lines) if line.strip()]
        gone = set()
        for k in range(len(worded) - min_lines + 1):
            run = tuple(lines[at] for at in worded[k : k + min_lines])
            gone |= set(worded[k : k + min_lines]) if run in seen else set()
            seen.add(run)
        expected[i] = "\n".join(line for at, line in enumerate(lines) if at not in gone), len(gone)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = line_runs.delete_repeated_runs(table, min_lines).collect()
    assert {r.doc_id: (r.kept_text, r.n_removed) for r in found} == expected


def test_single_repeated_lines_and_longest_runs(spark):
    pick = random.Random(8)
    texts = ["all rights reserved\nfirst", "second\nall rights reserved\nthird", "a\nb\nc", "c\nd", "a\nb\n\nc\nd", "z\n" * 40, "z\n" * 9]
    texts += ["\n".join(pick.choices("abcd ", k=pick.randint(1, 40))) for _ in range(25)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in line_runs.delete_repeated_runs(table).collect()}
    assert found[1].kept_text == "second\nthird"
    # "a b c" and "c d" occur earlier, "a b c d" does not.
    assert [tuple(run) for run in found[4].repeats] == [(0, 3), (3, 4)]
    seen = set()
    for i, text in enumerate(texts):
        lines = text.split("\n")
        worded = [at for at, line in enumerate(lines) if line.strip()]
        expected, end = [], 0
        for k in range(len(worded)):
            runs = [tuple(lines[at] for at in worded[k:stop]) for stop in range(k + 1, len(worded) + 1)]
            length = sum(run in seen for run in runs)
            if length and k + length > end:
                expected.append((worded[k], worded[k + length - 1]))
            end = max(end, k + length)
            seen.update(runs)
        assert [tuple(run) for run in found[i].repeats] == expected


def test_byte_level_bpe(docs, nothing, rows):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding = bpe.load_encoding(ranks)
    decoded = bpe.decode(bpe.encode(docs.withColumn("token_ids", F.lit(1)), ranks), ranks).collect()
    assert Counter((r.doc_id, bytes(r.decoded).decode(), r.n_tokens) for r in decoded) == Counter(
        (row[0], row[1] or "", len(encoding.encode_ordinary(row[1] or ""))) for row in rows
    )
    for text in ("word  two\n\n three's 'll 12 34 " * 40, "no_cut" * 90, "é ß  ñ\t\n x" * 60):
        assert "".join(bpe.text_pieces(text, 50)) == text
        assert sum((encoding.encode_ordinary(part) for part in bpe.text_pieces(text, 50)), []) == encoding.encode_ordinary(text)
    assert bpe.encode(nothing, ranks).count() == 0


def test_byte_level_bpe_of_long_white_space():
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding = bpe.load_encoding(ranks)
    pick = random.Random(4)
    spaces = " \t\n\r\x0b\x85\xa0\u2003\x1c"
    for _ in range(300):
        parts = [pick.choice([pick.choice(spaces) * pick.randint(1, 12), "ab", "'s", "é", "12", "!?", " word"]) for _ in range(20)]
        text = "".join(parts)
        assert all(bpe.encode_text(ranks, text, size).tolist() == encoding.encode_ordinary(text) for size in (4, 7, 30))
    for space in " \t\n":
        for text in (space * 2_000_000, f"a{space * 2_000_000}b", f"{space * 2_000_000}a", f"a{space * 2_000_000}"):
            assert encoding.decode_bytes(bpe.encode_text(ranks, text).tolist()).decode() == text


def test_archive_fixity(spark):
    # Made-up records; one is damaged, one lost and one added in the second replica.
    records = [("a", i * 300_000, f"record {i}".encode(), i) for i in range(200)] + [("b", 0, None, None), ("b", 10, b"", 1)]
    other = [r for r in records if r[3] != 150]
    other[7] = ("a", 7 * 300_000, b"damaged", 7)
    other.append(("c", 5, b"new", 900))
    schema = "archive string, offset long, record binary, record_id long"
    first, second = (spark.createDataFrame(table, schema) for table in (records, other))
    found = archive_fixity.compare_replicas(first, second).collect()
    assert sorted((r.archive, r.record_id, r.status) for r in found) == [
        ("a", 7, "changed"), ("a", 150, "missing in second"), ("c", 900, "missing in first")
    ]
    assert archive_fixity.compare_replicas(first, first).count() == 0
    assert archive_fixity.compare_replicas(first.limit(0), first.limit(0)).count() == 0


def test_archive_fixity_with_unknown_places_and_lost_copies(spark):
    # Made-up records; the second replica has damaged those without an archive or offset and lost one of two copies.
    records = [(None, 5, b"x", 1), ("a", None, b"y", 2), ("a", 7, b"z", 3), ("a", 7, b"z", 3), ("a", 9, b"v", 4), ("a", 9, b"w", 4)]
    other = [(None, 5, b"damaged", 1), ("a", None, b"damaged", 2), ("a", 7, b"z", 3), ("a", 9, b"w", 4), ("a", 9, b"v", 4)]
    far = [("a", 40_000_000, b"far", 5)]
    schema = "archive string, offset long, record binary, record_id long"
    first, second = (spark.createDataFrame(table + far, schema) for table in (records, other))
    found = archive_fixity.compare_replicas(first, second).collect()
    assert sorted((r.record_id, r.status) for r in found) == [(1, "changed"), (2, "changed"), (3, "missing in second")]
