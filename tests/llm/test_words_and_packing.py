"""Spelling variants, collocations and packing on small made-up tables, against brute force."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reviewkit.llm import collocations, packing, spelling_variants

SCHEMA = "doc_id long, text string, lang string, source string, word string, n int, _row string, size string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    """Invented texts with misspelt words, repeated phrases, odd white space, a long text, NULL, empty and repeated rows."""
    pick = random.Random(7)
    vocabulary = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 10))) for _ in range(60)]

    def slip(word: str) -> str:
        at = pick.randrange(len(word))
        return pick.choice([word[:at] + word[at + 1 :], word[:at] + pick.choice("xyz") + word[at:], word[:at] + "q" + word[at + 1 :]])

    def prose(words: int) -> str:
        chosen = pick.choices(vocabulary, [1 / (i + 1) for i in range(60)], k=words)
        spelt = (slip(word) if pick.random() < 0.03 else word for word in chosen)
        return "".join(word + pick.choice([" "] * 8 + [", ", "\t ", ".\n", "\r"]) for word in spelt)

    texts = [prose(pick.randint(1, 200)) for _ in range(60)]
    texts += [prose(15_000), "Same Words " * 700, "of the Sea. " * 40, None, "", " \t\n", "!?", "a<|endoftext|>b <|endoftext|>", "é" * 300]
    found = [(i, text, ("en", "de", None)[i % 3], f"s{i % 4}" if i % 5 else None, "w", 1, "r", None) for i, text in enumerate(texts)]
    return [*found, found[3], found[3], (None, texts[1], "en", "s1", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}


@pytest.mark.parametrize("cell_words", [1 << 15, 4])
def test_spelling_variants(docs, nothing, rows, monkeypatch, cell_words):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell_words)
    counts = Counter(word.translate(LOWER) for row in rows for word in re.findall("[A-Za-zÀ-ÿ]+", row[1] or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    letters = "".join({letter for word in counts for letter in word})
    near = {word: (edits(word, letters) & counts.keys()) - {word} for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 3 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    expected = {(word, n, form[word], counts.get(form[word]), root(word), len(near[word])) for word, n in counts.items()}
    assert sum(form[word] is not None for word in counts) > 5
    assert set(map(tuple, spelling_variants.group_variants(docs, ratio=3).collect())) == expected
    assert spelling_variants.group_variants(nothing).count() == 0


def test_chains_of_forms(spark):
    sizes = {"abcdefgh": 2, "abcdefghi": 20, "abcdefghij": 200, "abcdefghijk": 2000, "abcdefghijkl": 20_000}
    table = spark.createDataFrame([(f"{word} " * n,) for word, n in sizes.items()], "text string")
    found = {row.word: (row.form, row.root) for row in spelling_variants.group_variants(table).collect()}
    words = list(sizes)
    assert found == {word: (following, words[-1]) for word, following in zip(words, [*words[1:], None])}


def expected_collocations(rows, least: int, top: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for row in rows:
        own = counts.setdefault(row[2] or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (row[1] or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[row[2] or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    expected = []
    for lang, own in counts.items():
        frequent = {phrase: a for phrase, a in own.items() if a >= least and len(phrase) > 1}
        scored = []
        for phrase, a in frequent.items():
            longer = [b for other, b in frequent.items() if len(other) == 3 and len(phrase) == 2 and phrase in (other[:2], other[1:])]
            if all(100 * b < 50 * a for b in longer):
                score, k = min((1_000_000 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(expected)


@pytest.mark.parametrize("partition_bytes", [1 << 23, 20_000])
def test_collocations(docs, nothing, rows, monkeypatch, partition_bytes):
    monkeypatch.setattr(collocations, "PARTITION_BYTES", partition_bytes)
    expected = expected_collocations(rows, 10, 50)
    assert len(expected) > 50
    assert sorted(map(tuple, collocations.mine_collocations(docs, top=50).collect())) == expected
    assert collocations.mine_collocations(nothing).count() == 0


def test_phrases_of_long_texts_read_in_blocks(rows):
    texts = [(row[1] or "").encode() for row in rows] + [b"no marks at all " * 500, b"x" * 5000]
    columns = [pa.array(texts, pa.binary()), pa.array(np.arange(len(texts)) % 3)]
    batch = pa.RecordBatch.from_arrays(columns, ["_bytes", "_language"])

    def read(size: int) -> list[Counter]:
        found = [Counter() for _ in range(3)]
        for words in collocations.read_words(batch, size):
            for length, counter in enumerate(found, 1):
                first, codes = words.phrases(length)
                counter.update(zip(words.write(first, length).to_pylist(), codes.tolist()))
        return found

    whole = read(1 << 30)
    assert len(whole[2]) > 1000 and read(50) == read(999) == whole


def test_summaries_keep_every_frequent_code():
    pick = np.random.default_rng(3)
    codes = np.concatenate([pick.integers(0, 1 << 20, 60_000), np.repeat(np.arange(300), pick.integers(5, 40, 300))]).astype(np.uint32)
    pick.shuffle(codes)
    summary = collocations.Summary(10, capacity=len(codes) // 10 + 1)
    for part in np.array_split(codes, 50):
        summary.merge(*(column.astype(kind) for column, kind in zip(np.unique(part, return_counts=True), (np.uint32, np.int64))))
    found, counts = np.unique(codes, return_counts=True)
    assert set(found[counts >= 10]) <= set(summary.frequent())
    assert 0 < summary.lost < 10 and summary.capacity == len(codes) // 10 + 1


@pytest.mark.parametrize("slice_tokens", [1 << 22, 5000])
def test_packing(docs, nothing, rows, monkeypatch, slice_tokens):
    monkeypatch.setattr(packing, "SLICE_TOKENS", slice_tokens)
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = Counter(tuple([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0]) for row in rows)
    pieces = packing.pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    sequences, documents = {}, {}
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert len(piece.token_ids) == 4 * piece.length > 0
        assert piece.offset == sequences.get(piece.sequence_id, 0)
        sequences[piece.sequence_id] = piece.offset + piece.length
        documents.setdefault((piece.doc_id, piece.doc_tokens), []).append((piece.start, piece.token_ids))
    assert list(sequences) == list(range(len(sequences)))
    lengths = list(sequences.values())
    assert lengths[:-10] == [1024] * len(lengths[:-10]) and all(n & (n - 1) == 0 for n in lengths)
    copies = Counter((row[0], row[1]) for row in rows)
    for (_, tokens), parts in documents.items():
        parts.sort()
        if parts[0][0] == 0 and (len(parts) == 1 or parts[1][0] > 0):
            ids = tuple(np.frombuffer(b"".join(part for _, part in parts), "<u4").tolist())
            assert len(ids) == tokens and texts[ids]
    assert sum(piece.length for piece in pieces) == sum(len(ids) * n for ids, n in texts.items())
    assert {piece.doc_id for piece in pieces} == {ident for ident, _ in copies}
    assert packing.pack(nothing, os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_sequences_hold_the_mix_of_sources():
    # The third queue holds a hundredth of all tokens, so it is served in some sequences only.
    queues = np.array([660_000, 330_000, 10_000])
    runs = packing.take_turns(queues, 300, 1_000_300)
    served = np.zeros((1 + 1_000_300 // 1024, 3), np.int64)
    position = 300
    for queue, start, length in zip(*runs):
        assert start == position and start // 1024 == (start + length - 1) // 1024
        served[start // 1024, queue] += length
        position += length
    assert (served.sum(axis=0) == queues).all()
    shares = served[1:-1] / 1024
    assert abs(shares - queues / queues.sum()).max() < 0.15
    drift = served.cumsum(axis=0) - np.outer(served.sum(axis=1).cumsum(), queues / queues.sum())
    assert abs(drift[:-1]).max() < 3 * packing.PIECE_TOKENS
