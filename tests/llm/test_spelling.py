"""Spelling variants against brute force. All words are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardsettle.llm import spelling
from cardsettle.llm.spelling import count_words, one_edit_apart, spelling_variants


def edits(word, alphabet):
    parts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in parts if b} | {a + c + b for a, b in parts for c in alphabet} | {a + c + b[1:] for a, b in parts if b for c in alphabet}
    return out - {word}


def brute_force(counts):
    alphabet = sorted(set("".join(counts)))
    near = {word: edits(word, alphabet) & counts.keys() for word in counts}
    best = {word: min(found, key=lambda other: (-counts[other], other), default=None) for word, found in near.items()}
    form = {word: other if other and counts[other] >= 2 * counts[word] else None for word, other in best.items()}
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts[form[word]] if form[word] else None))
    return sorted(rows)


@pytest.fixture(scope="module")
def counts():
    rng, words = np.random.default_rng(8), {}
    while len(words) < 600:
        word = "".join(rng.choice(list("abceénö𝄞"), rng.integers(5, 8)))
        words[word] = int(rng.integers(3, 60))
    long = "ab" * 3000
    return words | {long: 3, long[:-1]: 7, "c" + long[1:]: 14, "listen": 5, "silent": 50}


def test_variants_equal_brute_force(spark, counts):
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert sorted(map(tuple, got)) == brute_force(counts)


def test_variants_in_several_parts(spark, counts, monkeypatch):
    monkeypatch.setattr(spelling, "PART_WORDS", 3)
    monkeypatch.setattr(spelling, "_BLOCK_ROWS", 500)
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert sorted(map(tuple, got)) == brute_force(counts)


@pytest.mark.parametrize("columns", [3, 256])
def test_blocks_in_small_pieces_with_shared_columns(counts, monkeypatch, columns):
    monkeypatch.setattr(spelling, "_COLUMNS", columns)
    monkeypatch.setattr(spelling, "_ROWS_AT_ONCE", 7)
    monkeypatch.setattr(spelling, "_COLUMNS_AT_ONCE", 5)
    batch = pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
    table = pa.Table.from_batches(spelling._add_agreements([batch]))
    for name in ("part", "first_part", "second_part"):
        table = table.append_column(name, pa.array([0] * len(table)))
    near = Counter(spelling._compare_block(table)["word"].to_pylist())
    assert near == {word: n for word, _, _, _, n, _ in brute_force(counts) if n}


def test_counting_cuts_long_texts_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "_PIECE_BYTES", 10)
    monkeypatch.setattr(spelling, "_KEPT_WORDS", 4)
    texts = [None, "", "Éclair éclair ÉCLAIR éclair", "words words, words" * 9, "über-über_über über" * 3, "12 !? ab ab ab", "one\ttwo ×÷×÷× ×÷×÷×\n×÷×÷×"]
    expected = Counter(re.sub("[A-Z]", lambda x: x[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    got = Counter()
    for batch in spelling._count([pa.RecordBatch.from_pydict({"text": texts})]):
        for row in batch.to_pylist():
            got[row["word"]] += row["n"]
    assert got == expected


def test_only_frequent_long_words_count(spark):
    docs = spark.createDataFrame([("Words words four", 1), ("words four", 1), ("four three three", 1), (None, 1)], "text string, n int")
    assert count_words(docs).collect() == [("words", 3)]


def test_one_edit():
    assert one_edit_apart("abc", "abcd") and one_edit_apart("bcd", "abcd") and one_edit_apart("abc", "abd") and one_edit_apart("", "a")
    assert not any(one_edit_apart(*pair) for pair in [("abc", "abc"), ("abc", "acb"), ("ab", "cad"), ("a", "abc")])


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
