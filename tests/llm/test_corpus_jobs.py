"""Corpus jobs against brute force on small made-up rows, odd ones included."""

import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit

import corpus_pipeline
from cardsettle.llm import neighbours
from cardsettle.llm.chat import escape, format_conversations, read_turns, unescape
from cardsettle.llm.contamination import find_contamination
from cardsettle.llm.language import identify_languages, sample_languages
from cardsettle.llm.licenses import evaluate, scan_text
from cardsettle.llm.near_duplicates import near_duplicate_groups
from cardsettle.llm.packing import pack, plan_sequences
from cardsettle.llm.quality import isotonic, score_quality
from cardsettle.llm.repeats import remove_repeats
from cardsettle.llm.url_rules import judge_urls

DOCS = "doc_id long, text string, start int, root string"


def sentence(seed: int, n: int) -> str:
    """Made-up words."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("aeioulnrst"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    a, b, passage = sentence(1, 120), sentence(2, 80), sentence(3, 20)
    near = a.split()
    near[60] = "changed"
    texts = [a, a, " ".join(near), b, f"{sentence(4, 30)} {passage}\n{sentence(5, 9)}", f"{passage} {sentence(6, 30)}", None, "", " \t", "one two", "ONE, two!", "x " * 40, "x " * 25, "é ß " * 9, sentence(7, 9000)]
    return [(i, text, i, "other columns with names used inside") for i, text in enumerate(texts)]


def test_repeats_equal_brute_force(spark, rows):
    earliest = {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text, *_ in rows}
    for i, found in words.items():
        for k in range(len(found) - 12):
            earliest.setdefault(tuple(found[k : k + 13]), i)
    got = {row.doc_id: row for row in remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    for i, found in words.items():
        gone = {j for k in range(len(found) - 12) if earliest[tuple(found[k : k + 13])] < i for j in range(k, k + 13)}
        kept = [word for j, word in enumerate(found) if j not in gone]
        assert (got[i].n_words, got[i].n_removed, (got[i].text or "").split()) == (len(found), len(gone), kept)


def test_near_duplicates(spark, rows):
    got = {row.doc_id: row.group_id for row in near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: {1: 0, 2: 0, 10: 9}.get(i, i) for i in range(len(rows))} | {12: got[12]}


def test_edited_copies_of_one_text_stay_together(spark):
    """A third of all rows are copies; some have a line more often than others."""
    original, rng, texts = sentence(20, 300).split(), np.random.default_rng(21), []
    for i in range(40):
        copy = original.copy()
        for at in rng.choice(300, i % 6 + 1, replace=False):
            copy[at] = f"edit{i}at{at}"
        texts += [" ".join(copy + original[:40] * (i % 3)), sentence(100 + i, 50), sentence(200 + i, 50)]
    sets = [{tuple(words[k : k + 5]) for k in range(len(words) - 4)} for words in map(str.split, texts)]
    expected = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = sorted((expected[a], expected[b]), reverse=True)
                expected = [new if root == old else root for root in expected]
    got = dict(near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert [got[i] for i in range(len(texts))] == expected


def test_contamination_equals_brute_force(spark, rows):
    items = [(1, sentence(3, 20)), (2, "Two"), (3, None), (4, "..."), (4, sentence(2, 11))]
    fold = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    windows = defaultdict(set)
    for item, text in items:
        found = fold(text)
        for k in range(max(1, len(found) - 9)) if found else []:
            windows[tuple(found[k : k + 10])].add(str(item))
    got = {row.doc_id: row for row in find_contamination(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text, *_ in rows:
        found, hit, ids = fold(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(found) - len(window) + 1):
                if tuple(found[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    ids |= owners
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(found), len(hit), sorted(ids))


def test_neighbours_over_several_blocks_and_partitions(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 3)
    values = np.random.default_rng(5).normal(size=(300, 8))
    values[100:120] = values[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (950, [0.0] * 8), (951, [float("nan")] * 8), (952, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = defaultdict(list)
    for row in sorted(found, key=lambda row: row["rank"]):
        got[row.query_id].append(row.vec_id)
    lengths, same = np.sqrt((values**2).sum(1)), 0
    assert sorted(got) == list(range(0, 300, 50)) and all(len(ids) == 5 for ids in got.values())
    assert got[0] == [100, 101, 102, 103, 104]
    for q, ids in got.items():
        cosines = (values * values[q]).sum(1) / lengths / lengths[q]
        cosines[q] = -9
        same += len(set(np.lexsort((np.arange(300), -cosines))[:5]) & set(ids))
    assert same >= 0.9 * 30


def test_neighbours_of_very_large_and_small_vectors(spark):
    vectors = [[x * power for x in (1.0, 2.0, 3.0)] for power in (1, 2.0**700, 2.0**-700)] + [[3e-300, 0.0, 0.0], [1e300, 0.0, 1.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table, k=2).orderBy("query_id", "rank").collect()
    assert [row.vec_id for row in got] == [1, 2, 0, 2, 0, 1, 4, 0, 3, 0]
    assert [round(row.score, 9) for row in got] == [1.0] * 7 + [round(14**-0.5, 9), 1.0, round(14**-0.5, 9)]


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = {"http://A.example.NET/en/1": "example.net/en/", "http://example.net/de?x": "net/", "http://example.net": None, "https://b.org/fr/#t": "org/fr/", "http://notnet/": None, "no scheme": None, None: None}
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {row.page_id: (row.rule, row.verdict) for row in got} == {i: (rule, "block" if rule == "net/" else "allow") for i, rule in enumerate(urls.values())}


def test_packing_places_every_piece_once(spark):
    lengths = np.random.default_rng(6).integers(1, 101, 400).tolist() + [7] * 90
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    sequences = defaultdict(list)
    for row in pack(pieces, 100).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert sum(map(len, sequences.values())) == len(lengths)
    assert len(sequences) <= -(-sum(lengths) // 100) + 1
    assert len(plan_sequences(np.zeros(101))) == 0


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<\\s> \\ <\\\\image> [\\/INST]", "", "\n", "<image>"])
def test_chat_round_trip(spark, text):
    """The texts imitate control strings on purpose."""
    assert unescape(escape(text)) == text
    turns = [(1, 0, "user\n\\n", text), (1, 1, "assistant", text), (1, 2, None, None)]
    row = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    assert read_turns(row.text) == [("user\n\\n", text), ("assistant", text), ("", "")]
    assert [unescape(row.text[span.start : span.end]) for span in row.loss] == [text]


def test_licenses():
    found = scan_text("Under CC-BY. cc by! All rights reserved\nSPDX-License-Identifier: MIT OR (GPL-2.0 AND Apache-2.0)")
    assert found["base_labels"] == ["cc-by", "reserved"] and found["places"] == [1, 3, 5]
    assert {"mit", "gpl-2.0"} <= set(found["labels"])
    assert evaluate("MIT OR GPL-3.0")[1] == 1.0 and evaluate("MIT AND GPL-3.0")[1] == 0.5 and evaluate("")[1] is None
    assert scan_text(None)["n_words"] == 0


def test_language_and_quality(spark, rows):
    made_up = [(i, " ".join(["the and of thing" if i % 2 else "der und die schön"] * 20), "en" if i % 2 else "de") for i in range(20)]
    labelled = spark.createDataFrame(made_up, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "the thing and"), (2, "schön und"), (3, None), (4, "12 !?"), (5, "×")], "doc_id long, text string")
    assert {row.doc_id: row.lang_pred for row in identify_languages(asked, labelled).collect()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert {row.lang_pred for row in identify_languages(asked, labelled.limit(0)).collect()} == {"und"}
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(rows))], "doc_id long, quality int")
    scores = [row.score for row in score_quality(spark.createDataFrame(rows, DOCS), labels).collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert isotonic(np.array([1.0, 0.0, 2.0]), np.array([1.0, 1.0, 2.0])).tolist() == [0.5, 0.5, 1.0]


@pytest.fixture()
def made_up_corpus(spark, scratch, monkeypatch):
    """Writes documents (doc_id, text, lang) for the pipeline; the tokenizer knows no word."""
    tokenizer = Tokenizer(WordLevel({"?": 0}, "?"))
    tokenizer.pre_tokenizer = WhitespaceSplit()
    tokenizer.save(f"{scratch}/tokenizer.json")
    monkeypatch.setattr(corpus_pipeline, "default_tokenizer", lambda: f"{scratch}/tokenizer.json")
    spark.createDataFrame([(1, sentence(99, 20))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def write(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        clashing = [f"'extra' AS {name}" for name in ("score", "kept", "lang_pred", "a", "b", "root", "group_id")]
        docs.selectExpr("*", "'made up' AS source", "char_length(text) AS n_chars", *clashing).write.parquet(f"{scratch}/documents.parquet")
        return scratch

    return write


def test_pipeline_keeps_rows_with_missing_and_repeated_ids(spark, made_up_corpus):
    texts = [sentence(50 + i, 30 + i) for i in range(7)]
    ids = [1, 2, 2, 3, 3, None, None]
    rows = [(i, text, "en") for i, text in zip(ids, texts, strict=True)]
    copies = [rows[1], rows[1], (None, texts[0], "en"), (None, texts[5], "en"), (2, f"{sentence(80, 9)} {sentence(99, 20)}", "en"), (None, "12 !?", "en")]
    packed = corpus_pipeline.run(spark, made_up_corpus(rows + copies)).collect()
    assert sorted((row.length, row.doc_id) for row in packed) == [(31 + i, doc_id) for i, doc_id in enumerate(ids)]
    assert len({row.row_key for row in packed}) == len(rows)


def test_documents_without_any_label_are_kept(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "été", None), (3, "12 !?", None), (4, None, None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_identified_languages(spark, docs, "").collect()
    assert [(row.doc_id, row.lang) for row in kept] == [(1, None), (2, None)]


def test_language_samples_come_from_many_documents(spark):
    short = [(i, f"short{i}x", "a") for i in range(500)]
    long = [(i, f"long{i}x " * 20_000, "b") for i in range(80)]
    samples = sample_languages(spark.createDataFrame([*short, *long, (900, "one " * 9_000, "c")], "doc_id long, text string, lang string"))
    assert len(set(samples["a"].split())) == 500
    assert len(set(re.findall(rb"long\d+x", samples["b"]))) >= 39
    assert all(len(samples[lang]) < 42_000 for lang in samples) and len(samples["c"]) >= 36_000


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    assert remove_repeats(docs).count() == near_duplicate_groups(docs).count() == find_contamination(docs, items).count() == 0
    assert score_quality(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
