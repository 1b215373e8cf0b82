"""Groups of near-identical documents.

A document is the set of its five-word shingles, and two are similar as far as
their sets agree (Jaccard). To find candidates, shingles are weighted by IDF,
and improved consistent weighted sampling (Ioffe, 2010) draws them so that two
documents draw the same one with a probability equal to their weighted Jaccard
similarity. The draws are cut into bands; documents that agree on a band are
candidates, and a pair links only if its exact similarity, without weights,
reaches the threshold. A group is what links connect.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle.llm.components import connected_components
from cardsettle.llm.staging import staged
from cardsettle.llm.words import FOLDED_WORDS, find_words, mix, span_hashes, text_blocks

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: A unique shingle weighs so many times as much as one that all documents have. Edits make
#: unique shingles, so without a bound the copies of a large group would seem unlike.
WEIGHT_RATIO = 1.2
#: A pair at the threshold has a weighted similarity w of 0.8 / (0.8 + 0.2 * WEIGHT_RATIO) = 0.77
#: at least and is missed with a probability of (1 - w^4)^14, or 0.2 %.
BANDS, BAND_ROWS = 14, 4
#: Shingles share this many document counters, so the table of counts has one size for any corpus.
COUNTERS = 1 << 18
_DRAWS = 1 << 14
_ROWS_AT_ONCE = 4096


def _shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row, word hashes, distinct shingles) of every text with words; a text of
    fewer than five words is one shingle."""
    for row, data, offsets in text_blocks(texts):
        words = find_words(data, offsets, FOLDED_WORDS)
        ends = np.minimum(np.arange(len(words.hashes)) + SHINGLE_WORDS, np.repeat(words.offsets[1:], np.diff(words.offsets)))
        every = span_hashes(words.hashes, np.arange(len(words.hashes)), ends)
        for i, (lo, hi) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True)):
            if hi > lo:
                yield row + i, words.hashes[lo:hi], np.unique(every[lo : max(lo + 1, hi - SHINGLE_WORDS + 1)])


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for _, _, distinct in _shingles(batch.column("text")):
            np.add.at(counts, distinct % np.uint64(COUNTERS), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "documents"])


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """ln((1 + N) / (1 + n)) per counter, brought to the range from 1 to
    ``WEIGHT_RATIO``. n are the documents counted above the typical counter:
    what remains are shingles that many share."""
    sums = docs.select("text").mapInArrow(_count_documents, "counter long, documents long").groupBy("counter").agg(F.sum("documents").alias("documents")).toArrow()
    counts = np.zeros(COUNTERS)
    counts[np.asarray(sums["counter"])] = np.asarray(sums["documents"])
    typical = np.median(counts)
    shared = np.where(counts > typical + 6 * np.sqrt(typical) + 1, counts - typical, 1.0)
    total = max(shared.max(), docs.count(), 2)
    return (1 + (WEIGHT_RATIO - 1) * np.log((1 + total) / (1 + shared)) / np.log((1 + total) / 2)).astype(np.float32)


class WeightedSampler:
    """Consistent weighted samples of shingles, in logarithms.

    The random values of a shingle and draw come from one table of (r, ln c,
    beta), at a place that a hash of both chooses.
    """

    def __init__(self, weights: np.ndarray):
        self.log_weights = np.log(weights)
        rng = np.random.default_rng(20100101)
        self.r = rng.gamma(2.0, 1.0, _DRAWS).astype(np.float32)
        self.log_c = np.log(rng.gamma(2.0, 1.0, _DRAWS)).astype(np.float32)
        self.beta = rng.random(_DRAWS, np.float32)
        self.factors = rng.integers(1, 1 << 63, BANDS * BAND_ROWS, np.uint64) | np.uint64(1)

    def band_keys(self, distinct: np.ndarray) -> np.ndarray:
        log_weights = self.log_weights[distinct % np.uint64(COUNTERS)][:, None]
        best = np.full(len(self.factors), np.inf, np.float32)
        drawn = np.zeros(len(self.factors), np.uint64)
        draws = np.arange(len(self.factors))
        for lo in range(0, len(distinct), _ROWS_AT_ONCE):
            part = distinct[lo : lo + _ROWS_AT_ONCE]
            place = (part[:, None] * self.factors) >> np.uint64(64 - 14)
            r = self.r[place]
            t = np.floor(log_weights[lo : lo + _ROWS_AT_ONCE] / r + self.beta[place])
            log_a = self.log_c[place] - r * (t - self.beta[place] + 1)
            first = log_a.argmin(0)
            low = log_a[first, draws]
            names = mix(part[first] + mix(t[first, draws].astype(np.int64).view(np.uint64)))
            drawn = np.where(low < best, names, drawn)
            best = np.minimum(best, low)
        keys = np.zeros(BANDS, np.uint64)
        for column in drawn.reshape(BANDS, BAND_ROWS).T:
            keys = mix(keys + column)
        return mix(keys + np.arange(BANDS, dtype=np.uint64))


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def _link(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with their exact similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, other = np.zeros(batch.num_rows), _shingles(batch.column("other_text"))
            for (row, _, a), (_, _, b) in zip(_shingles(batch.column("text")), other, strict=True):
                found[row] = _similarity(a, b)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found)], ["a", "b", "similarity"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    first = docs.select(F.col("doc_id").alias("a"), "text")
    second = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("other_text"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text", "other_text").mapInArrow(compare, f"a {id_type}, b {id_type}, similarity double")


def _rooted(members: DataFrame, linked: DataFrame) -> DataFrame:
    """``members`` (doc_id, band) with the root that ``linked`` gives them so far."""
    roots = connected_components(linked)
    return staged(members.join(roots, F.col("doc_id") == F.col("node"), "left").select("doc_id", "band", F.coalesce("root", "doc_id").alias("root")), "rooted")


def _undecided_pairs(rooted: DataFrame, docs: DataFrame, sampler, min_similarity: float) -> DataFrame:
    """Pairs (a, b) that share a rare shingle, among documents whose band still
    holds several roots.

    With shingles in one order, from rare to frequent, two documents that are
    similar enough share one of those that come first in both: the rest are too
    few. Documents that only have a frequent passage in common don't. From their
    first common shingle on, both must also have enough shingles for the
    similarity; copies that differ in too many places of their own don't.
    """

    def rare_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, rests, totals = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for row, _, distinct in _shingles(batch.column("text")):
                order = np.lexsort((distinct, -sampler.value.log_weights[distinct % np.uint64(COUNTERS)]))
                rest = np.arange(len(distinct), 0, -1)
                near = rest >= min_similarity * len(distinct) * (1 - 1e-6)
                rows.append(np.full(near.sum(), row))
                found.append(distinct[order[near]])
                rests.append(rest[near])
                totals.append(np.full(near.sum(), len(distinct)))
            rows = pa.array(np.concatenate(rows))
            columns = [np.concatenate(found).view(np.int64), np.concatenate(rests), np.concatenate(totals)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), batch.column("root").take(rows), *map(pa.array, columns)], ["doc_id", "root", "shingle", "rest", "total"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    mixed = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    open_docs = rooted.join(staged(mixed, "mixed-bands"), "band").select("doc_id", "root").distinct()
    rare = docs.join(open_docs, "doc_id").select("doc_id", "root", "text").mapInArrow(rare_shingles, f"doc_id {id_type}, root {id_type}, shingle long, rest long, total long")
    rare = staged(rare, "rare-shingles")
    # Within the largest root of a shingle nothing is open, so only the others look for partners.
    shared = rare.groupBy("shingle", "root").agg(F.count("*").alias("n")).groupBy("shingle").agg(F.max(F.struct("n", "root")).alias("main"), F.count("*").alias("roots"))
    shared = staged(shared.where("roots > 1").select("shingle", F.col("main.root").alias("main")), "shared-shingles")
    apart = rare.join(shared, "shingle").where("root != main").select("shingle", F.col("doc_id").alias("a"), F.col("root").alias("root_a"), F.col("rest").alias("rest_a"), F.col("total").alias("total_a"))
    others = rare.select("shingle", F.col("doc_id").alias("b"), F.col("root").alias("root_b"), "rest", "total")
    least = min_similarity / (1 + min_similarity) * (1 - 1e-6)
    pairs = apart.join(others, "shingle").where("root_a != root_b").where(F.least("rest", "rest_a") >= least * (F.col("total") + F.col("total_a")))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, group_id): for every distinct id, the smallest id of its group.

    Words are compared without case or punctuation. Documents without words
    (null, empty, symbols only) are groups of their own, and so are rows
    without an id, whose group is null. Of rows that repeat an id, any may
    stand for it. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sampler = docs.sparkSession.sparkContext.broadcast(WeightedSampler(shingle_weights(docs)))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, digests, keys = [], [], []
            for row, hashes, distinct in _shingles(batch.column("text")):
                rows.append(row)
                digests.append(hashlib.sha256(hashes.tobytes()).digest())
                keys.append(sampler.value.band_keys(distinct).view(np.int64))
            keys = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * BANDS, np.concatenate(keys) if keys else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(digests, pa.binary()), keys], ["doc_id", "digest", "bands"])

    known = docs.where("doc_id is not null")
    signed = staged(known.mapInArrow(sign, f"doc_id {id_type}, digest binary, bands array<long>"), "signatures")

    # Equal word sequences need no comparison: the first of them stands for all.
    first_copies = staged(signed.groupBy("digest").agg(F.min("doc_id").alias("a")), "first-copies")
    copies = signed.join(first_copies, "digest").select("a", F.col("doc_id").alias("b")).where("a != b")

    single = first_copies.select(F.col("a").alias("doc_id")).join(signed, "doc_id")
    members = staged(single.select("doc_id", F.explode("bands").alias("band")).distinct(), "bands")
    leaders = members.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    leaders = staged(leaders.drop("n"), "leaders")
    pairs = members.join(leaders, "band").where("doc_id != leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b"))
    linked = staged(_link(pairs.distinct(), known).where(F.col("similarity") >= min_similarity).select("a", "b"), "linked")

    # Members unlike their band's leader may still be like one another. Copies of
    # one original are mostly like the original, which has the most links.
    rooted = _rooted(members, linked)
    links = linked.select("a").union(linked.select("b")).groupBy("a").agg(F.count("*").alias("n"))
    hubs = rooted.join(links, F.col("doc_id") == F.col("a")).groupBy("band").agg(F.max(F.struct("n", "doc_id", "root")).alias("hub"))
    pairs = rooted.join(staged(hubs, "hubs"), "band").where("root != hub.root").select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b"))
    linked = staged(linked.union(_link(pairs.distinct(), known).where(F.col("similarity") >= min_similarity).select("a", "b")), "linked")

    pairs = staged(_undecided_pairs(_rooted(members, linked), known, sampler, min_similarity), "undecided")
    linked = linked.union(_link(pairs, known).where(F.col("similarity") >= min_similarity).select("a", "b"))
    roots = connected_components(linked.union(copies))
    return docs.select("doc_id").distinct().join(roots, F.col("doc_id") == F.col("node"), "left").select("doc_id", F.coalesce("root", "doc_id").alias("group_id"))
