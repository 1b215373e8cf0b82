"""Quality scores for documents.

A document is described by a few statistics of its text. Random Fourier
features (Rahimi and Recht, 2007) turn a ridge regression on them into an
approximate Gaussian-kernel machine. Its normal equations are sums over rows, so
each task adds up its own part and Spark adds up the parts. Isotonic regression
on labelled rows that the fit didn't see turns the machine's values into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle.llm.staging import staged
from cardsettle.llm.words import SPACED_WORDS, find_words, text_blocks

FEATURES = 192
_WIDTH, _RIDGE = 3.0, 1e-3
#: Values are calibrated in so many steps between -0.5 and 1.5.
_STEPS = 400
#: Classes of bytes whose shares are statistics.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:?'\"()-", b"!", b"#$%&*+/<=>@[\\]^_`{|}~", b" \t", b"\n\r", bytes(range(128, 256))]
STATISTICS = len(_CLASSES) + 6


def describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text."""
    sizes = np.maximum(np.diff(offsets), 1)
    kind = np.zeros(256, np.uint8)
    for i, members in enumerate(_CLASSES):
        kind[list(members)] = i + 1
    text = np.repeat(np.arange(len(sizes)), np.diff(offsets))
    shares = np.bincount(text * (len(_CLASSES) + 1) + kind[data], minlength=len(sizes) * (len(_CLASSES) + 1)).reshape(len(sizes), -1)[:, 1:] / sizes[:, None]
    words = find_words(data, offsets, SPACED_WORDS)
    counts = np.diff(words.offsets)
    n = np.maximum(counts, 1)
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((words.hashes, owner))
    new = np.append(True, (np.diff(words.hashes[order]) != 0) | (np.diff(owner[order]) != 0))[: len(order)]
    same_as_next = np.append((words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1]), False)[: len(owner)]
    length = words.ends - words.starts
    mean = np.bincount(owner, length, len(n)) / n
    spread = np.sqrt(np.maximum(np.bincount(owner, length.astype(float) ** 2, len(n)) / n - mean**2, 0))
    distinct = np.bincount(owner[order][new], minlength=len(n)) / n
    # Repetition is rated against what texts of this length usually repeat.
    usual = np.minimum(1, (1 + n / 300.0) ** -0.35)
    return np.column_stack([np.sqrt(shares), np.log1p(counts), mean / 5, spread / 5, distinct, distinct / usual, np.sqrt(np.bincount(owner, same_as_next, len(n)) / n)])


def _describe_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column("text")):
            rows = describe(data, offsets)
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * STATISTICS, rows.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(rows)), lists], ["doc_id", "statistics"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, STATISTICS)


class Features:
    """Cosines of random projections of the standardised statistics, and a constant."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        rng = np.random.default_rng(2007)
        self.mean, self.deviation = mean, np.maximum(deviation, 1e-6)
        self.directions = rng.normal(0, 1 / _WIDTH, (STATISTICS, FEATURES))
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        standard = np.clip((statistics - self.mean) / self.deviation, -6, 6)
        return np.column_stack([np.cos(standard @ self.directions + self.phases) * np.sqrt(2 / FEATURES), np.ones(len(statistics))])


def _fit_ridge(rows: DataFrame, features: Features) -> np.ndarray:
    """Weights from X'X and X'y, which every task sums over its own rows."""
    size = FEATURES + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            x = features(_matrix(batch.column("statistics")))
            sums += x.T @ np.column_stack([x, np.asarray(batch.column("label"))])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size, dtype=np.int32)), pa.array(sums.ravel())], ["cell", "part"])

    table = rows.select("statistics", F.col("label").cast("double").alias("label")).mapInArrow(add_up, "cell int, part double").groupBy("cell").agg(F.sum("part").alias("part")).toArrow()
    sums = np.zeros(size * (size + 1))
    sums[np.asarray(table["cell"])] = np.asarray(table["part"])
    sums = sums.reshape(size, size + 1)
    return np.linalg.solve(sums[:, :size] + _RIDGE * max(1.0, sums[-1, size - 1]) * np.eye(size) / size, sums[:, size])


def isotonic(positive: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The non-decreasing shares that fit ``positive`` of ``total`` per step best."""
    blocks: list[list[float]] = []
    for p, n in zip(positive, total, strict=True):
        blocks.append([p, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            p, n, steps = blocks.pop()
            blocks[-1] = [blocks[-1][0] + p, blocks[-1][1] + n, blocks[-1][2] + steps]
    return np.concatenate([np.full(int(steps), p / n) for p, n, steps in blocks])


def score_quality(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text): how likely its
    quality is 1, by the rows of ``labelled`` (doc_id, quality) that ``docs`` has.

    Null texts are scored as empty ones. Labels that are null or neither 0 nor
    1 are left out; without any label every score is 0.5.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = staged(docs.select("doc_id", "text").mapInArrow(_describe_texts, f"doc_id {id_type}, statistics array<double>"), "statistics")
    known = described.join(labelled.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label")), "doc_id")
    known = staged(known.withColumn("to_calibrate", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0), "labelled")
    moments = [f(F.col("statistics")[i]) for i in range(STATISTICS) for f in (F.avg, F.stddev_pop)]
    moments = np.array([x or 0.0 for x in known.agg(*moments).first()]).reshape(-1, 2)
    features = Features(moments[:, 0], moments[:, 1])
    weights = _fit_ridge(known.where("not to_calibrate"), features)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = features(_matrix(batch.column("statistics"))) @ weights
            step = np.clip((value + 0.5) / 2 * _STEPS, 0, _STEPS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(step)], ["key", "step"])

    steps = known.where("to_calibrate").select("label", "statistics").mapInArrow(evaluate, "key int, step int").groupBy("step").agg(F.sum("key"), F.count("*")).collect()
    # Half an observation of either label, spread over all steps, keeps empty steps defined.
    positive, total = np.linspace(0, 1, _STEPS) / _STEPS, np.full(_STEPS, 1 / _STEPS)
    for step, good, n in steps:
        positive[step] += good
        total[step] += n
    calibrated = isotonic(positive, total) if steps else np.full(_STEPS, 0.5)
    table = F.array(*(F.lit(float(x)) for x in calibrated))
    scored = described.select("doc_id", "statistics").mapInArrow(evaluate, f"key {id_type}, step int")
    return scored.select(F.col("key").alias("doc_id"), table[F.col("step")].alias("score"))
