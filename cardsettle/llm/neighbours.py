"""Nearest neighbours by cosine, found by counting collisions.

Vectors are scaled to length 1 and projected onto random lines; each line keeps
its vectors sorted. For a query, a window around its own projection opens on
every line. Vectors that lie in enough of the windows are compared exactly. The
windows widen (virtual rehashing) until the k-th best vector found is closer
than the radius that the windows stand for (Gan et al., 2012; Huang et al., 2015).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 48
#: A vector within the radius lies in a window with a probability of 68 %; it is
#: compared if it lies in this share of them, which 99 % of such vectors do.
_SHARE = 0.52
_FIRST_RADIUS, _WIDEN = 0.5, 1.5
#: Vectors and queries are compared in blocks of about this many.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4_096


def usable(vector: Column) -> Column:
    """Not null, all components finite, and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Each vector times a power of two, which changes no cosine, so that squares neither overflow nor vanish."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(-1, keepdims=True))[1])


class SortedLines:
    """The vectors of one block, sorted along each random line."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        vectors = scaled(vectors)
        self.ids, self.vectors = ids, vectors
        self.lengths = np.sqrt((vectors * vectors).sum(1))
        self.units = (vectors / self.lengths[:, None]).astype(np.float32)
        self.lines = np.random.default_rng(2012).normal(size=(vectors.shape[1], LINES))
        places = (vectors / self.lengths[:, None]) @ self.lines
        self.order = np.ascontiguousarray(places.argsort(0).T)
        self.places = np.take_along_axis(np.ascontiguousarray(places.T), self.order, 1)

    def cosines(self, rows: np.ndarray, query: np.ndarray, length: float) -> np.ndarray:
        """In double precision, and the same for equal vectors wherever they stand."""
        return (self.vectors[rows] * query).sum(1) / (self.lengths[rows] * length)

    def nearest(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, cosines) of the k nearest but ``own``, nearest first, equal ones by id."""
        query = scaled(query)
        length = np.sqrt((query * query).sum())
        unit = (query / length).astype(np.float32)
        centre = (query / length) @ self.lines
        starts = np.array([np.searchsorted(line, c) for line, c in zip(self.places, centre, strict=True)])
        ends, collisions = starts.copy(), np.zeros(len(self.ids), np.uint8)
        waiting = self.ids != own
        best, cosines, radius = np.zeros(0, np.int64), np.zeros(0), _FIRST_RADIUS
        while True:
            last = radius >= 2
            for i, (line, order) in enumerate(zip(self.places, self.order, strict=True)):
                start, end = np.searchsorted(line, (centre[i] - radius, centre[i] + radius))
                collisions[order[start : starts[i]]] += 1
                collisions[order[ends[i] : end]] += 1
                starts[i], ends[i] = min(start, starts[i]), max(end, ends[i])
            new = np.flatnonzero(waiting if last else waiting & (collisions >= _SHARE * LINES))
            waiting[new] = False
            # Single precision tells which of them can be among the k best.
            rough = self.units[new] @ unit
            if len(new) > k:
                new = new[rough >= np.partition(rough, -k)[-k] - 1e-5]
            best, cosines = np.append(best, new), np.append(cosines, self.cosines(new, query, length))
            first = np.lexsort((self.ids[best], -cosines))[:k]
            best, cosines = best[first], cosines[first]
            distance = np.sqrt(max(0.0, 2 - 2 * cosines[-1])) if len(best) == k else np.inf
            if last or distance <= radius:
                return self.ids[best], cosines
            radius = min(distance, radius * _WIDEN) if distance < np.inf else radius * _WIDEN


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for every row of ``queries`` its ``k``
    nearest rows of ``vectors`` but itself, or all if there are fewer. Both have
    (vec_id, embedding).

    Unusable vectors take no part. Only vectors of one dimension are compared.
    Every block of queries meets every block of vectors in a task of its own,
    and the best of all blocks are merged, so no task grows with the tables.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    queries = queries.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    blocks = -(-vectors.count() // BLOCK_VECTORS) or 1
    query_blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select("vec_id", "embedding", F.size("embedding").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    def search(key: tuple, block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            lines = SortedLines(block["vec_id"].to_numpy(), np.stack(block["embedding"].to_numpy()))
            for own, query in zip(asked["vec_id"], asked["embedding"], strict=True):
                ids, cosines = lines.nearest(own, np.asarray(query), k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": cosines}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["size", "block", "query_block"]
    left = dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(*keys)
    right = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*keys)
    found = left.cogroup(right).applyInPandas(search, f"query_id {id_type}, vec_id {id_type}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
