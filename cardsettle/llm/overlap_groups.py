"""Documents whose sets of three-word shingles agree almost entirely.

Two documents link if the Jaccard similarity of their sets reaches a threshold.
Shingles are dealt into groups by a hash, and a document is a point whose
coordinates are its number of shingles in each group. Two documents can't have
more shingles of a group in common than the smaller of both numbers, so the sum of
the smaller coordinates bounds what they share.

The points are held in an R-tree: pages of points that lie together, each with the
box around them, and nodes over pages with the boxes around those. The join walks
down from the root with pairs of nodes, drops pairs whose boxes lie too far apart,
and compares the points of the pages that remain. Pairs that pass are verified on
their texts.

In a large group of copies nearly all pairs pass. First every document is therefore compared
only with the most central one among its candidates; what this links needs no further
comparison. All other pairs follow.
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
from cardsettle.llm.words import byte_codes, find_words, mix, span_hashes, text_blocks

SHINGLE_WORDS = 3
MIN_PERCENT = 90
#: Words are what stands between ASCII white space, compared without case of A-Z.
WORDS = byte_codes({32, *range(9, 14)}, True)
#: A point has the size of the set, its shingles grouped by their first word, which tell
#: languages and topics apart, and by all their words, which tell edited copies apart. Of
#: the latter groups, a power of two, there are more for larger sets, one for 8 shingles or so.
FIRST_WORD_GROUPS, MIN_SHINGLE_GROUPS, GROUP_SHINGLES = 8, 64, 8
_BOX = 1 + FIRST_WORD_GROUPS
#: Size of a page of points, and of a node above.
PAGE_BYTES, NODE_BYTES = 1 << 22, 1 << 15
_ROWS_AT_ONCE, _COLUMNS_AT_ONCE, _COUNTS_AT_ONCE = 128, 1 << 12, 1 << 22


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row, distinct shingles in order, hash of the first word of each) for every
    text with words; a text of fewer than three words is one shingle."""
    for row, data, offsets in text_blocks(texts):
        words = find_words(data, offsets, WORDS)
        ends = np.minimum(np.arange(len(words.hashes)) + SHINGLE_WORDS, np.repeat(words.offsets[1:], np.diff(words.offsets)))
        every = span_hashes(words.hashes, np.arange(len(words.hashes)), ends)
        for i, (lo, hi) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True)):
            if hi > lo:
                distinct, at = np.unique(every[lo : max(lo + 1, hi - SHINGLE_WORDS + 1)], return_index=True)
                yield row + i, distinct, words.hashes[lo + at]


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, points, places = [0] * batch.num_rows, *([None] * batch.num_rows for _ in range(3))
        for row, distinct, first_words in shingle_sets(batch.column("text")):
            by_word = np.bincount((mix(first_words) % np.uint64(FIRST_WORD_GROUPS)).astype(np.int64), minlength=FIRST_WORD_GROUPS)
            groups = max(MIN_SHINGLE_GROUPS, 1 << (len(distinct) // GROUP_SHINGLES).bit_length())
            by_shingle = np.bincount((distinct % np.uint64(groups)).astype(np.int64), minlength=groups)
            sizes[row] = len(distinct)
            digests[row] = hashlib.blake2b(distinct.tobytes(), digest_size=16).digest()
            points[row] = np.concatenate([[len(distinct)], by_word, by_shingle]).astype(np.uint32).tobytes()
            places[row] = [groups, int(8 * np.log(len(distinct))), *(16 * by_word // len(distinct)).tolist()]
        columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(points, pa.binary()), pa.array(places, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "digest", "point", "place"])


def _packed(entries: DataFrame, capacity: int) -> DataFrame:
    """Entries (id, low, high, root) in their order, as nodes of up to ``capacity`` bytes.

    low and high are the corners of an entry's box; points have only ``low``. A node
    has the entries' ids and roots, their corners as matrices, and its own box."""
    kind = entries.schema["id"].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if held and (size + len(row["low"]) > capacity or len(row["low"]) != len(held[0]["low"])):
                    yield node(held, batch.schema)
                    held, size = [], 0
                held.append(row)
                size += len(row["low"])
        if held:
            yield node(held, batch.schema)

    def node(held: list[dict], schema: pa.Schema) -> pa.RecordBatch:
        lows, highs = (np.frombuffer(b"".join(row[name] or b"" for row in held), np.uint32) for name in ("low", "high"))
        low, every = lows.reshape(len(held), -1)[:, :_BOX].min(0), highs if len(highs) else lows
        corners = [pa.array([corner.tobytes()], pa.binary()) for corner in (lows, highs, low, every.reshape(len(held), -1)[:, :_BOX].max(0))]
        lists = [pa.array([[row[name] for row in held]], pa.list_(schema.field(name).type)) for name in ("id", "root")]
        return pa.RecordBatch.from_arrays([*lists, *corners], ["ids", "roots", "lows", "highs", "low", "high"])

    nodes = entries.select("id", "root", "low", "high").mapInArrow(pack, f"ids array<{kind.simpleString()}>, roots array<long>, lows binary, highs binary, low binary, high binary")
    return staged(nodes.select(F.monotonically_increasing_id().alias("node"), "*"), "tree-nodes")


def _box_pairs(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which boxes can hold points that link; ``a`` and ``b`` are (low, high) matrices.

    The smaller coordinates of two points sum up to half of what is left of both sizes
    after taking away their distance, which is at least that of the boxes."""
    (low_a, high_a), (low_b, high_b) = (tuple(side.astype(np.int64) for side in corners) for corners in (a, b))
    apart = np.zeros((len(low_a), len(low_b)), np.int64)
    for k in range(1, _BOX):
        apart += np.maximum(0, np.maximum(low_a[:, None, k] - high_b[None, :, k], low_b[None, :, k] - high_a[:, None, k]))
    near = (100 + percent) * apart <= (100 - percent) * (high_a[:, None, 0] + high_b[None, :, 0])
    return near & (100 * high_a[:, None, 0] >= percent * low_b[None, :, 0]) & (100 * high_b[None, :, 0] >= percent * low_a[:, None, 0])


def _shared(a: np.ndarray, b: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which rows of two matrices have smaller coordinates that sum up to ``least``."""
    total = np.zeros((len(a), len(b)), a.dtype)
    for k in range(a.shape[1]):
        total += np.minimum(a[:, None, k], b[None, :, k])
    return total >= least


def _fold(counts: np.ndarray, groups: int) -> np.ndarray:
    """The same counts in fewer groups."""
    return counts.reshape(len(counts), -1, groups).sum(1)


def point_pairs(a: np.ndarray, b: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and ``b`` whose points can link, some rows of ``a`` at a time."""
    order_a, order_b = np.argsort(a[:, 0], kind="stable"), np.argsort(b[:, 0], kind="stable")
    sizes_a, sizes_b = a[order_a, 0].astype(np.int64), b[order_b, 0].astype(np.int64)
    kind, groups = np.uint16 if max(sizes_a[-1], sizes_b[-1]) < 1 << 16 else np.uint32, min(a.shape[1], b.shape[1]) - _BOX
    (words_a, a), (words_b, b) = ((x[order, 1:_BOX].astype(kind), _fold(x[order, _BOX:], groups).astype(kind)) for x, order in ((a, order_a), (b, order_b)))
    for lo in range(0, len(a), _ROWS_AT_ONCE):
        sizes = sizes_a[lo : lo + _ROWS_AT_ONCE]
        begin, end = np.searchsorted(100 * sizes_b, percent * sizes[0]), np.searchsorted(percent * sizes_b, 100 * sizes[-1], "right")
        rows, columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for left in range(begin, end, _COLUMNS_AT_ONCE):
            right = min(left + _COLUMNS_AT_ONCE, end)
            least = -(-percent * (sizes[:, None] + sizes_b[None, left:right]) // (100 + percent))
            i, j = np.nonzero(_shared(words_a[lo : lo + _ROWS_AT_ONCE], words_b[left:right], least))
            for k in range(0, len(i), step := max(1, _COUNTS_AT_ONCE // groups)):
                x, y = i[k : k + step], j[k : k + step]
                enough = np.minimum(a[lo + x], b[left + y]).sum(1, dtype=np.int64) >= least[x, y]
                rows.append(x[enough] + lo)
                columns.append(y[enough] + left)
        yield order_a[np.concatenate(rows)], order_b[np.concatenate(columns)]


def most_central(i: np.ndarray, j: np.ndarray, done: np.ndarray) -> np.ndarray:
    """Pairs among (i, j) that give each i, and each j not yet ``done``, the partner with the most pairs."""
    chosen = []
    for own, other, wanted in ((i, j, None), (j, i, ~done)):
        order = np.argsort(np.bincount(other)[other], kind="stable")
        best = np.zeros(own.max() + 1, np.int64)
        best[own[order]] = order
        found = np.unique(own)
        chosen.append(best[found if wanted is None else found[wanted[found]]])
    done[j] = True
    return np.unique(np.concatenate(chosen))


def _with_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``pairs`` (a, b) of nodes with what is in both."""
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), *(F.col(name).alias(f"{name}_{side}") for name in ("ids", "roots", "lows", "highs"))), side)
    return pairs


def _matrix(batch: pa.RecordBatch, name: str, side: str, row: int) -> np.ndarray:
    entries = len(batch.column(f"ids_{side}")[row].values)
    return np.frombuffer(batch.column(f"{name}_{side}")[row].as_py(), np.uint32).reshape(entries, -1)


def _entry_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of entries whose boxes are near enough, from pairs of their nodes."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                boxes_a, boxes_b = ((_matrix(batch, "lows", side, row), _matrix(batch, "highs", side, row)) for side in "ab")
                near = _box_pairs(boxes_a, boxes_b, percent)
                if batch.column("a")[row] == batch.column("b")[row]:
                    near = np.triu(near)
                i, j = map(pa.array, np.nonzero(near))
                yield pa.RecordBatch.from_arrays([batch.column("ids_a")[row].values.take(i), batch.column("ids_b")[row].values.take(j)], ["a", "b"])

    return _with_nodes(pairs, nodes).mapInArrow(compare, "a long, b long")


def _linkable_pairs(pairs: DataFrame, pages: DataFrame, percent: int, central_only: bool) -> DataFrame:
    """Pairs (a, b) of ids whose points can link, from pairs of their pages."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                points_a, points_b = (_matrix(batch, "lows", side, row) for side in "ab")
                roots_a, roots_b = (np.asarray(batch.column(f"roots_{side}")[row].values) for side in "ab")
                ids_a, ids_b = (batch.column(f"ids_{side}")[row].values for side in "ab")
                one_page = batch.column("a")[row] == batch.column("b")[row]
                done = np.zeros(len(ids_b), bool)
                for i, j in point_pairs(points_a, points_b, percent):
                    wanted = roots_a[i] != roots_b[j]
                    if one_page:
                        wanted &= i < j
                    i, j = i[wanted], j[wanted]
                    if central_only and len(i):
                        best = most_central(i, j, done)
                        i, j = i[best], j[best]
                    yield pa.RecordBatch.from_arrays([ids_a.take(pa.array(i)), ids_b.take(pa.array(j))], ["a", "b"])

    kind = pages.schema["ids"].dataType.elementType.simpleString()
    return _with_nodes(pairs, pages).mapInArrow(compare, f"a {kind}, b {kind}")


def candidate_pairs(points: DataFrame, percent: int, central_only: bool) -> DataFrame:
    """Pairs (a, b) among ``points`` (doc_id, point, place, root) that can link and have
    different roots; with ``central_only`` at least one for every point that has any."""
    ordered = points.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    levels = [_packed(ordered.select(F.col("doc_id").alias("id"), "root", F.col("point").alias("low"), F.lit(None).cast("binary").alias("high")), PAGE_BYTES)]
    while len(levels) == 1 or levels[-1].count() > 1:
        below = levels[-1].select(F.col("node").alias("id"), F.lit(0).cast("long").alias("root"), "low", "high")
        levels.append(_packed(below.coalesce(1).sortWithinPartitions("id"), NODE_BYTES))
    pairs = levels[-1].select(F.col("node").alias("a"), F.col("node").alias("b"))
    for nodes in reversed(levels[1:]):
        pairs = staged(_entry_pairs(pairs, nodes, percent), "node-pairs")
    found = _linkable_pairs(pairs, levels[0], percent, central_only)
    return staged(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "candidates")


def linked_pairs(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose texts are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            for (row, a, _), (_, b, _) in zip(shingle_sets(batch.column("text")), shingle_sets(batch.column("other_text")), strict=True):
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked[row] = 100 * common >= percent * (len(a) + len(b) - common)
            kept = pa.array(np.flatnonzero(linked))
            yield pa.RecordBatch.from_arrays([batch.column("a").take(kept), batch.column("b").take(kept)], ["a", "b"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    first, second = docs.select(F.col("doc_id").alias("a"), "text"), docs.select(F.col("doc_id").alias("b"), F.col("text").alias("other_text"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text", "other_text").mapInArrow(verify, f"a {id_type}, b {id_type}")


def overlap_groups(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``: the size of its
    set, and the smallest id that links lead to.

    A pair links if the sets have ``percent`` of 100 of their shingles in common.
    Documents without words (null, empty, white space) have empty sets and link with
    nothing, nor do rows without an id. Links of rows that share an id are those of
    the id. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sets = staged(docs.mapInArrow(_points, f"doc_id {id_type}, n_shingles long, digest binary, point binary, place array<int>"), "points")
    # Equal sets need no comparison: the first document stands for all that have one.
    known = sets.where("doc_id is not null and digest is not null")
    firsts = staged(known.groupBy("digest").agg(F.min("doc_id").alias("a")), "first-copies")
    copies = known.select("digest", "doc_id").join(firsts, "digest").select("a", F.col("doc_id").alias("b")).where("a != b")
    single = known.join(firsts, (known.digest == firsts.digest) & (known.doc_id == firsts.a)).select("doc_id", "point", "place").distinct()

    single = single.withColumn("root", F.xxhash64("doc_id"))
    central = candidate_pairs(single, percent, central_only=True)
    # Only documents that had a candidate can have more, so no other texts are read again.
    tried = staged(central.select(F.col("a").alias("doc_id")).union(central.select("b")).distinct(), "tried")
    texts = staged(docs.join(tried, "doc_id"), "texts")
    linked = staged(linked_pairs(central, texts, percent), "linked")
    roots = tried.join(connected_components(linked), F.col("doc_id") == F.col("node"), "left").select("doc_id", F.xxhash64(F.coalesce("root", "doc_id")).alias("root"))
    rest = candidate_pairs(single.drop("root").join(roots, "doc_id"), percent, central_only=False).join(central, ["a", "b"], "left_anti")
    roots = connected_components(linked.union(linked_pairs(rest, texts, percent)).union(copies))
    return sets.join(roots, F.col("doc_id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
