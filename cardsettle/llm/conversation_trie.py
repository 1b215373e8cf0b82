"""Conversations as a trie of their first turns.

A node stands for one sequence of turns with which conversations begin; a trie
shows where they part, and how many words need not be stored or processed twice.

Every turn becomes a digest of all turns up to it, so a conversation is a path of
digests, and conversations sorted by path lie beside those that begin alike. Each
task peels its part of them: from the greatest depth on, conversations that end
there join the nodes left from the depth below, equal ones are merged, and with
their last turn stripped the merged nodes go on to the next depth. Only nodes on the first or
last path of a part can go on in another one. There are at most two such paths for
each task, and they are merged and peeled at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle.llm.staging import staged

WORDS = r"[^\x20\x09-\x0D]+"
DIGEST_BYTES = 16
#: Of a node and all below it: smallest conversation, conversations, children of the node, childless nodes, words saved.
_STATISTICS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = ["node", "parent", "depth", "words", *_STATISTICS, "is_open"]
_NODE_TYPE = "node binary, parent binary, depth long, words long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, is_open boolean"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): for every turn 16 bytes that stand for all turns
    up to it, and its number of words.

    Turns come in the order of ``turn``, nulls first, equal ones in a fixed
    order. Null roles and texts are empty. Rows without a conversation id are
    left out. ``conversations`` (conv_id) adds conversations without turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.char_length(role), F.lit(":"), role, text))
    turn = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORDS)).alias("words"))
    grouped = turns.where("conv_id is not null").select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        grouped = conversations.where("conv_id is not null").select("conv_id").distinct().join(grouped, "conv_id", "left")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for digests in batch.column("digests").to_pylist():
                node, path = b"", []
                for digest in digests or []:
                    node = hashlib.md5(node + digest.encode()).digest()
                    path.append(node)
                paths.append(b"".join(path))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.binary()), batch.column("words")], ["conv_id", "path", "words"])

    parts = grouped.select(F.col("conv_id").cast("long"), F.col("turns.digest").alias("digests"), F.coalesce("turns.words", F.array().cast("array<int>")).alias("words"))
    return parts.mapInArrow(chain, "conv_id long, path binary, words array<int>")


def _peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of conversations that are sorted by path."""
    table = [batch for batch in batches if batch.num_rows]
    if not table:
        return
    table = pa.Table.from_batches(table)
    paths, ids, words = table["path"].to_pylist(), table["conv_id"].to_numpy(), table["words"].to_pylist()
    depths = np.fromiter(map(len, paths), np.int64, len(paths)) // DIGEST_BYTES
    by_depth = np.argsort(depths, kind="stable")
    bounds = np.searchsorted(depths[by_depth], np.arange(depths.max() + 2))
    rows, statistics = np.zeros(0, np.int64), np.zeros((0, len(_STATISTICS)), np.int64)
    for depth in range(depths.max(), -1, -1):
        ended = by_depth[bounds[depth] : bounds[depth + 1]]
        fresh = np.zeros((len(ended), len(_STATISTICS)), np.int64)
        fresh[:, 0], fresh[:, 1] = ids[ended], 1
        rows, statistics = np.append(rows, ended), np.concatenate([statistics, fresh])
        order = np.argsort(rows, kind="stable")
        rows, statistics = rows[order], statistics[order]

        at = slice(max(0, depth - 1) * DIGEST_BYTES, depth * DIGEST_BYTES)
        names = [paths[row][at] for row in rows]
        starts = np.array([i for i, name in enumerate(names) if i == 0 or name != names[i - 1]])
        smallest = np.minimum.reduceat(statistics[:, 0], starts)
        rows, statistics = rows[starts], np.add.reduceat(statistics, starts)
        statistics[:, 0] = smallest
        names = [names[i] for i in starts]
        spoken = np.array([words[row][depth - 1] if depth else 0 for row in rows])
        is_open = np.array([name in (paths[0][at], paths[-1][at]) for name in names])
        closed = ~is_open
        statistics[closed, 3] += statistics[closed, 2] == 0
        statistics[closed, 4] += (statistics[closed, 1] - 1) * spoken[closed]

        above = slice(max(0, depth - 2) * DIGEST_BYTES, max(0, depth - 1) * DIGEST_BYTES)
        parents = [paths[row][above] if depth else None for row in rows]
        columns = [pa.array(names, pa.binary()), pa.array(parents, pa.binary()), pa.array(np.full(len(rows), depth)), pa.array(spoken), *map(pa.array, statistics.T.copy()), pa.array(is_open)]
        yield pa.RecordBatch.from_arrays(columns, _NODE)
        # An open node only makes sure that its parent is there; what it counts follows when it is whole.
        statistics[:, 2] = 1
        statistics[is_open] = np.array([np.iinfo(np.int64).max, 0, 0, 0, 0])


def _merge_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes that several tasks have parts of."""
    nodes = {}
    for batch in batches:
        for row in batch.to_pylist():
            node = nodes.setdefault(row["node"], row)
            if node is not row:
                _add(node, row)
                node["n_children"] += row["n_children"]
    for node in sorted(nodes.values(), key=lambda node: -node["depth"]):
        node["is_open"] = False
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if node["depth"]:
            parent = nodes[node["parent"]]
            _add(parent, node)
            parent["n_children"] += 1
    if nodes:
        yield pa.RecordBatch.from_pylist(list(nodes.values()), pa.schema([(name, pa.binary() if name in ("node", "parent") else pa.bool_() if name == "is_open" else pa.int64()) for name in _NODE]))


def _add(node: dict, other: dict) -> None:
    node["conv_id"] = min(node["conv_id"], other["conv_id"])
    for name in ("n_convs", "n_leaves", "saved_tokens"):
        node[name] += other[name]


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """The nodes of the trie of ``paths``, as ``conversation_paths`` gives them.

    (node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens): a node is named by the digest that ends its path, and by the
    smallest conversation that begins with it; the root's digest is empty.
    ``n_convs`` counts those conversations and ``n_children`` the nodes one turn
    longer. ``n_leaves`` (nodes without children) and ``saved_tokens`` (words of
    its last turn, once for each conversation but one) are sums over the node and all below it.
    Without conversations there are no nodes.
    """
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    peeled = staged(ordered.mapInArrow(_peel, _NODE_TYPE), "peeled-nodes")
    merged = peeled.where("is_open").coalesce(1).mapInArrow(_merge_open, _NODE_TYPE)
    nodes = staged(peeled.where("not is_open").union(merged), "trie-nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
