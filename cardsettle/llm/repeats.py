"""Removal of passages that an earlier document already has.

A passage counts when ``WINDOW_WORDS`` consecutive words of a document also
start somewhere in a document with a smaller id. Every word such a window
covers is removed.

The search works by recompression. Each text is parsed in rounds: neighbouring
symbols are paired and the pair gets a new name, so the text becomes shorter.
Which symbols pair depends on their names alone, and a name is a hash of what
it stands for, so all tasks give the same names without a shared dictionary.
Equal passages therefore share the symbols of their interior, wherever they
stand. Two rounds are what a window of 13 words allows: the parse of its seven
middle words then depends on nothing outside the window. (Runs of one word keep
single symbols: to name a whole run would take words outside the window.) Each
window is represented by one interior symbol; only windows whose symbol, named
together with three words on either side, occurs in several documents are
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle.llm.staging import discard, staged
from cardsettle.llm.words import SPACED_WORDS, Words, find_words, mix, span_hashes, text_blocks

WINDOW_WORDS = 13
#: Rounds of pairing, and the words at either end of a window whose parse may depend on other words.
ROUNDS, EDGE = 2, 3


def paired_symbols(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(first word, name) of the symbols after all rounds."""
    first, names = np.arange(len(words.hashes)), words.hashes
    for level in range(ROUNDS):
        if len(names) < 2:
            break
        right = (mix(names + np.uint64(level)) & np.uint64(1)).astype(bool)
        begins_text = np.zeros(len(words.hashes) + 1, bool)
        begins_text[words.offsets] = True
        pairs = np.append(~right[:-1] & right[1:] & ~begins_text[first[1:]], False)
        following = np.append(names[1:], names[:1])
        names = np.where(pairs, mix(names * np.uint64(3) + mix(following)), names)
        kept = np.append(True, ~pairs[:-1])
        first, names = first[kept], names[kept]
    return first, names


def window_anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(first words of all windows, word at which the symbol of each begins):
    the smallest-named symbol that begins in the window's middle, the leftmost
    of equals."""
    windows = words.window_starts(WINDOW_WORDS)
    rank = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    first, names = paired_symbols(words)
    rank[first] = mix(names) >> np.uint64(1)
    best, anchor = rank[windows + EDGE], windows + EDGE
    for i in range(EDGE + 1, WINDOW_WORDS - EDGE):
        other = rank[windows + i]
        better = other < best
        best, anchor = np.where(better, other, best), np.where(better, windows + i, anchor)
    return windows, anchor


def _column(batch: pa.RecordBatch, name: str, row: int, indices: np.ndarray) -> pa.Array:
    return batch.column(name).take(pa.array(indices + row))


def _shared_symbol_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column("text")):
            words = find_words(data, offsets, SPACED_WORDS)
            at = np.unique(window_anchors(words)[1])
            text = np.searchsorted(words.offsets, at, "right") - 1
            symbols = span_hashes(words.hashes, at - EDGE, at + EDGE + 1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(symbols), _column(batch, "doc_id", row, text), pa.array((at - words.offsets[text]).astype(np.int32))], ["symbol", "doc_id", "at"])


def _windows_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that the given symbols stand for, under two hashes."""
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column("text")):
            words = find_words(data, offsets, SPACED_WORDS)
            given = batch.column("symbols_at").slice(row, len(offsets) - 1)
            marked = np.zeros(len(words.hashes) + 1, bool)
            counts = np.asarray(pc.list_value_length(given)).astype(np.int64)
            at = np.asarray(given.flatten()) + np.repeat(words.offsets[:-1], counts)
            marked[at[at < np.repeat(words.offsets[1:], counts)]] = True
            windows, anchor = window_anchors(words)
            windows = windows[marked[anchor]]
            text = np.searchsorted(words.offsets, windows, "right") - 1
            one = span_hashes(words.hashes, windows, windows + WINDOW_WORDS)
            two = span_hashes(mix(words.hashes), windows, windows + WINDOW_WORDS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), _column(batch, "doc_id", row, text), pa.array((windows - words.offsets[text]).astype(np.int32))], ["one", "two", "doc_id", "start"]
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the covered words, each with the white space after it, out of the texts."""
    for batch in batches:
        starts, copies = batch.column("starts"), np.asarray(batch.column("is_copy").fill_null(False).cast(pa.int8())).astype(bool)
        for row, data, offsets in text_blocks(batch.column("text")):
            words = find_words(data, offsets, SPACED_WORDS)
            counts = np.diff(words.offsets)
            given = starts.slice(row, len(counts))
            n = np.asarray(pc.list_value_length(given).fill_null(0)).astype(np.int64)
            at = np.asarray(given.flatten()) + np.repeat(words.offsets[:-1], n)
            at = at[at + WINDOW_WORDS <= np.repeat(words.offsets[1:], n)]
            depth = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(depth, at, 1)
            np.add.at(depth, at + WINDOW_WORDS, -1)
            whole = copies[row : row + len(counts)] & (counts >= WINDOW_WORDS)
            gone = (np.cumsum(depth)[:-1] > 0) | np.repeat(whole, counts)
            removed = np.add.reduceat(np.append(gone, False), words.offsets[:-1], dtype=np.int64) * (counts > 0) if len(counts) else counts
            texts = batch.column("text").slice(row, len(counts)).to_pylist()
            for i in np.flatnonzero(removed):
                lo, hi = words.offsets[i], words.offsets[i + 1]
                begin = np.append(words.starts[lo:hi], offsets[i + 1])
                kept = np.flatnonzero(~gone[lo:hi])
                texts[i] = b"".join(data[begin[k] : begin[k + 1]].tobytes() for k in kept).decode("utf-8", "replace")
            rows = slice(row, row + len(counts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], pa.array(texts, pa.string()), pa.array(counts), pa.array(removed)], ["doc_id", "text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for every row of ``docs``.

    Words are what stands between ASCII white space. Texts without a repeat
    come back unchanged; a null text stays null with 0 words. Rows without an
    id are never changed and never count as earlier. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    known = docs.where("doc_id is not null")

    # Whole texts first: of equal texts only the first can hold an original passage.
    digests = staged(known.where("text is not null").select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")), "digests")
    first_texts = staged(digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last"), "first-texts")
    copies = staged(digests.join(first_texts, "digest").where("doc_id > first").select("doc_id").distinct(), "copies")

    symbols = staged(known.mapInArrow(_shared_symbol_candidates, f"symbol long, doc_id {id_type}, at int"), "symbols")
    shared = symbols.groupBy("symbol").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    shared = staged(shared.select("symbol"), "shared-symbols")
    places = symbols.join(shared, "symbol").groupBy("doc_id").agg(F.collect_list("at").alias("symbols_at"))
    places = staged(places.join(copies, "doc_id", "left_anti"), "places")
    discard(symbols, shared, digests, first_texts)

    windows = known.join(places, "doc_id").select("doc_id", "text", "symbols_at")
    windows = staged(windows.mapInArrow(_windows_at, f"one long, two long, doc_id {id_type}, start int"), "windows")
    first_windows = windows.groupBy("one", "two").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    first_windows = staged(first_windows.where("first < last").drop("last"), "first-windows")
    repeats = windows.join(first_windows, ["one", "two"]).where("doc_id > first")
    repeats = repeats.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))

    marks = staged(repeats.join(copies.withColumn("is_copy", F.lit(True)), "doc_id", "full_outer"), "repeats")
    discard(windows, first_windows, places, copies)
    return docs.join(marks, "doc_id", "left").select("doc_id", "text", "starts", "is_copy").mapInArrow(_cut, f"doc_id {id_type}, text string, n_words long, n_removed long")
