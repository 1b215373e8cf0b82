"""Packing of tokenised documents into training sequences.

What matters for packing is only how many pieces there are of each length, a
table of at most ``capacity`` counts for any corpus. The plan is made from it:
a sequence begins with the longest piece left, and its gap is closed by one, two
or three lengths that add up to it exactly, as long as such pieces remain; where
none do, the longest piece that fits goes in first. A filling is repeated for as
many sequences as the counts allow, so the plan stays small too. The pieces then
look up their places by their length and their number within it.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsettle.llm.staging import staged

CAPACITY = 4096
END_ID = 1
_CACHED_WORDS = 1 << 19
_ROWS_AT_ONCE = 1024
#: Pieces of one length are numbered in so many parts at least, and in parts of about so many pieces.
_PARTS, _PART_PIECES = 64, 1_000_000


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    """The tokenizer and the ids of words that this process has seen."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition), {}


def _token_ids(texts: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, and where those of each text end.
    This vocabulary drops white space and never joins what it separates, so the
    ids of a text are those of its words, and a word is tokenised once."""
    tokenizer, known = _tokenizer(definition)
    words = pc.split_pattern(pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " "), " ")
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    new = [word for word in distinct if word not in known]
    if len(known) + len(new) > _CACHED_WORDS:
        known.clear()
        new = distinct
    for lo in range(0, len(new), 10_000):
        some = new[lo : lo + 10_000]
        for word, encoding in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
            known[word] = np.array(encoding.ids, "<u4").tobytes()
    found = [known[word] for word in distinct]
    lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
    starts, at = lengths.cumsum() - lengths, np.asarray(coded.indices)
    ends = np.append(0, lengths[at].cumsum())
    ids = np.frombuffer(b"".join(found), "<u4")[np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], lengths[at])]
    return ids, ends[np.asarray(words.offsets)[1:]]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids): each text's token ids and
    ``end_id``, cut after every ``capacity`` ids. ``ids`` holds little-endian
    unsigned 32-bit numbers. A null text is empty: one piece with the end id."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(lo, _ROWS_AT_ONCE)
                rows, starts, pieces = [], [], []
                every, ends = _token_ids(part.column("text"), definition.value)
                for i, (begin, stop) in enumerate(zip([0, *ends.tolist()], ends.tolist(), strict=False)):
                    ids = every[begin:stop].tobytes() + end
                    for start in range(0, len(ids), 4 * capacity):
                        rows.append(i)
                        starts.append(start // 4)
                        pieces.append(ids[start : start + 4 * capacity])
                starts = np.array(starts, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows)), pa.array((starts // capacity).astype(np.int32)), pa.array(starts), pa.array([len(x) // 4 for x in pieces], pa.int64()), pa.array(pieces, pa.binary())], ["doc_id", "piece", "start", "length", "ids"]
                )

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def _exact_fill(free: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths that add up to ``gap``, or none."""
    if free[gap]:
        return [gap]

    def pair(total: int) -> list[int]:
        both = (free[1:total] > 0) & (free[total - 1 : 0 : -1] > 0)
        if total % 2 == 0 and total:
            both[total // 2 - 1] = free[total // 2] > 1
        found = np.flatnonzero(both)
        return [int(found[-1]) + 1, total - int(found[-1]) - 1] if len(found) else []

    if found := pair(gap):
        return found
    for third in np.flatnonzero(free[: gap - 1])[::-1].tolist():
        free[third] -= 1
        found = pair(gap - third)
        free[third] += 1
        if found:
            return [third, *found]
    return []


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Rows of (length, first number, sequences, first sequence, offset): pieces
    of that length from that number on, one to each of the sequences in turn, again from
    the first one when all have theirs. ``counts[n]`` pieces have length n."""
    counts, capacity = counts.astype(np.int64), len(counts) - 1
    taken, plan, sequence = np.zeros_like(counts), [], 0
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            free, fill, gap = counts.copy(), Counter([longest]), capacity - longest
            free[longest] -= 1
            while gap and len(fitting := np.flatnonzero(free[: gap + 1])):
                best = int(fitting[-1])
                if 3 * best >= gap and (exact := _exact_fill(free, gap)):
                    fill.update(exact)
                    break
                many = int(min(free[best], max(1, gap // best - 3)))
                fill[best] += many
                free[best] -= many
                gap -= many * best
            times, offset = min(int(counts[length]) // n for length, n in fill.items()), 0
            for length, n in fill.items():
                plan.append((length, taken[length], times, sequence, offset))
                taken[length] += n * times
                counts[length] -= n * times
                offset += n * length
            sequence += times
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. It needs the columns
    doc_id, piece and length; all others stay as they are."""
    spark, names = pieces.sparkSession, pieces.columns
    parts = max(_PARTS, pieces.count() // _PART_PIECES)
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = staged(dealt.groupBy("length", "_part").agg(F.count("*").alias("n")), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan = plan_sequences(counts)
    plan = spark.sparkContext.broadcast(plan[np.lexsort((plan[:, 1], plan[:, 0]))])

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1
    numbered = dealt.withColumn("_number", number).join(sizes, ["length", "_part"]).withColumn("_number", F.col("_number") + F.col("_before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (plan.value[:, 0] << 48) + plan.value[:, 1]
        for batch in batches:
            length, number = np.asarray(batch.column("length")), np.asarray(batch.column("_number"))
            row = plan.value[np.searchsorted(keys, (length << 48) + number, "right") - 1]
            again, sequence = np.divmod(number - row[:, 1], row[:, 2])
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(row[:, 3] + sequence), pa.array(row[:, 4] + again * length)], [*names, "sequence_id", "offset"])

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return numbered.select(*names, "_number").mapInArrow(place, schema)
