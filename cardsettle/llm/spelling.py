"""Spelling variants of frequent words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. The count of each letter then differs by 1 in total for words of
adjacent lengths, and by 2 for words of one length, so near words are close as
vectors of letter counts. Words are compared in blocks: a product of two blocks'
count matrices gives all squared distances at once, and only pairs at a distance
of at most two are compared letter by letter.

An edit touches at most two letters. With all letters dealt into five groups,
near words therefore have equal counts in three groups at least, and only words
that agree on three groups meet in a block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle.llm.staging import staged
from cardsettle.llm.words import mix

MIN_LETTERS, MIN_COUNT = 5, 3
#: Runs of the letters A-Z and those from U+00C0 to U+00FF, in UTF-8.
LETTERS = re.compile(rb"(?:[A-Za-z]+|\xc3[\x80-\xbf])+")
_GROUPS, _EQUAL_GROUPS = 5, 3
_CHOICES = list(combinations(range(_GROUPS), _EQUAL_GROUPS))
#: Words that agree on three groups are compared in parts of about so many words.
PART_WORDS = 1 << 13
#: Rows of a block on average, and of the pieces that are multiplied at once.
_BLOCK_ROWS, _ROWS_AT_ONCE, _COLUMNS_AT_ONCE = 1 << 15, 256, 1 << 12
_COLUMNS = 256
_PIECE_BYTES = 1 << 20
_KEPT_WORDS = 1 << 17


def text_pieces(text: bytes) -> Iterator[bytes]:
    """A long text in pieces that don't cut a run of letters."""
    start = 0
    while len(text) - start > _PIECE_BYTES:
        cut = re.compile(rb"[\x00-\x40]").search(text, start + _PIECE_BYTES)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts, a word possibly in several rows."""

    def rows() -> pa.RecordBatch:
        words = [word.decode() for word in counts]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts = Counter()
    for batch in batches:
        for text in batch.column("text").cast(pa.large_binary()):
            for piece in text_pieces(text.as_py() or b""):
                counts.update(LETTERS.findall(piece.lower()))
                if len(counts) > _KEPT_WORDS:
                    yield rows()
                    counts.clear()
    yield rows()


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for the frequent words of ``docs`` (text), A-Z in lower case.
    Null texts have no words."""
    counts = docs.select("text").mapInArrow(_count, "word string, n long").where(F.char_length("word") >= min_letters)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class LetterCounts:
    """Words as numbers of each letter."""

    def __init__(self, words: list[str]):
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))

    def group_names(self) -> np.ndarray:
        """For each word a name of its letters in every group, in any order."""
        group = mix(self.letters.astype(np.uint64)) % np.uint64(_GROUPS)
        values, starts = mix(self.letters.astype(np.uint64) + np.uint64(1 << 32)), self.lengths.cumsum() - self.lengths
        return np.stack([np.add.reduceat(np.where(group == g, values, np.uint64(0)), starts) for g in range(_GROUPS)], 1)

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        """The first two letters of every word, and the last two, as one number each."""
        pairs = self.letters.astype(np.uint64) << np.uint64(32) | np.append(self.letters[1:], self.letters[:1])
        last = self.lengths.cumsum()
        return pairs[last - self.lengths], pairs[last - 2]

    def matrix(self) -> np.ndarray:
        """One row of counts per word. Letters share columns only if there are too many."""
        known, column = np.unique(self.letters, return_inverse=True)
        columns = min(len(known), _COLUMNS)
        cells = np.repeat(np.arange(len(self.lengths)), self.lengths) * columns + column % columns
        counts = np.bincount(cells, minlength=len(self.lengths) * columns).reshape(-1, columns)
        return counts.astype(np.float32 if self.lengths.max() < 2048 else np.float64)


def _agreement_names(groups: np.ndarray) -> np.ndarray:
    """A name for the contents of every choice of three groups."""
    names = []
    for i, choice in enumerate(_CHOICES):
        name = np.full(len(groups), i, np.uint64)
        for g in choice:
            name = mix(name * np.uint64(3) + groups[:, g])
        names.append(name)
    return np.stack(names, 1).view(np.int64)


def _add_agreements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            names = _agreement_names(LetterCounts(batch.column("word").to_pylist()).group_names())
            row = pa.array(np.repeat(np.arange(batch.num_rows), len(_CHOICES)))
            yield pa.RecordBatch.from_arrays([batch.column("word").take(row), batch.column("n").take(row), pa.array(names.ravel())], ["word", "n", "agreement"])


def one_edit_apart(short: str, long: str) -> bool:
    """Whether one insertion into ``short``, or one replaced letter, gives ``long``."""
    same = next((i for i, (x, y) in enumerate(zip_longest(short, long)) if x != y), None)
    return same is not None and short[same + (len(short) == len(long)) :] == long[same + 1 :]


def _compare_block(table: pa.Table) -> pa.Table:
    """Near words among those with the same ``agreement`` and ``pair`` of parts."""
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    counts = LetterCounts(words)
    keys = np.stack([table["agreement"].to_numpy(), table["first_part"].to_numpy(), table["second_part"].to_numpy()], 1)
    order = np.lexsort((counts.lengths, *keys.T))
    matrix, groups, lengths, keys = counts.matrix()[order], counts.group_names()[order], counts.lengths[order], keys[order]
    part, (heads, tails) = table["part"].to_numpy()[order], (ends[order] for ends in counts.ends())
    squares = (matrix**2).sum(1)
    new_key = np.append(True, (keys[1:] != keys[:-1]).any(1))
    number = new_key.cumsum()
    # Rows in order of key and length: partners of a row end where the key or the next length does.
    place = number * (int(lengths.max()) + 2) + lengths
    ends = np.searchsorted(place, place + 1, "right")
    found = [np.zeros((2, 0), np.int64)]
    for lo in range(0, len(words), _ROWS_AT_ONCE):
        hi = min(lo + _ROWS_AT_ONCE, len(words))
        for left in range(lo, int(ends[hi - 1]), _COLUMNS_AT_ONCE):
            right = min(left + _COLUMNS_AT_ONCE, int(ends[hi - 1]))
            distances = squares[lo:hi, None] + squares[left:right] - 2 * (matrix[lo:hi] @ matrix[left:right].T)
            a, b = np.nonzero(distances <= 2)
            a, b = a + lo, b + left
            # From four letters on, one edit leaves two letters at one end as they are.
            like = (heads[a] == heads[b]) | (tails[a] == tails[b]) | (lengths[a] < 4)
            found.append(np.stack([a, b])[:, like & (a < b) & (b < ends[a]) & (number[a] == number[b])])
    a, b = np.concatenate(found, 1)
    # A pair that agrees on more groups counts in the first choice only; words of one part meet when it is compared with itself.
    equal = groups[a] == groups[b]
    choice = np.stack([equal[:, list(choice)].all(1) for choice in _CHOICES], 1).argmax(1)
    named = _agreement_names(groups[a])[np.arange(len(a)), choice]
    wanted = (named == keys[a, 0]) & ((keys[a, 1] == keys[a, 2]) | (part[a] != part[b]))
    a, b = order[a[wanted]].tolist(), order[b[wanted]].tolist()
    near = np.array([(i, j) for i, j in zip(a, b, strict=True) if one_edit_apart(words[i], words[j])], np.int64).reshape(-1, 2)
    both = np.concatenate([near, near[:, ::-1]])
    return pa.table([table["word"].take(pa.array(both[:, 0])), table["word"].take(pa.array(both[:, 1])), pa.array(n[both[:, 1]])], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): for every one of ``words`` (word, n) those that are one edit away."""
    named = staged(words.where("word != ''").mapInArrow(_add_agreements, "word string, n long, agreement long"), "agreements")
    # Sets of words beyond one part are split, and every two parts compared somewhere.
    sizes = named.groupBy("agreement").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    sizes = staged(sizes.select("agreement", F.ceil(F.col("size") / PART_WORDS).cast("int").alias("parts")), "agreement-sizes")
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    dealt = named.join(sizes, "agreement").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("word", "n", "agreement", "part", F.least("part", "other").alias("first_part"), F.greatest("part", "other").alias("second_part"))
    blocks = F.lit(max(1, named.count() // _BLOCK_ROWS))
    block = F.pmod(F.xxhash64("agreement", "first_part", "second_part"), blocks).alias("block")
    return dealt.withColumn("block", block).groupBy("block").applyInArrow(_compare_block, "word string, near string, near_n long")


def spelling_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every one of ``words`` (word, n).

    ``form`` is the most frequent near word (of equals the first in code-point
    order), if it occurs at least twice as often, else null. Following forms from
    a word leads to its ``root``, the word itself if it has no form.
    """
    words = staged(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("form_n", -F.col("best.n"))
    is_form = F.col("form_n") >= 2 * F.col("n")
    found = found.select("word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n"))
    found = staged(found, "forms")

    # Each round doubles the number of steps that are taken at once.
    steps = staged(found.where("form is not null").select("word", F.col("form").alias("root")), "steps")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = staged(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "steps")
        steps = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
