"""Language identification by cross-parsing.

For each language a suffix automaton of labelled text is built. A new text is
parsed with it from left to right: the longest match with anything in the
labelled text is one phrase, and the next phrase begins where it ends (Ziv and
Merhav, 1993). A text needs few phrases of its own language and many of others.
Phrase counts are normalised to bits per byte, and the lowest wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsettle.llm.words import text_blocks

UNDETERMINED = "und"
#: Labelled text per language, and the characters that a document gives at a time.
SAMPLE_BYTES = 40_000
SAMPLE_STRETCH = 1_000
#: Texts are parsed in stretches of so many bytes, all stretches of a block at once.
_STRETCH = 256
#: How much a lead of one bit per byte counts in the score.
_SHARPNESS = 4.0


def _symbols() -> np.ndarray:
    """A-Z as a-z, bytes of non-ASCII letters as they are, all else as a blank (0)."""
    table = np.zeros(256, np.uint8)
    table[97:123] = table[65:91] = np.arange(1, 27)
    table[128:] = np.arange(27, 155)
    return table


_SYMBOLS = _symbols()


def _coded(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols with runs of blanks made one, and which bytes they came from."""
    codes = _SYMBOLS[data]
    kept = np.flatnonzero((codes != 0) | np.append(True, codes[:-1] != 0))
    return codes[kept], kept


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The transitions of the automaton that accepts every substring of ``text``."""
    step, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        state = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = step[at][symbol]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                copy = len(step)
                step.append(dict(step[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and step[at].get(symbol) == target:
                    step[at][symbol] = copy
                    at = link[at]
        last = state
    return step


@dataclass
class LanguageModel:
    """Parsing tables: entry ``state + symbol`` is twice the next state, plus 1
    where a new phrase begins. States are multiples of ``width``."""

    languages: list[str]
    tables: list[np.ndarray]
    bits: list[float]
    columns: np.ndarray
    width: int

    def phrase_bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits per symbol for each text and language."""
        codes, kept = _coded(data)
        at = np.searchsorted(kept, offsets)
        sizes = np.diff(at)
        stretches = -(-sizes // _STRETCH)
        text = np.repeat(np.arange(len(sizes)), stretches)
        within = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        begin = at[text] + within * _STRETCH
        lanes = begin[:, None] + np.arange(_STRETCH)
        past = lanes >= at[text + 1][:, None]
        lanes = self.columns[codes[np.minimum(lanes, len(codes) - 1)]] if len(codes) else np.zeros(lanes.shape, np.int32)
        lanes[past] = self.width - 1
        steps = np.ascontiguousarray(lanes.T)
        out = np.zeros((len(sizes), len(self.languages)))
        for k, table in enumerate(self.tables):
            state, phrases = np.zeros(len(text), np.int32), np.zeros(len(text), np.int32)
            for column in steps:
                state = table[state + column]
                phrases += state & 1
                state >>= 1
            out[:, k] = np.bincount(text, phrases, len(sizes)) * self.bits[k] / np.maximum(sizes, 1)
        return out


def train(samples: dict[str, bytes]) -> LanguageModel:
    """A model from labelled UTF-8 text per language."""
    coded = {name: _coded(np.frombuffer(text, np.uint8))[0] for name, text in sorted(samples.items())}
    used = np.unique(np.concatenate([np.zeros(1, np.uint8), *coded.values()]))
    # One more column for symbols that no sample has, and one for the time after a text's end.
    width = len(used) + 2
    columns = np.full(256, width - 2, np.int32)
    columns[used] = np.arange(len(used))
    tables = []
    for codes in coded.values():
        automaton = suffix_automaton(columns[codes].tolist())
        restart = np.ones(width, np.int64)
        for symbol, state in automaton[0].items():
            restart[symbol] = state * width * 2 + 1
        table = np.tile(restart, (len(automaton), 1))
        for state, steps in enumerate(automaton):
            for symbol, target in steps.items():
                table[state, symbol] = target * width * 2 + (state == 0)
        table[:, -1] = np.arange(len(automaton)) * width * 2
        tables.append(table.astype(np.int32).ravel())
    return LanguageModel(list(coded), tables, [float(np.log2(len(codes) + 2)) for codes in coded.values()], columns, width)


def sample_languages(labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> dict[str, bytes]:
    """Some ``sample_bytes`` of text for each language of ``labelled`` (doc_id,
    text, lang), or all there is.

    Documents come in the order of a hash of their ids and give a stretch each.
    Only if that isn't enough do they give another one, from elsewhere in the text.
    """
    usable = labelled.where("lang is not null and doc_id is not null").where(F.col("text").rlike("[^\\x00-@\\[-`{-\\x7f]"))
    usable = usable.select("lang", "doc_id", "text", F.xxhash64("doc_id").alias("hash"), F.char_length("text").alias("chars"))
    # Hashes below a bound leave several times the text that is needed, however many documents there are.
    first = usable.groupBy("lang").agg(F.sum(F.least("chars", F.lit(SAMPLE_STRETCH))).alias("first"))
    some = usable.join(F.broadcast(first), "lang").where(F.pmod("hash", F.lit(1 << 30)) * F.col("first") <= F.lit(4.0 * sample_bytes * (1 << 30)))
    some = some.withColumn("n", F.least(F.ceil(F.col("chars") / SAMPLE_STRETCH), F.lit(-(-sample_bytes // SAMPLE_STRETCH))).cast("int"))
    some = some.withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    place = F.floor(F.pmod(F.col("turn") + F.col("hash") % F.col("n"), F.col("n")) * F.col("chars") / F.col("n")).cast("int")
    some = some.select("lang", "turn", "hash", "doc_id", F.substring("text", place + 1, F.lit(SAMPLE_STRETCH)).alias("text"))
    order = Window.partitionBy("lang").orderBy("turn", "hash", "doc_id", "text")
    chosen = some.withColumn("before", F.sum(F.octet_length("text")).over(order) - F.octet_length("text")).where(F.col("before") < sample_bytes)
    samples: dict[str, bytes] = {}
    for lang, _, text in sorted(chosen.select("lang", "before", "text").collect()):
        samples[lang] = samples.get(lang, b"") + text.encode() + b"\n"
    return samples


def identify_languages(docs: DataFrame, labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).
    With ``keep``, those columns of the row stand in place of doc_id.

    ``lang_pred`` is a language of ``labelled``; it is ``und`` with score 0 for
    texts that are null or have no letter, or if nothing is labelled. ``score``
    is the winner's share when every language counts by its lead in bits.
    Equal counts go to the first language in order of the alphabet.
    """
    samples = sample_languages(labelled, sample_bytes)
    model = docs.sparkSession.sparkContext.broadcast(train(samples) if samples else None)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                n = len(offsets) - 1
                names, scores = np.full(n, UNDETERMINED, object), np.zeros(n)
                letters = np.append(0, np.cumsum(_SYMBOLS[data] > 0))[offsets]
                ascii_letters = np.append(0, np.cumsum((_SYMBOLS[data] > 0) & (data < 128)))[offsets]
                lettered = np.diff(ascii_letters) > 0
                for i in np.flatnonzero((np.diff(letters) > 0) & ~lettered):
                    lettered[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace")))
                if model.value is not None:
                    bits = model.value.phrase_bits(data, offsets)
                    best = bits.argmin(1)
                    share = 1 / np.exp2((bits.min(1, keepdims=True) - bits) * _SHARPNESS).sum(1)
                    names = np.where(lettered, np.array(model.value.languages, object)[best], names)
                    scores = np.where(lettered, share, scores)
                yield pa.RecordBatch.from_arrays([*(batch.column(name).slice(row, n) for name in keep), pa.array(names, pa.string()), pa.array(scores)], [*keep, "lang_pred", "score"])

    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(identify, schema)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all ids, which no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
