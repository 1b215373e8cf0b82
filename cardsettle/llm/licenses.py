"""Licence notices in documents.

One Aho-Corasick automaton finds all notice phrases and the words of the SPDX
tag in a single pass over a text's words. What follows a tag is a licence
expression: a shunting-yard parser brings it into postfix order, and it is
evaluated for how freely the text may be used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

#: Notice phrases, as words in lower case, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
    "apache license": "apache-2.0",
    "mit license": "mit",
    "bsd license": "bsd",
    "mozilla public license": "mpl-2.0",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0-1.0",
    "public domain": "public-domain",
}
#: The phrases whose places are counted.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
_TAG = "spdx license identifier"
#: How freely a text may be used under a licence whose name begins so, from 0 to 1.
FREEDOM = {"apache": 1.0, "bsd": 1.0, "cc-by-nc": 0.3, "cc-by-sa": 0.6, "cc-by": 0.9, "cc0": 1.0, "gpl": 0.5, "lgpl": 0.6, "agpl": 0.4, "mit": 1.0, "mpl": 0.7, "public-domain": 1.0, "reserved": 0.0}
_UNKNOWN = 0.2
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_EXPRESSION = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
#: Bytes of words keep their value, A-Z in lower case; all others are blanks.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(128)).lower() + bytes(range(128, 256))


def freedom(name: str) -> float:
    fitting = [prefix for prefix in FREEDOM if name.startswith(prefix)]
    return FREEDOM[max(fitting, key=len)] if fitting else _UNKNOWN


def postfix(expression: str) -> list[str]:
    """Licence names and operators in postfix order. The expression ends where
    a name follows a name, since prose may go on after it."""
    output, operators, after_name = [], [], False
    for token in _TOKEN.findall(expression.lower()):
        if token == "(":
            if after_name:
                break
            operators.append(token)
        elif token == ")":
            while operators and operators[-1] != "(":
                output.append(operators.pop())
            if not operators:
                break
            operators.pop()
        elif token in _PRECEDENCE:
            if not after_name:
                break
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
            after_name = False
        elif after_name:
            break
        else:
            output.append(token.strip(".:-"))
            after_name = True
    return output + [x for x in reversed(operators) if x != "("]


def evaluate(expression: str) -> tuple[list[str], float | None]:
    """(licences named, freedom): the freer side of ``or``, the stricter of
    ``and``; an exception after ``with`` loosens its licence a little. None
    without a licence."""
    values: list[float] = []
    names: list[str] = []
    for token in postfix(expression):
        if token not in _PRECEDENCE:
            names.append(token)
            values.append(freedom(token))
        elif len(values) > 1:
            right, left = values.pop(), values.pop()
            if token == "with":
                names.pop()
                values.append(min(1.0, left + 0.1))
            else:
                values.append(max(left, right) if token == "or" else min(left, right))
    return names, values[-1] if values else None


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in (*PHRASES, _TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None) -> dict:
    words = (text or "").encode("utf-8", "replace").translate(_FOLD).decode("utf-8", "replace").split(" ")
    words = [word for word in words if word]
    joined = f" {' '.join(words)} "
    places, base, labels, scores = [], set(), set(), []
    seen, before = 0, 0
    for end, phrase in sorted(_automaton().iter(joined), key=lambda x: x[0] - len(x[1])):
        start = end - len(phrase) - 1
        before += joined.count(" ", seen, start)
        seen = start
        if phrase == _TAG:
            continue
        labels.add(PHRASES[phrase])
        if phrase in BASE_PHRASES:
            places.append(before)
            base.add(PHRASES[phrase])
    scores = [freedom(label) for label in labels]
    if f" {_TAG} " in joined:
        for expression in _EXPRESSION.findall(text):
            names, free = evaluate(expression)
            labels.update(names)
            scores += [] if free is None else [free]
    return {"n_words": len(words), "places": places, "base_labels": sorted(base), "labels": sorted(labels), "score": min(scores, default=1.0)}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, places, base_labels, labels, score) for every row of
    ``docs`` (doc_id, text).

    ``places`` are the words, from 0, at which a base phrase begins. ``score``
    is how freely the text may be used: the strictest notice or expression
    counts, 1 without any. Null texts have no words.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"n_words": pa.int64(), "places": pa.list_(pa.int64()), "base_labels": pa.list_(pa.string()), "labels": pa.list_(pa.string()), "score": pa.float64()}
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                found = [scan_text(text.as_py()) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array([x[name] for x in found], kind) for name, kind in kinds.items())], ["doc_id", *kinds])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, n_words long, places array<long>, base_labels array<string>, labels array<string>, score double")
