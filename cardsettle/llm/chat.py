"""Conversations as training texts with a loss mask.

A turn's content is a list of typed parts. A visitor flattens them into text, in
which every image, audio clip or document is a placeholder, and notes what the
placeholder refers to and how many tokens it will take. Assistant turns stand in
``<s>...</s>``, all others in ``[INST]...[/INST]``. Where a text contains such a
control string itself, a backslash goes into it; taking it out again restores
the text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
#: Tokens that an attachment takes where its part doesn't say.
ATTACHMENT_TOKENS = {"image": 576, "audio": 750, "document": 1024}
_NAMES = r"(/?(?:s|image|audio|document)>|/?INST\])"
_ESCAPE, _UNESCAPE = re.compile(r"([<\[])(\\*)" + _NAMES), re.compile(r"([<\[])\\(\\*)" + _NAMES)
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>|\[INST\](.*?)\n(.*?)\[/INST\]", re.DOTALL)
PARTS = "array<struct<kind:string,text:string,reference:string,tokens:int>>"
FORMATTED = "text string, loss array<struct<start:long,end:long>>, attachments array<struct<kind:string,reference:string,at:long,tokens:long>>"


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


class Flattener:
    """Writes the parts of one conversation in order; ``at`` counts characters."""

    def __init__(self):
        self.pieces: list[str] = []
        self.at = 0
        self.loss: list[dict] = []
        self.attachments: list[dict] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.at += len(text)

    def turn(self, role: str | None, parts: list[dict] | None) -> None:
        role = role or ""
        opening, closing = ("<s>", "</s>") if role == ASSISTANT else ("[INST]", "[/INST]")
        self.write(opening + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n")
        start, texts = self.at, []
        for part in parts or []:
            if part and part["kind"] in ATTACHMENT_TOKENS:
                self.write(escape("".join(texts)))
                texts = []
                self.visit_attachment(part)
            elif part:
                texts.append(part["text"] or "")
        self.write(escape("".join(texts)))
        if role == ASSISTANT:
            self.loss.append({"start": start, "end": self.at})
        self.write(closing)

    def visit_attachment(self, part: dict) -> None:
        tokens = ATTACHMENT_TOKENS[part["kind"]] if part["tokens"] is None else part["tokens"]
        self.attachments.append({"kind": part["kind"], "reference": part["reference"], "at": self.at, "tokens": tokens})
        self.write(f"<{part['kind']}>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation."""
    turns = []
    for found in _TURN.finditer(formatted):
        role, text = found.group(1, 2) if found[1] is not None else found.group(3, 4)
        role = re.sub(r"\\(.)", lambda x: "\n" if x[1] == "n" else x[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, text, loss, attachments) for every conversation in ``turns``
    (conv_id, turn, role, and either text or typed ``parts``).

    Turns come in the order of ``turn``, nulls first, equal ones by role and
    content. ``loss`` has the spans of the assistant's contents. Null roles and
    texts are empty, parts of an unknown kind are text, and rows without a
    conversation id form one conversation. A conversation is one row of the
    result, so it has to fit into one.
    """
    parts = F.col("parts").cast(PARTS) if "parts" in turns.columns else F.array(F.struct(F.lit("text").alias("kind"), F.col("text"), F.lit(None).alias("reference"), F.lit(None).alias("tokens"))).cast(PARTS)
    rows = turns.select("conv_id", F.struct("turn", "role", parts.alias("parts")).alias("turn"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                out = []
                for conversation in part.column("turns").to_pylist():
                    flat = Flattener()
                    for turn in conversation:
                        flat.turn(turn["role"], turn["parts"])
                    out.append({"text": "".join(flat.pieces), "loss": flat.loss, "attachments": flat.attachments})
                span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                attachment = pa.list_(pa.struct([("kind", pa.string()), ("reference", pa.string()), ("at", pa.int64()), ("tokens", pa.int64())]))
                columns = [pa.array([x[name] for x in out], kind) for name, kind in (("text", pa.string()), ("loss", span), ("attachments", attachment))]
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), *columns], ["conv_id", "text", "loss", "attachments"])

    return grouped.mapInArrow(write, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {FORMATTED}")
