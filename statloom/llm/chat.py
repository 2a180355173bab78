"""Conversations as training text, with marks for what a model is to learn.

A compiled template renders each conversation; its ``generation`` blocks
become spans, the loss mask. Control strings inside texts are escaped, so that
no text can pass for a turn, and the turns can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.templates import Piece, Template
from statloom.session import ship_package

#: Marks the start of a turn, the end of its role and its end; the loss mask holds the texts of the assistant.
CHAT = ("{% for turn in messages %}<|im_start|>{{ turn.role|guard }}<|im_sep|>"
        "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text|guard }}{% endgeneration %}"
        "{% else %}{{ turn.text|guard }}{% endif %}<|im_end|>\n{% endfor %}")
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.DOTALL)
#: A formatted conversation is stored in parts of about so many characters.
PART = 1 << 20
PARTS = "part int, text string, spans array<struct<start:int,end:int>>"
DIGESTS = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def guard(text: str | None) -> str:
    """``text`` without control strings: each ``<|`` gets a backslash between, and those that have some get one more."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text or "")


def unguard(text: str) -> str:
    """The text that :func:`guard` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for b in batches:
        yield from zip(*(c.to_pylist() for c in b.columns))


def _parts(pieces: Iterable[Piece], limit: int) -> Iterator[tuple[str, list[dict[str, int]]]]:
    """``pieces`` joined to texts of ``limit`` characters or more, each with its loss mask. No piece is cut."""
    held: list[str] = []
    spans: list[dict[str, int]] = []
    size = 0
    for text, learned in pieces:
        if learned and text:
            spans.append({"start": size, "end": size + len(text)})
        held.append(text)
        size += len(text)
        if size >= limit:
            yield "".join(held), spans
            held, spans, size = [], [], 0
    if size:
        yield "".join(held), spans


def format_conversations(turns: DataFrame, template: str = CHAT, id_col: str = "conv_id", turn_col: str = "turn",
                         part_chars: int = PART) -> DataFrame:
    """Render the conversations whose turns are the rows of ``turns`` (with columns ``role`` and ``text``).

    Returns ``id``, ``part``, ``text`` and ``spans``, the places in ``text``
    that a model is to learn. A conversation is one row, a longer one several
    with ``part`` counting up; they stand together and in order. The template
    sees the turns as ``messages``, which it may loop over once.

    Turns go by ``turn_col``, null first, then by role and text. Null texts
    and roles are empty ones. Rows without an id are one conversation, repeated
    rows are repeated turns. A task reads turns one by one, so a conversation
    may be longer than memory; only single texts have to fit.
    """
    ship_package(turns.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = Template(template, {"guard": guard})
        out: list[dict[str, Any]] = []
        size = 0
        for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
            messages = ({"role": role or "", "text": text or ""} for _, _, role, text in rows)
            for i, (text, spans) in enumerate(_parts(compiled.render(messages=messages), part_chars)):
                out.append({"id": conversation, "part": i, "text": text, "spans": spans})
                size += len(text)
                if size >= part_chars:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    kind = turns.schema[id_col].dataType
    rows = turns.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{turn_col}`").alias("turn"), "role", "text")
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    schema = pa.schema([("id", _arrow_type(kind)), ("part", pa.int32()), ("text", pa.string()), ("spans", spans)])
    return ordered.mapInArrow(run, f"id {kind.simpleString()}, {PARTS}")


def _arrow_type(kind: Any) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)


def read_turns(parts: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in a conversation that :data:`CHAT` formatted, given its parts in order."""
    held = ""
    for part in parts:
        held, end = held + part, 0
        for turn in TURN.finditer(held):
            if turn.start() != end:
                break
            end = turn.end()
            yield unguard(turn[1]), unguard(turn[2])
        held = held[end:]
    if held:
        raise ValueError(f"this is no turn: {held[:80]!r}")


def read_back(formatted: DataFrame) -> DataFrame:
    """What the conversations in ``formatted`` hold, read back from their text and loss mask.

    Returns ``id``, ``n_turns``, ``turns_sha256`` (of role, line break, text
    and line break of each turn), ``loss_chars`` and ``loss_sha256`` (of the
    texts to learn, one after the other) and ``formatted_chars``. The parts of
    a conversation must stand together and in order, as they do in the result
    of :func:`format_conversations`.
    """
    ship_package(formatted.sparkSession)

    def tell(conversation: Any, rows: Iterable[tuple]) -> dict[str, Any]:
        turns, loss = sha256(), sha256()
        sizes = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}

        def texts() -> Iterator[str]:
            for _, _, text, spans in rows:
                sizes["formatted_chars"] += len(text)
                for span in spans:
                    learned = unguard(text[span["start"]:span["end"]])
                    sizes["loss_chars"] += len(learned)
                    loss.update(learned.encode())
                yield text

        for role, text in read_turns(texts()):
            sizes["n_turns"] += 1
            turns.update(f"{role}\n{text}\n".encode())
        return {"id": conversation, "turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest(), **sizes}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
            out.append(tell(conversation, rows))
            if len(out) == 10_000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    kind = formatted.schema["id"].dataType
    types = {name: "string" if name.endswith("sha256") else "long" for name in DIGESTS}
    schema = pa.schema([("id", _arrow_type(kind)), *((n, pa.string() if t == "string" else pa.int64()) for n, t in types.items())])
    return formatted.select("id", "part", "text", "spans").mapInArrow(
        run, ", ".join([f"id {kind.simpleString()}", *(f"{n} {t}" for n, t in types.items())]))
