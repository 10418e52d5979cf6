"""Render conversations for chat training, and prove that each one can be read back.

A rendered turn is ``<|im_start|>role``, a new line, its text and ``<|im_end|>``.  The same
grammar has a deterministic parser: it reads control strings from left to right and takes
nothing else as one.  Text that holds a control string would be read as other turns, or as
none.  So every conversation is parsed again after it is rendered; turns that come back
changed are escaped, until the parser recovers exactly what went in.

An escape adds a backslash inside ``<|``, or one more where there are backslashes already,
and the parser takes one away, so any text survives, escapes included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from agendakit.llm.turns import gathered

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

_CONTROL = re.compile(r"<\|[A-Za-z0-9_]+\|>")
_OPENER, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_CHATS = "conv_id {}, formatted string, loss_spans array<struct<begin: int, end: int>>"
_READ = "conv_id {}, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long"

Turn = tuple[str, str]


def _escape(text: str) -> str:
    return _OPENER.sub(r"<\\\1|", text)


def _unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    """A role fills the rest of its line, so line breaks are written as ``\\n``."""
    return _escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _unescape(role))


def _render(role: str, text: str) -> str:
    return f"{START}{role}\n{text}{END}\n"


def parse_chat(formatted: str) -> list[Turn] | None:
    """The turns of a rendered conversation, or None if it doesn't follow the grammar."""
    turns, at, marks = [], 0, _CONTROL.finditer(formatted)
    for start in marks:
        end = next(marks, None)
        if start[0] != START or start.start() != at or end is None or end[0] != END:
            return None
        role, line, text = formatted[start.end():end.start()].partition("\n")
        at = end.end() + 1
        if not line or formatted[end.end():at] != "\n":
            return None
        turns.append((_unescape_role(role), _unescape(text)))
    return turns if at == len(formatted) else None


def render_chat(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The rendered conversation, and where the assistant's texts stand in it."""
    written = turns
    while parse_chat("".join(_render(*w) for w in written)) != turns:
        written = [w if parse_chat(_render(*w)) == [t] else (_escape_role(w[0]), _escape(w[1]))
                   for t, w in zip(turns, written)]
    spans, at = [], 0
    for (role, _), (role_text, text) in zip(turns, written):
        begin = at + len(START) + len(role_text) + 1
        if role == LEARNED_ROLE:
            spans.append((begin, begin + len(text)))
        at = begin + len(text) + len(END) + 1
    return "".join(_render(*t) for t in written), spans


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chats = [render_chat([(t["role"] or "", t["text"] or "") for t in turns])
                 for turns in batch.column("turns").to_pylist()]
        spans = [[{"begin": b, "end": e} for b, e in s] for _, s in chats]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array([c for c, _ in chats], pa.string()),
             pa.array(spans, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))],
            names=["conv_id", "formatted", "loss_spans"])


def format_chats(turns: DataFrame) -> DataFrame:
    """One rendered conversation per ``conv_id``, with the spans of its text that carry loss.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns follow their
    number (see ``gathered`` for ties).  A null role or text is an empty one; repeated rows are
    repeated turns; an empty table gives an empty one.  Spans count code points of ``formatted``
    and cover each assistant text, as escaped, and nothing else.
    """
    whole = gathered(turns)
    return whole.mapInArrow(_format, _CHATS.format(whole.schema["conv_id"].dataType.simpleString()))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("formatted").to_pylist()
        learned = ["".join(_unescape(text[s["begin"]:s["end"]]) for s in spans)
                   for text, spans in zip(texts, batch.column("loss_spans").to_pylist())]
        turns = [[{"role": r, "text": t} for r, t in parse_chat(text)] for text in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
             pa.array(learned, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            names=["conv_id", "turns", "loss_text", "formatted_chars"])


def read_chats(chats: DataFrame) -> DataFrame:
    """What a trainer gets from ``format_chats``: the parsed turns, and all text under the loss mask."""
    return chats.select("conv_id", "formatted", "loss_spans").mapInArrow(
        _read, _READ.format(chats.schema["conv_id"].dataType.simpleString()))
