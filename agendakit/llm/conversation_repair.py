"""Repair the order of turns in damaged conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant turns in pairs, or
nothing at all.  A repair keeps, relabels, deletes or inserts turns, each at a cost.  The
cheapest one is found by weighted interval parsing.  A nonterminal (p, q) stands for a span
of turns that, once repaired, leads the conversation from state p to state q.  Its rules are
in Chomsky normal form: (p, r) becomes (p, q) (q, r), or one turn with its edit.  Each cell of
the chart holds, for every nonterminal, the least cost and the edits behind it; of equal costs
the edits that come first in ASCII order.  Cells of single turns are closed under insertion
before and after the turn, which covers every place where turns can be missing.  Cells are
filled by span length, trying every split.

Spans with the same kinds of turns parse alike, so their cells are shared between
conversations.  Charts cover up to ``CHART`` turns.  Longer conversations are charted piece by
piece and the pieces joined in the same way; as these rules may split a span anywhere without
changing its best parse, the result is that of one chart, in time that grows with the length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from agendakit.llm.turns import gathered

CHART = 12
RELABEL = INSERT = TRUNCATED = 3
DELETE = 4
ROLES = {"u": "user", "a": "assistant", "s": "system"}

# States of a conversation so far: nothing, a system turn, an open question, a finished exchange.
_NOTHING, _LED, _ASKED, _ANSWERED = range(4)
_STEPS = {"s": [(_NOTHING, _LED)], "u": [(_NOTHING, _ASKED), (_LED, _ASKED), (_ANSWERED, _ASKED)],
          "a": [(_ASKED, _ANSWERED)]}
_SOUND_PAIRS = {"su", "ua", "au"}

_SPACE = " \t\n\x0b\x0c\r"
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_REPAIRED = "turns array<struct<role: string, text: string>>"
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

Cell = dict[tuple[int, int], tuple[int, str]]


def _least(cell: Cell, lead: tuple[int, int], found: tuple[int, str]) -> None:
    if lead not in cell or found < cell[lead]:
        cell[lead] = found


def _join(left: Cell, right: Cell, into: Cell) -> Cell:
    """Apply every rule (p, r) -> (p, q) (q, r) to two neighbouring spans."""
    for (p, q), (cost, edits) in left.items():
        for (start, r), (more, later) in right.items():
            if start == q:
                _least(into, (p, r), (cost + more, edits + later))
    return into


def _inserted() -> Cell:
    """What insertions alone can do in one place: nothing, a user turn, an assistant turn, or both."""
    steps = [move for role in "ua" for move in _STEPS[role]]
    cell: Cell = {(state, state): (0, "") for state in range(4)}
    for p, q in steps:
        _least(cell, (p, q), (INSERT, "I"))
        for start, r in steps:
            if start == q:
                _least(cell, (p, r), (2 * INSERT, "II"))
    return cell


_GAP = _inserted()


def _turn(kind: str) -> Cell:
    """All that can become of one turn of a kind: its role's initial, a capital if it is cut off, or '-' if it must go."""
    cell: Cell = {(state, state): (DELETE, "D") for state in range(4)}
    if kind != "-":
        extra = TRUNCATED if kind.isupper() else 0
        for role, steps in _STEPS.items():
            for step in steps:
                if role == kind.lower():
                    _least(cell, step, (extra, "K"))
                elif role != "s":
                    _least(cell, step, (extra + RELABEL, "R"))
    return _join(_join(_GAP, cell, {}), _GAP, {})


@lru_cache(maxsize=1 << 15)
def _span(kinds: str) -> Cell:
    """The cell of a span of turns, from the cells of its parts."""
    if len(kinds) == 1:
        return _turn(kinds)
    cell: Cell = {}
    for split in range(1, len(kinds)):
        _join(_span(kinds[:split]), _span(kinds[split:]), cell)
    return cell


def cheapest_repair(kinds: str) -> tuple[int, str]:
    """Least cost and edits (K keep, R relabel, D delete, I insert) for turns of these kinds."""
    cells = []
    for begin in range(0, len(kinds), CHART):
        piece = kinds[begin:begin + CHART]
        for length in range(1, len(piece) + 1):
            for at in range(len(piece) - length + 1):
                cell = _span(piece[at:at + length])
        cells.append(cell)
    while len(cells) > 1:
        pairs = [_join(a, b, {}) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2:]
    if not cells:
        return 0, ""
    return min(cells[0][end] for end in ((_NOTHING, _NOTHING), (_NOTHING, _ANSWERED)) if end in cells[0])


def _apply(turns: list[dict], edits: str) -> list[dict]:
    """The repaired turns; each edit's new role follows from the turn before."""
    out, left = [], iter(turns)
    for edit in edits:
        turn = next(left) if edit != "I" else {"role": None, "text": ""}
        if edit == "D":
            continue
        due = "assistant" if out and out[-1]["role"][:1] == "u" else "user"
        out.append({"role": turn["role"] if edit == "K" else due, "text": turn["text"]})
    return out


def diagnose(turns: list[dict]) -> tuple[dict[str, int], str, list[dict]]:
    """Faults and cost of one conversation, the edits of its cheapest repair, and the repaired turns."""
    found, seen, kinds, initials = dict.fromkeys(_COUNTS, 0), set(), [], []
    numbers = {t["turn"] for t in turns} - {None}
    if numbers:
        found["gaps"] = max(numbers) - min(numbers) + 1 - len(numbers)
    turns = [{"role": t["role"] or "", "text": t["text"] or ""} for t in turns]
    for t in turns:
        signs, key = t["text"].rstrip(_SPACE), (t["role"], t["text"])
        fault = "blank" if not signs else "duplicate" if key in seen else "truncated" if signs[-1] not in ".!?" else None
        seen.add(key)
        initial = t["role"][:1] if t["role"][:1] in ROLES else "x"
        initials.append(initial)
        kinds.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
        if fault:
            found[fault] += 1
    found["illegal"] = sum(a + b not in _SOUND_PAIRS for a, b in zip(initials, initials[1:]))
    found["cost"], edits = cheapest_repair("".join(kinds))
    return found, edits, _apply(turns, edits)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [diagnose(turns) for turns in batch.column("turns").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *[pa.array([f[c] for f, _, _ in found], pa.int64()) for c in _COUNTS],
             pa.array([e for _, e, _ in found], pa.string()), pa.array([t for _, _, t in found], _TURNS)],
            names=["conv_id", *_COUNTS, "audit", "turns"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: what is wrong, the cheapest repair and the repaired turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  ``gaps`` counts the
    turn numbers missing between the first and the last.  The first of these faults counts for
    each turn: ``blank`` (no sign but white space, null included), ``duplicate`` (role and text
    as in an earlier turn) and ``truncated`` (it doesn't end with ``.``, ``!`` or ``?``).
    ``illegal`` counts neighbours whose roles can't follow each other.  Blank and duplicate turns
    are always deleted.  ``cost`` and ``audit`` give the price and the edits in order: K keeps a
    turn (free), R makes it a user or assistant turn (3), D deletes it (4), I inserts an empty one
    (3); a truncated turn that stays adds 3.  ``turns`` is what the edits make of the conversation.
    Turns without a number come first; an empty table gives an empty one.
    """
    whole = gathered(turns)
    kind, counts = whole.schema["conv_id"].dataType.simpleString(), ", ".join(f"{c} long" for c in _COUNTS)
    return whole.mapInArrow(_repair, f"conv_id {kind}, {counts}, audit string, {_REPAIRED}")
