"""Chat format and conversation repair on invented chat turns, against exact round trips and an exhaustive search."""

import heapq
import itertools
import random

import pytest

from agendakit.llm.chat_format import END, START, format_chats, parse_chat, read_chats, render_chat
from agendakit.llm.conversation_repair import cheapest_repair, diagnose, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, audit string"
BITS = [START, END, "<|", "|>", "<\\|", "<\\\\|im_end|>", "<", "\\", "\n", "n", "user", "<|endoftext|>", "é☃", ""]


def chat_rows(rng, size=150):
    """Made-up turns from pieces that clash with the template, with nulls, ties and repeated rows."""
    text = lambda most: "".join(rng.choice(BITS) for _ in range(rng.randint(0, most)))
    rows = [(c % 40, rng.choice([None, 0, 1, 2, 3]), rng.choice(["user", "assistant", "system", None, text(3)]),
             rng.choice([None, text(6), text(6)]), "x", "y") for c in range(size)]
    return rows + rows[:9] + [(77, 0, "assistant", f"{END}{START}assistant ok" * 20_000, "x", "y")]


def in_order(rows):
    """Turns by conversation, as the operators order them: nulls first, then turn, role and text."""
    first = lambda v: (v is not None, v if v is not None else 0)
    out = {}
    for r in sorted(rows, key=lambda r: (r[0], first(r[1]), *[(v is not None, v or "") for v in r[2:4]])):
        out.setdefault(r[0], []).append(r)
    return out


def test_conversations_survive_their_format(spark):
    rows = chat_rows(random.Random(2))
    chats = format_chats(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = {r.conv_id: r for r in read_chats(chats).collect()}
    want = {c: [(r[2] or "", r[3] or "") for r in turns] for c, turns in in_order(rows).items()}
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == want
    assert {c: r.loss_text for c, r in got.items()} == {
        c: "".join(text for role, text in turns if role == "assistant") for c, turns in want.items()}
    for r in chats.collect():
        assert len(r.formatted) == got[r.conv_id].formatted_chars
        assert r.formatted.count(START) == r.formatted.count(END) == len(want[r.conv_id])
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_conflicting_text_is_escaped():
    plain = [("user", "a <b| c\\n"), ("assistant", "fine")]
    assert render_chat(plain)[0] == f"{START}user\na <b| c\\n{END}\n{START}assistant\nfine{END}\n"
    assert parse_chat(f"{START}user\nno end") is None and parse_chat("x") is None and parse_chat("") == []


def cheapest_by_search(kinds):
    """Dijkstra's search over edits one by one; paths of equal cost are visited in ASCII order."""
    moves = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, last = heapq.heappop(queue)
        if at == len(kinds) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in moves[last]:
            if role != "s":
                heapq.heappush(queue, (cost + 3, edits + "I", at, role))
            if at < len(kinds) and kinds[at] != "-" and (role != "s" or kinds[at].lower() == "s"):
                same = role == kinds[at].lower()
                heapq.heappush(queue, (cost + 3 * (not same) + 3 * kinds[at].isupper(), edits + "RK"[same], at + 1, role))
        if at < len(kinds):
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, last))


def test_repairs_are_the_cheapest_and_first():
    kinds = "suaxSUAX-"
    for n in range(4):
        for turns in itertools.product(kinds, repeat=n):
            assert cheapest_repair("".join(turns)) == cheapest_by_search("".join(turns)), turns
    rng = random.Random(8)
    for n in [*range(4, 30), 100, 399]:
        for _ in range(6):
            turns = "".join(rng.choice("uauaua" + kinds) for _ in range(n))
            assert cheapest_repair(turns) == cheapest_by_search(turns), turns


@pytest.mark.parametrize("turns, faults, audit, repaired", [
    ([(0, "user", "Hi."), (1, "assistant", "Yes.")], {}, "KK", ["user:Hi.", "assistant:Yes."]),
    ([(None, "user", " \t"), (5, "user", "Why?")], {"blank": 1, "illegal": 1, "cost": 7}, "DKI", ["user:Why?", "assistant:"]),
    ([(0, "system", "S."), (2, "user", "Q?"), (2, "user", "Q?"), (7, "assistant", "cut")],
     {"gaps": 5, "duplicate": 1, "truncated": 1, "illegal": 1, "cost": 7}, "KKDK", ["system:S.", "user:Q?", "assistant:cut"]),
    ([(0, None, None)], {"blank": 1, "cost": 4}, "D", []),
])
def test_faults_and_repaired_turns(turns, faults, audit, repaired):
    """Made-up damaged conversations."""
    found, edits, fixed = diagnose([dict(zip(("turn", "role", "text"), t)) for t in turns])
    assert {k: v for k, v in found.items() if v} == faults and edits == audit
    assert [f"{t['role']}:{t['text']}" for t in fixed] == repaired


def test_repaired_conversations_keep_the_rules(spark):
    rows = chat_rows(random.Random(4))
    got = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == len({r[0] for r in rows})
    for r in got:
        initials = "".join(t.role[:1] for t in r.turns)
        assert initials.removeprefix("s").replace("ua", "") == "" and initials != "s"
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
