"""Conversation repair against a search over all edits, also where conversations are spread over tasks."""

import hashlib
import heapq
import random

import pytest

from queuewise.llm.conversations import repair_conversations, report_repairs

FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
NAMES = {"u": "user", "a": "assistant"}


def plain(turns):
    """Cheapest edits by Dijkstra's search in order of cost, then initials."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            break
        new = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", at, new, (*out, f"{NAMES[new]}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, out))
            if faults[at] in ("", "truncated"):
                more = cost + (faults[at] == "truncated")
                heapq.heappush(heap, (more + 2, audit + "R", at + 1, new, (*out, f"{NAMES[new]}:{text}")))
                if (state, role[:1]) in FOLLOWS:
                    heapq.heappush(heap, (more, audit + "K", at + 1, role[:1], (*out, f"{role}:{text}")))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest()), list(out)


@pytest.fixture
def conversations():
    """Made-up chats with every fault; number 7 is much longer than the others."""
    pick = random.Random(3)
    roles, ends = ["user", "assistant", "user", "assistant", "system", "tool", "", " "], [".", "?", "!", ".", "", " \n", "…"]
    chats = {}
    for chat in [*range(60), None]:
        chats[chat] = [(pick.choice([None, k, k, k + 1]), pick.choice(roles), pick.choice(["", " \t"] + [f"turn {pick.randint(0, 40)}"] * 9) + pick.choice(ends))
                       for k in range(400 if chat == 7 else pick.randint(1, 9))]
    chats[3] = [(0, "system", "Be kind.")]
    chats[4] = [(None, " ", " ")] * 5
    return chats


@pytest.fixture(params=["true", "false"])
def merged_partitions(spark, request):
    """Small partitions are merged or not, so that conversations lie in one piece or in several."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_cheapest_edits(spark, conversations, merged_partitions):
    rows = [(chat, *turn, "x") for chat, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(6)
    want = {chat: plain(turns) for chat, turns in conversations.items()}
    assert {r.conv_id: tuple(r)[1:] for r in report_repairs(turns).collect()} == {chat: report for chat, (report, _) in want.items()}
    repaired = repair_conversations(turns).where("edit != 'D'").orderBy("place", "ordinal").collect()
    for chat, (_, out) in want.items():
        assert [f"{r.role}:{r.text}" for r in repaired if r.conv_id == chat] == out


def test_nulls_long_texts_and_no_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "word " * 200_000 + "."), (1, 1, None, None), (1, None, "assistant", None), (1, 2, None, "Yes.")],
                                  "conv_id long, turn long, role string, text string")
    (got,) = report_repairs(turns).collect()
    assert (got.blank, got.cost, got.audit) == (2, 8, "DKDR")
    assert report_repairs(turns.limit(0)).collect() == [] and repair_conversations(turns.limit(0)).collect() == []
