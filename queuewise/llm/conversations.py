"""Repair of conversations whose turns are lost, empty, repeated, cut off or given to the wrong speaker.

A well-formed conversation is empty, or has an optional system turn and then user and assistant turns in alternation, with
the assistant last. The cheapest edits that lead there are found by Hirschberg's method: the costs of all four states (nothing
yet, system, user, assistant) are carried forwards from the start and backwards from the end, they meet in the middle, the
best state there splits the problem in two, and so on. Space stays linear, and of equally cheap edits the ones whose initials
come first in ASCII order are taken.

Edits and their costs: Keep 0, Rerole (to user or assistant) 2, Delete 3, Insert an empty user or assistant turn 2. A turn that
is blank or repeats an earlier one must be deleted; one that does not end in `.`, `!` or `?` costs 1 more if it stays.

Turns are sorted across the cluster, so a conversation of any length is spread over many tasks. Each task sums up its piece as
the costs from every state to every other, these meet per conversation, and then each piece is solved on its own.

Turns are taken in order of their number, nulls first; turns of one number by role, then text. A null role or text counts as
one space. Rows with a null conversation id form one conversation. Equal rows are repeats, so all but the first are deleted.
Other columns are not used, and an empty table gives an empty result. Long texts are only ever held one batch at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuewise.llm.texts import slices, written

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INSERTED = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
LEGAL = {"su", "ua", "au"}

# A turn in one character: its role (s, u, a or another) and its first fault (none, truncated, duplicate or blank).
ROLES = "sua-"
FAULTS = ["none", "truncated", "duplicate", "blank"]
CODES = "ABCDEFGHIJKLMNOP"
END = "Z"

Step = dict[tuple[int, int], tuple[int, str]]  # (state before, state after) -> cost and edits


def _step(code: str) -> Step:
    """The cheapest edits that take in one turn, or the end, for each state before and after it."""
    options: Step = {}

    def offer(before: int, after: int, cost: int, edits: str) -> None:
        options[before, after] = min(options.get((before, after), (cost, edits)), (cost, edits))

    for before in range(4):
        state = before
        for inserts in range(3):
            cost, edits = COSTS["I"] * inserts, "I" * inserts
            if code == END:
                if state in (NOTHING, ASSISTANT):
                    offer(before, NOTHING, cost, edits)
            else:
                role, fault = ROLES[CODES.index(code) // 4], CODES.index(code) % 4
                offer(before, state, cost + COSTS["D"], edits + "D")
                if fault < 2:
                    offer(before, INSERTED[state], cost + COSTS["R"] + fault, edits + "R")
                    if (state, role) in KEPT:
                        offer(before, KEPT[state, role], cost + fault, edits + "K")
            state = INSERTED[state]
    return options


STEPS = {code: _step(code) for code in CODES + END}

Front = dict[int, tuple[int, int]]  # state -> cost, and the place of its edits in ASCII order


def _forwards(front: Front, steps: Iterable[Step]) -> Front:
    """Costs after the steps. Edits always end with a turn taken in, so none is the start of another and places suffice."""
    for step in steps:
        best: dict[int, tuple] = {}
        for (before, after), (cost, edits) in step.items():
            if before in front:
                offer = (front[before][0] + cost, front[before][1], edits)
                if after not in best or offer < best[after]:
                    best[after] = offer
        order = sorted(best, key=lambda state: best[state][1:])
        front = {state: (best[state][0], place) for place, state in enumerate(order)}
    return front


def _backwards(after: int, steps: Sequence[Step]) -> dict[int, int]:
    """The cost from each state before the steps to the state `after` them."""
    costs = {after: 0}
    for step in reversed(steps):
        earlier: dict[int, int] = {}
        for (before, then), (cost, _) in step.items():
            if then in costs and costs[then] + cost < earlier.get(before, 1 << 62):
                earlier[before] = costs[then] + cost
        costs = earlier
    return costs


def crossings(steps: Sequence[Step], before: int = NOTHING, after: int = NOTHING) -> Iterator[tuple[int, int]]:
    """The states before and after each step on the cheapest way, the one whose edits come first in ASCII order."""
    if len(steps) == 1:
        yield before, after
        return
    middle = len(steps) // 2
    there, back = _forwards({before: (0, 0)}, steps[:middle]), _backwards(after, steps[middle:])
    state = min((s for s in there if s in back), key=lambda s: (there[s][0] + back[s], there[s][1]))
    yield from crossings(steps[:middle], before, state)
    yield from crossings(steps[middle:], state, after)


def _edits(codes: str, before: int, after: int) -> str:
    steps = [STEPS[code] for code in codes]
    return "".join(step[ways][1] for step, ways in zip(steps, crossings(steps, before, after)))


def _spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece as one step: for every state before it, the costs of all states after it and their places."""
    for batch in batches:
        spans = []
        for codes in batch.column("codes").to_pylist():
            steps = [STEPS[code] for code in codes]
            fronts = [_forwards({before: (0, 0)}, steps) for before in range(4)]
            spans.append([x for before, front in enumerate(fronts) for after, (cost, place) in front.items()
                          for x in (before, after, cost, place)])
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("start"), pa.array(spans, pa.list_(pa.int64()))],
                                         names=["conv_id", "start", "span"])


def _meetings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states before and after each piece of a conversation that has several."""
    for batch in batches:
        rows = []
        for pieces in batch.column("pieces").to_pylist():
            steps = [{(p["span"][i], p["span"][i + 1]): (p["span"][i + 2], p["span"][i + 3]) for i in range(0, len(p["span"]), 4)}
                     for p in pieces]
            rows += [(p["start"], *ways) for p, ways in zip(pieces, crossings(steps))]
        starts, before, after = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int64()), pa.array(before, pa.int32()), pa.array(after, pa.int32())],
                                         names=["start", "before", "after"])


def _solved(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces = zip(*[batch.column(c).to_pylist() for c in ("codes", "before", "after")])
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("conv_id", "start", "codes", "before")],
                                          pa.array([_edits(*piece) for piece in pieces], pa.string())],
                                         names=["conv_id", "start", "codes", "before", "edits"])


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """All turns with their place in one order over all conversations; a task's share of that order is a piece."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    # The first characters settle nearly all ties, and short keys are cheap to sample. The row's number spreads equal rows.
    order = [F.col("conv_id"), F.col("turn"), F.left("role", F.lit(20)), F.left("text", F.lit(40)), F.xxhash64("role", "text"), F.col("row")]
    rows = rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    return written(rows.select("conv_id", "turn", "role", "text", last.alias("last"), F.md5(F.to_json(F.struct("role", "text"))).alias("said"),
                               F.monotonically_increasing_id().alias("place")), "turns")


def _pieces(rows: DataFrame) -> DataFrame:
    """(conv_id, start, codes, before, edits) of each piece; `start` is the place of its first turn."""
    first = rows.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = (F.when(F.col("last") == "", 3).when(F.col("new").isNull(), 2).when(~F.col("last").isin(".", "!", "?"), 1).otherwise(0))
    # Unknown and empty roles are the last of the four.
    role = F.coalesce(F.array_position(F.array(*[F.lit(r) for r in ROLES[:3]]), F.left("role", F.lit(1))), F.lit(0)) - 1
    role = F.when(role < 0, 3).otherwise(role).cast("int")
    codes = rows.join(first, "place", "left").select("conv_id", "place", F.substring(F.lit(CODES), role * 4 + fault + 1, F.lit(1)).alias("code"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "code")))
    pieces = codes.groupBy("conv_id", F.shiftright("place", 33).alias("piece")).agg(
        F.min("place").alias("start"), F.array_join(F.transform(in_order, lambda turn: turn["code"]), "").alias("codes"))
    per_conversation = pieces.groupBy("conv_id").agg(F.max("start").alias("start"), F.count("*").alias("pieces"))
    ends = per_conversation.select("start", F.lit(END).alias("end"))
    pieces = written(pieces.join(ends, "start", "left").select("conv_id", "start", F.concat("codes", F.coalesce("end", F.lit(""))).alias("codes"),
                                                               (F.col("end").isNotNull()).alias("is_last")), "pieces")
    # Conversations on the border between tasks have several pieces, at most as many as there are tasks.
    split = pieces.groupBy("conv_id").agg(F.count("*").alias("n"), F.collect_list("start").alias("starts")).where("n > 1")
    parts = pieces.join(split.select(F.explode("starts").alias("start")), "start", "left_semi").select("conv_id", "start", "codes")
    spans = parts.mapInArrow(_spans, "conv_id long, start long, span array<long>")
    met = spans.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "span"))).alias("pieces")).select("pieces").mapInArrow(
        _meetings, "start long, before int, after int")
    states = pieces.join(met, "start", "left").select("conv_id", "start", "codes", *[F.coalesce(c, F.lit(NOTHING)).alias(c) for c in ("before", "after")])
    return states.mapInArrow(_solved, "conv_id long, start long, codes string, before int, edits string")


def _with_edits(turns: DataFrame, by_piece: bool) -> DataFrame:
    """Turns in order, each piece led by a row with its edits. A conversation stays in one task unless `by_piece`."""
    rows = _sorted_turns(turns)
    heads = _pieces(rows).select("conv_id", F.col("start").alias("place"), "codes", "before", "edits")
    both = heads.unionByName(rows.select("conv_id", "place", "turn", "role", "text"), allowMissingColumns=True)
    keys = [F.shiftright("place", 33)] if by_piece else []
    return both.repartition("conv_id", *keys).sortWithinPartitions("conv_id", "place", F.col("edits").isNull()).select(
        "conv_id", "place", "codes", "before", "edits", "turn", "role", "text")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in slices(batches) for row in zip(*[column.to_pylist() for column in batch.columns]))


def _repaired(rows: Iterable[tuple]) -> Iterator[tuple]:
    """(conv_id, place, edit, role, text) after each edit, from the rows of `_with_edits`."""
    state, edits, conversation, place = NOTHING, iter(""), None, 0

    def inserted(edit: str) -> Iterator[tuple]:
        nonlocal state
        while edit == "I":
            state = INSERTED[state]
            yield conversation, place, "I", ROLE[state], ""
            edit = next(edits, "")
        return edit

    for conv_id, at, codes, before, found, _, role, text in rows:
        if found is not None:
            yield from inserted(next(edits, ""))  # what is inserted after the last turn
            conversation, place, state, edits = conv_id, at, before, iter(found)
            continue
        place = at
        edit = yield from inserted(next(edits))
        if edit == "K":
            state = KEPT[state, role[0]]
        elif edit == "R":
            state = INSERTED[state]
            role = ROLE[state]
        yield conv_id, at, edit, role, text
    yield from inserted(next(edits, ""))


def _repaired_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    ordinal = 0
    for row in _repaired(_rows(batches)):
        ordinal = ordinal + 1 if held and held[-1][:2] == row[:2] else 0
        if len(held) >= 1000 and ordinal == 0:
            yield _as_batch(held)
            held = []
        held.append((*row[:2], ordinal, *row[2:]))
    yield _as_batch(held)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(("conv_id", "place", "ordinal", "edit", "role", "text"), row)) for row in rows],
                                      pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("ordinal", pa.int32()), ("edit", pa.string()),
                                                 ("role", pa.string()), ("text", pa.string())]))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, place, ordinal, edit, role, text): every turn after its edit, deleted ones (edit D) included.

    `place` and `ordinal` give the order, within a conversation as across all of them.
    """
    return _with_edits(turns, by_piece=True).mapInArrow(
        _repaired_batches, "conv_id long, place long, ordinal int, edit string, role string, text string")


def _report(conv_id: int | None, rows: Iterable[tuple]) -> dict:
    """One conversation's faults, edits and digest; its turns pass through and are never held together."""
    counts, turns, audit = dict.fromkeys(FAULTS, 0), [None, None, 0], []
    illegal = cost = 0
    previous = ""

    def seen() -> Iterator[tuple]:
        nonlocal illegal, cost, previous
        for row in rows:
            _, _, codes, _, edits, turn, _, _ = row
            if edits is not None:
                audit.append(edits)
                codes = codes.rstrip(END)
                roles = previous + "".join(ROLES[CODES.index(code) // 4] for code in codes)
                illegal += sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
                previous = roles[-1:]
                for code in codes:
                    counts[FAULTS[CODES.index(code) % 4]] += 1
                stays = (edit != "D" for edit in edits if edit != "I")
                cost += sum(COSTS[edit] for edit in edits) + sum(s and CODES.index(code) % 4 == 1 for s, code in zip(stays, codes))
            elif turn is not None:
                first, last, distinct = turns
                turns[:] = [turn if first is None else first, turn, distinct + (turn != last)]
            yield row

    digest, joint = hashlib.sha256(), ""
    for _, _, edit, role, text in _repaired(seen()):
        if edit != "D":
            digest.update(f"{joint}{role}:{text}".encode())
            joint = "\n"
    gaps = 0 if turns[0] is None else turns[1] - turns[0] + 1 - turns[2]
    return {"conv_id": conv_id, "gaps": gaps, "blank": counts["blank"], "duplicate": counts["duplicate"], "truncated": counts["truncated"],
            "illegal": illegal, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


REPORT = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                    ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
        held.append(_report(conv_id, rows))
        if len(held) >= 1000:
            yield pa.RecordBatch.from_pylist(held, REPORT)
            held = []
    yield pa.RecordBatch.from_pylist(held, REPORT)


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and initials of its edits, and a digest of the repaired turns.

    gaps counts the numbers missing between the first and the last turn, illegal the neighbours whose roles cannot follow each
    other. The digest is the SHA-256 of the repaired turns as `role:text` lines; the turns pass its task one batch at a time.
    """
    return _with_edits(turns, by_piece=False).mapInArrow(
        _reports, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
