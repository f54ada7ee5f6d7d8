"""Repair of conversations whose turns are missing, repeated, empty, cut off or under the wrong role.

In a whole conversation the roles are ``system? (user assistant)+``; one without
turns is whole, too.  Four edits make a damaged one whole: Delete a turn, Insert an
empty one, Keep it, or Rerole it.

The cheapest edits are found by iterative-deepening A* (Korf, "Depth-First
Iterative-Deepening", 1985): depth-first search in the order D, I, K, R that turns back
where the cost so far and the least cost still to come exceed a bound, which then rises.
The first whole conversation found is thus the cheapest, and among equals that whose edits
come first in the alphabet.  A state that failed remembers what it would have needed
and isn't searched again before the bound allows it.

Turns reach a task sorted by conversation and stream by.  The search keeps some 20 bytes of
a turn and none of its text, so that one conversation may hold a large part of all turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.tables import staged
from parley.llm.words import SPACES, portions

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

# The roles so far: none, a system turn alone, up to a question, up to an answer.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an inserted or changed turn must take.
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_FAR = 1 << 60


def _may_keep(state: int, kind: int) -> bool:
    return kind == _NEXT[state] or (state, kind) == (NOTHING, SYSTEM)


def _least_costs(kinds: list[int], must_go: list[bool], extra: list[int], merged: tuple[int, ...]) -> list[int]:
    """The least cost still to come, at ``4 * turn + state``, by a simpler rule that doesn't tell all states apart.

    ``merged`` gives the state that stands for each.  Whatever the true rule allows, the simpler one does.
    """
    states = sorted(set(merged))
    write = {s: {merged[_NEXT[q]] for q in range(4) if merged[q] == s} for s in states}
    keep = {(s, k): {merged[k] for q in range(4) if merged[q] == s and _may_keep(q, k)} for s in states for k in range(4)}

    def with_inserts(cost: dict[int, int]) -> dict[int, int]:
        for _ in range(2):
            cost = {s: min(cost[s], *(INSERT + cost[t] for t in write[s])) for s in states}
        return cost

    after = with_inserts({s: 0 if s in (merged[NOTHING], merged[ASSISTANT]) else _FAR for s in states})
    out = [after]
    for kind, gone, more in zip(reversed(kinds), reversed(must_go), reversed(extra)):
        now = {s: DELETE + after[s] for s in states}
        if not gone:
            for s in states:
                now[s] = min(now[s], *(REROLE + more + after[t] for t in write[s]), *(more + after[t] for t in keep[s, kind]))
        after = with_inserts(now)
        out.append(after)
    return [costs[merged[q]] for costs in reversed(out) for q in range(4)]


def cheapest_edits(kinds: list[int], must_go: list[bool], truncated: list[bool]) -> tuple[int, str]:
    """The cost and the initials of the cheapest edits that make a conversation whole.

    ``kinds`` are the turns' roles: SYSTEM, USER, ASSISTANT, or 0 for any other, which can't be kept.
    """
    n = len(kinds)
    extra = [TRUNCATED * t for t in truncated]
    # One simpler rule lets any number of system turns begin, the other lets one precede any question.
    simpler = [_least_costs(kinds, must_go, extra, merged) for merged in ((0, 0, 2, 3), (0, 1, 2, 0))]
    least = list(map(max, *simpler))

    def edits(i: int, state: int) -> list[tuple[str, int, int, int]]:
        """Each edit's initial, cost, next turn and next state."""
        to = _NEXT[state]
        out = [("I", INSERT, i, to)]
        if i < n:
            out.insert(0, ("D", DELETE, i + 1, state))
            if not must_go[i]:
                if _may_keep(state, kinds[i]):
                    out.append(("K", extra[i], i + 1, kinds[i]))
                out.append(("R", REROLE + extra[i], i + 1, to))
        return out

    while True:
        bound = least[NOTHING]
        path = [(0, NOTHING, 0, "", edits(0, NOTHING), iter(edits(0, NOTHING)))]
        while path:
            i, state, spent, _, possible, untried = path[-1]
            if i == n and state in (NOTHING, ASSISTANT):
                return spent, "".join(step[3] for step in path)
            for name, cost, j, to in untried:
                if spent + cost + least[4 * j + to] <= bound:
                    further = edits(j, to)
                    path.append((j, to, spent + cost, name, further, iter(further)))
                    break
            else:
                least[4 * i + state] = max(least[4 * i + state], min(cost + least[4 * j + to] for _, cost, j, to in possible))
                path.pop()


# --- streams of sorted turns ----------------------------------------------------------------------


def _turns(turns: DataFrame, *more: Column) -> DataFrame:
    """The turns with what orders them within a conversation: turn (nulls first), role, text."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.select(
        "conv_id",
        F.lit(True).alias("present"),
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        F.left(text, F.lit(64)).alias("head"),  # a text's digest stands for the rest of it
        F.xxhash64(role, text).alias("digest"),
        *more,
    )


def _sorted(rows: DataFrame) -> DataFrame:
    """Each conversation whole in one partition, its turns in order, after a row that isn't ``present``."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "present", F.asc_nulls_first("turn"), "role", "head", "digest")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, bool, pa.RecordBatch]]:
    """Stretches of rows of one conversation: its id, whether the stretch begins it, and the rows."""
    last: object = _groups  # equal to no id
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["conv_id"]
        values, null = ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_null().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((values[1:] != values[:-1]) | (null[1:] != null[:-1])) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            own = None if null[a] else values[a].item()
            yield own, own != last, batch.slice(a, b - a)
            last = own


AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _audit(turn: np.ndarray, known: np.ndarray, kind: np.ndarray, fault: np.ndarray, digest: np.ndarray) -> tuple:
    """The counts, cost and edits of one conversation."""
    blank = fault == 1
    again = np.ones(len(digest), dtype=bool)
    again[np.unique(digest, return_index=True)[1]] = False
    again &= ~blank
    truncated = (fault == 2) & ~again
    follows = (kind[1:] == USER) & ((kind[:-1] == SYSTEM) | (kind[:-1] == ASSISTANT)) | (kind[1:] == ASSISTANT) & (kind[:-1] == USER)
    numbers = np.unique(turn[known])
    gaps = int(numbers[-1] - numbers[0]) + 1 - len(numbers) if len(numbers) else 0
    cost, edits = cheapest_edits(kind.tolist(), (blank | again).tolist(), truncated.tolist())
    return gaps, int(blank.sum()), int(again.sum()), int(truncated.sum()), int((~follows).sum()), cost, edits


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text): its faults and cheapest repair.

    ``gaps`` are the numbers missing between its first and last turn.  Each turn counts for
    its first fault only: ``blank`` (white space), ``duplicate`` (role and text of an
    earlier turn) or ``truncated`` (doesn't end with a full stop, question or exclamation mark).  ``illegal`` counts neighbours whose
    roles can't follow each other.  ``audit`` has the edits' initials and ``cost`` their cost.

    ``conversations`` may list further ids (conv_id), which are reported even if no turn is left:
    with zeros and no edits.  A null role or text counts as a space.  Turns without a number come first; turns of equal
    numbers follow each other by role and text.  Rows with a null conv_id are one conversation.
    """
    solid = F.rtrim(F.coalesce("text", F.lit(" ")), F.lit(SPACES.decode()))
    fault = F.when(solid == "", 1).when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), 2).otherwise(0)
    initial = F.left(F.coalesce("role", F.lit(" ")), F.lit(1))
    kind = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    rows = _turns(turns, kind.cast("byte").alias("kind"), fault.cast("byte").alias("fault"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("present")).distinct(), allowMissingColumns=True)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, parts = [], []

        def finish(conv_id: object) -> None:
            if parts:
                out.append((conv_id, *_audit(*map(np.concatenate, zip(*parts)))))
                parts.clear()

        def emitted() -> pa.RecordBatch:
            kinds = [pa.int64()] * 7 + [pa.string()]
            columns = [pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 8, kinds)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

        current = None
        for conv_id, begins, part in _groups(batches):
            if begins:
                finish(current)
                current = conv_id
            if len(out) >= 1000:
                yield emitted()
            part = part.filter(part["present"])
            turn = part["turn"]
            parts.append((
                turn.fill_null(0).to_numpy(zero_copy_only=False), turn.is_valid().to_numpy(zero_copy_only=False),
                *(part[c].fill_null(0).to_numpy(zero_copy_only=False) for c in ("kind", "fault", "digest")),
            ))
        finish(current)
        yield emitted()

    return _sorted(rows).select("conv_id", "present", "turn", "kind", "fault", "digest").mapInArrow(audit, AUDIT)


REPAIRED = "conv_id long, position long, role string, text string, edit string"


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of each conversation after the edits that ``audits`` gives: conv_id, position, role, text, edit.

    ``position`` counts from 0.  A conversation's turns stand in one partition, in order.
    """
    rows = _turns(turns, F.coalesce("text", F.lit(" ")).alias("text"))
    plans = audits.select("conv_id", F.lit(False).alias("present"), F.col("audit").alias("text"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, at, position, state, current = "", 0, 0, NOTHING, None
        out: list[tuple] = []

        def write(edit: str, role: str | None = None, text: str = "") -> None:
            nonlocal position, state
            if edit == "K":
                state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            else:
                state = _NEXT[state]
                role = _ROLES[state]
            out.append((current, position, role, text, edit))
            position += 1

        def insert() -> None:
            nonlocal at
            while at < len(plan) and plan[at] == "I":
                write("I")
                at += 1

        def emitted() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 5
            out.clear()
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["conv_id", "position", "role", "text", "edit"])

        for conv_id, begins, part in _groups(portions(batches)):
            if begins:
                insert()
                plan, at, position, state, current = "", 0, 0, NOTHING, conv_id
            for present, role, text in zip(*(part[c].to_pylist() for c in ("present", "role", "text"))):
                if not present:
                    plan = text
                    continue
                insert()
                if plan[at] != "D":
                    write(plan[at], role, text)
                at += 1
            if len(out) >= 1000:
                yield emitted()
        insert()
        yield emitted()

    ordered = _sorted(rows.unionByName(plans, allowMissingColumns=True))
    return ordered.select("conv_id", "present", "role", "text").mapInArrow(repair, REPAIRED)


def _digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines, of turns in the order that ``repaired_turns`` gives."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, state = [], [], None
        for conv_id, begins, part in _groups(batches):
            if begins:
                if state:
                    found.append(state.hexdigest())
                ids.append(conv_id)
                state = hashlib.sha256()
            lines = "\n".join(f"{role}:{text}" for role, text in zip(part["role"].to_pylist(), part["text"].to_pylist()))
            state.update((lines if begins else "\n" + lines).encode())
        if state:
            found.append(state.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.string())], names=["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``audit_conversations`` with a digest of each repaired conversation, of no text where no turn is left."""
    audits = staged(audit_conversations(turns, conversations), "conversation-audits")
    digests = _digests(repaired_turns(turns, audits)).withColumnRenamed("conv_id", "_id")
    nothing = hashlib.sha256().hexdigest()
    return audits.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        *audits.columns, F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256")
    )
