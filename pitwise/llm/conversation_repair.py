"""Repairs chat conversations at the least cost, by a search from both ends.

A conversation should be empty, or hold one system turn at most and then pairs of a user
turn and an assistant turn.  The ways to get there form a lattice: a node says how many
turns are dealt with and what the repaired conversation ends with, an edge is an edit.
Dijkstra's algorithm runs from the start and from the end at once; when the two meet,
all equally cheap crossings are finished, and the first in order of their edits wins.

Long conversations are cut into stretches, which the tasks share.  The cheapest way from
each stretch to the end is passed back from the last one, and then each continues where
the one before it ended, so that the result is that of a single search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwise.llm.shared import stored

#: Turns and bytes of text from which a stretch of a conversation ends.
STRETCH_TURNS, STRETCH_BYTES = 1024, 4 << 20
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
#: Added for each turn that stays although its text breaks off.
BROKEN_OFF = 1
#: What a repaired conversation can end with: nothing yet, or the turn of a role.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: What is counted in each stretch.
COUNTS = ("distinct_turns", "blank", "duplicate", "truncated", "illegal")
#: Costs of ending a conversation there.
END = (0, None, None, 0)


def _then(end: int, initial: str) -> int | None:
    """The end after one more turn of that role, or None if it can't follow."""
    if initial == "":
        return end
    allowed = {"s": (EMPTY,), "u": (EMPTY, SYSTEM, ASSISTANT), "a": (USER,)}
    return {"s": SYSTEM, "u": USER, "a": ASSISTANT}[initial] if end in allowed.get(initial, ()) else None


@lru_cache(maxsize=None)
def _edits(turn: str) -> list[tuple[int, int, int, str]]:
    """Ends before and after, cost and initial of each edit of one turn; "I" stands for inserting one.

    A turn is "x" if it must go, else the initial of its role ("-": none that is
    allowed, "0": no role), as a capital (or "+", "1") if its text breaks off.
    """
    found = []
    for before in range(4):
        other = [after for initial in "ua" if (after := _then(before, initial)) is not None]
        if turn == "I":
            found += [(before, after, INSERT, "I") for after in other]
            continue
        found.append((before, before, DELETE, "D"))
        if turn != "x":
            more = BROKEN_OFF * (turn in "SUA+1")
            own = _then(before, {"0": "", "1": ""}.get(turn, turn.lower()))
            found += [(before, own, KEEP + more, "K")] * (own is not None)
            found += [(before, after, REROLE + more, "R") for after in other]
    return found


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, start: int = EMPTY, ends: tuple[int | None, ...] = END, last: bool = True) -> tuple[int, str] | None:
    """Least cost of repairing ``turns`` and the initials of the edits, of equally cheap ones the first in ASCII order.

    ``start`` is what stands before them and ``ends`` what each end costs, None if it isn't
    allowed.  Only at the ``last`` turns of a conversation can something be inserted after them.
    """
    size = len(turns)
    # labels of nodes (turns dealt with, end): least cost so far and the edits from there to the heap's own side
    labels = {(0, start): (0, "")}, {(size, end): (cost, "") for end, cost in enumerate(ends) if cost is not None}
    # at equal cost, nodes further on come last, so that edits that cost nothing find their node's final label
    heaps = [(0, 0, start)], [(cost, 0, end) for (_, end), (cost, _) in labels[1].items()]
    heaps[1].sort()
    done: tuple[set, set] = set(), set()
    best = None
    while any(heaps) and (best is None or sum(heap[0][0] for heap in heaps if heap) <= best[0]):
        side = int(not heaps[0] or bool(heaps[1]) and heaps[1][0][0] < heaps[0][0][0])
        cost, steps, end = heappop(heaps[side])
        node = (size - steps if side else steps, end)
        if node in done[side]:
            continue
        done[side].add(node)
        path = labels[side][node][1]
        at = node[0]
        edges = [(at, edit) for edit in _edits("I")] if at < size or last else []
        step = at - 1 if side else at
        if 0 <= step < size:
            edges += [(at - 1 if side else at + 1, edit) for edit in _edits(turns[step])]
        for there, (before, after, price, initial) in edges:
            if end != (after if side else before):
                continue
            other = (there, before if side else after)
            label = (cost + price, initial + path if side else path + initial)
            if other in labels[1 - side]:
                beyond, rest = labels[1 - side][other]
                whole = (label[0] + beyond, rest + label[1] if side else label[1] + rest)
                best = min(best or whole, whole)
            if other not in done[side] and label < labels[side].get(other, (float("inf"),)):
                labels[side][other] = label
                heappush(heaps[side], (label[0], size - there if side else there, other[1]))
    return best


def edited(turns: list[tuple[str, str]], edits: str, end: int = EMPTY) -> tuple[list[tuple[str, str]], int]:
    """The (role, text) turns that ``edits`` leave, and what they end with."""
    left, rest = [], iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if end == USER else "user"
        end = _then(end, role[:1])
        left.append((role, text))
    return left, end


_ARROW = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string()), "array<int>": pa.list_(pa.int32())}
_STRETCH = "conv_id long, stretch long, open boolean, turns string, roles array<string>, texts array<string>, first_turn long, last_turn long, " + ", ".join(f"{name} long" for name in COUNTS)
_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_BEYOND = "stretch long, ends array<int>, last boolean"


def _batch(rows: list[dict], columns: str) -> pa.RecordBatch:
    """Rows as a record batch with the given columns, other fields left out."""
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, columns.split(", "))]))


def _illegal(before: str, role: str) -> bool:
    return before[:1] + role[:1] not in ("su", "ua", "au")


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts sorted turns into stretches of one conversation each; ``open`` if it may go on elsewhere."""
    number, now, size, opened = TaskContext.get().partitionId() << 33, None, 0, True
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            for copy in range(row["copies"]):
                other = now is not None and now["conv_id"] != row["conv_id"]
                if other or now is not None and (len(now["roles"]) >= STRETCH_TURNS or size >= STRETCH_BYTES):
                    out.append(now | {"open": opened or not other, "turns": "".join(now["turns"])})
                    number, opened, now = number + 1, not other, None
                if now is None:
                    now = {"conv_id": row["conv_id"], "stretch": number, "turns": [], "roles": [], "texts": [], "first_turn": None, "last_turn": None}
                    now |= dict.fromkeys(COUNTS, 0)
                    size = 0
                role, text, turn, kind = row["role"], row["text"], row["turn"], row["kind"]
                fault = kind if kind == "blank" else "duplicate" if copy or row["repeated"] else kind
                if fault:
                    now[fault] += 1
                if now["roles"]:
                    now["illegal"] += _illegal(now["roles"][-1], role)
                if turn is not None and turn != now["last_turn"]:
                    now["distinct_turns"] += 1
                    now["last_turn"] = turn
                    now["first_turn"] = turn if now["first_turn"] is None else now["first_turn"]
                initial = (role[:1] if role[:1] in ("s", "u", "a") else "-") if role else "0"
                broken = {"-": "+", "0": "1"}.get(initial, initial.upper())
                now["turns"].append("x" if fault in ("blank", "duplicate") else broken if fault else initial)
                now["roles"].append(role)
                now["texts"].append(text)
                size += len(text)
        if out:
            yield _batch(out, _STRETCH)
    if now is not None:
        yield _batch([now | {"open": True, "turns": "".join(now["turns"])}], _STRETCH)


def _costs_beyond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For stretches in order of conversation, the last first: what each end of a stretch costs from there on."""
    conversation, ends, last = object(), END, True
    for batch in batches:
        out = []
        for conv_id, stretch, turns in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != conversation:
                conversation, ends, last = conv_id, END, True
            out.append({"stretch": stretch, "ends": list(ends), "last": last})
            found = [cheapest_edits(turns, start, ends, last) for start in range(4)]
            ends, last = tuple(None if x is None else x[0] for x in found), False
        yield _batch(out, _BEYOND)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs stretches in order, and sums up each conversation."""
    now, end, role, digest, lines, first = None, EMPTY, "", None, 0, None

    def finished() -> dict:
        gaps = 0 if first is None else now["last_turn"] - first + 1 - now["distinct_turns"]
        return now | {"gaps": gaps, "audit": "".join(now["audit"]), "repaired_sha256": digest.hexdigest()}

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if now is None or now["conv_id"] != row["conv_id"]:
                if now is not None:
                    out.append(finished())
                now = {"conv_id": row["conv_id"], "cost": 0, "audit": [], "last_turn": None} | dict.fromkeys(COUNTS, 0)
                end, digest, lines, first = EMPTY, hashlib.sha256(), 0, None
            else:
                now["illegal"] += _illegal(role, row["roles"][0])
            for name in COUNTS:
                now[name] += row[name]
            if row["first_turn"] is not None:
                now["distinct_turns"] -= row["first_turn"] == now["last_turn"]
                now["last_turn"], first = row["last_turn"], row["first_turn"] if first is None else first
            role = row["roles"][-1]
            ends = END if row["ends"] is None else tuple(row["ends"])
            cost, edits = cheapest_edits(row["turns"], end, ends, row["last"] is not False)
            turns, after = edited(list(zip(row["roles"], row["texts"])), edits, end)
            now["cost"] += cost - ends[after]
            now["audit"].append(edits)
            end = after
            for own, text in turns:
                digest.update(f"{chr(10) * (lines > 0)}{own}:{text}".encode())
                lines += 1
        if out:
            yield _batch(out, _REPORT)
    if now is not None:
        yield _batch([finished()], _REPORT)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation of ``turns``: its faults, and the cheapest edits that repair it.

    Turns are taken by number (null first), those of one number by role and text.  The first
    fault of each counts: ``blank`` (no character but ASCII white space), ``duplicate`` (role
    and text came before) or ``truncated`` (doesn't end with ``.``, ``!`` or ``?``).  ``gaps``
    counts missing numbers, ``illegal`` neighbours whose roles can't follow each other.

    ``audit`` has an initial for each edit: Keep, Rerole (to user or assistant), Delete, or
    Insert (an empty turn of one of those).  Blank and duplicate turns are always deleted.
    ``repaired_sha256`` is the digest of the lines ``role:text`` that are left.  A null role
    or text counts as empty, texts are read whole, other columns are not read, and an empty
    table gives an empty result.  Repeated rows are duplicates.
    """
    rows = turns.select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    seen = F.expr("row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1")
    body = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    kind = F.when(body == "", "blank").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    rows = rows.select("*", seen.alias("repeated"), kind.alias("kind"))
    # by range, so that the turns of a long conversation spread over tasks, in order
    rows = rows.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    cut = stored(rows.mapInArrow(_stretches, _STRETCH), "stretches")

    opened = cut.where("open").select("conv_id", "stretch", "turns").repartition("conv_id")
    opened = opened.sortWithinPartitions("conv_id", F.desc("stretch"))
    beyond = stored(opened.mapInArrow(_costs_beyond, _BEYOND), "costs-beyond")
    parts = cut.where("open").join(beyond, "stretch").select(*cut.columns, "ends", "last")
    parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "stretch")
    whole = cut.where("NOT open").select("*", F.lit(None).cast("array<int>").alias("ends"), F.lit(True).alias("last"))
    return whole.mapInArrow(_reports, _REPORT).union(parts.mapInArrow(_reports, _REPORT))
