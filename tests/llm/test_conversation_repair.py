"""The cheapest repair equals that of an exhaustive search, in one stretch or in many."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from pitwise.llm import conversation_repair as repair


def brute_force(turns: list[tuple[str, str]]) -> dict:
    """Faults and repair of (role, text) turns in order, by trying all edits."""
    kinds, seen = [], set()
    for role, text in turns:
        body = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        kinds.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    # the least way (cost, edits, lines left) to each string of role initials so far
    ways = {"": (0, "", ())}

    def add(to, roles, way):
        if re.fullmatch(r"s?(ua)*u?", roles):
            to[roles] = min(to.get(roles, way), way)

    def with_inserted():
        for roles in sorted(ways, key=len):
            for _ in range(2):
                cost, edits, left = ways[roles]
                name = "assistant" if roles.endswith("u") else "user"
                add(ways, roles + name[0], (cost + 2, edits + "I", (*left, f"{name}:")))
                roles += name[0]

    for (role, text), kind in zip(turns, kinds):
        with_inserted()
        after = {}
        for roles, (cost, edits, left) in ways.items():
            add(after, roles, (cost + 3, edits + "D", left))
            if kind not in ("blank", "duplicate"):
                cost += kind == "truncated"
                add(after, roles + (role[:1] or "-"), (cost, edits + "K", (*left, f"{role}:{text}")))
                for name in ("user", "assistant"):
                    add(after, roles + name[0], (cost + 2, edits + "R", (*left, f"{name}:{text}")))
        ways = after
    with_inserted()
    cost, audit, left = min(way for roles, way in ways.items() if re.fullmatch(r"(s?(ua)+)?", roles))
    pairs = [a[:1] + b[:1] for (a, _), (b, _) in itertools.pairwise(turns)]
    return {
        "blank": kinds.count("blank"), "duplicate": kinds.count("duplicate"), "truncated": kinds.count("truncated"),
        "illegal": sum(pair not in ("su", "ua", "au") for pair in pairs), "cost": cost, "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(left).encode()).hexdigest(),
    }


def conversations(count: int, longest: int) -> list[tuple]:
    """Made-up chat turns, with odd roles, texts that break off and turns without a number."""
    rng, rows = random.Random(5), []
    for conv_id in range(count):
        for turn in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool"])
            text = rng.choice(["Yes.", "No!", "Why?", "I was about to", " \n", "", f"Number {turn}.", "Good. \t"])
            rows.append((conv_id, turn * rng.choice([1, 1, 2]) + 3 * turn if turn else None, role, text))
    return rows


@pytest.mark.parametrize("stretch", [1024, 3])
def test_equals_exhaustive_search(spark, monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH_TURNS", stretch)
    rows = conversations(150, 9)
    # functions that tasks run must bring the changed length along
    cut = lambda batches: (setattr(repair, "STRETCH_TURNS", stretch), (yield from stretches(batches)))[0]
    stretches = repair._stretches
    monkeypatch.setattr(repair, "_stretches", cut)
    got = repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(row.conv_id for row in got) == list(range(150))
    for row in got:
        own = sorted((turn is not None, turn or 0, role, text) for conv, turn, role, text in rows if conv == row.conv_id)
        want = brute_force([(role, text) for _, _, role, text in own])
        numbers = [turn for there, turn, _, _ in own if there]
        want["gaps"] = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        assert {name: row[name] for name in want} == want, own


def test_odd_rows(spark):
    ask = ("user", "Is this made up for the test?")
    rows = [(None, 1, *ask, 7), (None, 1, *ask, 7), (None, 2, "assistant", "It is.", 7), (5, None, None, None, 7)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")
    got = {row.conv_id: row for row in repair.repair_conversations(turns).collect()}
    assert (got[None].audit, got[None].duplicate, got[None].cost, got[None].illegal) == ("KDK", 1, 3, 1)
    assert got[None].repaired_sha256 == hashlib.sha256(f"user:{ask[1]}\nassistant:It is.".encode()).hexdigest()
    assert (got[5].audit, got[5].blank, got[5].gaps) == ("D", 1, 0)
    assert repair.repair_conversations(turns.limit(0)).collect() == []


def test_a_long_conversation_is_shared_by_tasks(spark):
    rows = [(1, turn, "user" if turn % 2 else "assistant", f"Turn {turn}.") for turn in range(5000)]
    (row,) = repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    # an answer comes first: a question is put before it and an answer after the last one
    assert (row.cost, row.illegal, row.gaps) == (4, 0, 0)
    assert row.audit == "I" + "K" * 5000 + "I"
