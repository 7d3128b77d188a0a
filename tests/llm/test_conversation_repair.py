"""Repairs against a search through all edits, on made-up and deliberately damaged conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tessera.llm import conversation_repair
from tessera.llm.conversation_repair import EditStrings, Repair, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, fault string, seen string"
SOUND = re.compile(r"(s?(ua)+)?")


def _cheapest(rows):
    """Search by cost, then by edits, through all edit strings. ``rows``: role, text, fault."""
    queue, met = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, kept = heapq.heappop(queue)
        roles = "".join(k[0][:1] or "?" for k in kept)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        # The longest start of a sound conversation that these roles can be.
        if not re.fullmatch(r"(s?(ua)*u?)?", roles) or (at, roles[-1:], audit) in met:
            continue
        met.add((at, roles[-1:], audit))
        for role in ("user", "assistant"):
            if audit[-2:] != "II":
                heapq.heappush(queue, (cost + 5, audit + "I", at, (*kept, (role, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, kept))
            if fault in (None, "truncated"):
                more = 5 if fault else 0
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 1, audit + "R", at + 1, (*kept, (new, text))))


def _faults(rows):
    seen, out = set(), []
    for role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        out.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"))
        seen.add((role, text))
    return out


def _repair(rows, **kwargs):
    repair = Repair(**kwargs)
    for row in rows:
        repair.add(*row)
    return repair.result()


@pytest.mark.parametrize("modulus", [2**61 - 1, 3])
def test_edits_are_the_cheapest_even_when_hashes_collide(modulus):
    rng = random.Random(4)
    for _ in range(400):
        rows = _faults([(rng.choice(["user", "assistant", "system", "tool", "", " "]), rng.choice(["a.", "b?", "c", " ", "d!"]))
                        for _ in range(rng.randrange(7))])
        assert _repair(rows, modulus=modulus) == _cheapest(rows), rows


def test_long_conversations_do_not_depend_on_what_is_put_aside(monkeypatch):
    rng = random.Random(5)
    rows = _faults([(rng.choice(["user", "assistant", "system", "user", "assistant"]), rng.choice(["x.", "", f"{k}!", f"{k}"])) for k in range(3000)])
    whole = _repair(rows)
    monkeypatch.setattr(conversation_repair, "MAX_NODES", 40)
    assert _repair(rows) == whole


def test_strings_are_ordered_as_text():
    rng, strings, made = random.Random(6), EditStrings(modulus=5), [(0, "")]
    for _ in range(300):
        node, text = rng.choice(made[-20:])
        letter = rng.choice("DIKR")
        made.append((strings.add(node, letter), text + letter))
    for a, x in rng.sample(made, 60):
        for b, y in rng.sample(made, 60):
            assert strings.before(a, b) == (x < y)


def test_report_matches_plain_rules(spark):
    rng, rows = random.Random(7), []
    for conv_id in [None, *range(60)]:
        for turn in rng.sample([None, *range(9)], rng.randrange(1, 6)):
            row = (conv_id, turn, rng.choice([None, "user", "assistant", "system"]), rng.choice([None, "", "a.", "b\n", "Ä!\r\n", "c "]), "x", "y")
            rows += [row] * rng.choice([1, 1, 2])
    rows += [(100, k, ["assistant", "user"][k % 2], f"{k} " * 20_000 + ".", "", "") for k in range(1, 7)]
    turns = spark.createDataFrame(rows, TURNS)
    asked = spark.createDataFrame([(c,) for c in [None, 100, 200, *range(60)] * 2], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns, asked).collect()}

    want = {200: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}
    for conv_id in {r[0] for r in rows}:
        own = sorted((r[1] is not None, r[1] or 0, r[2] or " ", " " if r[3] is None else r[3]) for r in rows if r[0] == conv_id)
        numbers = {t for known, t, _, _ in own if known}
        marked = _faults([(role, text) for _, _, role, text in own])
        pairs = ["".join(m[0][:1] for m in marked[k : k + 2]) for k in range(len(marked) - 1)]
        counts = [sum(m[2] == f for m in marked) for f in ("blank", "duplicate", "truncated")]
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        want[conv_id] = (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), *_cheapest(marked))
    assert got == want


def test_empty_tables(spark):
    turns = spark.createDataFrame([], TURNS)
    assert repair_conversations(turns, turns).count() == 0
    assert repair_conversations(turns, spark.createDataFrame([(1,)], "conv_id long")).first().audit == ""
