"""Repairs against a search through all edits of short conversations; the turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from planwise.llm import conversation_repair

ROLES = ["system", "user", "assistant", " ", "tool"]


def plain_faults(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def plain_repair(turns):
    """The least (cost, letters, digest) of all sequences of edits, with up to two turns inserted at each place."""
    found = []

    def go(i, roles, lines, cost, letters):
        if cost > 4 * len(turns):
            return
        if i == len(turns):
            if re.fullmatch("(s?(ua)+)?", roles):
                found.append((cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()))
        else:
            _, role, text = turns[i]
            go(i + 1, roles, lines, cost + 4, letters + "D")
            if faults[i] not in ("blank", "duplicate"):
                more = 3 * (faults[i] == "truncated")
                go(i + 1, roles + (role[:1] or "?"), [*lines, f"{role}:{text}"], cost + more, letters + "K")
                for new in ("user", "assistant"):
                    go(i + 1, roles + new[0], [*lines, f"{new}:{text}"], cost + more + 3, letters + "R")
        if not letters.endswith("II"):
            for new in ("user", "assistant"):
                go(i, roles + new[0], [*lines, f"{new}:"], cost + 3, letters + "I")

    faults = plain_faults(turns)
    go(0, "", [], 0, "")
    return min(found)


def plain_summary(turns):
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
    faults, numbers = plain_faults(turns), {t for t, _, _ in turns if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(turns)]
    cost, letters, digest = plain_repair(turns)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, digest


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(11)
    texts = ["Yes.", "No", "Why? ", "", "é!\n", "And then", None, "\x1c"]
    made = {}
    for c in range(300):
        weights = [1, 4, 4, 1, 1] if c % 2 else [1, 1, 1, 1, 1]
        made[c] = [(pick.choice([*range(7), None]), pick.choices([*ROLES[:4], None], weights)[0], pick.choice(texts)) for _ in range(pick.randint(1, 5))]
    return made


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(c, *t, 1) for c, turns in conversations.items() for t in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int").repartition(5)
    found = conversation_repair.summarize_repairs(conversation_repair.repair_conversations(table)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {c: plain_summary(turns) for c, turns in conversations.items()}


@pytest.mark.parametrize("run", [1, 2, 3])
def test_runs_change_nothing(monkeypatch, run):
    pick = random.Random(run)
    faults = ["", "", "truncated", "blank", "duplicate"]
    for _ in range(400):
        turns = [(i, pick.choice(["s", "u", "a", " ", ""]), pick.choice(faults)) for i in range(pick.randint(0, 12))]
        monkeypatch.setattr(conversation_repair, "RUN", 64)
        whole = list(conversation_repair.cheapest_edits(turns))
        monkeypatch.setattr(conversation_repair, "RUN", run)
        assert list(conversation_repair.cheapest_edits(turns)) == whole


def test_a_very_long_conversation_is_a_stream():
    turns = ((i, "ua"[i % 2], "truncated" if i % 1000 == 7 else "") for i in range(200_000))
    edits = conversation_repair.cheapest_edits(turns)
    assert next(edits) == (0, "K", "u")
    assert sum(1 for _ in edits) == 199_999


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.summarize_repairs(conversation_repair.repair_conversations(table)).collect() == []
