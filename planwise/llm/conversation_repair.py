"""The cheapest edits that turn damaged conversations into well-formed ones.

A well-formed conversation is empty, or has turns of user and assistant by turns, ending with the assistant,
after at most one system turn. Turns are kept (K), given another role (R), deleted (D) or inserted (I). Of
edits that cost the same, those whose letters come first in ASCII order are taken.

All of this is one shortest path. A state is the role of the last turn, and every edge has one integer for
its weight: the high digits are the cost, and the low digits hold the letters of the edge's edits in a field
of fixed width at the place of its turn, padded with zeros. The smallest sum is then the answer, and its low
digits spell the edits. Long conversations are cut into runs of `RUN` turns, so that the integers stay small:
what came before a run enters it as a cost and a rank among the states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What it costs to insert a turn or give it another role, to delete one, and to keep one without an end.
INSERT, REROLE, DELETE, UNFINISHED = 3, 3, 4, 3
#: Turns whose edits are packed in one integer.
RUN = 64
#: Characters of text in a batch of results.
BATCH_TEXT = 1 << 22

_BLANKS = " \t\n\v\f\r"
_LETTERS = " DIKR"
_ROLES = ("s", "u", "a")
#: Bits of a letter, and of the letters of one turn: up to two inserted turns, then the turn's own edit.
_BITS, _FIELD = 3, 9
#: The state after a role's initial; states are the initials themselves, and "" before any turn.
_NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def _added(state: str) -> str:
    """The initial of the only role that can be added after a state, apart from system."""
    return "a" if state == "u" else "u"


def _field(letters: str) -> int:
    return sum(_LETTERS.index(x) << _BITS * (2 - i) for i, x in enumerate(letters))


def _edges(state: str, initial: str, fault: str) -> list[tuple[str, int, int]]:
    """Next state, cost and letters of all ways to edit a turn; inserted turns come before it."""
    found = []
    for inserted in range(3):
        cost, letters = INSERT * inserted, "I" * inserted
        found.append((state, cost + DELETE, _field(letters + "D")))
        if fault not in ("blank", "duplicate"):
            cost += UNFINISHED if fault == "truncated" else 0
            if (state, initial) in _NEXT:
                found.append((_NEXT[state, initial], cost, _field(letters + "K")))
            found.append((_added(state), cost + REROLE, _field(letters + "R")))
        state = _added(state)
    return found


#: The edges from every state, by the turn's initial (empty: any other) and fault.
_EDGES = {
    (state, initial, fault): _edges(state, initial, fault)
    for state in ("", "s", "u", "a")
    for initial in ("", "s", "u", "a")
    for fault in ("", "blank", "duplicate", "truncated")
}


def _shortest(start: dict[str, tuple[int, int]], run: list[tuple[str, str]]) -> dict[str, tuple[int, int, int]]:
    """For every state after a run: its cost, the rank of the state it began in, and its letters.

    `start` has the cost and rank of each state before the run of turns (initial, fault).
    """
    top = _FIELD * len(run)
    best = {state: cost << top + _BITS | rank << top for state, (cost, rank) in start.items()}
    for i, (initial, fault) in enumerate(run, 1):
        reached: dict[str, int] = {}
        for state, weight in best.items():
            for after, cost, letters in _EDGES[state, initial if initial in _ROLES else "", fault]:
                total = weight + (cost << top + _BITS) + (letters << top - _FIELD * i)
                if total < reached.get(after, total + 1):
                    reached[after] = total
        best = reached
    return {s: (v >> top + _BITS, v >> top & 7, v & (1 << top) - 1) for s, v in best.items()}


def _spelled(state: str, run: list, letters: int) -> Iterator[tuple[object, str, str]]:
    """Each edit of a run, as (turn or None, letter, new initial); a kept turn's initial is its own."""
    for i, (turn, initial, _) in enumerate(run, 1):
        field = letters >> _FIELD * (len(run) - i)
        for k in (2, 1, 0):
            letter = _LETTERS[field >> _BITS * k & 7]
            if letter == " ":
                continue
            if letter != "D":
                state = _NEXT[state, initial] if letter == "K" else _added(state)
            yield (None if letter == "I" else turn), letter, state


def cheapest_edits(turns: Iterable[tuple[object, str, str]]) -> Iterator[tuple[object, str, str]]:
    """The edits of one conversation's turns (turn, initial of its role, fault), in order.

    Edits are given out as soon as no later turn can change them.
    """
    ranks, start, waiting = [""], {"": (0, 0)}, []
    for run in batched(turns, RUN):
        ends = _shortest(start, [(initial, fault) for _, initial, fault in run])
        begun = {rank for _, rank, _ in ends.values()}
        if len(begun) == 1:
            yield from _settled(waiting, ranks[begun.pop()])
            waiting = []
        waiting.append((run, ranks, ends))
        ranks = sorted(ends, key=lambda s: ends[s][1:])
        start = {s: (ends[s][0], rank) for rank, s in enumerate(ranks)}
    after = {"": "", "a": "", "u": "I", "s": "II"}
    last = min(start, key=lambda s: (start[s][0] + INSERT * len(after[s]), start[s][1], after[s]))
    yield from _settled(waiting, last)
    for _ in after[last]:
        last = _added(last)
        yield None, "I", last


def _settled(waiting: list, state: str) -> Iterator[tuple[object, str, str]]:
    """The edits of some runs in a row that end in a state."""
    known = []
    for run, ranks, ends in reversed(waiting):
        _, rank, letters = ends[state]
        state = ranks[rank]
        known.append((state, run, letters))
    for state, run, letters in reversed(known):
        yield from _spelled(state, run, letters)


def _fault(text: str, again: bool) -> str:
    said = text.rstrip(_BLANKS)
    return "blank" if not said else "duplicate" if again else "" if said[-1] in ".!?" else "truncated"


EDITS = "conv_id bigint, turn bigint, role string, text string, fault string, edit string, new_role string"


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "turn", "role", "text", "fault", "edit", "new_role"]
    roles = {"u": "user", "a": "assistant"}
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in range(5)), strict=True))
    held, size = [], 0

    def packed() -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), *[pa.string()] * 5]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)

    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        judged = (((turn, role, text, fault := _fault(text, again)), role[:1], fault) for _, turn, role, text, again in turns)
        for turn, letter, state in cheapest_edits(judged):
            number, role, text, fault = turn or (None, None, "", None)
            held.append((conv_id, number, role, text, fault, letter, None if letter == "D" else role if letter == "K" else roles[state]))
            size += len(text) + 64
            if size > BATCH_TEXT:
                yield packed()
                held, size = [], 0
    if held:
        yield packed()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation in `turns` (conv_id, turn, role, text), with what it was made on.

    Turns are taken in the order of `turn` (nulls first), then role and text; nulls in those two count as
    empty. A turn's `fault` is that it is blank, a duplicate of an earlier turn of the conversation, or
    truncated (without `.`, `!` or `?` at its end); the first of these counts. Blank turns and duplicates are
    always deleted. `edit` is the letter and `new_role` the role afterwards, null for a deleted turn. An
    inserted turn has an empty text and null turn, role and fault. Rows without a conv_id are one
    conversation. Other columns aren't read.

    A conversation's rows are in one partition, in order, and pass through it as a stream.
    """
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    source = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    marked = source.repartition("conv_id").withColumn("again", earlier > 1)
    return marked.sortWithinPartitions("conv_id", *order).mapInArrow(_repaired, EDITS)


SUMMARY = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


def _summary(rows: Iterator[tuple]) -> tuple:
    """Counts, cost, letters and digest of one conversation's edits."""
    numbers, lowest, highest, before, illegal, cost, letters = 0, None, None, None, 0, 0, []
    faults = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
    digest, joint = hashlib.sha256(), b""
    for _, turn, role, text, fault, letter, new_role in rows:
        letters.append(letter)
        cost += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[letter]
        if letter != "I":
            if fault:
                faults[fault] += 1
                cost += UNFINISHED if fault == "truncated" and letter != "D" else 0
            illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            if turn is not None and turn != highest:
                numbers, lowest, highest = numbers + 1, turn if lowest is None else lowest, turn
        if letter != "D":
            digest.update(joint + f"{new_role}:{text}".encode())
            joint = b"\n"
    gaps = highest - lowest + 1 - numbers if numbers else 0
    return gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of `edits`, which `repair_conversations` has just returned.

    `gaps` is how many turn numbers are missing between the first and the last, `illegal` how many turns may
    not follow the one before by their roles, and `audit` the letters of all edits. `repaired_sha256` is the
    digest of the repaired turns as `role:text` lines. Counts are of the turns before their repair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        conversations = ((conv_id, *_summary(own)) for conv_id, own in groupby(rows, key=lambda row: row[0]))
        types = [*[pa.int64()] * 7, pa.string(), pa.string()]
        for some in batched(conversations, 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], names=[c.split()[0] for c in SUMMARY.split(", ")])

    return edits.mapInArrow(run, SUMMARY)
