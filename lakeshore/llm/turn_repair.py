"""Repair of the order of turns in conversations, at the least cost.

A repaired conversation has turns of a user and an assistant in alternation,
starting with the user and ending with the assistant, maybe after a system
turn; or it has no turns. Turns can be kept, given another role, deleted or
inserted.

What matters about the turns that follow is a vector: for each state of the
grammar, the least cost from there to the end. With its smallest cost taken
off, only a few such vectors exist. So blocks of turns are tabulated once: for
each vector and each sequence of BLOCK turns, the vector before them and the
cost. Conversations are read backward, a block a lookup. The edits are then
read forward: each block is expanded into the vectors of its turns, and of the
edits that keep to the least cost the first in alphabetical order is taken, so
ties are settled over the whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns that one lookup covers.
BLOCK = 4
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: States: nothing yet, after a system turn, after a user's, after an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_INITIALS = "sua"
#: The state after each role, where it may follow.
_KEEP = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT,
         (_ASSISTANT, "u"): _USER}
#: The state after an inserted turn or one with a new role, which can only be the user's or the assistant's.
_NEW = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
#: Kinds of turns: one that must go, or each initial (the last is any other) whole or truncated.
_GONE, _KINDS = 0, 1 + 2 * (len(_INITIALS) + 1)


def kind_of(initial: str, truncated: bool) -> int:
    """The kind of a turn that may stay."""
    return 1 + 2 * (_INITIALS.find(initial) % (len(_INITIALS) + 1) if initial else len(_INITIALS)) + truncated


def edits(kind: int, state: int) -> Iterator[tuple[str, int, int, bool]]:
    """The edits possible in a state before a turn, in alphabetical order: (initial, cost, next state, turn is done)."""
    yield "D", DELETE, state, True
    yield "I", INSERT, _NEW[state], False
    if kind != _GONE:
        letter, truncated = divmod(kind - 1, 2)
        after = _KEEP.get((state, _INITIALS[letter : letter + 1]))
        if after is not None:
            yield "K", TRUNCATED * truncated, after, True
        yield "R", REROLE + TRUNCATED * truncated, _NEW[state], True


def _settle(costs: list[int]) -> tuple[int, ...]:
    """Let turns be inserted where that is cheaper; two are enough to reach any state that can be reached."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_NEW[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def costs_before(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost to the end from each state before a turn, given those after it."""
    return _settle([min(cost + after[to] for _, cost, to, done in edits(kind, state) if done) for state in range(4)])


#: The costs after the last turn: a conversation may end with an assistant's turn or be empty.
END = _settle([0, 99, 99, 0])


@lru_cache(maxsize=1)
def block_tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All vectors, and for each vector and block of kinds the vector before it and the cost that was taken off.

    A block's number has its first turn's kind as the highest digit. Vector 0
    is END.
    """
    vectors, numbers, steps = [END], {END: 0}, []
    for vector in vectors:  # grows while it is read
        row = []
        for kind in range(_KINDS):
            costs = costs_before(kind, vector)
            least = min(costs)
            costs = tuple(c - least for c in costs)
            if costs not in numbers:
                numbers[costs] = len(vectors)
                vectors.append(costs)
            row.append((numbers[costs], least))
        steps.append(row)
    before, cost = np.moveaxis(np.array(steps), 2, 0)
    to, total = before, cost
    for _ in range(BLOCK - 1):  # put one more turn in front
        total = (total[:, None, :] + cost[to].transpose(0, 2, 1)).reshape(len(vectors), -1)
        to = before[to].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, to, total


def _expand(kinds: list[int], after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The costs before each turn of a block, and those after it."""
    costs = [after]
    for kind in reversed(kinds):
        costs.append(costs_before(kind, costs[-1]))
    return costs[::-1]


def cheapest_edits(kinds: list[int]) -> tuple[int, str]:
    """The least cost of a repair and its edits, the first in alphabetical order of those that cost the same."""
    vectors, to, total = block_tables()
    bounds = [0, *range(len(kinds) % BLOCK, len(kinds) + 1, BLOCK)]  # what is no whole block comes first
    blocks = [kinds[a:b] for a, b in zip(bounds, bounds[1:])]
    cost, after = 0, [0]
    for block in blocks[:0:-1]:
        number = 0
        for kind in block:
            number = number * _KINDS + kind
        cost += int(total[after[-1], number])
        after.append(int(to[after[-1], number]))
    first = _expand(blocks[0], vectors[after[-1]])
    cost += first[0][_START]

    audit, state = [], _START
    for block in blocks:
        costs = _expand(block, vectors[after.pop()])
        for kind, here, later in zip(block, costs, costs[1:]):
            done = False
            while not done:
                letter, state, done = next(
                    (letter, to_, done) for letter, price, to_, done in edits(kind, state)
                    if price + (later if done else here)[to_] == here[state])
                audit.append(letter)
    while state in (_SYSTEM, _USER):
        audit.append("I")
        state = _NEW[state]
    return cost, "".join(audit)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns, as (role, text)."""
    out, state, left = [], _START, iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter == "K":
            state = _KEEP[state, role[:1]]
        else:
            state = _NEW[state]
            role = _ROLE[state]
        out.append((role, text))
    return out


_SPACE = " \t\n\v\f\r"


def _describe(turns: list[tuple[int | None, str, str]]) -> tuple:
    """Faults, cheapest edits and repaired turns of one conversation."""
    seen, kinds = set(), []
    blank = duplicate = cut = 0
    for turn in turns:
        _, role, text = turn
        end = text.rstrip(_SPACE)[-1:]
        if not end:
            blank += 1
            kinds.append(_GONE)
        elif turn[1:] in seen:
            duplicate += 1
            kinds.append(_GONE)
        else:
            truncated = end not in ".!?"
            cut += truncated
            kinds.append(kind_of(role[:1], truncated))
        seen.add(turn[1:])
    pairs = zip(turns, turns[1:])
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairs)
    numbers = {n for n, _, _ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit = cheapest_edits(kinds)
    repaired = [{"role": r, "text": t} for r, t in apply_edits([t[1:] for t in turns], audit)]
    return gaps, blank, duplicate, cut, illegal, cost, audit, repaired


_RESULT = pa.schema([
    ("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
])
#: Repaired text that is handed on at once.
_OUT_CHARS = 1 << 22


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose turns follow one another; only one is held at a time."""
    rows, size, turns, current = [], 0, [], None
    for batch in batches:
        for conv, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if turns and conv != current:
                rows.append((current, *_describe(turns)))
                turns = []
                if size > _OUT_CHARS:
                    yield pa.RecordBatch.from_pylist([dict(zip(_RESULT.names, r)) for r in rows], _RESULT)
                    rows, size = [], 0
            current = conv
            turns.append(tuple(turn))
            size += len(turn[2])
    if turns:
        rows.append((current, *_describe(turns)))
    yield pa.RecordBatch.from_pylist([dict(zip(_RESULT.names, r)) for r in rows], _RESULT)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of each conversation and the cheapest edits that repair it.

    ``turns`` has (conv_id, turn, role, text). Turns are put in order by turn,
    then role and text; null numbers come first. A null role or text is one
    space. Rows without a conv_id form one conversation. Other columns are not
    looked at.

    A turn's first fault counts: blank (only white space), duplicate (the role
    and text of an earlier turn) or truncated (its last character is none of
    ``.!?``). ``gaps`` are missing numbers between the first and the last turn;
    ``illegal`` counts neighbours whose roles may not follow each other.

    To keep a turn costs nothing, to make it a user's or assistant's 3, to
    delete it 4, to insert an empty one 3. Blank and duplicate turns must be
    deleted; a truncated one that stays costs 3 more. ``audit`` has the initials
    of the cheapest edits (of equally cheap ones, the first in alphabetical
    order), ``cost`` their cost and ``repaired`` the resulting (role, text).
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return in_order.mapInArrow(
        _repair, f"conv_id long, {counts}, audit string, repaired array<struct<role string, text string>>")
