"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation may begin with a system turn; after it, user and assistant take turns, and the
assistant has the last word.  Each conversation is brought there by the cheapest edits: keep a turn,
give it another role, delete it, or insert an empty one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.columns import ASCII_SPACE

#: Cost of each edit, by its letter in the audit.  A kept or reroled turn that is cut off costs ``CUT_OFF`` more.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
CUT_OFF = 5
#: Turns that one search covers; longer conversations are searched block by block.
BLOCK = 256

BEGIN, SYSTEM, USER, ASSISTANT = range(4)
STATES = (BEGIN, SYSTEM, USER, ASSISTANT)
#: A conversation may end before its first turn or after an assistant turn.
ENDS = (BEGIN, ASSISTANT)
#: From each state, the state after a turn whose role begins with a letter.
NEXT = {BEGIN: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
FILL = {"u": "user", "a": "assistant"}
SOUND_PAIRS = ("su", "ua", "au")


def with_faults(turns: DataFrame) -> DataFrame:
    """The turns with ``fault``: the first that applies of blank, duplicate and truncated, else NULL.

    Blank turns have no character but ASCII white space, duplicates have the role and text of an
    earlier turn of their conversation, and truncated ones do not end in a full stop, exclamation
    mark or question mark.  A NULL role or text counts as one space.
    """
    plain = turns.select(F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    last = F.right(F.rtrim("text", F.lit(ASCII_SPACE)), F.lit(1))
    return plain.repartition("conv_id").withColumn("__copy", F.row_number().over(earlier)).select(
        *plain.columns,
        F.when(last == "", "blank").when(F.col("__copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated").alias("fault"),
    )


def repair(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), its faults and its repaired form.

    Turns go by ``turn``, NULLs first, then by role and text.  ``gaps`` counts the numbers missing
    between the first and the last turn, ``blank``, ``duplicate`` and ``truncated`` the turns with
    that fault, and ``illegal`` the neighbours whose roles may not follow each other.  ``cost`` and
    ``audit`` are the sum and the letters of the cheapest edits, of equally cheap ones the first in
    ASCII order; ``repaired`` has the turns (``role``, ``text``) that they leave.  Blank and
    duplicate turns are always deleted.  A NULL ``conv_id`` is a conversation of its own; further
    columns are not used.  A conversation is one row of the result, so its repaired text must fit in
    one; everything else about it is held in blocks.
    """
    counts = [T.StructField(n, T.LongType()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    turn = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    result = T.StructType(
        [T.StructField("conv_id", T.LongType()), *counts, T.StructField("audit", T.StringType()), T.StructField("repaired", T.ArrayType(turn))]
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    return with_faults(turns).sortWithinPartitions(*order).mapInArrow(_repair_batches, result)


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "turn", "role", "text", "fault"))))
    done, size, names = [], 0, ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired")
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        done.append(dict(zip(names, (conv_id, *repaired_turns([row[1:] for row in own])))))
        size += sum(len(t["text"]) for t in done[-1]["repaired"])
        if len(done) == 1000 or size > 1 << 22:
            yield pa.RecordBatch.from_pylist(done, _ARROW)
            done, size = [], 0
    if done:
        yield pa.RecordBatch.from_pylist(done, _ARROW)


_ARROW = pa.schema(
    [("conv_id", pa.int64())]
    + [(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


def repaired_turns(rows: list[tuple]) -> tuple:
    """Gaps, the four fault counts, cost, audit and repaired turns of one conversation (turn, role, text, fault)."""
    numbers = {turn for turn, *_ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [fault for *_, fault in rows]
    initials = [role[:1] for _, role, *_ in rows]
    illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits(list(zip(initials, faults)))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, list(_edited(rows, audit))


def _edited(rows: list[tuple], audit: str) -> Iterator[dict]:
    left, state = iter(rows), BEGIN
    for edit in audit:
        _, role, text, _ = (None, "", "", None) if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit != "K":
            role = FILL["a" if state == USER else "u"]
        state = NEXT[state][role[:1]]
        yield {"role": role, "text": text}


def cheapest_edits(rows: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and audit of the cheapest edits of turns given as (first letter of the role, fault).

    Blocks are searched from every state they can begin in to every state they can end in.  Of
    equally cheap ways to one point none begins with another, so the least audit up to a block
    stays the least whatever follows.
    """
    best = {BEGIN: (0, "")}
    for low in range(0, len(rows), BLOCK):
        block, last = rows[low : low + BLOCK], low + BLOCK >= len(rows)
        found = [
            ((cost + more, audit + edits), end[0])
            for start, (cost, audit) in best.items()
            for end in ([ENDS] if last else [(s,) for s in STATES])
            for more, edits in search(block, start, end)
        ]
        best = {}
        for way, end in found:
            best[end] = min(way, best.get(end, way))
    return best[BEGIN]


@lru_cache(maxsize=1 << 12)
def _edits(initial: str | None, fault: str | None) -> tuple[dict, dict]:
    """Edits of a turn, or insertions where ``initial`` is None, by the state before and by the state after them.

    Each is its letter, its cost and the state at its other end.
    """
    cut = CUT_OFF if fault == "truncated" else 0
    found = [] if initial is None else [("D", COSTS["D"], s, s) for s in STATES]
    for before, turns in NEXT.items():
        for letter, after in turns.items():
            if initial is None:
                found += [("I", COSTS["I"], before, after)] if letter in FILL else []
            elif fault not in ("blank", "duplicate"):
                if letter == initial:
                    found.append(("K", COSTS["K"] + cut, before, after))
                elif letter in FILL:
                    found.append(("R", COSTS["R"] + cut, before, after))
    return (
        {s: [(letter, cost, after) for letter, cost, before, after in found if before == s] for s in STATES},
        {s: [(letter, cost, before) for letter, cost, before, after in found if after == s] for s in STATES},
    )


def _neighbours(rows: list, node: tuple[int, int], back: int) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """Letter, cost and far end of each edit that begins at ``node`` (turns behind it, state), or ends there."""
    at, state = node
    yield from ((letter, cost, (at, other)) for letter, cost, other in _edits(None, None)[back][state])
    if back and at > 0:
        yield from ((letter, cost, (at - 1, other)) for letter, cost, other in _edits(*rows[at - 1])[1][state])
    elif not back and at < len(rows):
        yield from ((letter, cost, (at + 1, other)) for letter, cost, other in _edits(*rows[at])[0][state])


def search(rows: list[tuple[str, str | None]], start: int, ends: Iterable[int]) -> list[tuple[int, str]]:
    """Cost and audit of the cheapest edits that lead from ``start`` to one of ``ends``; no entry if none do.

    Two searches run towards each other, one from each end.  Once the costs still open add up to
    more than the best crossing, every crossing of that cost is complete on both sides, and the
    least of their joined audits is taken.
    """
    ways = ({(0, start): (0, "")}, {(len(rows), end): (0, "") for end in ends})
    # Edits without cost use up a turn, so at equal cost nodes are settled in the order of those edits.
    heaps = ([(0, 0, (0, start))], [(0, -len(rows), node) for node in ways[1]])
    settled, best = (set(), set()), None
    joined = lambda node: (ways[0][node][0] + ways[1][node][0], ways[0][node][1] + ways[1][node][1])
    for node in ways[0].keys() & ways[1].keys():
        best = joined(node)[0]
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        cost, _, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side].add(node)
        audit = ways[side][node][1]
        for letter, more, other in _neighbours(rows, node, side):
            way = (cost + more, letter + audit if side else audit + letter)
            if other not in ways[side] or way < ways[side][other]:
                ways[side][other] = way
                heapq.heappush(heaps[side], (way[0], -other[0] if side else other[0], other))
                if other in ways[1 - side]:
                    total = way[0] + ways[1 - side][other][0]
                    best = total if best is None else min(best, total)
    crossings = [joined(node) for node in ways[0].keys() & ways[1].keys()]
    return [min(crossings)] if crossings else []
