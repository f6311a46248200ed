import hashlib
import random
import re

import pytest

from emporium.llm import jobs, turn_repair

TURNS = "conv_id long, turn long, role string, text string"
SPACE = " \t\n\x0b\x0c\r"


def by_exhaustion(rows):
    """Least (cost, audit) over all edits, relaxed step by step until nothing changes."""
    best = {(0, ""): (0, "")}  # turns behind, role letters so far reduced to their last
    changed = True
    while changed:
        changed = False
        for (at, last), (cost, audit) in list(best.items()):
            steps = [("I", 5, at, "u"), ("I", 5, at, "a")]
            if at < len(rows):
                initial, fault = rows[at]
                steps.append(("D", 2, at + 1, None))
                if fault not in ("blank", "duplicate"):
                    cut = 5 * (fault == "truncated")
                    steps += [("K", cut, at + 1, initial), ("R", 1 + cut, at + 1, "u"), ("R", 1 + cut, at + 1, "a")]
            for letter, more, to, role in steps:
                if role == "" or role is not None and last + role not in ("s", "u", "su", "ua", "au"):
                    continue
                node, way = (to, last if role is None else role), (cost + more, audit + letter)
                if node not in best or way < best[node]:
                    best[node], changed = way, True
    return min(best[n] for n in ((len(rows), ""), (len(rows), "a")) if n in best)


def expected(rows):
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    turns = {t for t, *_ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    cost, audit = by_exhaustion(list(zip(initials, faults)))
    repaired, left, last = [], list(rows), ""
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else left.pop(0)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        last = role[:1]
        repaired.append(f"{role}:{text}")
    assert re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r in repaired))
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(repaired).encode()).hexdigest(),
    )


@pytest.mark.parametrize("block", [2, 256])
def test_equals_exhaustive_search(spark, monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    rng = random.Random(block)
    # Invented turns with every kind of damage.
    rows = [
        (conv, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(["Yes.", "No!", "Why?\n", "and", " \t", "", None, "é"]))
        for conv in range(150)
        for _ in range(rng.randrange(1, 9))
    ]
    rows += [(None, 1, "assistant", "Hm."), (None, 2, "user", "Hm.")]
    frame = spark.createDataFrame(rows, TURNS)
    got = {r["conv_id"]: r for r in turn_repair.repair(frame.withColumn("fault", frame.role)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        digest = hashlib.sha256("\n".join(f"{t['role']}:{t['text']}" for t in r["repaired"]).encode()).hexdigest()
        assert (*r[1:8], digest) == expected([x[1:] for x in rows if x[0] == conv]), conv


def test_search_in_blocks_equals_one_search():
    rng = random.Random(4)
    for _ in range(60):
        rows = [(rng.choice("suaxuaua"), rng.choice([None, None, None, "blank", "truncated"])) for _ in range(rng.randrange(300))]
        assert turn_repair.cheapest_edits(rows) == by_exhaustion(rows)


def test_conversations_without_turns(spark):
    ids = spark.createDataFrame([(1,), (1,), (2,), (None,)], "conv_id long")
    turns = spark.createDataFrame([(2, 0, "user", "Hi."), (2, 1, "assistant", "Hello.")], TURNS)
    got = {r["conv_id"]: r for r in jobs.repaired_conversations(ids, turns).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(got[1]) == (1, 0, 0, 0, 0, 0, 0, "", nothing) and tuple(got[None])[1:] == tuple(got[1])[1:]
    assert got[2]["audit"] == "KK" and got[2]["repaired_sha256"] == hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest()
    assert turn_repair.repair(turns.limit(0)).collect() == []
