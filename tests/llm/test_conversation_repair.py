import hashlib
import itertools
import random
import re

from starsieve.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, fault string"


def every_repair(rows):
    """All edit lists no dearer than deleting every row, as (cost, audit, repaired text)."""
    def step(i, left):
        for n in range(left // 3 + 1):
            for roles in itertools.product(("user", "assistant"), repeat=n):
                inserted = (3 * n, "I" * n, [(role, "") for role in roles])
                if i == len(rows):
                    yield inserted
                    continue
                role, text, fault = rows[i]
                edits = [(4, "D", [])]
                if fault in (None, "truncated"):
                    extra = 3 if fault else 0
                    edits += [(extra, "K", [(role, text)])] + [(3 + extra, "R", [(new, text)]) for new in ("user", "assistant")]
                for edit in edits:
                    if inserted[0] + edit[0] <= left:
                        for rest in step(i + 1, left - inserted[0] - edit[0]):
                            yield tuple(a + b + c for a, b, c in zip(inserted, edit, rest))
    for cost, audit, turns in step(0, 4 * len(rows)):
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in turns)):
            yield cost, audit, "\n".join(f"{role}:{text}" for role, text in turns)


def expected(rows):
    """Report of one conversation, given as (turn, role, text), by trying every repair."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, judged = set(), []
    for _, role, text in rows:
        shown = text.strip(" \t\n\v\f\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit, text = min(every_repair(judged))
    count = lambda kind: sum(fault == kind for _, _, fault in judged)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(judged))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, count("blank"), count("duplicate"), count("truncated"),
            illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_repairs_are_the_cheapest_of_all(spark):
    # Made-up chat turns with every kind of damage.
    rng = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    said = ["Hello.", "Hello.", "Why?", "Because", "It é s so! \t", "", " \n", None]
    talks = {key: [(rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(roles), rng.choice(said)) for _ in range(rng.randint(1, 4))]
             for key in [None, *range(60)]}
    rows = [(key, *row, "x") for key, talk in talks.items() for row in talk]
    rng.shuffle(rows)
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {key: expected(talk) for key, talk in talks.items()}


def test_long_conversation_and_empty_table(spark):
    # A made-up talk of 30,000 turns with one missing and one repeated, and a very long turn.
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}" + "a" * (2_000_000 if i == 9 else 0) + ".", "x") for i in range(30_000)]
    rows[20_000:20_001] = [rows[19_999]]
    df = spark.createDataFrame(rows, SCHEMA)
    (got,) = repair_conversations(df).collect()
    assert (got.gaps, got.duplicate, got.illegal, got.cost) == (1, 1, 2, 7)
    assert got.audit == "K" * 20_000 + "DI" + "K" * 9_999
    assert repair_conversations(df.where("false")).count() == 0
