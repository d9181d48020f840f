import itertools
import random
from collections import Counter

import numpy as np
import pytest

from starsieve.llm.components import connected_components
from starsieve.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from starsieve.llm.near_duplicates import bag_minhash, drop_near_duplicates, near_duplicates


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def test_exact_duplicates_ignore_white_space_runs(texts):
    df = texts("a b", "a \t\n b", None, "", "a b ", "A b", "a b")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(df).collect()}
    assert got == {1: (1, 3, True), 2: (1, 3, False), 7: (1, 3, False), 3: (3, 2, True), 4: (3, 2, False), 5: (5, 1, True), 6: (6, 1, True)}
    kept = drop_exact_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 5, 6]


def test_duplicates_of_an_empty_table(texts):
    assert exact_duplicates(texts("a").where("false")).count() == 0
    assert near_duplicates(texts("a").where("false")).count() == 0


def classes_by_brute_force(rows):
    """For each text the place of the first one of its class."""
    bags = []
    for text in rows:
        w = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        n = min(5, len(w))
        bags.append(Counter(tuple(w[i:i + n]) for i in range(len(w) - n + 1)) if n else Counter())
    want = list(range(len(rows)))
    for b in range(len(rows)):
        for a in range(b):
            if bags[a] and bags[b] and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                old, new = max(want[a], want[b]), min(want[a], want[b])
                want = [new if x == old else x for x in want]
    return want


def test_near_duplicates_equal_classes_by_brute_force(texts):
    rows = []
    for group in range(12):
        base = words(group, 60 + 5 * group)
        rows.append(" ".join(base))
        for copy in range(group % 4):
            changed = list(base)
            for at in random.Random(100 * group + copy).sample(range(len(base)), copy):
                changed[at] = "changed"
            rows.append(" ".join(changed))
    rows += [None, "", "!!!", "???", "one two", "One, two!", rows[0].upper(), "long " * 30_000]
    want = classes_by_brute_force(rows)
    df = texts(*rows)
    got = {r.doc_id: r.class_id for r in near_duplicates(df).collect()}
    assert got == {i + 1: c + 1 for i, c in enumerate(want)}
    assert sorted(r.doc_id for r in drop_near_duplicates(df).select("doc_id").collect()) == sorted({c + 1 for c in want})


@pytest.mark.parametrize("block_shingles", [1 << 16, 300])
def test_pairs_are_found_among_many_texts_that_are_almost_similar(texts, block_shingles):
    # Two texts of a pair differ in one word, those of different pairs in three or more.
    base, rows = words(1, 80), []
    for i, places in enumerate(itertools.islice(itertools.combinations(range(5, 70, 5), 2), 40)):
        changed = list(base)
        for place in places:
            changed[place] = f"first{i}"
        rows.append(" ".join(changed))
        changed[75] = f"second{i}"
        rows.append(" ".join(changed))
    random.Random(3).shuffle(rows)
    want = classes_by_brute_force(rows)
    assert len(set(want)) == 40
    got = {r.doc_id: r.class_id for r in near_duplicates(texts(*rows), bands=6, rows=1, block_shingles=block_shingles).collect()}
    assert got == {i + 1: c + 1 for i, c in enumerate(want)}


@pytest.mark.parametrize("weights", [(1, 1), (3, 1), (40, 25)])
def test_signatures_estimate_weighted_jaccard(weights):
    a, b = weights
    text = np.repeat([0, 1], 30)
    item = np.concatenate([np.arange(30), np.arange(10, 40)]).astype(np.uint64)
    weight = np.repeat([a, b], 30)
    signature = bag_minhash(text, item, weight, 2, 4000)
    true = 20 * min(a, b) / (10 * a + 20 * max(a, b) + 10 * b)
    assert abs((signature[0] == signature[1]).mean() - true) < 0.04


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 130), 100)}
