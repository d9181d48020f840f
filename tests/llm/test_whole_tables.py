"""Tables with repeated rows, repeated and null ids, and columns named like those that operators add."""

import numpy as np

import corpus_pipeline
from starsieve.llm.decontamination import benchmark_overlap, drop_contaminated
from starsieve.llm.exact_duplicates import drop_exact_duplicates
from starsieve.llm.license_scan import license_notices
from starsieve.llm.near_duplicates import drop_near_duplicates

SCHEMA = "doc_id long, text string, row long, at int, block string, bits int, words string, listed boolean, _id int, _at int, _block int"


def table(spark, rows):
    own = [10, 20, "b", 30, "w", True, 40, 50, 60]
    return spark.createDataFrame([(*row, *own) for row in rows], SCHEMA)


def kept(df, dropped):
    assert dropped.columns == df.columns
    rows = dropped.collect()
    assert all(tuple(r)[2:] == (10, 20, "b", 30, "w", True, 40, 50, 60) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


LONG = " ".join(f"word{i}" for i in range(60))


def test_copies_go_by_row(spark):
    df = table(spark, [(1, "same"), (1, "same"), (None, "none"), (None, "none"), (5, "mixed"), (None, "mixed"), (4, " mixed"), (1, "other")])
    assert kept(df, drop_exact_duplicates(df)) == [(1, "other"), (1, "same"), (4, " mixed"), (5, "mixed"), (None, "none")]


def test_near_copies_go_by_row(spark):
    near = LONG + " end"
    df = table(spark, [(7, LONG), (7, LONG), (3, near), (None, near), (None, "alone at last"), (None, None), (3, "another text")])
    assert kept(df, drop_near_duplicates(df)) == [(3, "another text"), (3, near), (None, "alone at last"), (None, None)]


def test_contaminated_texts_go_by_row(spark):
    items = spark.createDataFrame([("x", LONG), ("y", "short item")], "item_id string, text string")
    df = table(spark, [(1, LONG), (1, LONG), (1, "clean"), (None, "a short item"), (None, "clean too"), (None, "clean too")])
    assert kept(df, drop_contaminated(df, items)) == [(1, "clean"), (None, "clean too"), (None, "clean too")]
    # The rows are the same however many broadcasts the benchmark takes.
    found = [sorted(map(str, benchmark_overlap(df, items, block_bytes=size).collect())) for size in (1 << 20, 1)]
    assert len(found[0]) == 6 and found[0] == found[1]


def test_notices_are_found_by_row(spark):
    df = table(spark, [(None, "CC BY"), (None, "all rights reserved"), (2, "none"), (2, "cc by cc by"), (2, "none")])
    got = [(r.doc_id, r.n_words, [p.label for p in r.phrases]) for r in license_notices(df).collect()]
    assert sorted(got, key=str) == [(2, 1, []), (2, 1, []), (2, 4, ["cc-by"] * 2), (None, 2, ["cc-by"]), (None, 3, ["reserved"])]


def test_pipeline_packs_each_text_once(spark, tmp_path):
    random = np.random.default_rng(4)
    prose = lambda n: " ".join("".join(random.choice(list("abcdefgh"), 5)) for _ in range(n)) + "."
    clean = ["you utter " + prose(30) for _ in range(200)]
    passage = prose(30)
    # Made-up abuse, so that the lexicon has something to learn.
    toxic = [f"{prose(20)} you utter zqworm {prose(10)}" for _ in range(40)]
    texts = clean + toxic + [clean[0], clean[0] + " end", passage, None, None, ""]
    rows = [(i, text, "en", "src", 1) for i, text in enumerate(texts)] + [(3, clean[3], "en", "src", 1), (None, clean[4], "en", "src", 1)]
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    write("documents", rows, "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(i, 1, int(i >= 200)) for i in range(240)], "doc_id long, quality int, toxic int")
    write("benchmark", [(1, passage)], "item_id long, text string")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(p.doc_id for p in pieces) == [*range(200), 243]
    assert all(p.offset + p.length <= 2048 for p in pieces)
