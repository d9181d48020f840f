import itertools
import random

from starsieve.llm.filter_audit import audit_filters

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failures(text):
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
    failed = ""
    failed += "A" * (len(words) < 200)
    failed += "B" * (100 * len(set(words)) < 50 * len(words))
    failed += "C" * (100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text))
    return failed + "D" * any(c in "#$%&*|" for c in text)


def expected(docs, labels):
    """Apply every order to every document, one by one."""
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, bad in labels if bad == 1 and i is not None}
    judged = []
    for doc_id, text, part in docs:
        text = text or ""
        repeats = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs)
        judged.append((doc_id, part or "", failures(text) + "E" * repeats))
    want = {}
    for part in {p for _, p, _ in judged}:
        own = [(i, failed) for i, p, failed in judged if p == part]
        taken = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                out = [(i, failed) for i, failed in left if name in failed]
                left = [(i, failed) for i, failed in left if name not in failed]
                taken[name] += len(out)
                failing = sum(name in failed for _, failed in own)
                want[part, order, step] = [len(left), len(out), failing - len(out), sum(failed == name for _, failed in own),
                                           sum(i in good for i, _ in out), sum(i in toxic for i, _ in out)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(taken[order[step - 1]])
    return {key: tuple(row) for key, row in want.items()}


def test_audit_equals_applying_every_order(spark, tmp_path):
    rng = random.Random(2)
    texts = [None, "", "word", "Word &", "é ñ", "same text", " ".join(f"w{i}" for i in range(250)),
             " ".join(f"W{i}" for i in range(250)), "again and " * 150, "x " * 100_000 + "#"]
    ids = rng.sample(range(1000), 60) + [None, None, 5, 5]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None])) for i in ids] + [(2000, "same text", "fr")]
    docs += docs[:2]  # repeated rows
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in ids[:40]] + [(None, 1, 1), (9999, 1, 1)]
    schema = "doc_id long, text string, lang string, part string, n int"
    folder = f"{tmp_path}/docs"
    for part in range(5):  # later files hold smaller ids of the same texts
        rows = [(*row, "x", 1) for row in docs[part::5]]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    judged = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    read = lambda df: {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS) for r in df.collect()}
    assert read(audit_filters(stream(), judged, f"{tmp_path}/state")) == expected(docs, labels)

    # Files that arrive later are added to the same state, and take over as first holders of known texts.
    more = [(-1, "same text", "es"), (-2, "word", "en")]
    spark.createDataFrame([(*row, "x", 1) for row in more], schema).coalesce(1).write.mode("append").parquet(folder)
    assert read(audit_filters(stream(), judged, f"{tmp_path}/state")) == expected(docs + more, labels)


def test_no_documents(spark, tmp_path):
    schema = "doc_id long, text string, lang string"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/docs")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.readStream.schema(schema).parquet(f"{tmp_path}/docs"), labels).count() == 0
