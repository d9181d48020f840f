import datetime as dt

from pyspark.sql import functions as F

from starsieve.operators import intake
from starsieve.operators import model as M
from starsieve.plans import classifier
from starsieve.plans.classifier import score_all_days, score_day
from starsieve.spec import CatalogSpec
from test_model import FAST, training_rows

SPEC = CatalogSpec()


def _forms(spark):
    """Deliveries over four days with redeliveries on later days; made up for the test."""
    fields = list(SPEC.form_fields)
    rows = []
    for sid in range(40):
        day = 1 + sid % 4
        t = dt.datetime(2026, 3, day, 23, 30, 0)
        vals = ["0.7" if f in SPEC.form_numeric_fields else None for f in fields]
        vals[fields.index("Planet_Temperature_Type")] = "Warm" if sid % 2 else "Hot"
        if sid % 9 == 0:
            vals[fields.index("Star_Mass")] = "abc"
        rows.append((sid, t, t, *vals))
        if sid % 3 == 0:
            rows.append((sid, t, t + dt.timedelta(days=2, hours=1), *vals))
    schema = "submission_id bigint, submitted_at timestamp, received_at timestamp, " + ", ".join(
        f"{f} string" for f in fields)
    return spark.createDataFrame(rows, schema)


def test_days_merge_by_key_in_any_order_and_rerun(spark, scratch):
    model = M.fit_classifier(training_rows(spark), SPEC, FAST)
    raw = _forms(spark)
    days = [dt.date(2026, 3, d) for d in range(1, 7)]
    vpath, qpath = f"{scratch}/verdicts", f"{scratch}/quarantine"
    for day in [days[3], days[0], days[5], days[1], days[0], days[2], days[4], days[3]]:
        score_day(spark, model, raw, vpath, qpath, day)
    table = spark.read.parquet(vpath)
    ids = [r[0] for r in table.select("submission_id").collect()]
    assert len(ids) == len(set(ids))
    expected = {r[0] for r in intake.accept_valid_candidates(raw).select("submission_id").collect()}
    assert set(ids) == expected
    first_day = {r["submission_id"]: r["day"] for r in table.collect()}
    assert all(first_day[i] == dt.date(2026, 3, 1 + i % 4) for i in ids)
    quarantined = {r[0] for r in spark.read.parquet(qpath).select("submission_id").collect()}
    assert quarantined == {i for i in range(40) if i % 9 == 0}


def test_a_late_earlier_delivery_moves_its_submission(spark, scratch):
    model = M.fit_classifier(training_rows(spark), SPEC, FAST)
    forms = _forms(spark)
    last = forms.where("submission_id % 4 = 3 AND day(received_at) = 4")
    vpath, qpath = f"{scratch}/verdicts", f"{scratch}/quarantine"
    score_all_days(spark, model, last, vpath, qpath)
    assert {r["day"] for r in spark.read.parquet(vpath).collect()} == {dt.date(2026, 3, 4)}

    # The same submissions, now also delivered two days earlier.
    late = last.union(last.withColumn("received_at", F.col("received_at") - F.expr("INTERVAL 2 DAYS")))
    for days in ([2], [4, 2], [2, 4]):
        for day in days:
            score_day(spark, model, late, vpath, qpath, dt.date(2026, 3, day))
        for path, bad in ((vpath, False), (qpath, True)):
            rows = sorted((r["submission_id"], r["day"]) for r in spark.read.parquet(path).collect())
            assert rows == [(i, dt.date(2026, 3, 2)) for i in range(3, 40, 4) if (i % 9 == 0) == bad]
    # A day without deliveries any more is emptied.
    score_day(spark, model, late.where("day(received_at) > 2"), vpath, qpath, dt.date(2026, 3, 2))
    assert spark.read.parquet(vpath).isEmpty() and spark.read.parquet(qpath).isEmpty()


def test_a_day_reads_its_own_deliveries_and_id_ranges_only(spark, scratch, monkeypatch):
    monkeypatch.setattr(classifier, "ID_RANGE", 10)
    model = M.fit_classifier(training_rows(spark), SPEC, FAST)
    forms = _forms(spark)
    vpath, qpath = f"{scratch}/verdicts", f"{scratch}/quarantine"
    for day in (1, 2, 3, 4):
        # Earlier deliveries are not even given to the run.
        rows = forms.where(f"day(received_at) = {day}")
        score_day(spark, model, rows.where("submission_id < 20") if day == 4 else rows, vpath, qpath, dt.date(2026, 3, day))
    got = sorted((r["submission_id"], r["day"].day) for path in (vpath, qpath) for r in spark.read.parquet(path).collect())
    assert got == [(i, 1 + i % 4) for i in range(40) if i % 4 < 3 or i < 20]
    # A submission whose first delivery is withdrawn belongs to the next one.
    score_day(spark, model, forms.where("submission_id <> 0"), vpath, qpath, dt.date(2026, 3, 1))
    score_day(spark, model, forms, vpath, qpath, dt.date(2026, 3, 4))
    days = {r["submission_id"]: r["day"].day for path in (vpath, qpath) for r in spark.read.parquet(path).collect()}
    assert days == {i: 1 + i % 4 for i in range(40)} | {0: 4}
