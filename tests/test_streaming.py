import datetime as dt

from pyspark.sql import functions as F

from starsieve.operators import intake
from starsieve.spec import CatalogSpec
from starsieve.streaming.candidates import candidate_stream, read_sink, start_validation

SPEC = CatalogSpec()


def _deliveries(spark):
    """Candidate deliveries spread over three files with redeliveries and a bad record; made up for the test."""
    fields = list(SPEC.form_fields)
    rows = []
    for sid in range(30):
        day = 1 + sid % 3
        t = dt.datetime(2026, 2, day, 10, 0, 0)
        vals = ["2.5" if f in SPEC.form_numeric_fields else None for f in fields]
        if sid % 7 == 0:
            vals[fields.index("Planet_Mass")] = "1,5"
        rows.append((sid, t, t, day, *vals))
        if sid % 5 == 0:  # redelivered a day later, possibly in a later file
            rows.append((sid, t, t + dt.timedelta(days=1), min(day + 1, 3), *vals))
    schema = ("submission_id bigint, submitted_at timestamp, received_at timestamp, file_no int, "
              + ", ".join(f"{f} string" for f in fields))
    return spark.createDataFrame(rows, schema)


def test_stream_restart_neither_loses_nor_repeats(spark, scratch):
    data = _deliveries(spark)
    src = f"{scratch}/incoming"
    out = f"{scratch}/out"
    schema = data.drop("file_no").schema

    def arrive(n):
        data.where(F.col("file_no") == n).drop("file_no").coalesce(1).write.mode("append").parquet(src)

    def run_once():
        stream = candidate_stream(spark, src, schema, max_files_per_trigger=1)
        start_validation(stream, f"{out}/accepted", f"{out}/rejected", f"{out}/checkpoint").awaitTermination()

    arrive(1)
    run_once()          # stops after the first file
    arrive(2)
    arrive(3)
    run_once()          # restarts from the checkpoint and takes the rest
    run_once()          # nothing new: writes nothing twice
    raw = spark.read.parquet(src)
    accepted = read_sink(spark, f"{out}/accepted", "submission_id bigint")
    rejected = read_sink(spark, f"{out}/rejected", "submission_id bigint")
    acc_ids = [r[0] for r in accepted.select("submission_id").collect()]
    rej_ids = [r[0] for r in rejected.select("submission_id").collect()]
    assert len(acc_ids) == len(set(acc_ids)) and len(rej_ids) == len(set(rej_ids))
    batch_acc = {r[0] for r in intake.accept_valid_candidates(raw).select("submission_id").collect()}
    batch_rej = {r[0] for r in intake.reject_invalid_candidates(raw).select("submission_id").collect()}
    assert set(acc_ids) == batch_acc and set(rej_ids) == batch_rej
    assert batch_acc | batch_rej == set(range(30))
