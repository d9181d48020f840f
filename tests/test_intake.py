import datetime as dt

from starsieve.operators import intake
from starsieve.spec import CatalogSpec

SPEC = CatalogSpec()


def _forms(spark, records):
    """Candidate deliveries: (id, received day, {field: text}); made up for the test."""
    fields = list(SPEC.form_fields)
    rows = []
    for sid, day, values in records:
        t = dt.datetime(2026, 1, day, 12, 0, 0)
        rows.append((sid, t, t, *[values.get(f, "1.0" if f in SPEC.form_numeric_fields else None) for f in fields]))
    schema = "submission_id bigint, submitted_at timestamp, received_at timestamp, " + ", ".join(
        f"{f} string" for f in fields)
    return spark.createDataFrame(rows, schema)


def test_accept_and_reject_partition_the_submissions(spark):
    raw = _forms(spark, [
        (1, 1, {"Planet_Type": "Terran"}),
        (1, 3, {"Planet_Type": "Terran"}),            # redelivery
        (2, 2, {"Planet_Mass": "abc", "Star_Mass": "1d"}),
        (3, 2, {"Planet_Radius": " ", "Planet_Type": ""}),
        (4, 4, {"Planet_Mass": "1_000", "Star_Temperature_Type": " g"}),
    ])
    accepted = intake.accept_valid_candidates(raw)
    rejected = intake.reject_invalid_candidates(raw)
    acc_ids = {r[0] for r in accepted.select("submission_id").collect()}
    rej = {r["submission_id"]: r for r in rejected.collect()}
    assert acc_ids == {1, 4} and set(rej) == {2, 3}
    assert (rej[2]["bad_field"], rej[2]["bad_value"]) == ("Planet_Mass", "abc")
    assert (rej[3]["bad_field"], rej[3]["bad_value"]) == ("Planet_Radius", " ")
    first = accepted.where("submission_id = 1").collect()[0]
    assert first["received_at"] == dt.datetime(2026, 1, 1, 12, 0, 0)
    four = accepted.where("submission_id = 4").collect()[0]
    assert four["Planet_Mass"] == 1000.0 and four["Star_Temperature_Type"] == " g"


def test_categories_default_only_when_the_column_is_absent(spark):
    raw = _forms(spark, [(1, 1, {"Planet_Type": ""}), (2, 1, {"Planet_Type": "jovian"})]).drop("Star_Temperature_Type")
    out = {r["submission_id"]: r for r in intake.clean_categories(raw, SPEC).collect()}
    assert out[1]["Planet_Type"] is None and out[2]["Planet_Type"] == "jovian"
    assert out[1]["Star_Temperature_Type"] == "G" and out[2]["Planet_Temperature_Type"] is None


def test_conform_and_projection_shapes(spark):
    raw = _forms(spark, [(1, 1, {"Planet_Habitability": "7", "Star_Name": "x"})])
    conformed = intake.conform_candidates(intake.accept_valid_candidates(raw))
    assert conformed.columns == ["submission_id", *SPEC.form_fields]
    row = conformed.collect()[0]
    assert row["Planet_Habitability"] is None and row["Star_Name"] is None
    assert dict(conformed.dtypes)["Planet_Habitability"] == "bigint"
    projected = intake.scoring_projection(conformed)
    assert projected.columns == ["submission_id", *SPEC.feature_columns] and len(SPEC.feature_columns) == 24


def test_parse_lists_every_bad_field_in_order(spark):
    raw = _forms(spark, [(1, 1, {"Star_Mass": "x", "Planet_Mass": "inf"})])
    row = intake.parse_numeric_fields(raw).collect()[0]
    assert row["bad_fields"] == ["Planet_Mass", "Star_Mass"]
