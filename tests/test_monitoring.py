"""Jobs on real intake and on shares, folds and exports of the catalogue, with small models."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starsieve.operators.model import BoostingParams, load_model, predict
from starsieve.operators.order import numbered
from starsieve.plans import candidates, catalog, classifier, monitoring
from starsieve.session import read_table
from starsieve.sources.csv_export import write_csv_lines
from starsieve.spec import DEFAULT_SPEC

FAST = BoostingParams(rounds=2, max_depth=2)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_rows_are_numbered_in_order(spark):
    df = spark.range(5_000).select((F.col("id") * 7_919 % 5_000).alias("x"), (F.col("id") % 3).alias("y")).repartition(6)
    rows = numbered(df, [F.desc("y"), F.asc("x")], "n").orderBy("n").collect()
    assert [r["n"] for r in rows] == list(range(5_000))
    assert [(-r["y"], r["x"]) for r in rows] == sorted((-r["y"], r["x"]) for r in rows)
    assert numbered(df.where("x < 0"), ["x"], "n").isEmpty()


def test_intake_reports_cover_every_accepted_candidate(spark, folder):
    accepted = {r[0] for r in candidates.accept_valid_candidates(spark, folder).select("submission_id").collect()}
    drift = monitoring.candidate_score_drift(spark, folder, FAST).collect()
    assert sum(r["candidates"] for r in drift) == len(accepted)
    assert len({r["day"] for r in drift}) == len(drift)
    assert all(r["habitable_share"] == r["habitable"] / r["candidates"] and r["unseen"] <= r["candidates"] for r in drift)

    latest = {}
    for r in sorted(read_table(spark, folder, "candidate_followups").collect(), key=lambda r: (r["observed_at"], r["followup_id"])):
        if r["confirmed_habitability"] in (0, 1, 2):
            latest[r["submission_id"]] = min(r["confirmed_habitability"], 1)
    months = monitoring.evaluate_confirmed_candidates(spark, folder, FAST).collect()
    assert sum(r["candidates"] for r in months) == len(accepted & latest.keys())
    assert sum(r["habitable"] for r in months) == sum(latest[i] for i in accepted & latest.keys())
    assert all(r["month"].day == 1 and r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["candidates"] for r in months)

    ranked = monitoring.prioritize_followup_targets(spark, folder, FAST).orderBy("priority").collect()
    assert {r["submission_id"] for r in ranked} == accepted - latest.keys()
    assert [r["priority"] for r in ranked] == list(range(1, len(ranked) + 1))
    order = [(-r["probability"], r["submission_id"]) for r in ranked]
    assert order == sorted(order)


def test_reports_share_one_saved_model(spark, folder, scratch, monkeypatch):
    path = f"{scratch}/model"
    ranked = monitoring.prioritize_followup_targets(spark, folder, FAST, path).count()
    monkeypatch.setattr(classifier, "fit_on_catalogue", None)
    monkeypatch.setattr(monitoring, "fit_on_catalogue", None)
    assert monitoring.prioritize_followup_targets(spark, folder, FAST, path).count() == ranked
    assert not monitoring.candidate_score_drift(spark, folder, FAST, path).isEmpty()
    assert not monitoring.evaluate_confirmed_candidates(spark, folder, FAST, path).isEmpty()


def test_one_scoring_gives_all_reports(spark, folder, scratch):
    path, reports = f"{scratch}/model", f"{scratch}/reports"
    rows = monitoring.monitor_candidates(spark, folder, FAST, path, reports).collect()
    assert sorted(r["submission_id"] for r in rows) == sorted(
        r[0] for r in candidates.accept_valid_candidates(spark, folder).select("submission_id").collect())
    assert all((r["truth"] is None) != (r["priority"] is None) for r in rows)
    for name, job in (("score_drift", monitoring.candidate_score_drift), ("confirmed_quality", monitoring.evaluate_confirmed_candidates),
                      ("followup_targets", monitoring.prioritize_followup_targets)):
        assert sorted(map(tuple, spark.read.parquet(f"{reports}/{name}").collect())) == sorted(map(tuple, job(spark, folder, FAST, path).collect()))

    for r in monitoring.choose_followup_cutoff(spark, folder, (0.0, 0.3, 0.5), FAST, path).collect():
        above = [x for x in rows if x["probability"] > r["cutoff"]]
        found, habitable = sum(x["truth"] == 1 for x in above), sum(x["truth"] == 1 for x in rows)
        settled = sum(x["truth"] is not None for x in above)
        assert (r["habitable"], r["selected"], r["found"], r["pending"]) == (habitable, settled, found, len(above) - settled)
        assert r["precision"] == (found / settled if settled else 0) and r["recall"] == (found / habitable if habitable else 0)


def test_effects_compare_with_the_value_left_out(spark, folder, scratch):
    path = f"{scratch}/model"
    rows = monitoring.explain_candidate_verdicts(spark, folder, BoostingParams(rounds=5, max_depth=3), path).collect()
    accepted = {r["submission_id"]: r for r in candidates.accept_valid_candidates(spark, folder).collect()}
    assert len({(r["submission_id"], r["feature"]) for r in rows}) == len(rows) == 24 * len(accepted)
    assert all(r["missing"] == (accepted[r["submission_id"]][r["feature"]] is None) for r in rows)
    assert all(r["effect"] == 0 for r in rows if r["missing"]) and any(r["effect"] for r in rows)

    feature = max(rows, key=lambda r: abs(r["effect"]))["feature"]
    model = load_model(path)
    without = candidates.scoring_projection(spark, folder).withColumn(feature, F.lit(None).cast(dict(DEFAULT_SPEC.columns)[feature]))
    expected = {r[0]: r[1] for r in predict(model, without, keep=("submission_id",)).select("submission_id", "probability").collect()}
    assert all(r["probability"] - r["effect"] == pytest.approx(expected[r["submission_id"]]) for r in rows if r["feature"] == feature)


def test_retraining_learns_only_from_what_was_known_before(spark, folder, scratch):
    cutoff = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    first, second = monitoring.retrain_with_confirmed_candidates(spark, folder, cutoff, FAST, f"{scratch}/model").orderBy("model").collect()
    received = {r[0]: r[1] for r in candidates.accept_valid_candidates(spark, folder).select(
        "submission_id", F.unix_timestamp("received_at")).collect()}
    results = read_table(spark, folder, "candidate_followups").where("confirmed_habitability IN (0, 1, 2)").select(
        "submission_id", F.unix_timestamp("observed_at")).collect()
    early = {i for i, seen in results if received.get(i, math.inf) < cutoff.timestamp() and seen < cutoff.timestamp()}
    late = {i for i, _ in results if received.get(i, 0) >= cutoff.timestamp()}
    assert first["training_rows"] == catalog.prepared(spark, folder).count()
    assert second["training_rows"] == first["training_rows"] + len(early)
    assert first["candidates"] == second["candidates"] == len(late)
    load_model(f"{scratch}/model")


def test_candidates_are_classified_by_a_model_of_exports(spark, folder, scratch):
    write_csv_lines(read_table(spark, folder, "catalog_csv_lines"), f"{scratch}/exports")
    rows = classifier.classify_from_csv_exports(spark, f"{scratch}/exports", folder, FAST).collect()
    assert sorted(r["submission_id"] for r in rows) == sorted(
        r[0] for r in candidates.accept_valid_candidates(spark, folder).select("submission_id").collect())
    assert all((r["verdict"] == "Habitable") == (r["prediction"] == 1) for r in rows)


def test_shares_and_folds_split_by_name(spark, folder):
    names = sorted((r[0], r[1]) for r in catalog.holdout_split(spark, folder).collect())
    rows = catalog.prepared(spark, folder).count()
    for r in classifier.evaluate_by_test_share(spark, folder, shares=(0.2, 0.5), params=FAST).collect():
        assert r["test_names"] == math.ceil(round(r["test_share"] * len(names), 6))
        assert r["training_rows"] + r["test_rows"] == rows
    with pytest.raises(ValueError):
        classifier.evaluate_by_test_share(spark, folder, shares=(0.2, 1.0))
    scored = classifier.cross_validate_catalog(spark, folder, params=FAST).collect()
    assert len(scored) == rows
    folds = {r[DEFAULT_SPEC.name_col]: r["fold"] for r in scored}
    assert {n for n, f in folds.items() if f == 0} == {n for n, test in names if test}
    assert all((r[DEFAULT_SPEC.name_col], r["fold"]) in folds.items() for r in scored)
    assert all(r["disputed"] == (r["prediction"] != r["label"]) for r in scored)


def test_importance_grows_with_the_rounds(spark, folder):
    rows = classifier.feature_importance_by_round(spark, folder, FAST).collect()
    shares = {n: {r["position"]: r["importance"] for r in rows if r["round"] == n} for n in (1, 2)}
    assert len(rows) == 2 * len(shares[1]) and shares[1].keys() == shares[2].keys()
    assert all(abs(sum(s.values()) - 1) < 1e-9 and min(s.values()) >= 0 for s in shares.values())
    assert all(shares[2][p] > 0 for p, share in shares[1].items() if share > 0)


def test_classified_candidates_are_the_accepted_ones(spark, folder, scratch):
    verdicts = classifier.classify_candidates(spark, folder, FAST, quarantine_path=f"{scratch}/quarantine")
    accepted = candidates.accept_valid_candidates(spark, folder).select("submission_id")
    assert sorted(verdicts.select("submission_id").collect()) == sorted(accepted.collect())
    rejected = candidates.reject_invalid_candidates(spark, folder)
    assert sorted(spark.read.parquet(f"{scratch}/quarantine").select(rejected.columns).collect()) == sorted(rejected.collect())


def test_csv_exports_train_like_the_tables_they_came_from(spark, folder, scratch):
    for name, table in catalog.catalogue_sources(spark, folder).items():
        table.select(*reversed(DEFAULT_SPEC.column_names)).toPandas().astype(
            {c: "Int64" for c, kind in DEFAULT_SPEC.columns if kind == "bigint"}).to_csv(f"{scratch}/{name}.csv", index=False)
    exported = {r["row"]: r["support"] for r in classifier.evaluate_csv_exports(spark, scratch, FAST).collect()}
    direct = {r["row"]: r["support"] for r in classifier.evaluate_holdout(spark, folder, params=FAST).collect()}
    assert exported == direct


def test_repeated_listings_name_their_disagreements(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    listings = defaultdict(list)
    for table in catalog.catalogue_sources(spark, folder).values():
        for r in table.collect():
            values = [r[c] for c in DEFAULT_SPEC.column_names]
            listings[r[DEFAULT_SPEC.name_col]].append([None if v != v else v for v in values])
    expected = {
        name: (len(rows), [c for c, *held in zip(DEFAULT_SPEC.column_names, *rows) if len(set(held)) > 1])
        for name, rows in listings.items() if len(rows) > 1}
    got = catalog.catalog_duplicate_listings(spark, folder).collect()
    assert expected and len(got) == len(expected)
    assert {r[0]: (r["copies"], r["disagreeing_fields"]) for r in got} == expected
