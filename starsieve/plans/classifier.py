"""Jobs that fit, evaluate and apply the classifier.

A model is fitted once per run and applied to whole tables; candidates are
scored in bulk, never one at a time.  Verdict outputs are keyed by submission
and written so that reruns replace rather than append.
"""

from __future__ import annotations

import datetime as dt
import functools
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.operators import intake, metrics
from starsieve.operators.model import (
    BoostingParams,
    fit_classifier as fit_pipeline,
    fit_classifiers,
    fit_preprocessing,
    fit_with_early_stopping as fit_early,
    load_model,
    log_loss_by_round,
    mode_model,
    predict,
    save_model,
    trees,
    vocabulary_model,
    with_verdict,
)
from starsieve.operators.prepare import prepare_training_table
from starsieve.operators.split import holdout_cutoff
from starsieve.plans.candidates import raw_candidates
from starsieve.plans.catalog import HOLDOUT_FRACTION, HOLDOUT_SEED, feature_layout_rows, held_out, holdout_data, prepared
from starsieve.session import work_path
from starsieve.sources.csv_export import load_catalog_csv
from starsieve.sources.sinks import merge_partition, read_or_empty, read_table as read_output, write_table
from starsieve.spec import DEFAULT_SPEC, CatalogSpec


# ----- holdout evaluation ------------------------------------------------------
def _fit(train: DataFrame, spec: CatalogSpec, params: BoostingParams, early_stopping):
    """A fixed number of rounds, or size-triggered early stopping when asked for."""
    if early_stopping:
        return fit_early(train, spec, params, enabled=early_stopping).model
    return fit_pipeline(train, spec, params)


def holdout_predictions(spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams(),
                        spec: CatalogSpec = DEFAULT_SPEC, early_stopping: bool = False,
                        test_share: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Fit on the training rows and predict every test row (name, label, prediction, probability).

    ``test_share`` of the names are held out, chosen by ``seed``.
    ``early_stopping`` is off by default (all rounds are fitted).
    """
    data = holdout_data(spark, data_dir, spec, test_share, seed)
    model = _fit(data.train, spec, params, early_stopping)
    return predict(model, data.test, keep=(spec.name_col, "label")).select(
        spec.name_col, "label", "prediction", "probability")


def evaluate_holdout(spark: SparkSession, data_dir: str, test: bool = True, report: bool = True,
                     params: BoostingParams = BoostingParams(), output_path: str | None = None,
                     early_stopping: bool = False, test_share: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED) -> DataFrame:
    """The command-line entry point's work.

    With ``test`` the classifier is fitted on the training rows and the test
    rows are predicted; ``report`` returns the classification report rows
    instead of the predictions.  Without ``test`` the candidates are
    classified (see :func:`classify_candidates`).
    """
    if not test:
        return classify_candidates(spark, data_dir, params=params, early_stopping=early_stopping)
    preds = holdout_predictions(spark, data_dir, params, early_stopping=early_stopping, test_share=test_share, seed=seed)
    path = output_path or work_path(spark, "holdout-predictions")
    write_table(preds, path)
    scored = read_output(spark, path)
    return metrics.classification_report(scored) if report else scored


def _exported_catalogue(spark: SparkSession, csv_path: str, spec: CatalogSpec) -> DataFrame:
    """Training rows of a folder of catalogue CSV exports, all files together."""
    path = work_path(spark, "exported-catalogue")
    write_table(load_catalog_csv(spark, csv_path, spec).select(*spec.column_names), path)
    return prepare_training_table({"exports": read_output(spark, path)}, spec)


def evaluate_csv_exports(spark: SparkSession, csv_path: str, params: BoostingParams = BoostingParams(),
                         test_share: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Train on a folder of catalogue CSV exports and report on the held-out planets in them."""
    spec = DEFAULT_SPEC
    data = held_out(_exported_catalogue(spark, csv_path, spec), spec, test_share, seed)
    scored = work_path(spark, "holdout-predictions")
    write_table(predict(fit_pipeline(data.train, spec, params), data.test, keep=("label",)), scored)
    return metrics.classification_report(read_output(spark, scored))


def evaluate_by_test_share(spark: SparkSession, data_dir: str, shares=(0.2, 0.5, 0.75), seed: int = HOLDOUT_SEED,
                           params: BoostingParams = BoostingParams()) -> DataFrame:
    """Quality at several test shares: how much it depends on the number of labelled planets to learn from."""
    if not all(0 < share < 1 for share in shares):
        raise ValueError("a test share must lie between 0 and 1")
    reports = []
    splits = [holdout_data(spark, data_dir, fraction=share, seed=seed) for share in shares]
    for share, data, model in zip(shares, splits, fit_classifiers([data.train for data in splits], DEFAULT_SPEC, params)):
        path = work_path(spark, "share-predictions")
        write_table(predict(model, data.test, keep=("label",)), path)
        reports.append(metrics.binary_quality(read_output(spark, path)).select(
            F.lit(float(share)).alias("test_share"), F.lit(data.cutoff.n_test).cast("long").alias("test_names"),
            F.lit(data.train.count()).cast("long").alias("training_rows"), F.col("rows").alias("test_rows"),
            (F.col("tp") + F.col("fn")).alias("test_habitable"), "accuracy", "precision", "recall", "f1"))
    return functools.reduce(DataFrame.unionByName, reports)


def cross_validate_catalog(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = HOLDOUT_SEED,
                           params: BoostingParams = BoostingParams()) -> DataFrame:
    """Every listing scored by a model that saw no row of its planet; ``disputed`` marks doubtful labels."""
    spec = DEFAULT_SPEC
    rows = prepared(spark, data_dir, spec)
    name = F.col(spec.name_col)
    fold = F.lit(0)
    for f in range(1, folds):
        fold = fold + (~holdout_cutoff(rows, spec.name_col, Fraction(f, folds), seed).is_test(name)).cast("int")
    rows = rows.withColumn("fold", fold)
    parts = []
    for f, model in enumerate(fit_classifiers([rows.where(F.col("fold") != f) for f in range(folds)], spec, params)):
        path = work_path(spark, "fold-predictions")
        write_table(predict(model, rows.where(F.col("fold") == f), keep=(spec.name_col, "fold", "label")), path)
        parts.append(read_output(spark, path))
    return functools.reduce(DataFrame.unionByName, parts).withColumn("disputed", F.col("prediction") != F.col("label"))


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and class-1 probability for every held-out row."""
    return evaluate_holdout(spark, data_dir, test=True, report=False)


def fit_classifier(spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Fit on the training rows; one row per boosting round describing its tree."""
    data = holdout_data(spark, data_dir)
    gbt = trees(fit_pipeline(data.train, DEFAULT_SPEC, params))
    rows = [(i + 1, float(w), t.numNodes, t.depth) for i, (w, t) in enumerate(zip(gbt.treeWeights, gbt.trees))]
    return spark.createDataFrame(rows, "round int, tree_weight double, nodes int, depth int")


def feature_importance_by_round(spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Each feature's share of the gain of all splits up to each boosting round, every tree weighing the same."""
    model = fit_on_catalogue(spark, data_dir, params)
    layout = feature_layout_rows(model)
    gain, rows = np.zeros(len(layout)), []
    for number, tree in enumerate(trees(model).trees, 1):
        gain += tree.featureImportances.toArray()
        rows += [(number, *feature, share) for feature, share in zip(layout, (gain / (gain.sum() or 1.0)).tolist())]
    return spark.createDataFrame(rows, "round int, position int, source_column string, category string, importance double")


def holdout_loss_by_round(spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Mean held-out log-loss after each boosting round."""
    data = holdout_data(spark, data_dir)
    model = fit_pipeline(data.train, DEFAULT_SPEC, params)
    losses = log_loss_by_round(model, data.test)
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(losses)], "round int, log_loss double")


def fit_with_early_stopping(spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Fit with size-triggered early stopping; report the rows used and rounds kept."""
    data = holdout_data(spark, data_dir)
    fitted = fit_early(data.train, DEFAULT_SPEC, params, enabled="auto")
    return spark.createDataFrame(
        [(fitted.training_rows, fitted.validation_rows, fitted.rounds_fitted, fitted.rounds_fitted < params.rounds)],
        "training_rows bigint, validation_rows bigint, rounds_fitted int, early_stop boolean")


# ----- candidates ---------------------------------------------------------------
def fit_on_catalogue(spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams(),
                     spec: CatalogSpec = DEFAULT_SPEC, early_stopping: bool = False):
    """The model fitted once on every labelled row (no holdout)."""
    return _fit(prepared(spark, data_dir, spec), spec, params, early_stopping)


def score_accepted(model, accepted: DataFrame, spec: CatalogSpec = DEFAULT_SPEC, keep=()) -> DataFrame:
    """Verdicts for accepted candidates: missing numbers and categories filled from training."""
    features = intake.scoring_projection(intake.conform_candidates(accepted, spec, keep), spec, keep)
    scored = predict(model, features, keep=(spec.candidate_key, *keep))
    return with_verdict(scored, spec).select(spec.candidate_key, *keep, "prediction", "verdict")


def _classified(spark: SparkSession, data_dir: str, fit, verdict_path: str | None, quarantine_path: str | None) -> DataFrame:
    """Quarantine bad submissions, then write one verdict of the model that ``fit`` gives per accepted one."""
    checked_path = work_path(spark, "checked-candidates")
    write_table(intake.checked_submissions(raw_candidates(spark, data_dir)), checked_path)
    checked = read_output(spark, checked_path)
    write_table(intake.rejected_rows(checked), quarantine_path or work_path(spark, "quarantine"))
    path = verdict_path or work_path(spark, "verdicts")
    write_table(score_accepted(fit(), intake.accepted_rows(checked)), path)
    return read_output(spark, path)


def classify_candidates(spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams(),
                        verdict_path: str | None = None, quarantine_path: str | None = None,
                        early_stopping: bool = False) -> DataFrame:
    """Fit once on the catalogue, quarantine bad submissions, write one verdict per accepted one."""
    return _classified(spark, data_dir, lambda: fit_on_catalogue(spark, data_dir, params, early_stopping=early_stopping),
                       verdict_path, quarantine_path)


def classify_from_csv_exports(spark: SparkSession, csv_path: str, data_dir: str, params: BoostingParams = BoostingParams(),
                              verdict_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Like :func:`classify_candidates`, with the model fitted on a folder of catalogue CSV exports instead of the tables."""
    return _classified(spark, data_dir, lambda: fit_pipeline(_exported_catalogue(spark, csv_path, DEFAULT_SPEC), DEFAULT_SPEC, params),
                       verdict_path, quarantine_path)


def saved_model(spark: SparkSession, data_dir: str, path: str, params: BoostingParams = BoostingParams()):
    """The model saved at ``path``; where there is none yet, fit one on the catalogue and save it."""
    try:
        return load_model(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Input path does not exist" not in str(err):
            raise
    save_model(fit_on_catalogue(spark, data_dir, params), path)
    return load_model(path)


def score_with_saved_model(spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams(),
                           model_path: str | None = None, verdict_path: str | None = None) -> DataFrame:
    """Score accepted candidates with the model saved at ``model_path``; the first run fits and saves it."""
    loaded = saved_model(spark, data_dir, model_path or work_path(spark, "model"), params)
    out = verdict_path or work_path(spark, "saved-model-verdicts")
    write_table(score_accepted(loaded, intake.accept_valid_candidates(raw_candidates(spark, data_dir))), out)
    return read_output(spark, out)


def utc_day(ts_col: str, spark: SparkSession):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(ts_col), spark.conf.get("spark.sql.session.timeZone")))


def _utc_midnight(day):
    """The instant a UTC calendar day starts, as a timestamp literal (pushed down to the scan)."""
    return F.lit(f"{day.isoformat()}T00:00:00+00:00").cast("timestamp")


def _scored_and_rejected(spark: SparkSession, model, firsts: DataFrame, spec: CatalogSpec) -> tuple[DataFrame, DataFrame]:
    """Verdicts of the accepted submissions and the rejected ones, each with the day of its first delivery."""
    day = utc_day("received_at", spark)
    scored = score_accepted(model, intake.accepted_rows(firsts).withColumn("day", day), spec, keep=("day",))
    return (scored.select(spec.candidate_key, "day", "prediction", "verdict"),
            intake.rejected_rows(firsts, spec).withColumn("day", day))


FIRST_DAYS = "submission_id bigint, day date, id_range bigint"
ID_RANGE = 1 << 22  # submissions are numbered as they come in, so a day's ids lie in few ranges of this length


def _first_days_path(verdict_path: str) -> str:
    """Where the first day of every submission is kept, beside the verdicts."""
    return f"{verdict_path.rstrip('/')}-first-days"


def _first_days(rows: DataFrame, spec: CatalogSpec) -> DataFrame:
    key = F.col(spec.candidate_key)
    return rows.select(key.alias("submission_id"), "day", F.floor(key / ID_RANGE).alias("id_range"))


def score_all_days(spark: SparkSession, model, raw: DataFrame, verdict_path: str, quarantine_path: str,
                   spec: CatalogSpec = DEFAULT_SPEC) -> None:
    """Write the verdicts and the quarantine of every day at once, replacing both tables."""
    verdicts, rejected = _scored_and_rejected(spark, model, intake.checked_submissions(raw, spec), spec)
    write_table(verdicts, verdict_path, ["day"])
    write_table(rejected, quarantine_path, ["day"])
    keys = [read_output(spark, path, f"{spec.candidate_key} bigint, day date") for path in (verdict_path, quarantine_path)]
    write_table(_first_days(keys[0].union(keys[1]), spec), _first_days_path(verdict_path), ["id_range"])


def score_day(spark: SparkSession, model, raw: DataFrame, verdict_path: str, quarantine_path: str, day: dt.date,
              spec: CatalogSpec = DEFAULT_SPEC) -> None:
    """Score the submissions first received on one UTC day and merge them into both tables by key.

    A submission belongs to the day of its earliest delivery.  If an earlier
    delivery turns up later, running that day moves the submission there, so
    days can be run in any order and any number of times.

    Only the day's deliveries are read (a timestamp range that reaches the
    Parquet scan).  A table beside the verdicts tells the first day of every
    submission so far; it is kept by ranges of ids, and only the ranges that the
    day touches are read and rewritten, after the verdicts: a run that stops
    halfway is completed by the next.
    """
    key, received, seen_path = spec.candidate_key, F.col("received_at"), _first_days_path(verdict_path)
    today = raw.where((received >= _utc_midnight(day)) & (received < _utc_midnight(day + dt.timedelta(days=1))))
    checked = intake.checked_submissions(today, spec).persist()
    try:
        before = [read_or_empty(spark, path, f"{key} bigint, day date").where(F.col("day") == F.lit(day)).select(key)
                  for path in (verdict_path, quarantine_path)]
        touched = _first_days(checked.select(key).union(before[0]).union(before[1]).withColumn("day", F.lit(day)), spec)
        ranges = [r[0] for r in touched.select("id_range").distinct().collect()]
        known = read_or_empty(spark, seen_path, FIRST_DAYS).where(F.col("id_range").isin(ranges)).withColumnRenamed("submission_id", key)
        firsts = checked.join(known.where(F.col("day") < F.lit(day)), key, "left_anti").persist()
        moved_from = [r[0] for r in known.where(F.col("day") > F.lit(day)).join(firsts, key, "left_semi").select("day").distinct().collect()]
        verdicts, rejected = _scored_and_rejected(spark, model, firsts, spec)
        merge_partition(verdicts, verdict_path, "day", day, key, keys=firsts, others=moved_from)
        merge_partition(rejected, quarantine_path, "day", day, key, keys=firsts, others=moved_from)

        others = known.where(F.col("day") != F.lit(day)).join(firsts, key, "left_anti")
        staged = work_path(spark, "first-days")
        write_table(_first_days(others.select(key, "day").union(firsts.select(key, F.lit(day))), spec), staged)
        renewed = read_output(spark, staged, FIRST_DAYS)
        for id_range in ranges:
            write_table(renewed.where(F.col("id_range") == id_range).drop("id_range"), f"{seen_path}/id_range={id_range}")
        firsts.unpersist()
    finally:
        checked.unpersist()


def score_candidates_by_day(spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams(),
                            verdict_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Score every received day into a verdict table keyed by submission_id.

    The model is fitted once.  One job fills the table for all days at hand;
    then the first and the last day are run on their own, as a daily schedule
    does from there on.  The merged table is returned.
    """
    model = fit_on_catalogue(spark, data_dir, params)
    vpath = verdict_path or work_path(spark, "daily-verdicts")
    qpath = quarantine_path or work_path(spark, "daily-quarantine")
    raw = raw_candidates(spark, data_dir)
    score_all_days(spark, model, raw, vpath, qpath)
    days = raw.select(utc_day("received_at", spark).alias("day")).agg(F.min("day"), F.max("day")).collect()[0]
    for day in sorted(set(days) - {None}):
        score_day(spark, model, raw, vpath, qpath, day)
    schema = "submission_id bigint, prediction int, verdict string, day date"
    return read_output(spark, vpath, schema).select("submission_id", "day", "prediction", "verdict")


def unseen_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accepted candidates per category column whose value the model never saw."""
    spec = DEFAULT_SPEC
    model = fit_preprocessing(prepared(spark, data_dir, spec), spec)
    vocab = vocabulary_model(model).vocab
    filled = mode_model(model).transform(intake.accept_valid_candidates(raw_candidates(spark, data_dir)))
    aggs = [F.count(F.lit(1)).alias("candidates")]
    for i, c in enumerate(spec.categorical):
        known = F.col(c).isin(*vocab.get(c, [])) if vocab.get(c) else F.lit(False)
        aggs.append(F.count_if(~F.coalesce(known, F.lit(False))).alias(f"u{i}"))
    counts = filled.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("candidates"), F.col(f"u{i}").alias("unseen"))
        for i, c in enumerate(spec.categorical)
    ])
    return counts.select(F.inline(rows)).select(
        "column_name", "candidates", "unseen",
        F.coalesce(F.try_divide(F.col("unseen").cast("double"), F.col("candidates")), F.lit(0.0)).alias("share"))
