"""Jobs that follow how the classifier does on real intake, and what to look at next.

Each scores every accepted candidate with one model.  With a ``model_path`` that
is the model saved there, which the first job to run fits and saves, so that any
number of reports share one fit; without, the job fits a model for itself.
:func:`monitor_candidates` takes all three reports from one scoring.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.operators import intake, metrics
from starsieve.operators.completion import complete_measurements
from starsieve.operators.distance import share_distances
from starsieve.operators.features import ONEHOT_SUFFIX
from starsieve.operators.model import BoostingParams, fit_classifiers, predict, save_model, with_verdict
from starsieve.operators.order import numbered
from starsieve.plans.candidates import raw_candidates
from starsieve.plans.catalog import prepared
from starsieve.plans.classifier import fit_on_catalogue, saved_model, utc_day
from starsieve.session import read_table, work_path
from starsieve.sources.sinks import read_table as read_output
from starsieve.sources.sinks import write_table
from starsieve.spec import DEFAULT_SPEC


def _scored_candidates(spark: SparkSession, data_dir: str, params: BoostingParams, model_path: str | None) -> DataFrame:
    """Accepted candidates: submission_id, day of the first delivery, probability, prediction, verdict, and
    ``unseen``: whether a category never occurred in training."""
    spec = DEFAULT_SPEC
    accepted = intake.accept_valid_candidates(raw_candidates(spark, data_dir), spec).withColumn("day", utc_day("received_at", spark))
    features = intake.scoring_projection(intake.conform_candidates(accepted, spec, ("day",)), spec, ("day",))
    indicators = [c + ONEHOT_SUFFIX for c in spec.categorical]
    model = saved_model(spark, data_dir, model_path, params) if model_path else fit_on_catalogue(spark, data_dir, params, spec)
    scored = with_verdict(predict(model, features, keep=(spec.candidate_key, "day", *indicators)), spec)
    seen = functools.reduce(lambda a, b: a & b, [F.array_contains(c, 1.0) for c in indicators])
    return scored.withColumn("unseen", ~seen).drop(*indicators)


def _confirmed_labels(followups: DataFrame) -> DataFrame:
    """Per followed-up submission its ``truth``: the latest valid result, 2 read as 1."""
    found = F.col("confirmed_habitability")
    return followups.where(found.isin(0, 1, 2)).groupBy("submission_id").agg(
        F.max_by(F.least(found, F.lit(1)), F.struct("observed_at", "followup_id")).cast("int").alias("truth"))


def _drift(scored: DataFrame) -> DataFrame:
    daily = scored.groupBy("day").agg(
        F.count("*").alias("candidates"), F.count_if(F.col("prediction") == 1).alias("habitable"), F.count_if("unseen").alias("unseen"))
    return daily.select("day", "candidates", "habitable", (F.col("habitable") / F.col("candidates")).alias("habitable_share"),
                        "unseen", (F.col("unseen") / F.col("candidates")).alias("unseen_share"))


def _quality(tested: DataFrame, *by: str) -> DataFrame:
    return metrics.binary_quality(tested, *by, label_col="truth").select(
        *by, F.col("rows").alias("candidates"), (F.col("tp") + F.col("fn")).alias("habitable"),
        "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1")


def _monthly_quality(scored: DataFrame, labels: DataFrame) -> DataFrame:
    return _quality(scored.join(labels, "submission_id").withColumn("month", F.trunc("day", "month")), "month")


def _ranked(scored: DataFrame, labels: DataFrame) -> DataFrame:
    unsettled = scored.join(labels, "submission_id", "left_anti").select("submission_id", "probability", "verdict")
    ranked = numbered(unsettled, [F.desc("probability"), F.asc("submission_id")], "place")
    return ranked.select("submission_id", (F.col("place") + 1).alias("priority"), "probability", "verdict")


def candidate_score_drift(spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams(),
                          model_path: str | None = None) -> DataFrame:
    """Per day: accepted candidates, and the shares found habitable and with a category unseen in training.

    A jump in either share points to a change of intake or to an outdated model.
    """
    return _drift(_scored_candidates(spark, data_dir, params, model_path))


def evaluate_confirmed_candidates(spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams(),
                                  model_path: str | None = None) -> DataFrame:
    """Per month of receipt: verdicts against the labels that later follow-ups confirmed.

    A candidate's label is its latest follow-up with a valid result.
    """
    labels = _confirmed_labels(read_table(spark, data_dir, "candidate_followups"))
    return _monthly_quality(_scored_candidates(spark, data_dir, params, model_path), labels)


def prioritize_followup_targets(spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams(),
                                model_path: str | None = None) -> DataFrame:
    """Accepted candidates without a valid follow-up result, ranked from 1, most probably habitable first."""
    labels = _confirmed_labels(read_table(spark, data_dir, "candidate_followups"))
    return _ranked(_scored_candidates(spark, data_dir, params, model_path), labels)


def monitor_candidates(spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams(),
                       model_path: str | None = None, report_path: str | None = None) -> DataFrame:
    """Score every accepted candidate once with a saved model and write three reports from those scores.

    Below ``report_path`` stand the tables ``score_drift``, ``confirmed_quality``
    and ``followup_targets``, with the rows of :func:`candidate_score_drift`,
    :func:`evaluate_confirmed_candidates` and :func:`prioritize_followup_targets`.
    Returned are the scores, each with the candidate's confirmed truth or, where
    there is none yet, its priority for a follow-up.
    """
    reports = report_path or work_path(spark, "monitoring")
    scores = work_path(spark, "scores")
    write_table(_scored_candidates(spark, data_dir, params, model_path or work_path(spark, "model")), scores)
    scored = read_output(spark, scores)
    labels = _confirmed_labels(read_table(spark, data_dir, "candidate_followups"))
    write_table(_drift(scored), f"{reports}/score_drift")
    write_table(_monthly_quality(scored, labels), f"{reports}/confirmed_quality")
    write_table(_ranked(scored, labels), f"{reports}/followup_targets")
    priorities = read_output(spark, f"{reports}/followup_targets").select("submission_id", "priority")
    return scored.join(labels, "submission_id", "left").join(priorities, "submission_id", "left").select(
        "submission_id", "probability", "verdict", "truth", "priority")


CUTOFFS = (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)


def choose_followup_cutoff(spark: SparkSession, data_dir: str, cutoffs=CUTOFFS, params: BoostingParams = BoostingParams(),
                           model_path: str | None = None) -> DataFrame:
    """Per probability cutoff: the habitable candidates found above it, and the follow-ups still to be made there.

    ``found`` of all ``habitable`` confirmed ones lie above the cutoff;
    ``selected`` counts all confirmed ones there and ``pending`` the unsettled.
    All cutoffs are counted in one pass over the scores.
    """
    labels = _confirmed_labels(read_table(spark, data_dir, "candidate_followups"))
    scored = _scored_candidates(spark, data_dir, params, model_path).join(labels, "submission_id", "left")
    truth, counts = F.col("truth"), [F.count_if(F.col("truth") == 1).alias("habitable")]
    for i, cutoff in enumerate(cutoffs):
        above = F.col("probability") > float(cutoff)
        counts += [F.count_if(above & truth.isNotNull()).alias(f"selected{i}"), F.count_if(above & (truth == 1)).alias(f"found{i}"),
                   F.count_if(above & truth.isNull()).alias(f"pending{i}")]
    rows = F.array(*[F.struct(F.lit(float(cutoff)).alias("cutoff"), *[F.col(f"{c}{i}").alias(c) for c in ("selected", "found", "pending")])
                     for i, cutoff in enumerate(cutoffs)])
    share = lambda whole: F.coalesce(F.try_divide("found", whole), F.lit(0.0))
    return scored.agg(*counts).select("habitable", F.inline(rows)).select(
        "cutoff", "habitable", "selected", "found", share("selected").alias("precision"), share("habitable").alias("recall"), "pending")


def retrain_with_confirmed_candidates(spark: SparkSession, data_dir: str,
                                      cutoff: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc),
                                      params: BoostingParams = BoostingParams(), model_path: str | None = None) -> DataFrame:
    """Test on later candidates whether confirmed earlier ones make the classifier better.

    One model learns from the catalogue alone, the other also from the
    candidates received before ``cutoff`` with a follow-up result from before
    it.  Both are tested on the confirmed candidates received since.  The second
    model, with every fitted statistic, is saved to ``model_path``.
    """
    spec = DEFAULT_SPEC
    since = F.lit(cutoff.isoformat()).cast("timestamp")
    followups = read_table(spark, data_dir, "candidate_followups")
    accepted = intake.accept_valid_candidates(raw_candidates(spark, data_dir), spec)
    path = work_path(spark, "accepted-candidates")
    write_table(intake.scoring_projection(intake.conform_candidates(accepted, spec, ("received_at",)), spec, ("received_at",)), path)
    candidates = read_output(spark, path)
    catalogue = prepared(spark, data_dir, spec)
    learned = candidates.where(F.col("received_at") < since).join(
        _confirmed_labels(followups.where(F.col("observed_at") < since)), "submission_id").select(
        F.lit(None).cast("string").alias(spec.name_col), *spec.feature_columns, F.col("truth").cast("bigint").alias("label"))
    tested = candidates.where(F.col("received_at") >= since).join(_confirmed_labels(followups), "submission_id")

    reports = []
    tables = {"catalogue": catalogue, "catalogue and follow-ups": catalogue.unionByName(learned)}
    for (name, rows), model in zip(tables.items(), fit_classifiers(list(tables.values()), spec, params)):
        scored = work_path(spark, "later-candidates")
        write_table(predict(model, tested, keep=("truth",)), scored)
        reports.append(_quality(read_output(spark, scored)).select(
            F.lit(name).alias("model"), F.lit(rows.count()).cast("bigint").alias("training_rows"), "*"))
    save_model(model, model_path or work_path(spark, "model"))
    return functools.reduce(DataFrame.unionByName, reports)


def explain_candidate_verdicts(spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams(),
                               model_path: str | None = None) -> DataFrame:
    """Per accepted candidate and feature: by how much its value raises the probability of being habitable.

    The effect is the candidate's probability less the one it would have with
    that value missing, when the model takes the training mean or mode instead.
    Rows are scored where they are; nothing is shuffled after intake.
    """
    spec = DEFAULT_SPEC
    key, features = spec.candidate_key, spec.feature_columns
    model = saved_model(spark, data_dir, model_path, params) if model_path else fit_on_catalogue(spark, data_dir, params, spec)
    accepted = intake.accept_valid_candidates(raw_candidates(spark, data_dir), spec)
    rows = intake.scoring_projection(intake.conform_candidates(accepted, spec), spec).withColumn("given", F.struct(*features))
    whole = predict(model, rows, keep=(key, "given")).select(
        key, "given", F.col("probability").alias("whole"), F.explode(F.array(*[F.lit(c) for c in features])).alias("feature"))
    without = whole.select(
        key, "feature", "whole", *[F.when(F.col("feature") != c, F.col("given")[c]).alias(c) for c in features],
        F.coalesce(*[F.when(F.col("feature") == c, F.col("given")[c].isNull()) for c in features]).alias("missing"))
    return predict(model, without, keep=(key, "feature", "missing", "whole")).select(
        key, "feature", "missing", F.col("whole").alias("probability"), (F.col("whole") - F.col("probability")).alias("effect"))


def candidate_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and measurement: how far the accepted candidates' values lie from the training values.

    ``distance`` is the largest gap between the cumulative shares of both, from
    0 (alike) to 1 (apart), over the values as given.
    """
    spec = DEFAULT_SPEC
    names = spec.numeric_features
    path = work_path(spark, "accepted-measurements")
    write_table(intake.accept_valid_candidates(raw_candidates(spark, data_dir), spec).select(
        F.trunc(utc_day("received_at", spark), "month").alias("month"), *names), path)
    accepted = read_output(spark, path)

    values = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in names]))
    distances = share_distances(accepted.select(F.col("month").alias("group"), values),
                                prepared(spark, data_dir, spec, check_labels=False).select(values))
    counts = accepted.groupBy("month").agg(F.count("*").alias("candidates"), *[F.count_if(F.col(c).isNull()).alias(c) for c in names])
    missing = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("missing")) for c in names]))
    return counts.select("month", "candidates", missing).join(
        distances.withColumnRenamed("group", "month"), ["month", "feature"], "left").select(
        "month", "feature", "candidates", "missing", "distance")


def complete_candidate_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted candidates with missing measurements worked out from others on the same form."""
    return complete_measurements(intake.accept_valid_candidates(raw_candidates(spark, data_dir)), keep=("submission_id",))
