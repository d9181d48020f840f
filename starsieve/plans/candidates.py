"""Jobs over raw candidate records: parse, clean, accept, quarantine, conform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.functions.rules import stand_in_prediction, verdict
from starsieve.operators import intake
from starsieve.session import read_table, work_path
from starsieve.sources.sinks import read_table as read_output
from starsieve.sources.sinks import write_table
from starsieve.spec import DEFAULT_SPEC, CatalogSpec, spec_from_field_roles

CANDIDATE_TABLE = "candidate_forms"


def raw_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CANDIDATE_TABLE)


def parse_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery's numeric fields parsed under the number rule, with its bad fields."""
    return intake.parse_numeric_fields(raw_candidates(spark, data_dir))


def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery's category fields under the form rules (defaults from the role table)."""
    spec = spec_from_field_roles(read_table(spark, data_dir, "field_roles"))
    return intake.clean_categories(raw_candidates(spark, data_dir), spec)


def accept_valid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One parsed, cleaned row per submission whose numbers all pass."""
    return intake.accept_valid_candidates(raw_candidates(spark, data_dir))


def reject_invalid_candidates(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write rejected submissions with their first bad field to a quarantine table; return it."""
    path = quarantine_path or work_path(spark, "quarantine")
    write_table(intake.reject_invalid_candidates(raw_candidates(spark, data_dir)), path)
    return read_output(spark, path)


def conform_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted submissions in the full form record shape with typed placeholders."""
    return intake.conform_candidates(intake.accept_valid_candidates(raw_candidates(spark, data_dir)))


def scoring_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted submissions reduced to the key and the 24 training features."""
    accepted = intake.accept_valid_candidates(raw_candidates(spark, data_dir))
    return intake.scoring_projection(intake.conform_candidates(accepted))


def candidate_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected submissions per first bad field, and their share of all submissions."""
    raw = raw_candidates(spark, data_dir)
    return intake.rejection_summary(intake.reject_invalid_candidates(raw), raw)


def form_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric form field, how many submissions leave it missing, fill it badly or give a number."""
    return intake.form_field_profile(raw_candidates(spark, data_dir))


def stand_in_verdicts(accepted: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    pred = stand_in_prediction(F.col("Planet_Temperature_Type"), F.col("Planet_Flux"))
    return accepted.select(spec.candidate_key, pred.alias("prediction"),
                           verdict(pred, spec.positive_verdict, spec.negative_verdict).alias("verdict"))


def write_predictions(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write one stand-in verdict per accepted submission as Parquet, replacing earlier output."""
    path = output_path or work_path(spark, "predictions")
    write_table(stand_in_verdicts(intake.accept_valid_candidates(raw_candidates(spark, data_dir))), path)
    return read_output(spark, path)
