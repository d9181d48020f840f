"""Streaming jobs over the candidate table: validation and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsieve.plans.candidates import CANDIDATE_TABLE
from starsieve.plans.classifier import saved_model
from starsieve.session import read_table, table_path, work_path
from starsieve.spec import DEFAULT_SPEC
from starsieve.streaming.candidates import candidate_stream, read_sink, start_validation

ACCEPTED_SCHEMA = (
    "submission_id bigint, submitted_at timestamp, received_at timestamp, "
    + ", ".join(f"{c} double" for c in DEFAULT_SPEC.form_numeric_fields)
    + ", " + ", ".join(f"{c} string" for c in DEFAULT_SPEC.form_category_fields)
)
VERDICT_SCHEMA = "submission_id bigint, prediction int, verdict string"


def _stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None):
    """The candidate table as a stream, whether it is a folder of part files or a single file."""
    table = read_table(spark, data_dir, CANDIDATE_TABLE)
    file_name = table_path("", CANDIDATE_TABLE).lstrip("/")
    single = any(f.rpartition("/")[2] == file_name for f in table.inputFiles())
    return candidate_stream(spark, data_dir if single else table_path(data_dir, CANDIDATE_TABLE), table.schema,
                            file_glob=file_name if single else None, max_files_per_trigger=max_files_per_trigger)


def stream_validate_candidates(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Validate candidates as a stream into accepted and rejected sinks; return the accepted sink."""
    root = output_root or work_path(spark, "stream-validate")
    query = start_validation(_stream(spark, data_dir), f"{root}/accepted", f"{root}/rejected", f"{root}/checkpoint")
    query.awaitTermination()
    return read_sink(spark, f"{root}/accepted", ACCEPTED_SCHEMA)


def stream_classify_candidates(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Score candidates as a stream with a model fitted before it first starts; return the verdict sink.

    The model is saved under ``output_root``, so a restarted stream goes on with it.
    """
    root = output_root or work_path(spark, "stream-classify")
    model = saved_model(spark, data_dir, f"{root}/model")
    query = start_validation(_stream(spark, data_dir), f"{root}/accepted", f"{root}/rejected", f"{root}/checkpoint",
                             model=model, verdict_path=f"{root}/verdicts")
    query.awaitTermination()
    return read_sink(spark, f"{root}/verdicts", VERDICT_SCHEMA)
