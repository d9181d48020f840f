"""Continuous candidate intake with Structured Streaming.

Submissions are read as a file stream and de-duplicated by key with
streaming state (``dropDuplicates`` without a watermark, so a redelivery is
ignored however late it comes; the RocksDB state store keeps that state on
disk and partitioned by key).  Each micro-batch is validated once and written
by ``foreachBatch`` to a folder named after its batch id, replacing that folder:
a batch replayed after a restart rewrites exactly the rows it wrote before,
so no submission is lost or written twice.  Scoring applies a model fitted
before the stream starts and fixed for the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsieve.operators import intake
from starsieve.spec import DEFAULT_SPEC, CatalogSpec

BATCH_COL = "batch_id"


def candidate_stream(spark: SparkSession, source_dir: str, schema, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw candidate records arriving as Parquet files in ``source_dir``, first delivery per key."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir).dropDuplicates([spec.candidate_key])


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COL}={batch_id}"


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(root, batch_id))


def start_validation(stream: DataFrame, accepted_path: str, rejected_path: str, checkpoint_path: str,
                     spec: CatalogSpec = DEFAULT_SPEC, available_now: bool = True,
                     model=None, verdict_path: str | None = None) -> StreamingQuery:
    """Validate each micro-batch into accepted and rejected sinks (and verdicts when ``model`` is given)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = intake.validated(batch, spec).persist()
        try:
            accepted = intake.accepted_rows(checked)
            rejected = intake.rejected_rows(checked, spec)
            _write_batch(accepted, accepted_path, batch_id)
            _write_batch(rejected, rejected_path, batch_id)
            if model is not None:
                from starsieve.plans.classifier import score_accepted

                _write_batch(score_accepted(model, accepted, spec), verdict_path, batch_id)
        finally:
            checked.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of every batch written to a sink so far (without the batch id)."""
    try:
        return spark.read.parquet(path).drop(BATCH_COL)
    except Exception as err:  # an empty sink has no folder yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
