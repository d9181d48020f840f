"""Output tables: Parquet folders written whole, or merged by key one partition at a time.

``write_table`` replaces a dedicated output folder on every run, so a rerun
after a stop gives the same rows and never appends.  ``merge_partition`` makes
new rows the contents of one partition and takes their keys out of all others,
so a key that moves between partitions never stands in two.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.session import work_path


def write_table(df: DataFrame, path: str, partition_by=()) -> None:
    """Write ``df`` as Parquet to ``path``, replacing the folder's earlier contents."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def merge_partition(df: DataFrame, path: str, column: str, value, key: str, keys: DataFrame | None = None,
                    others: list | None = None) -> None:
    """Make ``df`` all that the partition ``column = value`` of ``path`` holds.

    ``keys`` (by default those of ``df``) are removed from the other
    partitions; only partitions that hold one of them are rewritten.  They are
    removed first: if the run stops halfway, a rerun completes it.  Without
    rows the partition is emptied.  ``others`` names the partitions that may
    hold one of the keys, where that is known; no other one is then read.
    """
    spark = df.sparkSession
    keys = (df if keys is None else keys).select(key).distinct()
    if others is None or others:
        held = read_or_empty(spark, path, df.schema).where(F.col(column) != F.lit(value))
        others = held if others is None else held.where(F.col(column).isin(others))
        touched = [r[0] for r in others.join(keys, key, "left_semi").select(column).distinct().collect()]
        if touched:
            staged = work_path(spark, "unmoved")
            write_table(others.where(F.col(column).isin(touched)).join(keys, key, "left_anti"), staged)
            unmoved = read_table(spark, staged, df.schema)
            for other in touched:
                write_table(unmoved.where(F.col(column) == F.lit(other)).drop(column), f"{path}/{column}={other}")
    write_table(df.drop(column), f"{path}/{column}={value}")


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, without rows where nothing has been written yet."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
