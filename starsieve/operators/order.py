"""Numbering the rows of a table of any size in a given order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsieve.session import work_path
from starsieve.sources.sinks import read_table, write_table


def numbered(df: DataFrame, order, name: str) -> DataFrame:
    """Add each row's place in ``order``, from 0, as column ``name``.

    Rows are sorted by range over many tasks and written.  A task's first
    number is the row count of the ranges before, so no task holds all rows.
    """
    path = work_path(df.sparkSession, "ordered")
    write_table(df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.monotonically_increasing_id().alias("_row"), F.spark_partition_id().alias("_part")), path)
    ordered = read_table(df.sparkSession, path)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    parts = ordered.groupBy("_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).select(
        "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return ordered.join(parts, "_part").select(*df.columns, (F.col("_row") + F.col("_shift")).alias(name))
