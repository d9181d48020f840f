"""How far groups of values lie from a base: the largest gap between cumulative shares.

The distance is the two-sample Kolmogorov-Smirnov statistic, computed exactly
and for many features and groups at once.  Each feature's values are divided
into ranges and counted there.  The counts give the gaps at both ends of every
range, and bound those inside.  Only values in ranges that may hold a larger gap
than any at an end are shuffled and sorted, each range by itself, so no task
holds a whole group.  More values are divided into more ranges and spread over
more tasks, so a task's memory does not grow with them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsieve.operators.quantiles import range_of
from starsieve.session import work_path
from starsieve.sources.sinks import read_table, write_table

# Values that a task sorts, on average, at most.
TASK_VALUES = 2_000_000
# Ranges that a feature's values are divided into, at least and at most.
RANGES = 1024
MOST_RANGES = 4096


def _counted(df: DataFrame, group) -> DataFrame:
    value = F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value"))  # -0.0 is 0.0
    return df.where(F.col("value").isNotNull() & F.col("feature").isNotNull()).select("feature", value.alias("value"), group.alias("group"))


def _cuts(rows: DataFrame) -> tuple[int, dict[str, np.ndarray]]:
    """The number of rows, and for each feature cuts that divide its values about evenly, more finely if there are more."""
    value = F.nanvl("value", F.lit(float("inf")))  # the sketch leaves out NaN
    sketches = rows.groupBy("feature").agg(F.count("*").alias("n"), F.kll_sketch_agg_double(value, F.lit(MOST_RANGES)).alias("sketch"))
    shares = F.lit(np.arange(1, MOST_RANGES) / MOST_RANGES)
    found = sketches.select("feature", "n", F.kll_sketch_get_quantile_double("sketch", shares).alias("cuts")).collect()
    cuts = {}
    for r in found:
        step = max(1, MOST_RANGES // max(RANGES, r["n"] // TASK_VALUES))
        cuts[r["feature"]] = np.unique(r["cuts"][step - 1::step])
    return sum(r["n"] for r in found), cuts


def _with_ranges(rows: DataFrame, cuts: dict[str, np.ndarray]) -> DataFrame:
    """Add each value's range between its feature's cuts: even, or odd for the values equal to a cut."""
    @F.arrow_udf("int")
    def place(features: pa.Array, values: pa.Array) -> pa.Array:
        coded, numbers = features.dictionary_encode(), values.to_numpy(zero_copy_only=False)
        codes, places = coded.indices.to_numpy(), np.empty(len(numbers), np.int32)
        for i, feature in enumerate(coded.dictionary.to_pylist()):
            here = np.flatnonzero(codes == i)
            places[here] = range_of(numbers[here], cuts[feature])
        return pa.array(places)

    return rows.withColumn("range", place("feature", "value"))


def _running(counts: DataFrame, within: list[str], order: str) -> DataFrame:
    """The groups' rows of ``counts`` with what the base and the group hold ``within`` the same columns, up to and before ``order``."""
    in_base = F.when(F.col("group").isNull(), F.col("n")).otherwise(0)
    base = counts.select("*", F.sum(in_base).over(Window.partitionBy(*within).orderBy(order)).alias("base_upto"),
                         F.sum(in_base).over(Window.partitionBy(*within, order)).alias("base_here"))
    return base.where(F.col("group").isNotNull()).select(
        "*", (F.col("base_upto") - F.col("base_here")).alias("base_before"),
        F.sum("n").over(Window.partitionBy(*within, "group").orderBy(order)).alias("group_upto")).withColumn(
        "group_before", F.col("group_upto") - F.col("n")).drop("base_here")


def _gap(group_sum, base_sum):
    return F.abs(F.try_divide(group_sum, F.col("group_total")) - F.try_divide(base_sum, F.col("base_total")))


def range_gaps(placed: DataFrame) -> DataFrame:
    """Per (feature, group, range) that holds values of the group: the larger gap at its ends, ``gap``, and whether it is ``open``.

    An open range may hold a larger gap than the ends of all ranges do.
    """
    counts = placed.groupBy("feature", "range", "group").agg(F.count("*").alias("n"))
    in_base = F.when(F.col("group").isNull(), F.col("n")).otherwise(0)
    totals = counts.withColumn("base_total", F.sum(in_base).over(Window.partitionBy("feature")))
    of_group = Window.partitionBy("feature", "group")
    ends = _running(totals, ["feature"], "range").withColumn("group_total", F.sum("n").over(of_group)).withColumn(
        "gap", F.greatest(_gap(F.col("group_upto"), F.col("base_upto")), _gap(F.col("group_before"), F.col("base_before"))))
    # Both shares only rise: inside a range none is further apart than one's start from the other's end.
    most = F.greatest(_gap(F.col("group_upto"), F.col("base_before")), _gap(F.col("group_before"), F.col("base_upto")))
    may_exceed = (F.col("range") % 2 == 0) & (most > F.max("gap").over(of_group))
    return ends.select("feature", "range", "group", "n", "gap", F.coalesce(may_exceed, F.lit(False)).alias("open"),
                       *[F.col(c).alias(f"range_{c}") for c in ("base_before", "group_before")], "base_total", "group_total")


def share_distances(groups: DataFrame, base: DataFrame) -> DataFrame:
    """Distance of every ``(feature, group)`` in ``groups`` from the same feature in ``base``.

    ``groups`` has the columns feature, group (never null) and value, ``base``
    feature and value.  Null values are left out, infinities are ordinary values.  A group
    without values has no row; one whose feature has no base value is null.
    """
    spark = groups.sparkSession
    no_group = F.lit(None).cast(groups.schema["group"].dataType)
    rows = _counted(groups, F.col("group")).unionByName(_counted(base, no_group))
    n, cuts = _cuts(rows)
    placed = _with_ranges(rows, cuts)
    path = work_path(spark, "range-gaps")
    write_table(range_gaps(placed), path)
    ranges = read_table(spark, path)

    # At most one row for each range of a feature.
    undecided = F.broadcast(ranges.where("open").select("feature", "range").distinct())
    kept = placed.join(undecided, ["feature", "range"], "left_semi")
    usual, parts = int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // TASK_VALUES)
    spread = kept.repartition(*([parts] if parts > usual else []), "feature", "range")
    counts = spread.groupBy("feature", "range", "value", "group").agg(F.count("*").alias("n"))

    # Between two values of a group only the base's share moves, and only upwards: the
    # largest gap lies at one of the group's values or just below one.
    inside = _running(counts, ["feature", "range"], "value").join(ranges.where("open").drop("n", "gap"), ["feature", "range", "group"])
    gaps = [_gap(F.col("range_group_before") + F.col(f"group_{end}"), F.col("range_base_before") + F.col(f"base_{end}")) for end in ("upto", "before")]
    return ranges.select("feature", "group", "gap").unionByName(
        inside.select("feature", "group", F.greatest(*gaps).alias("gap"))).groupBy("feature", "group").agg(F.max("gap").alias("distance"))
