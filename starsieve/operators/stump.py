"""The first split of a one-round, depth-one boosted tree, found exactly.

With ``y = 2 * label - 1`` the log-loss tree's first split maximises
``sL^2 / nL + sR^2 / nR`` over cuts between bins.  Tasks bin whole batches of
rows and keep ``(count, sum y)`` per (feature, bin) -- at most features x bins
rows a task -- and cuts are scanned with running sums over their totals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_ROWS_PER_SIDE = 20


def best_stump(train: DataFrame, features: list[str], thresholds: dict[str, list[float]],
               label_col: str = "label", min_rows: int = MIN_ROWS_PER_SIDE) -> DataFrame:
    """One row: the best (feature, cut) with its threshold, leaf values and side sizes.

    Ties go to the earlier feature in ``features`` order, then the smaller cut.
    Returns no row when no cut leaves ``min_rows`` rows on each side.
    """
    spark = train.sparkSession
    y = (2 * F.col(label_col) - 1).cast("double")
    limits = [np.array(thresholds.get(c, []), dtype=float) for c in features]

    def sums_per_bin(batches):
        rows, sums = ([np.zeros(len(t) + 1) for t in limits] for _ in range(2))
        for batch in batches:
            target = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            for i, below in enumerate(limits):
                bins = np.searchsorted(below, batch.column(i).to_numpy(zero_copy_only=False))
                rows[i] += np.bincount(bins, minlength=len(below) + 1)
                sums[i] += np.bincount(bins, target, minlength=len(below) + 1)
        for i in range(len(limits)):
            held = np.flatnonzero(rows[i])
            yield pa.RecordBatch.from_pydict({"f": np.full(len(held), i, np.int32), "bin": held.astype(np.int32),
                                              "n": rows[i][held].astype(np.int64), "s": sums[i][held]})

    # A missing value counts as the lowest.
    values = [F.coalesce(F.col(c).cast("double"), F.lit(float("-inf"))).alias(f"v{i}") for i, c in enumerate(features)]
    per_bin = (
        train.select(*values, F.coalesce(y, F.lit(0.0)).alias("y")).mapInArrow(sums_per_bin, "f int, bin int, n bigint, s double")
        .groupBy("f", "bin").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
    totals = per_bin.groupBy("f").agg(F.sum("n").alias("n_all"), F.sum("s").alias("s_all"))
    cuts = spark.createDataFrame(
        [(i, c, t) for i, f in enumerate(features) for c, t in enumerate(thresholds.get(f, []))],
        "f int, cut int, threshold double")
    running = Window.partitionBy("f").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = per_bin.select("f", F.col("bin").alias("cut"), F.sum("n").over(running).alias("nL"),
                          F.sum("s").over(running).alias("sL"))
    # A cut with no rows in its bin still splits where the previous bin did; fill from the last bin at or below it.
    candidates = (
        cuts.join(left.withColumnRenamed("cut", "bin"), "f")
        .where(F.col("bin") <= F.col("cut"))
        .groupBy("f", "cut", "threshold").agg(F.max_by(F.struct("nL", "sL"), F.col("bin")).alias("l"))
        .join(F.broadcast(totals), "f")
        .select("f", "cut", "threshold", F.col("l.nL").alias("nL"), F.col("l.sL").alias("sL"),
                (F.col("n_all") - F.col("l.nL")).alias("nR"), (F.col("s_all") - F.col("l.sL")).alias("sR"))
        .where((F.col("nL") >= min_rows) & (F.col("nR") >= min_rows))
    )
    names = F.element_at(F.array(*[F.lit(c) for c in features]), F.col("f") + 1)
    gain = F.col("sL") * F.col("sL") / F.col("nL") + F.col("sR") * F.col("sR") / F.col("nR")
    best = Window.orderBy(F.desc("gain"), "f", "cut")
    return (
        candidates.withColumn("gain", gain)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") == 1)
        .select(
            names.alias("feature"),
            F.col("cut").cast("int").alias("max_left_bin"),
            "threshold",
            (F.col("sL") / F.col("nL")).alias("left_value"),
            (F.col("sR") / F.col("nR")).alias("right_value"),
            F.col("nL").cast("bigint").alias("left_rows"),
            F.col("nR").cast("bigint").alias("right_rows"),
        )
    )
