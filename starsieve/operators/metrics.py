"""Classification report: confusion counts, per-class and summary metrics.

All metrics derive from one aggregate -- rows per (truth, prediction) pair --
whose output has at most (classes x classes) rows, so the report costs a
single partial aggregation over the scored rows however many there are.
Divisions use ``try_divide`` with 0 for a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _div(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def pair_counts(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    return df.groupBy(
        F.col(label_col).cast("bigint").alias("truth"), F.col(prediction_col).cast("bigint").alias("pred")
    ).agg(F.count(F.lit(1)).alias("n"))


def confusion_counts(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """True/false positives and negatives of binary predictions, and all rows."""
    t, p = F.col(label_col), F.col(prediction_col)
    return df.agg(
        F.count_if((t == 0) & (p == 0)).alias("tn"),
        F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"),
        F.count_if((t == 1) & (p == 1)).alias("tp"),
        F.count(F.lit(1)).alias("rows"),
    )


def binary_quality(df: DataFrame, *by: str, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Per group of ``by``: confusion counts, rows, accuracy, and precision, recall and F1 of class 1."""
    t, p = F.col(label_col), F.col(prediction_col)
    counts = df.groupBy(*by).agg(
        F.count_if((t == 0) & (p == 0)).alias("tn"), F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"), F.count_if((t == 1) & (p == 1)).alias("tp"), F.count("*").alias("rows"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "*", _div(F.col("tn") + tp, F.col("rows")).alias("accuracy"), _div(tp, tp + fp).alias("precision"),
        _div(tp, tp + fn).alias("recall"), _div(2 * tp, 2 * tp + fp + fn).alias("f1"))


def class_metrics(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class in the union of true and predicted values."""
    pairs = pair_counts(df, label_col, prediction_col)
    per_class = pairs.select(
        F.inline(F.array(
            F.struct(F.col("truth").alias("class"), F.col("n").alias("support"), F.lit(0).cast("bigint").alias("predicted"),
                     F.when(F.col("truth") == F.col("pred"), F.col("n")).otherwise(0).alias("tp")),
            F.struct(F.col("pred").alias("class"), F.lit(0).cast("bigint").alias("support"), F.col("n").alias("predicted"),
                     F.lit(0).cast("bigint").alias("tp")),
        ))
    ).where(F.col("class").isNotNull())
    summed = per_class.groupBy("class").agg(
        F.sum("support").alias("support"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp"))
    return summed.select(
        "class",
        _div(F.col("tp"), F.col("predicted")).alias("precision"),
        _div(F.col("tp"), F.col("support")).alias("recall"),
        _div(2 * F.col("tp"), F.col("predicted") + F.col("support")).alias("f1"),
        F.col("support").cast("bigint").alias("support"),
    )


def summary_metrics(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Accuracy, macro and support-weighted averages of the per-class metrics."""
    pairs = pair_counts(df, label_col, prediction_col)
    correct = pairs.agg(
        F.sum(F.when(F.col("truth") == F.col("pred"), F.col("n")).otherwise(0)).alias("correct"),
        F.sum("n").alias("total"),
    )
    per_class = class_metrics(df, label_col, prediction_col)
    averaged = per_class.agg(
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        _div(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("weighted_precision"),
        _div(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("weighted_recall"),
        _div(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted_f1"),
    )
    # Both sides are single-row aggregates; the union-and-collapse keeps them in one plan without a cross join.
    left = correct.select(
        _div(F.col("correct"), F.col("total")).alias("accuracy"), F.col("total").cast("bigint").alias("total"),
        *[F.lit(None).cast("double").alias(c) for c in averaged.columns])
    right = averaged.select(
        F.lit(None).cast("double").alias("accuracy"), F.lit(None).cast("bigint").alias("total"), *averaged.columns)
    merged = left.unionByName(right).agg(*[F.max(c).alias(c) for c in left.columns])
    return merged.select(
        "accuracy", "macro_precision", "macro_recall", "macro_f1",
        "weighted_precision", "weighted_recall", "weighted_f1",
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
    )


def classification_report(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction",
                          classes=(0, 1)) -> DataFrame:
    """Report rows: one per class, then ``accuracy``, ``macro avg`` and ``weighted avg``."""
    per_class = class_metrics(df, label_col, prediction_col)
    summary = summary_metrics(df, label_col, prediction_col)
    class_rows = per_class.select(
        F.col("class").cast("string").alias("row"), "precision", "recall", "f1", F.col("support").cast("bigint"))
    summary_rows = summary.select(F.inline(F.array(
        F.struct(F.lit("accuracy").alias("row"), F.col("accuracy").alias("precision"), F.col("accuracy").alias("recall"),
                 F.col("accuracy").alias("f1"), F.col("total").alias("support")),
        F.struct(F.lit("macro avg").alias("row"), F.col("macro_precision").alias("precision"),
                 F.col("macro_recall").alias("recall"), F.col("macro_f1").alias("f1"), F.col("total").alias("support")),
        F.struct(F.lit("weighted avg").alias("row"), F.col("weighted_precision").alias("precision"),
                 F.col("weighted_recall").alias("recall"), F.col("weighted_f1").alias("f1"),
                 F.col("total").alias("support")),
    )))
    return class_rows.unionByName(summary_rows)
