import pytest

from starsieve.operators import metrics


def _scored(spark, tn, fp, fn, tp):
    rows = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
    return spark.createDataFrame(rows, "label bigint, prediction int")


def test_report_for_known_counts(spark):
    df = _scored(spark, 5, 1, 2, 2)
    report = {r["row"]: r for r in metrics.classification_report(df).collect()}
    expect = {
        "0": (0.714286, 0.833333, 0.769231, 6), "1": (0.666667, 0.5, 0.571429, 4),
        "accuracy": (0.7, 0.7, 0.7, 10), "macro avg": (0.690476, 0.666667, 0.670330, 10),
        "weighted avg": (0.695238, 0.7, 0.690110, 10),
    }
    for row, (p, r, f, s) in expect.items():
        got = report[row]
        assert got["precision"] == pytest.approx(p, abs=1e-6) and got["recall"] == pytest.approx(r, abs=1e-6)
        assert got["f1"] == pytest.approx(f, abs=1e-6) and got["support"] == s


def test_class_never_predicted_scores_zero(spark):
    df = _scored(spark, 5, 0, 3, 0)
    per_class = {r["class"]: r for r in metrics.class_metrics(df).collect()}
    assert (per_class[1]["precision"], per_class[1]["recall"], per_class[1]["f1"]) == (0.0, 0.0, 0.0)
    summary = metrics.summary_metrics(df).collect()[0]
    assert summary["weighted_recall"] == pytest.approx(summary["accuracy"])


def test_confusion_counts_add_up(spark):
    row = metrics.confusion_counts(_scored(spark, 3, 2, 1, 4)).collect()[0]
    assert (row["tn"], row["fp"], row["fn"], row["tp"], row["rows"]) == (3, 2, 1, 4, 10)
