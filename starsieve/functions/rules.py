"""Small column rules shared by jobs: label collapsing, verdict words and the
stand-in prediction used to check reporting and output jobs without a model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsieve.spec import NEGATIVE_VERDICT, POSITIVE_VERDICT


def collapse_label(label: Column, mapping=((2, 1),)) -> Column:
    """Map each listed label value to its replacement; every other value stays."""
    expr = None
    for source, target in mapping:
        expr = (F.when(label == F.lit(source), F.lit(target)) if expr is None
                else expr.when(label == F.lit(source), F.lit(target)))
    return label if expr is None else expr.otherwise(label).cast("bigint")


def verdict(prediction: Column, positive: str = POSITIVE_VERDICT, negative: str = NEGATIVE_VERDICT) -> Column:
    """``positive`` for prediction 1, ``negative`` for anything else (null included)."""
    return F.when(prediction == F.lit(1), F.lit(positive)).otherwise(F.lit(negative))


def stand_in_prediction(temperature_type: Column, flux: Column,
                        warm: str = "Warm", low: float = 0.3, high: float = 1.5) -> Column:
    """A fixed rule standing in for a model: 1 for a warm planet with moderate flux.

    Exactly ``warm`` temperature type and flux in ``[low, high]``; null or NaN
    gives 0.  Used to check metrics and output jobs with known predictions.
    """
    hit = (temperature_type == F.lit(warm)) & ~F.isnan(flux) & flux.between(low, high)
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("int")
