"""Measurements that follow from others of the same planet or star.

The catalogue computes gravity as mass / radius^2, density as mass / radius^3
and the snow line as 2.7 * sqrt(luminosity), all in units of Earth and Sun.  A
value that is missing can therefore be worked out from the others of its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELATED_MEASUREMENTS = (
    "Planet_Mass", "Planet_Radius", "Planet_Gravity", "Planet_Density", "Star_Luminosity", "Star_Snow_Line")
SNOW_LINE_FACTOR = 2.7
COMPLETED = "completed"


def _usable(value: Column) -> Column:
    """The value where it is finite and above 0, else null."""
    return F.when((value > 0) & (value < float("inf")), value)


def complete_measurements(df: DataFrame, keep=()) -> DataFrame:
    """Fill nulls of the related measurements; ``completed`` lists the columns filled in each row.

    A given value never changes.  One that is not above 0 cannot be computed
    with, so the others are worked out as if it were missing.  What does not
    follow from the row, or comes out as 0 or infinite, stays null.
    """
    mass, radius, gravity, density, luminosity, snow_line = (f"__{c}" for c in RELATED_MEASUREMENTS)
    m, r, g, d, light, snow = (F.col(c) for c in (mass, radius, gravity, density, luminosity, snow_line))
    usable = df.select("*", *[_usable(F.col(c)).alias(f"__{c}") for c in RELATED_MEASUREMENTS])
    radii = F.when(m.isNull(), F.try_divide(g, d)).when(g.isNotNull(), F.sqrt(F.try_divide(m, g))).otherwise(
        F.cbrt(F.try_divide(m, d)))
    # With both missing, gravity and density give the radius first and the mass from it.
    sized = usable.withColumn(radius, F.coalesce(r, _usable(radii)))
    weighed = sized.withColumn(mass, F.coalesce(m, _usable(F.when(g.isNotNull(), g * r * r).otherwise(d * r * r * r))))
    related = weighed.withColumns({
        gravity: F.coalesce(g, _usable(F.try_divide(m, r * r))),
        density: F.coalesce(d, _usable(F.try_divide(m, r * r * r))),
        luminosity: F.coalesce(light, _usable(F.pow(snow / SNOW_LINE_FACTOR, F.lit(2.0)))),
        snow_line: F.coalesce(snow, _usable(SNOW_LINE_FACTOR * F.sqrt(light))),
    })
    filled = F.array_compact(F.array(*[
        F.when(F.col(c).isNull() & F.col(f"__{c}").isNotNull(), F.lit(c)) for c in RELATED_MEASUREMENTS]))
    return related.select(*keep, *[F.coalesce(c, f"__{c}").alias(c) for c in RELATED_MEASUREMENTS], filled.alias(COMPLETED))
