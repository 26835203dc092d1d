"""Linear trends of yearly report series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linear_trend(series: DataFrame, *keys: str) -> DataFrame:
    """Per key: number of years and the least-squares slope of value against year (null under two years)."""
    return series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("years"),
        F.regr_slope(F.col("value").cast("double"), F.col("year").cast("double")).alias("slope"),
    )


def relation(series: DataFrame, x: str, y: str, *keys: str) -> DataFrame:
    """Per key: number of rows, correlation of ``x`` and ``y``, and the least-squares slope of ``y`` against ``x``.

    Both are null with fewer than two rows or when ``x`` never changes. When only
    ``y`` never changes, the correlation is null and the slope 0.
    """
    a, b = F.col(x).cast("double"), F.col(y).cast("double")
    sums = series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("years"), F.covar_pop(a, b).alias("_both"), F.var_pop(a).alias("_x"), F.var_pop(b).alias("_y"),
        (F.min(a) < F.max(a)).alias("_x_varies"), (F.min(b) < F.max(b)).alias("_y_varies"),
    )
    return sums.select(
        *keys, "years",
        F.when(F.col("_x_varies") & F.col("_y_varies"), F.col("_both") / F.sqrt(F.col("_x") * F.col("_y"))).alias("correlation"),
        F.when(F.col("_x_varies") & F.col("_y_varies"), F.col("_both") / F.col("_x")).when(F.col("_x_varies"), F.lit(0.0)).alias("slope"),
    )
