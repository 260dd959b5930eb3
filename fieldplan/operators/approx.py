"""Opt-in approximate cut-offs for very large account populations.

Exact percentiles either keep a pool's distinct rates in one task or sort the
whole pool.  These use Spark's mergeable quantile sketch instead: memory per
pool is bounded by the accuracy, every value returned is a rate present in
the population, and its rank is within ``relative_error * n`` of the exact
percentile's rank.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldplan.config import DEFAULT_CONFIG, PlanConfig
from fieldplan.operators.segments import _all_pool_measures, _pool_measures


def approx_cutoffs(rates: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Outlier and size cut-offs per pool and measure from quantile sketches."""
    accuracy = int(math.ceil(1.0 / config.approx_relative_error)) * 10
    long = _pool_measures(rates).filter(F.col("rate").isNotNull())
    is_ab = F.col("pool") == "AB"
    outliers = long.groupBy("pool", "measure").agg(
        F.percentile_approx("rate", [config.outlier_pct["AB"], config.outlier_pct["C"]], accuracy).alias("o")
    ).select("pool", "measure", F.when(is_ab, F.col("o")[0]).otherwise(F.col("o")[1]).alias("outlier_cut"))
    ab, c = config.size_pcts["AB"], config.size_pcts["C"]
    below = long.join(F.broadcast(outliers), ["pool", "measure"]).filter(F.col("rate") < F.col("outlier_cut"))
    sizes = below.groupBy("pool", "measure").agg(
        F.percentile_approx("rate", list(ab) + list(c), accuracy).alias("p")
    ).select(
        "pool", "measure",
        F.when(is_ab, F.col("p")[0]).otherwise(F.col("p")[3]).alias("cut1"),
        F.when(is_ab, F.col("p")[1]).otherwise(F.col("p")[4]).alias("cut2"),
        F.when(is_ab, F.col("p")[2]).alias("cut3"),
    )
    return (
        _all_pool_measures(rates.sparkSession)
        .join(F.broadcast(outliers), ["pool", "measure"], "left")
        .join(F.broadcast(sizes), ["pool", "measure"], "left")
    )
