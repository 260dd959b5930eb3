"""Why a territory's yearly sales changed: lines won and lost, volume, and price."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldplan.functions.numeric import SERIES, add_months


def account_territory(summary: DataFrame) -> DataFrame:
    """One territory per account, the greatest it has."""
    return summary.groupBy("account_id").agg(F.max("territory").alias("territory"))


def sales_change_bridge(series_months: DataFrame, summary: DataFrame, as_of: date) -> DataFrame:
    """Per territory and line, sales of the last two years and five effects that add up to their difference.

    Where a line was bought in both years, more volume counts at the old price and the rest is price.
    """
    later = F.col("month") > F.lit(add_months(as_of, -12))
    within = lambda year, c: F.coalesce(F.sum(F.when(year, F.col(c))), F.lit(0))
    series = series_months.filter(F.col("month").between(F.lit(add_months(as_of, -23)), F.lit(as_of))).groupBy(*SERIES).agg(
        within(~later, "sales").alias("s0"), within(later, "sales").alias("s1"),
        within(~later, "volume").alias("v0"), within(later, "volume").alias("v1"),
    )
    before, after = (F.col("s0") > 0) & (F.col("v0") > 0), (F.col("s1") > 0) & (F.col("v1") > 0)
    s0, s1, v0, v1 = (F.col(c).cast("double") for c in ("s0", "s1", "v0", "v1"))
    change = (F.col("s1") - F.col("s0")).cast("double")
    effects = {
        "gained": F.when(after & ~before, change),
        "lost": F.when(before & ~after, change),
        "volume_effect": F.when(before & after, (v1 - v0) * F.try_divide(s0, v0)),
        "price_effect": F.when(before & after, s1 - s0 * F.try_divide(v1, v0)),
        "other": F.when(~before & ~after, change),
    }
    placed = series.join(account_territory(summary), "account_id", "left").withColumns(effects)
    return placed.groupBy("territory", "category", "species").agg(
        F.sum("s0").cast("double").alias("sales_before"), F.sum("s1").cast("double").alias("sales_after"),
        *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in effects),
    )
