"""Seasonality curves: each series' and each peer group's share of buying by calendar month.

Only months where a line was actively bought (Active, New, Recover) count.
Both curves are built from the reduced series-month table, so an account with
thousands of invoice rows per month costs one row per month here.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldplan.functions.numeric import SERIES, ratio


def _buying_by_calendar_month(series_months: DataFrame) -> DataFrame:
    return (
        series_months.filter(
            (F.col("buying_rows") > 0)
            & F.col("account_id").isNotNull()
            & F.col("category").isNotNull()
            & F.col("species").isNotNull()
        )
        .groupBy(*SERIES, F.month("month").alias("cal_month"))
        .agg(F.sum("buying_sales").alias("sales"), F.sum("buying_volume").alias("volume"))
    )


def shares(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each calendar month's part of the group's ``sales`` and ``volume``."""
    w = Window.partitionBy(*keys)
    return df.select(
        *keys,
        "cal_month",
        ratio(F.col("sales"), F.sum("sales").over(w)).alias("sales_share"),
        ratio(F.col("volume"), F.sum("volume").over(w)).alias("volume_share"),
    )


def account_seasonality(series_months: DataFrame) -> DataFrame:
    """Per series and calendar month: exact share of the series' buying."""
    return shares(_buying_by_calendar_month(series_months), SERIES)


def account_curves(series_months: DataFrame, cal_months: Iterable[int] = range(1, 13)) -> DataFrame:
    """The shares of :func:`account_seasonality` as one row per series, ``curve``, in the order of the calendar.

    Months outside ``cal_months`` are NULL, and so are the shares of a month without buying.
    """
    def share(c: str, month: int):
        return ratio(F.max(F.when(F.col("cal_month") == month, F.col(c).cast("double"))), F.sum(c)).alias(f"{c}_share")

    wanted = set(cal_months)
    entries = (F.struct(share("sales", m), share("volume", m)) if m in wanted else F.lit(None) for m in range(1, 13))
    return _buying_by_calendar_month(series_months).groupBy(*SERIES).agg(F.array(*entries).alias("curve"))


def peer_seasonality(series_months: DataFrame, ladder: DataFrame) -> DataFrame:
    """Per peer group (tier group, sales size) and line: calendar-month share of buying.

    The volume curve is grouped by the sales size as well.
    """
    peers = ladder.select("account_id", "tier_group", "sales_size").filter(F.col("sales_size").isNotNull())
    grouped = (
        _buying_by_calendar_month(series_months)
        .join(peers, "account_id")
        .groupBy("tier_group", "sales_size", "category", "species", "cal_month")
        .agg(F.sum("sales").alias("sales"), F.sum("volume").alias("volume"))
    )
    return shares(grouped, ["tier_group", "sales_size", "category", "species"])
