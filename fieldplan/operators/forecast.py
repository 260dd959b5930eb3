"""Twelve-month phasing of the opportunity.

Per-series inputs (latest status, opportunity, the account's seasonality curve
and last year's monthly actuals) are gathered into one row per series before
the forecast months are generated, so every join runs at series grain and only
the small peer-curve lookup happens after the rows multiply by the horizon.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldplan.config import DEFAULT_CONFIG, PlanConfig
from fieldplan.functions.joins import join_lines
from fieldplan.functions.numeric import SERIES, add_months, is_lapsed
from fieldplan.operators.seasonality import account_curves


def forecast_calendar(spark: SparkSession, T: date, horizon: int = 12) -> DataFrame:
    """The forecast months T+1 .. T+horizon with their calendar month numbers."""
    months = spark.range(1, horizon + 1).select(F.col("id").cast("int").alias("horizon"))
    return months.withColumn("forecast_month", F.add_months(F.lit(T), F.col("horizon"))).withColumn(
        "cal_month", F.month("forecast_month")
    )


def _with_horizons(df: DataFrame, T: date, horizons) -> DataFrame:
    exploded = df.withColumn("horizon", F.explode(F.array(*[F.lit(h) for h in horizons])))
    return exploded.withColumn("forecast_month", F.add_months(F.lit(T), F.col("horizon"))).withColumn(
        "cal_month", F.month("forecast_month")
    )


def series_tiers(totals: DataFrame) -> DataFrame:
    """Every distinct (series, tier) ever seen, NULLs kept as values."""
    return totals.select(*SERIES, "tier").distinct()


def forecast_scaffold(totals: DataFrame, ladder: DataFrame, T: date, horizon: int = 12) -> DataFrame:
    """Every series and tier ever seen, times the forecast months, with segments attached."""
    segs = ladder.select("account_id", "tier_group", "sales_size", "volume_size")
    base = series_tiers(totals).join(segs, "account_id", "left")
    return _with_horizons(base, T, range(1, horizon + 1)).select(
        *SERIES, "tier", "forecast_month", "cal_month", "tier_group", "sales_size", "volume_size"
    )


def latest_status(totals: DataFrame) -> DataFrame:
    """Line and account labels from each series' latest month (greatest of each if rows disagree).

    Each pair of labels is first reduced to its own latest month by a hash
    aggregate, so that few rows are sorted for the maxima of structs.
    """
    seen = totals.groupBy(*SERIES, "status", "account_status").agg(F.max("month").alias("month"))
    return seen.groupBy(*SERIES).agg(
        F.max(F.struct("month", "status")).alias("s"),
        F.max(F.struct("month", "account_status")).alias("a"),
    ).select(*SERIES, F.col("s.month").alias("latest_month"), F.col("s.status").alias("status"),
             F.col("a.account_status").alias("account_status"))


def last_year_by_horizon(sm: DataFrame, T: date, horizon: int = 12, horizons: Iterable[int] | None = None) -> DataFrame:
    """Per series, actual sales and volume in the month one year before each forecast month.

    One conditional aggregation per series yields an array indexed by horizon,
    0 where the series had no row that month.  A series has one row a month at
    most, so a month's figure needs no sum.  Entries outside ``horizons`` are NULL.
    """
    entries, wanted = [], set(range(1, horizon + 1) if horizons is None else horizons)
    for h in range(1, horizon + 1):
        if h not in wanted:
            entries.append(F.lit(None))
            continue
        m = add_months(T, h - 12)
        hit = F.col("month") == F.lit(m)
        entries.append(F.struct(
            F.coalesce(F.max(F.when(hit, F.col("sales").cast("double"))), F.lit(0.0)).alias("sales"),
            F.coalesce(F.max(F.when(hit, F.col("volume").cast("double"))), F.lit(0.0)).alias("volume"),
        ))
    in_year = F.col("month").between(F.lit(add_months(T, 1 - 12)), F.lit(add_months(T, horizon - 12)))
    return sm.groupBy(*SERIES).agg(
        F.array(*entries).alias("ly"),
        F.coalesce(F.sum(F.when(in_year, F.col("sales"))), F.lit(0)).alias("ly_year_sales"),
        F.coalesce(F.sum(F.when(in_year, F.col("volume"))), F.lit(0)).alias("ly_year_volume"),
    )


def same_month_last_year(sm: DataFrame, T: date, horizon: int = 12) -> DataFrame:
    ly = _with_horizons(last_year_by_horizon(sm, T, horizon), T, range(1, horizon + 1))
    pick = F.element_at("ly", F.col("horizon"))
    return ly.select(*SERIES, "forecast_month", pick["sales"].alias("ly_month_sales"),
                     pick["volume"].alias("ly_month_volume"))


def series_features(sm: DataFrame, totals: DataFrame, opportunity: DataFrame, T: date, horizons=range(1, 13),
                    horizon: int = 12) -> DataFrame:
    """One row per series with everything the forecast of ``horizons`` reads at series grain."""
    opp = opportunity.select(*SERIES, "opportunity", "opportunity_volume", "avg_sales", "avg_volume")
    feats = join_lines(latest_status(totals), last_year_by_horizon(sm, T, horizon, horizons))
    feats = join_lines(feats, opp)
    return join_lines(feats, account_curves(sm, [add_months(T, h).month for h in horizons]))


def phase_opportunity(status, expected_12m, opp_12m, ly, peer, own, peer_weight: float = 0.5):
    """One forecast month's opportunity, floored at 0.

    Lapsed lines: the expected monthly value net of last year's actuals.
    Never-bought lines: the twelve-month opportunity spread by the peer curve.
    Others: spread by an even blend of the peer and the account's own curve.
    """
    def c(x):
        return F.col(x) if isinstance(x, str) else x

    st = c(status)
    raw = (
        F.when(is_lapsed(st), c(expected_12m) / 12.0 - c(ly))
        .when(st == "Never happened", c(opp_12m) * c(peer))
        .otherwise(c(opp_12m) * (peer_weight * c(peer) + (1.0 - peer_weight) * c(own)))
    )
    return F.greatest(raw, F.lit(0.0))


def forecast_rows(totals: DataFrame, ladder: DataFrame, features: DataFrame, peer_curve: DataFrame, T: date,
                  horizons=range(1, 13), config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly opportunity per scaffold row, spread by peer and own seasonality, floored at 0.

    Lapsed lines get back their expected monthly value net of last year's
    actuals; never-bought lines follow the peer curve; others blend both curves.
    """
    segs = ladder.select("account_id", "tier_group", "sales_size", "volume_size")
    tiers = series_tiers(totals)
    n_tiers = tiers.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_tiers"))
    base = join_lines(tiers.join(segs, "account_id", "left"), join_lines(features, n_tiers))
    rows = _with_horizons(base, T, horizons)
    peer = peer_curve.select(
        "tier_group", "sales_size", "category", "species", "cal_month",
        F.col("sales_share").alias("peer_sales_share"), F.col("volume_share").alias("peer_volume_share"),
    )
    rows = rows.join(peer, ["tier_group", "sales_size", "category", "species", "cal_month"], "left")

    own = F.element_at("curve", F.col("cal_month"))
    ly = F.element_at("ly", F.col("horizon"))
    rows = rows.withColumns({
        "opp": F.coalesce("opportunity", F.lit(0.0)),
        "opp_vol": F.coalesce("opportunity_volume", F.lit(0.0)),
        "avg_s": F.coalesce("avg_sales", F.lit(0.0)),
        "avg_v": F.coalesce("avg_volume", F.lit(0.0)),
        "peer_s": F.coalesce("peer_sales_share", F.lit(0.0)),
        "peer_v": F.coalesce("peer_volume_share", F.lit(0.0)),
        "own_s": F.coalesce(own["sales_share"], F.lit(0.0)),
        "own_v": F.coalesce(own["volume_share"], F.lit(0.0)),
        "ly_month_sales": F.coalesce(ly["sales"], F.lit(0.0)),
        "ly_month_volume": F.coalesce(ly["volume"], F.lit(0.0)),
    })
    def monthly(expected_12m, opp_12m, ly, peer, own_share):
        return phase_opportunity("status", expected_12m, opp_12m, ly, peer, own_share, config.peer_weight)

    rows = rows.withColumns({
        "expected_12m_sales": (F.col("opp") + F.col("avg_s")) * 12.0,
        "expected_12m_volume": (F.col("opp_vol") + F.col("avg_v")) * 12.0,
        "opp_12m_sales": F.col("opp") * 12.0,
        "opp_12m_volume": F.col("opp_vol") * 12.0,
    })
    return rows.withColumns({
        "monthly_opportunity": monthly(F.col("expected_12m_sales"), F.col("opp_12m_sales"), "ly_month_sales",
                                       "peer_s", "own_s"),
        "monthly_opportunity_volume": monthly(F.col("expected_12m_volume"), F.col("opp_12m_volume"),
                                              "ly_month_volume", "peer_v", "own_v"),
        "ly_total_sales": F.coalesce(F.col("ly_year_sales"), F.lit(0)).cast("double") * F.col("n_tiers"),
        "ly_total_volume": F.coalesce(F.col("ly_year_volume"), F.lit(0)).cast("double") * F.col("n_tiers"),
    })


FORECAST_COLUMNS = [
    "account_id", "category", "species", "tier", "forecast_month", "status", "expected_12m_sales",
    "ly_month_sales", "monthly_opportunity", "monthly_opportunity_volume",
]


def last_year_totals(totals: DataFrame, sm: DataFrame, T: date, horizon: int = 12) -> DataFrame:
    """Per series, last year's actuals over the horizon, counted once per scaffold row.

    A series seen with two tiers has two scaffold rows per month, so its year
    counts twice.  Computed as the exact year sum times the tier count.
    """
    n_tiers = series_tiers(totals).groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_tiers"))
    ly = last_year_by_horizon(sm, T, horizon)
    return join_lines(n_tiers, ly).select(
        *SERIES,
        (F.coalesce("ly_year_sales", F.lit(0)).cast("double") * F.col("n_tiers")).alias("ly_total_sales"),
        (F.coalesce("ly_year_volume", F.lit(0)).cast("double") * F.col("n_tiers")).alias("ly_total_volume"),
    )


def size_token(size="sales_size"):
    """A size label containing '-' becomes its second token, untrimmed."""
    s = F.col(size)
    return F.when(s.contains("-"), F.split_part(s, F.lit("-"), F.lit(2))).otherwise(s)


def final_opportunity(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """The forecast enriched with the activity summary (fanning out on repeated accounts)."""
    acts = summary.select(
        "account_id", "territory", "total_visits", "total_educations", "total_samples",
        "last_visit", "last_education", "last_sample",
    )
    return rows.join(acts, "account_id", "left").withColumn("size", size_token("sales_size"))


FINAL_COLUMNS = [
    "account_id", "category", "species", "tier", "tier_group", "size", "forecast_month", "status", "territory",
    "total_visits", "total_educations", "total_samples", "last_visit", "last_education", "last_sample",
    "expected_12m_sales", "ly_month_sales", "ly_total_sales", "monthly_opportunity", "monthly_opportunity_volume",
]

#: What the final table reads of the forecast, without the curves and monthly figures it was made from.
YEAR_COLUMNS = [
    "account_id", "category", "species", "tier", "tier_group", "sales_size", "forecast_month", "status", "expected_12m_sales",
    "ly_month_sales", "ly_total_sales", "monthly_opportunity", "monthly_opportunity_volume",
]

#: What scoring and the recommendations read of the final table.
PLAN_COLUMNS = [*FINAL_COLUMNS, "expected_12m_volume", "avg_sales"]
