"""Opportunity sizing: how much more each account line could sell per month.

Everything starts from one hash-aggregated pass over the spine.  ``sales_totals``
has exact decimal sums and row counts per series, month, tier and label, and all
later steps read it instead of the spine.  Invoice-level accounts, repeats and
correction rows are merged there, so no later join
or window sees more than a few rows per series and month.  Month ranges are literal dates
relative to the latest data month ``T`` so they prune the scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldplan.config import DEFAULT_CONFIG, PlanConfig
from fieldplan.functions.joins import join_lines, join_on
from fieldplan.functions.numeric import BUYING, LAPSED, SERIES, add_months, exact_sum, half_up, is_lapsed, ratio


def as_of_month(spine: DataFrame) -> DataFrame:
    """One row: the latest month present in the sales data."""
    return spine.agg(F.max("month").alias("as_of"))


def as_of_value(spine: DataFrame) -> date:
    """The latest data month as a Python date, so later filters are literals."""
    return as_of_month(spine).first()["as_of"]


def sales_totals(spine: DataFrame) -> DataFrame:
    """Exact sums and counts per series, month, tier, line status and account status.

    The labels are grouping keys and the aggregates have a fixed width, which
    keeps the pass a hash aggregate; the result has a handful of rows per series
    and month.
    """
    return spine.groupBy(*SERIES, "month", "tier", "status", "account_status").agg(
        exact_sum("sales").alias("sales"),
        exact_sum("volume").alias("volume"),
        F.count("sales").alias("n_sales"),
        F.count("volume").alias("n_volume"),
        F.count(F.lit(1)).alias("n"),
        F.max("streak").alias("streak"),
    )


def series_months(totals: DataFrame) -> DataFrame:
    """One row per series and month with exact sums and counts."""
    buying = F.col("status").isin(*BUYING)
    return totals.groupBy(*SERIES, "month").agg(
        exact_sum("sales").alias("sales"),
        exact_sum("volume").alias("volume"),
        F.sum("n_sales").alias("n_sales"),
        F.sum("n_volume").alias("n_volume"),
        F.sum("n").alias("rows"),
        exact_sum(F.when(buying, F.col("sales"))).alias("buying_sales"),
        exact_sum(F.when(buying, F.col("volume"))).alias("buying_volume"),
        F.coalesce(F.sum(F.when(buying, F.col("n"))), F.lit(0)).alias("buying_rows"),
    )


def _in_months(T: date, back_from: int, back_to: int):
    """Months from T - back_from to T - back_to, both ends included."""
    return F.col("month").between(F.lit(add_months(T, -back_from)), F.lit(add_months(T, -back_to)))


def trailing_sums(sm: DataFrame, T: date, months: int = 12) -> DataFrame:
    """Exact sales and volume sums per series over months T-(months-1) to T."""
    return (
        sm.filter(_in_months(T, months - 1, 0))
        .groupBy(*SERIES)
        .agg(F.sum("sales").alias("sales_sum"), F.sum("volume").alias("volume_sum"))
    )


def trailing_average(sm: DataFrame, T: date, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Average monthly sales and volume over the trailing year, always divided by twelve."""
    d = float(config.average_divisor)
    return trailing_sums(sm, T, config.trailing_months).withColumns({
        "avg_sales": F.col("sales_sum").cast("double") / d,
        "avg_volume": F.col("volume_sum").cast("double") / d,
    })


def category_mix(avgs: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each line's share of its account's average monthly sales and volume.

    Account totals are exact decimal sums, so they do not depend on the order
    rows arrive in; a zero total gives a NULL share, a negative one divides.
    """
    d = float(config.average_divisor)
    w = Window.partitionBy("account_id")
    return avgs.withColumns({
        "total_sales": F.sum("sales_sum").over(w).cast("double") / d,
        "total_volume": F.sum("volume_sum").over(w).cast("double") / d,
    }).withColumns({
        "share_sales": ratio("avg_sales", "total_sales"),
        "share_volume": ratio("avg_volume", "total_volume"),
    })


def top_category(avgs: DataFrame) -> DataFrame:
    """The line with the highest average sales per account; ties to the smallest line."""
    w = Window.partitionBy("account_id").orderBy(
        F.col("avg_sales").desc_nulls_last(), F.col("category").asc_nulls_last(), F.col("species").asc_nulls_last()
    )
    return avgs.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def peer_benchmark(avgs: DataFrame, ladder: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean average monthly sales per peer group and line, and the line's share of the group.

    NULL sales size is a peer group of its own.
    """
    d = float(config.average_divisor)
    peers = avgs.join(ladder.select("account_id", "tier_group", "sales_size"), "account_id")
    grouped = peers.groupBy("tier_group", "sales_size", "category", "species").agg(
        (F.sum("sales_sum").cast("double") / d / F.count("sales_sum")).alias("peer_avg")
    )
    w = Window.partitionBy("tier_group", "sales_size")
    return grouped.withColumn("peer_share", ratio(F.col("peer_avg"), F.sum("peer_avg").over(w)))


def status_at(totals: DataFrame, T: date) -> DataFrame:
    """Each series' status in exactly month T (the greatest if rows disagree)."""
    return totals.filter(F.col("month") == F.lit(T)).groupBy(*SERIES).agg(F.max("status").alias("status"))


def lapse_start(totals: DataFrame) -> DataFrame:
    """First month of a lasting lapse per series.

    Rows are ordered by month, then status.  A lapsed row qualifies when the
    next row is lapsed too; two lapsed rows with the same label in one month
    therefore qualify on their own, whether the totals count them together or,
    under different tiers, apart.
    """
    w = Window.partitionBy(*SERIES).orderBy("month", "status")
    nxt = F.lead("status").over(w)
    flagged = totals.select(*SERIES, "month", "status", "n").withColumn(
        "lasting", is_lapsed("status") & ((F.col("n") > 1) | F.coalesce(nxt.isin(*LAPSED), F.lit(False)))
    )
    return flagged.filter("lasting").groupBy(*SERIES).agg(F.min("month").alias("lapse_start"))


def pre_lapse_baseline(sm: DataFrame, starts: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """What a lapsed line used to buy: its sums in months L-15 to L-5, over twelve.

    The join is on the account alone, with a map of when its lines lapsed, so
    months that are stored by account are not shuffled.
    """
    far, near = config.lapse_baseline_months
    d = float(config.average_divisor)
    line = F.struct("category", "species")
    lapsed = starts.groupBy("account_id").agg(F.map_from_entries(F.collect_list(F.struct(line, "lapse_start"))).alias("_starts"))
    joined = sm.join(lapsed, "account_id").withColumn("lapse_start", F.try_element_at("_starts", line)).filter(
        F.col("month").between(F.add_months("lapse_start", -far), F.add_months("lapse_start", -near))
    )
    return joined.groupBy(*SERIES).agg(
        (F.sum("sales").cast("double") / d).alias("lost_sales"),
        (F.sum("volume").cast("double") / d).alias("lost_volume"),
    )


def prior_year_average(sm: DataFrame, T: date, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean monthly sales and volume of the rows present in months T-24 to T-13."""
    far, near = config.prior_year_months
    return sm.filter(_in_months(T, far, near)).groupBy(*SERIES).agg(
        ratio(F.sum("sales"), F.sum("n_sales")).alias("ly_sales"),
        ratio(F.sum("volume"), F.sum("n_volume")).alias("ly_volume"),
    )


def yoy_trend(avgs: DataFrame, prior: DataFrame) -> DataFrame:
    """Recent average against the prior-year average, as a fraction; 0 without a prior year."""
    joined = join_lines(avgs, prior).fillna(0.0, ["ly_sales", "ly_volume"])

    def trend(avg, ly):
        return F.when(F.col(ly) > 0, (F.col(avg) - F.col(ly)) / F.col(ly)).otherwise(F.lit(0.0))

    return joined.select(*SERIES, trend("avg_sales", "ly_sales").alias("sales_trend"),
                         trend("avg_volume", "ly_volume").alias("volume_trend"))


def opportunity_table(sm: DataFrame, totals: DataFrame, ladder: DataFrame, T: date,
                      config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per series: features and the unrealised monthly sales (the opportunity).

    Lapsed lines with a baseline are worth what they used to buy.  Otherwise a
    line is expected to reach the larger of its own and its peers' share of
    the account's total, the total being raised by the top line's gap to its
    peers.  The opportunity is rounded half-up to six decimals so that lines
    sitting exactly at their expectation compare as zero.
    """
    avgs = trailing_average(sm, T, config)
    mix = category_mix(avgs, config)
    top = top_category(avgs).select(*SERIES, F.lit(True).alias("is_top"))
    peers = peer_benchmark(avgs, ladder, config)
    segs = ladder.select("account_id", "tier_group", "sales_size")

    features = join_on(mix.join(segs, "account_id"), F.broadcast(peers), ["tier_group", "sales_size", "category", "species"], "left")
    features = join_lines(features, status_at(totals, T))
    features = join_lines(features, pre_lapse_baseline(sm, lapse_start(totals), config))
    features = join_lines(features, prior_year_average(sm, T, config))
    features = join_lines(features, top).withColumns({
        "is_top": F.coalesce("is_top", F.lit(False)),
        "ly_sales": F.coalesce("ly_sales", F.lit(0.0)),
        "ly_volume": F.coalesce("ly_volume", F.lit(0.0)),
    })

    gap = F.when(F.col("is_top"), F.greatest(F.col("peer_avg") - F.col("avg_sales"), F.lit(0.0)))
    account = Window.partitionBy("account_id")
    features = features.withColumn("gap", gap).withColumns({
        "new_total": F.col("total_sales") + F.coalesce(F.max("gap").over(account), F.lit(0.0)),
        "max_share": F.greatest("share_sales", "peer_share"),
    })

    lapsed_with_baseline = is_lapsed("status") & F.col("lost_sales").isNotNull()
    expected = (
        F.when(lapsed_with_baseline, F.col("lost_sales"))
        .when((F.col("status") == "Never happened") & (F.col("peer_share") < config.never_happened_min_peer_share),
              F.lit(0.0))
        .when(F.col("is_top") & (F.col("avg_sales") >= F.col("peer_avg")), F.col("avg_sales"))
        .otherwise(F.col("max_share") * F.col("new_total"))
    )
    opportunity = F.when(lapsed_with_baseline, F.col("lost_sales")).otherwise(F.col("expected_sales") - F.col("avg_sales"))
    return features.withColumn("expected_sales", expected).withColumns({
        "opportunity": half_up(opportunity, config.opportunity_decimals),
        "opportunity_volume": F.lit(None).cast("double"),
    })


OPPORTUNITY_COLUMNS = [
    "account_id", "category", "species", "tier_group", "sales_size", "status", "avg_sales", "peer_avg",
    "is_top", "expected_sales", "opportunity", "opportunity_volume", "ly_sales",
]


