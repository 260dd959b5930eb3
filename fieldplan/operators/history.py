"""Looking back: earlier segmentations, what opportunities turned into, and which field actions pay off."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldplan.functions.joins import join_on
from fieldplan.functions.numeric import SERIES, add_months, exact_sum

#: Singular names of the actions and the columns of the activity log that count them.
ACTIONS = {"visit": "visits", "education": "educations", "sample": "samples", "tpr": "tprs"}


def known_rows(spine: DataFrame, run_dates: list[date]) -> DataFrame:
    """The spine reduced to what segmentation reads, with ``known_to``: the place of the first run date that knows a row.

    A run knows what was loaded before its date began (UTC).  ``run_dates`` ascend.
    """
    midnight = [datetime(d.year, d.month, d.day, tzinfo=timezone.utc) for d in run_dates]
    known_to = F.coalesce(*(F.when(F.col("loaded_at") < F.lit(t), F.lit(i)) for i, t in enumerate(midnight)))
    return (
        spine.withColumn("known_to", known_to).filter("known_to IS NOT NULL")
        .groupBy("account_id", "month", "category", "species", "tier", "known_to")
        .agg(exact_sum("sales").alias("sales"), exact_sum("volume").alias("volume"), F.max("streak").alias("streak"))
    )


def segment_moves(history: DataFrame) -> DataFrame:
    """Each account's size and band beside those of the run one month earlier.

    ``history`` has one row per ``run_date`` and account, its run dates a month apart.
    """
    account = Window.partitionBy("account_id").orderBy("run_date")
    before = F.lag(F.struct("run_date", "sales_size", "sales_band")).over(account)
    placed = history.withColumn("_before", before).withColumn(
        "_before", F.when(F.col("_before.run_date") == F.add_months("run_date", -1), F.col("_before"))
    )
    same = F.col("sales_size").eqNullSafe(F.col("_before.sales_size")) & F.col("sales_band").eqNullSafe(F.col("_before.sales_band"))
    return placed.select(
        "run_date", "account_id", "tier", "sales_size", "sales_band",
        F.col("_before.sales_size").alias("previous_size"), F.col("_before.sales_band").alias("previous_band"),
        (F.col("_before").isNotNull() & ~same).alias("moved"),
    )


def opportunity_outcome(opportunity: DataFrame, series_months: DataFrame, since: date, months: int) -> DataFrame:
    """Estimated opportunity per tier group, size and status beside average sales before and after.

    ``opportunity`` holds the estimates as of month ``since``; ``series_months`` goes on for ``months`` after it.
    """
    later = series_months.filter(F.col("month").between(F.lit(add_months(since, 1)), F.lit(add_months(since, months))))
    bought = later.groupBy(*SERIES).agg(F.sum("sales").alias("_after"))
    joined = join_on(opportunity, bought, SERIES, "left")
    is_open = F.col("opportunity") > 0
    return joined.groupBy("tier_group", "sales_size", "status").agg(
        F.count("*").alias("lines"),
        F.count(F.when(is_open, F.lit(1))).alias("open_lines"),
        F.coalesce(F.sum(F.when(is_open, F.col("opportunity"))), F.lit(0.0)).alias("opportunity"),
        F.coalesce(F.sum("avg_sales"), F.lit(0.0)).alias("sales_before"),
        (F.coalesce(F.sum("_after"), F.lit(0)).cast("double") / float(months)).alias("sales_after"),
    )


def action_cases(spine: DataFrame, activity: DataFrame, as_of: date, months: int = 3) -> DataFrame:
    """Account months with sales ``before`` and ``after`` them, and one column per action that tells whether it was done.

    An account month counts if the account has a row ``months`` or more earlier
    and the data go on for as many months after it.
    """
    per_month = spine.filter(F.col("month").isNotNull()).groupBy("account_id", "month", "tier").agg(
        F.coalesce(exact_sum("sales"), F.lit(0)).alias("sales")
    ).groupBy("account_id", "month").agg(F.max("tier").alias("tier"), F.sum("sales").alias("sales"))
    numbered = per_month.withColumn("_n", F.year("month") * 12 + F.month("month"))
    account = Window.partitionBy("account_id").orderBy("_n")
    over = lambda start, end: F.coalesce(F.sum("sales").over(account.rangeBetween(start, end)), F.lit(0))
    cases = numbered.withColumns({
        "before": over(-months, -1),
        "after": over(1, months),
        "_first": F.min("_n").over(Window.partitionBy("account_id")),
    }).filter((F.col("_first") <= F.col("_n") - months) & (F.col("month") <= F.lit(add_months(as_of, -months))))
    done = activity.groupBy("account_id", "month").agg(*(F.sum(c).alias(c) for c in ACTIONS.values()))
    return cases.join(done, ["account_id", "month"], "left").select(
        "account_id", "month", "tier", "before", "after",
        *(F.coalesce(F.col(c) > 0, F.lit(False)).alias(name) for name, c in ACTIONS.items()),
    )


def action_payoff(spine: DataFrame, activity: DataFrame, as_of: date, months: int = 3) -> DataFrame:
    """Average monthly sales before and after account months with and without each field action."""
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("action"), F.col(name).alias("done")) for name in ACTIONS)))
    mean = lambda c: F.sum(c).cast("double") / (months * F.count("*"))
    return (
        action_cases(spine, activity, as_of, months).select("tier", "before", "after", each.alias("_a"))
        .groupBy("_a.action", "tier", "_a.done")
        .agg(F.count("*").alias("account_months"), mean("before").alias("sales_before"), mean("after").alias("sales_after"))
    )
