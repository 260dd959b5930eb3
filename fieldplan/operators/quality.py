"""Checks of the sales extract before planning, and the win-back workload of a plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldplan.functions.joins import join_on
from fieldplan.functions.numeric import LAPSED, SERIES

STATUS_LABELS = ("Active", "New", "Recover", "Lost", "Long term lost", "Never happened")


def spine_quality_report(spine: DataFrame) -> DataFrame:
    """One row of validation counts: repeats, corrections, missing keys, label case, dates, negatives."""
    lower_labels = [s.lower() for s in STATUS_LABELS]
    off_case = ~F.col("status").isin(*STATUS_LABELS) & F.lower("status").isin(*lower_labels)
    counts = spine.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("species").isNull(), F.lit(1))).alias("null_species"),
        F.count(F.when(F.col("tier").isNull(), F.lit(1))).alias("null_tier"),
        F.count(F.when(F.col("sales").isNull(), F.lit(1))).alias("null_sales"),
        F.count(F.when(F.col("volume").isNull(), F.lit(1))).alias("null_volume"),
        F.count(F.when(off_case, F.lit(1))).alias("off_case_status"),
        F.count(F.when(F.dayofmonth("month") != 1, F.lit(1))).alias("not_first_of_month"),
        F.count(F.when(F.col("sales") < 0, F.lit(1))).alias("negative_sales"),
    ).withColumn("_k", F.lit(1))
    distinct_rows = spine.distinct().agg(F.count(F.lit(1)).alias("distinct_rows")).withColumn("_k", F.lit(1))
    multi = (
        spine.groupBy(*SERIES, "month").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count(F.when(F.col("n") > 1, F.lit(1))).alias("multi_row_series_months"))
        .withColumn("_k", F.lit(1))
    )
    return counts.join(distinct_rows, "_k").join(multi, "_k").select(
        "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        "multi_row_series_months", "null_species", "null_tier", "null_sales", "null_volume",
        "off_case_status", "not_first_of_month", "negative_sales",
    )


def lapsed_line_recovery(status_at_t: DataFrame, baseline: DataFrame, summary: DataFrame) -> DataFrame:
    """Per territory and lapsed status: lapsed lines, their accounts and the monthly sales they used to buy."""
    lapsed = status_at_t.filter(F.col("status").isin(*LAPSED))
    with_lost = join_on(lapsed, baseline.select(*SERIES, "lost_sales"), SERIES, "left")
    territories = summary.select("account_id", "territory").distinct()
    placed = with_lost.join(territories, "account_id", "left")
    return placed.groupBy("territory", "status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum(F.coalesce("lost_sales", F.lit(0.0))).alias("lost_sales"),
    )
