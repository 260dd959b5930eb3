"""The 29-column recommendation report and its directory enrichment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldplan.functions.numeric import month_start
from fieldplan.functions.rules import reason

# Report columns in display order: (stored snake-case name, export header).
REPORT_COLUMNS = [
    ("clinic_id", "CLINIC ID"),
    ("clinic_name", "CLINIC NAME"),
    ("disease_category", "DISEASE CATEGORY"),
    ("species", "SPECIES"),
    ("scenario_clinic_disease_category", "SCENARIO - CLINIC DISEASE CATEGORY"),
    ("top_disease_category_in_clinic_flag", "TOP DISEASE CATEGORY IN CLINIC FLAG"),
    ("clinic_tier", "CLINIC TIER"),
    ("tier_group", "TIER GROUP"),
    ("cluster", "CLUSTER"),
    ("opportunity_ranking_within_clinic", "OPPORTUNITY RANKING WITHIN CLINIC"),
    ("opportunity_ranking_within_tm", "OPPORTUNITY RANKING WITHIN TM"),
    ("clinic_territory", " CLINIC TERRITORY"),
    ("clinic_sales_rep_or_tm", "CLINIC SALES REP OR TM"),
    ("action_recommendation", "ACTION RECOMMENDATION"),
    ("has_sample", "HAS SAMPLE"),
    ("reason", "REASON"),
    ("disease_category_share_pct", "disease_category_share_pct"),
    ("disease_category_education_flag", "disease_category_education_flag"),
    ("disease_category_sample_flag", "disease_category_sample_flag"),
    ("disease_category_opportunity_classification", "disease_category_opportunity_classification"),
    ("expected_sales_next_6_months", "EXPECTED SALES NEXT 6 MONTHS"),
    ("expected_volume_next_6_months", "EXPECTED VOLUME NEXT 6 MONTHS"),
    ("expected_sales_next_12_months", "EXPECTED SALES NEXT 12 MONTHS"),
    ("expected_volume_next_12_months", "EXPECTED VOLUME NEXT 12 MONTHS"),
    ("monthly_opportunity", "MONTHLY OPPORTUNITY"),
    ("monthly_opportunity_volume", "MONTHLY OPPORTUNITY VOLUME"),
    ("clinic_total_monthly_opportunity", "CLINIC TOTAL MONTHLY OPPORTUNITY"),
    ("clinic_total_monthly_opportunity_volume", "CLINIC TOTAL MONTHLY OPPORTUNITY VOLUME"),
    ("scheduled_month", "SCHEDULED MONTH"),
]

REPORT_KEY = ["clinic_id", "disease_category", "species"]


def attach_directory(report: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the territory code from the directory's distinct (account, name, code) rows.

    A report row matching k distinct directory rows appears k times.
    """
    codes = directory.select("account_id", "account_name", "territory_code").distinct()
    return report.join(codes, report["clinic_id"] == codes["account_id"], "left").drop(codes["account_id"])


def explain_action(report: DataFrame) -> DataFrame:
    """Top-line flag and the reason text behind each row's action."""
    return report.withColumns({
        "top_flag": F.col("opportunity_ranking_within_clinic") == 1,
        "reason": reason("action_recommendation"),
    })


def territory_columns(accounts: DataFrame, summary: DataFrame, directory: DataFrame) -> DataFrame:
    """What the report's territory and manager columns carry for each account.

    The territory is the directory's code, and the manager column holds the
    territory's description.  Accounts without a description are not reported;
    one with several codes or descriptions has every pairing.
    """
    described = summary.filter(F.col("territory").isNotNull()).select("account_id", "territory").distinct()
    codes = directory.select("account_id", "territory_code").distinct()
    return (
        described.join(accounts.select("account_id").distinct(), "account_id", "left_semi").join(codes, "account_id", "left")
        .select(F.col("account_id").alias("clinic_id"), F.col("territory_code").alias("clinic_territory"),
                F.col("territory").alias("clinic_sales_rep_or_tm"))
    )


def recommendation_report(recs: DataFrame, directory: DataFrame, run_date: date) -> DataFrame:
    """The display report: each recommended account line, once per directory name and code of its account.

    The territory and manager columns are those of :func:`territory_columns`.
    """
    codes = directory.select("account_id", F.col("account_name").alias("_name"), "territory_code").distinct()
    rows = recs.join(codes, "account_id", "left")
    return rows.select(
        F.col("account_id").alias("clinic_id"),
        F.col("account_name").alias("clinic_name"),
        F.col("category").alias("disease_category"),
        "species",
        F.col("status").alias("scenario_clinic_disease_category"),
        (F.col("rank_in_account") == 1).alias("top_disease_category_in_clinic_flag"),
        F.col("tier").alias("clinic_tier"),
        "tier_group",
        F.col("size").alias("cluster"),
        F.col("rank_in_account").alias("opportunity_ranking_within_clinic"),
        F.col("rank_in_territory").alias("opportunity_ranking_within_tm"),
        F.col("territory_code").alias("clinic_territory"),
        F.col("territory").alias("clinic_sales_rep_or_tm"),
        F.col("action").alias("action_recommendation"),
        F.col("sample").alias("has_sample"),
        reason("action").alias("reason"),
        F.col("share").alias("disease_category_share_pct"),
        F.col("education_flag").alias("disease_category_education_flag"),
        F.col("sample_flag").alias("disease_category_sample_flag"),
        F.col("classification").alias("disease_category_opportunity_classification"),
        (F.col("expected_12m_sales") / 2.0).alias("expected_sales_next_6_months"),
        (F.col("expected_12m_volume") / 2.0).alias("expected_volume_next_6_months"),
        F.col("expected_12m_sales").alias("expected_sales_next_12_months"),
        F.col("expected_12m_volume").alias("expected_volume_next_12_months"),
        "monthly_opportunity",
        "monthly_opportunity_volume",
        F.col("total_opportunity").alias("clinic_total_monthly_opportunity"),
        F.col("total_opportunity_volume").alias("clinic_total_monthly_opportunity_volume"),
        F.lit(month_start(run_date)).alias("scheduled_month"),
    )


def sorted_report(report: DataFrame) -> DataFrame:
    """The report in display order; sorting happens only where it is written."""
    return report.orderBy("clinic_id", "opportunity_ranking_within_clinic", F.col("species").asc_nulls_last())
