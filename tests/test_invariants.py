"""Properties every planning run must keep, checked on the odd-rows tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldplan.audit import cap_check, compare_shape, diff_copies
from fieldplan.plans.jobs import RUN_DATE
from fieldplan.plans.run import PlanRun
from fieldplan.sources.tables import read_table
from tests.compare import compare, rows_of_spark


@pytest.fixture(scope="module")
def run(spark, data_root):
    return PlanRun(spark, f"{data_root}/odd", RUN_DATE)


def test_segments_have_one_row_per_account(run):
    seg = run.segments
    assert seg.count() == seg.select("account_id").distinct().count()


def test_twelve_forecast_months_per_series_and_tier(run):
    rows = run.forecast_rows()
    per = rows.groupBy("account_id", "category", "species", "tier").count()
    assert {r["count"] for r in per.select("count").distinct().collect()} == {12}


def test_planning_rows_stay_light(run):
    """Months are stored by account, so that grouping them by line moves no rows; planning rows carry no curves."""
    lines = run.series_months.groupBy("account_id", "category", "species").count()
    assert "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()
    assert not [c for c, kind in run.plan.dtypes if kind.startswith(("map", "array"))]


def test_forecast_is_never_negative(run):
    rows = run.forecast_rows()
    bad = rows.filter((F.col("monthly_opportunity") < 0) | (F.col("monthly_opportunity_volume") < 0)).count()
    assert bad == 0


def test_seasonality_curves_sum_to_one(run):
    sums = run.account_seasonality.groupBy("account_id", "category", "species").agg(
        F.sum("sales_share").alias("s"), F.count("sales_share").alias("n"))
    nonnull = sums.filter("n > 0")
    assert nonnull.filter(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_sample_cap_holds(run):
    report = run.report
    caps = cap_check(report).first()
    assert not caps.over_cap
    per = run.recommendations.groupBy("territory").agg(F.max("sampled_accounts").alias("m"))
    assert per.agg(F.max("m")).first()[0] <= 14


def test_report_has_the_display_columns(run):
    assert len(run.report.columns) == 29


def test_a_report_equals_its_copy_whatever_repeats(run):
    report = run.stored_report
    r = diff_copies(report, report).first()
    assert (r.added, r.removed, r.changed_total) == (0, 0, 0)
    assert r.common == report.select("clinic_id", "disease_category", "species").distinct().count()


def test_result_does_not_depend_on_partition_count(spark, data_root):
    def report_rows(parts: int):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            return rows_of_spark(PlanRun(spark, f"{data_root}/sf0.001", RUN_DATE).report)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert compare(report_rows(3), report_rows(8)) is None


def test_report_columns_match_the_production_export(run, spark, data_root):
    production = read_table(spark, f"{data_root}/odd", "production_report")
    assert run.report.columns == production.columns
    shape = {r.side: r for r in compare_shape(run.report, production).collect()}
    assert shape["current"].same_columns and shape["current"].columns == 29
