"""Hand-computed cases for the planning rules, on small frames built here."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldplan.audit import diff_columns
from fieldplan.functions.rules import (
    LABEL_DOMINANT,
    LABEL_INTRODUCTION,
    action_kind,
    classification,
    ladder,
)
from fieldplan.operators import actions, forecast, opportunity, seasonality, segments
from fieldplan.operators.approx import approx_cutoffs
from tests.conftest import months_back, spine_row

T = date(2026, 10, 1)


def test_exact_measures_cancel_and_give_null_shares(make_spine):
    rows = [spine_row(1, m, sales=s, volume="0") for m, s in zip(months_back(T, 3), ["0.1", "0.2", "-0.3"])]
    spine = make_spine(rows)
    sm = opportunity.series_months(opportunity.sales_totals(spine))
    total = sm.agg(F.sum("sales")).first()[0]
    assert total == Decimal("0")
    shares = seasonality.account_seasonality(sm).collect()
    assert len(shares) == 3 and all(r.sales_share is None for r in shares)


@pytest.mark.parametrize("streak,rate,months", [(None, 10.0, 12), (3, 40.0, 3), (30, 10.0, 12), (0, None, 0)])
def test_run_rate_divides_by_capped_active_months(spark, streak, rate, months):
    profile = spark.createDataFrame(
        [(1, "A", Decimal("120"), Decimal("120"), 3, streak)],
        "account_id bigint, tier string, sales_total decimal(38,6), volume_total decimal(38,6), breadth bigint, "
        "streak int",
    )
    r = segments.account_run_rate(profile).first()
    assert r.sales_rate == rate and r.active_months == months


def _tier_a_rates(spark):
    return spark.createDataFrame(
        [(i, "A", 12, float(i), float(i), 3) for i in range(1, 22)],
        "account_id bigint, tier string, active_months int, sales_rate double, volume_rate double, breadth bigint",
    )


def test_cutoffs_and_sizes_for_rates_one_to_twenty_one(spark):
    rates = _tier_a_rates(spark)
    outliers = segments.outlier_cutoffs(rates)
    sizes = segments.size_cutoffs(rates, outliers)
    cut = {(r.pool, r.measure): r.cutoff for r in outliers.collect()}
    assert cut[("AB", "sales")] == pytest.approx(20.0)
    assert cut[("C", "sales")] is None
    s = {(r.pool, r.measure): r for r in sizes.collect()}[("AB", "sales")]
    assert (s.cut1, s.cut2, s.cut3) == pytest.approx((6.94, 11.8, 17.2))
    labels = {r.account_id: r.sales_size for r in segments.size_segment(rates, outliers, sizes).collect()}
    expected = {}
    for i in range(1, 22):
        expected[i] = ("Small" if i <= 6 else "Medium" if i <= 11 else "Large" if i <= 17
                       else "XLarge" if i <= 19 else "Outliers")
    assert labels == expected


def test_null_rate_falls_through_to_largest_size(spark):
    rates = spark.createDataFrame(
        [(i, "C", 12, float(i), float(i), 3) for i in range(1, 11)] + [(99, "C", 0, None, None, 3),
                                                                     (98, "D", 12, 5.0, 5.0, 3)],
        "account_id bigint, tier string, active_months int, sales_rate double, volume_rate double, breadth bigint",
    )
    outliers = segments.outlier_cutoffs(rates)
    sized = segments.size_segment(rates, outliers, segments.size_cutoffs(rates, outliers))
    labels = {r.account_id: r.sales_size for r in sized.collect()}
    assert labels[99] == "Large"
    assert labels[98] is None


@pytest.mark.parametrize("group,size,band,expected", [
    ("C", "Outliers", "Above 75th", ("B", "Small", "Below 25th")),
    ("B", "Outliers", "Above 75th", ("A", "Small", "Below 25th")),
    ("A", "Outliers", "Above 75th", ("A", "Outliers", "Above 75th")),
    ("A", "Small", "Above 75th", ("A", "Medium", "Below 25th")),
    ("A", "Medium", "Above 75th", ("A", "Large", "Below 25th")),
    ("B", "XLarge", "Above 75th", ("B", "Outliers", "Below 25th")),
    ("C", "Large", "Below 25th", ("C", "Large", "Between 25th-75th")),
    ("C", "Large", "Between 25th-75th", ("C", "Large", "Above 75th")),
    ("A", "Outliers", "Outliers", ("A", "Outliers", "Outliers")),
    ("A", None, None, ("A", None, None)),
    ("B", None, "Above 75th", ("B", None, "Below 25th")),
])
def test_growth_ladder(spark, group, size, band, expected):
    df = spark.createDataFrame([(group, size, band)], "g string, s string, b string")
    g, s, b = ladder("g", "s", "b")
    r = df.select(g.alias("g"), s.alias("s"), b.alias("b")).first()
    assert (r.g, r.s, r.b) == expected


def test_lapse_start_needs_a_following_lapsed_row(make_spine):
    statuses = ["Lost", "Active", "Lost", "Lost"]
    months = months_back(T, 4)
    spine = make_spine([spine_row(1, m, status=s) for m, s in zip(months, statuses)])
    starts = opportunity.lapse_start(opportunity.sales_totals(spine)).collect()
    assert [r.lapse_start for r in starts] == [months[2]]


def test_forecast_features_hold_the_asked_months_only(make_spine):
    spine = make_spine([spine_row(1, m, sales=str(i)) for i, m in enumerate(months_back(T, 12), 1)])
    totals = opportunity.sales_totals(spine)
    sm = opportunity.series_months(totals)
    none = sm.select("account_id", "category", "species", *(F.lit(0.0).alias(c) for c in ("opportunity", "opportunity_volume", "avg_sales", "avg_volume"))).distinct()
    row = forecast.series_features(sm, totals, none, T, [12]).first()
    assert [h for h, entry in enumerate(row.ly, 1) if entry] == [12] and row.ly[11].sales == 12.0
    assert [m for m, entry in enumerate(row.curve, 1) if entry] == [T.month]
    assert row.curve[T.month - 1].sales_share == pytest.approx(12 / 78)


def test_two_lapsed_rows_in_one_month_qualify(make_spine):
    months = months_back(T, 2)
    spine = make_spine([spine_row(1, months[0], status="Lost"), spine_row(1, months[0], status="Lost"),
                        spine_row(1, months[1], status="Active")])
    starts = opportunity.lapse_start(opportunity.sales_totals(spine)).collect()
    assert [r.lapse_start for r in starts] == [months[0]]


def test_pre_lapse_baseline_spreads_eleven_months_over_twelve(make_spine):
    months = months_back(T, 24)
    lapse_at = months[20]
    rows = [spine_row(1, m, sales="120" if m < lapse_at else "0", status="Active" if m < lapse_at else "Lost")
            for m in months]
    spine = make_spine(rows)
    sm = opportunity.series_months(opportunity.sales_totals(spine))
    starts = opportunity.lapse_start(opportunity.sales_totals(spine))
    base = opportunity.pre_lapse_baseline(sm, starts).first()
    assert base.lost_sales == pytest.approx(110.0)


def test_opportunity_gap_and_peer_shares(spark, make_spine):
    months = months_back(T, 12)
    monthly = {(1, "Renal"): "60", (1, "Dental"): "40", (2, "Renal"): "120", (2, "Dental"): "180"}
    rows = [spine_row(a, m, category=c, sales=v) for (a, c), v in monthly.items() for m in months]
    spine = make_spine(rows)
    ladder_df = spark.createDataFrame([(1, "A", "Small"), (2, "A", "Small")],
                                      "account_id bigint, tier_group string, sales_size string")
    opp = opportunity.opportunity_table(
        opportunity.series_months(opportunity.sales_totals(spine)), opportunity.sales_totals(spine), ladder_df, T)
    got = {(r.account_id, r.category): r for r in opp.collect()}
    a_top, a_other = got[(1, "Renal")], got[(1, "Dental")]
    assert a_top.is_top and a_top.peer_avg == pytest.approx(90.0)
    assert a_top.new_total == pytest.approx(130.0)
    assert a_top.opportunity == pytest.approx(18.0)
    assert a_other.opportunity == pytest.approx(31.5)
    assert got[(2, "Dental")].opportunity == pytest.approx(0.0)
    assert got[(2, "Renal")].opportunity == pytest.approx(15.0)


@pytest.mark.parametrize("status,expected_12m,opp_12m,ly,peer,own,result", [
    ("Active", 120.0, 120.0, 0.0, 0.1, 0.2, 18.0),
    ("Never happened", 120.0, 120.0, 0.0, 0.1, 0.2, 12.0),
    ("Lost", 1320.0, 1320.0, 30.0, 0.1, 0.2, 80.0),
    ("Lost", 1320.0, 1320.0, 200.0, 0.1, 0.2, 0.0),
])
def test_forecast_phasing(spark, status, expected_12m, opp_12m, ly, peer, own, result):
    df = spark.createDataFrame([(status, expected_12m, opp_12m, ly, peer, own)],
                               "st string, e double, o double, ly double, p double, a double")
    got = df.select(forecast.phase_opportunity("st", "e", "o", "ly", "p", "a").alias("x")).first().x
    assert got == pytest.approx(result)


def test_education_raw_score(spark):
    df = spark.createDataFrame(
        [("T1", 50.0, 540 / 30.0, 12, 1000.0, 1000.0)],
        "territory string, base double, months_since_education double, education_every_months int, "
        "monthly_opportunity double, expected_6m double",
    )
    r = actions.education_score(df).first()
    assert r.raw_score == pytest.approx(700.0)
    assert r.education_score == pytest.approx(100.0)


@pytest.mark.parametrize("accounts,quota", [(6, 2), (300, 51)])
def test_education_quota_is_exact(spark, accounts, quota):
    df = spark.createDataFrame(
        [(i, "Renal", "Canine", "A", "T1", float(1000 - i)) for i in range(accounts)],
        "account_id bigint, category string, species string, tier string, territory string, education_score double",
    )
    out = actions.education_allocation(df).collect()
    assert {r.quota for r in out} == {quota}
    assert sum(r.selected for r in out) == quota


@pytest.mark.parametrize("group_months,days,eligible", [(8, 203, False), (8, 204, True), (12, 305, False),
                                                        (12, 306, True)])
def test_sample_eligibility_on_whole_days(spark, group_months, days, eligible):
    df = spark.createDataFrame(
        [(1, "T1", 100.0, 30, days / 30.0, 30, group_months)],
        "account_id bigint, territory string, total_opportunity double, days_since_visit int, "
        "months_since_sample double, visit_every_days int, sample_every_months int",
    )
    assert actions.action_eligibility(df).first().sample_eligible is eligible


def test_sample_cap_breaks_ties_by_account(spark):
    rows = [(i, "T1", True, 5.0, False) for i in range(20, 0, -1)]
    df = spark.createDataFrame(rows, "account_id bigint, territory string, sample_eligible boolean, "
                                     "sample_score double, just_visited boolean")
    winners = sorted(r.account_id for r in actions.allocate_samples(df).collect() if r.sample)
    assert winners == list(range(1, 15))


def test_prior_pool_blocks_samples(spark):
    df = spark.createDataFrame(
        [(1, "T1", 100.0, 30, 400 / 30.0, 30, 8), (2, "T1", 100.0, 30, 400 / 30.0, 30, 8)],
        "account_id bigint, territory string, total_opportunity double, days_since_visit int, "
        "months_since_sample double, visit_every_days int, sample_every_months int",
    )
    pool = spark.createDataFrame([(1, 1, 0)], "account_id bigint, in_sample_pool_recently int, "
                                               "in_education_pool_recently int")
    got = {r.account_id: r.sample_eligible for r in actions.action_eligibility(df, pool).collect()}
    assert got == {1: False, 2: True}


@pytest.mark.parametrize("share,opp,status,edu,sample,label", [
    (0.50, 10.0, "Active", 0, 0, "Talk - Growth Opportunity — Established Category"),
    (0.10, 10.0, "Active", 0, 0, "Talk - Growth Opportunity — Emerging Category"),
    (0.01, 10.0, "ACTIVE", 0, 0, "Talk - Growth Opportunity — Emerging Category"),
    (0.009, 10.0, "Active", 0, 0, "Talk - Low Penetration Opportunity"),
    (0.60, 0.0, "Active", 1, 1, LABEL_DOMINANT),
    (0.20, 0.0, "Active", 0, 0, "Maintain — Established Category, No Opportunity"),
    (0.05, 0.0, "Lost", 0, 1, "Talk — No Opportunity"),
    (0.0, 5.0, "Never happened", 1, 0, "Education - New Category Opportunity — Not Yet Established"),
    (0.0, 5.0, "Never happened", 0, 1, "Sample - New Category Opportunity — Not Yet Established"),
    (0.0, 5.0, "Never happened", 1, 1, "Education + Sample - New Category Opportunity — Not Yet Established"),
    (0.0, 5.0, "Lost", 0, 0, LABEL_INTRODUCTION),
])
def test_classification(spark, share, opp, status, edu, sample, label):
    df = spark.createDataFrame([(share, opp, status, edu, sample)],
                               "share double, opp double, status string, e int, s int")
    got = df.select(classification("share", "opp", "status", action_kind("e", "s")).alias("c")).first().c
    assert got == label


def test_diff_columns_rounds_numbers_and_matches_nulls(spark):
    schema = "clinic_id bigint, disease_category string, species string, monthly_opportunity double"
    cur = spark.createDataFrame([(1, "a", "x", 1.001), (2, "a", "x", None), (3, "a", "x", None)], schema)
    base = spark.createDataFrame([(1, "a", "x", 1.004), (2, "a", "x", None), (3, "a", "x", 0.0)], schema)
    got = {r.column_name: r.changed for r in diff_columns(cur, base, columns=["monthly_opportunity"]).collect()}
    assert got == {"monthly_opportunity": 1}


def test_run_date_window_is_anchored_on_the_run_month(make_spine):
    months = months_back(date(2026, 11, 1), 14)
    spine = make_spine([spine_row(1, m) for m in months])
    window = segments.trailing_window(spine, date(2026, 11, 4))
    got = sorted(r.month for r in window.collect())
    assert got == months[2:]


def test_approximate_cutoffs_stay_within_rank_error(spark):
    rates = spark.createDataFrame(
        [(i, "A" if i % 3 else "C", 12, float((i * 7919) % 5003), float(i % 97), 3) for i in range(1, 6001)],
        "account_id bigint, tier string, active_months int, sales_rate double, volume_rate double, breadth bigint",
    )
    got = {(r.pool, r.measure): r for r in approx_cutoffs(rates).collect()}
    exact = {(r.pool, r.measure): r.cutoff for r in segments.outlier_cutoffs(rates).collect()}
    for (pool, measure), row in got.items():
        column = "sales_rate" if measure == "sales" else "volume_rate"
        tier_filter = F.col("tier").isin("A", "B") if pool == "AB" else F.col("tier") == "C"
        values = sorted(r[0] for r in rates.filter(tier_filter).select(column).collect())
        n = len(values)
        assert row.outlier_cut in values
        p = 0.95 if pool == "AB" else 0.97
        lo = sum(v < row.outlier_cut for v in values)
        hi = sum(v <= row.outlier_cut for v in values)
        target = p * (n - 1)
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n
        assert exact[(pool, measure)] is not None
