"""Rows stored by account are joined, scored and ranked where they are: only what decides the result is shuffled."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldplan import audit
from fieldplan.functions.joins import join_lines
from fieldplan.functions.ranking import cume_dist
from fieldplan.operators import actions
from fieldplan.plans.run import PlanRun
from fieldplan.session import stored_by
from fieldplan.sources.tables import SCHEMAS, import_csv
from tests.compare import compare, rows_of_spark
from tests.conftest import spine_row


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Tables count as too large to be sent to every task."""
    bound = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", bound)


@pytest.fixture
def lines(spark):
    rows = spark.range(60).selectExpr(
        "id % 20 AS account_id", "IF(id < 20, 'Renal', 'Cardiac') AS category", "IF(id < 40, 'Canine', NULL) AS species",
        "IF(id % 2 = 0, 'north', 'south') AS territory", "'A' AS tier_group", "id % 7 * 1.0D AS monthly_opportunity", "id AS note")
    return stored_by(rows, "account_id", "lines", 4)


def shuffled(df) -> set[str]:
    """Names of the columns that the plan shuffles."""
    found, plans = set(), [df._jdf.queryExecution().executedPlan().initialPlan()]
    while plans:
        plan = plans.pop()
        children = plan.children()
        plans += [children.apply(i) for i in range(children.size())]
        if plan.nodeName() == "Exchange":
            found |= {plan.output().apply(i).name() for i in range(plan.output().size())}
    return found


def test_lines_are_joined_within_their_account(lines):
    other = stored_by(lines.select("account_id", "category", "species", F.col("note").alias("found")), "account_id", "other", 4)
    joined = join_lines(lines, other)
    assert shuffled(joined) == set()
    assert joined.filter("note = found").count() == joined.count() == 60


def test_months_are_summed_from_the_stored_totals(spark, make_spine):
    run = PlanRun(spark, "", date(2026, 11, 4), tables={"sales_spine": make_spine([spine_row(i, date(2026, 10, 1)) for i in range(9)])})
    assert sorted(run.series_months.inputFiles()) == sorted(run.totals.inputFiles())
    assert shuffled(run.series_months) == set()


def test_shares_come_to_the_rows_of_an_owner(lines):
    placed = cume_dist(lines, ["territory"], {"monthly_opportunity": "share"}, owner="account_id")
    expected = lines.withColumn("share", F.cume_dist().over(Window.partitionBy("territory").orderBy("monthly_opportunity")))
    assert "note" not in shuffled(placed)
    assert compare(rows_of_spark(placed.select(*expected.columns)), rows_of_spark(expected)) is None


def test_actions_come_to_the_lines(lines):
    accounts = lines.select("account_id", "territory").distinct().selectExpr(
        "*", "'Clinic' AS account_name", "'A' AS tier", "'A' AS tier_group", "'Small' AS size", "account_id = 3 AS sample",
        "false AS just_visited", "'FOLLOW-UP' AS action", "1.0D AS total_opportunity", "0.0D AS total_opportunity_volume")
    key = ["account_id", "category", "species"]
    acted = actions.line_actions(accounts, lines, lines.select(*key, (F.col("note") == 3).alias("selected")), lines.select(*key, F.lit(0.5).alias("share")))
    assert "note" not in shuffled(acted)
    assert {(r.note, r.action) for r in acted.collect()} == {(i, "EDUCATION + SAMPLE" if i == 3 else "FOLLOW-UP") for i in range(60)}


def test_only_what_ranks_lines_is_shuffled(lines):
    ranked = actions.opportunity_ranks(lines.withColumn("account_name", F.lit("Clinic")))
    within = Window.partitionBy("territory", "category", "species").orderBy(F.col("monthly_opportunity").desc(), "account_id")
    assert "note" not in shuffled(ranked)
    assert ranked.withColumn("_n", F.row_number().over(within)).filter("_n = rank_in_territory").count() == 60


def test_territories_are_counted_from_their_accounts(lines):
    rows = lines.selectExpr("*", "INT(note = 3) AS education_flag", "INT(account_id = 3) AS sample_flag")
    counts = actions.territory_account_counts(rows)
    summary = actions.territory_plan_summary(rows)
    assert "account_id" not in shuffled(counts) | shuffled(summary)
    assert {tuple(r) for r in counts.collect()} == {("north", 10, 0), ("south", 10, 1)}
    assert {tuple(r)[:6] for r in summary.collect()} == {("north", 10, 30, 0, 0, 0), ("south", 10, 30, 1, 1, 1)}


def test_reports_are_compared_within_their_clinic(lines):
    report = lines.select(F.col("account_id").alias("clinic_id"), F.col("category").alias("disease_category"), "species", F.lit("A").alias("clinic_tier"))
    current, base = (stored_by(report, "clinic_id", name, 4) for name in ("current", "base"))
    changed = audit.diff_columns(current, base.withColumn("clinic_tier", F.when(F.col("clinic_id") == 3, "B").otherwise("A")))
    assert "clinic_tier" not in shuffled(changed)
    assert [(r.column_name, r.changed) for r in changed.collect()] == [("clinic_tier", 3)]


def test_imported_extracts_are_stored_with_zstd(spark, tmp_path):
    schema = SCHEMAS["prior_pool"]
    spark.createDataFrame([(1, 0, 1)], schema).write.option("header", True).csv(f"{tmp_path}/prior_pool.csv")
    imported = import_csv(spark, str(tmp_path), ["prior_pool"])["prior_pool"]
    assert [tuple(r) for r in imported.collect()] == [(1, 0, 1)]
    assert all(".zstd." in name for name in imported.inputFiles())


def test_territory_counts_come_to_the_recommended_lines(spark, lines):
    run = PlanRun(spark, "", date(2026, 11, 4), tables={"sales_spine": lines})
    given = {"education_flag": 0, "sample_flag": 0, "share": 0.5}
    run.lines = lines.select(*(F.col(c) if c in lines.columns else F.lit(given.get(c, "-")).alias(c)
                               for c in actions.CLASSIFIED_COLUMNS if c != "classification"))
    assert "status" not in shuffled(run.recommendations)
    assert {tuple(r) for r in run.recommendations.select("accounts", "sampled_accounts").collect()} == {(10, 0)}


def test_the_stored_report_is_audited_by_clinic(spark, lines):
    run = PlanRun(spark, "", date(2026, 11, 4), tables={"sales_spine": lines})
    run.report = lines.withColumnRenamed("account_id", "clinic_id")
    per_clinic = run.stored_report.groupBy("clinic_id").count()
    assert shuffled(per_clinic) == set()
    assert {r["count"] for r in per_clinic.collect()} == {3}
