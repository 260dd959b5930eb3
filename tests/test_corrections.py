"""Hand-computed cases: reassigned accounts, accounts with two names, repeated report keys, numbers stored as text."""

from __future__ import annotations

from fieldplan.audit import diff_columns, diff_copies
from fieldplan.operators.actions import account_rollup, territory_plan_summary

LINE = ("account_id long, territory string, tier string, tier_group string, size string, monthly_opportunity double, "
        "monthly_opportunity_volume double, days_since_visit int, months_since_sample double, visit_every_days int, "
        "sample_every_months int, growth double")
REPORT = "clinic_id long, disease_category string, species string, has_sample boolean, monthly_opportunity {}"


def test_visit_score_stays_in_its_territory(spark):
    line = lambda territory, opportunity: (1, territory, "A", "A", "Small", opportunity, None, 10, 1.0, 10, 1, 0.0)
    lines = spark.createDataFrame([line("north", 5.0), line("south", 80.0), line("south", 20.0)], LINE)
    names = spark.createDataFrame([(1, "Clinic"), (1, "CLINIC")], "account_id long, account_name string")
    scores = {(r.territory, r.account_name): r.visit_score for r in account_rollup(lines, names).collect()}
    assert scores == {("north", "Clinic"): 5.0, ("north", "CLINIC"): 5.0, ("south", "Clinic"): 80.0, ("south", "CLINIC"): 80.0}


def test_plan_summary_counts_a_line_once(spark):
    columns = "territory string, account_id long, category string, species string, education_flag int, sample_flag int, monthly_opportunity double"
    line = ("north", 1, "Renal", "Canine", 1, 0, 10.0)
    plan = spark.createDataFrame([line, line, ("north", 2, "Renal", "Canine", 0, 1, 4.0)], columns)
    r = territory_plan_summary(plan).first()
    assert (r.accounts, r.lines, r.education_lines, r.sampled_accounts, r.total_monthly_opportunity) == (2, 2, 1, 1, 14.0)


def test_repeated_keys_pair_with_their_equals(spark):
    rows = [(1, "Renal", None, True, 5.0), (1, "Renal", None, False, 7.0), (1, "Renal", None, None, None)]
    report = spark.createDataFrame(rows, REPORT.format("double"))
    assert diff_copies(report, report).first().changed_total == 0
    other = spark.createDataFrame([(*rows[0][:4], 6.0), *rows[1:]], REPORT.format("double"))
    assert diff_copies(report, other).first().changed_total > 0


def test_text_compares_with_numbers(spark):
    current = spark.createDataFrame([(i, "Renal", "Canine", True, v) for i, v in enumerate([1.0, 2.0, 1204.5, 3.0])], REPORT.format("double"))
    # Invented exports of the kinds of text that a spreadsheet leaves in a number column.
    base = spark.createDataFrame([(i, "Renal", "Canine", True, v) for i, v in enumerate(["", "N/A", "1,204.5", "3.001"])], REPORT.format("string"))
    changed = {r.column_name: r.changed for r in diff_columns(current, base).collect()}
    assert changed == {"has_sample": 0, "monthly_opportunity": 3}
