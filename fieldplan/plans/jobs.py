"""Runnable jobs: each takes a Spark session and the folder holding the extracts.

Every job reads the raw tables from ``data_dir`` and returns one DataFrame with
a fixed column list; nothing is collected.  Passing ``run`` (a ``PlanRun`` over
the same folder) lets several jobs share that run's materialized stages; without
one, jobs plan for ``RUN_DATE``.  Jobs that write (stage outputs, exports, snapshots)
write to a fresh folder under the shared work folder and return what they read
back.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldplan import audit
from fieldplan.functions.numeric import add_months
from fieldplan.operators import (
    actions, alerts, bridge, demand, forecast, history, identities, lapse, ledger, lookalikes, next_lines, opportunity, quality, report,
    segments, survival, uplift, visits,
)
from fieldplan.operators.approx import approx_cutoffs
from fieldplan.plans.run import PlanRun
from fieldplan.session import fresh_path
from fieldplan.sources import sinks
from fieldplan.sources.tables import INPUT_TABLES, read_table, table_path

SERIES_COLS = ["account_id", "category", "species"]
#: The day for which jobs plan unless they are given a run.
RUN_DATE = date(2026, 11, 4)


def _run(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> PlanRun:
    """The given run (sharing its stages across jobs), or a fresh one for ``data_dir``."""
    return run if run is not None else PlanRun(spark, data_dir, RUN_DATE)


# Loading and profiling ---------------------------------------------------------

def load_sales_spine(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).spine


def table_profile(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    """Rows and columns of every input table, with the columns that its files hold rather than the declared ones."""
    return sinks.table_profile({name: spark.read.parquet(table_path(data_dir, name)) for name in INPUT_TABLES})


def spine_quality_report(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return quality.spine_quality_report(_run(spark, data_dir, run).spine)


# Segmentation ------------------------------------------------------------------

def trailing_window(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).window.select(
        "account_id", "tier", "month", "category", "species", "sales", "volume", "status", "streak"
    )


def latest_streak(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).profile.select("account_id", "streak")


def account_totals(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).profile.select("account_id", "tier", "sales_total", "volume_total", "breadth")


def account_run_rate(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).rates.select("account_id", "tier", "active_months", "sales_rate", "volume_rate")


def outlier_cutoffs(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).outliers.select("pool", "measure", "cutoff")


def size_cutoffs(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).sizes.select("pool", "measure", "cut1", "cut2", "cut3")


def approx_outlier_cutoffs(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    run = _run(spark, data_dir, run)
    return approx_cutoffs(run.rates, run.config)


def size_segment(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).sized.select("account_id", "tier", "sales_size", "volume_size")


def assortment_segment(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).assorted.select("account_id", "breadth", "assortment")


def quartile_band(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).banded.select("account_id", "sales_label", "sales_band", "volume_band")


def activity_log_clean(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).activity


def activity_history_summary(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).activity_summary


def account_segments(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).segments


def growth_ladder(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).ladder


# Seasonality -------------------------------------------------------------------

def account_seasonality(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).account_seasonality


def peer_seasonality(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).peer_seasonality


# Opportunity -------------------------------------------------------------------

def as_of_month(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return opportunity.as_of_month(_run(spark, data_dir, run).spine)


def trailing_average(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).averages.select(*SERIES_COLS, "avg_sales", "avg_volume")


def category_mix(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    run = _run(spark, data_dir, run)
    return opportunity.category_mix(run.averages, run.config).select(
        *SERIES_COLS, "avg_sales", "total_sales", "share_sales", "avg_volume", "total_volume", "share_volume"
    )


def top_category(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return opportunity.top_category(_run(spark, data_dir, run).averages).select(*SERIES_COLS, "avg_sales")


def peer_benchmark(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    run = _run(spark, data_dir, run)
    return opportunity.peer_benchmark(run.averages, run.ladder, run.config)


def status_at_month(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    run = _run(spark, data_dir, run)
    return opportunity.status_at(run.totals, run.as_of)


def lapse_start(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).lapse_starts


def pre_lapse_baseline(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).baseline


def prior_year_average(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).prior_year


def yoy_trend(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    run = _run(spark, data_dir, run)
    return opportunity.yoy_trend(run.averages, run.prior_year)


def account_opportunity(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).opportunity.select(*opportunity.OPPORTUNITY_COLUMNS)


def lapsed_line_recovery(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    run = _run(spark, data_dir, run)
    return quality.lapsed_line_recovery(opportunity.status_at(run.totals, run.as_of), run.baseline,
                                        run.table("action_summary"))


# Forecast ----------------------------------------------------------------------

def forecast_calendar(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    run = _run(spark, data_dir, run)
    return forecast.forecast_calendar(spark, run.as_of, run.config.horizon)


def forecast_scaffold(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    run = _run(spark, data_dir, run)
    return forecast.forecast_scaffold(run.totals, run.ladder, run.as_of, run.config.horizon)


def latest_status(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return forecast.latest_status(_run(spark, data_dir, run).totals)


def same_month_last_year(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    run = _run(spark, data_dir, run)
    return forecast.same_month_last_year(run.series_months, run.as_of, run.config.horizon)


def forecast_opportunity(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).forecast_rows().select(*forecast.FORECAST_COLUMNS)


def last_year_totals(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    run = _run(spark, data_dir, run)
    return forecast.last_year_totals(run.totals, run.series_months, run.as_of, run.config.horizon)


def final_opportunity(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).final_rows().select(*forecast.FINAL_COLUMNS)


# Scoring and allocation ----------------------------------------------------------

def action_recency(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    run = _run(spark, data_dir, run)
    return actions.action_recency(run.table("action_summary"), run.run_date, run.config).select(
        "account_id", "territory", "days_since_visit", "days_since_education", "days_since_sample",
        "months_since_education", "months_since_sample",
    )


def contact_policy(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    ladder = _run(spark, data_dir, run).ladder.withColumn("size", F.col("sales_size"))
    return actions.contact_policy(ladder).select(
        "account_id", "tier_group", "size", "talk_weight", "visit_weight", "visit_every_days",
        "education_every_months", "sample_every_months",
    )


def score_features(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return actions.score_features(_run(spark, data_dir, run).plan).select(
        *SERIES_COLS, "territory", "tier_group", "expected_6m", "growth", "trend", "new"
    )


def percentile_scores(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).scored.select(
        *SERIES_COLS, "territory", "pct_expected", "pct_growth", "pct_trend", "pct_new", "base"
    )


def education_score(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).scored.select(*SERIES_COLS, "territory", "raw_score", "education_score")


def education_allocation(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).allocated.select(*SERIES_COLS, "territory", "quota", "selected")


def visit_score(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    run = _run(spark, data_dir, run)
    return actions.visit_score(run.scored, run.config)


def account_rollup(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).rollup


def action_eligibility(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).eligibility.select(
        "account_id", "territory", "just_visited", "visit_eligible", "sample_eligible", "sample_score",
        "visit_urgency",
    )


def sample_allocation(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).samples.select("account_id", "territory", "sample")


def account_action(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).account_actions.select("account_id", "territory", "action")


def category_share(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).shares


def line_actions(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).lines.select(
        "account_id", "account_name", "category", "species", "territory", "action", "education_flag",
        "sample_flag", "share",
    )


def classify_opportunity(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).recommendations.select(*SERIES_COLS, "classification")


def opportunity_ranks(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).recommendations.select(
        *SERIES_COLS, "territory", "rank_in_account", "rank_in_territory"
    )


def territory_account_counts(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return actions.territory_account_counts(_run(spark, data_dir, run).lines)


def territory_plan_summary(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return actions.territory_plan_summary(_run(spark, data_dir, run).recommendations)


def monthly_recommendations(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).recommendations


# Looking back ------------------------------------------------------------------

def segment_history(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    """The last twelve monthly segmentations from what was loaded at the time, and who moved."""
    now = _run(spark, data_dir, run)
    run_dates = [add_months(now.as_of, back).replace(day=7) for back in range(-10, 2)]
    known = now.keep(history.known_rows(now.spine, run_dates), "known_rows")
    runs = []
    for i, day in enumerate(run_dates):
        then = PlanRun(spark, data_dir, day, now.config, tables={"sales_totals": known.filter(F.col("known_to") <= i)})
        runs.append(then.banded.select(F.lit(day).alias("run_date"), "account_id", "tier", "sales_size", "sales_band"))
    return history.segment_moves(reduce(DataFrame.unionByName, runs))


def opportunity_backtest(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    """The opportunity as estimated half a year ago, beside what the accounts went on to buy."""
    now, months = _run(spark, data_dir, run), 6
    since = add_months(now.as_of, -months)
    spine = now.table("sales_spine").filter(F.col("month") <= F.lit(since))
    then = PlanRun(spark, data_dir, add_months(since, 1).replace(day=4), now.config, tables={"sales_spine": spine}, as_of=since)
    return history.opportunity_outcome(then.opportunity, now.series_months, since, months)


def action_payoff(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    """Sales before and after account months with and without each field action."""
    run = _run(spark, data_dir, run)
    return history.action_payoff(run.totals, run.activity, run.as_of)


def lapse_risk(spark: SparkSession, data_dir: str, run: PlanRun | None = None, path: str | None = None) -> DataFrame:
    """Score the lines active in the latest month and store them at ``path`` (a fresh folder by default).

    Returned are the scores as of three months earlier, whose outcome is known by now.
    """
    run = _run(spark, data_dir, run)
    lapse.lapse_risk(run.series_months, run.totals, run.as_of).write.parquet(path or fresh_path(spark, "lapse_risk"))
    return lapse.lapse_risk(run.series_months, run.totals, add_months(run.as_of, -lapse.AHEAD))


def series_month_ledger(spark: SparkSession, data_dir: str, run: PlanRun | None = None, path: str | None = None) -> DataFrame:
    """Merge the loads that the ledger at ``path`` lacks, and read it; without a path, a new ledger is built."""
    spine, path = _run(spark, data_dir, run).spine, path or fresh_path(spark, "ledger")
    for load in ledger.loads_of(spine):
        ledger.merge_load(spine, path, load)
    return ledger.read_ledger(spark, path)


# Planning ahead ------------------------------------------------------------------

def visit_schedule(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    """The month's field visits, week by week, where they are worth most."""
    run = _run(spark, data_dir, run)
    return visits.visit_schedule(run.rollup, run.run_date, run.config.eligibility_factor)


def lapse_survival(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    """How long won and recovered lines last, per peer group."""
    run = _run(spark, data_dir, run)
    return survival.lapse_survival(run.totals, run.ladder)


def lookalike_accounts(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    """Each account's ten most similar accounts by what they buy."""
    return lookalikes.lookalike_accounts(_run(spark, data_dir, run).averages)


def next_line_rules(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    """Lines to suggest to accounts that have never bought them."""
    return next_lines.next_line_rules(_run(spark, data_dir, run).series_months)


def account_identities(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    """Accounts that are probably one clinic."""
    return identities.account_identities(_run(spark, data_dir, run).table("account_directory"))


def sales_change_bridge(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    """What changed each territory's yearly sales."""
    run = _run(spark, data_dir, run)
    return bridge.sales_change_bridge(run.series_months, run.table("action_summary"), run.as_of)


def demand_breaks(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    """When each account's buying moved to a lasting new level."""
    run = _run(spark, data_dir, run)
    return demand.demand_breaks(run.series_months, run.as_of)


def intermittent_forecast(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    """Expected sales of every account line over the next three months."""
    run = _run(spark, data_dir, run)
    return demand.intermittent_forecast(run.series_months, run.as_of)


def forecast_reconciliation(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    """Forecasts of lines, accounts and territories that add up."""
    run = _run(spark, data_dir, run)
    return demand.forecast_reconciliation(run.series_months, run.table("action_summary"), run.as_of)


def action_uplift(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    """What each field action itself adds to sales."""
    run = _run(spark, data_dir, run)
    return uplift.action_uplift(run.totals, run.activity, run.as_of)


def sales_alerts_stream(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Watch the spine's files as a stream and return the alerts that stand; a watch at ``path`` goes on where it ended."""
    path = path or fresh_path(spark, "sales_watch")
    # A pattern, because it may name a file; a stream's plain path must be a folder.
    alerts.watch_sales(spark, f"{data_dir}/sales_spine.{{parquet}}", path)
    return alerts.standing_alerts(spark, path)


# Report, sinks and audits -------------------------------------------------------

def recommendation_report(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return _run(spark, data_dir, run).report


def recommendation_run(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    """The whole monthly batch; the report is written to the work folder and read back."""
    path = fresh_path(spark, "report")
    _run(spark, data_dir, run).report.write.parquet(path)
    return spark.read.parquet(path)


def report_territory_columns(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    run = _run(spark, data_dir, run)
    return report.territory_columns(run.spine, run.table("action_summary"), run.table("account_directory"))


def run_archive(spark: SparkSession, data_dir: str, run: PlanRun | None = None, path: str | None = None,
                overwrite: bool = False) -> DataFrame:
    """Freeze all stage tables of a run at ``path`` (a fresh folder by default) and return the manifest."""
    run = _run(spark, data_dir, run)
    return sinks.archive_run(spark, run.stages, path or fresh_path(spark, "archive"), run.run_date, overwrite)


def attach_directory(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    rep = read_table(spark, data_dir, "production_report")
    return report.attach_directory(rep, read_table(spark, data_dir, "account_directory")).select(
        "clinic_id", "disease_category", "species", "account_name", "territory_code"
    )


def explain_action(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    rep = read_table(spark, data_dir, "production_report")
    return report.explain_action(rep).select("clinic_id", "disease_category", "species", "top_flag", "reason")


def stage_outputs_write(spark: SparkSession, data_dir: str, run: PlanRun | None = None, path: str | None = None) -> DataFrame:
    """Write every stage table of a run (Parquet plus CSV dump) under ``path`` and list what was stored."""
    folder = path or fresh_path(spark, "stages")
    run = _run(spark, data_dir, run)
    rows = []
    for name, df in run.stages().items():
        stored = spark.read.parquet(sinks.write_stage(df, folder, name))
        rows.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("stage"), "rows", F.lit(len(stored.columns)).alias("columns")))
    return reduce(DataFrame.unionByName, rows)


def report_export(spark: SparkSession, data_dir: str, run: PlanRun | None = None, path: str | None = None) -> DataFrame:
    """Export the report as header CSV to ``path`` and read it back as text."""
    path = sinks.export_report(report.sorted_report(_run(spark, data_dir, run).report), path or fresh_path(spark, "export"))
    return (
        spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    )


def run_snapshot(spark: SparkSession, data_dir: str, run: PlanRun | None = None, path: str | None = None,
                 overwrite: bool = False) -> DataFrame:
    """Freeze the production export at ``path`` and return the manifest; an earlier snapshot is refused unless ``overwrite``."""
    rep = read_table(spark, data_dir, "production_report")
    return sinks.snapshot_run(rep, path or fresh_path(spark, "snapshot"), overwrite=overwrite,
                              note="production export frozen as a regression baseline")


def grain_check(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return audit.grain_check(read_table(spark, data_dir, "production_report"))


def cap_check(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return audit.cap_check(read_table(spark, data_dir, "production_report"))


def opportunity_stats(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return audit.opportunity_stats(read_table(spark, data_dir, "production_report"))


def top_seller_rate(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    return audit.top_seller_rate(read_table(spark, data_dir, "production_report"))


def _long_form(summaries: dict[str, DataFrame]) -> DataFrame:
    """Stack small summary tables into (check, row, metric, value) text rows, numbered in the order of their values."""
    parts = []
    for name, df in summaries.items():
        cols = df.columns
        numbered = df.withColumn("_row", F.row_number().over(Window.orderBy(*cols)).cast("long") - 1)
        stacked = numbered.select(
            "_row",
            F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("string").alias("value"))
                                for c in cols])).alias("kv"),
        )
        parts.append(stacked.select(F.lit(name).alias("check"), F.col("_row").alias("row"), "kv.metric", "kv.value"))
    return reduce(DataFrame.unionByName, parts)


def production_validation(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    """Validate the locally built report against the production export."""
    local = _run(spark, data_dir, run).stored_report
    production = read_table(spark, data_dir, "production_report")
    return _long_form(audit.production_validation(local, production))


def baseline_regression(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    """Freeze the production export, then diff the locally built report against that snapshot."""
    production = read_table(spark, data_dir, "production_report")
    dest = fresh_path(spark, "baseline")
    sinks.snapshot_run(production, dest, note="baseline for regression")
    base, _ = sinks.read_snapshot(spark, dest)
    current = _run(spark, data_dir, run).stored_report
    return _long_form(audit.baseline_regression(current, base))


def snapshot_self_diff(spark: SparkSession, data_dir: str, run: PlanRun | None = None) -> DataFrame:
    """Snapshot the production export and diff it against the snapshot: all zeros."""
    production = read_table(spark, data_dir, "production_report")
    dest = fresh_path(spark, "self-diff")
    sinks.snapshot_run(production, dest, note="self-diff")
    base, _ = sinks.read_snapshot(spark, dest)
    return audit.diff_copies(production, base)
