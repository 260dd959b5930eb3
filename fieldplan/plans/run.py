"""The monthly planning run: raw extracts to the recommendation report.

``PlanRun`` wires the operators together and builds each stage at most once
per run.  Stages that several later steps read (the reduced sales totals, the
account run rates, the growth ladder, the opportunity table, the scored
planning lines and the account allocation) are written as Parquet into the shared
work folder named by ``spark.checkpoint.dir``.  That cuts the lineage, so a
lost executor recomputes from the last checkpoint, stops every consumer from
rescanning the spine, and keeps the optimizer from re-planning the shared
subtree once per consumer.  ``materialize=False`` keeps everything lazy.

Inputs come from ``data_dir`` unless ``tables`` gives a table, for instance one
imported from CSV or cut back to an earlier month; ``sales_totals`` may stand for
the spine.  ``as_of`` overrides the
latest month in the data.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldplan.config import DEFAULT_CONFIG, PlanConfig
from fieldplan.functions.numeric import SERIES
from fieldplan.operators import actions, forecast, opportunity, report, seasonality, segments
from fieldplan.session import dealt_by, fresh_path, stored_by, tasks_for
from fieldplan.sources.tables import exact_measures, read_table


class PlanRun:
    def __init__(self, spark: SparkSession, data_dir: str, run_date: date, config: PlanConfig = DEFAULT_CONFIG,
                 materialize: bool = True, tables: Mapping[str, DataFrame] | None = None, as_of: date | None = None):
        if run_date is None:
            raise ValueError("a planning run needs a run date")
        self.spark = spark
        self.data_dir = data_dir
        self.config = config
        self.run_date = run_date
        self.materialize = materialize
        self.tables = dict(tables or {})
        self.given_month = as_of

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a shared stage as Parquet under the work folder and read it back."""
        if not self.materialize:
            return df
        path = fresh_path(self.spark, name)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def keep_by_account(self, df: DataFrame, name: str) -> DataFrame:
        """Like :meth:`keep`, for the large stages, most of whose readers group by account or by its lines."""
        return stored_by(df, "account_id", name, self.tasks) if self.materialize else df

    # Inputs -----------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else read_table(self.spark, self.data_dir, name)

    @cached_property
    def spine(self) -> DataFrame:
        return exact_measures(self.table("sales_spine"))

    @cached_property
    def as_of(self) -> date:
        return self.given_month or opportunity.as_of_value(self.totals)

    @cached_property
    def tasks(self) -> int:
        """Tasks for the stages that hold every line and month."""
        return tasks_for(self.table("sales_totals" if "sales_totals" in self.tables else "sales_spine"))

    @cached_property
    def totals(self) -> DataFrame:
        """The spine reduced once to what the stages need; only loading and quality jobs read the spine itself."""
        if "sales_totals" in self.tables:
            return self.tables["sales_totals"]
        dealt = dealt_by(self.table("sales_spine"), "account_id", self.tasks)
        return self.keep_by_account(opportunity.sales_totals(dealt), "sales_totals")

    @cached_property
    def series_months(self) -> DataFrame:
        return opportunity.series_months(self.totals)

    # Segments ----------------------------------------------------------------
    @cached_property
    def window(self) -> DataFrame:
        return segments.trailing_window(self.spine, self.run_date, self.config.trailing_months)

    @cached_property
    def profile(self) -> DataFrame:
        return segments.account_profile(segments.trailing_window(self.totals, self.run_date, self.config.trailing_months))

    @cached_property
    def rates(self) -> DataFrame:
        return self.keep(segments.account_run_rate(self.profile, self.config.trailing_months), "run_rates")

    @cached_property
    def outliers(self) -> DataFrame:
        return self.keep(segments.outlier_cutoffs(self.rates, self.config), "outlier_cutoffs")

    @cached_property
    def sizes(self) -> DataFrame:
        return self.keep(segments.size_cutoffs(self.rates, self.outliers, self.config), "size_cutoffs")

    @cached_property
    def sized(self) -> DataFrame:
        return segments.size_segment(self.rates, self.outliers, self.sizes)

    @cached_property
    def assorted(self) -> DataFrame:
        return self.keep(segments.assortment_segment(self.sized, self.config), "assortment")

    @cached_property
    def banded(self) -> DataFrame:
        return self.keep(segments.quartile_band(self.assorted, self.config),
                          "banded_accounts")

    @cached_property
    def activity(self) -> DataFrame:
        return segments.clean_activity(self.table("field_activity"))

    @cached_property
    def activity_summary(self) -> DataFrame:
        return segments.activity_summary(self.activity)

    @cached_property
    def segments(self) -> DataFrame:
        return segments.attach_activity(self.banded, self.activity_summary)

    @cached_property
    def ladder(self) -> DataFrame:
        return self.keep(segments.growth_ladder(self.segments), "growth_ladder")

    # Seasonality and opportunity ---------------------------------------------
    @cached_property
    def account_seasonality(self) -> DataFrame:
        return seasonality.account_seasonality(self.series_months)

    @cached_property
    def peer_seasonality(self) -> DataFrame:
        return self.keep(seasonality.peer_seasonality(self.series_months, self.ladder), "peer_curves")

    @cached_property
    def averages(self) -> DataFrame:
        return opportunity.trailing_average(self.series_months, self.as_of, self.config)

    @cached_property
    def lapse_starts(self) -> DataFrame:
        return opportunity.lapse_start(self.totals)

    @cached_property
    def baseline(self) -> DataFrame:
        return opportunity.pre_lapse_baseline(self.series_months, self.lapse_starts, self.config)

    @cached_property
    def prior_year(self) -> DataFrame:
        return opportunity.prior_year_average(self.series_months, self.as_of, self.config)

    @cached_property
    def opportunity(self) -> DataFrame:
        return self.keep_by_account(
            opportunity.opportunity_table(self.series_months, self.totals, self.ladder, self.as_of, self.config),
            "opportunity",
        )

    # Forecast ----------------------------------------------------------------
    def forecast_rows(self, horizons=None) -> DataFrame:
        horizons = horizons or range(1, self.config.horizon + 1)
        features = forecast.series_features(self.series_months, self.totals, self.opportunity, self.as_of, horizons, self.config.horizon)
        return forecast.forecast_rows(self.totals, self.ladder, features, self.peer_seasonality, self.as_of,
                                      horizons, self.config)

    def final_rows(self, horizons=None) -> DataFrame:
        return forecast.final_opportunity(self.forecast_rows(horizons), self.table("action_summary"))

    # Recommendations ---------------------------------------------------------
    @cached_property
    def plan(self) -> DataFrame:
        """Planning rows: the enriched forecast of month T + offset only."""
        return self.keep_by_account(self.final_rows([self.config.planning_offset]).select(*forecast.PLAN_COLUMNS), "planning_rows")

    @cached_property
    def scored(self) -> DataFrame:
        return self.keep_by_account(actions.score_lines(self.plan, self.run_date, self.config), "scored_lines")

    @cached_property
    def allocated(self) -> DataFrame:
        return actions.education_allocation(self.scored, self.config)

    @cached_property
    def rollup(self) -> DataFrame:
        return actions.account_rollup(self.scored, self.table("account_directory"), self.config)

    @cached_property
    def eligibility(self) -> DataFrame:
        return self.keep(actions.action_eligibility(self.rollup, self.table("prior_pool"), self.config), "eligibility")

    @cached_property
    def samples(self) -> DataFrame:
        return actions.allocate_samples(self.eligibility, self.config)

    @cached_property
    def account_actions(self) -> DataFrame:
        return self.keep(actions.account_action(self.samples), "account_actions")

    @cached_property
    def shares(self) -> DataFrame:
        return actions.category_share(self.series_months, self.as_of)

    @cached_property
    def lines(self) -> DataFrame:
        return actions.line_actions(self.account_actions, self.scored, self.allocated.select(*SERIES, "selected"),
                                    self.shares)

    @cached_property
    def recommendations(self) -> DataFrame:
        classified = self.keep_by_account(actions.classify_opportunity(self.lines, self.config).select(*actions.CLASSIFIED_COLUMNS), "classified_lines")
        ranked = self.keep_by_account(actions.opportunity_ranks(classified), "ranked_lines")
        counts = actions.territory_account_counts(ranked)
        return ranked.join(F.broadcast(counts), "territory", "left").select(*actions.MONTHLY_RECOMMENDATION_COLUMNS)

    @cached_property
    def report(self) -> DataFrame:
        return report.recommendation_report(self.recommendations, self.table("account_directory"), self.run_date)

    @cached_property
    def stored_report(self) -> DataFrame:
        """The report, computed once for the audits that read it many times, most of them by clinic."""
        return stored_by(self.report, "clinic_id", "report", self.tasks) if self.materialize else self.report

    def stages(self) -> dict[str, DataFrame]:
        """The derived stage tables of a run, in build order."""
        year = self.keep(self.forecast_rows().select(*forecast.YEAR_COLUMNS), "forecast")
        final = forecast.final_opportunity(year, self.table("action_summary"))
        return {
            "account_segments": self.segments,
            "growth_ladder": self.ladder,
            "account_seasonality": self.account_seasonality,
            "peer_seasonality": self.peer_seasonality,
            "account_opportunity": self.opportunity.select(*opportunity.OPPORTUNITY_COLUMNS),
            "forecast_opportunity": year.select(*forecast.FORECAST_COLUMNS),
            "final_opportunity": final.select(*forecast.FINAL_COLUMNS),
            "monthly_recommendations": self.recommendations,
            "recommendation_report": self.report,
        }

