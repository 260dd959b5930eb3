"""Scoring and allocation of scarce field actions for the planning month.

Planning rows are the enriched forecast rows of one month (T + 12).  Lines are
scored within territory, education goes to the best lines up to a share of a
territory's candidate accounts, samples to at most a fixed number of accounts
per territory, and every line gets an action, flags, a label and ranks.

Scoring partitions the planning rows by territory once and runs every
territory-level window on that partitioning.  Candidate counts and sample
winners are grouped aggregates joined back; the fixed sample cap uses a
literal top-k filter that Spark pre-limits per partition before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldplan.config import DEFAULT_CONFIG, PlanConfig
from fieldplan.functions.joins import join_lines, join_on, join_within
from fieldplan.functions.numeric import SERIES, add_months
from fieldplan.functions.ranking import cume_dist, positions
from fieldplan.functions.rules import action_kind, classification, contact_policy_columns


def action_recency(df: DataFrame, run_date: date, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days since last visit, education and sample (365 if never); months = days / 30."""
    def days(c):
        return F.coalesce(F.datediff(F.lit(run_date), F.col(c)), F.lit(config.never_days))

    return df.withColumns({
        "days_since_visit": days("last_visit"),
        "days_since_education": days("last_education"),
        "days_since_sample": days("last_sample"),
    }).withColumns({
        "months_since_education": F.col("days_since_education") / float(config.days_per_month),
        "months_since_sample": F.col("days_since_sample") / float(config.days_per_month),
    })


def contact_policy(df: DataFrame, group: str = "tier_group", size: str = "size") -> DataFrame:
    """Talk and visit weights and contact frequencies from tier group and size."""
    return df.withColumns(contact_policy_columns(group, size))


def score_features(df: DataFrame) -> DataFrame:
    """Six-month expectation, growth and trend against last year, and a new-line marker."""
    ly = F.col("ly_month_sales")
    has_ly = ly > 0
    return df.withColumns({
        "expected_6m": F.col("expected_12m_sales") / 2.0,
        "growth": F.when(has_ly, 100.0 * (F.col("expected_12m_sales") / 12.0 - ly) / ly).otherwise(F.lit(0.0)),
        "trend": F.when(has_ly, 100.0 * (F.coalesce("avg_sales", F.lit(0.0)) - ly) / ly).otherwise(F.lit(0.0)),
        "new": F.when(F.upper("status") == "NEW", F.lit(100)).otherwise(F.lit(0)),
    })


SCORED_FEATURES = {"expected_6m": "pct_expected", "growth": "pct_growth", "trend": "pct_trend", "new": "pct_new"}


def percentile_scores(df: DataFrame) -> DataFrame:
    """100 x cumulative distribution of each feature within territory and tier group.

    NULL features sort after all values; ties share a percentile.  The base
    score is the equal-weight mean of the four.
    """
    scored = cume_dist(df, ["territory", "tier_group"], SCORED_FEATURES, owner="account_id")
    scored = scored.withColumns({out: 100.0 * F.col(out) for out in SCORED_FEATURES.values()})
    return scored.withColumn("base", sum(F.col(c) for c in SCORED_FEATURES.values()) / 4.0)


def education_score(df: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Base score plus an overdue bonus, scaled by the cube root of the opportunity,
    normalised to the territory's best line and thresholded."""
    r = F.col("months_since_education") / F.col("education_every_months")
    bonus = F.when(r >= 1, config.education_bonus * (F.least(r, F.lit(config.education_bonus_cap)) - 1.0)).otherwise(
        F.lit(0.0)
    )
    raw = (F.col("base") + bonus) * F.cbrt(F.greatest(F.col("monthly_opportunity"), F.lit(0.0)))
    scored = df.withColumn("raw_score", raw)
    best = scored.groupBy("territory").agg(F.max("raw_score").alias("territory_max_raw"))
    scored = join_on(scored, F.broadcast(best), ["territory"], "left")
    norm = F.when(F.col("territory_max_raw") > 0, 100.0 * F.col("raw_score") / F.col("territory_max_raw")).otherwise(
        F.lit(0.0)
    )
    gated = F.when(
        (F.col("_norm") < config.education_min_score) | (F.col("expected_6m") < config.education_min_expected_6m),
        F.lit(0.0),
    ).otherwise(F.col("_norm"))
    return scored.withColumn("_norm", norm).withColumn("education_score", gated).drop("_norm", "territory_max_raw")


def education_allocation(df: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Select the best candidate lines per territory, up to ceil(rate x candidate accounts).

    The quota is computed in exact decimal arithmetic (300 accounts give 51).
    """
    candidate = F.col("education_score") > 0
    marked = df.withColumn("candidate", F.coalesce(candidate, F.lit(False)))
    quotas = marked.groupBy("territory").agg(
        F.count_distinct(F.when(F.col("candidate"), F.col("account_id"))).alias("candidates")
    ).withColumn("quota", F.ceil(F.col("candidates").cast("decimal(20,0)") * F.lit(config.education_rate)).cast("bigint"))
    order = [F.col("education_score").desc(), F.col("account_id").asc(), F.col("category").asc_nulls_last(),
             F.col("species").asc_nulls_last(), F.col("tier").asc_nulls_last()]
    ranked = positions(marked, ["territory", "candidate"], "education_score", order, "_rank")
    ranked = join_on(ranked, F.broadcast(quotas.select("territory", "quota")), ["territory"], "left")
    return ranked.withColumn("selected", F.col("candidate") & (F.col("_rank") <= F.col("quota"))).drop("_rank")


def visit_line_score(df: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    urgency = F.col("days_since_visit") / F.col("visit_every_days")
    growth_factor = F.greatest(1.0 + F.col("growth") / 100.0, F.lit(config.visit_growth_floor))
    return df.withColumn("line_visit_score", F.col("monthly_opportunity") * growth_factor * urgency * urgency)


def visit_score(df: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per account and territory: the greatest line visit score."""
    return visit_line_score(df, config).groupBy("account_id", "territory").agg(
        F.max("line_visit_score").alias("visit_score")
    )


def account_names(directory: DataFrame) -> DataFrame:
    """Distinct (account, name) pairs; name variants stay separate rows."""
    return directory.select("account_id", "account_name").distinct()


def account_rollup(lines: DataFrame, directory: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per account, name, territory, tier, tier group and size.

    Rows without a territory are dropped.  The visit score is the account's
    best line score in that territory.
    """
    scored = visit_line_score(lines.filter(F.col("territory").isNotNull()), config)
    best_visit = scored.groupBy("account_id", "territory").agg(F.max("line_visit_score").alias("visit_score"))
    named = join_within(scored.join(account_names(directory), "account_id", "left"), best_visit, "account_id", ["territory"], "inner")
    return named.groupBy("account_id", "account_name", "territory", "tier", "tier_group", "size").agg(
        F.sum("monthly_opportunity").alias("total_opportunity"),
        F.sum("monthly_opportunity_volume").alias("total_opportunity_volume"),
        F.max("days_since_visit").alias("days_since_visit"),
        F.max("months_since_sample").alias("months_since_sample"),
        F.max("visit_every_days").alias("visit_every_days"),
        F.max("sample_every_months").alias("sample_every_months"),
        F.max("visit_score").alias("visit_score"),
    )


def action_eligibility(accounts: DataFrame, prior_pool: DataFrame | None = None,
                       config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Just visited, due for a visit, sample eligibility (judged on whole days), scores."""
    if prior_pool is not None:
        pool = prior_pool.select("account_id", "in_sample_pool_recently", "in_education_pool_recently")
        accounts = accounts.join(pool, "account_id", "left")
    else:
        accounts = accounts.withColumns({
            "in_sample_pool_recently": F.lit(None).cast("int"),
            "in_education_pool_recently": F.lit(None).cast("int"),
        })
    factor = F.lit(config.eligibility_factor)
    sample_days = F.round(F.col("months_since_sample") * float(config.days_per_month)).cast("bigint")
    sample_threshold = F.ceil(factor * F.col("sample_every_months") * F.lit(config.days_per_month))
    sample_ok = (sample_days >= sample_threshold) & (F.coalesce("in_sample_pool_recently", F.lit(0)) != 1)
    return accounts.withColumns({
        "in_sample_pool_recently": F.coalesce("in_sample_pool_recently", F.lit(0)),
        "in_education_pool_recently": F.coalesce("in_education_pool_recently", F.lit(0)),
        "just_visited": F.col("days_since_visit") < config.just_visited_days,
        "visit_eligible": F.col("days_since_visit") >= factor * F.col("visit_every_days"),
        "sample_eligible": F.coalesce(sample_ok, F.lit(False)),
    }).withColumns({
        "sample_score": F.when(F.col("sample_eligible"),
                               F.col("total_opportunity") / float(config.sample_months_divisor)),
        "visit_urgency": F.col("days_since_visit") / F.col("visit_every_days"),
    })


def allocate_samples(eligible: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Samples for the top eligible rows per territory (a fixed cap), flagged on all the account's rows.

    The winners come from a literal top-k filter, which Spark limits inside
    each partition before the shuffle, so a large territory never sends more
    than the cap per partition.
    """
    w = Window.partitionBy("territory").orderBy(F.col("sample_score").desc(), "account_id")
    winners = (
        eligible.filter(F.col("sample_eligible"))
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= config.sample_cap)
        .select("account_id", "territory", F.lit(True).alias("sample"))
        .distinct()
    )
    flagged = join_on(eligible, winners, ["account_id", "territory"], "left")
    return flagged.withColumn("sample", F.coalesce("sample", F.lit(False)))


def account_action(df: DataFrame) -> DataFrame:
    """Follow-up or post-visit follow-up, with ' + SAMPLE' for sample winners."""
    base = F.when(F.col("just_visited"), F.lit("POST-VISIT FOLLOW-UP")).otherwise(F.lit("FOLLOW-UP"))
    return df.withColumn("action", F.when(F.col("sample"), F.concat(base, F.lit(" + SAMPLE"))).otherwise(base))


def category_share(sm: DataFrame, T: date) -> DataFrame:
    """Each line's share of its account's sales over (T-12, T]; 0 unless the account total is positive."""
    recent = sm.filter(F.col("month").between(F.lit(add_months(T, -11)), F.lit(T)))
    sums = recent.groupBy(*SERIES).agg(F.sum("sales").alias("line_sales"))
    w = Window.partitionBy("account_id")
    total = F.sum("line_sales").over(w)
    return sums.withColumn(
        "share",
        F.when(total > 0, F.col("line_sales").cast("double") / total.cast("double")).otherwise(F.lit(0.0)),
    ).select(*SERIES, "share")


def line_actions(actions: DataFrame, lines: DataFrame, selected: DataFrame, shares: DataFrame) -> DataFrame:
    """Expand account actions back to the account's lines in the same territory.

    Selected education lines get EDUCATION (plus SAMPLE for sample winners);
    other lines inherit the account action.
    """
    acct = actions.select("account_id", "account_name", "territory", "tier", "tier_group", "size", "sample",
                          "just_visited", "action", "total_opportunity", "total_opportunity_volume")
    line_cols = [c for c in lines.columns if c not in {"account_name", "tier", "tier_group", "size", "sample",
                                                        "action", "just_visited", "total_opportunity",
                                                        "total_opportunity_volume"}]
    joined = join_within(acct, lines.select(*line_cols).filter(F.col("territory").isNotNull()), "account_id", ["territory"])
    edu = selected.groupBy(*SERIES).agg(F.max(F.col("selected").cast("int")).alias("_selected"))
    joined = join_lines(joined, edu)
    joined = join_lines(joined, shares).withColumn("share", F.coalesce("share", F.lit(0.0)))
    is_selected = F.coalesce(F.col("_selected"), F.lit(0)) == 1
    action = (
        F.when(is_selected & F.col("sample"), F.lit("EDUCATION + SAMPLE"))
        .when(is_selected, F.lit("EDUCATION"))
        .otherwise(F.col("action"))
    )
    return joined.withColumn("action", action).withColumns({
        "education_flag": F.when(F.upper("action").contains("EDUCATION"), F.lit(1)).otherwise(F.lit(0)),
        "sample_flag": F.when(F.col("sample"), F.lit(1)).otherwise(F.lit(0)),
    }).drop("_selected")


def classify_opportunity(df: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """One of twenty labels from share, opportunity, status and the line's action kind."""
    kind = action_kind("education_flag", "sample_flag")
    return df.withColumn("classification", classification(
        "share", "monthly_opportunity", "status", kind,
        config.dominant_share, config.established_share, config.emerging_share,
    ))


def opportunity_ranks(df: DataFrame) -> DataFrame:
    """Row numbers by opportunity within the account and within territory and line.

    The territory ranking breaks its last ties by the account ranking, so rows
    repeated by fan-out get their two ranks in a consistent order.  The account
    ranking also numbers an account's rows, so only what decides the territory
    ranking is moved, and its result joined back.
    """
    in_account = Window.partitionBy("account_id").orderBy(
        F.col("monthly_opportunity").desc(), F.col("category").asc_nulls_last(), F.col("species").asc_nulls_last(),
        F.col("territory").asc_nulls_last(), F.col("account_name").asc_nulls_last(),
    )
    ranked = df.withColumn("rank_in_account", F.row_number().over(in_account).cast("bigint"))
    group = ["territory", "category", "species"]
    order = [F.col("monthly_opportunity").desc(), F.col("account_id").asc(), F.col("account_name").asc_nulls_last(),
             F.col("rank_in_account").asc()]
    moved = ranked.select("account_id", "account_name", *group, "monthly_opportunity", "rank_in_account")
    placed = positions(moved, group, "monthly_opportunity", order, "rank_in_territory")
    return join_within(ranked, placed.select("account_id", "rank_in_account", "rank_in_territory"), "account_id", ["rank_in_account"])


def territory_account_counts(df: DataFrame) -> DataFrame:
    """Per territory: distinct accounts and distinct accounts given samples."""
    accounts = df.filter(F.col("territory").isNotNull()).groupBy("territory", "account_id").agg(F.max("sample_flag").alias("sample_flag"))
    return accounts.groupBy("territory").agg(
        F.count("account_id").alias("accounts"),
        F.count(F.when(F.col("sample_flag") == 1, F.col("account_id"))).alias("sampled_accounts"),
    )


def score_lines(plan: DataFrame, run_date: date, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Planning rows with recency, policy, features, percentile and education scores."""
    lines = score_features(contact_policy(action_recency(plan, run_date, config)))
    return education_score(percentile_scores(lines), config)


def territory_plan_summary(recs: DataFrame) -> DataFrame:
    """Per territory: the plan's reach and size, as a manager reviews it.

    Accounts and lines recommended, education lines and accounts (and the
    share of accounts given education), sampled accounts, and the total
    monthly opportunity of the recommended lines.  A line counts once, however
    many names or tiers its account has.
    """
    lines = recs.groupBy("territory", "account_id", "category", "species").agg(
        F.max("education_flag").alias("education_flag"), F.max("sample_flag").alias("sample_flag"),
        F.max("monthly_opportunity").alias("monthly_opportunity"),
    )
    accounts = lines.groupBy("territory", "account_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("education_flag") == 1, F.lit(1))).alias("education_lines"),
        F.max("sample_flag").alias("sample_flag"),
        F.sum("monthly_opportunity").alias("monthly_opportunity"),
    )
    return accounts.groupBy("territory").agg(
        F.count("account_id").alias("accounts"),
        F.sum("lines").alias("lines"),
        F.sum("education_lines").alias("education_lines"),
        F.count(F.when(F.col("education_lines") > 0, F.col("account_id"))).alias("education_accounts"),
        F.count(F.when(F.col("sample_flag") == 1, F.col("account_id"))).alias("sampled_accounts"),
        F.sum("monthly_opportunity").alias("total_monthly_opportunity"),
    ).select(
        "territory", "accounts", "lines", "education_lines", "education_accounts", "sampled_accounts",
        (100.0 * F.col("education_accounts") / F.col("accounts")).alias("education_account_pct"),
        "total_monthly_opportunity",
    )


MONTHLY_RECOMMENDATION_COLUMNS = [
    "account_id", "account_name", "territory", "tier", "tier_group", "size", "category", "species", "forecast_month",
    "status", "action", "sample", "just_visited", "education_flag", "sample_flag", "share", "classification",
    "monthly_opportunity", "monthly_opportunity_volume", "expected_12m_sales", "expected_12m_volume", "ly_month_sales",
    "total_opportunity", "total_opportunity_volume", "education_score", "days_since_visit", "months_since_education",
    "months_since_sample", "rank_in_account", "rank_in_territory", "accounts", "sampled_accounts",
]

#: Those known before ranking and counting.
CLASSIFIED_COLUMNS = MONTHLY_RECOMMENDATION_COLUMNS[:-4]

