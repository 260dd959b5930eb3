"""Audits of recommendation reports: validation against another export and regression diffs.

Every check is a distributed job that returns a small DataFrame; only these
summaries ever need to reach the driver.  Reports are compared on the key
(clinic_id, disease_category, species), with NULL species as a value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldplan.functions.joins import join_on, join_within
from fieldplan.functions.numeric import half_up
from fieldplan.functions.ranking import group_percentiles

KEY = ["clinic_id", "disease_category", "species"]

# Columns the regression diff compares.
DIFF_COLUMNS = [
    "clinic_tier", "cluster", "opportunity_ranking_within_clinic", "action_recommendation", "has_sample",
    "disease_category_education_flag", "disease_category_opportunity_classification", "monthly_opportunity",
    "monthly_opportunity_volume",
]

# Columns whose value mix is compared between two reports.
MIX_COLUMNS = ["scenario_clinic_disease_category", "action_recommendation",
               "disease_category_opportunity_classification"]

PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def trim_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.strip() for c in df.columns])


def compare_shape(current: DataFrame, base: DataFrame) -> DataFrame:
    """Row and column counts, latest scheduled month and column-set agreement of two reports."""
    cur, bas = trim_headers(current), trim_headers(base)
    same = set(cur.columns) == set(bas.columns)

    def side(name: str, df: DataFrame) -> DataFrame:
        month = F.max("scheduled_month") if "scheduled_month" in df.columns else F.lit(None).cast("date")
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            month.cast("date").alias("scheduled_month"),
        ).select(F.lit(name).alias("side"), "rows", F.lit(len(df.columns)).alias("columns"), "scheduled_month",
                 F.lit(same).alias("same_columns"))

    return side("current", cur).unionByName(side("base", bas))


def grain_check(report: DataFrame) -> DataFrame:
    """Distinct accounts, fewest and most rows per account, distinct territories."""
    per_account = report.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("n"))
    accounts = per_account.agg(
        F.count(F.lit(1)).alias("accounts"), F.min("n").alias("min_rows"), F.max("n").alias("max_rows")
    ).withColumn("_k", F.lit(1))
    territories = report.agg(F.count_distinct("clinic_territory").alias("territories")).withColumn("_k", F.lit(1))
    return accounts.join(territories, "_k").drop("_k")


def cap_check(report: DataFrame, cap: int = 14) -> DataFrame:
    """Most sampled accounts in any territory, whether that exceeds the cap, and the education row share."""
    per_territory = report.filter(F.col("clinic_territory").isNotNull()).groupBy("clinic_territory").agg(
        F.count_distinct(F.when(F.col("has_sample"), F.col("clinic_id"))).alias("sampled")
    )
    sampled = per_territory.agg(F.coalesce(F.max("sampled"), F.lit(0)).cast("bigint").alias("max_sampled"))
    education = report.agg(
        F.count(F.when(F.col("disease_category_education_flag") == 1, F.lit(1))).alias("education_rows"),
        F.count(F.lit(1)).alias("_all"),
    )
    return sampled.withColumn("_k", F.lit(1)).join(education.withColumn("_k", F.lit(1)), "_k").select(
        "max_sampled",
        (F.col("max_sampled") > cap).alias("over_cap"),
        "education_rows",
        F.try_divide(100.0 * F.col("education_rows"), F.col("_all").cast("double")).alias("education_pct"),
    )


def _mix(df: DataFrame, column: str, out: str) -> DataFrame:
    values = df.select(F.col(column).cast("string").alias("value")).filter(F.col("value").isNotNull())
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).withColumn("_k", F.lit(1))
    total = values.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    return counts.join(total, "_k").select("value", (100.0 * F.col("n") / F.col("_total")).alias(out))


def compare_mix(current: DataFrame, base: DataFrame, columns=MIX_COLUMNS) -> DataFrame:
    """Percentage mix of each value of each column on both sides, 0 where absent."""
    parts = []
    for c in columns:
        joined = _mix(current, c, "pct_current").join(_mix(base, c, "pct_base"), "value", "full")
        parts.append(joined.select(F.lit(c).alias("column_name"), "value",
                                   F.coalesce("pct_current", F.lit(0.0)).alias("pct_current"),
                                   F.coalesce("pct_base", F.lit(0.0)).alias("pct_base")))
    return reduce(DataFrame.unionByName, parts)


def parsed_number(column: str, df: DataFrame):
    """The column as a double when it is a plain decimal number, else NULL."""
    if isinstance(df.schema[column].dataType, T.NumericType):
        return F.col(column).cast("double")
    text = F.trim(F.col(column).cast("string"))
    return F.when(text.rlike(PLAIN_NUMBER), text.cast("double"))


def opportunity_stats(report: DataFrame) -> DataFrame:
    """Mean, median, max, % zero and % non-zero volume of the monthly opportunity.

    Mode ``zero`` counts unparsable values as 0; mode ``skip`` leaves them out
    of the statistics but keeps them in the percentage denominators.  The
    median is exact.
    """
    x = parsed_number("monthly_opportunity", report)
    v = parsed_number("monthly_opportunity_volume", report)
    parsed = report.select(x.alias("x"), v.alias("v"))
    modes = parsed.select(
        F.explode(F.array(
            F.struct(F.lit("zero").alias("mode"), F.coalesce(F.col("x"), F.lit(0.0)).alias("y")),
            F.struct(F.lit("skip").alias("mode"), F.col("x").alias("y")),
        )).alias("m"), "v",
    ).select("m.mode", "m.y", "v")
    stats = modes.groupBy("mode").agg(
        F.avg("y").alias("mean"),
        F.max("y").alias("max"),
        F.count(F.when(F.col("y") == 0, F.lit(1))).alias("_zero"),
        F.count(F.when(F.col("v").isNotNull() & (F.col("v") != 0), F.lit(1))).alias("_vol"),
        F.count(F.lit(1)).alias("_all"),
    )
    medians = group_percentiles(modes, ["mode"], "y", [0.5]).select(
        "mode", F.col("p")[0].alias("median"))
    return stats.join(medians, "mode", "left").select(
        "mode", "mean", "median", "max",
        F.try_divide(100.0 * F.col("_zero"), F.col("_all").cast("double")).alias("pct_zero"),
        F.try_divide(100.0 * F.col("_vol"), F.col("_all").cast("double")).alias("pct_volume"),
    )


def top_seller_rate(report: DataFrame) -> DataFrame:
    """Share of accounts whose rank-1 line is already their highest-share line."""
    w = Window.partitionBy("clinic_id").orderBy(
        F.col("disease_category_share_pct").desc_nulls_last(), F.col("disease_category").asc_nulls_last(),
        F.col("species").asc_nulls_last(),
    )
    top_share = (
        report.select("clinic_id", "disease_category", "species", "disease_category_share_pct")
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select("clinic_id", F.col("disease_category").alias("top_category"), F.col("species").alias("top_species"))
    )
    compared = report.filter(F.col("opportunity_ranking_within_clinic") == 1).join(top_share, "clinic_id", "left")
    match = F.col("disease_category").eqNullSafe(F.col("top_category")) & F.col("species").eqNullSafe(
        F.col("top_species")
    )
    return compared.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(match, F.lit(1))).alias("matches"),
    ).withColumn("rate_pct", F.try_divide(100.0 * F.col("matches"), F.col("rows").cast("double")))


def _scores(report: DataFrame, side: str) -> DataFrame:
    counts = report.agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("disease_category_education_flag") == 1, F.lit(1))).alias("education_rows"),
    ).select(F.lit(side).alias("side"), "*")
    stats = opportunity_stats(report).filter("mode = 'skip'").select(F.lit(side).alias("side"), "mean", "median", "max", "pct_zero")
    top = top_seller_rate(report).select(F.lit(side).alias("side"), F.col("rate_pct").alias("top_seller_pct"))
    sampled = (
        report.filter(F.col("has_sample") & F.col("clinic_sales_rep_or_tm").isNotNull())
        .groupBy("clinic_sales_rep_or_tm").agg(F.count_distinct("clinic_id").alias("n"))
        .agg(F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("max_sampled")).select(F.lit(side).alias("side"), "*")
    )
    return counts.join(stats, "side", "left").join(top, "side").join(sampled, "side").select(
        "side", "rows", "mean", "median", "max", "pct_zero", "top_seller_pct", "max_sampled", "education_rows"
    )


def regression_scorecard(current: DataFrame, base: DataFrame) -> DataFrame:
    """Two rows, ``current`` and ``base``: opportunity distribution, top-seller rate and action caps of each report.

    Opportunities that are no plain numbers are left out of mean, median and maximum.
    """
    return _scores(current, "current").unionByName(_scores(base, "base"))


def diff_keys(current: DataFrame, base: DataFrame, key=KEY) -> DataFrame:
    """Counts of keys only in the current run, only in the base, and in both."""
    cur = current.select(*key).distinct().withColumn("_cur", F.lit(1))
    bas = base.select(*key).distinct().withColumn("_base", F.lit(1))
    renamed = {k: f"_b_{k}" for k in key}
    b = bas.withColumnsRenamed(renamed)
    cond = [cur[k].eqNullSafe(b[renamed[k]]) for k in key]
    joined = cur.join(b, cond, "full")
    return joined.agg(
        F.count(F.when(F.col("_base").isNull(), F.lit(1))).alias("added"),
        F.count(F.when(F.col("_cur").isNull(), F.lit(1))).alias("removed"),
        F.count(F.when(F.col("_cur").isNotNull() & F.col("_base").isNotNull(), F.lit(1))).alias("common"),
    )


def _paired(current: DataFrame, base: DataFrame, key, columns):
    shared = [c for c in columns if c in current.columns and c in base.columns]
    cur = current.select(*key, *[F.col(c).alias(f"cur_{c}") for c in shared])
    bas = base.select(*key, *[F.col(c).alias(f"base_{c}") for c in shared])
    pairs = join_within(cur, bas, key[0], list(key[1:]), "inner")
    changed = {}
    for c in shared:
        a, b = F.col(f"cur_{c}"), F.col(f"base_{c}")
        if any(isinstance(side.schema[c].dataType, T.NumericType) for side in (current, base)):
            # An export may hold numbers as text; what is no plain number there counts as missing.
            a, b = (half_up(parsed_number(name, pairs), 2) for name in (f"cur_{c}", f"base_{c}"))
        changed[c] = ~a.eqNullSafe(b)
    return pairs, shared, changed


def diff_columns(current: DataFrame, base: DataFrame, key=KEY, columns=DIFF_COLUMNS) -> DataFrame:
    """Per compared column: changed pairs among common keys and their percentage.

    Numbers compare after rounding to 2 decimals, text exactly; two NULLs are
    equal.  One pass counts every column, then the counts are unpivoted.
    """
    pairs, shared, changed = _paired(current, base, key, columns)
    counts = pairs.agg(F.count(F.lit(1)).alias("_pairs"),
                       *[F.count(F.when(changed[c], F.lit(1))).alias(c) for c in shared])
    return counts.unpivot("_pairs", shared, "column_name", "changed").select(
        "column_name", "changed",
        F.try_divide(100.0 * F.col("changed"), F.col("_pairs").cast("double")).alias("pct_changed"),
    )


def changed_rows(current: DataFrame, base: DataFrame, key=KEY, columns=DIFF_COLUMNS, n: int = 5) -> DataFrame:
    """Before and after values for the first ``n`` keys with any changed column.

    Where a key repeats, the values are those of one pair of its rows.
    """
    pairs, shared, changed = _paired(current, base, key, columns)
    any_change = reduce(lambda a, b: a | b, changed.values())
    first_keys = (
        pairs.filter(any_change).select(*key).distinct()
        .orderBy(*[F.col(k).asc_nulls_first() for k in key]).limit(n)
    )
    kept = join_on(pairs, first_keys, list(key), "left_semi")
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), changed[c].alias("changed"),
                 F.col(f"base_{c}").cast("string").alias("base_value"),
                 F.col(f"cur_{c}").cast("string").alias("current_value"))
        for c in shared
    ]))
    return (
        kept.select(*key, cells.alias("cell"))
        .filter("cell.changed")
        .groupBy(*key, "cell.column_name")
        .agg(F.min(F.struct("cell.base_value", "cell.current_value")).alias("pair")).select(*key, "column_name", "pair.*")
    )


def diff_copies(current: DataFrame, base: DataFrame, key=KEY, columns=DIFF_COLUMNS) -> DataFrame:
    """Key counts and the total of changed values, each row compared with one row of its key.

    Where a key repeats, its rows are numbered by their compared values, so equal
    rows meet and an unchanged copy shows no change.
    """
    def numbered(report: DataFrame) -> DataFrame:
        order = [F.col(c).asc_nulls_first() for c in columns if c in report.columns]
        return report.withColumn("_nth", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))

    keys = diff_keys(current, base, key).withColumn("_k", F.lit(1))
    changed = diff_columns(numbered(current), numbered(base), [*key, "_nth"], columns).agg(
        F.coalesce(F.sum("changed"), F.lit(0)).cast("bigint").alias("changed_total")
    ).withColumn("_k", F.lit(1))
    return keys.join(changed, "_k").drop("_k")


def production_validation(local: DataFrame, production: DataFrame, cap: int = 14) -> dict[str, DataFrame]:
    """Every validation summary of a local report against the production export."""
    return {
        "shape": compare_shape(local, production),
        "grain_local": grain_check(local),
        "grain_production": grain_check(production),
        "caps_local": cap_check(local, cap),
        "caps_production": cap_check(production, cap),
        "mix": compare_mix(local, production),
        "stats_local": opportunity_stats(local),
        "stats_production": opportunity_stats(production),
        "top_seller_local": top_seller_rate(local),
        "top_seller_production": top_seller_rate(production),
    }


def baseline_regression(current: DataFrame, base: DataFrame, cap: int = 14) -> dict[str, DataFrame]:
    """Keys and values changed against a snapshot, and both reports' distributions, top sellers and caps."""
    return {
        "keys": diff_keys(current, base),
        "columns": diff_columns(current, base),
        "examples": changed_rows(current, base),
        "stats_current": opportunity_stats(current),
        "stats_base": opportunity_stats(base),
        "top_seller_current": top_seller_rate(current),
        "top_seller_base": top_seller_rate(base),
        "caps_current": cap_check(current, cap),
        "caps_base": cap_check(base, cap),
    }
