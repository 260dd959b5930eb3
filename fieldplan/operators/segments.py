"""Account segmentation and the growth ladder.

Accounts are profiled over the trailing twelve months, sized against
percentile cut-offs of their tier pool, split by category breadth, placed in a
quartile band of their segment, and given a next growth target.

All per-account figures come from one grouped pass over the trailing window.
Percentiles run over one row per account, far smaller than the spine, and no
single task holds a pool.  The cut-off tables they produce (a handful of
rows) are broadcast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldplan.config import DEFAULT_CONFIG, PlanConfig
from fieldplan.functions.numeric import add_months, exact_sum, month_start, ratio
from fieldplan.functions.ranking import group_percentiles
from fieldplan.functions.rules import ABOVE, BELOW, BETWEEN, OUTLIERS, ladder, tier_group

MEASURE_RATES = {"sales": "sales_rate", "volume": "volume_rate"}

#: Bits that hold any whole number of 32 bits and "none", and what is added so that all are above 0.
STREAK_BITS, STREAK_ZERO = 33, (1 << 31) + 1


def trailing_window(spine: DataFrame, run_date: date, months: int = 12) -> DataFrame:
    """Spine rows of the run month and the ``months - 1`` months before it.

    The window is anchored on the run date, not on the data; literal bounds
    let the month filter reach the Parquet scan.
    """
    end = month_start(run_date)
    start = add_months(end, -(months - 1))
    return spine.filter(F.col("month").between(F.lit(start), F.lit(end)))


def account_profile(window: DataFrame) -> DataFrame:
    """Per account: tier, exact totals, breadth and latest streak.

    A first hash aggregate reduces the window to one row per account, line and
    tier; only that reduced table goes through the text and struct maxima.  The
    latest streak is read from the row with the greatest (month, category,
    species), NULL species lowest.
    """
    # A hash aggregate keeps numbers only, so month and streak share one: the day in
    # the high bits, the streak below it, 0 for none.
    streak = F.coalesce(F.col("streak").cast("long") + F.lit(STREAK_ZERO), F.lit(0))
    reduced = window.groupBy("account_id", "category", "species", "tier").agg(
        exact_sum("sales").alias("sales"),
        exact_sum("volume").alias("volume"),
        F.max(F.shiftleft(F.unix_date("month").cast("long"), STREAK_BITS) + streak).alias("_latest"),
    ).withColumns({
        "month": F.shiftright("_latest", STREAK_BITS),
        "streak": (F.nullif(F.col("_latest").bitwiseAND(F.lit((1 << STREAK_BITS) - 1)), F.lit(0)) - F.lit(STREAK_ZERO)).cast("int"),
    })
    latest = F.max(F.struct("month", "category", "species", "streak"))
    return reduced.groupBy("account_id").agg(
        F.max("tier").alias("tier"),
        F.sum("sales").alias("sales_total"),
        F.sum("volume").alias("volume_total"),
        F.count_distinct("category").alias("breadth"),
        latest.getField("streak").alias("streak"),
    )


def account_run_rate(profile: DataFrame, cap_months: int = 12) -> DataFrame:
    """Monthly run rate: totals over months active, capped; NULL when 0 months."""
    active = F.least(F.coalesce(F.col("streak"), F.lit(cap_months)), F.lit(cap_months))
    return profile.select(
        "account_id",
        "tier",
        active.cast("int").alias("active_months"),
        ratio("sales_total", active).alias("sales_rate"),
        ratio("volume_total", active).alias("volume_rate"),
        "breadth",
    )


def tier_pool(tier="tier"):
    t = F.col(tier) if isinstance(tier, str) else tier
    return F.when(t.isin("A", "B"), F.lit("AB")).when(t == "C", F.lit("C"))


def _pool_measures(rates: DataFrame) -> DataFrame:
    """Long form (account_id, pool, measure, rate) for accounts in a pool."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(c).alias("rate")) for m, c in MEASURE_RATES.items()
    ]))
    return (
        rates.select("account_id", tier_pool().alias("pool"), stacked.alias("m"))
        .filter(F.col("pool").isNotNull())
        .select("account_id", "pool", "m.measure", "m.rate")
    )


def _all_pool_measures(spark) -> DataFrame:
    return spark.createDataFrame(
        [(p, m) for p in ("AB", "C") for m in MEASURE_RATES], "pool string, measure string"
    )


def outlier_cutoffs(rates: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per pool and measure, the outlier cut-off: an exact interpolated percentile."""
    ps = [config.outlier_pct["AB"], config.outlier_pct["C"]]
    found = group_percentiles(_pool_measures(rates), ["pool", "measure"], "rate", ps)
    picked = found.select(
        "pool", "measure",
        F.when(F.col("pool") == "AB", F.col("p")[0]).otherwise(F.col("p")[1]).alias("cutoff"),
    )
    return _all_pool_measures(rates.sparkSession).join(F.broadcast(picked), ["pool", "measure"], "left")


def size_cutoffs(rates: DataFrame, outliers: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Size thresholds among accounts strictly below their pool's outlier cut-off."""
    ab, c = config.size_pcts["AB"], config.size_pcts["C"]
    below = (
        _pool_measures(rates)
        .join(F.broadcast(outliers), ["pool", "measure"])
        .filter(F.col("rate") < F.col("cutoff"))
    )
    found = group_percentiles(below, ["pool", "measure"], "rate", list(ab) + list(c))
    is_ab = F.col("pool") == "AB"
    picked = found.select(
        "pool", "measure",
        F.when(is_ab, F.col("p")[0]).otherwise(F.col("p")[3]).alias("cut1"),
        F.when(is_ab, F.col("p")[1]).otherwise(F.col("p")[4]).alias("cut2"),
        F.when(is_ab, F.col("p")[2]).alias("cut3"),
    )
    return _all_pool_measures(rates.sparkSession).join(F.broadcast(picked), ["pool", "measure"], "left")


def _wide_cutoffs(outliers: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row per pool with every cut-off of both measures as columns."""
    joined = outliers.join(sizes, ["pool", "measure"], "left")
    cols = []
    for m in MEASURE_RATES:
        def pick(c, m=m):
            return F.max(F.when(F.col("measure") == m, F.col(c)))

        cols += [pick("cutoff").alias(f"{m}_outlier"), pick("cut1").alias(f"{m}_cut1"),
                 pick("cut2").alias(f"{m}_cut2"), pick("cut3").alias(f"{m}_cut3")]
    return joined.groupBy("pool").agg(*cols)


def _size_label(rate, pool, outlier, cut1, cut2, cut3):
    r = F.col(rate)
    ab = F.col(pool) == "AB"
    return (
        F.when(F.col(pool).isNull(), F.lit(None).cast("string"))
        .when(r >= F.col(outlier), F.lit("Outliers"))
        .when(r <= F.col(cut1), F.lit("Small"))
        .when(r <= F.col(cut2), F.lit("Medium"))
        .when(ab & (r <= F.col(cut3)), F.lit("Large"))
        .when(ab, F.lit("XLarge"))
        .otherwise(F.lit("Large"))
    )


def size_segment(rates: DataFrame, outliers: DataFrame, sizes: DataFrame) -> DataFrame:
    """Label each account's run rates against its pool's cut-offs.

    Keeps the rate columns so later steps need no second join.
    """
    wide = _wide_cutoffs(outliers, sizes)
    joined = rates.withColumn("pool", tier_pool()).join(F.broadcast(wide), "pool", "left")
    labels = {
        f"{m}_size": _size_label(c, "pool", f"{m}_outlier", f"{m}_cut1", f"{m}_cut2", f"{m}_cut3")
        for m, c in MEASURE_RATES.items()
    }
    return joined.select(
        "account_id", "tier", "pool", "active_months", "sales_rate", "volume_rate", "breadth",
        *[v.alias(k) for k, v in labels.items()],
    )


def assortment_segment(sized: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accounts at or below their size group's breadth percentile need a wider assortment.

    Eligible: pool AB outside Outliers, and pool C sized Large.
    """
    eligible = ((F.col("pool") == "AB") & (F.col("sales_size") != "Outliers")) | (
        (F.col("pool") == "C") & (F.col("sales_size") == "Large")
    )
    marked = sized.withColumn("eligible", F.coalesce(eligible, F.lit(False)))
    p25 = group_percentiles(
        marked.filter("eligible"), ["pool", "sales_size"], "breadth", [config.assortment_pct]).select("pool", "sales_size", F.col("p")[0].alias("breadth_p25"))
    joined = marked.join(F.broadcast(p25), ["pool", "sales_size"], "left")
    assortment = (
        F.when(~F.col("eligible"), F.lit(None).cast("string"))
        .when(F.col("breadth") <= F.col("breadth_p25"), F.lit("Reduce Assortment"))
        .otherwise(F.lit("Large Assortment"))
    )
    return joined.withColumn("assortment", assortment).drop("eligible", "breadth_p25")


def quartile_band(assorted: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Band each account's rate by the quartiles of its segment label, per measure.

    Sales quartiles are taken within the size-plus-assortment label, volume
    quartiles within the volume size; Outliers and NULL labels take no part.
    """
    lo, hi = config.band_pcts
    labelled = assorted.withColumn(
        "sales_label",
        F.when(F.col("assortment").isNotNull(), F.concat_ws(" - ", "sales_size", "assortment")).otherwise(
            F.col("sales_size")
        ),
    )

    def quartiles(label: str, rate: str, prefix: str) -> DataFrame:
        pool = labelled.filter(F.col(label).isNotNull() & (F.col(label) != "Outliers"))
        return group_percentiles(pool, [label], rate, [lo, hi]).select(
            label, F.col("p")[0].alias(f"{prefix}_p25"), F.col("p")[1].alias(f"{prefix}_p75"))

    def band(size: str, rate: str, prefix: str):
        r = F.col(rate)
        return (
            F.when(F.col(size) == "Outliers", F.lit(OUTLIERS))
            .when(r <= F.col(f"{prefix}_p25"), F.lit(BELOW))
            .when(r > F.col(f"{prefix}_p75"), F.lit(ABOVE))
            .otherwise(F.lit(BETWEEN))
        )

    joined = labelled.join(F.broadcast(quartiles("sales_label", "sales_rate", "s")), "sales_label", "left").join(
        F.broadcast(quartiles("volume_size", "volume_rate", "v")), "volume_size", "left"
    )
    return joined.withColumns({
        "sales_band": band("sales_size", "sales_rate", "s"),
        "volume_band": band("volume_size", "volume_rate", "v"),
    }).drop("s_p25", "s_p75", "v_p25", "v_p75")


def clean_activity(log: DataFrame) -> DataFrame:
    """Typed account-month activity rows from the raw field-activity export."""
    def count(c):
        return F.coalesce(F.col(c).cast("decimal(18,3)"), F.lit(0).cast("decimal(18,3)"))

    return log.select(
        F.col("ship_to_account_number").alias("account_id"),
        F.try_to_date(F.col("invoice_month_year"), "yyyy-MM-dd").alias("month"),
        count("num_visit_calls").alias("visits"),
        count("num_educations").alias("educations"),
        count("num_samples").alias("samples"),
        count("num_tprs").alias("tprs"),
    )


ACTIVITY_KINDS = {"visits": "visit", "educations": "education", "samples": "sample", "tprs": "tpr"}


def activity_summary(activity: DataFrame) -> DataFrame:
    """All-history totals and the last month each action happened, per account."""
    aggs = []
    for plural in ACTIVITY_KINDS:
        aggs.append(F.sum(plural).alias(f"total_{plural}"))
    for plural, single in ACTIVITY_KINDS.items():
        aggs.append(F.max(F.when(F.col(plural) > 0, F.col("month"))).alias(f"last_{single}"))
    return activity.groupBy("account_id").agg(*aggs)


def attach_activity(banded: DataFrame, summary: DataFrame) -> DataFrame:
    """Segment columns with NULL rates shown as 0, plus all-history activity by account."""
    return banded.join(summary, "account_id", "left").select(
        "account_id",
        "tier",
        F.coalesce("sales_rate", F.lit(0.0)).alias("sales_rate"),
        F.coalesce("volume_rate", F.lit(0.0)).alias("volume_rate"),
        "sales_size", "volume_size", "sales_band", "volume_band",
        *[f"total_{p}" for p in ACTIVITY_KINDS],
        *[f"last_{s}" for s in ACTIVITY_KINDS.values()],
    )


def growth_ladder(segments: DataFrame) -> DataFrame:
    """Next growth target per account on the sales and volume axes."""
    with_group = segments.withColumn("tier_group", tier_group("tier"))
    sg, ss, sb = ladder("tier_group", "sales_size", "sales_band")
    vg, vs, vb = ladder("tier_group", "volume_size", "volume_band")
    return with_group.select(
        "account_id", "tier", "tier_group",
        "sales_size", "sales_band",
        sg.alias("next_sales_tier_group"), ss.alias("next_sales_size"), sb.alias("next_sales_band"),
        "volume_size", "volume_band",
        vg.alias("next_volume_tier_group"), vs.alias("next_volume_size"), vb.alias("next_volume_band"),
    )
