"""What a field action itself adds to sales, although reps favour accounts that buy more anyway.

Account months with and without an action are compared among their like: the same
tier group, month and place in the month's order by earlier sales.  Within such a
cell everyone had about the same chance of the action, and a line fitted to the
months without it tells what the others would have sold.  Either of the two is
enough for a right estimate.  Months of one account are not independent, so the
interval adds their errors up by account first.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldplan.functions.joins import join_on
from fieldplan.functions.ranking import cume_dist
from fieldplan.functions.rules import tier_group
from fieldplan.operators.history import ACTIONS, action_cases
from fieldplan.session import stored

#: Parts of a month's order by earlier sales.
PARTS = 10
CELL = ["action", "month", "tier_group", "part"]


def cells(cases: DataFrame) -> DataFrame:
    """Per action and cell: how many cases there are, and the line through those without the action."""
    without = lambda c: F.when(~F.col("done"), F.col(c))
    slope = F.try_divide(F.covar_pop(without("before"), without("after")), F.var_pop(without("before")))
    return cases.groupBy(*CELL).agg(
        F.count(F.when(F.col("done"), 1)).alias("n_done"), F.count(without("after")).alias("n_without"),
        F.avg(without("before")).alias("mean_before"), F.avg(without("after")).alias("mean_after"), F.coalesce(slope, F.lit(0.0)).alias("slope"),
    )


def action_uplift(spine: DataFrame, activity: DataFrame, as_of: date, months: int = 3) -> DataFrame:
    """Per action: cases where it was done, what it added to mean monthly sales, and the 95 % interval."""
    cases = action_cases(spine, activity, as_of, months)
    ranked = cume_dist(cases, ["month"], {"before": "place"})
    part = F.least(F.floor(F.col("place") * PARTS), F.lit(PARTS - 1)).alias("part")
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("action"), F.col(name).alias("done")) for name in ACTIONS))).alias("_a")
    average = lambda c: (F.col(c).cast("double") / months).alias(c)
    long = ranked.select("account_id", "month", tier_group().alias("tier_group"), part, average("before"), average("after"), each)
    long = stored(long.select("*", "_a.action", "_a.done").drop("_a"), "action_cases")

    compared = join_on(long, cells(long), CELL).filter("n_done > 0 AND n_without > 0")
    expected = F.col("mean_after") + F.col("slope") * (F.col("before") - F.col("mean_before"))
    weight = F.when(F.col("done"), 1.0).otherwise(-F.col("n_done") / F.col("n_without"))
    errors = compared.withColumn("error", weight * (F.col("after") - expected))
    by_account = stored(errors.groupBy("action", "account_id").agg(F.sum("error").alias("error"), F.count(F.when(F.col("done"), 1)).alias("n")), "uplift_errors")
    means = by_account.groupBy("action").agg((F.sum("error") / F.sum("n")).alias("uplift"), F.sum("n").alias("n"))
    spread = by_account.join(means.select("action", "uplift"), "action").groupBy("action").agg(
        F.sqrt(F.sum(F.pow(F.col("error") - F.col("n") * F.col("uplift"), F.lit(2)))).alias("spread")
    )
    done = long.groupBy("action").agg(F.count(F.when(F.col("done"), 1)).alias("cases"))
    half = 1.96 * F.col("spread") / F.col("n")
    return done.join(means, "action", "left").join(spread, "action", "left").select(
        "action", "cases", "uplift", (F.col("uplift") - half).alias("low"), (F.col("uplift") + half).alias("high")
    )
