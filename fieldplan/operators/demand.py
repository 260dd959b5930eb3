"""Monthly demand of lines, accounts and territories: level changes and short-term forecasts.

Everything here works on one row per series, which holds its monthly sales as an
array from the first month to the latest.  Its length is the number of months in
the data, whatever an account buys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldplan.functions.joins import join_on
from fieldplan.functions.numeric import SERIES, exact_sum
from fieldplan.operators.bridge import account_territory
from fieldplan.session import stored

#: How fast the forecast forgets earlier purchase sizes and earlier months.
SIZE_WEIGHT, CHANCE_WEIGHT = 0.15, 0.2


def monthly_sales(series_months: DataFrame, keys: list[str], as_of: date) -> DataFrame:
    """``keys, sales``: exact monthly sales from the first month with a row to ``as_of``; months without rows are 0."""
    ago = F.months_between(F.lit(as_of), "month").cast("int")
    months = series_months.filter(F.col("month") <= F.lit(as_of)).groupBy(*keys, ago.alias("ago")).agg(
        F.coalesce(exact_sum("sales"), F.lit(0).cast("decimal(38,6)")).alias("sales")
    )
    held = months.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("ago", "sales"))).alias("by_month"), F.max("ago").alias("first"))
    nothing = F.lit(0).cast("decimal(38,6)")
    return held.select(*keys, F.transform(F.sequence("first", F.lit(0)), lambda m: F.coalesce(F.col("by_month")[m], nothing)).alias("sales"))


# Level changes -----------------------------------------------------------------

def stretches(values: list[int]) -> list[int]:
    """Where each stretch of lasting level begins.

    The squared differences from the stretches' means, plus a charge for each
    stretch, are least.  The charge follows from the differences between
    neighbouring months, so ordinary swings open no stretch.  Sums are whole
    numbers throughout, so that ties are ties: fewest stretches, then the earliest.
    """
    n = len(values)
    swings = sum((a - b) ** 2 for a, b in zip(values, values[1:]))
    if not swings:
        return [0]
    scale = math.lcm(*range(1, n + 1))
    charge = 3 * swings / (2 * (n - 1)) * math.log(n) * scale
    cost = []
    for start in range(n):
        total = squares = 0
        row = [0] * (n + 1)
        for end in range(start + 1, n + 1):
            total, squares = total + values[end - 1], squares + values[end - 1] ** 2
            row[end] = scale * squares - scale // (end - start) * total ** 2
        cost.append(row)
    # rest[k][i]: least cost of the months from i on, cut into k + 1 stretches.
    rest = [[cost[i][n] for i in range(n)]]
    best, parts = rest[0][0] + charge, 1
    while (len(rest) + 1) * charge < best and len(rest) < n:
        last, k = rest[-1], len(rest)
        rest.append([min((cost[i][j] + last[j] for j in range(i + 1, n - k + 1)), default=math.inf) for i in range(n)])
        if rest[-1][0] + (k + 1) * charge < best:
            best, parts = rest[-1][0] + (k + 1) * charge, k + 1
    begins = [0]
    for k in range(parts - 1, 0, -1):
        i = begins[-1]
        begins.append(next(j for j in range(i + 1, n) if cost[i][j] + rest[k - 1][j] == rest[k][i]))
    return begins


def demand_breaks(series_months: DataFrame, as_of: date) -> DataFrame:
    """One row per account and stretch of months with a lasting level: its mean monthly sales, and the change to it."""
    accounts = monthly_sales(series_months, ["account_id"], as_of)
    whole = accounts.select("account_id", F.transform("sales", lambda s: (s * 1_000_000).cast("long")).alias("sales"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for account, sales in zip(batch["account_id"], batch["sales"]):
                values = [int(v) for v in sales]
                begins = stretches(values)
                level = None
                for start, end in zip(begins, [*begins[1:], len(values)]):
                    before, level = level, sum(values[start:end]) / (end - start) / 1e6
                    rows.append((account, len(values) - 1 - start, len(values) - end, level, None if before is None else level - before))
            yield pd.DataFrame(rows, columns=["account_id", "first", "last", "level", "change"]).astype({"change": "float64"})

    found = whole.mapInPandas(cut, "account_id long, first int, last int, level double, change double")
    month = lambda ago: F.add_months(F.lit(as_of), -F.col(ago))
    change = F.when(~F.isnan("change"), F.col("change"))
    return found.select("account_id", month("first").alias("from_month"), month("last").alias("to_month"), "level", change.alias("change"))


# Forecasts -----------------------------------------------------------------------

def smoothed(sales: str) -> tuple[Column, Column]:
    """Expected monthly sales, and the chance that a month has any.

    The chance of a purchase and its size are smoothed apart, each by a share of
    its newest surprise; while there is little history they are plain means.
    The size only learns from months with a purchase.  A line that is no longer
    bought thus fades, and one that is bought now and then keeps its size.
    """
    zero = F.lit(0.0)
    start = F.struct(*(zero.alias(c) for c in ("months", "chance", "bought", "size")))

    def learn(state: Column, month: Column) -> Column:
        amount, buys = month.cast("double"), (month > 0).cast("double")
        months, bought = state["months"] + 1, state["bought"] + buys
        chance = state["chance"] + F.greatest(F.lit(CHANCE_WEIGHT), 1 / months) * (buys - state["chance"])
        size = state["size"] + F.greatest(F.lit(SIZE_WEIGHT), 1 / F.greatest(bought, F.lit(1.0))) * (amount - state["size"])
        return F.struct(months.alias("months"), chance.alias("chance"), bought.alias("bought"),
                        F.when(month > 0, size).otherwise(state["size"]).alias("size"))

    state = F.aggregate(sales, start, learn)
    return state["chance"] * state["size"], state["chance"]


def intermittent_forecast(series_months: DataFrame, as_of: date, keys: list[str] = SERIES) -> DataFrame:
    """Expected monthly sales over the next months and the chance of a purchase, per series."""
    expected, chance = smoothed("sales")
    return monthly_sales(series_months, keys, as_of).select(*keys, expected.alias("forecast_sales"), chance.alias("buy_chance"))


def forecast_reconciliation(series_months: DataFrame, summary: DataFrame, as_of: date) -> DataFrame:
    """Forecasts of lines, accounts and territories, and the nearest ones that add up.

    Nearest means the least sum of squared changes, each divided by its forecast.
    For a tree this has a closed form.  Lines share their account's total in
    proportion, so an account is pulled by its own forecast and by its lines' sum
    ``s``; two such pulls count like one of strength ``s * b / (s + b)``.  A
    territory is pulled likewise by the strengths of its accounts.
    """
    placed = stored(series_months.join(account_territory(summary), "account_id", "left"), "placed_months")
    base = lambda keys: intermittent_forecast(placed, as_of, keys).withColumnRenamed("forecast_sales", "base").drop("buy_chance")
    pull = lambda a, b: F.coalesce(F.try_divide(F.col(a) * F.col(b), F.col(a) + F.col(b)), F.lit(0.0))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    lines = stored(base(["territory", *SERIES]), "line_forecasts")
    accounts = base(["territory", "account_id"]).join(lines.groupBy("account_id").agg(F.sum("base").alias("lines")), "account_id")
    accounts = stored(accounts.withColumn("strength", pull("base", "lines")), "account_forecasts")
    strengths = accounts.groupBy("territory").agg(F.sum("strength").alias("accounts"))
    territories = join_on(base(["territory"]), strengths, ["territory"]).withColumn("forecast", 3 * pull("base", "accounts"))
    territories = stored(territories, "territory_forecasts")

    above = territories.select("territory", F.col("forecast").alias("_above"), "accounts")
    accounts = join_on(accounts, above, ["territory"]).withColumn("forecast", F.col("_above") * share("strength", "accounts"))
    totals = accounts.select("account_id", F.col("forecast").alias("_above"), "lines")
    lines = lines.join(totals, "account_id").withColumn("forecast", F.col("_above") * share("base", "lines"))
    none = lambda *names: [F.lit(None).cast("long" if n == "account_id" else "string").alias(n) for n in names]
    return (
        lines.select(F.lit("line").alias("level"), "territory", *SERIES, "base", "forecast")
        .union(accounts.select(F.lit("account"), "territory", "account_id", *none("category", "species"), "base", "forecast"))
        .union(territories.select(F.lit("territory"), "territory", *none(*SERIES), "base", "forecast"))
    )
