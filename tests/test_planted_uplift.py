"""An action's effect is recovered from sales in which it was planted."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import functions as F

from fieldplan.functions.numeric import add_months
from fieldplan.operators.segments import clean_activity
from fieldplan.operators.uplift import action_uplift
from fieldplan.sources.tables import exact_measures, read_table

FIRST, MONTHS, EFFECT = date(2024, 11, 1), 24, 3_000


def test_planted_effect_is_found(spark, data_root):
    """Accounts that buy more get the action more often; each time it adds 3,000 to the next month, 1,000 a month over three.

    What it adds also makes the next action likelier, so a little more than 1,000 is right.
    """
    data_dir, rng = f"{data_root}/sf0.1", np.random.default_rng(1)
    spine = exact_measures(read_table(spark, data_dir, "sales_spine"))
    sums = spine.groupBy("account_id", "month").agg(F.sum("sales").cast("double").alias("sales"), F.max("tier").alias("tier")).toPandas()
    sums["m"] = [(d.year - FIRST.year) * 12 + d.month - FIRST.month for d in sums["month"]]
    table = sums.pivot(index="account_id", columns="m", values="sales")
    sales, known = table.fillna(0).to_numpy(), table.notna().to_numpy()
    added, done = [], []
    for m in range(3, MONTHS - 1):
        rank = sales[:, m - 3:m].sum(axis=1).argsort().argsort() / len(sales)
        for i in np.flatnonzero((rng.random(len(sales)) < 0.1 + 0.6 * rank) & known[:, m] & known[:, m + 1]):
            done.append((int(table.index[i]), add_months(FIRST, m)))
            added.append((int(table.index[i]), add_months(FIRST, m + 1)))
            sales[i, m + 1] += EFFECT
    extra = spark.createDataFrame(added, "account_id long, month date").withColumn("sales", F.lit(EFFECT).cast("decimal(38,6)"))
    tiers = spine.groupBy("account_id", "month").agg(F.max("tier").alias("tier"))
    changed = spine.select("account_id", "month", "tier", "sales").unionByName(extra.join(tiers, ["account_id", "month"]))
    drawn = spark.createDataFrame(done, "account_id long, month date").withColumn("educations", F.lit(1))
    others = clean_activity(read_table(spark, data_dir, "field_activity")).drop("educations")
    found = action_uplift(changed, others.unionByName(drawn, allowMissingColumns=True), date(2026, 10, 1))
    row = found.filter("action = 'education'").first()
    assert row.cases > 10_000 and 950 < row.uplift < 1_200 and row.low < row.uplift < row.high < row.low + 200
