"""How likely a line that an account still buys is to lapse soon, learned from the lines' own history.

Every earlier month in which a line was active is an example: how long its last
purchase lay back, in how many recent months it was bought, and whether it had
lapsed ``AHEAD`` months later.  The share of lapses among like examples is the
risk.  Rare combinations lean on all examples with the same time since the last
purchase, and these on the overall share.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldplan.functions.joins import join_on
from fieldplan.functions.numeric import BUYING, LAPSED, SERIES

#: Months after which an active line counts as lapsed or kept.
AHEAD = 3
#: Months over which purchases are counted, and the longest time since the last one that is told apart.
RECENT, LONGEST = 6, 12
#: Examples that the broader share weighs as much as.
WEIGHT = 20.0


def examples(series_months: DataFrame, totals: DataFrame, until: date) -> DataFrame:
    """Active lines by month up to ``until``, with ``idle``, ``bought`` and whether they lapsed, NULL if not known by then."""
    status = totals.groupBy(*SERIES, "month").agg(F.max(F.lower("status")).alias("status"))
    months = join_on(series_months.select(*SERIES, "month", "sales"), status, [*SERIES, "month"]).filter(F.col("month") <= F.lit(until))
    numbered = months.withColumn("_n", F.year("month") * 12 + F.month("month"))
    line = Window.partitionBy(*SERIES).orderBy("_n")
    purchase = F.when(F.col("sales") > 0, F.col("_n"))
    idle = F.col("_n") - F.max(purchase).over(line.rangeBetween(Window.unboundedPreceding, 0))
    lapsed = F.col("status").isin(*(s.lower() for s in LAPSED))
    return numbered.withColumns({
        "idle": F.least(F.coalesce(idle, F.lit(LONGEST)), F.lit(LONGEST)),
        "bought": F.count(purchase).over(line.rangeBetween(1 - RECENT, 0)),
        "lapsed": F.max(lapsed.cast("int")).over(line.rangeBetween(AHEAD, AHEAD)),
    }).filter(F.col("status").isin(*(s.lower() for s in BUYING))).select(*SERIES, "month", "idle", "bought", "lapsed")


def lapse_risk(series_months: DataFrame, totals: DataFrame, month: date) -> DataFrame:
    """``account_id, category, species, risk`` for the lines active in ``month``, learned from rows up to it."""
    seen = examples(series_months, totals, month)
    known = seen.filter("lapsed IS NOT NULL").groupBy("idle", "bought").agg(F.count("*").alias("n"), F.sum("lapsed").alias("k"))
    # The table of combinations has at most (LONGEST + 1) * (RECENT + 1) rows.
    everything, same_idle = Window.partitionBy(), Window.partitionBy("idle")
    share = lambda window, broader: (F.sum("k").over(window) + WEIGHT * broader) / (F.sum("n").over(window) + WEIGHT)
    overall = (F.sum("k").over(everything) + 1) / (F.sum("n").over(everything) + 2)
    by_idle = known.withColumn("_idle", share(same_idle, overall))
    cells = by_idle.select("idle", "bought", ((F.col("k") + WEIGHT * F.col("_idle")) / (F.col("n") + WEIGHT)).alias("_cell"))
    idles = by_idle.groupBy("idle").agg(F.max("_idle").alias("_idle"))
    now = seen.filter(F.col("month") == F.lit(month)).join(cells, ["idle", "bought"], "left").join(idles, "idle", "left")
    return now.select(*SERIES, F.coalesce("_cell", "_idle", F.lit(0.5)).alias("risk"))
