"""Putting a month's field visits on weeks.

A territory has room for a few visits in each week, and an account may be
visited from a certain week on.  So the accounts that can only be visited late
compete for the last weeks alone, and so on forward.  Cutting each of these
nested groups to its room, the latest first, leaves the set with the greatest
total score that fits.

An account may be a candidate in several territories.  These then bid for it in
an auction.  A territory picks its best set at the present prices; an account that
another territory holds costs it one raise more.  Whoever picks it all the same
becomes its holder at that price, until nobody bids any more.  The result misses
the greatest total by one raise for each shared account at most, so the fewer
visits are disputed, the larger raises may be and the sooner it ends.  Only shared
accounts, and the others that fit without them, take part, so rounds are small.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldplan.session import stored

VISITS_PER_WEEK = 5
#: Part of the greatest total that the auction may miss, and the largest raise as a part of an account's score.
MISS, MOST_RAISE = 0.04, 0.5
PAIR = ["account_id", "territory"]


def following_mondays(day: date) -> list[date]:
    """The Mondays after ``day`` in its month."""
    first = day + timedelta(days=7 - day.weekday())
    return [m for m in (first + timedelta(weeks=i) for i in range(5)) if (m.year, m.month) == (day.year, day.month)]


def visit_candidates(rollup: DataFrame, run_date: date, factor: Decimal) -> DataFrame:
    """``account_id, territory, visit_score, first_week``: the first week (from 1) in which a visit is due."""
    accounts = rollup.groupBy(*PAIR).agg(*(F.max(c).alias(c) for c in ("visit_score", "days_since_visit", "visit_every_days")))
    due = F.lit(None).cast("int")
    for week, monday in reversed(list(enumerate(following_mondays(run_date), 1))):
        passed = F.col("days_since_visit") + (monday - run_date).days
        due = F.when(passed >= F.lit(factor) * F.col("visit_every_days"), F.lit(week)).otherwise(due)
    return accounts.filter("visit_score > 0").select(*PAIR, "visit_score", due.alias("first_week")).filter("first_week IS NOT NULL")


def best_that_fit(candidates: DataFrame, weeks: int, per_week: int, worth: str = "visit_score") -> DataFrame:
    """Each territory's candidates with the greatest total ``worth`` for which there is room."""
    order = Window.partitionBy("territory").orderBy(F.col(worth).desc(), "account_id")
    chosen = None
    for week in range(weeks, 0, -1):
        joining = candidates.filter(F.col("first_week") == week)
        chosen = joining if chosen is None else chosen.unionByName(joining)
        room = per_week * (weeks - week + 1)
        chosen = chosen.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= room).drop("_place")
    return chosen


def choose_visits(candidates: DataFrame, weeks: int, per_week: int = VISITS_PER_WEEK) -> DataFrame:
    """The candidates to visit, each account in one territory."""
    accounts = candidates.groupBy("account_id").agg(F.count("*").alias("territories"), F.max("visit_score").alias("most"))
    known = stored(candidates.join(accounts, "account_id"), "visit_candidates")
    alone = best_that_fit(known.filter("territories = 1"), weeks, per_week)
    pool = stored(alone.unionByName(known.filter("territories > 1")), "visit_pool")
    held = candidates.sparkSession.createDataFrame([], "account_id long, holder string, price double")
    part = MISS
    while True:
        foreign = F.when(F.col("holder") != F.col("territory"), part * F.col("most")).otherwise(0.0)
        offers = pool.join(held, "account_id", "left").withColumn("cost", F.coalesce("price", F.lit(0.0)) + foreign)
        picked = best_that_fit(offers.withColumn("worth", F.col("visit_score") - F.col("cost")).filter("worth > 0"), weeks, per_week, "worth")
        picked = stored(picked, "picked_visits")
        bids = picked.filter("territories > 1 AND NOT territory <=> holder")
        if bids.isEmpty():
            return picked.select(*PAIR, "visit_score", "first_week")
        if part == MISS:
            shared = F.sum(F.when(F.col("territories") > 1, F.col("visit_score")))
            part = picked.agg(F.greatest(F.lit(MISS), F.least(F.lit(MOST_RAISE), MISS * (F.sum("visit_score") - shared) / shared))).first()[0]
        best = bids.groupBy("account_id").agg(F.max_by(F.struct("territory", "cost"), F.struct("worth", "territory")).alias("_"))
        best = best.select("account_id", F.col("_.territory").alias("holder"), F.col("_.cost").alias("price"))
        held = stored(held.join(best, "account_id", "left_anti").unionByName(best), "held_visits")


def schedule_visits(chosen: DataFrame, mondays: list[date], per_week: int = VISITS_PER_WEEK) -> DataFrame:
    """Put each visit on the first week that it is due and has room, the highest scores first.

    Visits are numbered in the order in which they become due.  A visit's slot
    follows the one before it, but is never earlier than its own first week.
    """
    order = Window.partitionBy("territory").orderBy("first_week", F.col("visit_score").desc(), "account_id")
    numbered = chosen.withColumn("_n", F.row_number().over(order))
    waits = F.max((F.col("first_week") - 1) * per_week + 1 - F.col("_n")).over(order)
    week = F.floor((F.col("_n") + waits - 1) / per_week).cast("int")
    return numbered.select(*PAIR, F.get(F.array(*map(F.lit, mondays)), week).alias("week"), "visit_score")


def visit_schedule(rollup: DataFrame, run_date: date, factor: Decimal, per_week: int = VISITS_PER_WEEK) -> DataFrame:
    """One row per visit: ``account_id, territory, week, visit_score``."""
    mondays = following_mondays(run_date)
    candidates = stored(visit_candidates(rollup, run_date, factor), "visit_candidates")
    return schedule_visits(choose_visits(candidates, len(mondays), per_week), mondays, per_week)
