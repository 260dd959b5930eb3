"""Visits, rules, look-alikes, identities, level changes, forecasts and alerts against plain versions on small inputs."""

from __future__ import annotations

import glob
import itertools
import math
import os
import random
import shutil
from collections import Counter, defaultdict
from datetime import date, datetime, timezone
from decimal import Decimal
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldplan.functions.numeric import add_months
from fieldplan.operators import alerts, demand, identities, lookalikes, next_lines, opportunity, visits
from fieldplan.plans import jobs
from fieldplan.plans.run import PlanRun
from fieldplan.session import fresh_path
from fieldplan.sources.tables import exact_measures, read_table


# Visits ------------------------------------------------------------------------

def greatest_total(candidates: list[tuple], weeks: int, per_week: int) -> float:
    """The best of all schedules, account by account."""
    options = defaultdict(list)
    for account, territory, score, first in candidates:
        options[account] += [((territory, week), score) for week in range(first, weeks + 1)]
    accounts = sorted(options)

    @cache
    def best(i: int, used: tuple) -> float:
        if i == len(accounts):
            return 0.0
        return max([best(i + 1, used)] + [
            score + best(i + 1, tuple(sorted((*used, place)))) for place, score in options[accounts[i]] if used.count(place) < per_week
        ])

    return best(0, ())


@pytest.mark.parametrize("seed", range(6))
def test_visits_are_worth_the_most(spark, seed):
    rng, weeks, per_week = random.Random(seed), 2, 1 + seed % 2
    rows = [(account, territory, float(rng.randint(1, 20)), rng.randint(1, weeks))
            for account in range(8) for territory in rng.sample(["north", "south"], rng.choice([1, 1, 2]))]
    table = spark.createDataFrame(rows, "account_id long, territory string, visit_score double, first_week int")
    mondays = visits.following_mondays(date(2026, 11, 4))
    assert mondays == [date(2026, 11, day) for day in (9, 16, 23, 30)]
    planned = visits.schedule_visits(visits.choose_visits(table, weeks, per_week), mondays[:weeks], per_week).collect()
    first = {(a, t): f for a, t, _, f in rows}
    taken = Counter((r.territory, mondays.index(r.week) + 1) for r in planned)
    assert len({r.account_id for r in planned}) == len(planned) and max(taken.values()) <= per_week
    for r in planned:
        week = mondays.index(r.week) + 1
        assert first[r.account_id, r.territory] <= week
        assert all(taken[r.territory, earlier] == per_week for earlier in range(first[r.account_id, r.territory], week))
    assert sum(r.visit_score for r in planned) >= 0.95 * greatest_total(rows, weeks, per_week)


# Purchases ---------------------------------------------------------------------

def test_suggested_lines_follow_from_the_best_rule(spark):
    rng = random.Random(5)
    lines = [("Renal", "Canine"), ("Renal", "Feline"), ("Skin", "Canine"), ("Skin", "Feline"), ("Joint", "Canine")]
    owned = {a: {line for i, line in enumerate(lines) if rng.random() < 0.75 - 0.12 * i} for a in range(60)}
    rows = [(a, *line, date(2026, 1, 1), Decimal(5)) for a, own in owned.items() for line in own]
    rows += [(0, "Heart", "Canine", date(2026, 1, 1), Decimal(-5)), (1, "Heart", None, date(2026, 1, 1), Decimal(9))]
    table = spark.createDataFrame(rows, "account_id long, category string, species string, month date, sales decimal(38,6)")
    buyers = [own for own in owned.values() if own]
    count = lambda wanted: sum(wanted <= own for own in buyers)
    expected = {}
    for account, own in owned.items():
        for line in set(lines) - own:
            rules = [(count({*x, line}) / count(set(x)), count({*x, line}) / len(buyers)) for n in range(1, len(own) + 1) for x in itertools.combinations(own, n)
                     if count({*x, line}) >= max(10, 0.05 * len(buyers)) and 2 * count({*x, line}) >= count(set(x))]
            if rules:
                expected[(account, *line)] = max(rules)
    found = next_lines.next_line_rules(table).collect()
    assert {(r.account_id, r.category, r.species): (r.confidence, r.support) for r in found} == expected and expected
    for r in found:
        because = {tuple(b.split(" / ")) for b in r.because}
        assert because <= owned[r.account_id] and count(because | {(r.category, r.species)}) / count(because) == r.confidence


def test_lookalikes_are_nearly_all_found(spark):
    """Small blocks, so that neighbours must be found through several codes."""
    rng = np.random.default_rng(6)
    kinds = rng.gamma(0.5, 1, (40, 12))
    matrix = kinds[rng.integers(0, 40, 1_500)] * rng.gamma(4, 0.25, (1_500, 12)) * (rng.random((1_500, 12)) < 0.8)
    matrix[:200] = 0
    matrix[:200, 3] = rng.random(200) + 1  # very many accounts that buy one line alone
    rows = [(i, f"c{j}", None if j % 2 else "Canine", float(v)) for i, own in enumerate(matrix) for j, v in enumerate(own)]
    table = spark.createDataFrame(rows, "account_id long, category string, species string, avg_sales double")
    held = np.flatnonzero(matrix.any(axis=1))
    units = matrix[held] / np.linalg.norm(matrix[held], axis=1, keepdims=True)
    alike = units @ units.T
    np.fill_diagonal(alike, -1)
    tenth = dict(zip(held.tolist(), np.sort(alike, axis=1)[:, -10]))
    place = {a: i for i, a in enumerate(held.tolist())}
    found = lookalikes.lookalike_accounts(table, block=128).collect()
    ranks = defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        assert r.similarity == pytest.approx(alike[place[r.account_id], place[r.lookalike_id]], abs=1e-9)
        ranks[r.account_id].append((-r.similarity, r.lookalike_id))
    assert all(own == sorted(set(own)) and len(own) <= 10 for own in ranks.values())
    right = sum(r.similarity >= tenth[r.account_id] - 1e-9 for r in found)
    assert right >= 0.9 * 10 * len(held)


# Names -------------------------------------------------------------------------

def near(a: str, b: str) -> bool:
    """At most one character inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    return len(b) - len(a) < 2 and any(a[:i] + a[i + len(a) - len(b) + 1:] == b[:i] + b[i + 1:] for i in range(len(b)))


def test_identities_link_accounts_with_nearly_the_same_name(spark):
    assert identities.plain_name("  Clínica  GROß (Old Name) ") == identities.plain_name("clínica gross")
    rng = random.Random(7)
    rows = [(a, rng.choice(["T1", "T2"]), "".join(rng.choices("abc", k=rng.randint(3, 6)))) for a in range(150)]
    rows += [(a, "T1", "".join(rng.choices("abc", k=5))) for a in range(0, 30, 3)] + [(900, "T1", " (old name)"), (901, "T1", ""), (902, "T1", None), rows[0]]
    parent = {a: a for a, *_ in rows}

    def root(a: int) -> int:
        return a if parent[a] == a else root(parent[a])

    for (a, t, x), (b, u, y) in itertools.combinations([r for r in rows if r[0] < 900], 2):
        if t == u and near(x, y):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = identities.account_identities(spark.createDataFrame(rows, "account_id long, territory_code string, account_name string")).collect()
    sizes = Counter(map(root, parent))
    assert {r.account_id: (r.identity, r.accounts) for r in found} == {a: (root(a), sizes[root(a)]) for a in parent}


# Demand ------------------------------------------------------------------------

def test_stretches_equal_the_best_of_all_cuts():
    rng = random.Random(8)
    assert demand.stretches([5]) == demand.stretches([5] * 9) == [0]
    assert demand.stretches([100] * 12 + [900] * 12) == [0, 12]
    for _ in range(150):
        values = [rng.randint(0, 6) * 10 for _ in range(rng.randint(2, 9))]
        n = len(values)
        swing = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1))

        def cost(begins: tuple) -> float:
            parts = [values[a:b] for a, b in zip(begins, [*begins[1:], n])]
            return sum(sum(v * v for v in p) - sum(p) ** 2 / len(p) for p in parts) + 3 * swing * math.log(n) * len(parts)

        cuts = [(0, *rest) for k in range(n) for rest in itertools.combinations(range(1, n), k)]
        least = min(map(cost, cuts))
        assert tuple(demand.stretches(values)) == min((c for c in cuts if cost(c) < least + 1e-6), key=lambda c: (len(c), c))


def test_forecast_beats_the_trailing_average(spark, data_root):
    """Three months are held out; the chance of a purchase must be right on average."""
    run = PlanRun(spark, f"{data_root}/sf0.1", jobs.RUN_DATE)
    since = add_months(run.as_of, -3)
    known = run.series_months.filter(F.col("month") <= F.lit(since))
    keys = ["account_id", "category", "species"]
    later = run.series_months.filter(F.col("month") > F.lit(since)).groupBy(*keys).agg(
        (F.sum("sales").cast("double") / 3).alias("sales"), F.count(F.when(F.col("sales") > 0, 1)).alias("bought"))
    table = demand.intermittent_forecast(known, since)
    for other in (later, opportunity.trailing_average(known, since)):
        renamed = other.withColumnsRenamed({k: f"_{k}" for k in keys})
        table = table.join(renamed, F.expr(" AND ".join(f"{k} <=> _{k}" for k in keys)), "left").drop(*(f"_{k}" for k in keys))
    table = table.fillna(0).agg(
        F.count("*"), F.avg(F.abs(F.col("forecast_sales") - F.col("sales"))), F.avg(F.abs(F.col("avg_sales") - F.col("sales"))),
        F.avg("buy_chance"), F.avg(F.col("bought") / 3), F.min("forecast_sales"))
    n, error, plain_error, chance, bought, least = table.first()
    assert n > 10_000 and error < 0.98 * plain_error and abs(chance - bought) < 0.05 and least >= 0


def test_reconciled_forecasts_add_up_and_are_nearest(spark, data_root):
    run = PlanRun(spark, f"{data_root}/odd", jobs.RUN_DATE)
    rows = demand.forecast_reconciliation(run.series_months, run.table("action_summary"), run.as_of).toPandas()
    assert (rows["forecast"] >= 0).all() and (rows["forecast"][rows["base"] == 0] == 0).all()
    level = {name: part for name, part in rows.groupby("level")}
    by_account = level["account"].set_index("account_id")["forecast"]
    assert level["line"].groupby("account_id")["forecast"].sum().sub(by_account).abs().max() < 1e-6
    by_territory = level["territory"].set_index("territory", drop=True)["forecast"]
    assert level["account"].groupby("territory", dropna=False)["forecast"].sum().sub(by_territory).abs().max() < 1e-6
    # At the least sum, no line can be moved for the better: the changes' slopes along each branch add up to nothing.
    slope = lambda part: (part["forecast"] - part["base"]) / part["base"]
    lines = level["line"][level["line"]["forecast"] > 0].copy()
    accounts, territories = level["account"].set_index("account_id"), level["territory"].set_index("territory")
    lines["total"] = slope(lines) + lines["account_id"].map(slope(accounts)) + slope(territories).reindex(lines["territory"]).to_numpy()
    assert lines["total"].abs().max() < 1e-6


# Alerts ------------------------------------------------------------------------

def test_alerts_do_not_depend_on_how_rows_arrive(spark, data_root):
    """Rows in any order and number of files, files offered again, and a watch that goes on after an end."""
    spine = read_table(spark, f"{data_root}/odd", "sales_spine")
    whole = alerts.judged_months(alerts.in_time(exact_measures(spine))).filter("usual > 0 AND sales < 0.5 * usual")
    expected = {tuple(r) for r in whole.select("account_id", "month", "sales", "usual").collect()}
    source, path = fresh_path(spark, "arriving").removeprefix("file:"), fresh_path(spark, "watch")
    spine.orderBy(F.xxhash64("month", "account_id")).repartition(3).write.parquet(source)
    alerts.watch_sales(spark, source, path)
    assert len(glob.glob(f"{path.removeprefix('file:')}/judged/batch=*")) == 1  # files that wait together are judged together
    found = lambda: {tuple(r) for r in alerts.standing_alerts(spark, path).collect()}
    assert found() == expected and expected
    late = datetime(2030, 1, 1, tzinfo=timezone.utc)
    spine.limit(500).withColumn("loaded_at", F.lit(late)).coalesce(1).write.mode("append").parquet(source)
    again = next(name for name in sorted(os.listdir(source)) if name.startswith("part"))
    shutil.copy(f"{source}/{again}", f"{source}/again-{again}")
    alerts.watch_sales(spark, source, path)
    assert found() == expected
    assert alerts.standing_alerts(spark, fresh_path(spark, "none")).isEmpty()
