"""Ledger, earlier segmentations, outcomes, payoffs, lapse risks, archives and CSV extracts."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fieldplan.functions.joins import join_on
from fieldplan.functions.numeric import LAPSED, SERIES
from fieldplan.operators import history, ledger
from fieldplan.plans import jobs
from fieldplan.plans.run import PlanRun
from fieldplan.sources import sinks
from fieldplan.sources.tables import ACCOUNT_DIRECTORY, PRIOR_POOL, read_csv
from tests.compare import compare, rows_of_spark
from tests.conftest import spine_row


def arrived(row: tuple, *when: int) -> tuple:
    return (*row[:-1], datetime(*when, tzinfo=timezone.utc))


def test_ledger_merges_each_load_once_and_in_order(spark, make_spine):
    jan, feb = date(2026, 1, 1), date(2026, 2, 1)
    spine = make_spine([
        arrived(spine_row(1, jan, sales="5", species=None), 2026, 2, 3),
        arrived(spine_row(1, jan, sales="-5", species=None), 2026, 3, 31, 23, 59),
        arrived(spine_row(1, feb, sales="7"), 2026, 3, 1),
    ])
    path = str(Path(tempfile.mkdtemp()) / "ledger")
    assert ledger.loads_of(spine) == [date(2026, 2, 1), date(2026, 3, 1)]
    assert ledger.merge_load(spine, path, date(2026, 2, 1))
    assert not ledger.merge_load(spine, path, date(2026, 2, 1))
    assert [(int(r.sales), r.restated) for r in ledger.read_ledger(spark, path).collect()] == [(5, False)]
    assert ledger.merge_load(spine, path, date(2026, 3, 1))
    rows = {r.month: (int(r.sales), int(r.first_sales), r.restated) for r in ledger.read_ledger(spark, path).collect()}
    assert rows == {jan: (0, 5, True), feb: (7, 7, False)}
    with pytest.raises(ValueError):
        ledger.merge_load(spine, path, date(2026, 1, 1))


def test_a_month_without_a_load_leaves_no_gap(spark, make_spine):
    """Loads of February and April: offering them a second time changes nothing."""
    spine = make_spine([arrived(spine_row(1, date(2026, 1, 1), sales="5"), 2026, month, 3) for month in (2, 4)])
    path = str(Path(tempfile.mkdtemp()) / "ledger")
    for merged in (True, False):
        assert [ledger.merge_load(spine, path, load) for load in ledger.loads_of(spine)] == [merged, merged]
    assert int(ledger.read_ledger(spark, path).first().sales) == 10


def test_a_load_whose_write_broke_off_is_written_anew(spark, make_spine):
    spine = make_spine([arrived(spine_row(1, date(2026, 1, 1), sales="5"), 2026, month, 3) for month in (2, 3)])
    path = Path(tempfile.mkdtemp()) / "ledger"
    for load in ledger.loads_of(spine):
        ledger.merge_load(spine, str(path), load)
    (path / "load=2026-03-01" / "_SUCCESS").unlink()
    assert int(ledger.read_ledger(spark, str(path)).first().sales) == 5
    assert [ledger.merge_load(spine, str(path), load) for load in ledger.loads_of(spine)] == [False, True]
    assert int(ledger.read_ledger(spark, str(path)).first().sales) == 10


def test_a_segmentation_knows_only_what_was_loaded_before_it(make_spine):
    days = [date(2026, 1, 7), date(2026, 2, 7)]
    month = date(2025, 12, 1)
    spine = make_spine([arrived(spine_row(a, month), *when) for a, when in
                        ((1, (2026, 1, 6, 23, 59)), (2, (2026, 1, 7)), (3, (2026, 2, 7)))])
    assert {r.account_id: r.known_to for r in history.known_rows(spine, days).collect()} == {1: 0, 2: 1}


def test_an_account_moves_only_from_the_month_before(spark):
    rows = [(date(2026, m, 7), 1, "A", size, None) for m, size in ((1, "Small"), (2, "Small"), (3, "Large"), (5, "Small"))]
    runs = spark.createDataFrame(rows, "run_date date, account_id long, tier string, sales_size string, sales_band string")
    moves = {r.run_date.month: (r.previous_size, r.moved) for r in history.segment_moves(runs).collect()}
    assert moves == {1: (None, False), 2: ("Small", False), 3: ("Small", True), 5: (None, False)}


def test_the_last_of_the_earlier_segmentations_is_the_present_one(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    now = PlanRun(spark, data_dir, date(2026, 11, 7))
    last = jobs.segment_history(spark, data_dir).filter("run_date = DATE'2026-11-07'").select("account_id", "tier", "sales_size", "sales_band")
    assert compare(rows_of_spark(last), rows_of_spark(now.banded.select(*last.columns))) is None


def test_later_months_change_nothing_but_what_came_after(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    now = PlanRun(spark, data_dir, jobs.RUN_DATE)
    later = F.col("month").between(F.lit(date(2026, 5, 1)), F.lit(date(2026, 9, 1)))
    altered = now.table("sales_spine").withColumn("sales", F.when(later, F.lit(1)).otherwise(F.col("sales")).cast("decimal(18,2)"))
    other = PlanRun(spark, data_dir, jobs.RUN_DATE, tables={"sales_spine": altered})
    results = [jobs.opportunity_backtest(spark, data_dir, run) for run in (now, other)]
    assert compare(*(rows_of_spark(r.drop("sales_after")) for r in results)) is None
    assert compare(*map(rows_of_spark, results)) is not None


def test_lines_that_lapsed_had_the_higher_risk(spark, data_root):
    run = PlanRun(spark, f"{data_root}/sf0.01", jobs.RUN_DATE)
    status = jobs.status_at_month(spark, run.data_dir, run).withColumn("lapsed", F.lower("status").isin(*(s.lower() for s in LAPSED)))
    rows = join_on(jobs.lapse_risk(spark, run.data_dir, run), status, SERIES).select("risk", "lapsed").collect()
    lost, kept = ([r.risk for r in rows if r.lapsed == flag] for flag in (True, False))
    higher = sum((a > b) + (a == b) / 2 for a in lost for b in kept)
    assert len(lost) >= 20 and higher >= 0.85 * len(lost) * len(kept)


def test_an_archive_is_refused_or_replaced(spark):
    path = str(Path(tempfile.mkdtemp()) / "run")
    stages = lambda n: lambda: {"one": spark.range(n), "two": spark.range(2 * n)}
    sinks.archive_run(spark, stages(3), path, jobs.RUN_DATE)
    with pytest.raises(FileExistsError):
        sinks.archive_run(spark, stages(1), path, jobs.RUN_DATE)
    assert spark.read.parquet(f"{path}/two").count() == 6
    manifest = sinks.archive_run(spark, stages(2), path, jobs.RUN_DATE, overwrite=True)
    assert {r.stage: r.rows for r in manifest.collect()} == {"one": 2, "two": 4}
    assert spark.read.parquet(f"{path}/two").count() == 4
    broken = lambda: {"one": spark.range(1), "two": spark.range(1).select(F.raise_error(F.lit("made up")).alias("id"))}
    with pytest.raises(Exception, match="made up"):
        sinks.archive_run(spark, broken, path, jobs.RUN_DATE, overwrite=True)
    assert spark.read.parquet(f"{path}/manifest").count() == 0
    with pytest.raises(ValueError):
        PlanRun(spark, path, None)


def test_csv_rows_are_left_out_whatever_columns_are_read(spark):
    folder = Path(tempfile.mkdtemp())
    # Made up for the test: the second row holds text where a number belongs.
    (folder / "pool.csv").write_text("account_id,in_sample_pool_recently,in_education_pool_recently\n1,1,0\n2,n/a,1\n3,0,\n")
    pool = read_csv(spark, str(folder / "pool.csv"), PRIOR_POOL)
    assert pool.count() == pool.select("account_id").count() == len(pool.collect()) == len(pool.select("in_education_pool_recently").collect()) == 2
    (folder / "names.csv").write_text(
        'account_id,account_name,territory_code,district_name,region_name,rep_name\n1," A ""b"", c\nd é",,"",x, y \n', encoding="utf-8")
    assert tuple(read_csv(spark, str(folder / "names.csv"), ACCOUNT_DIRECTORY).first()) == (1, ' A "b", c\nd é', None, "", "x", " y ")


def test_report_territories_are_codes_beside_descriptions(spark, data_root):
    data_dir = f"{data_root}/odd"
    run = PlanRun(spark, data_dir, jobs.RUN_DATE)
    columns = ["clinic_id", "clinic_territory", "clinic_sales_rep_or_tm"]
    found = rows_of_spark(run.report.select(*columns).distinct())
    assert compare(found, rows_of_spark(jobs.report_territory_columns(spark, data_dir, run).select(*columns))) is None
    assert run.recommendations.count() == jobs.line_actions(spark, data_dir, run).count()
