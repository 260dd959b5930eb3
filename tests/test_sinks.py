"""Round trips of the readers and writers through fresh folders."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from fieldplan.audit import changed_rows, diff_columns, diff_keys
from fieldplan.operators.report import REPORT_COLUMNS
from fieldplan.plans import jobs
from fieldplan.sources import sinks
from fieldplan.sources.tables import PRIOR_POOL, SALES_SPINE, read_source, read_table


def test_csv_source_skips_bad_rows_and_keeps_bom_headers(spark):
    folder = Path(tempfile.mkdtemp(prefix="csv-"))
    path = folder / "pool.csv"
    path.write_text("﻿account_id,in_sample_pool_recently,in_education_pool_recently\n"
                    "1,1,0\n"
                    "\"2\",0,1\n"
                    "not-a-number,1,1\n", encoding="utf-8")
    rows = read_source(spark, str(path), PRIOR_POOL).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 1, 0), (2, 0, 1)]


def test_missing_input_is_an_error(spark):
    with pytest.raises(AnalysisException):
        read_source(spark, str(Path(tempfile.mkdtemp()) / "absent.parquet"), SALES_SPINE).collect()


def test_write_stage_replaces_the_previous_run(spark):
    folder = tempfile.mkdtemp(prefix="stage-")
    sinks.write_stage(spark.range(5), folder, "t")
    sinks.write_stage(spark.range(3), folder, "t")
    assert spark.read.parquet(f"{folder}/t").count() == 3
    assert spark.read.option("header", True).csv(f"{folder}/t_csv").count() == 3
    assert list(Path(folder, "t_csv").glob("part-*.csv.gz")) and not list(Path(folder, "t_csv").glob("part-*.csv"))


def test_export_upper_cases_headers_and_keeps_leading_space(spark, data_root):
    report = read_table(spark, f"{data_root}/sf0.001", "production_report")
    path = sinks.export_report(report, str(Path(tempfile.mkdtemp()) / "out"))
    header = next(Path(path).glob("part-*.csv")).read_text(encoding="utf-8").splitlines()[0]
    names = header.split(",")
    assert names == [display.upper() for _, display in REPORT_COLUMNS]
    assert " CLINIC TERRITORY" in names


def test_snapshot_round_trip_and_refusals(spark, data_root):
    report = read_table(spark, f"{data_root}/sf0.001", "production_report")
    dest = str(Path(tempfile.mkdtemp()) / "snap")
    manifest = sinks.snapshot_run(report, dest, note="test").first()
    assert manifest.final_rows == report.count() and manifest.models_included == 9
    stored, _ = sinks.read_snapshot(spark, dest)
    assert diff_keys(report, stored).first().added == 0
    assert sum(r.changed for r in diff_columns(report, stored).collect()) == 0
    with pytest.raises(FileExistsError):
        sinks.snapshot_run(report, dest)
    with pytest.raises(ValueError):
        sinks.snapshot_run(None, dest + "-other")
    sinks.snapshot_run(report, dest, overwrite=True)


def test_table_profile_counts_every_input(spark, data_root):
    rows = {r.table_name: r for r in jobs.table_profile(spark, f"{data_root}/sf0.001").collect()}
    assert set(rows) == {"sales_spine", "field_activity", "action_summary", "account_directory", "prior_pool",
                         "production_report"}
    assert rows["production_report"].column_count == 29


def test_table_profile_lists_columns_as_stored(spark, data_root, monkeypatch):
    folder = tempfile.mkdtemp(prefix="profile-")
    spark.createDataFrame([(1, 0, "x")], "account_id long, ` in pool` int, Extra string").write.parquet(f"{folder}/prior_pool.parquet")
    monkeypatch.setattr(jobs, "INPUT_TABLES", ("prior_pool",))
    assert jobs.table_profile(spark, folder).first().columns == "account_id,  in pool, Extra"


def test_jobs_write_where_they_are_told(spark, data_root):
    folder, data_dir = Path(tempfile.mkdtemp(prefix="told-")), f"{data_root}/sf0.001"
    jobs.run_snapshot(spark, data_dir, path=str(folder / "snapshot"))
    with pytest.raises(FileExistsError):
        jobs.run_snapshot(spark, data_dir, path=str(folder / "snapshot"))
    assert jobs.run_snapshot(spark, data_dir, path=str(folder / "snapshot"), overwrite=True).count() == 1


def test_changed_rows_show_a_pair_that_exists(spark):
    columns = "clinic_id long, disease_category string, species string, cluster string"
    row = lambda cluster: (1, "Renal", "Canine", cluster)
    found = changed_rows(spark.createDataFrame([row("b"), row("a")], columns), spark.createDataFrame([row("a"), row("c")], columns)).collect()
    assert [(r.column_name, r.base_value, r.current_value) for r in found] == [("cluster", "a", "b")]
