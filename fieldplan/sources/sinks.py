"""Writing stage tables, the exported report and run snapshots."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldplan.operators.report import REPORT_COLUMNS

MANIFEST_SCHEMA = T.StructType([
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("final_rows", T.LongType()),
    T.StructField("models_included", T.IntegerType()),
    T.StructField("note", T.StringType()),
])

STAGE_COUNT = 9


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and column list of each table, as one result table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.lower()).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).alias("column_count"),
            F.lit(", ".join(df.columns)).alias("columns"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def write_stage(df: DataFrame, folder: str, name: str, csv_dump: bool = True) -> str:
    """Store a stage table as Parquet and, optionally, as a header CSV dump (gzip, as text takes many times the room).

    Both replace what a previous run wrote under the same name.
    """
    path = f"{folder.rstrip('/')}/{name}"
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    if csv_dump:
        df.sparkSession.read.parquet(path).write.mode("overwrite").option("header", True).option("compression", "gzip").csv(f"{path}_csv")
    return path


def export_report(report: DataFrame, path: str) -> str:
    """Write the report as header CSV with upper-cased display headers.

    Leading and trailing spaces of values and headers are kept.
    """
    display = dict(REPORT_COLUMNS)
    headers = [display.get(c, c).upper() for c in report.columns]
    (
        report.toDF(*headers)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def snapshot_run(report: DataFrame | None, dest: str, overwrite: bool = False,
                 note: str = "", models_included: int = STAGE_COUNT) -> DataFrame:
    """Freeze a finished report beside a one-row manifest.

    Refuses a missing report, and an existing destination unless ``overwrite``.
    The report rows are stored unchanged under ``dest/report`` and the manifest
    under ``dest/manifest``.
    """
    if report is None:
        raise ValueError("no report to snapshot")
    spark = report.sparkSession
    if path_exists(spark, dest) and not overwrite:
        raise FileExistsError(f"snapshot destination exists: {dest}")
    mode = "overwrite" if overwrite else "errorifexists"
    report.write.mode(mode).parquet(f"{dest}/report")
    final_rows = spark.read.parquet(f"{dest}/report").count()
    manifest = spark.createDataFrame(
        [(datetime.now(timezone.utc), final_rows, models_included, note)], MANIFEST_SCHEMA
    )
    manifest.coalesce(1).write.mode(mode).json(f"{dest}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{dest}/manifest")


def read_snapshot(spark: SparkSession, dest: str) -> tuple[DataFrame, DataFrame]:
    """The frozen report and its manifest."""
    return spark.read.parquet(f"{dest}/report"), spark.read.schema(MANIFEST_SCHEMA).json(f"{dest}/manifest")


def archive_run(spark: SparkSession, stages: Callable[[], dict[str, DataFrame]], dest: str, run_date: date,
                overwrite: bool = False) -> DataFrame:
    """Freeze the stage tables of a run under ``dest`` and return the manifest: ``stage, rows, run_date``.

    An occupied destination is refused before anything is computed, unless
    ``overwrite``: then each table replaces the one of the earlier run.  The
    manifest is emptied first and written last, so an archive whose manifest is
    missing or empty is incomplete.
    """
    if path_exists(spark, dest) and not overwrite:
        raise FileExistsError(f"destination holds a run: {dest}")
    mode = "overwrite" if overwrite else "errorifexists"
    schema = "stage string, rows bigint, run_date date"
    tables, rows = stages(), []
    if overwrite:
        spark.createDataFrame([], schema).write.mode(mode).parquet(f"{dest}/manifest")
    for name, stage in tables.items():
        stage.write.mode(mode).option("compression", "zstd").parquet(f"{dest}/{name}")
        rows.append((name, spark.read.parquet(f"{dest}/{name}").count(), run_date))
    manifest = spark.createDataFrame(rows, schema)
    manifest.coalesce(1).write.mode(mode).parquet(f"{dest}/manifest")
    return spark.read.parquet(f"{dest}/manifest")
