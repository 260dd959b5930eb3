"""A ledger of monthly totals per account line, kept up to date load by load.

A load is what arrived in one calendar month (UTC).  Merging it appends its own
totals, one row per series and invoice month, to a stored table partitioned by
load; nothing that was stored before is read or written again.  A partition
counts once Spark has marked it as complete, so a load that is offered twice is
merged once, and one whose write broke off is written anew.  Reading the ledger
adds the complete loads up.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldplan.functions.numeric import SERIES, add_months, exact_sum
from fieldplan.sources.sinks import path_exists


def loads_of(spine: DataFrame) -> list[date]:
    """The calendar months in which rows arrived, in order."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86_400).cast("int"))
    months = spine.filter("loaded_at IS NOT NULL").select(F.trunc(day, "month").alias("load")).distinct()
    return sorted(r.load for r in months.collect())


def merged_loads(spark: SparkSession, ledger: str) -> set[date]:
    """The loads that the stored ledger holds in full."""
    if not path_exists(spark, ledger):
        return set()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(hadoop)]
    loads = {name.removeprefix("load=") for name in names if name.startswith("load=")}
    return {date.fromisoformat(load) for load in loads if path_exists(spark, f"{ledger}/load={load}/_SUCCESS")}


def merge_load(spine: DataFrame, ledger: str, load: date) -> bool:
    """Append one load's totals to the ledger; False if it is there already.

    Loads arrive in order: one that is older than the latest merged load, but was never merged, is an error.
    """
    merged = merged_loads(spine.sparkSession, ledger)
    if load in merged:
        return False
    if merged and load < max(merged):
        raise ValueError(f"load {load} comes after {max(merged)} was merged")
    start, end = (F.lit(datetime(d.year, d.month, 1, tzinfo=timezone.utc)) for d in (load, add_months(load, 1)))
    arrived = spine.filter((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))
    totals = arrived.groupBy(*SERIES, "month").agg(
        exact_sum("sales").alias("sales"), exact_sum("volume").alias("volume"), F.max("loaded_at").alias("last_loaded_at"),
    )
    totals.write.mode("overwrite").parquet(f"{ledger}/load={load}")
    return True


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Totals per series and month, what the first load said, and whether a later one restated it."""
    complete = F.col("load").cast("date").isin(*merged_loads(spark, ledger))
    return spark.read.parquet(ledger).filter(complete).groupBy(*SERIES, "month").agg(
        F.sum("sales").cast("decimal(38,6)").alias("sales"),
        F.sum("volume").cast("decimal(38,6)").alias("volume"),
        F.min(F.struct("load", "sales")).getField("sales").alias("first_sales"),
        (F.count("*") > 1).alias("restated"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
