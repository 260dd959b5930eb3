"""Alerts while monthly sales arrive: accounts that buy far less than usual.

The spine is read as a stream of files.  Each batch keeps its rows that came in
time and judges anew the months of the accounts that it holds.  Both go to a
folder named for the batch, so a batch that is repeated after a failure replaces
its own output.  The latest judgement of a month stands.  Rows are counted once
however often they are offered, and their order does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldplan.functions.numeric import exact_sum
from fieldplan.sources.sinks import path_exists
from fieldplan.sources.tables import SALES_SPINE

#: Day of the following month before which a month's sales must have arrived.
CLOSING_DAY = 7
#: Months that tell what is usual, and the part of it below which sales raise an alert.
USUAL_MONTHS, ALERT_PART = 3, 0.5


def in_time(rows: DataFrame) -> DataFrame:
    closes = (F.unix_date(F.add_months("month", 1)) + CLOSING_DAY - 1).cast("long") * 86_400_000_000
    return rows.filter(F.unix_micros("loaded_at") < closes)


def judged_months(rows: DataFrame) -> DataFrame:
    """``account_id, month, sales, usual`` of the months that follow three others without a gap."""
    months = rows.distinct().groupBy("account_id", "month").agg(F.coalesce(exact_sum("sales"), F.lit(0)).cast("decimal(38,6)").alias("sales"))
    number = F.year("month") * 12 + F.month("month")
    before = Window.partitionBy("account_id").orderBy("_n").rangeBetween(-USUAL_MONTHS, -1)
    usual = F.sum("sales").over(before).cast("double") / USUAL_MONTHS
    judged = months.withColumn("_n", number).withColumns({"usual": usual, "_held": F.count("*").over(before)})
    return judged.filter(F.col("_held") == USUAL_MONTHS).select("account_id", "month", "sales", "usual")


def watch_sales(spark: SparkSession, source: str, path: str, files_at_once: int | None = None) -> None:
    """Take in all files of ``source`` that the watch at ``path`` has not seen yet.

    They make one batch unless ``files_at_once`` is given.  Each batch judges its
    accounts by all their rows so far, so many small ones read the early rows again and again.
    """

    def take(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        in_time(batch).repartition("account_id").distinct().write.mode("overwrite").parquet(f"{path}/rows/batch={number}")
        touched = session.read.schema(SALES_SPINE).parquet(f"{path}/rows/batch={number}").select("account_id").distinct()
        rows = session.read.schema(SALES_SPINE).parquet(f"{path}/rows/batch=*")
        judged = judged_months(rows.join(touched, "account_id", "left_semi").repartition("account_id"))
        judged.write.mode("overwrite").parquet(f"{path}/judged/batch={number}")

    limit = {} if files_at_once is None else {"maxFilesPerTrigger": files_at_once}
    stream = spark.readStream.schema(SALES_SPINE).options(**limit).parquet(source)
    query = stream.writeStream.foreachBatch(take).option("checkpointLocation", f"{path}/progress").trigger(availableNow=True).start()
    query.awaitTermination()


def standing_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts of the watch at ``path``: ``account_id, month, sales, usual``."""
    schema = "account_id long, month date, sales decimal(38,6), usual double, batch long"
    if not path_exists(spark, f"{path}/judged"):
        return spark.createDataFrame([], schema).drop("batch")
    judged = spark.read.schema(schema).option("basePath", f"{path}/judged").parquet(f"{path}/judged")
    latest = judged.groupBy("account_id", "month").agg(F.max(F.struct("batch", "sales", "usual")).alias("_"))
    alerts = latest.select("account_id", "month", "_.sales", "_.usual")
    return alerts.filter((F.col("usual") > 0) & (F.col("sales").cast("double") < ALERT_PART * F.col("usual")))
