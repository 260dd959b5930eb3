"""Spark session settings and the shared work folder.

The planning jobs are plain DataFrame code; these settings only size shuffles
and switch on adaptive execution so that skewed accounts and territories are
split at runtime.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Small dimension tables (cut-offs, peer curves, territory totals) are
    # broadcast only when their measured size stays under this bound.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Rows that a task can group and sort in a few hundred MB, without spilling them to disk.
ROWS_PER_TASK = 500_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "fieldplan") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local session without that setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running planning jobs")
    folder = tempfile.mkdtemp(prefix="fieldplan-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared work folder."""
    base = work_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        local = path[len("file:"):]
        if os.path.exists(local):
            raise FileExistsError(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, so that later steps start from files."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks_for(df: DataFrame) -> int:
    """Tasks for the rows of ``df``: the session's shuffle partitions, or more if those would not fit in memory."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(df.count() / ROWS_PER_TASK))


def dealt_by(df: DataFrame, key: str, tasks: int) -> DataFrame:
    """The rows with those of one ``key`` in one of ``tasks``, as :func:`stored_by` writes them."""
    return df.repartition(tasks, key)


def stored_by(df: DataFrame, key: str, name: str, tasks: int) -> DataFrame:
    """Like :func:`stored`, but in ``tasks`` buckets of ``key``: grouping, windows and joins on it then need no shuffle."""
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex}"
    writer = dealt_by(df, key, tasks).write.bucketBy(tasks, key).option("compression", "zstd")
    writer.option("path", fresh_path(spark, name)).saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # forgets the name; the files stay, as the table is external
    return rows
