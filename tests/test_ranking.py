"""The range-partitioned ranks equal Spark's window functions, including with a dominant group."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldplan.functions.ranking import cume_dist, group_percentiles, positions, step
from tests.compare import compare, rows_of_spark


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    # Made-up scores: one territory holds most rows, values repeat, some are NULL.
    for i in range(3000):
        territory = "big" if i % 10 else f"t{i % 7}"
        value = None if i % 97 == 0 else float(rng.randint(0, 50))
        rows.append((i, territory, value))
    rows.append((10_000, None, 1.0))
    rows.append((10_001, None, 2.0))
    return spark.createDataFrame(rows, "id bigint, territory string, value double").repartition(6)


def test_positions_match_row_number(skewed):
    scored = skewed.withColumn("value", F.greatest(F.col("value") - 40, F.lit(0.0)))  # most rows tie at zero
    order = [F.col("value").desc(), F.col("id").asc()]
    expected = scored.withColumn("pos", F.row_number().over(Window.partitionBy("territory").orderBy(*order)))
    got = positions(scored, ["territory"], "value", order, "pos", tie_id="id").select(*expected.columns)
    assert compare(rows_of_spark(got), rows_of_spark(expected)) is None


def test_cume_dist_matches_window(skewed):
    w = Window.partitionBy("territory").orderBy(F.col("value").asc_nulls_last())
    expected = skewed.withColumn("cd", F.cume_dist().over(w))
    got = cume_dist(skewed, ["territory"], {"value": "cd"}).select(*expected.columns)
    assert compare(rows_of_spark(got), rows_of_spark(expected)) is None


def test_cume_dist_of_several_values_moves_other_columns_once(skewed):
    rows = skewed.withColumns({"half": F.floor(F.col("value") / 2), "sign": F.signum("value"), "note": F.array("id")})
    values = {"value": "a", "half": "b", "sign": "c"}
    placed = cume_dist(rows, ["territory"], values)
    over = {c: F.cume_dist().over(Window.partitionBy("territory").orderBy(F.col(c).asc_nulls_last())) for c in values}
    expected = rows.withColumns({out: over[c] for c, out in values.items()})
    assert compare(rows_of_spark(placed.drop("note")), rows_of_spark(expected.drop("note"))) is None
    mentions = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("note#")
    assert mentions(placed) == mentions(cume_dist(rows, ["territory"], {"value": "a"}))


def test_percentiles_match_spark(skewed):
    ps = [0.0, 0.25, 0.33, 0.5, 0.9, 0.95, 0.97, 1.0]
    expected = {r.territory: r.p for r in skewed.groupBy("territory").agg(F.percentile("value", ps).alias("p")).collect()}
    got = {r.territory: r.p for r in group_percentiles(skewed, ["territory"], "value", ps).collect()}
    assert set(got) == {k for k, v in expected.items() if v is not None}
    for k, values in got.items():
        assert values == pytest.approx(expected[k], rel=1e-12, abs=1e-12)


def test_steps_never_fall_as_values_grow(spark):
    values = [-1e300, -5.0, -1.0, -1e-300, 0.0, 5e-324, 0.3, 1.0, 1.001, 2.0, 1e308]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", step(F.col("v")).alias("s")).collect()
    steps = [r.s for r in sorted(rows, key=lambda r: r.v)]
    assert steps == sorted(steps)
    assert len({r.s for r in rows if r.v == 0}) == 1


def test_rows_of_one_value_are_dealt_over_many_tasks(spark):
    rows = spark.range(20_000).selectExpr("id", "'big' AS territory", "IF(id % 50 = 0, id, 0) * 1.0D AS value")
    order = [F.col("value").desc(), F.col("id").asc()]
    placed = positions(rows, ["territory"], "value", order, "pos", tie_id="id")
    largest = placed.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 10_000


def test_rows_are_shuffled_once_for_their_position(spark, skewed):
    bound = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        placed = positions(skewed, ["territory"], "value", [F.col("value").desc(), F.col("id").asc()], "pos", tie_id="id")
        plan = placed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", bound)
    # The rows once; the rows of each step when they are counted, summed up and joined.
    assert plan.count("Exchange hashpartitioning") == 4
