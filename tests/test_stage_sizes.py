"""Large stages are cut by the number of their rows, and territory totals reach the lines without a shuffle."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from fieldplan import session
from fieldplan.operators.actions import education_allocation
from fieldplan.plans.run import PlanRun
from tests.conftest import spine_row


def test_stages_of_every_line_and_month_get_more_tasks_as_rows_grow(spark, make_spine, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10, raising=False)
    spine = make_spine([spine_row(i, date(2026, 10, 1), sales="5") for i in range(200)])
    run = PlanRun(spark, "", date(2026, 11, 4), tables={"sales_spine": spine})
    assert run.series_months.groupBy("account_id").count().rdd.getNumPartitions() == 20
    assert run.series_months.agg(F.sum("sales")).first()[0] == 1000


def test_quotas_reach_the_lines_without_a_shuffle(spark):
    lines = spark.range(50).selectExpr("id AS account_id", "'Renal' AS category", "'Canine' AS species", "'A' AS tier",
                                       "IF(id % 2 = 0, 'north', NULL) AS territory", "id * 1.0D AS education_score")
    bound = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        allocated = education_allocation(lines)
        plan = allocated._jdf.queryExecution().executedPlan().toString()
        chosen = {r.territory: r["count"] for r in allocated.filter("selected").groupBy("territory").count().collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", bound)
    assert "BroadcastHashJoin" in plan
    assert chosen == {"north": 5, None: 5}
