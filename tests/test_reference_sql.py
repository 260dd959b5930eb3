"""Every query with reference SQL returns the same rows as that SQL run by DuckDB.

Run on the odd-rows tables: NULLs, repeated rows, repeated keys, case variants.
"""

from __future__ import annotations

import pytest

from fieldplan.audit.sql import AUDIT_SQL_DIR
from fieldplan.operators.sql import HERE, reference_sql
from fieldplan.plans import jobs
from fieldplan.plans.run import PlanRun
from tests.compare import compare, duck, rows_of_duck, rows_of_spark

REFERENCE = reference_sql((HERE, AUDIT_SQL_DIR))


@pytest.fixture(scope="module")
def shared_run(spark, data_root):
    return PlanRun(spark, f"{data_root}/odd", jobs.RUN_DATE)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, data_root, shared_run, name):
    data_dir = f"{data_root}/odd"
    df = getattr(jobs, name)(spark, data_dir, run=shared_run)
    cols, expected = rows_of_duck(duck(data_dir), REFERENCE[name])
    assert df.columns == cols
    assert compare(rows_of_spark(df), expected) is None
