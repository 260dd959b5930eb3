from __future__ import annotations

import os
import tempfile
from datetime import date
from decimal import Decimal

import pytest

from fieldplan.session import build_session
from fieldplan.sources.tables import SALES_SPINE, exact_measures


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, app="fieldplan-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fieldplan-tests-"))
    yield session
    session.stop()


def spine_row(account_id, month, category="Renal", species="Canine", sales="0", volume="0", status="Active",
              tier="A", streak=None, account_status="Active"):
    """One raw spine row; amounts are decimal text."""
    return (account_id, tier, month, category, species, Decimal(sales), Decimal(volume), Decimal("0"), Decimal("0"),
            account_status, status, streak, None)


@pytest.fixture
def make_spine(spark):
    def build(rows):
        return exact_measures(spark.createDataFrame(rows, SALES_SPINE))
    return build


def months_back(end: date, n: int) -> list[date]:
    """``n`` month starts ending at ``end``, oldest first."""
    out = []
    y, m = end.year, end.month
    for _ in range(n):
        out.append(date(y, m, 1))
        m -= 1
        if m == 0:
            y, m = y - 1, 12
    return out[::-1]
