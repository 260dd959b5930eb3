"""Join helpers.

Series keys can hold a NULL species and peer keys a NULL size; both are values
of their own, so these joins compare keys with null-safe equality.  Spark still
plans them as hash-partitioned equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL = NULL as a match; keeps the left key columns."""
    renamed = {k: f"__right_{k}" for k in keys}
    r = right.withColumnsRenamed(renamed)
    cond = [left[k].eqNullSafe(r[renamed[k]]) for k in keys]
    return left.join(r, cond, how).drop(*renamed.values())


def join_within(left: DataFrame, right: DataFrame, owner: str, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``owner`` and ``keys``, for owners with few rows each; tables stored by owner are joined where they are.

    Spark deals rows out by every column that a join compares with ``=``.  The
    keys therefore compare with ``<=`` and ``>=``, as structs, in which NULL = NULL
    is a match.  A NULL owner matches nothing.
    """
    renamed = {k: f"__right_{k}" for k in (owner, *keys)}
    r = right.withColumnsRenamed(renamed)
    mine, other = F.struct(*(left[k].alias(k) for k in keys)), F.struct(*(r[renamed[k]].alias(k) for k in keys))
    return left.join(r, (left[owner] == r[renamed[owner]]) & (mine <= other) & (mine >= other), how).drop(*renamed.values())


def join_lines(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join of account lines; sales always name their account."""
    return join_within(left, right, "account_id", ["category", "species"])
