"""Column helpers shared by the operators.

Money is summed as exact decimals and only turned into doubles for division,
so returns and credits cancel to exactly zero and results do not depend on how
rows are partitioned.
"""

from __future__ import annotations

from datetime import date
from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,6)"

LAPSED = ("Lost", "Long term lost")
BUYING = ("Active", "New", "Recover")
SERIES = ["account_id", "category", "species"]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """Double division that yields NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def half_up(x, digits: int) -> Column:
    """Round half away from floor to ``digits`` decimals, the same on every engine."""
    scale = float(10 ** digits)
    return F.floor(col(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def exact_sum(c) -> Column:
    return F.sum(col(c).cast(EXACT))


def is_lapsed(status="status") -> Column:
    """Status exactly Lost or Long term lost."""
    return col(status).isin(*LAPSED)


def month_start(d: date) -> date:
    return d.replace(day=1)


def add_months(d: date, n: int) -> date:
    total = d.year * 12 + (d.month - 1) + n
    return date(total // 12, total % 12 + 1, 1)
