"""Exact ranks and percentiles within groups, balanced whatever a group's size.

A window partitioned by a group puts the whole group in one task.  Here the
group's order is cut into fine *steps* first: a monotone function of the sort
value, so a step holds neighbours.  Counting rows per step is a map-side
aggregate, running totals over the steps give where each step begins, and only
rows within one step are put in order together.

Values that repeat are counted before they are ordered, so a value that most of
a group shares costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldplan.functions.joins import join_on, join_within

#: Steps for each doubling of a value.
STEPS_PER_OCTAVE = 256
#: Above the exponent of any double, so that steps of positive values are positive.
OCTAVES = 1_100
#: Ids that share a step among rows whose value is zero.
IDS_PER_STEP = 1_024
#: Parts into which rows of one value are dealt when their rank is joined back.
SALTS = 16


def step(value: Column) -> Column:
    """A whole number that never falls as ``value`` grows; NULL stays NULL."""
    size = F.lit(OCTAVES * STEPS_PER_OCTAVE) + F.floor(F.log2(F.abs(value)) * STEPS_PER_OCTAVE)
    return F.when(value > 0, size).when(value < 0, -size).when(value.isNotNull(), F.lit(0).cast("long"))


def _running(df: DataFrame, group_cols: list[str], steps: dict[str, Column], order: list[Column], amount: Column, out: str) -> DataFrame:
    """Add the sum of ``amount`` over the group's rows up to this one; ``steps`` maps names to sort columns.

    Group and step travel as one struct, in which NULLs are equal, so the rows
    that were shuffled for their order are joined where they are.
    """
    columns = [c for c in df.columns if c not in steps]
    celled = df.withColumn("_cell", F.struct(*group_cols, *steps)).drop(*group_cols, *steps)
    sums = celled.groupBy("_cell").agg(F.sum(amount).alias("_in_step")).select("_cell.*", "_in_step")
    before = Window.partitionBy(*group_cols).orderBy(*steps.values()).rowsBetween(Window.unboundedPreceding, -1)
    begins = sums.withColumn("_before", F.coalesce(F.sum("_in_step").over(before), F.lit(0))).select(F.struct(*group_cols, *steps).alias("_cell"), "_before")
    within = Window.partitionBy("_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = celled.withColumn("_within", F.sum(amount).over(within)).join(begins, "_cell", "left")
    kept = (F.col("_cell")[c].alias(c) if c in group_cols else F.col(c) for c in columns)
    return counted.select(*kept, (F.col("_before") + F.col("_within")).alias(out))


def positions(df: DataFrame, group_cols: list[str], value: str, order: list[Column], out: str, tie_id: str = "account_id") -> DataFrame:
    """1-based row number within the group: greatest ``value`` first, then ascending ``tie_id``.

    ``order`` is the total order, starting with these two.  Zero, which most of
    a group may share, has a step of its own and is cut further by id.
    """
    ids = F.when(F.col(value) == 0, F.floor(F.col(tie_id) / IDS_PER_STEP))
    stepped = df.withColumns({"_step": step(F.col(value)), "_ids": ids})
    steps = {"_step": F.col("_step").desc(), "_ids": F.col("_ids").asc()}
    return _running(stepped, group_cols, steps, order, F.lit(1), out)


def _value_counts(df: DataFrame, group_cols: list[str], value: str, rows: Column, *more: Column) -> DataFrame:
    """Per group and distinct value: its ``rows``, and those at or below it, NULLs last; ``more`` are further aggregates."""
    counts = df.groupBy(*group_cols, F.col(value).alias("_value")).agg(rows.alias("_rows"), *more)
    stepped = counts.withColumn("_step", step(F.col("_value")))
    steps = {"_step": F.col("_step").asc_nulls_last()}
    return _running(stepped, group_cols, steps, [F.col("_value").asc_nulls_last()], F.col("_rows"), "_upto")


def cume_dist(df: DataFrame, group_cols: list[str], values: dict[str, str], owner: str | None = None) -> DataFrame:
    """For each ``value: out`` pair, the share of the group's rows at or below this row's value, NULLs last.

    Shares are found for the distinct combinations of values, without the other
    columns, so whole rows are shuffled once however many values there are.
    With an ``owner``, a column that is never NULL and has few rows each, the
    shares come to the rows instead, and rows stored by owner stay where they are.
    """
    plain = [owner] if owner else [c for c, kind in df.dtypes if not kind.startswith(("map", "array", "struct"))]
    salted = df.withColumn("_salt", F.pmod(F.hash(*plain), F.lit(SALTS)))
    keys = [*group_cols, *values, "_salt"]
    combined = salted.groupBy(*keys, *([owner] if owner else [])).agg(F.count("*").alias("_rows"))
    sizes = combined.groupBy(*group_cols).agg(F.sum("_rows").alias("_size"))
    placed = combined.drop("_rows")
    for value, out in values.items():
        counts = _value_counts(combined, group_cols, value, F.sum("_rows"), F.collect_set("_salt").alias("_salts"))
        shares = join_on(counts, sizes, group_cols, "inner").select(
            *group_cols, F.col("_value").alias(value), (F.col("_upto") / F.col("_size")).alias(out),
            F.explode("_salts").alias("_salt"),
        )
        placed = join_on(placed, shares, [*group_cols, value, "_salt"], "left")
    if owner:
        return join_within(df, placed.drop("_salt"), owner, [*group_cols, *values])
    return join_on(salted, placed, keys, "left").drop("_salt")


def group_percentiles(df: DataFrame, group_cols: list[str], value: str, ps: list[float]) -> DataFrame:
    """Per group, exact interpolated percentiles as an array ``p``.

    Same definition as Spark's ``percentile``: position p * (n - 1) among the
    group's non-NULL values, linear between the two neighbouring ranks.
    """
    values = df.select(*group_cols, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counts = _value_counts(values, group_cols, "_v", F.count("*"))
    sizes = values.groupBy(*group_cols).agg(F.count("*").alias("_n"))
    ranked = join_on(counts, sizes, group_cols, "inner")

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_rows")), F.col("_value")))

    places = [F.lit(float(p)) * (F.col("_n") - 1).cast("double") for p in ps]
    picked = ranked.groupBy(*group_cols, "_n").agg(*(
        column for i, place in enumerate(places)
        for column in (at(F.floor(place)).alias(f"_lo{i}"), at(F.ceil(place)).alias(f"_hi{i}"))
    ))

    def between(i: int, place: Column) -> Column:
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        return F.when(lo == hi, lo).otherwise((F.ceil(place) - place) * lo + (place - F.floor(place)) * hi)

    return picked.select(*group_cols, F.array(*(between(i, place) for i, place in enumerate(places))).alias("p"))
