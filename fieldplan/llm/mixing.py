"""Mixing sources to target weights by repeating or thinning their documents.

1. Words are summed per source.
2. Each source gets a target: its share, by weight, of all words.  No target
   exceeds ``most`` times the source's own words; what a capped source cannot
   take is shared among the others by weight, until none is above its cap.
3. ``target / words`` is the source's repetition rate.  A document is emitted
   ``floor(rate)`` times, plus once more if a seeded hash of its id, read as a
   number in [0, 1), is below the rate's fraction.  The draw needs no state, so
   reruns and retried tasks agree.
4. In a small source one draw can miss the target widely.  Each source therefore
   takes, of a fixed set of seeds, the one whose draw comes nearest to its target.

Defined results: null or empty texts have size 0; a null source is a source of
its own, last in order; sources without words have target and rate 0; rows that
repeat a ``doc_id`` share its draw; other columns are ignored by the figures
and kept by :func:`mix_documents`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldplan.llm.tables import WORD, read_table, store, unit_hash

WEIGHTS = (1.0, 2.0, 3.0)
MOST_REPEATS = 3.0
SEEDS = range(20_231, 20_231 + 64)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """One row per source: ``source, source_size, target, rate``.

    ``sizes`` has ``source`` and ``size``.  Sources take the weights in turn, in
    code-point order.  The caps bind in ascending order of cap / weight, so the
    water level at which the rest settles follows from running sums over the
    sources; these windows see one row per source, never documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "_cap", F.col("source_size") * F.lit(most)
    )
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = weighted.withColumn(
        "_level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        / F.sum("_weight").over(onward),
    )
    # The first source below its cap sets the level for itself and all that follow;
    # the levels computed after it only fall.
    level = F.max(F.when(F.col("_cap") > F.col("_level") * F.col("_weight"), F.col("_level"))).over(everything)
    target = F.least("_cap", F.coalesce(level * F.col("_weight"), F.col("_cap")))
    return levels.select("source", "source_size", target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )


def copies(rate: Column, doc_id: Column, seed: Column) -> Column:
    """How often a document is emitted: the whole part of the rate plus one hash-seeded draw."""
    extra = unit_hash(doc_id, seed=seed) < rate - F.floor(rate)
    return (F.floor(rate) + extra.cast("long")).cast("long")


def seeded_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS, seeds: Sequence[int] = SEEDS) -> DataFrame:
    """:func:`source_targets` with the ``seed`` of each source.  ``sizes`` has ``doc_id, source, size``."""
    targets = store(source_targets(sizes, weights, most), "mix-targets")
    rates = targets.select(F.col("source").alias("_source"), "rate")
    taken = sizes.join(rates, F.col("source").eqNullSafe(F.col("_source"))).groupBy("source").agg(
        *(F.sum(F.col("size") * copies(F.col("rate"), F.col("doc_id"), F.lit(seed))).alias(f"_{seed}") for seed in seeds)
    ).withColumnRenamed("source", "_source")
    misses = F.array(*(F.struct(F.abs(F.col(f"_{seed}") - F.col("target")), F.lit(seed).alias("seed")) for seed in seeds))
    chosen = targets.join(taken, F.col("source").eqNullSafe(F.col("_source")))
    return store(chosen.select(*targets.columns, F.array_min(misses)["seed"].alias("seed")), "mix-seeds")


def document_sizes(documents: DataFrame) -> DataFrame:
    return store(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")


def draw(documents: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS, seeds: Sequence[int] = SEEDS) -> DataFrame:
    """Per document: ``doc_id, source, size, source_size, target, copies, taken``."""
    sizes = document_sizes(documents)
    targets = seeded_targets(sizes, weights, most, seeds).withColumnRenamed("source", "_source")
    drawn = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "copies", copies(F.col("rate"), F.col("doc_id"), F.col("seed"))
    )
    return drawn.select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_documents(documents: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS, seeds: Sequence[int] = SEEDS) -> DataFrame:
    """The mixed collection itself: every document's row as often as it is drawn, with all its columns."""
    # Stored, so that the planner knows how small the table is and leaves the documents where they are.
    targets = seeded_targets(document_sizes(documents), weights, most, seeds).select(F.struct("source", "rate", "seed").alias("of"))
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    drawn = copies(F.col("of.rate"), F.col("row.doc_id"), F.col("of.seed")).cast("int")
    repeated = rows.join(targets, F.col("row.source").eqNullSafe(F.col("of.source")))
    return repeated.select("row", F.explode(F.array_repeat(F.lit(1), drawn))).select("row.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters the training mix, with its source's target."""
    return draw(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")
