"""Finding benchmark items inside training documents.

A short test item hidden in a long document barely changes the similarity of
the two texts; what matters is *containment*, the share of the item's five-word
shingles that the document holds.

1. Documents are partitioned by size, in powers of two.  Each gets a one-pass
   MinHash sketch: its shingle hashes fall into bins by their leading bits, and
   the smallest of each bin is kept.  The number of bins grows with the size
   class, so a short item weighs as much in a long document as in a short one.
2. Items are sketched the same way.  The finer the bins, the more minima; each
   item hash is stored once, with the fewest leading bits at which it is a
   minimum, which serves every size class at once.
3. A document and an item that share a minimum are candidates.  For these alone
   the full shingles are compared as text, and pairs with a containment of at
   least ``min_containment`` are leaks.

With four to eight bins per shingle, one shared shingle is missed with a chance
of at most 12 %, and a leak of ``n`` shared shingles with at most 0.12 ** n.
That is too much for items of few shingles, so these have a search of their own:
a document that holds enough of an item's ``n`` shingles holds at least one of
any ``n - needed + 1`` of them.  The ones that the fewest items share are looked
up among all shingles of all documents.  An item below five words is one shingle
of its own length.

Text is compared in lower case, as runs of letters and digits.  Defined results:
null texts and texts without words match nothing; repeated rows of one id count
as one document or item in :func:`find_leaks`, while :func:`drop_leaks` judges
each row by its own text, whatever its id; other columns are ignored by the
search and kept by :func:`drop_leaks`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldplan.llm.tables import read_table, store

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Bins per shingle, as a power of two: 4 to 8.
BIN_BITS = 2
#: Items with fewer shingles are searched exactly.
FEW_SHINGLES = 8


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(texts: DataFrame, key: str) -> DataFrame:
    """``key`` and the sorted distinct hashes of the text's shingles.

    The steps are separate projections because each array is looked up by
    position in the next one and must exist before that.  No step filters: a
    filter on an array would be moved below and compute the array again.
    """
    word_hashes = texts.select(key, F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    following = range(1, SHINGLE_WORDS)
    hashed = word_hashes.select(
        key,
        F.transform("words", lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in following))).alias("hashes"),
    )
    full = F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - (SHINGLE_WORDS - 1), F.lit(0)))
    return hashed.select(key, F.sort_array(F.array_distinct(full)).alias("hashes"))


def minimum_bits(hashes: Column, value: Column, place: Column) -> Column:
    """The fewest leading bits that tell a sorted hash from the one before it, so that it opens a bin."""
    before = F.get(hashes, place - 1)
    return F.when(place == 0, F.lit(0)).otherwise(F.lit(65) - F.length(F.bin(value.bitwiseXOR(before))))


def document_minima(documents: DataFrame) -> DataFrame:
    """The sketch, exploded: ``doc_id, hash, bits``, where ``2 ** bits`` is the number of bins.

    ``bits`` is declared never null, or joins would test it for null below the
    arrays and compute them again for it.
    """
    size_class = F.ceil(F.log2(F.greatest(F.size("hashes"), F.lit(1)).cast("double"))).cast("int")
    sized = shingle_hashes(documents, "doc_id").withColumn("bits", F.coalesce(size_class, F.lit(0)) + BIN_BITS)
    opens_bin = lambda h, i: (i == 0) | (
        F.call_function("shiftrightunsigned", h.bitwiseXOR(F.get("hashes", i - 1)), F.lit(64) - F.col("bits")) != 0
    )
    return sized.select("doc_id", "bits", F.explode(F.filter("hashes", opens_bin)).alias("hash"))


def item_minima(items: DataFrame) -> DataFrame:
    hashes = shingle_hashes(items, "item_id")
    marked = F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), minimum_bits(F.col("hashes"), h, i).alias("from_bits")))
    return hashes.select("item_id", F.inline(marked))


def windows(words: Column, size: int) -> Column:
    """The text of each run of ``size`` words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - (size - 1)))
    return F.transform(starts, lambda i: F.concat_ws(" ", F.slice(words, i, F.lit(size))))


def item_shingles(items: DataFrame) -> DataFrame:
    """One row per distinct shingle of each item: ``item_id, shingle, n_words``, where ``n_words`` is the shingle's length."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).filter(F.size("words") > 0)
    whole = F.array(F.concat_ws(" ", "words"))
    shingles = F.when(F.size("words") < SHINGLE_WORDS, whole).otherwise(windows(F.col("words"), SHINGLE_WORDS))
    n_words = F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("n_words")
    return words.select("item_id", n_words, F.explode(shingles).alias("shingle")).distinct()


def held_shingles(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Which of the ``wanted`` shingles (``shingle, n_words``) each document holds: ``doc_id, shingle``."""
    lengths = [r.n_words for r in wanted.select("n_words").distinct().collect()]  # five values at most
    words = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    runs = F.concat(*(F.coalesce(windows(F.col("words"), n), F.array().cast("array<string>")) for n in sorted(lengths)))
    found = words.select("doc_id", F.explode(runs if lengths else F.array().cast("array<string>")).alias("shingle"))
    return found.join(wanted.select("shingle").distinct(), "shingle", "left_semi").distinct()


def short_item_pairs(documents: DataFrame, shingles: DataFrame, sizes: DataFrame, min_containment: float) -> DataFrame:
    """Every document and item of few shingles that may hold enough of them: ``doc_id, item_id``."""
    few = shingles.join(sizes.filter(F.col("n_shingles") < FEW_SHINGLES), "item_id")
    common = shingles.groupBy("shingle").agg(F.count("*").alias("n_items"))
    rarest_first = Window.partitionBy("item_id").orderBy("n_items", "shingle")  # few shingles per item
    needed = F.ceil(F.col("n_shingles") * F.lit(min_containment))
    looked_up = store(
        few.join(common, "shingle")
        .withColumn("place", F.row_number().over(rarest_first))
        .filter(F.col("place") <= F.col("n_shingles") - needed + 1)
        .select("item_id", "shingle", "n_words"),
        "short-items",
    )
    return held_shingles(documents, looked_up).join(looked_up, "shingle").select("doc_id", "item_id").distinct()


def find_leaks(documents: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per leak: ``doc_id, item_id, n_shared, n_shingles, containment``."""
    # Stored tables have known sizes, so the planner broadcasts them only when small.
    sketch = store(item_minima(items), "item-minima")
    shingles = store(item_shingles(items), "item-shingles")
    sizes = shingles.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    sketched = document_minima(documents).join(sketch, "hash").filter(F.col("bits") >= F.col("from_bits"))
    pairs = store(sketched.select("doc_id", "item_id").distinct(), "leak-candidates")
    if not sizes.filter(F.col("n_shingles") < FEW_SHINGLES).isEmpty():
        pairs = store(pairs.union(short_item_pairs(documents, shingles, sizes, min_containment)).distinct(), "leak-candidates")
    candidates = documents.select("doc_id", "text").join(pairs.select("doc_id").distinct(), "doc_id", "left_semi")
    # A shingle counts only for the items that its document is a candidate for.
    shared = (
        pairs.join(shingles, "item_id")
        .join(held_shingles(candidates, shingles), ["doc_id", "shingle"])
        .groupBy("doc_id", "item_id")
        .agg(F.count("*").alias("n_shared"))
    )
    return (
        shared.join(sizes, "item_id")
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .filter(F.col("containment") >= min_containment)
        .select("doc_id", "item_id", "n_shared", "n_shingles", "containment")
    )


def drop_leaks(documents: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    # Texts stand for themselves here: ids may be missing or repeat.
    texts = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = store(find_leaks(texts, items, min_containment).select("doc_id").distinct(), "leaks")
    return documents.join(leaks, F.xxhash64(documents["text"]) == leaks["doc_id"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item they hold."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
