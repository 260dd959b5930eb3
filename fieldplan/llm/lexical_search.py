"""Ranked search by words over bit-sliced Bloom signatures.

A document scores by the words it shares with a query: rare words weigh more,
repeats count less and less, and long documents are held back.  Scoring every
document for every query would read every text word by word.  Instead:

1. Each document gets a Bloom signature of its words.  Words that occur twice,
   four times, ... are filed once more for each such level, which tells how
   often a word occurs at most.  Documents of similar size form a block, and a
   block is stored in slices: one bitmap over its documents for each signature
   bit.
2. For a query word, the slices of its bits are combined by AND.  The result
   never misses a document with the word, and seldom has one without it.
   Summing the words' greatest possible contributions over these bitmaps gives
   each document an upper bound of its score.
3. Some documents with the highest bounds are scored exactly.  The lowest score
   among the best of them is what any other document must reach, so all whose
   bound is below it are excluded for certain.  All others are scored exactly,
   from their whole texts.

Queries are taken in blocks of at most ``QUERY_TERMS`` words, which is what each
task holds of them; their number is not limited.

Defined results: null texts and texts without a word match nothing; rows that
repeat a ``doc_id`` rank each for itself, a null ``doc_id`` after all others of
the same score; rows that repeat an ``item_id`` are one query with the words of
all; other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldplan.llm.tables import read_table, store

BEST = 50
#: So many times the wanted documents are scored first, to learn what the others must reach.
AHEAD = 8
#: Words of queries that are searched for at once.
QUERY_TERMS = 20_000
#: Signature bits for each filed word, how many of them a word sets, and the size of the smallest signature.
BITS_PER_KEY, PROBES, LEAST_BITS = 16, 4, 4_096
#: Words are filed again if they occur 2, 4 and 8 times.
LEVELS = 4
#: Documents in a block at most; fewer where signatures are long.
BLOCK_DOCS, BLOCK_BITS = 512, 1 << 25
#: Upper-case ASCII letters become lower case; other ASCII but digits and letters separates words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


# Scores ----------------------------------------------------------------------

def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_norm(words: int, documents: int, all_words: int) -> int:
    return 50 + 50 * words * documents // all_words


def saturation(times, norm):
    """What a word that occurs ``times`` times contributes for each unit of its weight."""
    return 1_000_000_000 * times // (1000 * times + 20 * norm)


@dataclass
class Queries:
    """A block of queries as tasks need it."""

    ids: list[int]
    terms: list[list[bytes]]
    documents: int = 0
    all_words: int = 0
    weights: dict[bytes, int] = field(default_factory=dict)

    def score(self, item: int, times: Counter, norm: int) -> int:
        return sum(self.weights[t] * saturation(times[t], norm) for t in self.terms[item] if t in times)


# Signatures ------------------------------------------------------------------

def word_keys(words: list[bytes], level: int = 0) -> np.ndarray:
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return at_level(hashes, level)


def at_level(hashes: np.ndarray, level: int) -> np.ndarray:
    return hashes * np.uint64(2 * level + 1) + np.uint64(level)


def places(keys: np.ndarray, bits: int) -> np.ndarray:
    """The signature bits of each key, one row for each probe."""
    step = (keys >> np.uint64(32)) | np.uint64(1)
    return np.stack([((keys & np.uint64(0xFFFFFFFF)) + np.uint64(i) * step) % np.uint64(bits) for i in range(PROBES)]).astype(np.int64)


SIGNATURES = pa.schema([
    ("bits", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("words", pa.list_(pa.int64())),
    ("most", pa.list_(pa.int64())), ("slices", pa.large_binary()),
])


def signatures(documents: DataFrame) -> DataFrame:
    """One row per block: ``bits``, its documents' ids, numbers of words and greatest word counts, and the slices."""

    def block(bits: int, docs: list[tuple]) -> pa.RecordBatch:
        marks = np.zeros((bits, -(-len(docs) // 8) * 8), bool)
        for place, (*_, keys) in enumerate(docs):
            marks[places(keys, bits), place] = True
        ids, words, most, _ = zip(*docs)
        row = [[bits], [ids], [words], [most], [np.packbits(marks, axis=1).tobytes()]]
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, SIGNATURES)], schema=SIGNATURES)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple]] = defaultdict(list)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                times = Counter(words_of(text.as_py()))
                if not times:
                    continue
                hashes, counts = word_keys(list(times)), np.fromiter(times.values(), np.int64, len(times))
                keys = np.concatenate([at_level(hashes[counts >= 1 << level], level) for level in range(LEVELS)])
                bits = max(BITS_PER_KEY << (len(keys) - 1).bit_length(), LEAST_BITS)
                waiting[bits].append((doc_id, int(counts.sum()), int(counts.max()), keys))
                if len(waiting[bits]) >= min(BLOCK_DOCS, max(BLOCK_BITS // bits, 8)):
                    yield block(bits, waiting.pop(bits))
        for bits, docs in waiting.items():
            yield block(bits, docs)

    schema = "bits long, doc_ids array<long>, words array<long>, most array<long>, slices binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, schema)


def score_bounds(blocks: DataFrame, queries: Queries, visit, schema: str) -> DataFrame:
    """Hand each block's document ids and upper bounds (queries x documents) to ``visit``, a generator of batches."""
    terms = sorted(queries.weights)
    number = {t: i for i, t in enumerate(terms)}
    weights = np.array([queries.weights[t] for t in terms], np.int64)
    wanted = np.array([number[t] for ts in queries.terms for t in ts], np.int64)
    starts = np.cumsum([0, *map(len, queries.terms)])[:-1]
    keys = word_keys(terms)

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        at: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                bits, ids, words, most = (batch[c][row].as_py() for c in ("bits", "doc_ids", "words", "most"))
                slices = np.frombuffer(batch["slices"][row].as_buffer(), np.uint8).reshape(bits, -1)
                norm = np.array([length_norm(n, queries.documents, queries.all_words) for n in words], np.int64)
                total, below = np.zeros((len(terms), len(ids)), np.int64), np.zeros(len(ids), np.int64)
                for level in range(LEVELS):
                    if (bits, level) not in at:
                        at[bits, level] = places(at_level(keys, level), bits)
                    held = np.unpackbits(np.bitwise_and.reduce(slices[at[bits, level]], axis=0), axis=1, count=len(ids))
                    times = np.array(most) if level == LEVELS - 1 else np.minimum(most, (2 << level) - 1)
                    reached = np.maximum(saturation(times, norm), below)
                    total += held * (reached - below)
                    below = reached
                total *= weights[:, None]
                yield np.array(ids, object), np.add.reduceat(total[wanted], starts, axis=0)

    return blocks.mapInArrow(lambda batches: visit(bounds(batches)), schema)


# Search ----------------------------------------------------------------------

def pairs(items: np.ndarray, docs: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(items, pa.int64()), pa.array(docs.tolist(), pa.int64()), pa.array(bounds, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["item", "doc_id", "bound"])


def highest_bounds(blocks: DataFrame, queries: Queries, best: int) -> DataFrame:
    """For each query the ``best`` documents with the highest bounds."""

    def visit(found) -> Iterator[pa.RecordBatch]:
        docs = bounds = None
        for ids, upper in found:
            ids = np.broadcast_to(ids, upper.shape)
            docs, bounds = (ids, upper) if docs is None else (np.hstack([docs, ids]), np.hstack([bounds, upper]))
            if bounds.shape[1] > best:
                top = np.argpartition(-bounds, best - 1, axis=1)[:, :best]
                docs, bounds = np.take_along_axis(docs, top, 1), np.take_along_axis(bounds, top, 1)
        if bounds is not None:
            items, columns = np.nonzero(bounds)
            yield pairs(items, docs[items, columns], bounds[items, columns])

    top = score_bounds(blocks, queries, visit, "item long, doc_id long, bound long")
    return ranked(top, "bound", best).drop("rank")


def reaching(blocks: DataFrame, queries: Queries, least: np.ndarray) -> DataFrame:
    """All documents whose bound for a query is at least its entry in ``least``."""

    def visit(found) -> Iterator[pa.RecordBatch]:
        for ids, upper in found:
            items, columns = np.nonzero(upper >= least[:, None])
            yield pairs(items, ids[columns], upper[items, columns])

    return score_bounds(blocks, queries, visit, "item long, doc_id long, bound long")


def ranked(scored: DataFrame, by: str, best: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.col(by).desc(), F.col("doc_id").asc_nulls_last())
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def exact_scores(documents: DataFrame, candidates: DataFrame, queries: Queries) -> DataFrame:
    """``item, doc_id, score`` for the candidates (``item, doc_id``), from their whole texts.

    Candidates grow with the documents, so they are merged with the texts whatever their number.
    """
    wanted = store(candidates.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("item").alias("items")), "search-candidates")
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(wanted.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")))

    def rescore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, items in zip(batch["doc_id"].to_pylist(), batch["text"], batch["items"].to_pylist()):
                words = words_of(text.as_py())
                if words:
                    times = Counter(w for w in words if w in queries.weights)
                    norm = length_norm(len(words), queries.documents, queries.all_words)
                    rows += [(i, doc_id, queries.score(i, times, norm)) for i in items]
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])

    return texts.select("doc_id", "text", "items").mapInArrow(rescore, "item long, doc_id long, score long").filter("score > 0")


def document_frequencies(documents: DataFrame, terms: set[bytes]) -> dict[bytes, int]:
    """How many documents hold each of the terms; a bounded number of terms, so their counts may be collected."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(terms.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], names=["term", "n"])

    counts = documents.select("text").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(r.term): r.n for r in counts.collect()}


def query_blocks(items: DataFrame, most: int = QUERY_TERMS) -> Iterator[Queries]:
    """The items' distinct words in blocks of at most ``most`` (or one item, if it has more)."""
    ids, terms, size = [], [], 0
    texts = items.filter("text IS NOT NULL").groupBy("item_id").agg(F.concat_ws("\n", F.collect_set("text")).alias("text"))
    for item_id, text in texts.orderBy("item_id").toLocalIterator():
        own = sorted(set(words_of(text)))
        if own and ids and size + len(own) > most:
            yield Queries(ids, terms)
            ids, terms, size = [], [], 0
        if own:
            ids, terms, size = [*ids, item_id], [*terms, own], size + len(own)
    if ids:
        yield Queries(ids, terms)


def search(documents: DataFrame, items: DataFrame, best: int = BEST, query_terms: int = QUERY_TERMS) -> DataFrame:
    """Each item's ``best`` documents: ``item_id, rank, doc_id, score``."""
    spark = documents.sparkSession
    blocks = store(signatures(documents), "signatures")
    size = blocks.select(F.explode("words").alias("n")).agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    results = [spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    for queries in query_blocks(items, query_terms) if size[0] else ():
        queries.documents, queries.all_words = size
        terms = {t for ts in queries.terms for t in ts}
        holding = document_frequencies(documents, terms)
        queries.weights = {t: term_weight(size[0], holding.get(t, 0)) for t in terms}
        first = ranked(exact_scores(documents, highest_bounds(blocks, queries, AHEAD * best), queries), "score", best)
        least = np.ones(len(queries.ids), np.int64)
        for item, low, n in first.groupBy("item").agg(F.min("score"), F.count("*")).collect():
            least[item] = low if n >= best else 1
        scored = exact_scores(documents, reaching(blocks, queries, least), queries)
        ids = F.element_at(F.lit(queries.ids), (F.col("item") + 1).cast("int"))
        results.append(store(ranked(scored, "score", best), "search-results").select(ids.alias("item_id"), "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that are most like each benchmark item by the words they share."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
