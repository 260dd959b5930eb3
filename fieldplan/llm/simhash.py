"""SimHash near-duplicates, with candidates pruned by chains of segments.

Each text gets a 64-bit fingerprint: a bit is set if it is set in over half of
the hashes of the text's word shingles.  Texts whose fingerprints differ in few
bits are near-duplicates, and groups are the connected components of such links.

Links are found among *distinct* fingerprints.  A fingerprint is cut into
``max_bits + 1`` segments (three at least) that form a ring.  If two fingerprints differ in at
most ``max_bits`` bits, then from some segment on, every chain of 1, 2, 3, ...
consecutive segments differs in no more than its proportional share of the
budget: nothing in the first segment, at most one bit in the first two, and so
on.  The first two links of the chain make a lookup key (the first segment as
it is, the second as it is or with one bit flipped).  What meets under a key
must pass the rest of the chain, and only then the full bit distance.

Under a key, fingerprints are linked as a spanning forest rather than in all
pairs: what has been reached is not compared again.  A large group of
near-copies thus costs little more than its size, and no component is lost.

Defined results: texts below ``shingle_words`` words are one shingle; null and
empty texts have fingerprint zero, linked like any other; each row belongs to
the group of its own text, whether its id is missing, repeats or is unique; a
group without any id has a null ``component_id``; other columns are ignored by
the search and kept by :func:`keep_one_of_each`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldplan.functions.components import smallest_reachable
from fieldplan.llm.tables import read_table, store

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Shingles whose bits are counted at once.
BLOCK = 1 << 15


def shingle_hashes(text: str, size: int) -> np.ndarray:
    words = text.encode().translate(LOWER).split()  # bytes split at ASCII white space only
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - size + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(size, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, last)


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    hashes = shingle_hashes(text, size)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        part = hashes[i:i + BLOCK].astype(">u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, row_key, print`` per row; the key tells rows of one id apart by their texts."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or "", size) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(prints, pa.int64())], names=["doc_id", "row_key", "print"])

    keyed = documents.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    return keyed.mapInArrow(of, "doc_id long, row_key long, print long")


class Ring:
    """The segments of a fingerprint and the budgets of their chains."""

    def __init__(self, max_bits: int):
        self.max_bits, self.count = max_bits, max(max_bits + 1, 3)
        edges = np.linspace(0, 64, self.count + 1).round().astype(int)
        self.shifts, self.widths = edges[:-1], np.diff(edges)

    def segment(self, prints: np.ndarray, i: int) -> np.ndarray:
        i %= self.count
        return (prints >> np.uint64(self.shifts[i])) & np.uint64((1 << int(self.widths[i])) - 1)

    def keys(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Lookup keys and the places of their fingerprints.

        Two second segments that differ in one bit have different parity, so it
        is enough that those of even parity are also filed with each bit flipped.
        """
        everyone = np.arange(len(prints))
        for i in range(self.count):
            second = self.segment(prints, i + 1)
            head = (np.uint64(i) << np.uint64(58)) | (self.segment(prints, i) << np.uint64(29))
            yield head | second, everyone
            even = np.flatnonzero(np.bitwise_count(second) % 2 == 0)
            for bit in range(int(self.widths[(i + 1) % self.count])):
                yield head[even] | (second[even] ^ np.uint64(1 << bit)), even

    def linked(self, one: np.uint64, others: np.ndarray, start: int) -> np.ndarray:
        """Which fingerprints pass the chain from segment ``start`` on, and with its last link the full distance."""
        differing = others ^ one
        alive = np.arange(len(others))
        spent = np.zeros(len(others), np.int64)
        for length in range(1, self.count + 1):
            spent = spent + np.bitwise_count(self.segment(differing[alive], start + length - 1))
            within = spent * self.count <= length * self.max_bits
            alive, spent = alive[within], spent[within]
        return alive


def spanning_links(ring: Ring, start: int, prints: np.ndarray, docs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what the chain from ``start`` connects, each fingerprint reached once."""
    left = np.arange(len(prints))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = ring.linked(prints[one], prints[left], start)
            for other in left[near]:
                yield int(docs[one]), int(docs[other])
            reached.extend(left[near])
            left = np.delete(left, near)


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between the documents that stand for distinct fingerprints (``print, doc_id``)."""
    ring = Ring(max_bits)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["print"].to_numpy(zero_copy_only=False).view(np.uint64)
            for keys, places in ring.keys(prints):
                rows = batch.take(pa.array(places))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), rows["print"], rows["doc_id"]], names=["key", "print", "doc_id"])

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows of the last key so far, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch["key"].to_numpy()
            if held and held[0]["key"][0].as_py() == keys[-1]:
                held.append(batch)
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            yield connected(held + [batch.slice(0, last)])
            held = [batch.slice(last)]
        if held:
            yield connected(held)

    def connected(whole: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys, prints, docs = (np.concatenate([b[c].to_numpy() for b in whole]) for c in ("key", "print", "doc_id"))
        prints = prints.view(np.uint64)
        bounds = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.concatenate(([0], bounds)), np.concatenate((bounds, [len(keys)]))
        found = [
            link
            for start, end in zip(starts, ends) if end - start > 1
            for link in spanning_links(ring, int(keys[start]) >> 58, prints[start:end], docs[start:end])
        ]
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    filed = distinct.mapInArrow(file, "key long, print long, doc_id long")
    return filed.repartition("key").sortWithinPartitions("key").mapInArrow(connect, "a long, b long")


def components(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``print, component``: the smallest fingerprint that links lead to, the fingerprint itself included."""
    distinct = store(prints.select("print").distinct(), "distinct-fingerprints")
    reached = smallest_reachable(links(distinct.withColumn("doc_id", F.col("print")), max_bits))
    linked = distinct.join(reached, F.col("print") == F.col("node"), "left")
    return store(linked.select("print", F.coalesce("component", "print").alias("component")), "fingerprint-components")


def groups(documents: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, print, component_id``: the smallest id that links lead to, the document's own included."""
    prints = store(fingerprints(documents, size), "fingerprints")
    found = components(prints, max_bits)
    least = prints.groupBy("print").agg(F.min("doc_id").alias("doc_id")).join(found, "print")
    named = least.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return prints.join(found.join(named, "component"), "print").select("doc_id", "print", "component_id")


def keep_one_of_each(documents: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group, that with the smallest id, with all its columns.

    Rows without an id stay only where no row of the group has one.  Of rows
    that repeat both id and text, one stays.
    """
    prints = store(fingerprints(documents, size), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    first = prints.join(components(prints, max_bits), "print").groupBy("component").agg(F.min(order).alias("first"))
    chosen = store(first.select("first.row_key"), "first-of-each")
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    repeats = Window.partitionBy("row_key", "row.doc_id").orderBy("row_key")
    kept = rows.join(chosen, "row_key", "left_semi").withColumn("place", F.row_number().over(repeats))
    return kept.filter("place = 1").select("row.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates that it belongs to."""
    found = groups(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
