"""Removing passages that an earlier document already holds.

A byte goes if some ``min_length`` bytes around it also start in a document with
a smaller id; the first copy stays.  In a suffix array this is read off the
longest previous factor: of the suffixes next to a given one in suffix order,
the nearest before and after it that belong to smaller documents show the
longest match with earlier text.  Only factors of at least ``min_length`` bytes
matter, and longer ones are covered by overlapping factors of that length, so
suffixes need sorting by their first ``min_length`` bytes only.  Suffixes equal
in these are put in order of their documents, which leaves nothing to search: no
smaller document comes after a suffix in its run, and one comes before it
exactly if the run's first document is smaller.

A suffix array over the whole collection does not fit one machine.  Two facts
divide the work:

* Each window of ``min_length`` bytes is keyed by the smallest hash among the
  16-byte grams inside it.  Equal windows have equal keys, and neighbouring
  windows mostly share theirs, so a stretch of text with one key travels as one
  segment.
* Most keys occur in one document only.  A first exchange of bare keys finds
  those that do not, and only segments under shared keys are sorted.

Keys are divided into ranges by their hash, so many that each stands for a few
megabytes of text, however large the collection.  A task sorts one range at a
time, and copies only a slice of its suffixes at once.

Documents are packed into blocks of a few megabytes.  A block sends each key and
each distinct segment once, however many of its documents hold it, which keeps
frequent passages from piling up in one task.  Answers go back to the block in
the order of its question.  Blocks are stored bucketed, so joining answers to
them moves no text.

Defined results: null texts are empty; matches never cross documents; rows that
repeat a ``doc_id`` do not count as earlier than each other; rows without a
``doc_id`` come after all others, as if they shared one; other columns are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldplan.llm.tables import read_table
from fieldplan.session import fresh_path

MIN_LENGTH = 50
GRAM = 16
BLOCK_BYTES = 3 * 1024 * 1024
#: Text that one hash range stands for, at most; there are also enough ranges to keep every shuffle partition busy.
RANGE_BYTES = 8 * 1024 * 1024
RANGES_PER_PARTITION = 4
#: Suffixes sorted at once, but for those that share their first two bytes.
SORTED_AT_ONCE = 1 << 17
#: Stands for a missing id, after all others.
NO_ID = (1 << 63) - 1
KEY_BYTES = 6
CLEANED = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
    ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    return values


def window_keys(text: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes, the smallest hash of a gram inside it."""
    words = np.ndarray(len(text) - 7, "<u8", text.tobytes(), strides=(1,)).copy()
    least = scramble(words[:-8] ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)))
    grams, span = length - GRAM + 1, 1
    while span * 2 <= grams:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[:len(least) - (grams - span)], least[grams - span:]) if span < grams else least


class Block:
    """Documents end to end, their windows grouped into segments of one key."""

    def __init__(self, row: dict, length: int, ranges: int):
        self.length, self.ranges = length, ranges
        self.ids, sizes = (np.frombuffer(row[c], np.int64) for c in ("ids", "sizes"))
        self.raw = zstandard.ZstdDecompressor().decompress(row["text"], max_output_size=max(int(sizes.sum()), 1))
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        none = np.empty(0, np.int64)
        self.at, self.windows, self.doc, self.key = none, none, none, none.astype(np.uint64)
        if len(self.raw) >= length:
            self._segments(np.frombuffer(self.raw, np.uint8), sizes)

    def _segments(self, text: np.ndarray, sizes: np.ndarray) -> None:
        keys = window_keys(text, self.length)
        room = np.repeat(self.ends, sizes)[:len(keys)] - np.arange(len(keys))
        whole = room >= self.length  # the window ends in its own document
        opens = whole.copy()
        opens[1:] &= (keys[1:] != keys[:-1]) | ~whole[:-1]
        self.at = np.flatnonzero(opens)
        self.windows = np.diff(np.concatenate(([0], np.cumsum(whole)))[np.concatenate((self.at, [len(keys)]))])
        self.doc = np.searchsorted(self.ends, self.at, side="right")
        self.key = scramble(keys[self.at]) >> np.uint64(64 - 8 * KEY_BYTES)

    def range_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(16)) * np.uint64(self.ranges) >> np.uint64(8 * KEY_BYTES - 16)).astype(np.int64)

    def distinct_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The block's keys in order, and whether two of its documents hold them."""
        order = np.argsort(self.key, kind="stable")
        keys, docs = self.key[order], self.doc[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
        last = np.concatenate((first[1:], [len(keys)])) - 1 if len(keys) else first
        return keys[first], docs[first] != docs[last]

    def shared_segments(self, answers: list[dict]) -> tuple[np.ndarray, dict[int, dict[bytes, list[int]]]]:
        """Segments under shared keys: their places, and by range the distinct texts with the segments that hold them."""
        keys, _ = self.distinct_keys()
        counts = np.bincount(self.range_of(keys), minlength=self.ranges)
        flags = [np.unpackbits(np.frombuffer(a["answer"], np.uint8), count=counts[a["range"]]) for a in sorted(answers, key=lambda a: a["range"])]
        shared = keys[np.concatenate(flags).astype(bool)] if flags else keys[:0]
        places = np.flatnonzero(np.isin(self.key, shared))
        texts: dict[int, dict[bytes, list[int]]] = {}
        stops = self.at[places] + self.windows[places] + self.length - 1
        for i, part, start, stop in zip(places.tolist(), self.range_of(self.key[places]).tolist(), self.at[places].tolist(), stops.tolist()):
            texts.setdefault(part, {}).setdefault(self.raw[start:stop], []).append(i)
        return places, texts


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents to blocks: ``block, ids, sizes, text, n_bytes``."""
    compressor, part, made = zstandard.ZstdCompressor(level=3), TaskContext.get().partitionId(), 0
    ids: list[int] = []
    texts: list[bytes] = []
    size = 0

    def block() -> pa.RecordBatch:
        row = {
            "block": (part << 32) + made, "ids": np.array(ids, np.int64).tobytes(),
            "sizes": np.array(list(map(len, texts)), np.int64).tobytes(), "text": compressor.compress(b"".join(texts)), "n_bytes": size,
        }
        return pa.RecordBatch.from_pylist([row])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids.append(doc_id)
            texts.append((text.as_py() or "").encode())
            size += len(texts[-1])
            if size >= BLOCK_BYTES:
                yield block()
                made, size = made + 1, 0
                ids.clear()
                texts.clear()
    if ids:
        yield block()


def first_documents(texts: list[bytes], docs: np.ndarray, length: int) -> np.ndarray:
    """For each window of the given distinct segments, the smallest document that holds it.

    Segments come in order of their documents, and stable sorting keeps that
    order among equal suffixes.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    windows = sizes - length + 1
    shift = np.cumsum(sizes) - sizes - (np.cumsum(windows) - windows)
    begins = np.arange(windows.sum()) + np.repeat(shift, windows)
    owner = np.repeat(docs, windows)
    text = np.frombuffer(b"".join(texts), np.uint8)
    every = np.lib.stride_tricks.sliding_window_view(text, length)
    lead = text[begins].astype(np.uint16) << 8 | text[begins + 1]
    order = np.argsort(lead, kind="stable")
    ends = np.cumsum(np.bincount(lead, minlength=1 << 16))
    found, start = np.empty(len(order), np.int64), 0
    while start < len(order):
        stop = int(ends[min(np.searchsorted(ends, start + SORTED_AT_ONCE), len(ends) - 1)])
        places = order[start:stop]
        suffixes = every[begins[places]].view(f"S{length}").ravel()
        by_suffix = np.argsort(suffixes, kind="stable")
        places, suffixes = places[by_suffix], suffixes[by_suffix]
        opens = np.flatnonzero(np.concatenate(([True], suffixes[1:] != suffixes[:-1])))
        found[places] = np.repeat(owner[places[opens]], np.diff(np.concatenate((opens, [len(places)]))))
        start = stop
    return found


def mark_shared(table: pa.Table) -> pa.Table:
    """Of one hash range's keys, a bit for each whether more than one document holds it."""
    rows = table.to_pylist()
    parts = []
    for row in rows:
        narrow = np.frombuffer(row["keys"], np.uint8).reshape(-1, KEY_BYTES)
        wide = np.zeros((len(narrow), 8), np.uint8)
        wide[:, :KEY_BYTES] = narrow
        parts.append(wide.view("<u8").ravel())
    local = np.concatenate([np.unpackbits(np.frombuffer(row["local"], np.uint8), count=len(p)) for row, p in zip(rows, parts)])
    _, place, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = count > 1
    shared[place[local.astype(bool)]] = True
    answers = np.split(shared[place], np.cumsum([len(p) for p in parts])[:-1])
    return _answers(rows, [np.packbits(a).tobytes() for a in answers])


def _answers(rows: list[dict], answers: list[bytes]) -> pa.Table:
    return pa.table({
        "block": pa.array([r["block"] for r in rows], pa.int64()), "range": pa.array([r["range"] for r in rows], pa.int64()),
        "answer": pa.array(answers, pa.binary()),
    })


def find_first(table: pa.Table, length: int) -> pa.Table:
    """For each window of one hash range's segments, the first document that holds it, in the order they came."""
    rows, number, docs, asked = table.to_pylist(), {}, [], []
    for row in rows:
        sizes = np.frombuffer(row["sizes"], np.int32)
        stops = np.cumsum(sizes)
        mine = []
        for start, stop, doc in zip((stops - sizes).tolist(), stops.tolist(), np.frombuffer(row["docs"], np.int64).tolist()):
            place = number.setdefault(row["text"][start:stop], len(number))
            if place == len(docs):
                docs.append(doc)
            elif doc < docs[place]:
                docs[place] = doc
            mine.append(place)
        asked.append(mine)
    held, first = list(number), np.array(docs, np.int64)
    by_document = np.argsort(first, kind="stable")
    texts = [held[i] for i in by_document.tolist()]
    found = first_documents(texts, first[by_document], length)
    stops = np.cumsum([len(t) - length + 1 for t in texts])
    by_text = dict(zip(by_document.tolist(), np.split(found, stops[:-1])))
    compressor = zstandard.ZstdCompressor(level=1)
    return _answers(rows, [compressor.compress(np.concatenate([by_text[i] for i in mine]).tobytes()) for mine in asked])


def clean(block: Block, shared: list[dict], first: list[dict]) -> list[tuple[int, int, bytes, list[dict[str, int]]]]:
    """``doc_id, n_bytes, kept, removed`` of a block's documents."""
    _, texts = block.shared_segments(shared)
    change = np.zeros(len(block.raw) + 1, np.int64)
    for answer in first:
        held = list(texts[answer["range"]].values())
        found = np.frombuffer(zstandard.ZstdDecompressor().decompress(answer["answer"]), np.int64)
        windows = block.windows[[segments[0] for segments in held]]
        begins = np.cumsum(windows) - windows
        # Every segment that holds a text reads the same answers, each for its own document.
        segments = np.concatenate([np.array(s) for s in held])
        sources = np.repeat(begins, [len(s) for s in held])
        widths = block.windows[segments]
        offsets = np.arange(widths.sum()) - np.repeat(np.cumsum(widths) - widths, widths)
        earlier = found[np.repeat(sources, widths) + offsets] < np.repeat(block.ids[block.doc[segments]], widths)
        at = (np.repeat(block.at[segments], widths) + offsets)[earlier]
        change[at] += 1
        np.subtract.at(change, at + block.length, 1)
    removed = np.cumsum(change[:-1]) > 0
    text, rows = np.frombuffer(block.raw, np.uint8), []
    for doc_id, start, stop in zip(block.ids.tolist(), block.starts.tolist(), block.ends.tolist()):
        gone = removed[start:stop]
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
        kept = text[start:stop][~gone].tobytes() if edges else block.raw[start:stop]
        rows.append((None if doc_id == NO_ID else doc_id, stop - start, kept, [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]))
    return rows


def remove_repeats(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id, n_bytes, kept, removed``: what is left once passages of earlier documents are gone, and where they were.

    ``kept`` is UTF-8 as bytes, since a passage may start or end inside a character.
    ``removed`` has the spans in byte offsets of the whole text, the end exclusive.
    """
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = _bucketed(
        documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
        .mapInArrow(pack, "block long, ids binary, sizes binary, text binary, n_bytes long"), partitions,
    )
    n_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    ranges = max(partitions * RANGES_PER_PARTITION, -(-n_bytes // RANGE_BYTES))

    def ask_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = Block(row, min_length, ranges)
            keys, local = block.distinct_keys()
            parts = block.range_of(keys)
            cuts = np.searchsorted(parts, np.arange(ranges + 1))
            narrow = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
            yield pa.RecordBatch.from_pylist([
                {"range": r, "block": row["block"], "keys": narrow[a:b].tobytes(), "local": np.packbits(local[a:b]).tobytes()}
                for r, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())) if b > a
            ], schema=pa.schema([("range", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("local", pa.binary())]))

    def ask_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = Block(row, min_length, ranges)
            _, texts = block.shared_segments(row["shared"] or [])
            yield pa.RecordBatch.from_pylist([
                {
                    "range": r, "block": row["block"], "text": b"".join(held),
                    "sizes": np.fromiter(map(len, held), np.int32, len(held)).tobytes(),
                    "docs": np.array([min(block.ids[block.doc[i]] for i in s) for s in held.values()], np.int64).tobytes(),
                }
                for r, held in texts.items()
            ], schema=pa.schema([("range", pa.int64()), ("block", pa.int64()), ("text", pa.binary()), ("sizes", pa.binary()), ("docs", pa.binary())]))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            rows = clean(Block(row, min_length, ranges), row["shared"] or [], row["first"] or [])
            yield pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(zip(*rows), CLEANED)], schema=CLEANED)

    answered = "block long, range long, answer binary"
    by_block = lambda answers, name: answers.groupBy("block").agg(F.collect_list(F.struct("range", "answer")).alias(name))
    shared = by_block(
        blocks.mapInArrow(ask_keys, "range long, block long, keys binary, local binary").groupBy("range").applyInArrow(mark_shared, answered),
        "shared",
    )
    known = _bucketed(shared, partitions)
    first = by_block(
        blocks.join(known, "block", "left")
        .mapInArrow(ask_segments, "range long, block long, text binary, sizes binary, docs binary")
        .groupBy("range").applyInArrow(lambda table: find_first(table, min_length), answered),
        "first",
    )
    return blocks.join(known, "block", "left").join(first, "block", "left").mapInArrow(
        answer, "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>"
    )


def _bucketed(df: DataFrame, buckets: int) -> DataFrame:
    """Store rows bucketed by block, so that joins on it need no shuffle of them."""
    spark, name = df.sparkSession, f"blocks_{uuid.uuid4().hex}"
    path = fresh_path(spark, "blocks")
    df.repartition(buckets, "block").write.bucketBy(buckets, "block").option("path", path).option("compression", "none").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # forgets the name; the files stay, as the table is external
    return stored


def removal_figures(cleaned: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of cleaned documents."""
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier documents, and a digest of what stays."""
    return removal_figures(remove_repeats(read_table(spark, data_dir, "documents")))
