"""Quality rules: compression bands on top of a few counts.

Text that repeats itself compresses too well, and random characters compress
too badly.  How well ordinary prose compresses depends on its length, so each
length band has its own lowest and highest zstandard ratio (bytes before /
bytes after).  The whole document must lie in its band, and so must the chunks
that hold most of its bytes: a long document can hide a repetitive half behind
an ordinary average.  The last chunk is shorter and has the band of its length.

The default bands are wide enough for any prose.  :func:`fit_bands` narrows them
to a collection's own text, from documents that people have labelled as good.

Defined results: null and empty texts have no words and fail the base rules;
each row is judged by its own text, whatever its id; other columns are ignored
by the figures and kept by :func:`keep_good`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldplan.llm.tables import read_table

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Labelled documents that a length class needs for a band of its own.
FIT_CLASS_ROWS = 30
#: Half the width of a fitted band, in standard deviations.
FIT_WIDTH = 3.5


@dataclass(frozen=True)
class CompressionBands:
    """``bands``: (length in bytes from which it holds, lowest ratio, highest ratio), ascending."""

    bands: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 3.0),
        (400, 1.15, 3.2),
        (800, 1.35, 3.5),
        (1_600, 1.4, 4.0),
        (6_400, 1.4, 4.5),
        (25_600, 1.4, 5.0),
    )
    chunk_bytes: int = 4_096
    most_bad_chunks: float = 0.25
    level: int = 3


@dataclass(frozen=True)
class QualityLimits:
    min_words: int = 50
    most_repeated_percent: int = 50
    compression: CompressionBands = field(default_factory=CompressionBands)


FIGURES = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()), ("kept", pa.bool_()),
    ("ratio", pa.float64()), ("bad_chunks", pa.float64()),
])


def in_band(bands: CompressionBands, size: int, ratio: float) -> bool:
    low, high = next((low, high) for start, low, high in reversed(bands.bands) if size >= start)
    return low <= ratio <= high


def compression(raw: bytes, bands: CompressionBands, compressor: zstandard.ZstdCompressor) -> tuple[float, float]:
    """The document's ratio and the share of its bytes in chunks outside their band."""
    if not raw:
        return 0.0, 0.0
    size = bands.chunk_bytes
    whole = len(raw) / len(compressor.compress(raw))
    chunks = [raw[i:i + size] for i in range(0, len(raw), size)] if len(raw) > size else []
    bad = sum(len(c) for c in chunks if not in_band(bands, len(c), len(c) / len(compressor.compress(c))))
    return whole, bad / len(raw)


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that the text holds twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    if len(number) == len(words):
        return 0
    # Pairs are numbered anew before the third word joins, so no product overflows.
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) > 1_000_000:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, place, count = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = count[place] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= again
    return int(covered.sum())


def measure(text: str, limits: QualityLimits, compressor: zstandard.ZstdCompressor) -> tuple:
    """The figures of one text, in the order of ``FIGURES`` after the id."""
    raw = text.encode()
    words = raw.split()  # bytes split at ASCII white space only
    ratio, bad = compression(raw, limits.compression, compressor)
    repeated = repeated_words(words)
    failed = len(words) < limits.min_words or 100 * repeated > limits.most_repeated_percent * len(words)
    kept = not failed and in_band(limits.compression, len(raw), ratio) and bad <= limits.compression.most_bad_chunks
    return (
        len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
        duplicate_lines(text), repeated, failed, kept, ratio, bad,
    )


def judge(batches: Iterator[pa.RecordBatch], limits: QualityLimits) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=limits.compression.level)
    for batch in batches:
        rows = [
            (doc_id, *measure(text.as_py() or "", limits, compressor))
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind.type) for column, kind in zip(zip(*rows) if rows else [[]] * len(FIGURES), FIGURES)], schema=FIGURES
        )


def compression_ratio(text: Column, level: int) -> Column:
    @F.arrow_udf("double")
    def ratio(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=level)
        raws = (text.as_py().encode() for text in texts)
        return pa.array([len(raw) / len(compressor.compress(raw)) for raw in raws], pa.float64())

    return ratio(text)


def fit_bands(
    documents: DataFrame, labels: DataFrame, bands: CompressionBands = CompressionBands(),
    class_rows: int = FIT_CLASS_ROWS, width: float = FIT_WIDTH,
) -> CompressionBands:
    """``bands`` narrowed to what good documents of this collection show.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  Lengths are classed in
    half powers of two.  A class with enough good documents gets the band of
    ``width`` standard deviations around their mean ratio; others keep the band
    they had.  Every labelled document counts.  Ids with several labels count as
    good only if all are.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1 AND doc_id IS NOT NULL")
    # Measured before the join, so that numbers are shuffled and not texts.  The good
    # ids are distinct; a semi join would be moved below the measuring.
    measured = documents.filter("length(text) > 0").select(
        "doc_id",
        F.floor(2 * F.log2(F.octet_length("text").cast("double"))).alias("class"),
        compression_ratio(F.col("text"), bands.level).alias("ratio"),
    )
    classes = (
        measured.join(good.select("doc_id"), "doc_id")
        .groupBy("class")
        .agg(F.count("*").alias("n"), F.avg("ratio").alias("mean"), F.stddev("ratio").alias("spread"))
        .filter(F.col("n") >= class_rows)
        .collect()  # one row per length class
    )
    fitted = {c["class"]: (c["mean"] - width * c["spread"], c["mean"] + width * c["spread"]) for c in classes}
    class_start = lambda k: math.ceil(2 ** (k / 2))
    starts = {start for start, _, _ in bands.bands} | {class_start(k + after) for k in fitted for after in (0, 1)}
    before = lambda size: next((low, high) for start, low, high in reversed(bands.bands) if size >= start)
    narrowed = (
        (start, *fitted.get(math.floor(2 * math.log2(max(start, 1))), before(start))) for start in sorted(starts)
    )
    return replace(bands, bands=tuple(narrowed))


def quality_figures(documents: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Counts, compression ratios and the verdict of each document, in one pass without a shuffle."""
    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, ratio double, bad_chunks double"
    )
    return documents.select("doc_id", "text").mapInArrow(lambda batches: judge(batches, limits), schema)


def keep_good(documents: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that pass, with all their columns.  Only texts leave the JVM, and nothing is shuffled."""

    @F.arrow_udf("boolean")
    def passes(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=limits.compression.level)
        verdict = FIGURES.names.index("kept") - 1
        return pa.array([measure(text.as_py() or "", limits, compressor)[verdict] for text in texts], pa.bool_())

    return documents.filter(passes("text"))


def fitted_limits(spark: SparkSession, documents: DataFrame, data_dir: str) -> QualityLimits:
    """The usual limits, with compression bands fitted on the labelled documents."""
    return QualityLimits(compression=fit_bands(documents, read_table(spark, data_dir, "labels")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like ordinary prose, with the figures behind each verdict."""
    documents = read_table(spark, data_dir, "documents")
    return quality_figures(documents, fitted_limits(spark, documents, data_dir))
