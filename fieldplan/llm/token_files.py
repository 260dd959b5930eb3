"""Token ids in Arrow stream files, cut into sequences of equal length.

Documents are encoded in ascending ``doc_id`` order, each closed by an end id,
and laid end to end.  The stream is cut into sequences of ``length`` ids, stored
as fixed-size lists: sequence ``i`` of a memory-mapped file is a view on its
bytes, with nothing to parse or copy.  Beside the ids stand two masks, for real
ids (the last sequence of a file is padded) and for the first id of each
document, and the ids of the documents that start in the sequence.

Each range of documents makes one file.  A task writes under a name of its own,
and only files that a finished task reports are read, so lost or repeated tasks
do no harm.

Defined results: a null or empty text is its end id alone; rows that repeat a
``doc_id`` are written one after the other; without documents there are no
files; other columns are ignored.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldplan.llm.files import locate, open_to_read
from fieldplan.llm.tables import read_table, store
from fieldplan.session import fresh_path

SEQUENCE_LENGTH = 2_048
SEQUENCES_IN_BATCH = 64
END_ID = 2
CACHED_CHUNKS = 1_500_000
#: The last line break before something to read is always a token of its own.
LINE_END = re.compile(r"\n(?=\S)")
#: A space that stands alone between two other characters: tokens never reach across its left side.
LONE_SPACE = re.compile(r"(?<! ) (?! )")


class Encoder(dict):
    """Encodes with the tokenizers library, once for each distinct chunk between spaces.

    A chunk stands for itself with the space before it, and maps to its ids as
    bytes, so that a text's ids are one join.
    """

    def __init__(self, path: str):
        super().__init__()
        self.library = Tokenizer.from_file(path)
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.merge = self.library.model.tokenize
        self.type = np.dtype("<u2") if self.library.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        self.exact: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        text = " " + chunk
        body = text.rstrip(".,")
        if body != text and chunk[:len(body) - 1].isalpha():  # punctuation never joins the letters before it
            ids = self.encode_exact(body) + self.encode_exact(text[len(body):])
        else:
            ids = self.encode_exact(text)
        self[chunk] = ids
        return ids

    def encode_exact(self, text: str) -> bytes:
        if text not in self.exact:
            if text.isascii() and text[text[:1] == " ":].isalpha():
                # One word by any rule: only the merges are left to do, with the space in its byte-level spelling.
                ids = [token.id for token in self.merge(text.replace(" ", "\u0120"))]
            else:
                ids = self.library.encode(text, add_special_tokens=False).ids
            self.exact[text] = np.array(ids, self.type).tobytes()
        return self.exact[text]

    def encode_line(self, line: str) -> bytes:
        first, *others = LONE_SPACE.split(line) if "  " in line else line.split(" ")
        return self.encode_exact(first) + b"".join(map(self.__getitem__, others))

    def encode(self, text: str) -> np.ndarray:
        if any(token in text for token in self.special):  # they end the text before them, white space included
            return np.array(self.library.encode(text, add_special_tokens=False).ids, self.type)
        ids = self.encode_exact("\n").join(map(self.encode_line, LINE_END.split(text)))
        if len(self) + len(self.exact) > CACHED_CHUNKS:
            self.clear()
            self.exact.clear()
        return np.frombuffer(ids, self.type)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker; it serves all its tasks."""
    return Encoder(path)


class SequenceFile:
    """An Arrow stream file that is filled document by document."""

    def __init__(self, uri: str, length: int, kind: np.dtype, pad: int):
        self.length, self.kind, self.pad = length, kind, pad
        mask = pa.list_(pa.bool_(), length)
        self.schema = pa.schema([
            ("input_ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("is_real", mask), ("is_start", mask), ("doc_ids", pa.list_(pa.int64())),
        ])
        system, path = locate(uri)
        system.create_dir(os.path.dirname(path), recursive=True)
        self.sink = system.open_output_stream(path)
        self.writer = pa.ipc.new_stream(self.sink, self.schema)
        self.parts: list[np.ndarray] = []
        self.starts: list[int] = []
        self.docs: list[int | None] = []
        self.held = self.written = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.starts.append(self.held)
        self.docs.append(doc_id)
        self.parts.append(ids)
        self.held += len(ids)
        if self.held >= self.length * SEQUENCES_IN_BATCH:
            self.flush(self.held // self.length * self.length)

    def flush(self, size: int) -> None:
        """Write the first ``size`` held ids; beyond what is held, they are padding."""
        ids = np.concatenate(self.parts)
        real, rest = min(size, len(ids)), ids[size:]
        ids = np.concatenate((ids[:size], np.full(size - real, self.pad, self.kind)))
        starts = np.array(self.starts, np.int64)
        now = int(np.searchsorted(starts, size))
        is_start = np.zeros(size, bool)
        is_start[starts[:now]] = True
        edges = np.searchsorted(starts[:now], np.arange(0, size + 1, self.length)).astype(np.int32)
        fixed = lambda values: pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)
        batch = pa.RecordBatch.from_arrays(
            [fixed(ids), fixed(np.arange(size) < real), fixed(is_start), pa.ListArray.from_arrays(pa.array(edges), pa.array(self.docs[:now], pa.int64()))],
            schema=self.schema,
        )
        for first in range(0, batch.num_rows, SEQUENCES_IN_BATCH):
            self.writer.write_batch(batch.slice(first, SEQUENCES_IN_BATCH))
        self.parts, self.held = [rest], len(rest)
        self.starts, self.docs = (starts[now:] - size).tolist(), self.docs[now:]
        self.written += real

    def close(self) -> int:
        if self.held:
            self.flush(-(-self.held // self.length) * self.length)
        self.writer.close()
        self.sink.close()
        return self.written


def write_sequences(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Write the files and return their list: ``part, path, n_tokens``, in document order by ``part``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, file, end = encoder(tokenizer), None, None
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                file = file or SequenceFile(path, length, encode.type, end_id)
                end = np.array([end_id], encode.type) if end is None else end
                file.add(doc_id, np.concatenate((encode.encode(text.as_py() or ""), end)))
        if file:
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_tokens": file.close()}])

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return store(ordered.mapInArrow(write, "part long, path string, n_tokens long"), "sequence-files")


class SequenceReader:
    """Random access to the sequences of one file, for training code.

    ``reader[i]`` holds ``input_ids``, ``is_real``, ``is_start`` and ``doc_ids``
    as Arrow arrays.  On a local disk they are views on the mapped file: opening
    it touches the headers of its batches alone, and fetching a sequence only
    that sequence's bytes.  Files elsewhere are read as a whole when opened.
    """

    def __init__(self, uri: str):
        self.source = open_to_read(uri)
        self.batches = list(pa.ipc.open_stream(self.source))
        self.ends = np.cumsum([batch.num_rows for batch in self.batches])

    def __len__(self) -> int:
        return int(self.ends[-1])

    def __getitem__(self, i: int) -> dict[str, pa.Array]:
        if not 0 <= i < len(self):
            raise IndexError(i)
        n = int(np.searchsorted(self.ends, i, side="right"))
        batch = self.batches[n]
        row = i - int(self.ends[n]) + batch.num_rows
        return {name: batch[name].slice(row, 1).flatten() for name in batch.schema.names}


def documents_in(uri: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of a file: its id, where its ids start, and the ids."""
    with open_to_read(uri) as source:
        doc_ids: list[int | None] = []
        held, at = np.empty(0, np.uint32), 0
        for batch in pa.ipc.open_stream(source):
            flat = lambda name: batch[name].flatten().to_numpy(zero_copy_only=False)
            ids = flat("input_ids")[flat("is_real")]
            starts = np.flatnonzero(flat("is_start"))
            doc_ids += batch["doc_ids"].flatten().to_pylist()
            # What precedes the first start still belongs to the document that is open.
            cuts = [0, *(starts + len(held)).tolist()] if len(held) else starts.tolist()
            held = np.concatenate((held, ids.astype(np.uint32)))
            for start, stop in zip(cuts, cuts[1:]):
                yield doc_ids.pop(0), at, held[start:stop]
                at += stop - start
            held = held[cuts[-1]:]
        if len(held):
            yield doc_ids.pop(0), at, held


def read_documents(files: DataFrame) -> DataFrame:
    """Read the files back: ``doc_id, start, n_tokens, ids_crc32`` per document."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.withColumn("offset", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset in zip(batch["path"].to_pylist(), batch["offset"].to_pylist()):
                rows = [(doc_id, offset + at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for doc_id, at, ids in documents_in(path)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)], names=["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    spread = placed.select("path", "offset").repartition(max(files.count(), 1))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token sequences to the shared work folder, and list them as read back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_documents(write_sequences(documents, fresh_path(documents.sparkSession, "sequences"), tokenizer))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole collection as training sequences, with each document's place in the token stream."""
    return tokenize_documents(read_table(spark, data_dir, "documents"))
