"""Exact token counts at every prefix of a text, by dynamic programming.

Byte-pair encoding has a local test: a sequence of tokens is *the* encoding of
a string if merging each neighbouring pair's symbols afresh gives that pair
back.  So the encoding of a word's first ``i`` symbols ends in the one token
that may follow the encoding of what precedes it, and its length is one more
than the length there.  Filling this table from left to right gives the count at
every prefix in one pass, and "how much of this text fits in 2,048 tokens?" is
looked up instead of encoded again.

Words are encoded independently, so a text's table is the running sum over its
words, however long it goes on without spaces; tables of frequent words are kept
in a bounded cache.  :func:`prefix_counts` returns the tables, to be stored and
asked for any budget; :func:`count_tokens` looks one budget up as it goes.

Defined results: null and empty texts have no tokens; strings of special tokens
inside a text count as one token each, as the tokenizer's default has it;
repeated rows are counted alike; other columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub
from unicodedata import category, is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldplan.llm.tables import read_table

TOKEN_LIMIT = 2_048
CACHED_WORDS = 1_200_000
CACHED_LENGTH = 64
STEP_BYTES = 4
PUNCTUATION = ".,;:!?%$#*"
#: For symbols, which no merge has made.
UNMADE = (-1, "", "")


class PrefixCounter:
    """Token counts for a BPE tokenizer whose words end in a marked symbol and never span white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.end = model["end_of_word_suffix"]
        self.rank = {tuple(pair): i for i, pair in enumerate(model["merges"])}
        self.made = {left + right: (i, left, right) for (left, right), i in self.rank.items()}
        self.final = frozenset(t.removesuffix(self.end) for t in model["vocab"] if t.endswith(self.end))
        self.inner = frozenset(t for t in model["vocab"] if not t.endswith(self.end))
        self.longest = max(map(len, self.inner | self.final))
        special = sorted((re.escape(t["content"]) for t in settings["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(special) or r"(?!)")
        library = Tokenizer.from_file(path)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.stands = lru_cache(maxsize=1 << 19)(self._stands)
        self.letter = lru_cache(maxsize=1 << 16)(self._letter)
        self.steps = _Steps(self)

    def _stands(self, left: str, right: str) -> bool:
        """Whether merging the symbols of two tokens afresh gives the same two tokens.

        The merges that made them are undone, latest first.  They fail to stand if
        at some point a merge across their border would have come earlier.
        """
        rank, made = self.rank, self.made
        limit = len(rank)
        while True:
            if rank.get((left, right), limit) < limit:
                return False
            (left_rank, _, left_end), (right_rank, right_start, _) = made.get(left, UNMADE), made.get(right, UNMADE)
            if left_rank > right_rank:
                limit, left = left_rank, left_end
            elif right_rank >= 0:
                limit, right = right_rank + 1, right_start
            else:
                return True

    def _letter(self, letter: str) -> str:
        """A letter as the library's words spell it; empty if it is not simply one letter there."""
        lower = self.normalize(letter)
        words = self.split(lower)
        return words[0][0] if len(lower) == len(words) == 1 else ""

    def word_prefixes(self, word: str, ends: Iterable[int]) -> list[int]:
        """Token counts of ``word[:end]`` for each end, as words of their own."""
        inner, final, stands, mark, longest = self.inner, self.final, self.stands, self.end, self.longest
        lasts, lengths, closed = [""], [0], [0]  # of each prefix: the last token and the length, and the length if the word ends there
        for end in range(1, len(word) + 1):
            last = close = None
            for start in range(end - longest if end > longest else 0, end):
                part = word[start:end]
                if last is None and part in inner and (not start or stands(lasts[start], part)):
                    last, length = part, lengths[start] + 1
                    if close is not None:
                        break
                if close is None and part in final and (not start or stands(lasts[start], part + mark)):
                    close = lengths[start] + 1
                    if last is not None:
                        break
            else:
                raise ValueError(f"the vocabulary cannot encode {word[:end]!r}")
            lasts.append(last)
            lengths.append(length)
            closed.append(close)
        return [closed[end] for end in ends]

    def prefixes(self, chunk: str) -> list[int]:
        """Token counts of ``chunk[:1]``, ``chunk[:2]``, ... as texts of their own; the chunk has no spaces."""
        counts: list[int] = []
        before = at = 0
        for special in self.special.finditer(chunk) if "<" in chunk else ():
            # Until its last character is there, a special token is ordinary text.
            counts += [before + n for n in self.plain_prefixes(chunk[at:special.end() - 1])]
            before = (counts[special.start() - 1] if special.start() > at else before) + 1
            counts.append(before)
            at = special.end()
        return counts + [before + n for n in self.plain_prefixes(chunk[at:])]

    def plain_prefixes(self, text: str) -> list[int]:
        """The same for a text without special tokens."""
        if text.isalpha() and is_normalized("NFC", text):
            letters = list(map(self.letter, text))
            if all(letters):
                return self.word_prefixes("".join(letters), accumulate(map(len, letters)))
        pieces = list(text) if is_normalized("NFC", text) else composed(text)
        lower = [self.normalize(piece) for piece in pieces]
        whole = "".join(lower)
        at, starts = [0] * (len(whole) + 1), [0] * (len(whole) + 1)
        done = total = last = 0
        for word, (start, end) in self.split(whole):
            at[done:start + 1] = [total] * (start + 1 - done)
            starts[done + 1:start + 1] = range(done + 1, start + 1)
            ends = accumulate(len(c.encode()) for c in whole[start:end])  # the library's word has a symbol for each byte
            at[start + 1:end + 1] = [total + n for n in self.word_prefixes(word, ends)]
            if end - start == 3 and whole[start] == "'" and whole[start + 1].isalpha():
                at[start + 2] = total + self.count("'") + self.count(whole[start + 1])  # half of "'re" is two words
            # A letter after a lone apostrophe may still become one word with it.
            starts[start + 1:end + 1] = [last if whole[last:start] == "'" else start] * (end - start)
            done, total, last = end, at[end], start
        at[done + 1:] = [total] * (len(whole) - done)
        starts[done + 1:] = range(done + 1, len(whole) + 1)
        counts, place = [], 0
        for piece, letters in zip(pieces, lower):
            for end in range(1, len(piece)):  # inside a letter that is written as several characters
                start = starts[place]
                counts.append(at[start] + self.count(whole[start:place] + self.normalize(piece[:end])))
            place += len(letters)
            counts.append(at[place])
        return counts

    def count(self, text: str) -> int:
        """Tokens of a few normalized characters."""
        return sum(self.word_prefixes(word, [len(word)])[0] for word, _ in self.split(text))

    def measure(self, text: str) -> np.ndarray:
        """The token counts of ``text[:0]``, ``text[:1]``, ... up to the whole text."""
        steps = b"".join(map(self.steps.__getitem__, text.replace("\n", " ").split(" ")))
        counts = np.zeros(len(text) + 1, np.int32)
        np.cumsum(np.frombuffer(steps, np.int32)[:-1], out=counts[1:])
        return counts


class _Steps(dict):
    """By how much each character of a chunk, and the space after it, raises the token count; filled on first use."""

    def __init__(self, counter: PrefixCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, chunk: str) -> bytes:
        body = chunk.rstrip(PUNCTUATION)
        if body != chunk and body.isalpha() and body.lower().isalpha():  # these marks never join the letters before them
            steps = self[body][:-STEP_BYTES] + self[chunk[len(body):]]
        else:
            counts = [0, *self.counter.prefixes(chunk)]
            steps = array("i", [*map(sub, counts[1:], counts), 0]).tobytes()
        if len(chunk) <= CACHED_LENGTH:
            self[chunk] = steps
        return steps


def composed(text: str) -> list[str]:
    """The text in pieces that normalization never joins: each character with the marks and vowels that may merge into it."""
    pieces: list[str] = []
    for c in text:
        if pieces and (category(c)[0] == "M" or "\u1161" <= c <= "\u11c2"):
            pieces[-1] += c
        else:
            pieces.append(c)
    return pieces


def longest_fit(counts: np.ndarray, limit: int) -> int:
    """How many leading characters make at most ``limit`` tokens.

    Counts inside a word can fall again, so the last prefix that fits is wanted.
    """
    return len(counts) - 1 if counts[-1] <= limit else int(np.flatnonzero(counts <= limit)[-1])


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """One counter per Python worker; it serves all its tasks."""
    return PrefixCounter(path)


def prefix_tables(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[tuple[pa.RecordBatch, list[str], list[np.ndarray]]]:
    """Each batch with its texts and their counts at every prefix."""
    counts = counter(tokenizer)
    for batch in batches:
        texts = [text.as_py() or "" for text in batch["text"]]
        yield batch, texts, list(map(counts.measure, texts))
        if len(counts.steps) > CACHED_WORDS:
            counts.steps.clear()


def prefix_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, counts``: the tokens of each text's first 0, 1, 2, ... characters, in one pass without a shuffle.

    Stored once, the table answers every budget through :func:`fitting_chars`.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, tables in prefix_tables(batches, tokenizer):
            # One row at a time: a table takes four bytes for each character.
            for i, table in enumerate(tables):
                rows = pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), pa.array(table))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(i, 1), rows], names=["doc_id", "counts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, counts array<int>")


def fitting_chars(counts: Column | str, limit: Column | int) -> Column:
    """How many leading characters keep within ``limit`` tokens, looked up in a text's prefix counts."""
    counts = F.col(counts) if isinstance(counts, str) else counts
    fits = F.transform(counts, lambda n: n <= limit)
    return F.size(counts) - F.array_position(F.reverse(fits), True)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit, fitting_chars``, in one pass without a shuffle.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    ``fitting_chars`` is where to cut the text so that it keeps within ``limit``.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts, tables in prefix_tables(batches, tokenizer):
            tokens = [int(table[-1]) for table in tables]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], pa.array([len(text.encode()) for text in texts], pa.int64()), pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()), pa.array([longest_fit(table, limit) for table in tables], pa.int64()),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's length in tokens and how much of it fits a context window."""
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
