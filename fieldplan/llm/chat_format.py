"""Chat training texts from reply trees.

A discussion is a tree: messages may have several replies.  Each path from the
first message to one without replies reads as a conversation.

1. Self-joins enumerate the paths.  Each round doubles the distance that one
   join bridges, so a path of 1,000 messages takes ten rounds.  Only ids move.
2. A tree's branches are ranked by the mean score of their messages.
3. Each chosen path becomes one text.  A template marks where turns begin and
   end, and a loss mask names the spans that the assistant wrote.

Texts may hold the template's own control strings.  Those get a backslash after
their first character, and one more if they have some already.  So no control
string is left inside a text, other texts stay as they are, and
:func:`parse` gives back exactly what was written.

Defined results: null roles and texts are empty; a parent that does not exist
makes its replies first messages; rows that repeat a message id are turns that
follow each other; messages that answer each other in a circle have no first
message and are on no path; rows without a ``tree_id`` or ``message_id`` belong
to no tree; other columns are ignored.  A path must fit into one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldplan.llm.tables import store

#: Strings with a meaning of their own to chat models.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
KEY = ["tree_id", "message_id"]


@dataclass(frozen=True)
class Template:
    """``start role newline text end newline`` for each turn."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    controls: tuple[str, ...] = CONTROLS
    learned_role: str = "assistant"

    def __post_init__(self):
        firsts = {c[0] for c in self.controls}
        if not {self.start, self.end} <= set(self.controls) or any(firsts & set(c[1:] + "\\\n") for c in self.controls):
            raise ValueError("controls must include the marks and hold their first characters only once")

    @property
    def pattern(self) -> str:
        rests = {first: "|".join(re.escape(c[1:]) for c in self.controls if c[0] == first) for first in {c[0] for c in self.controls}}
        return "|".join(rf"{re.escape(first)}\\*(?={rest})" for first, rest in rests.items())

    def escape(self, text: str) -> str:
        return re.sub(self.pattern, lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(self.pattern, lambda m: m[0][:1] + m[0][2:], text)


Turn = tuple[str, str]


def format_turns(turns: list[Turn], template: Template = Template()) -> tuple[str, list[tuple[int, int]]]:
    """The text and the spans (code points, end exclusive) from which a model learns."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        # A role takes one line.
        head = template.start + template.escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = template.escape(text)
        if role == template.learned_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, template.end, "\n"]
        at += len(head) + len(body) + len(template.end) + 1
    return "".join(parts), spans


def parse(text: str, template: Template = Template()) -> list[Turn]:
    """The turns that :func:`format_turns` was given."""
    turns = []
    for part in text.split(template.start)[1:]:
        role, _, body = part.removesuffix(template.end + "\n").partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], template.unescape(role))
        turns.append((role, template.unescape(body)))
    return turns


def linked_turns(conversations: DataFrame) -> DataFrame:
    """Conversations (``conv_id, turn, role, text``) as trees in which each turn answers the one before it.

    Turns are put in order by ``turn`` (null first), then role and text.
    """
    rows = conversations.select(
        F.col("conv_id").alias("tree_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = rows.repartitionByRange("tree_id", "turn").sortWithinPartitions("tree_id", "turn", "role", "text")
    placed = store(ordered.select("tree_id", F.monotonically_increasing_id().alias("message_id"), "role", "text"), "turns")
    before = F.lag("message_id").over(Window.partitionBy("tree_id").orderBy("message_id"))
    return placed.join(placed.select(*KEY, before.alias("parent_id")), KEY).withColumn("score", F.lit(0.0))


def reply_paths(messages: DataFrame) -> DataFrame:
    """One row per path and message on it: ``tree_id, leaf_id, message_id, back``, the last counted from the leaf."""
    known = store(messages.dropna(subset=KEY).groupBy(*KEY).agg(F.min("parent_id").alias("parent_id")), "replies")
    parents = known.select("tree_id", F.col("message_id").alias("parent_id"))
    jumps = store(known.join(parents, ["tree_id", "parent_id"]).select(*KEY, F.col("parent_id").alias("to")), "jumps")
    answered = jumps.select("tree_id", F.col("to").alias("message_id")).distinct()
    leaves = known.join(answered, KEY, "left_anti")
    paths = store(leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("back")), "paths")
    distance, most = 1, known.count()
    while distance <= most and not jumps.isEmpty():
        further = paths.join(jumps, KEY).select("tree_id", "leaf_id", F.col("to").alias("message_id"), F.col("back") + distance)
        paths = store(paths.union(further), "paths")
        onward = jumps.select("tree_id", F.col("message_id").alias("to"), F.col("to").alias("further"))
        jumps = store(jumps.join(onward, ["tree_id", "to"]).select(*KEY, F.col("further").alias("to")), "jumps")
        distance *= 2
    # Whoever can still jump further than there are messages goes in a circle.
    return paths.join(jumps.select("tree_id", F.col("message_id").alias("leaf_id")), ["tree_id", "leaf_id"], "left_anti")


def ranked_branches(messages: DataFrame, paths: DataFrame, best: int | None = None) -> DataFrame:
    """``tree_id, leaf_id, score, rank`` of each tree's branches, the highest mean score first; all, or the ``best``."""
    scores = messages.groupBy(*KEY).agg(F.avg("score").alias("score"))
    branches = paths.join(scores, KEY).groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"))
    order = Window.partitionBy("tree_id").orderBy(F.col("score").desc_nulls_last(), "leaf_id")
    ranked = branches.withColumn("rank", F.row_number().over(order))
    return ranked if best is None else ranked.filter(F.col("rank") <= best)


def format_trees(messages: DataFrame, best: int | None = None, template: Template = Template()) -> DataFrame:
    """One row per chosen path: ``tree_id, leaf_id, rank, text, loss_spans``.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``.
    """
    paths = reply_paths(messages)
    chosen = paths.join(ranked_branches(messages, paths, best), ["tree_id", "leaf_id"])
    path = ["tree_id", "leaf_id", "rank"]
    turns = messages.select(*KEY, F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).join(chosen, KEY)
    ordered = turns.repartition("tree_id", "leaf_id").sortWithinPartitions("tree_id", "leaf_id", F.col("back").desc(), "role", "text")
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, turns = None, []

        def formatted() -> pa.RecordBatch:
            text, learned = format_turns(turns, template)
            learned = [{"start": a, "end": b} for a, b in learned]
            columns = [pa.array([v], t) for v, t in zip((*now, text, learned), (*[pa.int64()] * 3, pa.large_string(), spans))]
            return pa.RecordBatch.from_arrays(columns, names=[*path, "text", "loss_spans"])

        for batch in batches:
            for *key, role, text in zip(*(batch[c].to_pylist() for c in (*path, "role", "text"))):
                if key != now:
                    if turns:
                        yield formatted()
                    now, turns = key, []
                turns.append((role, text))
        if turns:
            yield formatted()

    columns = [F.col(c).cast("long") for c in path]
    schema = "tree_id long, leaf_id long, rank long, text string, loss_spans array<struct<start: long, end: long>>"
    return ordered.select(*columns, "role", "text").mapInArrow(write, schema)
