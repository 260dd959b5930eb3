"""The prefix trie of a collection of conversations, some of them rebuilt from parts of others.

Conversations that begin with the same turns share work: what a model computed
for the common part can be used again.  A trie's nodes are the distinct
beginnings, and each node tells how many conversations start with it and how
many words are saved below it.

A conversation may be *spliced*: its first turns come from another conversation
and the rest are its own.  Rebuilt texts are never written out.  A sequence of
turns has a fingerprint that composes: with turn hashes ``t`` and a multiplier
``r``, it is the sum of ``t[i] * r**i`` modulo a prime.  So the fingerprint of a
rebuilt beginning follows from those of stored beginnings: the other
conversation's head, plus the own turns up to this one less those cut off, moved
to their new place by a power of ``r``.

Equal fingerprints are proven equal.  Every row keeps a reference to its last
stored turn and the fingerprint before it; within a node all must agree, and
turns with one reference must have the same role and text.  If anything differs,
all is done again with the next multiplier.

Sums over a node's subtree need no walk through the trie.  Each node belongs to
its smallest conversation, and the nodes of one conversation form a chain down to
its end.  A subtree consists of the chains of the node's members, but for the
part of its own chain that lies above it.

Defined results: turns are put in order by ``turn`` (null first), then role and
text; null roles and texts are empty; repeated rows are turns of their own; rows
without a ``conv_id`` belong to no conversation; other columns are ignored.  A
collection without conversations has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldplan.llm.tables import WORD, store

#: The two greatest primes below 2 ** 31; products of remainders fit a long.
PRIMES = (2_147_483_647, 2_147_483_629)
MULTIPLIERS = (1_103_515_245, 69_069_069, 1_664_525_011)
#: Turns of a conversation that are summed in one piece, as a power of two.
PIECE_BITS = 16
#: Conversation ids written into one piece of a node's list, as a power of two.
IDS_BITS = 10
NODE = ["depth", "print"]


def power(base: int, exponent: Column, prime: int) -> Column:
    """``base ** exponent`` modulo a prime, for exponents below 2 ** 31."""
    result, square = F.lit(1).cast("long"), base % prime
    for bit in range(31):
        factor = F.when(F.getbit(exponent, F.lit(bit)) == 1, F.lit(square)).otherwise(F.lit(1)).cast("long")
        result, square = result * factor % prime, square * square % prime
    return result


def packed(prints: Sequence[Column]) -> Column:
    return prints[0] * (1 << 31) + prints[1]


def running(rows: DataFrame, group: str, order: str, amounts: dict[str, Column], bits: int = PIECE_BITS) -> DataFrame:
    """Add sums over the group's rows up to this one; long groups are summed in pieces that several tasks share."""
    pieces = rows.withColumns({"_piece": F.shiftright(order, bits), **amounts})
    keys = [group, "_piece"]
    earlier = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        pieces.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in amounts))
        .select(*keys, *(F.sum(name).over(earlier).alias(f"_{name}") for name in amounts))
        .filter(" OR ".join(f"_{name} IS NOT NULL" for name in amounts))
    )
    within = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = pieces.withColumns({name: F.sum(name).over(within) for name in amounts}).join(carried, keys, "left")
    whole = {name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in amounts}
    return summed.withColumns(whole).drop("_piece", *(f"_{name}" for name in amounts))


def contents(conversations: DataFrame, seed: int) -> DataFrame:
    rows = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return rows.withColumn("turn_id", F.xxhash64("role", "text", F.lit(seed)))


def stored_turns(conversations: DataFrame, multiplier: int, bits: int = PIECE_BITS) -> DataFrame:
    """One row per turn, without its text: its reference, its position from 1, and the fingerprints up to it.

    ``p0, p1`` are the fingerprints with this turn, ``q0, q1`` those before it.
    """
    # Sorted over all partitions, so that a conversation of any length is put in order by many tasks.
    ordered = (
        contents(conversations, multiplier).repartitionByRange("conv_id", "turn")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "turn_id", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
                F.monotonically_increasing_id().alias("place"))
    )
    numbered = running(store(ordered, "turn-order"), "conv_id", "place", {"position": F.lit(1).cast("long")}, bits)
    terms = {f"t{i}": F.pmod("turn_id", F.lit(p)) * power(multiplier, F.col("position"), p) % p for i, p in enumerate(PRIMES)}
    summed = running(numbered.withColumns(terms), "conv_id", "position", {f"p{i}": F.col(f"t{i}") for i in range(2)}, bits)
    return store(summed.select(
        "conv_id", "position", "turn_id", "words",
        *((F.col(f"p{i}") % p).alias(f"p{i}") for i, p in enumerate(PRIMES)),
        *(((F.col(f"p{i}") - F.col(f"t{i}")) % p).alias(f"q{i}") for i, p in enumerate(PRIMES)),
    ), "stored-turns")


def beginnings(turns: DataFrame, splices: DataFrame, multiplier: int) -> DataFrame:
    """One row per conversation and depth: ``conv_id, depth, print, before, turn_id, words, ends``.

    ``splices`` (``conv_id, head_id, head_turns``) names the conversations whose
    first ``head_turns`` turns are replaced by those of ``head_id``.
    """
    sizes = turns.groupBy("conv_id").agg(F.max("position").alias("size"))
    spliced = sizes.join(splices, "conv_id", "left").withColumn("head_turns", F.coalesce("head_turns", F.lit(0)).cast("long"))
    wanted = spliced.filter("head_turns > 0").select(
        F.col("conv_id").alias("of"), F.col("head_id").alias("conv_id"), F.explode(F.sequence(F.lit(1).cast("long"), "head_turns")).alias("position")
    )
    heads = store(wanted.join(turns, ["conv_id", "position"]).drop("conv_id").withColumnRenamed("of", "conv_id"), "heads")
    joints = heads.groupBy("conv_id").agg(F.max(F.struct("position", "p0", "p1")).alias("head"))
    cuts = turns.select("conv_id", F.col("position").alias("head_turns"), F.struct("p0", "p1").alias("cut"))
    seams = store(
        spliced.join(joints, "conv_id", "left").join(cuts, ["conv_id", "head_turns"], "left").select(
            "conv_id", "head_turns", F.coalesce("head.position", F.lit(0)).alias("kept"),
            *(F.coalesce(f"head.p{i}", F.lit(0)).alias(f"h{i}") for i in range(2)),
            *(F.coalesce(f"cut.p{i}", F.lit(0)).alias(f"c{i}") for i in range(2)),
        ).join(sizes, "conv_id").withColumn("length", F.col("kept") + F.greatest(F.col("size") - F.col("head_turns"), F.lit(0))),
        "seams",
    )

    def rebuilt(name: str) -> Column:
        back = F.col("head_turns") - F.col("kept")  # by so many places the own turns move forward
        return packed([
            (F.col(f"h{i}") + F.pmod(F.col(f"{name}{i}") - F.col(f"c{i}"), F.lit(p)) * power(pow(multiplier, -1, p), back, p)) % p
            for i, p in enumerate(PRIMES)
        ])

    stored = lambda name: packed([F.col(f"{name}{i}") for i in range(2)])
    row = lambda depth, now, before: ["conv_id", depth.alias("depth"), now.alias("print"), before.alias("before"), "turn_id", "words",
                                      (depth == F.col("length")).alias("ends")]
    own = turns.join(seams, "conv_id").filter("position > head_turns")
    own = own.select(*row(F.col("position") - F.col("head_turns") + F.col("kept"), rebuilt("p"), rebuilt("q")))
    taken = heads.join(seams.select("conv_id", "length"), "conv_id").select(*row(F.col("position"), stored("p"), stored("q")))
    nothing = F.lit(0).cast("long")
    roots = seams.withColumns({"turn_id": nothing, "words": nothing}).select(*row(nothing, nothing, nothing))
    return store(own.unionByName(taken).unionByName(roots), "beginnings")


def differ(conversations: DataFrame, turns: DataFrame, nodes: DataFrame, seed: int) -> bool:
    """Whether a node holds two sequences, or a turn reference two texts."""
    if not nodes.filter("turn_id != other_turn OR before != other_before").isEmpty():
        return True
    repeated = turns.groupBy("turn_id").count().filter("count > 1").select("turn_id")
    texts = contents(conversations, seed).join(repeated, "turn_id", "left_semi").select("turn_id", "role", "text").distinct()
    return not texts.groupBy("turn_id").count().filter("count > 1").isEmpty()


def end_digests(rows: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of conversations that end there, ascending and joined by commas.

    Ids are joined in bounded pieces first; a node's pieces are then hashed one after the other.
    """
    pieces = rows.filter("ends").groupBy(*NODE, F.shiftright("conv_id", IDS_BITS).alias("piece")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        as_batch = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.int64(), pa.string()))], names=[*NODE, "ends_sha256"]
        )
        for batch in batches:
            done = []
            for *now, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
                if now == node:
                    sha.update(b",")
                else:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = now, hashlib.sha256()
                sha.update(ids.encode())
            yield as_batch(done)
        if node:
            yield as_batch([(*node, sha.hexdigest())])

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
    return ordered.mapInArrow(digest, "depth long, print long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, splices: DataFrame, multipliers: Sequence[int] = MULTIPLIERS, piece_bits: int = PIECE_BITS) -> DataFrame:
    """One row per node.

    ``conv_id`` is the smallest conversation that starts with the node's turns,
    ``depth`` their number, ``parent_conv_id`` the parent's ``conv_id``,
    ``n_convs`` the conversations that start with them, ``n_children`` and
    ``n_leaves`` the nodes right below and the childless ones in the subtree,
    ``saved_tokens`` the words of last turns in the subtree that need no second
    pass, and ``ends_sha256`` tells which conversations end here.
    """
    for multiplier in multipliers:
        turns = stored_turns(conversations, multiplier, piece_bits)
        rows = beginnings(turns, splices, multiplier)
        nodes = store(rows.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
            F.min("turn_id").alias("turn_id"), F.max("turn_id").alias("other_turn"),
            F.min("before").alias("before"), F.max("before").alias("other_before"),
        ), "nodes")
        if not differ(conversations, turns, nodes, multiplier):
            break
    else:
        raise ValueError("different beginnings have equal fingerprints with every multiplier")

    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("before").alias("print")).agg(F.count("*").alias("n_children"))
    valued = nodes.join(children, NODE, "left").fillna(0, ["n_children"]).withColumn("value", (F.col("n_convs") - 1) * F.col("words"))
    valued = store(running(valued, "conv_id", "depth", {"chain": F.col("value")}, piece_bits), "valued-nodes")
    chains = valued.groupBy("conv_id").agg(F.sum("value").alias("all_value"), F.count(F.when(F.col("n_children") == 0, 1)).alias("leaves"))
    subtrees = rows.join(chains, "conv_id").groupBy(*NODE).agg(F.sum("all_value").alias("all_value"), F.sum("leaves").alias("n_leaves"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("before"), F.col("conv_id").alias("parent_conv_id"))
    return (
        valued.join(subtrees, NODE).join(end_digests(rows), NODE, "left").join(parents, ["depth", "before"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("all_value") - F.col("chain") + F.col("value")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
