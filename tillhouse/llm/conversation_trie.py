"""What conversations have in common from their first turn on, as a trie of turns.

A node stands for the turns that some conversations share from the start. Training on the
trie instead of on the conversations saves the repeated tokens.

Conversations are compared by fingerprints: each turn gives two 64-bit hashes together with its
position, and those of the first turns combine to the fingerprint of a prefix. Identical
conversations are collapsed into one weighted sequence, and only such sequences are
unfolded into their prefixes. Texts are never shuffled, and neither a very long
conversation nor a very common one is gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tillhouse.llm.positions import BLOCK, with_blocks, with_positions
from tillhouse.llm.storage import keep

# A prefix is known by its number of turns and two hashes.
NODE = ["depth", "x", "y"]
PARENT = ["parent_depth", "parent_x", "parent_y"]
NODE_TYPES = "depth long, x long, y long"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _hashed_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One slim row for each turn (conv_id, depth, x, y, bytes), and one of depth 0 for each conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.filter("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("second"), role, text).alias("b"), F.octet_length(text).cast("long").alias("bytes"))
    placed = with_positions(slim, "conv_id", "turn", "role", "a", "b")
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    return placed.select("conv_id", F.col("position").alias("depth"), F.xxhash64("position", "a", "b").alias("x"),
                         F.xxhash64("b", "position", "a").alias("y"), "bytes").unionByName(
        ids.filter("conv_id is not null").distinct().select("conv_id", *(zero.alias(c) for c in (*NODE, "bytes"))))


def _paths(turns: DataFrame, sequences: DataFrame) -> DataFrame:
    """The prefixes of each sequence: the node, its parent, and the bytes of all turns ``through`` it.

    Hashes and bytes are added up within blocks of turns; what comes before a block is added to the few
    sequences that have more than one.
    """
    blocks = with_blocks(sequences.withColumn("zero", F.lit(0).cast("long")), "zero", "length").drop("zero")
    rows = turns.withColumn("block", F.floor(F.col("depth") / BLOCK)).join(blocks, ["conv_id", "block"])
    total = (F.bit_xor("x").alias("x_before"), F.bit_xor("y").alias("y_before"), F.sum("bytes").alias("bytes_before"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.filter(F.col("length") >= BLOCK).groupBy("conv_id", "block").agg(*total).select(
        "conv_id", "block", F.bit_xor("x_before").over(earlier).alias("x_before"),
        F.bit_xor("y_before").over(earlier).alias("y_before"), F.sum("bytes_before").over(earlier).alias("bytes_before"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("long")

    def through(column: str, combined: Column) -> Column:
        start = F.coalesce(f"{column}_before", zero)
        return combined + start if column == "bytes" else combined.bitwiseXOR(start)

    summed = rows.select("*", F.bit_xor("x").over(so_far).alias("x_block"), F.bit_xor("y").over(so_far).alias("y_block"),
                         F.sum("bytes").over(so_far).alias("bytes_block")).join(before, ["conv_id", "block"], "left")
    x, y = through("x", F.col("x_block")), through("y", F.col("y_block"))
    return summed.select(
        "conv_id", "block", "length", "weight", "total", "depth", x.alias("x"), y.alias("y"),
        F.when(F.col("depth") > 0, F.col("depth") - 1).alias("parent_depth"), x.bitwiseXOR(F.col("x")).alias("parent_x"),
        y.bitwiseXOR(F.col("y")).alias("parent_y"), "bytes", through("bytes", F.col("bytes_block")).alias("through"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of rows that follow one another and belong to the same node, as text."""
    for batch in batches:
        runs: list[list] = []
        for depth, x, y, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
            if not runs or runs[-1][:3] != [depth, x, y]:
                runs.append([depth, x, y, conv_id, []])
            runs[-1][4].append(str(conv_id))
        if runs:
            columns = [*zip(*runs)]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array([",".join(ids) for ids in columns[4]])],
                                             names=[*NODE, "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum for the parts of each node, which may reach over several batches."""
    node, digest = None, None

    def rows(done: list) -> pa.RecordBatch:
        nodes, values = [*zip(*(n for n, _ in done))], [d.hexdigest() for _, d in done]
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in nodes), pa.array(values)], names=[*NODE, "ends_sha256"])

    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in (0, 1, 2, 4))):
            if key != node:
                if node is not None:
                    done.append((node, digest))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if done:
            yield rows(done)
    if node is not None:
        yield rows([(node, digest)])


def _ends(conversations: DataFrame) -> DataFrame:
    """For each node the checksum of the ids of the conversations that end there, in ascending order.

    Ids are sorted and joined in ranges, so that the ids of a very common conversation are dealt over
    many tasks; only joined text then passes through the one task that computes its checksum.
    """
    order = [*NODE, "conv_id"]
    parts = conversations.select(*order).repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(_joined_ids, f"{NODE_TYPES}, first long, ids string")
    return parts.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(_digests, f"{NODE_TYPES}, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text), one row for each node.

    A node is a distinct sequence of first turns, compared by role and text; the root has none.
    Its members are the conversations that start with it.

    * ``conv_id``: the smallest member, which with ``depth``, the number of turns, names the node
    * ``parent_conv_id``: the smallest member of the node one turn up; null for the root
    * ``n_convs``: members; ``n_children``: nodes one turn further; ``n_leaves``: nodes without children below it, or itself
    * ``saved_tokens``: bytes of text that need not be repeated at the node and below: those of each
      node's last turn, times its members but one
    * ``ends_sha256``: checksum of the ids of the members that end here, ascending and joined by commas

    ``turn`` may be of any type that can be sorted, and null comes first; equal ones follow by role, then in an
    order that depends on the text alone. Null roles and texts count as empty, repeated rows
    as turns of their own. Rows without a conv_id are left out. ``conversations`` (conv_id) may
    name more conversations, which have no turns and end at the root. Without conversations there is no row.
    Other columns are ignored.
    """
    rows = keep(_hashed_turns(turns, conversations), "hashed-turns")
    whole = keep(rows.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"),
                                             F.sum("bytes").alias("total")), "whole-conversations")
    # Identical conversations become one sequence, told by the smallest of them.
    sequences = keep(whole.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"),
                                              F.min("total").alias("total")), "sequences")
    paths = keep(_paths(rows, sequences.select("conv_id", "weight", "total", F.col("depth").alias("length"))), "prefixes")
    nodes = keep(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum(F.col("weight") * F.col("total")).alias("member_bytes"),
        F.min(F.col("through") - F.col("bytes")).alias("before"), *(F.min(c).alias(c) for c in PARENT)), "nodes")
    children = nodes.filter("depth > 0").groupBy(*(F.col(p).alias(c) for p, c in zip(PARENT, NODE))).agg(F.count("*").alias("n_children"))
    leaves = sequences.join(children, NODE, "left_anti")

    # Every node belongs to its smallest member, whose nodes follow one another down to its end. So the
    # bytes that a subtree holds once are those of its members' own nodes, less the ones above the subtree.
    starts = nodes.groupBy("conv_id").agg(F.min("before").alias("start"))
    own = sequences.join(starts, "conv_id").select("conv_id", (F.col("total") - F.col("start")).alias("own"), F.lit(0).alias("leaf"))
    shares = own.unionByName(leaves.select("conv_id", F.lit(0).cast("long").alias("own"), F.lit(1).alias("leaf"))) \
        .groupBy("conv_id").agg(F.sum("own").alias("own"), F.sum("leaf").alias("leaf")) \
        .join(sequences.select("conv_id", F.col("depth").alias("length"), F.lit(0).cast("long").alias("zero")), "conv_id")
    below = paths.select("conv_id", "block", *NODE).join(with_blocks(shares, "zero", "length"), ["conv_id", "block"]) \
        .groupBy(*NODE).agg(F.sum("own").alias("held_once"), F.sum("leaf").alias("n_leaves"))

    parents = nodes.select(*(F.col(c).alias(p) for p, c in zip(PARENT, NODE)), F.col("conv_id").alias("parent_conv_id"))
    held_once = F.col("held_once") - (F.col("before") - F.col("start"))
    return nodes.join(below, NODE).join(starts, "conv_id").join(children, NODE, "left").join(_ends(whole), NODE, "left") \
        .join(parents, PARENT, "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
            (F.col("member_bytes") - F.col("n_convs") * F.col("before") - held_once).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
