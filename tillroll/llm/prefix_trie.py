"""The trie of conversations that begin alike, with totals of every subtree.

Each distinct sequence of first turns is a node. Nodes are found by a hash of their turns, so
equal beginnings meet in a grouping and no conversation is compared with another. A node is
then named by its depth and the lowest conversation in it.

Totals move up in bands of fixed height: inside a band, each node adds to its ancestors
there. The bands' top nodes form a lower trie, which is totalled alike, and what they have
in all is then added to the band above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import frames

#: Levels in which a node adds to its ancestors at once.
BAND = 32
#: Turns of a conversation that lie in one window; a longer one is dealt to several tasks.
SLICE = 1024
#: Ids that are joined to one text before a node's members are put in a row.
CHUNK = 1024


def _run(rows: DataFrame, order: str, column: str, total, add) -> DataFrame:
    """Replaces a column by its running total along each conversation.

    Each slice of a conversation is a window of its own. What lies before it comes from one
    row per slice.
    """
    sums = rows.groupBy("conv_id", "slice").agg(total(column).alias("before"))
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("conv_id", "slice", F.coalesce(total("before").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("conv_id", "slice").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    own = rows.withColumn(column, total(column).over(inside)).join(sums, ["conv_id", "slice"])
    return own.withColumn(column, add(F.col(column), F.col("before"))).drop("before")


def _hashed_turns(turns: DataFrame) -> DataFrame:
    """Each turn's depth, a hash of all turns up to it, and the bytes of its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.floor(F.col("turn") / SLICE).alias("slice"),
        F.struct("turn", role.alias("role"), F.xxhash64(F.lit(1), role, text).alias("a"),
                 F.xxhash64(F.lit(2), role, text).alias("b")).alias("at"),
        F.octet_length(text).cast("bigint").alias("bytes"), F.lit(1).cast("bigint").alias("depth"),
    ).withColumn("slice", F.coalesce("slice", F.lit(-(1 << 62)).cast("bigint")))
    rows = _run(frames.store(rows, "turns"), "at", "depth", F.sum, lambda own, before: own + before)
    # with its depth in each hash, the same turns in another order are another node
    rows = frames.store(rows.select(
        "conv_id", "depth", F.floor(F.col("depth") / SLICE).alias("slice"), "bytes",
        F.xxhash64("at.a", "depth").alias("a"), F.xxhash64("at.b", "depth").alias("b"),
    ), "numbered-turns")
    for key in ("a", "b"):
        rows = _run(rows, "depth", key, F.bit_xor, lambda own, before: own.bitwiseXOR(before))
    return rows.select("conv_id", F.struct("depth", "a", "b").alias("node"), "bytes")


def _band_sums(path: DataFrame, own: DataFrame) -> DataFrame:
    """Adds each node's values to its ancestors of the same band, and to itself."""
    up = Window.partitionBy("conv_id", F.floor(F.col("level") / BAND)).orderBy(F.desc("level"))
    values = [name for name in own.columns if name not in ("conv_id", "level")]
    laid = path.join(own, ["conv_id", "level"], "left")
    sums = laid.select(F.col("top_conv").alias("conv_id"), "level", *(F.sum(name).over(up).alias(name) for name in values))
    return sums.groupBy("conv_id", "level").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in values))


def subtree_sums(path: DataFrame, own: DataFrame) -> DataFrame:
    """Sums over every node's subtree, the node included.

    ``path`` has, for each conversation and level, the lowest conversation of its node there
    (``top_conv``). ``own`` has the values of nodes, by that conversation and level.
    """
    sums = frames.store(_band_sums(path, own), "band-sums")
    tops = F.col("level") % BAND == 0
    if path.agg(F.max("level")).first()[0] in (None, *range(BAND)):
        return sums
    higher = F.floor(F.col("level") / BAND)
    whole = subtree_sums(
        frames.store(path.where(tops).withColumn("level", higher), "band-tops"),
        sums.where(tops).withColumn("level", higher),
    )
    # what lies below a band counts for the node that it hangs on, the last level of the band
    below = whole.where("level > 0").withColumn("level", F.col("level") * BAND - 1)
    values = [name for name in own.columns if name not in ("conv_id", "level")]
    both = own.unionByName(below).groupBy("conv_id", "level").agg(*(F.sum(name).alias(name) for name in values))
    return frames.store(_band_sums(path, both), "band-sums")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per node over its chunks, which follow each other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "level", "ids")), strict=True):
            if key != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield _digested(done)
    if node:
        yield _digested([(*node, digest.hexdigest())])


def _digested(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    kinds = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], ["conv_id", "level", "ends_sha256"]
    )


def ends(path: DataFrame) -> DataFrame:
    """A digest of the conversations that end at each node: their ids in order, by commas."""
    last = path.groupBy("conv_id").agg(F.max(F.struct("level", "top_conv")).alias("end"))
    chunks = last.groupBy(
        F.col("end.top_conv").alias("conv_id"), "end.level", F.floor(F.col("conv_id") / CHUNK).alias("chunk")
    ).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ordered = chunks.repartition("conv_id", "level").sortWithinPartitions("conv_id", "level", "chunk")
    return ordered.mapInArrow(_digest, "conv_id bigint, level bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one on.

    ``turns`` has conv_id, turn, role and text; ``conversations`` names by conv_id those that
    may have no turn. Turns lie in the order of ``turn``, null first, equal ones by role and a
    hash of their text. Null roles and texts are empty, repeated rows are turns of their own,
    and rows without a conv_id are left out. Of each node: its lowest conversation, depth,
    the parent's lowest conversation, members, children, childless nodes below, the bytes
    saved by storing shared turns once, and a digest of the members that end there.
    """
    zero = F.lit(0).cast("bigint")
    ids = conversations.select(F.col("conv_id").cast("bigint")).union(turns.select(F.col("conv_id").cast("bigint")))
    roots = ids.where("conv_id is not null").distinct().select(
        "conv_id", F.struct(zero.alias("depth"), zero.alias("a"), zero.alias("b")).alias("node"), zero.alias("bytes")
    )
    rows = frames.store(_hashed_turns(turns).unionByName(roots), "beginnings")
    nodes = rows.groupBy("node").agg(
        F.min("conv_id").alias("top_conv"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes")
    )
    nodes = frames.store(nodes, "nodes")
    path = frames.join_uneven(rows.select("conv_id", "node"), nodes.select("node", "top_conv"), "node")
    path = frames.store(path.select("conv_id", F.col("node.depth").alias("level"), "top_conv"), "path")

    above = path.select("conv_id", (F.col("level") + 1).alias("level"), F.col("top_conv").alias("parent_conv_id"))
    tree = nodes.select(F.col("top_conv").alias("conv_id"), F.col("node.depth").alias("level"), "n_convs", "bytes")
    tree = frames.store(tree.join(above, ["conv_id", "level"], "left"), "tree")
    children = tree.where("level > 0").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("level") - 1).alias("level")
    ).agg(F.count("*").alias("n_children"))
    tree = frames.store(tree.join(children, ["conv_id", "level"], "left").fillna(0, "n_children"), "tree")
    own = tree.select(
        "conv_id", "level", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
    )
    found = tree.join(subtree_sums(path, own), ["conv_id", "level"]).join(ends(path), ["conv_id", "level"], "left")
    return found.select(
        "conv_id", F.col("level").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
