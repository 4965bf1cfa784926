"""Table steps that the corpus operators share: stored stages and joins on uneven keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import scratch_path

#: A key with more than this share of all rows is dealt to several tasks.
HEAVY_SHARE = 1 / 1000


def store(rows: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Writes a table to the cluster's shared folder and reads it back.

    What is read again is then the same for every task, also after an executor is lost.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def join_uneven(many: DataFrame, one: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Joins stored ``many`` with ``one`` row per key, however often a key occurs in ``many``.

    Rows of a heavy key get a random slice number, and its row in ``one`` is copied for
    each slice. At most 1 / HEAVY_SHARE keys can be heavy, so their list is small at any
    size of the tables and is sent to every task.
    """
    counts = many.groupBy(key).agg(F.count("*").alias("_n"))
    total = many.count()
    heavy = counts.where(F.col("_n") > max(1000.0, total * HEAVY_SHARE)).select(
        key, F.ceil(F.col("_n") / max(1000.0, total * HEAVY_SHARE)).cast("int").alias("_slices")
    )
    heavy = F.broadcast(heavy)
    slices = F.coalesce("_slices", F.lit(1))
    # the slice follows from the row's content, so that a repeated task deals it alike
    drawn = F.pmod(F.xxhash64(*(c for c in many.columns if c != key)), slices).cast("int")
    left = many.join(heavy, key, "left").withColumn("_slice", drawn).drop("_slices")
    right = one.join(heavy, key, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), slices - 1))
    ).drop("_slices")
    return left.join(right, [key, "_slice"], how).drop("_slice")


def components(links: DataFrame) -> DataFrame:
    """The connected groups of a graph: each linked node and its group's ``root``.

    ``links`` has columns a and b. Each round moves every node to the least of its
    neighbours and itself, by an order drawn anew, and keeps only links between different
    places. The graph shrinks by a steady share until no link is left.
    """
    steps, edges = [], store(links.select("a", "b").where("a != b").distinct(), "links")
    while not edges.isEmpty():
        def rank(name: str, turn: int = len(steps)) -> Column:
            return F.struct(F.xxhash64(name, F.lit(turn)).alias("rank"), F.col(name).alias("node"))

        ends = edges.union(edges.select("b", "a"))
        least = ends.groupBy("a").agg(F.min(rank("b")).alias("least"))
        steps.append(store(least.select(F.col("a").alias("node"), F.least("least", rank("a"))["node"].alias("root")), "step"))
        for end in ("a", "b"):
            moved = steps[-1].withColumnRenamed("node", end)
            edges = join_uneven(edges, moved, end).drop(end).withColumnRenamed("root", end)
            edges = store(edges.select("a", "b").where("a != b").distinct() if end == "b" else edges, "links")
    if not steps:
        return edges.selectExpr("a node", "b root")
    groups = steps[0]
    for step in steps[1:]:
        step = step.selectExpr("node root", "root next")
        groups = store(
            join_uneven(groups, step, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "groups"
        )
    return groups
