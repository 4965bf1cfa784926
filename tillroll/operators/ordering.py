"""Order-sensitive operators: keep-first deduplication and global positions.

Delivered lines carry their order explicitly (loaded_at, source_file,
line_no), so nothing here depends on how Spark happens to split or shuffle
the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str | Column],
) -> DataFrame:
    """The whole first row per key, by ``order``, nulls kept as they are.

    Implemented as ``min_by`` over the order: it is an ordinary aggregate,
    so each map task combines its own rows first and a key holding a large
    share of the data costs one row per task in the shuffle, not all of its
    rows in one task.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    payload = [F.col(c) if isinstance(c, str) else c for c in columns]
    first = df.groupBy(*keys).agg(
        F.min_by(F.struct(*payload), F.struct(*order_cols)).alias("_first")
    )
    return first.select(*keys, "_first.*")


#: Estimated bytes that one task sorts.
SORT_BYTES = 128 << 20


def partitions_for(df: DataFrame) -> int:
    """Partitions to sort ``df`` in: as many as its estimated size needs, and no
    fewer than the session's number of shuffle partitions."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # operators without statistics multiply the estimate; a shuffle holds no more than this
    return min(max(least, size // SORT_BYTES + 1), max(least, 100_000))


def with_position(
    df: DataFrame, order: Sequence[str], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Number rows 1..n in ``order`` across the whole DataFrame.

    Rows tied on ``order`` take consecutive numbers in an arbitrary order.
    The data is range-partitioned on the order (plus a per-row tie-breaker,
    so even a run of identical rows can be split), sorted within each
    partition, and numbered locally; partition sizes, one small row per
    partition, give each partition's offset. No step gathers all rows into
    one task.

    The range-partitioned, locally numbered rows are checkpointed to the
    shared folder before the partition sizes are counted, so both reads see
    the same partition ids and local numbers.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = "_tie"
    keyed = df.withColumn(tie, F.monotonically_increasing_id())
    sort_cols = [*order, tie]
    ranged = (
        keyed.repartitionByRange(parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        # Materialised once: partition ids and local numbers must be the
        # same in the size count and in the numbering below.
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first_seq")
    )
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_seq") - F.col("_first_seq") + 1).cast("bigint")
    )
    return numbered.drop(tie, "_part", "_seq", "_n", "_first_seq", "_offset")
