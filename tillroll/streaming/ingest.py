"""Structured Streaming loads of delivered extract files.

A file stream reads the delivered files, oldest first. Spark's streaming state holds each
item's first accepted line in file order (loaded_at, source_file, line_no), so a batch
looks at its own files and at the state of their items, never at the stored lines. A batch
appends the lines that it made first: those of new items, and of items whose earlier line
came late. Readers take the earliest stored line of an item. The result therefore does not
depend on how the files were split into batches, and a batch that is repeated after a stop
changes nothing.

The state grows with the number of items. For more than the executors' memory holds, set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.

Each task of a stream with state reports on all parts of the state to the driver, so what a
batch sends there grows with the square of their number. Batches are therefore bounded by
their bytes, not by their number of files, and the state has ``STATE_PARTITIONS`` at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.functions.measures import item_total
from tillroll.model import EXTRACT_SCHEMA, ORDER_COLUMNS
from tillroll.operators.ordering import keep_first
from tillroll.session import setting
from tillroll.sources.extract import conform, file_order

LINE_COLUMNS = (
    "item_id", "sale_id", "product_id", "quantity", "original_price", "discount_applied", "sale_day",
)
STORED_COLUMNS = (*LINE_COLUMNS, *ORDER_COLUMNS)

#: Parts of a stream's state at most; a session with fewer shuffle partitions has as many as those.
STATE_PARTITIONS = 48
#: Bytes of delivered files that a batch reads, unless it is bounded by their number.
BATCH_BYTES = 512 << 20


def delivered_files(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The stream of the Parquet files in ``landing_dir``, oldest first, in bounded batches."""
    files = spark.readStream.schema(EXTRACT_SCHEMA).option("latestFirst", "false")
    if files_per_trigger:
        return files.option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
    return files.option("maxBytesPerTrigger", BATCH_BYTES).parquet(landing_dir)


def start_with_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Starts a stream whose state has a bounded number of parts.

    A stream takes the session's settings when it starts, so they hold again right after."""
    name = "spark.sql.shuffle.partitions"
    with setting(spark, name, str(min(int(spark.conf.get(name)), STATE_PARTITIONS))):
        return writer.start()


def warehouse_line_rules() -> Column:
    """A line the warehouse accepts: a sale day, the sale line's required
    values present and a positive quantity."""
    return (
        F.col("sale_day").isNotNull()
        & F.col("sale_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("original_price").isNotNull()
        & F.col("discount_applied").isNotNull()
        & (F.col("quantity") > 0)
    )


def has_sale_day() -> Column:
    return F.col("sale_day").isNotNull()


def new_first_lines(lines: DataFrame) -> DataFrame:
    """Of a stream of lines, those that become their item's first line in the current batch."""
    batch_time = F.current_timestamp()  # the same for all rows of a batch, also when it is repeated
    kept = F.struct(*(name for name in STORED_COLUMNS if name != "item_id"), "added_at")
    dated = lines.withColumn("added_at", batch_time)
    first = dated.groupBy("item_id").agg(F.min_by(kept, file_order()).alias("line"))
    return first.where(F.col("line.added_at") == batch_time).select("item_id", "line.*").select(*STORED_COLUMNS)


def start_line_stream(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    checkpoint_location: str,
    accept: Column | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Loads the lines of the Parquet files in ``landing_dir`` that ``accept`` holds for (by
    default, ``warehouse_line_rules``) into Parquet files in ``target``.

    ``target`` belongs to this stream. With ``available_now`` the stream ends once all
    delivered files are read; started again with the same checkpoint, it reads the new ones.
    """
    delivered = delivered_files(spark, landing_dir, files_per_trigger)
    lines = conform(delivered).where(warehouse_line_rules() if accept is None else accept)
    rows = new_first_lines(lines)
    # so that the target can be read before anything is delivered
    spark.createDataFrame([], rows.schema).write.mode("append").parquet(target)

    def append(batch: DataFrame, _: int) -> None:
        batch.write.mode("append").parquet(target)

    writer = rows.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint_location)
    return start_with_state(spark, writer.trigger(availableNow=True) if available_now else writer)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until the stream has consumed every available file."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def loaded_lines(spark: SparkSession, target: str) -> DataFrame:
    """Loaded sale lines: one row per item with the kept line and its file."""
    stored = spark.read.parquet(target)
    return keep_first(stored, ["item_id"], [file_order()], [*LINE_COLUMNS[1:], "source_file"])


def daily_totals(lines: DataFrame) -> DataFrame:
    """Per sale day: distinct sales, items, units and net amount."""
    q, p, d = F.col("quantity"), F.col("original_price"), F.col("discount_applied")
    net = F.when(q.isNotNull() & p.isNotNull() & d.isNotNull(), item_total(q, p, d))
    return lines.groupBy("sale_day").agg(
        F.count_distinct("sale_id").alias("sales"),
        F.count(F.lit(1)).alias("items"),
        F.sum(q).cast("bigint").alias("units"),
        F.sum(net).cast(T.DecimalType(32, 2)).alias("net_amount"),
    )


def daily_sales(spark: SparkSession, target: str) -> DataFrame:
    """The counts of every sale day by the lines loaded so far, late ones included."""
    return daily_totals(loaded_lines(spark, target))
