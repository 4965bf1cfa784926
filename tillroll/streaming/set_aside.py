"""Lines of delivered files that a streaming load sets aside, with the rule each breaks.

A line is judged by its own values, so no batch looks at another. Spark's streaming state
remembers which lines were reported: a file that is delivered again adds nothing, and a
restart goes on where the checkpoint stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.extract import conform
from tillroll.streaming.ingest import delivered_files, start_with_state

REQUIRED = ("sale_id", "product_id", "quantity", "original_price", "discount_applied")
KEY = ("source_file", "line_no", "column_name")
SCHEMA = (
    T.StructType().add("source_file", "string").add("line_no", "long").add("column_name", "string")
    .add("rule", "string").add("item_id", "long").add("sale_day", "date")
)


def broken_rules(lines: DataFrame) -> DataFrame:
    """One row for each column at fault: a required value is missing, or nothing was sold."""
    faults = [F.when(F.col(name).isNull(), F.struct(F.lit(name).alias("column_name"), F.lit("not_null").alias("rule")))
              for name in REQUIRED]
    faults.append(F.when(F.col("quantity") <= 0, F.struct(F.lit("quantity").alias("column_name"), F.lit("check").alias("rule"))))
    rows = lines.select("source_file", "line_no", "item_id", "sale_day", F.explode(F.array_compact(F.array(*faults))).alias("v"))
    return rows.select("source_file", "line_no", "v.column_name", "v.rule", "item_id", "sale_day")


def start_set_aside_stream(
    spark: SparkSession, landing_dir: str, target: str, checkpoint_location: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Appends the lines set aside from the files in ``landing_dir`` to Parquet files in ``target``.

    Both folders belong to this stream. It ends once all delivered files are read; started
    again with the same checkpoint, it reads the new ones. The file sink commits each batch
    once, so ``target`` neither lacks nor repeats a line.
    """
    rows = broken_rules(conform(delivered_files(spark, landing_dir, files_per_trigger))).dropDuplicates(list(KEY))
    writer = rows.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint_location)
    return start_with_state(spark, writer.outputMode("append").trigger(availableNow=True))


def set_aside_lines(spark: SparkSession, target: str) -> DataFrame:
    """The lines set aside so far."""
    return spark.read.schema(SCHEMA).parquet(target)
