"""JSON record staging of one day's split frames.

Between steps, a day's split frames (before any id is assigned) can be
staged as JSON record files and read back with declared types. JSON keeps
decimals exact when they are read back with a decimal schema, dates as
ISO text, and nulls as absent fields.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.model import LOOKUPS
from tillroll.operators.ordering import keep_first
from tillroll.sources.extract import file_order
from tillroll.sources.store import run_concurrently


def split_frames(batch: DataFrame) -> dict[str, DataFrame]:
    """The eleven frames of a batch of conformed lines: the distinct labels
    of each lookup (null counting as a value; channels as distinct
    (channel, campaign) pairs), the first line per customer, product and
    sale in file order, and every sale line."""
    frames: dict[str, DataFrame] = {}
    for lk in LOOKUPS:
        if lk.domain == "channel":
            frames[lk.table] = batch.select(
                F.col("channel").alias(lk.label_column), F.col("channel_campaigns").alias("campaign_name")
            ).distinct()
        else:
            frames[lk.table] = batch.select(F.col(lk.source).alias(lk.label_column)).distinct()
    order = [file_order()]
    frames["customers"] = keep_first(
        batch, ["customer_id"], order,
        ["first_name", "last_name", "email", "gender", "age_range", "signup_date", "country"],
    )
    frames["products"] = keep_first(
        batch, ["product_id"], order,
        ["product_name", "category", "brand", "color", "size", "catalog_price", "cost_price"],
    )
    frames["sales"] = keep_first(
        batch, ["sale_id"], order, [F.col("sale_day").alias("sale_date"), "customer_id", "channel"]
    )
    frames["sale_items"] = batch.select(
        "item_id", "sale_id", "product_id", "quantity", "original_price", "discount_applied"
    )
    return frames


def stage_json(frames: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write each frame as a folder of JSON records; returns the folders."""
    paths = {}
    for name, df in frames.items():
        path = os.path.join(root, name)
        df.write.mode("errorifexists").json(path)
        paths[name] = path
    return paths


def read_staged(spark: SparkSession, paths: dict[str, str], schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """Read staged frames back with their declared schemas."""
    return {name: spark.read.schema(schemas[name]).json(path) for name, path in paths.items()}


def round_trip_report(spark: SparkSession, frames: dict[str, DataFrame], root: str) -> DataFrame:
    """Stage, read back, and compare each frame as a multiset."""
    written = {name: df.checkpoint(eager=True) for name, df in frames.items()}
    paths = stage_json(written, root)
    back = read_staged(spark, paths, {n: df.schema for n, df in written.items()})

    def compare(name: str) -> tuple:
        df, got = written[name], back[name]
        n_w, n_r = df.count(), got.count()
        same = n_w == n_r and df.exceptAll(got).isEmpty() and got.exceptAll(df).isEmpty()
        return (name, n_w, n_r, bool(same))

    rows = run_concurrently(compare, list(written))
    return spark.createDataFrame(rows, "frame string, rows_written bigint, rows_read bigint, same boolean")
