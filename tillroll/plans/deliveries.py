"""Loading an extract as it arrives, delivery by delivery.

Late lines belong to sale days that were loaded before. After each delivery,
every sale day that got lines is loaded again with all its lines landed so
far, so late lines reach the warehouse and nothing is stored twice.

A day's first lines never change as more of them land, so once it breaks a
rule it stays rejected. That makes the status of every load known in one pass
over the extract, and the loads of many deliveries one replay: a line is seen
by the loads of its sale day from its own delivery on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import unparseable_date
from tillroll.operators.merge import SCHEDULE_SCHEMA
from tillroll.operators.rules import batch_violations
from tillroll.plans.loads import load_schedule, stage
from tillroll.sources.store import WarehouseStore

KIND = "delivery"
REPORT = (
    "delivery_day date, sale_day date, status string, new_lines bigint, lines bigint, items_inserted bigint"
)


def planned_loads(lines: DataFrame) -> DataFrame:
    """One row per delivery day and sale day that it brings lines of.

    ``lines`` have their ``delivery_day``. A load is rejected once a proposed row of
    its sale day breaks a rule, or any sale date landed so far is no date.
    """
    days = lines.where("sale_day is not null")
    brought = days.groupBy("delivery_day", "sale_day").agg(F.count(F.lit(1)).alias("new_lines"))
    broken = batch_violations(days, ["sale_day"], carry=["delivery_day"])
    broken = broken.groupBy("sale_day").agg(F.min("delivery_day").alias("broken_on"))
    undated = lines.where(unparseable_date(F.col("sale_date"), F.col("sale_day")))
    undated_on = F.lit(undated.agg(F.min("delivery_day")).first()[0]).cast("date")
    so_far = Window.partitionBy("sale_day").orderBy("delivery_day").rowsBetween(Window.unboundedPreceding, 0)
    stopped = F.least("broken_on", undated_on)
    return brought.join(broken, "sale_day", "left").select(
        "delivery_day", "sale_day",
        F.when(stopped <= F.col("delivery_day"), "rejected").otherwise("loaded").alias("status"),
        "new_lines", F.sum("new_lines").over(so_far).alias("lines"),
    )


def _seen_by(lines: DataFrame, loads: DataFrame) -> DataFrame:
    """The lines that any of the loads sees, with the first and the last of these."""
    of_day = loads.groupBy("sale_day").agg(F.collect_list(F.struct("delivery_day", "load_seq")).alias("loads"))
    seen = F.transform(
        F.filter("loads", lambda load: load["delivery_day"] >= F.col("delivery_day")), lambda load: load["load_seq"]
    )
    return (
        lines.join(F.broadcast(of_day), "sale_day").withColumn("seen", seen).where(F.size("seen") > 0)
        .withColumn("first_seq", F.array_min("seen")).withColumn("last_seq", F.array_max("seen"))
        .drop("loads", "seen")
    )


def load_deliveries(
    store: WarehouseStore, lines: DataFrame, days_per_commit: int = 62, max_commits: int | None = None
) -> DataFrame:
    """Load all deliveries that the warehouse has not seen, in order of their day.

    A delivery day is the UTC date of ``loaded_at``. Its loads are committed together, up
    to ``days_per_commit`` days at a time, with their report; run again, the next day
    not reported comes first, so a stop loses and repeats no delivery. ``max_commits``
    bounds the work of one run. Returns the report of all loads so far.
    """
    spark = store.spark
    landed = lines.withColumn("delivery_day", F.to_date("loaded_at"))
    done = store.read_reports(spark.createDataFrame([], REPORT).schema, KIND)
    plan = planned_loads(landed).join(F.broadcast(done.select("delivery_day").distinct()), "delivery_day", "left_anti")
    # one row per load, few for each calendar day
    pending = sorted(plan.collect(), key=lambda row: (row["delivery_day"], row["sale_day"]))
    days = sorted({row["delivery_day"] for row in pending})
    for place in range(0, len(days), days_per_commit)[:max_commits]:
        chunk = set(days[place : place + days_per_commit])
        _load_chunk(store, landed, [row for row in pending if row["delivery_day"] in chunk])
    return store.read_reports(done.schema, KIND)


def _load_chunk(store: WarehouseStore, landed: DataFrame, rows: list) -> None:
    spark, base = store.spark, store.next_seq()
    numbered = spark.createDataFrame(
        [(base + place, *row) for place, row in enumerate(rows)],
        "load_seq long, delivery_day date, sale_day date, status string, new_lines long, lines long",
    )
    last, span = base + len(rows) - 1, (rows[0]["delivery_day"], rows[-1]["delivery_day"])
    load_id, loads = f"{KIND}-{span[0]}-{base}", numbered.where("status = 'loaded'")

    def report(stats: DataFrame | None) -> DataFrame:
        items = F.lit(0).cast("long").alias("items_inserted")
        names = ("delivery_day", "sale_day", "status", "new_lines", "lines")
        if stats is None:
            return numbered.select(*names, items)
        stored = stats.where("table_name = 'sale_items'").select("load_seq", F.col("rows_inserted").alias("items_inserted"))
        return numbered.join(stored, "load_seq", "left").select(*names, F.coalesce("items_inserted", F.lit(0)).alias("items_inserted"))

    if all(row["status"] != "loaded" for row in rows):
        store.write_load(load_id, last, KIND, {}, report(None), span, store.row_counts())
        return
    seen = stage(_seen_by(landed, loads).drop("delivery_day"))
    schedule = loads.select(*SCHEDULE_SCHEMA.fieldNames())
    load_schedule(store, seen, schedule, load_id, KIND, lambda _, stats: report(stats), last, span)
