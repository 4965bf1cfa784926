"""Warehouse builds: which days load, and the state that loading them leaves.

A day's load is all or nothing: it is rejected when its proposed rows break
any batch rule (see ``operators.rules.batch_violations``), and every day is
rejected while any non-null sale_date in the extract fails to parse. Those
decisions depend on the extract alone, never on the stored state, so the
status of every day is computed in one pass over the extract.

The state that the loaded days leave is computed by
``operators.merge.replay``, which equals loading the days one by one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import unparseable_date
from tillroll.model import LOOKUPS
from tillroll.operators.merge import (
    ReplayResult,
    WarehouseState,
    initial_state,
    replay,
    schedule_frame,
)
from tillroll.operators.rules import any_raised, batch_violations, own_rule_flags
from tillroll.session import checkpoint_dir
from tillroll.sources.extract import conform, read_extract, read_table


@dataclass(frozen=True)
class DayStatus:
    sale_day: dt.date
    lines: int
    valid: bool  # no batch rule broken on that day


@dataclass
class DayPlan:
    days: list[DayStatus]  # every sale day of the extract, ascending
    dates_parse: bool  # no non-null sale_date failed to parse

    def loadable(self, day: dt.date) -> bool:
        return self.dates_parse and any(d.sale_day == day and d.valid for d in self.days)

    def loaded_days(self) -> list[dt.date]:
        if not self.dates_parse:
            return []
        return [d.sale_day for d in self.days if d.valid]


def extract_lines(spark: SparkSession, extract: DataFrame) -> DataFrame:
    """Conformed lines, keeping the cleaned sale_date text for date checks."""
    return conform(extract, keep_sale_date=True)


def plan_days(lines: DataFrame) -> DayPlan:
    """Status of every sale day.

    The result is one row per calendar day present, collected to the driver
    to schedule the loads; its size is bounded by the calendar. A proposed row
    has the values of one line, so only days with a line that breaks a rule by
    itself can be rejected; the others need no search for first lines.
    """
    at_fault = any_raised(own_rule_flags())
    if "unfit" in lines.columns:
        at_fault |= F.size("unfit") > 0
    per_day = lines.groupBy("sale_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(unparseable_date(F.col("sale_date"), F.col("sale_day")).cast("int")).alias("bad"),
        F.max(at_fault.cast("int")).alias("at_fault"),
    )
    rows = per_day.collect()
    suspect = [r["sale_day"] for r in rows if r["at_fault"] and r["sale_day"] is not None]
    broken = set()
    if suspect:
        found = batch_violations(lines.where(F.col("sale_day").isin(*suspect)), ["sale_day"])
        broken = {r["sale_day"] for r in found.select("sale_day").distinct().collect()}
    dates_parse = not any(r["bad"] for r in rows)
    days = sorted(
        (
            DayStatus(r["sale_day"], int(r["lines"]), r["sale_day"] not in broken)
            for r in rows
            if r["sale_day"] is not None
        ),
        key=lambda d: d.sale_day,
    )
    return DayPlan(days, dates_parse)


def known_state(spark: SparkSession, sf_dir: str) -> WarehouseState:
    """Initial state from the stored lookups, customers and products."""
    return initial_state(
        spark,
        read_table(spark, sf_dir, "known_labels"),
        read_table(spark, sf_dir, "known_customers"),
        read_table(spark, sf_dir, "known_products"),
    )


def load_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return extract_lines(spark, read_extract(spark, f"{sf_dir}/line_extract.parquet"))


@dataclass
class Build:
    plan: DayPlan
    result: ReplayResult
    schedule: list[tuple[int, dt.date]]


def build_state(spark: SparkSession, lines: DataFrame, state: WarehouseState) -> Build:
    """The state left by loading every loadable day in ascending order,
    with the day statuses collected (for reports)."""
    plan = plan_days(lines)
    sched = [(i + 1, d) for i, d in enumerate(plan.loaded_days())]
    result = replay(state, lines, schedule_frame(spark, sched))
    return Build(plan, result, sched)


def loadable_days(lines: DataFrame) -> DataFrame:
    """Schedule of the full build as a lazy DataFrame: one row per loadable
    sale day, numbered by the day itself (days load in date order).

    Every day drops out when any non-null sale_date fails to parse. The
    result has one row per calendar day, however large the extract.
    """
    days = lines.where(F.col("sale_day").isNotNull()).select("sale_day").distinct()
    broken = batch_violations(lines.where(F.col("sale_day").isNotNull()), ["sale_day"]).select("sale_day")
    bad_date = (
        lines.where(unparseable_date(F.col("sale_date"), F.col("sale_day")))
        .select(F.lit(1).alias("_k"))
        .limit(1)
    )
    ok = days.join(broken, "sale_day", "left_anti").withColumn("_k", F.lit(1))
    ok = ok.join(bad_date, "_k", "left_anti").drop("_k")
    return ok.select(F.unix_date("sale_day").cast("bigint").alias("load_seq"), "sale_day")


def built_state(spark: SparkSession, lines: DataFrame, state: WarehouseState) -> WarehouseState:
    """The state of the full build as one lazy plan (lookups materialised)."""
    schedule = loadable_days(lines)
    if checkpoint_dir(spark):
        # One row per day: materialising it keeps the validation out of
        # every later plan that reads the schedule.
        schedule = schedule.checkpoint(eager=True)
    return replay(state, lines, schedule).state


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("sale_day", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("items_inserted", T.LongType()),
        T.StructField("customers_inserted", T.LongType()),
        T.StructField("customers_updated", T.LongType()),
        T.StructField("products_inserted", T.LongType()),
        T.StructField("sales_inserted", T.LongType()),
        T.StructField("labels_inserted", T.LongType()),
    ]
)


def pivot_stats(stats: DataFrame) -> DataFrame:
    """Per-load counts in columns, from the long (load, table) form."""
    label_tables = [lk.table for lk in LOOKUPS]
    ins = F.col("rows_inserted")
    return stats.groupBy("load_seq").agg(
        F.sum(F.when(F.col("table_name") == "sale_items", ins)).alias("items_inserted"),
        F.sum(F.when(F.col("table_name") == "customers", ins)).alias("customers_inserted"),
        F.sum(F.when(F.col("table_name") == "customers", F.col("rows_updated"))).alias(
            "customers_updated"
        ),
        F.sum(F.when(F.col("table_name") == "products", ins)).alias("products_inserted"),
        F.sum(F.when(F.col("table_name") == "sales", ins)).alias("sales_inserted"),
        F.sum(F.when(F.col("table_name").isin(*label_tables), ins)).alias("labels_inserted"),
    )


def build_report(spark: SparkSession, build: Build, stats: DataFrame | None = None) -> DataFrame:
    """One row per sale day: status, batch lines and rows each day added."""
    seq_of = {d: s for s, d in build.schedule}
    days = spark.createDataFrame(
        [
            (d.sale_day, "loaded" if d.sale_day in seq_of else "rejected", d.lines, seq_of.get(d.sale_day))
            for d in build.plan.days
        ],
        "sale_day date, status string, lines bigint, load_seq bigint",
    )
    counts = pivot_stats(stats if stats is not None else build.result.stats)
    zero = F.lit(0).cast("bigint")
    cols = [f.name for f in REPORT_SCHEMA.fields]
    return (
        days.join(counts, "load_seq", "left")
        .select(
            "sale_day",
            "status",
            "lines",
            *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in cols[3:]],
        )
        .select(*cols)
    )
