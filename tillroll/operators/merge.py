"""Merging batches of extract lines into the warehouse state.

The warehouse's merge rules depend only on *which load first holds* a key
and *which load last holds* a customer:

- a lookup label first seen in a load gets the domain's highest id plus
  one, in order of first appearance (load, then file order); known labels
  keep their ids; a new channel keeps the campaign of its first line;
- a customer, product, sale or sale line not yet stored is inserted from
  its first line (load, then file order) and never changes afterwards,
  except that
- a stored customer's first name, last name and email are overwritten, even
  with NULL, by its first line in file order of every later load holding it.

So loading a whole schedule of daily loads one after another gives the same
tables as one set-based pass in which each key takes the ``min`` (or, for
customer names, the latest load's first line) over a struct ordered by
(load sequence, loaded_at, source_file, line_no). :func:`replay` is that
pass. It is plain aggregation, so map-side combining keeps hot keys (the
shared guest account, best-selling products) cheap, and no key's rows are
ever gathered into one task.

A *schedule* lists the loads that succeed: ``(load_seq, sale_day)`` rows,
one per load. The same day may be loaded more than once (a replayed
request); a replay inserts nothing but still overwrites customer names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.model import (
    CUSTOMERS_SCHEMA,
    LABELS_SCHEMA,
    LOOKUP_BY_DOMAIN,
    LOOKUPS,
    PRODUCTS_SCHEMA,
    SALE_ITEMS_SCHEMA,
    SALES_SCHEMA,
)
from tillroll.operators.rules import label_rows
from tillroll.session import checkpoint_dir

# Lookups hold label vocabularies; they are broadcast only below this size.
MAX_BROADCAST_LABELS = 2_000_000

SCHEDULE_SCHEMA = T.StructType(
    [T.StructField("load_seq", T.LongType(), False), T.StructField("sale_day", T.DateType())]
)


@dataclass
class WarehouseState:
    """The stored tables: lookups in long form plus the four entity tables."""

    labels: DataFrame  # domain, label_id, label, campaign_name
    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    sale_items: DataFrame

    def lookup_table(self, domain: str) -> DataFrame:
        """One lookup in its warehouse form (id, label[, campaign_name])."""
        lk = LOOKUP_BY_DOMAIN[domain]
        rows = self.labels.where(F.col("domain") == domain)
        cols = [F.col("label_id").alias(lk.id_column), F.col("label").alias(lk.label_column)]
        if domain == "channel":
            cols.append(F.col("campaign_name"))
        return rows.select(*cols)

    def tables(self) -> dict[str, DataFrame]:
        """The eleven warehouse tables, parents before children."""
        out = {lk.table: self.lookup_table(lk.domain) for lk in LOOKUPS}
        out.update(
            customers=self.customers,
            products=self.products,
            sales=self.sales,
            sale_items=self.sale_items,
        )
        return out


def initial_state(
    spark: SparkSession,
    known_labels: DataFrame,
    known_customers: DataFrame,
    known_products: DataFrame,
) -> WarehouseState:
    """State before any load: stored lookups, customers and products; no
    sales or lines."""
    return WarehouseState(
        labels=known_labels.select(*[F.col(f.name).cast(f.dataType) for f in LABELS_SCHEMA.fields]),
        customers=known_customers.select(
            *[F.col(f.name).cast(f.dataType) for f in CUSTOMERS_SCHEMA.fields]
        ),
        products=known_products.select(
            *[F.col(f.name).cast(f.dataType) for f in PRODUCTS_SCHEMA.fields]
        ),
        sales=spark.createDataFrame([], SALES_SCHEMA),
        sale_items=spark.createDataFrame([], SALE_ITEMS_SCHEMA),
    )


def schedule_frame(spark: SparkSession, loads: Sequence[tuple[int, dt.date]]) -> DataFrame:
    """A schedule from (load_seq, sale_day) pairs held by the driver."""
    return spark.createDataFrame([(int(s), d) for s, d in loads], SCHEDULE_SCHEMA)


@dataclass
class ReplayResult:
    """Outcome of a replay: the state after it, what it added, its counts."""

    state: WarehouseState
    new_labels: DataFrame
    new_customers: DataFrame
    new_products: DataFrame
    new_sales: DataFrame
    new_sale_items: DataFrame
    stats: DataFrame  # load_seq, table_name, rows_inserted, rows_updated
    kept_customers: DataFrame  # stored customers after their name updates
    customer_names: DataFrame  # per customer in the loads: latest names, email, load_seq
    batch: DataFrame  # the scheduled lines, with their first and last load
    schedule: DataFrame

    def with_new_rows(self, **frames: DataFrame) -> "ReplayResult":
        """The same replay with some new-row frames replaced (for example by
        materialised copies); customers and counts follow them."""
        parts = {
            "new_labels": self.new_labels,
            "new_customers": self.new_customers,
            "new_products": self.new_products,
            "new_sales": self.new_sales,
            "new_sale_items": self.new_sale_items,
        }
        parts.update(frames)
        st = self.state
        state = WarehouseState(
            labels=st.labels,
            customers=self.kept_customers.unionByName(parts["new_customers"].drop("load_seq")),
            products=st.products,
            sales=st.sales,
            sale_items=st.sale_items,
        )
        stats = _load_stats(
            self.batch, self.schedule, parts["new_labels"], parts["new_customers"],
            parts["new_products"], parts["new_sales"], parts["new_sale_items"],
        )
        return ReplayResult(state=state, stats=stats, kept_customers=self.kept_customers,
                            customer_names=self.customer_names, batch=self.batch,
                            schedule=self.schedule, **parts)


def _ord(seq: Column) -> Column:
    """Load sequence, then file order."""
    return F.struct(seq.alias("seq"), F.col("loaded_at"), F.col("source_file"), F.col("line_no"))


def _first(order: Column, *payload: Column) -> Column:
    """The payload (with its order as field ``o``) of the row first in
    ``order``; an aggregate that combines map-side."""
    return F.min_by(F.struct(order.alias("o"), *payload), order)


def _resolver(labels: DataFrame, broadcastable: bool):
    def resolve(df: DataFrame, domain: str, label_col: str, id_name: str) -> DataFrame:
        side = labels.where(F.col("domain") == domain).select(
            F.col("label").alias(f"_lbl_{id_name}"), F.col("label_id").alias(id_name)
        )
        if broadcastable:
            side = F.broadcast(side)
        return df.join(side, F.col(label_col) == F.col(f"_lbl_{id_name}"), "left").drop(
            f"_lbl_{id_name}"
        )

    return resolve


def replay(
    state: WarehouseState,
    lines: DataFrame,
    schedule: DataFrame,
    materialize_labels: bool = True,
) -> ReplayResult:
    """Apply a schedule of successful loads to ``state`` in one pass.

    ``lines`` are conformed extract lines (see ``sources.extract.conform``);
    only lines whose sale day is in the schedule take part. ``schedule``
    must be small (one row per load). Returns full tables after the loads,
    the rows each table gained, and per-load counts.

    A load sees all lines of its sale day, unless the lines name the first and
    the last load that see them (``first_seq``, ``last_seq``).
    """
    day_loads = schedule.groupBy("sale_day").agg(
        F.min("load_seq").alias("first_seq"), F.max("load_seq").alias("last_seq")
    )
    batch = lines if "first_seq" in lines.columns else lines.join(F.broadcast(day_loads), "sale_day")

    # Lookups: first appearance of each label over the loads.
    labs = label_rows(
        batch, ["first_seq", "loaded_at", "source_file", "line_no"]
    ).where(F.col("label").isNotNull())
    # Most lines hold only stored labels; leave those out before looking for first lines.
    known = state.labels.select("domain", "label").distinct()
    if materialize_labels and known.count() <= MAX_BROADCAST_LABELS:
        known = F.broadcast(known)
    unseen = labs.join(known, ["domain", "label"], "left_anti").groupBy("domain", "label").agg(
        _first(_ord(F.col("first_seq")), F.col("campaign").alias("c")).alias("m")
    )
    top = state.labels.groupBy("domain").agg(F.max("label_id").alias("_top"))
    by_appearance = Window.partitionBy("domain").orderBy(F.col("m.o"))
    new_labels = (
        unseen.join(top, "domain", "left")
        .withColumn("label_id", F.coalesce("_top", F.lit(0)) + F.row_number().over(by_appearance))
        .select(
            "domain",
            F.col("label_id").cast("bigint").alias("label_id"),
            "label",
            F.when(F.col("domain") == "channel", F.col("m.c")).alias("campaign_name"),
            F.col("m.o.seq").alias("load_seq"),
        )
    )
    # Lookups are vocabularies, small next to the lines: materialise them
    # once, check their size, and broadcast them into every entity join.
    # Without materialising, adaptive execution decides from measured sizes.
    all_labels = state.labels.withColumn("load_seq", F.lit(None).cast("bigint")).unionByName(new_labels)
    broadcastable = False
    if materialize_labels and checkpoint_dir(lines.sparkSession):
        all_labels = all_labels.checkpoint(eager=True)
        broadcastable = all_labels.count() <= MAX_BROADCAST_LABELS
        new_labels = all_labels.where(F.col("load_seq").isNotNull())
    labels = all_labels.drop("load_seq")
    # A label stored under several ids stands for the lowest, so no row doubles.
    ids = labels.groupBy("domain", "label").agg(F.min("label_id").alias("label_id"))
    resolve = _resolver(ids, broadcastable)

    # Customers: insert from the first line; names and email from the first
    # line of the latest load holding the customer.
    cust = batch.groupBy("customer_id").agg(
        _first(
            _ord(F.col("first_seq")),
            F.struct("gender", "signup_date", "age_range", "country").alias("r"),
        ).alias("ins"),
        _first(
            _ord(-F.col("last_seq")),
            F.struct("first_name", "last_name", "email").alias("r"),
        ).alias("upd"),
    )
    known_ids = state.customers.select("customer_id")
    fresh = cust.join(known_ids, "customer_id", "left_anti")
    fresh = resolve(fresh, "age_range", "ins.r.age_range", "age_range_id")
    fresh = resolve(fresh, "country", "ins.r.country", "country_id")
    new_customers = fresh.select(
        "customer_id",
        F.col("upd.r.first_name").alias("first_name"),
        F.col("upd.r.last_name").alias("last_name"),
        F.col("upd.r.email").alias("email"),
        F.col("ins.r.gender").alias("gender"),
        "age_range_id",
        F.col("ins.r.signup_date").alias("signup_date"),
        "country_id",
        F.col("ins.o.seq").alias("load_seq"),
    )
    touched = cust.select("customer_id", "upd")
    kept = state.customers.join(touched, "customer_id", "left")
    kept = kept.select(
        "customer_id",
        *[
            F.when(F.col("upd").isNotNull(), F.col(f"upd.r.{c}")).otherwise(F.col(c)).alias(c)
            for c in ("first_name", "last_name", "email")
        ],
        "gender",
        "age_range_id",
        "signup_date",
        "country_id",
    )
    customers = kept.unionByName(new_customers.drop("load_seq"))

    # Products, sales and sale lines: insert-only from the first line.
    def first_rows(key: str, cols: Sequence[str]) -> DataFrame:
        return batch.groupBy(key).agg(
            _first(_ord(F.col("first_seq")), F.struct(*cols).alias("r")).alias("ins")
        )

    prod = first_rows(
        "product_id",
        ["product_name", "category", "brand", "color", "size", "catalog_price", "cost_price"],
    )
    prod = prod.join(state.products.select("product_id"), "product_id", "left_anti")
    for domain, id_name in (
        ("category", "category_id"),
        ("brand", "brand_id"),
        ("color", "color_id"),
        ("size", "size_id"),
    ):
        prod = resolve(prod, domain, f"ins.r.{domain}", id_name)
    new_products = prod.select(
        "product_id",
        F.col("ins.r.product_name").alias("product_name"),
        "category_id",
        "brand_id",
        "color_id",
        "size_id",
        F.col("ins.r.catalog_price").alias("catalog_price"),
        F.col("ins.r.cost_price").alias("cost_price"),
        F.col("ins.o.seq").alias("load_seq"),
    )
    products = state.products.unionByName(new_products.drop("load_seq"))

    sale = first_rows("sale_id", ["sale_day", "customer_id", "channel"])
    sale = sale.join(state.sales.select("sale_id"), "sale_id", "left_anti")
    sale = resolve(sale, "channel", "ins.r.channel", "channel_id")
    new_sales = sale.select(
        "sale_id",
        F.col("ins.r.sale_day").alias("sale_date"),
        F.col("ins.r.customer_id").alias("customer_id"),
        "channel_id",
        F.col("ins.o.seq").alias("load_seq"),
    )
    sales = state.sales.unionByName(new_sales.drop("load_seq"))

    item = first_rows(
        "item_id", ["sale_id", "product_id", "quantity", "original_price", "discount_applied"]
    )
    item = item.join(state.sale_items.select("item_id"), "item_id", "left_anti")
    new_items = item.select(
        "item_id",
        *[F.col(f"ins.r.{c}").alias(c) for c in ("sale_id", "product_id", "quantity", "original_price", "discount_applied")],
        F.col("ins.o.seq").alias("load_seq"),
    )
    sale_items = state.sale_items.unionByName(new_items.drop("load_seq"))

    stats = _load_stats(
        batch, schedule, new_labels, new_customers, new_products, new_sales, new_items
    )
    return ReplayResult(
        state=WarehouseState(labels, customers, products, sales, sale_items),
        new_labels=new_labels,
        new_customers=new_customers,
        new_products=new_products,
        new_sales=new_sales,
        new_sale_items=new_items,
        stats=stats,
        kept_customers=kept,
        customer_names=touched.select(
            "customer_id",
            F.col("upd.r.first_name").alias("first_name"),
            F.col("upd.r.last_name").alias("last_name"),
            F.col("upd.r.email").alias("email"),
            (-F.col("upd.o.seq")).alias("load_seq"),
        ),
        batch=batch,
        schedule=schedule,
    )


def _load_stats(
    batch: DataFrame,
    schedule: DataFrame,
    new_labels: DataFrame,
    new_customers: DataFrame,
    new_products: DataFrame,
    new_sales: DataFrame,
    new_items: DataFrame,
) -> DataFrame:
    """Per-load inserted and updated row counts, one row per (load, table).

    A customer held by a load is an update unless that load inserted it,
    so updates = distinct customers of the load's day - customers inserted.
    """
    table_of = F.create_map(*[F.lit(x) for lk in LOOKUPS for x in (lk.domain, lk.table)])
    inserted = [
        new_labels.select("load_seq", F.element_at(table_of, F.col("domain")).alias("table_name")),
        new_customers.select("load_seq", F.lit("customers").alias("table_name")),
        new_products.select("load_seq", F.lit("products").alias("table_name")),
        new_sales.select("load_seq", F.lit("sales").alias("table_name")),
        new_items.select("load_seq", F.lit("sale_items").alias("table_name")),
    ]
    ins = inserted[0]
    for part in inserted[1:]:
        ins = ins.unionByName(part)
    ins_counts = ins.groupBy("load_seq", "table_name").agg(F.count(F.lit(1)).alias("rows_inserted"))

    day_customers = (
        batch.select("sale_day", "customer_id")
        .distinct()
        .groupBy("sale_day")
        .agg(F.count(F.lit(1)).alias("_dc"))
    )
    names = [lk.table for lk in LOOKUPS] + ["customers", "products", "sales", "sale_items"]
    grid = schedule.select(
        "load_seq", "sale_day", F.explode(F.array(*[F.lit(t) for t in names])).alias("table_name")
    )
    out = (
        grid.join(ins_counts, ["load_seq", "table_name"], "left")
        .join(day_customers, "sale_day", "left")
        .select(
            "load_seq",
            "table_name",
            F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"),
            F.when(
                F.col("table_name") == "customers",
                F.coalesce("_dc", F.lit(0)) - F.coalesce("rows_inserted", F.lit(0)),
            )
            .otherwise(F.lit(0))
            .cast("bigint")
            .alias("rows_updated"),
        )
    )
    return out
