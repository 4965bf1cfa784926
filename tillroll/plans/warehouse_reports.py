"""Reports on the stored warehouse: its relations, how its rows came about, and what is
bought by whom and together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.merge import WarehouseState
from tillroll.plans import star
from tillroll.plans.live_views import register_views
from tillroll.session import stage
from tillroll.sources.extract import file_order
from tillroll.sources.store import WarehouseStore

PRODUCT_LABELS = ("brand", "category", "color", "size")


def warehouse_catalog(store: WarehouseStore) -> DataFrame:
    """Every stored table and named view with its column and row counts.

    The views are registered for this session and show every later load too."""
    relations = [("table", *item) for item in store.read_state().tables().items()]
    relations += [("view", name, store.spark.table(name)) for name in register_views(store)]
    return reduce(DataFrame.union, (
        rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("relation_name"), F.lit(kind).alias("kind"),
            F.lit(len(rows.columns)).alias("column_count"), "row_count",
        )
        for kind, name, rows in relations
    ))


def customer_cohorts(sold: DataFrame) -> DataFrame:
    """Who buys again: customers by the month of their first purchase, for each later month.

    Lines are summed per customer and month first, so a customer with very many lines
    brings one row per month to the steps after it.
    """
    month = F.trunc("sale_date", "month").alias("month")
    spent = sold.groupBy("customer_id", month).agg(F.sum("item_total").alias("spent"))
    spent = spent.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    months = spent.groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("spent").cast(star.SUM_TYPE).alias("net_revenue")
    )
    # all customers of a cohort buy in its first month
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers")))
    return months.withColumn("cohort_size", size.over(Window.partitionBy("cohort_month"))).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "net_revenue",
    )


def stale_products(state: WarehouseState, lines: DataFrame) -> DataFrame:
    """Stored products that differ from their newest delivered line, and in which columns."""
    compared = sorted(("product_name", "catalog_price", "cost_price", *PRODUCT_LABELS))
    newest = lines.groupBy("product_id").agg(F.max_by(F.struct(*compared), file_order()).alias("newest"))
    stored = state.products
    for domain in PRODUCT_LABELS:
        names = state.lookup_table(domain).toDF(f"{domain}_id", domain)
        stored = stored.join(names, f"{domain}_id", "left")
    differing = [
        F.when(~F.col(name).eqNullSafe(F.col(f"newest.{name}")), F.lit(name)) for name in compared
    ]
    return stored.join(newest, "product_id").select(
        "product_id", F.array_compact(F.array(*differing)).alias("changed_columns"),
        F.col("catalog_price").alias("stored_price"), F.col("newest.catalog_price").alias("newest_price"),
        F.col("cost_price").alias("stored_cost"), F.col("newest.cost_price").alias("newest_cost"),
    ).where(F.size("changed_columns") > 0)


def customer_history(known: DataFrame, lines: DataFrame, loaded_days: DataFrame) -> DataFrame:
    """The names and email that the warehouse holds of each customer after each loaded day.

    ``known`` are the customers stored before the first load. Each loaded day overwrites a
    customer from its first line of that day, so a customer has one state per day that
    holds it, from ``loaded_day`` until before ``next_day``.
    """
    names = ("email", "first_name", "last_name")
    days = lines.join(F.broadcast(loaded_days.select("sale_day")), "sale_day")
    states = days.groupBy("customer_id", F.col("sale_day").alias("loaded_day")).agg(
        F.min_by(F.struct(*names), file_order()).alias("held")
    )
    first = known.select("customer_id", F.lit(None).cast("date").alias("loaded_day"), F.struct(*names).alias("held"))
    # null sorts first, so the stored row comes before all loads
    in_turn = Window.partitionBy("customer_id").orderBy("loaded_day")
    rows = first.unionByName(states).select(
        "*", F.lead("loaded_day").over(in_turn).alias("next_day"), F.lag("held").over(in_turn).alias("before"),
    )
    changed = [
        F.when(F.col("before").isNotNull() & ~F.col(f"held.{name}").eqNullSafe(F.col(f"before.{name}")), F.lit(name))
        for name in names
    ]
    return rows.select(
        "customer_id", "loaded_day", "next_day", "held.first_name", "held.last_name", "held.email",
        F.array_compact(F.array(*changed)).alias("changed_columns"),
    )


def reconcile(lines: DataFrame, days: DataFrame) -> DataFrame:
    """What became of every delivered line, by sale day: stored, repeated, rejected or undated.

    ``days`` has the status of each sale day after the build. An item is stored from its
    first line of the first loaded day that holds it; of identical copies of that line, one
    is stored and the others are repeats. Lines are summed per item and day first, so an
    item delivered very often brings one row per day.
    """
    quantity, price, discount = F.col("quantity"), F.col("original_price"), F.col("discount_applied")
    net = F.coalesce((quantity * (price - discount)).cast(star.SUM_TYPE), F.lit(0).cast(star.SUM_TYPE))
    items = lines.groupBy("sale_day", "item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(net).alias("amount"), F.min_by(net, file_order()).alias("first_amount")
    ).join(F.broadcast(days.select("sale_day", "status")), "sale_day", "left")
    loaded = F.col("status") == "loaded"
    first_day = F.min(F.when(loaded, F.col("sale_day"))).over(Window.partitionBy("item_id"))
    stored = loaded & (F.col("sale_day") == F.col("first_day"))
    other = F.when(F.col("sale_day").isNull(), "undated").when(loaded, "repeated").otherwise("rejected")
    one = F.when(stored, 1).otherwise(0)
    outcomes = F.array(
        F.struct(F.lit("stored").alias("outcome"), one.cast("bigint").alias("lines"),
                 F.when(stored, F.col("first_amount")).otherwise(0).cast(star.SUM_TYPE).alias("amount")),
        F.struct(other.alias("outcome"), (F.col("lines") - one).cast("bigint").alias("lines"),
                 (F.col("amount") - F.when(stored, F.col("first_amount")).otherwise(0)).cast(star.SUM_TYPE).alias("amount")),
    )
    rows = items.withColumn("first_day", first_day).select("sale_day", F.explode(outcomes).alias("o")).where("o.lines > 0")
    return rows.groupBy("sale_day", "o.outcome").agg(
        F.sum("o.lines").alias("lines"), F.sum("o.amount").cast(star.SUM_TYPE).alias("net_amount")
    )


#: Labels that a sale line is delivered with and that the star view takes from stored rows.
BOOKED_LABELS = ("country", "age_range", "category", "brand", "color", "size", "channel", "channel_campaigns")


def misattributed_revenue(sold: DataFrame, lines: DataFrame, days: DataFrame) -> DataFrame:
    """Revenue that the star view books under another label than its line was delivered with.

    Stored customers, products, sales and channels keep their first labels. ``sold`` are the
    star view's rows; an item's line is its first one of the first loaded day in ``days``.
    """
    loaded = lines.join(F.broadcast(days.where("status = 'loaded'").select("sale_day")), "sale_day", "left_semi")
    delivered = loaded.groupBy("item_id").agg(F.min_by(F.struct(*BOOKED_LABELS), file_order("sale_day")).alias("delivered"))
    differing = [
        F.when(~F.col(name).eqNullSafe(F.col(f"delivered.{name}")), F.struct(
            F.lit(name).alias("dimension"), F.col(f"delivered.{name}").alias("sold_as"), F.col(name).alias("booked_as")))
        for name in BOOKED_LABELS
    ]
    moved = sold.join(delivered, "item_id").select("item_total", F.inline(F.array_compact(F.array(*differing))))
    return moved.groupBy("dimension", "sold_as", "booked_as").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("item_total").cast(star.SUM_TYPE).alias("net_revenue")
    )


#: Products of one sale that one task pairs with all others of the sale.
BASKET_SLICE = 200


def bought_together(sold: DataFrame, basket_slice: int = BASKET_SLICE) -> DataFrame:
    """Products held by the same sale, and how much more often than chance (``lift``).

    Every pair is returned once. The products of a very large sale are dealt in slices, each
    paired with the whole sale by a task of its own.
    """
    # four steps read the baskets, so the view behind them is computed once
    baskets = stage(sold.select("sale_id", "product_id").distinct())
    slices = baskets.groupBy("sale_id").agg(F.ceil(F.count(F.lit(1)) / basket_slice).cast("int").alias("slices"))
    sized = baskets.join(slices, "sale_id")
    dealt = sized.select(
        "sale_id", F.col("product_id").alias("product_a"), F.pmod(F.xxhash64("product_id"), "slices").cast("int").alias("slice")
    )
    whole = sized.select(
        "sale_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    )
    pairs = dealt.join(whole, ["sale_id", "slice"]).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sales_together"))
    sales = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("sales"))
    for side in ("a", "b"):
        pairs = pairs.join(sales.toDF(f"product_{side}", f"sales_{side}"), f"product_{side}")
    total = slices.agg(F.count(F.lit(1))).first()[0]
    chance = F.col("sales_a").cast("double") * F.col("sales_b")
    return pairs.select(
        "product_a", "product_b", "sales_together", "sales_a", "sales_b",
        (F.col("sales_together").cast("double") * F.lit(total) / chance).alias("lift"),
    )
