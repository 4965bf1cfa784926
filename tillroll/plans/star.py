"""The star view over the warehouse and the sales reports read from it.

The view is never stored: derived measures (discount flag and fraction,
unit price, line total) are computed on read in exact decimals. Lookups are
small and broadcast; the entity joins are planned so that the shared guest
customer is joined on sales (one row per sale) rather than on lines, and
adaptive execution splits any partition a hot product skews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.measures import (
    discount_fraction,
    discounted_flag,
    item_total,
    unit_price,
)
from tillroll.operators.merge import MAX_BROADCAST_LABELS, WarehouseState

STAR_COLUMNS = (
    "item_id", "sale_id", "sale_date", "customer_id", "first_name", "last_name", "email",
    "gender", "age_range", "signup_date", "country", "product_id", "product_name", "category",
    "brand", "color", "size", "catalog_price", "cost_price", "channel", "channel_campaigns",
    "quantity", "original_price", "discount_applied", "discounted", "discount_percent",
    "unit_price", "item_total",
)

SUM_TYPE = T.DecimalType(32, 2)


def _labels(state: WarehouseState, domain: str, id_name: str, name: str, campaign: bool, small: bool):
    rows = state.labels.where(F.col("domain") == domain)
    cols = [F.col("label_id").alias(id_name), F.col("label").alias(name)]
    if campaign:
        cols.append(F.col("campaign_name").alias("channel_campaigns"))
    side = rows.select(*cols)
    return F.broadcast(side) if small else side


def star_view(state: WarehouseState) -> DataFrame:
    """Every stored sale line joined to its sale, customer, product, channel
    and labels (inner joins: a line reaching a missing id is absent), with
    the derived measures. 28 columns, no sale total.

    The lookups are counted first and broadcast only within the size limit;
    larger ones join by shuffle."""
    small = state.labels.count() <= MAX_BROADCAST_LABELS

    def lookup(domain, id_name, name, campaign=False):
        return _labels(state, domain, id_name, name, campaign, small)

    customers = (
        state.customers.join(lookup("age_range", "age_range_id", "age_range"), "age_range_id")
        .join(lookup("country", "country_id", "country"), "country_id")
        .select("customer_id", "first_name", "last_name", "email", "gender", "age_range", "signup_date", "country")
    )
    sales = (
        state.sales.join(lookup("channel", "channel_id", "channel", campaign=True), "channel_id")
        .join(customers, "customer_id")
        .drop("channel_id")
    )
    products = (
        state.products.join(lookup("category", "category_id", "category"), "category_id")
        .join(lookup("brand", "brand_id", "brand"), "brand_id")
        .join(lookup("color", "color_id", "color"), "color_id")
        .join(lookup("size", "size_id", "size"), "size_id")
        .select("product_id", "product_name", "category", "brand", "color", "size", "catalog_price", "cost_price")
    )
    lines = state.sale_items.join(sales, "sale_id").join(products, "product_id")
    p, d, q = F.col("original_price"), F.col("discount_applied"), F.col("quantity")
    return lines.select(
        *[c for c in STAR_COLUMNS[:24]],
        discounted_flag(d).alias("discounted"),
        discount_fraction(d, p).alias("discount_percent"),
        unit_price(p, d).alias("unit_price"),
        item_total(q, p, d).alias("item_total"),
    )


def sale_totals(state: WarehouseState) -> DataFrame:
    """Net amount of each stored sale from its stored lines alone."""
    items = state.sale_items
    return items.groupBy("sale_id").agg(
        F.sum(item_total(F.col("quantity"), F.col("original_price"), F.col("discount_applied")))
        .cast(SUM_TYPE)
        .alias("total_amount")
    )


def star_preview(star: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the view by item id (a top-n, not a scan cap)."""
    return star.orderBy("item_id").limit(n)


def _sum(c) -> F.Column:
    return F.sum(c).cast(SUM_TYPE)


def revenue_by_country_category(star: DataFrame) -> DataFrame:
    return star.groupBy("country", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        _sum("item_total").alias("net_revenue"),
    )


def daily_net_revenue(star: DataFrame) -> DataFrame:
    q = F.col("quantity")
    return star.groupBy("sale_date").agg(
        F.count_distinct("sale_id").alias("sales"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(q).cast("bigint").alias("units"),
        _sum(q * F.col("original_price")).alias("gross_amount"),
        _sum(q * F.col("discount_applied")).alias("discount_amount"),
        _sum("item_total").alias("net_revenue"),
    )


def product_margin(star: DataFrame) -> DataFrame:
    q = F.col("quantity")
    out = star.groupBy("product_id", "product_name", "category").agg(
        F.sum(q).cast("bigint").alias("units"),
        _sum("item_total").alias("net_revenue"),
        _sum(q * F.col("cost_price")).alias("cost_amount"),
    )
    return out.withColumn(
        "margin", (F.col("net_revenue") - F.col("cost_amount")).cast(T.DecimalType(33, 2))
    )


def channel_performance(star: DataFrame) -> DataFrame:
    return star.groupBy("channel", "channel_campaigns").agg(
        F.count_distinct("sale_id").alias("sales"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("discounted") == 1).alias("discounted_lines"),
        _sum("item_total").alias("net_revenue"),
    )


def customer_revenue(star: DataFrame) -> DataFrame:
    return star.groupBy("customer_id").agg(
        F.count_distinct("sale_id").alias("sales"),
        F.count(F.lit(1)).alias("lines"),
        _sum("item_total").alias("net_revenue"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )


def category_discount_depth(star: DataFrame) -> DataFrame:
    return star.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("discounted") == 1).alias("discounted_lines"),
        (F.sum("discount_percent").cast("double") / F.count("discount_percent")).alias("avg_discount_fraction"),
        _sum(F.col("quantity") * F.col("discount_applied")).alias("discount_amount"),
    )
