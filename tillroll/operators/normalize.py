"""Alternative normal forms and lookup maintenance.

:func:`split_3nf` splits the flat extract into the five-table third normal
form that keeps labels inline and still stores the source's derived
fields (unit price, line total, discount text and flag, sale total).
:func:`rename_label` renames one label of a stored lookup in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.model import EXTRACT_SCHEMA, ORDER_COLUMNS
from tillroll.operators.ordering import keep_first
from tillroll.sources.extract import file_order


def split_3nf(lines: DataFrame) -> dict[str, DataFrame]:
    """Five tables from conformed lines (rows without a sale day included):
    customers, products, channels, sales, sale_items, each keyed row taken
    from its first line in file order.

    Channels get dense ids in order of first appearance; a channel keeps
    the campaign of its first line. The channel table is one row per
    channel name, so numbering it in one window is cheap.
    """
    order = [file_order()]
    customers = keep_first(
        lines, ["customer_id"], order,
        ["first_name", "last_name", "email", "gender", "age_range", "signup_date", "country"],
    )
    products = keep_first(
        lines, ["product_id"], order,
        ["product_name", "category", "brand", "color", "size", "catalog_price", "cost_price"],
    )
    first_channel = keep_first(
        lines.where(F.col("channel").isNotNull()), ["channel"], order,
        [F.col("channel_campaigns").alias("campaign_name"), file_order().alias("_first")],
    )
    channels = first_channel.select(
        F.row_number().over(Window.orderBy("_first")).cast("bigint").alias("channel_id"),
        F.col("channel").alias("channel_name"),
        "campaign_name",
    )
    sales = keep_first(
        lines, ["sale_id"], order,
        [F.col("sale_day").alias("sale_date"), "customer_id", "channel", "total_amount"],
    )
    sales = sales.join(
        channels.select(F.col("channel_name").alias("channel"), "channel_id"), "channel", "left"
    ).select("sale_id", "sale_date", "customer_id", "channel_id", "total_amount")
    sale_items = keep_first(
        lines, ["item_id"], order,
        ["sale_id", "product_id", "quantity", "original_price", "unit_price", "discount_applied",
         "discount_percent", "discounted", "item_total"],
    )
    return {
        "customers": customers,
        "products": products,
        "channels": channels,
        "sales": sales,
        "sale_items": sale_items,
    }


def changed_by_split(tables: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Joins the five tables back and counts, per source column, the items
    whose value is no longer that of their first line."""
    names = [f.name for f in EXTRACT_SCHEMA.fields if f.name not in ORDER_COLUMNS]
    channels = tables["channels"].withColumnsRenamed(
        {"channel_name": "channel", "campaign_name": "channel_campaigns"}
    )
    sales = tables["sales"].join(channels, "channel_id", "left").join(tables["customers"], "customer_id", "left")
    joined = tables["sale_items"].join(sales, "sale_id", "left").join(tables["products"], "product_id", "left")
    given = [F.col("sale_day" if name == "sale_date" else name).alias(name) for name in names]
    first = keep_first(lines, ["item_id"], [file_order()], [F.struct(*given).alias("given")])
    both = joined.select("item_id", F.struct(*names).alias("rejoined")).join(first, "item_id")
    counts = both.agg(
        F.count(F.lit(1)).alias("lines"),
        F.array(*[
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(~F.col(f"given.{name}").eqNullSafe(F.col(f"rejoined.{name}"))).alias("changed"),
            )
            for name in names
        ]).alias("columns"),
    )
    return counts.select("lines", F.explode("columns").alias("c")).select("c.column_name", "lines", "c.changed")


def rename_label(labels: DataFrame, domain: str, old: str, new: str) -> DataFrame:
    """Rename label ``old`` of ``domain`` to ``new`` (exact text), keeping
    its id and campaign. Nothing changes when ``old`` is not a label of the
    domain or ``new`` already is one. One pass, no collect: the guard is a
    per-domain flag computed with a window over that domain's rows."""
    in_domain = F.col("domain") == F.lit(domain)
    per_domain = Window.partitionBy("domain")
    flagged = labels.withColumn(
        "_has_old", F.max((in_domain & (F.col("label") == F.lit(old))).cast("int")).over(per_domain)
    ).withColumn(
        "_has_new", F.max((in_domain & (F.col("label") == F.lit(new))).cast("int")).over(per_domain)
    )
    rename = in_domain & (F.col("label") == F.lit(old)) & (F.col("_has_old") == 1) & (F.col("_has_new") == 0)
    return flagged.select(
        "domain",
        "label_id",
        F.when(rename, F.lit(new)).otherwise(F.col("label")).alias("label"),
        "campaign_name",
    )
