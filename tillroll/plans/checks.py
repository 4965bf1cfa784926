"""Constraint checks: one day's batch, every day at once, stored state.

- :func:`validate_batch` decides whether one sale day may load.
- :func:`violations_by_day` evaluates the same rules for every day in one
  pass, grouping by the sale day instead of filtering to it.
- :func:`check_known_state` checks the stored lookups, customers and
  products before anything is loaded on top of them.
- :func:`warehouse_integrity` checks keys, unique labels and references
  across the eleven tables of a built warehouse.
- :func:`line_violations` judges each line on its own values, for loads
  that set rule-breaking lines aside instead of rejecting the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.model import (
    CAMPAIGN_MAX_LENGTH,
    CUSTOMER_TEXT_LIMITS,
    FOREIGN_KEYS,
    GENDERS,
    LOOKUP_BY_DOMAIN,
    LOOKUPS,
    PRODUCT_TEXT_LIMITS,
)
from tillroll.operators import rules as R
from tillroll.operators.merge import WarehouseState


def validate_batch(lines: DataFrame, day: dt.date | str) -> DataFrame:
    """Every rule violation in the proposed rows of one sale day's batch."""
    batch = lines.where(F.col("sale_day") == F.lit(day).cast("date"))
    return R.batch_violations(batch)


def violations_by_day(lines: DataFrame) -> DataFrame:
    """Violation counts per (sale day, table, rule, column); days with none
    are absent. A null row key counts once."""
    v = R.batch_violations(lines.where(F.col("sale_day").isNotNull()), ["sale_day"])
    return v.groupBy("sale_day", "table_name", "rule", "column_name").agg(
        (F.count_distinct("row_key") + F.max(F.col("row_key").isNull().cast("int"))).alias("violations")
    )


def check_known_state(
    known_labels: DataFrame, known_customers: DataFrame, known_products: DataFrame
) -> DataFrame:
    """Key, uniqueness, required-value, reference, enum and length rules over
    the stored lookups, customers and products."""
    label_key = F.concat_ws(":", F.col("domain"), F.col("label_id").cast("string"))
    parts = [
        R.primary_key_violations(known_labels, "known_labels", ["domain", "label_id"], label_key).withColumn(
            "column_name", F.lit("label_id")
        ),
        R.unique_violations(known_labels, "known_labels", ["domain", "label"], "label", label_key),
    ]
    label_flags = [R.not_null_flag("label", "known_labels")]
    for lk in LOOKUPS:
        label_flags.append(
            R._flag(
                (F.col("domain") == lk.domain) & (F.char_length("label") > lk.max_length),
                "known_labels", "length", "label", "label",
            )
        )
    label_flags.append(
        R._flag(
            (F.col("domain") == "channel") & (F.char_length("campaign_name") > CAMPAIGN_MAX_LENGTH),
            "known_labels", "length", "campaign_name", "campaign_name",
        )
    )
    parts.append(R.row_violations(known_labels, label_flags, label_key))

    cid = F.col("customer_id")
    parts.append(R.primary_key_violations(known_customers, "known_customers", ["customer_id"], cid))
    cust_flags = [
        R.not_null_flag("age_range_id", "known_customers"),
        R.not_null_flag("country_id", "known_customers"),
        R.enum_flag("gender", GENDERS, "known_customers"),
    ] + [R.length_flag(c, n, "known_customers") for c, n in CUSTOMER_TEXT_LIMITS.items()]
    parts.append(R.row_violations(known_customers, cust_flags, cid))

    pid = F.col("product_id")
    parts.append(R.primary_key_violations(known_products, "known_products", ["product_id"], pid))
    prod_flags = [
        R.not_null_flag(c, "known_products")
        for c in ("product_name", "category_id", "brand_id", "color_id", "size_id", "catalog_price", "cost_price")
    ] + [R.length_flag(c, n, "known_products") for c, n in PRODUCT_TEXT_LIMITS.items()]
    parts.append(R.row_violations(known_products, prod_flags, pid))

    def ids(domain: str) -> DataFrame:
        return known_labels.where(F.col("domain") == domain).select("label_id")

    for table, df, key, refs in (
        ("known_customers", known_customers, cid, ("age_range", "country")),
        ("known_products", known_products, pid, ("category", "brand", "color", "size")),
    ):
        for domain in refs:
            col = LOOKUP_BY_DOMAIN[domain].id_column
            parts.append(R.foreign_key_violations(df, table, col, ids(domain), "label_id", key))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def warehouse_integrity(state: WarehouseState) -> DataFrame:
    """Primary key, unique label and foreign key violations across the
    eleven warehouse tables."""
    tables = state.tables()
    parts = []
    keys = {lk.table: lk.id_column for lk in LOOKUPS}
    keys.update(customers="customer_id", products="product_id", sales="sale_id", sale_items="item_id")
    for table, key in keys.items():
        parts.append(R.primary_key_violations(tables[table], table, [key], F.col(key)))
    for lk in LOOKUPS:
        parts.append(
            R.unique_violations(tables[lk.table], lk.table, [lk.label_column], lk.label_column, F.col(lk.id_column))
        )
    for child, column, parent, parent_key in FOREIGN_KEYS:
        parts.append(
            R.foreign_key_violations(
                tables[child], child, column, tables[parent], parent_key, F.col(keys[child])
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _broken_rules() -> Column:
    """The rules that a line breaks by its own values."""
    return F.filter(F.array(*R.own_rule_flags()), lambda x: x.isNotNull())


def line_violations(lines: DataFrame) -> DataFrame:
    """Each line judged on its own values against every batch rule. One row
    per breaking line (identical double-read lines once) with the sorted rule
    names and the sorted extract columns that broke them."""
    hits = lines.select("source_file", "line_no", "item_id", _broken_rules().alias("_v")).where(F.size("_v") > 0)
    return hits.select(
        "source_file",
        "line_no",
        "item_id",
        F.array_sort(F.array_distinct(F.transform("_v", lambda x: x["rule"]))).alias("rules"),
        F.array_sort(F.array_distinct(F.transform("_v", lambda x: x["source_column"]))).alias("columns"),
    ).distinct()


def quarantine_by_day(lines: DataFrame) -> DataFrame:
    """How many lines each day's load would set aside, by rule and column.

    ``day_lines`` counts the day's lines that break any rule. A line read twice
    counts once; days without such lines are absent.
    """
    broken = F.transform(
        _broken_rules(), lambda x: F.struct(x["rule"].alias("rule"), x["source_column"].alias("column_name"))
    )
    hits = lines.where(F.col("sale_day").isNotNull()).select(
        "sale_day", "source_file", "line_no", F.array_distinct(broken).alias("broken")
    ).where(F.size("broken") > 0).dropDuplicates(["sale_day", "source_file", "line_no"])
    # one more entry per line, without a rule, counts the lines of the day
    whole = F.array(F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("column_name")))
    counts = hits.select("sale_day", F.explode(F.concat("broken", whole)).alias("v")).groupBy(
        "sale_day", "v.rule", "v.column_name"
    ).agg(F.count(F.lit(1)).alias("lines"))
    of_day = F.max(F.when(F.col("rule").isNull(), F.col("lines"))).over(Window.partitionBy("sale_day"))
    return counts.withColumn("day_lines", of_day).where(F.col("rule").isNotNull())
