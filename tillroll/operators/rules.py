"""Warehouse constraints as data-quality operators.

Parquet tables enforce no keys or checks, so each declared constraint is a
DataFrame of violations ``(table_name, rule, column_name, row_key)``:

- ``primary_key``: a key that is null or repeated,
- ``unique``: a lookup label repeated,
- ``not_null``: a required value missing,
- ``foreign_key``: a reference to a missing parent row,
- ``check``: a row predicate that fails (quantity above 0),
- ``enum``: a value outside the allowed set (gender),
- ``length``: text longer than its declared length.

Batch rules (:func:`batch_violations`) look only at one batch of proposed
rows, so they can be evaluated for every sale day in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.model import (
    CAMPAIGN_MAX_LENGTH,
    CUSTOMER_TEXT_LIMITS,
    GENDERS,
    LOOKUPS,
    PRODUCT_TEXT_LIMITS,
)
from tillroll.operators.ordering import keep_first
from tillroll.sources.extract import file_order

VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "row_key")


def _flag(cond: Column, table: str, rule: str, column: str, source: str) -> Column:
    """A violation struct when ``cond`` holds, else NULL."""
    return F.when(
        cond,
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            F.lit(source).alias("source_column"),
        ),
    )


def any_raised(flags: Sequence[Column]) -> Column:
    """True when a row breaks one of the rules."""
    return reduce(or_, (flag.isNotNull() for flag in flags))


def _explode_flags(df: DataFrame, keep: Sequence[str], flags: list[Column], key: Column) -> DataFrame:
    """One row per raised flag, with the row key as text."""
    return (
        df.where(any_raised(flags))  # most rows break no rule and need no list of flags
        .select(*keep, key.cast("string").alias("row_key"), F.explode(F.array(*flags)).alias("_v"))
        .where(F.col("_v").isNotNull())
        .select(*keep, "_v.table_name", "_v.rule", "_v.column_name", "_v.source_column", "row_key")
    )


def _too_long(c: Column, limit: int) -> Column:
    return F.char_length(c) > limit


def line_rule_flags() -> list[Column]:
    """Rules on every proposed sale line."""
    return [
        _flag(F.col("quantity").isNull(), "sale_items", "not_null", "quantity", "quantity"),
        _flag(
            F.col("original_price").isNull(),
            "sale_items", "not_null", "original_price", "original_price",
        ),
        _flag(
            F.col("discount_applied").isNull(),
            "sale_items", "not_null", "discount_applied", "discount_applied",
        ),
        _flag(F.col("quantity") <= 0, "sale_items", "check", "quantity", "quantity"),
    ]


def customer_rule_flags() -> list[Column]:
    """Rules on a proposed customer row (its first line)."""
    flags = [
        _flag(
            F.col("gender").isNotNull() & ~F.col("gender").isin(*GENDERS),
            "customers", "enum", "gender", "gender",
        )
    ]
    for col, limit in CUSTOMER_TEXT_LIMITS.items():
        flags.append(_flag(_too_long(F.col(col), limit), "customers", "length", col, col))
    return flags


def product_rule_flags() -> list[Column]:
    """Rules on a proposed product row (its first line)."""
    flags = [
        _flag(F.col(c).isNull(), "products", "not_null", c, c)
        for c in ("product_name", "catalog_price", "cost_price")
    ]
    for col, limit in PRODUCT_TEXT_LIMITS.items():
        flags.append(_flag(_too_long(F.col(col), limit), "products", "length", col, col))
    return flags


def label_rows(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot each line's seven labels into (domain, label, campaign) rows.

    ``campaign`` is the line's channel_campaigns on channel rows, NULL
    otherwise.
    """
    entries = [
        F.struct(
            F.lit(lk.domain).alias("domain"),
            F.col(lk.source).alias("label"),
            (F.col("channel_campaigns") if lk.domain == "channel" else F.lit(None).cast("string")).alias(
                "campaign"
            ),
        )
        for lk in LOOKUPS
    ]
    return lines.select(*keep, F.explode(F.array(*entries)).alias("_l")).select(
        *keep, "_l.domain", "_l.label", "_l.campaign"
    )


def lookup_rule_flags(lk_domain: Column) -> list[Column]:
    """Rules on a proposed lookup row (a distinct label value)."""
    flags = []
    for lk in LOOKUPS:
        is_dom = lk_domain == F.lit(lk.domain)
        flags.append(
            _flag(is_dom & F.col("label").isNull(), lk.table, "not_null", lk.label_column, lk.source)
        )
        flags.append(
            _flag(
                is_dom & _too_long(F.col("label"), lk.max_length),
                lk.table, "length", lk.label_column, lk.source,
            )
        )
    flags.append(
        _flag(
            (lk_domain == F.lit("channel")) & _too_long(F.col("campaign"), CAMPAIGN_MAX_LENGTH),
            "channels", "length", "campaign_name", "channel_campaigns",
        )
    )
    return flags


def own_rule_flags() -> list[Column]:
    """All batch rules on a line's own values: those on its line, customer, product and labels."""
    return [
        *line_rule_flags(),
        *customer_rule_flags(),
        *product_rule_flags(),
        *[_flag(F.col(lk.source).isNull(), lk.table, "not_null", lk.label_column, lk.source) for lk in LOOKUPS],
        *[_flag(_too_long(F.col(lk.source), lk.max_length), lk.table, "length", lk.label_column, lk.source)
          for lk in LOOKUPS],
        _flag(_too_long(F.col("channel_campaigns"), CAMPAIGN_MAX_LENGTH),
              "channels", "length", "campaign_name", "channel_campaigns"),
    ]


def batch_violations(
    lines: DataFrame, group: Sequence[str] = (), with_source: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Violations of the proposed warehouse rows of one or many batches.

    ``lines`` are conformed extract lines; ``group`` names the columns that
    split them into batches (for example ``["sale_day"]``, to check every
    day at once). Proposed rows of a batch: every line; the first line in
    file order per customer_id, product_id and sale_id; every distinct label
    of the seven lookups, NULL included. Returns the distinct
    ``(*group, table_name, rule, column_name, row_key)`` rows, plus the
    extract column behind each rule with ``with_source``, and the columns in
    ``carry`` of the line that the proposed row comes from. Lines read from
    text may hold ``unfit`` values (see ``sources.delivery``); each breaks a rule.
    """
    group, carry = list(group), list(carry)
    kept = [*group, *carry]
    per_line = _explode_flags(lines, kept, line_rule_flags(), F.col("item_id"))

    cust_cols = [*carry, "gender", *CUSTOMER_TEXT_LIMITS]
    customers = keep_first(lines, [*group, "customer_id"], [file_order()], cust_cols)
    per_customer = _explode_flags(customers, kept, customer_rule_flags(), F.col("customer_id"))

    prod_cols = [*carry, "product_name", "catalog_price", "cost_price"]
    products = keep_first(lines, [*group, "product_id"], [file_order()], prod_cols)
    per_product = _explode_flags(products, kept, product_rule_flags(), F.col("product_id"))

    labels = label_rows(lines, kept).distinct()
    per_label = _explode_flags(labels, kept, lookup_rule_flags(F.col("domain")), F.col("label"))

    out = per_line.unionByName(per_customer).unionByName(per_product).unionByName(per_label)
    if "unfit" in lines.columns:
        values = lines.select(
            *kept, F.concat_ws(":", "source_file", "line_no").alias("row_key"), F.explode("unfit").alias("v")
        )
        out = out.unionByName(values.select(
            *kept, F.lit("line_extract").alias("table_name"), "v.rule", "v.column_name",
            F.col("v.column_name").alias("source_column"), "row_key",
        ))
    cols = [*kept, *VIOLATION_COLUMNS] + (["source_column"] if with_source else [])
    return out.select(*cols).distinct()


# Generic checks over stored tables -------------------------------------------------


def primary_key_violations(df: DataFrame, table: str, keys: Sequence[str], row_key: Column) -> DataFrame:
    """Keys that are null or held by more than one row."""
    key_null = F.lit(False)
    for k in keys:
        key_null = key_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    bad = counted.where(key_null | (F.col("_n") > 1))
    return bad.select(
        F.lit(table).alias("table_name"),
        F.lit("primary_key").alias("rule"),
        F.lit(",".join(keys)).alias("column_name"),
        row_key.cast("string").alias("row_key"),
    )


def unique_violations(
    df: DataFrame, table: str, label_cols: Sequence[str], label_name: str, row_key: Column
) -> DataFrame:
    """Rows whose label (within its group columns) is held by another row."""
    counted = df.groupBy(*label_cols).agg(F.count(F.lit(1)).alias("_n"))
    dup = counted.where(F.col("_n") > 1).drop("_n")
    hit = df.join(dup, list(label_cols), "left_semi")
    return hit.select(
        F.lit(table).alias("table_name"),
        F.lit("unique").alias("rule"),
        F.lit(label_name).alias("column_name"),
        row_key.cast("string").alias("row_key"),
    )


def row_violations(df: DataFrame, flags: list[Column], row_key: Column) -> DataFrame:
    """Per-row rules (not_null, enum, length, check) given as flags."""
    return _explode_flags(df, [], flags, row_key).select(*VIOLATION_COLUMNS)


def foreign_key_violations(
    child: DataFrame,
    table: str,
    column: str,
    parent: DataFrame,
    parent_key: str,
    row_key: Column,
) -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    parent_keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    refs = child.where(F.col(column).isNotNull())
    missing = refs.join(parent_keys, refs[column] == parent_keys["_pk"], "left_anti")
    return missing.select(
        F.lit(table).alias("table_name"),
        F.lit("foreign_key").alias("rule"),
        F.lit(column).alias("column_name"),
        row_key.cast("string").alias("row_key"),
    )


def not_null_flag(col: str, table: str, column: str | None = None) -> Column:
    return _flag(F.col(col).isNull(), table, "not_null", column or col, col)


def length_flag(col: str, limit: int, table: str, column: str | None = None) -> Column:
    return _flag(_too_long(F.col(col), limit), table, "length", column or col, col)


def enum_flag(col: str, allowed: Sequence[str], table: str) -> Column:
    return _flag(F.col(col).isNotNull() & ~F.col(col).isin(*allowed), table, "enum", col, col)
