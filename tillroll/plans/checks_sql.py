"""DuckDB SQL stating what the batch and stored-state checks return."""

from __future__ import annotations

from tillroll.model import (
    CAMPAIGN_MAX_LENGTH,
    CUSTOMER_TEXT_LIMITS,
    GENDERS,
    LOOKUPS,
    PRODUCT_TEXT_LIMITS,
)
from tillroll.sources.extract_sql import CONFORMED_LINES_SQL

_ORDER = "loaded_at, source_file, line_no"
_GENDERS = ", ".join(f"'{g}'" for g in GENDERS)


def _violation_rows(day: str) -> str:
    """Union of (day, table_name, rule, column_name, row_key) over batch
    ``b`` with first-line frames ``fc`` (customers) and ``fp`` (products)."""
    parts = []
    for c in ("quantity", "original_price", "discount_applied"):
        parts.append(f"SELECT {day}, 'sale_items', 'not_null', '{c}', CAST(item_id AS VARCHAR) FROM b WHERE {c} IS NULL")
    parts.append(f"SELECT {day}, 'sale_items', 'check', 'quantity', CAST(item_id AS VARCHAR) FROM b WHERE quantity <= 0")
    parts.append(
        f"SELECT {day}, 'customers', 'enum', 'gender', CAST(customer_id AS VARCHAR) FROM fc "
        f"WHERE gender IS NOT NULL AND gender NOT IN ({_GENDERS})"
    )
    for c, n in CUSTOMER_TEXT_LIMITS.items():
        parts.append(f"SELECT {day}, 'customers', 'length', '{c}', CAST(customer_id AS VARCHAR) FROM fc WHERE length({c}) > {n}")
    for c in ("product_name", "catalog_price", "cost_price"):
        parts.append(f"SELECT {day}, 'products', 'not_null', '{c}', CAST(product_id AS VARCHAR) FROM fp WHERE {c} IS NULL")
    for c, n in PRODUCT_TEXT_LIMITS.items():
        parts.append(f"SELECT {day}, 'products', 'length', '{c}', CAST(product_id AS VARCHAR) FROM fp WHERE length({c}) > {n}")
    for lk in LOOKUPS:
        parts.append(
            f"SELECT {day}, '{lk.table}', 'not_null', '{lk.label_column}', CAST(NULL AS VARCHAR) FROM b WHERE {lk.source} IS NULL"
        )
        parts.append(
            f"SELECT {day}, '{lk.table}', 'length', '{lk.label_column}', {lk.source} FROM b "
            f"WHERE length({lk.source}) > {lk.max_length}"
        )
    parts.append(
        f"SELECT {day}, 'channels', 'length', 'campaign_name', channel FROM b "
        f"WHERE length(channel_campaigns) > {CAMPAIGN_MAX_LENGTH}"
    )
    return "\nUNION ALL ".join(parts)


_VIOLATIONS_BY_DAY_CTE = (
    "WITH lines AS (" + CONFORMED_LINES_SQL + "),\n"
    "b AS (SELECT * FROM lines WHERE sale_day IS NOT NULL),\n"
    f"fc AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY sale_day, customer_id ORDER BY {_ORDER}) = 1),\n"
    f"fp AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY sale_day, product_id ORDER BY {_ORDER}) = 1),\n"
    "v AS (SELECT DISTINCT * FROM (" + _violation_rows("sale_day") + ") AS t(sale_day, table_name, rule, column_name, row_key))\n"
)

VIOLATIONS_BY_DAY_SQL = _VIOLATIONS_BY_DAY_CTE + (
    "SELECT sale_day, table_name, rule, column_name,\n"
    "       count(DISTINCT row_key) + max(CASE WHEN row_key IS NULL THEN 1 ELSE 0 END) AS violations\n"
    "FROM v GROUP BY sale_day, table_name, rule, column_name"
)

# Violations of the first sale day that has any (the day the validation
# job checks by default).
FIRST_BROKEN_DAY_VIOLATIONS_SQL = _VIOLATIONS_BY_DAY_CTE + (
    "SELECT table_name, rule, column_name, row_key FROM v WHERE sale_day = (SELECT min(sale_day) FROM v)"
)

_KL, _KC, _KP = "known_labels", "known_customers", "known_products"


def _known_state_sql() -> str:
    lk_key = "domain || ':' || CAST(label_id AS VARCHAR)"
    parts = [
        f"SELECT 'known_labels', 'primary_key', 'label_id', {lk_key} FROM {_KL} "
        f"WHERE (domain, label_id) IN (SELECT (domain, label_id) FROM {_KL} GROUP BY ALL HAVING count(*) > 1)",
        f"SELECT 'known_labels', 'unique', 'label', {lk_key} FROM {_KL} "
        f"WHERE (domain, label) IN (SELECT (domain, label) FROM {_KL} GROUP BY ALL HAVING count(*) > 1)",
        f"SELECT 'known_labels', 'not_null', 'label', {lk_key} FROM {_KL} WHERE label IS NULL",
    ]
    for lk in LOOKUPS:
        parts.append(
            f"SELECT 'known_labels', 'length', 'label', {lk_key} FROM {_KL} "
            f"WHERE domain = '{lk.domain}' AND length(label) > {lk.max_length}"
        )
    parts.append(
        f"SELECT 'known_labels', 'length', 'campaign_name', {lk_key} FROM {_KL} "
        f"WHERE domain = 'channel' AND length(campaign_name) > {CAMPAIGN_MAX_LENGTH}"
    )
    for table, key, required, limits, refs in (
        (_KC, "customer_id", ("age_range_id", "country_id"), CUSTOMER_TEXT_LIMITS, ("age_range", "country")),
        (
            _KP,
            "product_id",
            ("product_name", "category_id", "brand_id", "color_id", "size_id", "catalog_price", "cost_price"),
            PRODUCT_TEXT_LIMITS,
            ("category", "brand", "color", "size"),
        ),
    ):
        rk = f"CAST({key} AS VARCHAR)"
        parts.append(
            f"SELECT '{table}', 'primary_key', '{key}', {rk} FROM {table} "
            f"WHERE {key} IS NULL OR {key} IN (SELECT {key} FROM {table} GROUP BY 1 HAVING count(*) > 1)"
        )
        for c in required:
            parts.append(f"SELECT '{table}', 'not_null', '{c}', {rk} FROM {table} WHERE {c} IS NULL")
        for c, n in limits.items():
            parts.append(f"SELECT '{table}', 'length', '{c}', {rk} FROM {table} WHERE length({c}) > {n}")
        if table == _KC:
            parts.append(
                f"SELECT '{table}', 'enum', 'gender', {rk} FROM {table} WHERE gender IS NOT NULL AND gender NOT IN ({_GENDERS})"
            )
        for domain in refs:
            col = f"{domain}_id"
            parts.append(
                f"SELECT '{table}', 'foreign_key', '{col}', {rk} FROM {table} WHERE {col} IS NOT NULL AND "
                f"{col} NOT IN (SELECT label_id FROM {_KL} WHERE domain = '{domain}' AND label_id IS NOT NULL)"
            )
    return "SELECT DISTINCT * FROM (" + "\nUNION ALL ".join(parts) + ") AS t(table_name, rule, column_name, row_key)"


CHECK_KNOWN_STATE_SQL = _known_state_sql()
