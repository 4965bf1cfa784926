"""Named SQL views over a stored warehouse that always show its latest commit.

A view holds a statement, not rows or a list of files. Each query of it reads the commit
records again and takes the attempts they name, so a later load, a renamed or a merged
label shows without registering anything anew.
"""

from __future__ import annotations

from tillroll.model import LOOKUPS
from tillroll.sources.store import SNAPSHOTS, TABLE_SCHEMAS, WarehouseStore


def _current(root: str, table: str) -> str:
    """Committed rows of a table since its latest snapshot, with their load number."""
    kinds = ", ".join(f"'{kind}'" for kind in SNAPSHOTS)
    columns = ", ".join([name for name in TABLE_SCHEMAS[table].fieldNames() if name != "load_seq"] + ["load_seq"])
    if table == "customer_names":
        # a snapshot of the customers has all names logged before it
        since, holds = "seq >", "(array_contains(tables, 'customers') OR kind = 'seed')"
    else:
        since, holds = "seq >=", f"array_contains(tables, '{table}')"
    commits = f"json.`{root}/commits`"
    return (
        f"SELECT {columns} FROM parquet.`{root}/tables/{table}` JOIN (SELECT load, attempt FROM {commits} "
        f"WHERE array_contains(tables, '{table}') AND {since} "
        f"(SELECT max(seq) FROM {commits} WHERE kind IN ({kinds}) AND {holds})) USING (load, attempt)"
    )


def _tables(root: str) -> str:
    """Statements that name each table's current rows, labels under their lookup's domain."""
    parts = [f"{name} AS ({_current(root, name)})" for name in ("products", "sales", "sale_items")]
    for lookup in LOOKUPS:
        campaign = ", max_by(campaign_name, coalesce(load_seq, -1)) AS channel_campaigns" if lookup.domain == "channel" else ""
        parts.append(
            f"{lookup.table} AS (SELECT {lookup.id_column}, max_by({lookup.label_column}, coalesce(load_seq, -1)) AS "
            f"{lookup.domain}{campaign} FROM ({_current(root, lookup.table)}) GROUP BY {lookup.id_column})"
        )
    named = ", ".join(f"if(n.latest IS NULL, c.{name}, n.latest.{name}) AS {name}" for name in ("first_name", "last_name", "email"))
    parts.append(
        f"names AS (SELECT customer_id, max_by(struct(first_name, last_name, email), load_seq) AS latest "
        f"FROM ({_current(root, 'customer_names')}) GROUP BY customer_id)"
    )
    parts.append(
        f"customers AS (SELECT c.customer_id, {named}, c.gender, c.age_range_id, c.signup_date, c.country_id "
        f"FROM ({_current(root, 'customers')}) c LEFT JOIN names n ON n.customer_id = c.customer_id)"
    )
    return "WITH " + ",\n".join(parts)


def star_statement(root: str) -> str:
    """Every stored sale line with its sale, customer, product and labels, and derived measures."""
    joins = " ".join(f"JOIN {lookup.table} USING ({lookup.id_column})" for lookup in LOOKUPS)
    return _tables(root) + (
        "\nSELECT item_id, sale_id, sale_date, customer_id, first_name, last_name, email, gender, age_range, signup_date,\n"
        "  country, product_id, product_name, category, brand, color, size, catalog_price, cost_price, channel,\n"
        "  channel_campaigns, quantity, original_price, discount_applied,\n"
        "  CAST(if(discount_applied > 0, 1, 0) AS INT) AS discounted,\n"
        "  CAST(round(discount_applied / nullif(original_price, CAST(0 AS DECIMAL(10,2))), 4) AS DECIMAL(15,4)) AS discount_percent,\n"
        "  CAST(original_price - discount_applied AS DECIMAL(11,2)) AS unit_price,\n"
        "  CAST(quantity * (original_price - discount_applied) AS DECIMAL(22,2)) AS item_total\n"
        f"FROM sale_items JOIN sales USING (sale_id) JOIN customers USING (customer_id) JOIN products USING (product_id) {joins}"
    )


def totals_statement(root: str) -> str:
    """The net amount of each stored sale."""
    return (
        "SELECT sale_id, CAST(sum(CAST(quantity * (original_price - discount_applied) AS DECIMAL(22,2))) AS DECIMAL(32,2)) "
        f"AS total_amount FROM ({_current(root, 'sale_items')}) GROUP BY sale_id"
    )


def register_views(store: WarehouseStore) -> tuple[str, ...]:
    """Makes ``v_star_schema`` and ``v_sale_totals`` available to SQL, for this session."""
    views = {"v_star_schema": star_statement(store.root), "v_sale_totals": totals_statement(store.root)}
    for name, statement in views.items():
        store.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {statement}")
    return tuple(views)
