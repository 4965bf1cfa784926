"""The five-table third normal form against first-line-per-key SQL."""

from __future__ import annotations

from compare import assert_same_rows
from tables import data_dir, duck
from tillroll.operators.normalize import split_3nf
from tillroll.plans import jobs
from tillroll.plans import warehouse as wh
from tillroll.sources.extract_sql import CONFORMED_LINES_SQL

WITH = "WITH lines AS (" + CONFORMED_LINES_SQL + ")\n"
ORDER = "loaded_at, source_file, line_no"


def _first(key: str, cols: str) -> str:
    return WITH + f"SELECT {key}, {cols} FROM lines QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {ORDER}) = 1"


def test_split_3nf_matches_first_lines(spark):
    path = data_dir("odd")
    tables = split_3nf(wh.load_lines(spark, path))
    con = duck(path)
    assert_same_rows(
        tables["customers"], con,
        _first("customer_id", "first_name, last_name, email, gender, age_range, signup_date, country"),
    )
    assert_same_rows(
        tables["products"], con,
        _first("product_id", "product_name, category, brand, color, size, catalog_price, cost_price"),
    )
    assert_same_rows(
        tables["sale_items"], con,
        _first("item_id", "sale_id, product_id, quantity, original_price, unit_price, discount_applied, "
                          "discount_percent, discounted, item_total"),
    )
    channels = WITH + (
        f"SELECT row_number() OVER (ORDER BY {ORDER}) AS channel_id, channel AS channel_name,\n"
        "       channel_campaigns AS campaign_name FROM lines WHERE channel IS NOT NULL\n"
        f"QUALIFY row_number() OVER (PARTITION BY channel ORDER BY {ORDER}) = 1"
    )
    # channel ids follow first appearance: number the first lines in file order
    ids = {r["channel_name"]: r["channel_id"] for r in tables["channels"].collect()}
    firsts = con.sql(f"SELECT channel_name, campaign_name FROM ({channels}) ORDER BY channel_id").fetchall()
    assert [ids[name] for name, _ in firsts] == list(range(1, len(firsts) + 1))
    assert tables["sales"].count() == con.sql(WITH + "SELECT count(DISTINCT sale_id) FROM lines").fetchall()[0][0]


def test_written_tables_have_one_row_per_key(spark):
    report = jobs.normalize_3nf(spark, data_dir("odd")).collect()
    assert [r["table_name"] for r in report] == ["customers", "products", "channels", "sales", "sale_items"]
    for row in report:
        stored = spark.read.parquet(row["path"])
        assert stored.count() == row["rows"] == row["distinct_keys"]
        assert len(stored.columns) == row["columns"]


def test_rejoined_tables_match_sql(spark):
    """Each column comes from the first line of the item, sale, customer, channel or product."""
    owners = {
        "i": "item_id sale_id product_id quantity original_price discount_applied unit_price item_total "
             "discount_percent discounted",
        "s": "sale_day customer_id channel total_amount",
        "c": "first_name last_name email gender age_range signup_date country",
        "h": "channel_campaigns",
        "p": "product_name category brand color size catalog_price cost_price",
    }
    keys = {"i": "item_id", "s": "sale_id", "c": "customer_id", "h": "channel", "p": "product_id"}
    firsts = ", ".join(
        f"{name} AS (SELECT * FROM lines WHERE {key} IS NOT NULL"
        f" QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {ORDER}) = 1)"
        for name, key in keys.items()
    )
    joined = ("i LEFT JOIN s ON s.sale_id = i.sale_id LEFT JOIN c ON c.customer_id = s.customer_id"
              " LEFT JOIN h ON h.channel = s.channel LEFT JOIN p ON p.product_id = i.product_id")
    counts = " UNION ALL ".join(
        f"SELECT '{column.replace('sale_day', 'sale_date')}', count(*),"
        f" count(*) FILTER (WHERE i.{column} IS DISTINCT FROM {owner}.{column}) FROM {joined}"
        for owner, columns in owners.items() for column in columns.split()
    )
    for folder in ("odd", "sf0.001"):
        path = data_dir(folder)
        found = jobs.rejoin_3nf(spark, path)
        assert found.count() == 29
        assert_same_rows(found, duck(path), f"{WITH.rstrip()}, {firsts} {counts}")
