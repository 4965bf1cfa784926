"""DuckDB SQL that states what conforming the extract gives.

``CONFORMED_LINES_SQL`` is a query over the ``line_extract`` view: every
input row with missing-value tokens as NULL and ``sale_day`` parsed, the
cleaned ``sale_date`` text kept beside it. Other SQL statements wrap it in a
``WITH lines AS (...)`` clause.
"""

from __future__ import annotations

from tillroll.functions.text import NA_TOKENS
from tillroll.model import EXTRACT_SCHEMA

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def _column(name: str, type_name: str) -> str:
    if type_name == "string":
        return f"CASE WHEN {name} IN ({_TOKENS}) THEN NULL ELSE {name} END AS {name}"
    return name


CONFORMED_LINES_SQL = (
    "SELECT "
    + ",\n       ".join(_column(f.name, f.dataType.simpleString()) for f in EXTRACT_SCHEMA.fields)
    + ",\n       CASE WHEN regexp_full_match(CASE WHEN sale_date IN ("
    + _TOKENS
    + r") THEN NULL ELSE sale_date END, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')"
    + " THEN try_cast(left(sale_date, 10) AS DATE) END AS sale_day"
    + "\nFROM line_extract"
)

# Conformed extract in the declared schema with its file-order rank;
# identical rows are interchangeable, so any order among them gives the
# same rows.
CONFORMED_EXTRACT_SQL = (
    "WITH lines AS (" + CONFORMED_LINES_SQL + ")\n"
    "SELECT row_number() OVER (ORDER BY loaded_at, source_file, line_no) AS src_order,\n"
    "       " + ", ".join(
        ("sale_day" if f.name == "sale_date" else f.name) for f in EXTRACT_SCHEMA.fields
    ) + "\nFROM lines"
)

# Given discount beside the declared default of a delivery without it.
DISCOUNT_DEFAULT_SQL = (
    "WITH lines AS (" + CONFORMED_LINES_SQL + ")\n"
    "SELECT source_file, line_no, any_value(item_id) AS item_id,\n"
    "       CAST(0 AS DECIMAL(10,2)) AS defaulted_discount,\n"
    "       any_value(discount_applied) AS given_discount,\n"
    "       any_value(discount_applied) IS NULL AS violation\n"
    "FROM lines GROUP BY source_file, line_no"
)

# Lines sold with a positive discount, repeats included.
DISCOUNTED_LINES_SQL = (
    "SELECT source_file, line_no, item_id, original_price, discount_applied, quantity\n"
    "FROM line_extract WHERE discount_applied > 0"
)

# Lines whose non-null sale_date gives no sale day.
UNPARSEABLE_SALE_DATES_SQL = (
    "WITH lines AS (" + CONFORMED_LINES_SQL + ")\n"
    "SELECT source_file, line_no, item_id, sale_date FROM lines WHERE sale_date IS NOT NULL AND sale_day IS NULL"
)
