"""DuckDB SQL stating what the profiling reports return.

Each constant is a query over the input tables registered as views under
their names; they wrap the conformed lines of ``sources.extract_sql``.
Percentages round the exact ratio half to even in integer arithmetic.
"""

from __future__ import annotations

from tillroll.model import EXTRACT_SCHEMA, SOURCE_COLUMNS
from tillroll.operators.profile import CATEGORICAL_COLUMNS, CUSTOMER_ATTRIBUTES, DIMENSIONS, PRODUCT_ATTRIBUTES
from tillroll.sources.extract_sql import CONFORMED_LINES_SQL

_WITH = "WITH lines AS (" + CONFORMED_LINES_SQL + ")\n"
_TYPES = {f.name: f.dataType.simpleString() for f in EXTRACT_SCHEMA.fields}


def _long(columns, extra: str = "") -> str:
    """UNION ALL of (column_name, value as text) over the given columns."""
    return "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value{extra} FROM lines" for c in columns
    )


def _half_even_percent(part: str, whole: str) -> str:
    """100 x part / whole rounded half to even to one decimal."""
    q = f"(({part}) * 1000 // ({whole}))"
    r = f"(({part}) * 1000 - {q} * ({whole}))"
    tenths = f"(CASE WHEN 2 * {r} > ({whole}) THEN {q} + 1 WHEN 2 * {r} = ({whole}) AND {q} % 2 = 1 THEN {q} + 1 ELSE {q} END)"
    return f"CAST(CAST({tenths} AS DECIMAL(20,0)) / 10 AS DECIMAL(4,1))"


ENTITY_CARDINALITIES_SQL = _WITH + (
    "SELECT count(DISTINCT item_id) AS items, count(DISTINCT sale_id) AS sales,\n"
    "       count(DISTINCT product_id) AS products, count(DISTINCT customer_id) AS customers,\n"
    "       count(DISTINCT channel) AS channels FROM lines"
)

AVG_ITEMS_PER_SALE_SQL = _WITH + (
    "SELECT count(*) AS lines, count(DISTINCT sale_id) AS sales,\n"
    "       CASE WHEN count(DISTINCT sale_id) > 0 THEN count(*) / count(DISTINCT sale_id) END AS avg_items_per_sale\n"
    "FROM lines"
)

ITEMS_PER_SALE_DISTRIBUTION_SQL = _WITH + (
    "SELECT items_per_sale, count(*) AS sales FROM (\n"
    "  SELECT sale_id, count(*) AS items_per_sale FROM lines WHERE sale_id IS NOT NULL GROUP BY sale_id)\n"
    "GROUP BY items_per_sale"
)

REDUNDANCY_FACTORS_SQL = _WITH + (
    "SELECT 'customer' AS entity, count(*) AS rows, count(DISTINCT customer_id) AS distinct_keys,\n"
    "       count(*) / count(DISTINCT customer_id) AS repeats FROM lines\n"
    "UNION ALL SELECT 'product', count(*), count(DISTINCT product_id), count(*) / count(DISTINCT product_id) FROM lines"
)

MISSING_VALUES_SQL = _WITH + (
    "SELECT column_name, missing, " + _half_even_percent("missing", "total") + " AS percent FROM (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing, count(*) AS total FROM lines"
        for c in SOURCE_COLUMNS
    )
    + ") WHERE missing > 0"
)

_BLANK_CLASS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]*"

BLANK_OR_MISSING_SQL = _WITH + (
    "SELECT column_name, nulls, blanks, CASE WHEN nulls > 0 THEN nulls ELSE blanks END AS reference_figure FROM (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        + (f"count(*) FILTER (WHERE {c} IS NOT NULL AND " + f"regexp_full_match({c}, '{_BLANK_CLASS}')" + ")" if c != "total_amount" else "CAST(0 AS BIGINT)")
        + " AS blanks FROM lines"
        for c in ("first_name", "last_name", "email", "total_amount")
    )
    + ")"
)


def _consistency(key: str, attrs) -> str:
    counts = ", ".join(f"CAST(count(DISTINCT {a}) AS INTEGER) AS {a}" for a in attrs)
    cond = " OR ".join(f"{a} > 1" for a in attrs)
    return _WITH + (
        f"SELECT * FROM (SELECT {key}, {counts} FROM lines WHERE {key} IS NOT NULL GROUP BY {key})\nWHERE {cond}"
    )


PRODUCT_CONSISTENCY_SQL = _consistency("product_id", PRODUCT_ATTRIBUTES)
CUSTOMER_CONSISTENCY_SQL = _consistency("customer_id", CUSTOMER_ATTRIBUTES)

DOMAIN_VALUE_COUNTS_SQL = _WITH + (
    "SELECT column_name, value, rows,\n"
    "       count(*) OVER (PARTITION BY column_name) AS distinct_values,\n"
    "       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value COLLATE \"binary\") AS INTEGER) AS rank\n"
    "FROM (SELECT column_name, value, count(*) AS rows FROM (" + _long(CATEGORICAL_COLUMNS) + ")\n"
    "      WHERE value IS NOT NULL GROUP BY column_name, value)"
)

DISCOUNT_SHARE_SQL = _WITH + (
    "SELECT discounted_lines, lines, " + _half_even_percent("discounted_lines", "lines") + " AS percent FROM (\n"
    "  SELECT count(*) FILTER (WHERE discount_applied > 0) AS discounted_lines, count(*) AS lines FROM lines)"
)

DISCOUNT_PERCENT_COUNTS_SQL = _WITH + (
    "SELECT value, rows, CAST(row_number() OVER (ORDER BY rows DESC, value COLLATE \"binary\") AS INTEGER) AS rank FROM (\n"
    "  SELECT discount_percent AS value, count(*) AS rows FROM lines WHERE discount_percent IS NOT NULL GROUP BY 1)"
)

DIMENSION_DISTRIBUTIONS_SQL = _WITH + (
    "SELECT dimension, value, rows, CAST(CASE WHEN dimension = 'age_range'\n"
    "         THEN row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE \"binary\")\n"
    "         ELSE row_number() OVER (PARTITION BY dimension ORDER BY rows DESC, value COLLATE \"binary\") END AS INTEGER) AS position\n"
    "FROM (SELECT column_name AS dimension, value, count(*) AS rows FROM (" + _long(DIMENSIONS) + ")\n"
    "      WHERE value IS NOT NULL GROUP BY 1, 2)"
)

PRICE_HISTOGRAM_SQL = _WITH + (
    "SELECT * FROM (WITH p AS (SELECT CAST(original_price * 100 AS BIGINT) AS cents FROM lines WHERE original_price IS NOT NULL),\n"
    "b AS (SELECT CASE WHEN min(cents) = max(cents) THEN min(cents) - 50 ELSE min(cents) END AS lo,\n"
    "             CASE WHEN min(cents) = max(cents) THEN max(cents) + 50 ELSE max(cents) END AS hi FROM p),\n"
    "c AS (SELECT least(((cents - lo) * 30) // (hi - lo), 29) AS bin, count(*) AS lines FROM p, b GROUP BY 1),\n"
    "g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(30))\n"
    "SELECT g.bin, lo / 100.0 + g.bin * ((hi - lo) / 100.0) / 30 AS lower,\n"
    "       lo / 100.0 + (g.bin + 1) * ((hi - lo) / 100.0) / 30 AS upper,\n"
    "       coalesce(c.lines, 0) AS lines\n"
    "FROM g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin)"
)

DAILY_SALES_SQL = _WITH + (
    "SELECT sale_day, count(DISTINCT sale_id) AS sales FROM lines WHERE sale_day IS NOT NULL GROUP BY sale_day"
)

DATE_RANGE_SQL = _WITH + (
    "SELECT min(sale_day) AS first_day, max(sale_day) AS last_day, count(DISTINCT sale_day) AS days FROM lines"
)

PREVIEW_ROWS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY loaded_at, source_file, line_no) AS INTEGER) AS position, *\n"
    "FROM (SELECT * FROM line_extract ORDER BY loaded_at, source_file, line_no LIMIT 5)"
)

TABLE_SHAPE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,\n"
    f"       (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE {t})) AS column_count"
    for t in ("line_extract", "known_customers", "known_products", "known_labels", "ingest_requests")
)

COLUMN_PROFILE_SQL = _WITH + (
    "SELECT s.column_name, s.position, s.data_type, coalesce(c.non_null, 0) AS non_null, coalesce(c.nulls, 0) AS nulls,\n"
    "       coalesce(c.distinct_values, 0) AS distinct_values, e.value AS example\n"
    "FROM (VALUES " + ", ".join(f"('{c}', {i + 1}, '{_TYPES[c]}')" for i, c in enumerate(SOURCE_COLUMNS)) + ")\n"
    "     AS s(column_name, position, data_type)\n"
    "LEFT JOIN (SELECT column_name, count(value) AS non_null, count(*) FILTER (WHERE value IS NULL) AS nulls,\n"
    "                  count(DISTINCT value) AS distinct_values FROM (" + _long(SOURCE_COLUMNS) + ") GROUP BY 1) c\n"
    "  ON c.column_name = s.column_name\n"
    "LEFT JOIN (SELECT column_name, value FROM (" + _long(SOURCE_COLUMNS, ", loaded_at, source_file, line_no") + ")\n"
    "           QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY loaded_at, source_file, line_no) = 1) e\n"
    "  ON e.column_name = s.column_name"
)
