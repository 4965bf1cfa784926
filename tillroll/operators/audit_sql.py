"""DuckDB SQL stating what the delivery audits return."""

from __future__ import annotations

from tillroll.model import LOOKUPS, SOURCE_COLUMNS
from tillroll.sources.extract_sql import CONFORMED_LINES_SQL

_WITH = "WITH lines AS (" + CONFORMED_LINES_SQL + ")\n"
_FILE_ORDER = "loaded_at, source_file, line_no"
_SPACE = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"


def _fold(c: str) -> str:
    """Trim white space at both ends and lower-case."""
    return f"lower(regexp_replace({c}, '^{_SPACE}+|{_SPACE}+$', '', 'g'))"


FILE_MANIFEST_SQL = _WITH + (
    "SELECT source_file, min(loaded_at) AS loaded_at, count(*) AS lines, count(DISTINCT line_no) AS distinct_lines,\n"
    "       max(line_no) AS max_line_no, count(DISTINCT item_id) AS distinct_items,\n"
    "       min(sale_day) AS first_day, max(sale_day) AS last_day\n"
    "FROM lines GROUP BY source_file"
)

LATE_ARRIVALS_SQL = _WITH + (
    "SELECT sale_day, count(*) AS lines, count(*) FILTER (WHERE delay > 0) AS late_lines,\n"
    "       CAST(greatest(coalesce(max(delay), 0), 0) AS INTEGER) AS max_delay_days\n"
    "FROM (SELECT sale_day, date_diff('day', sale_day,\n"
    "             try_strptime(regexp_extract(source_file, '_(\\d{8})_', 1), '%Y%m%d')::DATE) AS delay\n"
    "      FROM lines WHERE sale_day IS NOT NULL)\n"
    "GROUP BY sale_day"
)

_DUP_COLS = sorted(c for c in SOURCE_COLUMNS if c != "item_id")

DUPLICATE_DELIVERIES_SQL = _WITH + (
    "SELECT item_id, deliveries, files, changed_columns, len(changed_columns) = 0 AS identical FROM (\n"
    "  SELECT item_id, count(*) AS deliveries, count(DISTINCT source_file) AS files,\n"
    "         list_filter([" + ", ".join(
        f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
        for c in _DUP_COLS
    ) + "], lambda x: x IS NOT NULL) AS changed_columns\n"
    "  FROM lines GROUP BY item_id HAVING count(*) >= 2)"
)

SALE_HEADER_CONFLICTS_SQL = _WITH + (
    "SELECT * FROM (SELECT sale_id, CAST(count(DISTINCT sale_day) AS INTEGER) AS days,\n"
    "       CAST(count(DISTINCT customer_id) AS INTEGER) AS customers, CAST(count(DISTINCT channel) AS INTEGER) AS channels,\n"
    "       min(sale_day) AS first_day, max(sale_day) AS last_day\n"
    "FROM lines WHERE sale_id IS NOT NULL GROUP BY sale_id) WHERE days > 1 OR customers > 1 OR channels > 1"
)

CHANNEL_CAMPAIGN_CONFLICTS_SQL = _WITH + (
    "SELECT channel, list_sort(list(DISTINCT channel_campaigns) FILTER (WHERE channel_campaigns IS NOT NULL)) AS campaigns,\n"
    "       count(*) AS lines\n"
    "FROM lines WHERE channel IS NOT NULL GROUP BY channel\n"
    "HAVING count(DISTINCT channel_campaigns) >= 2"
)

EMAIL_CHANGES_SQL = _WITH + (
    "SELECT customer_id, count(DISTINCT email) AS emails, count(DISTINCT " + _fold("email") + ") AS folded_emails,\n"
    "       arg_min(email, (" + _FILE_ORDER + ")) FILTER (WHERE email IS NOT NULL) AS first_email,\n"
    "       arg_max(email, (" + _FILE_ORDER + ")) FILTER (WHERE email IS NOT NULL) AS last_email,\n"
    "       count(*) AS lines\n"
    "FROM lines GROUP BY customer_id HAVING count(DISTINCT email) >= 2"
)

LABEL_VARIANTS_SQL = _WITH + (
    "SELECT column_name, folded, list_sort(list(value)) AS variants, sum(n) AS rows FROM (\n"
    "  SELECT column_name, value, " + _fold("value") + " AS folded, count(*) AS n FROM (\n"
    + "\n  UNION ALL ".join(f"SELECT '{lk.source}' AS column_name, {lk.source} AS value FROM lines" for lk in LOOKUPS)
    + ") WHERE value IS NOT NULL GROUP BY 1, 2)\n"
    "GROUP BY column_name, folded HAVING count(*) >= 2"
)

DERIVED_FIELD_AUDIT_SQL = _WITH + (
    "SELECT * FROM (WITH f AS (SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY "
    + _FILE_ORDER + ") = 1),\n"
    "r AS (SELECT *, original_price - discount_applied AS u, quantity * (original_price - discount_applied) AS t,\n"
    "      CASE WHEN discount_applied > 0 THEN 1 ELSE 0 END AS fl,\n"
    "      CASE WHEN original_price <> 0 THEN CAST((CAST(discount_applied * 100 AS BIGINT) * 200 + CAST(original_price * 100 AS BIGINT))\n"
    "           // (CAST(original_price * 100 AS BIGINT) * 2) AS VARCHAR) || '%' END AS pct FROM f),\n"
    "s AS (SELECT sale_id, sum(t) AS recomputed, arg_min_null(total_amount, (" + _FILE_ORDER + ")) AS stored FROM r GROUP BY sale_id)\n"
    "SELECT 'unit_price' AS field, count(*) FILTER (WHERE u IS NOT NULL AND unit_price IS NOT NULL) AS checked,\n"
    "       count(*) FILTER (WHERE u IS NOT NULL AND unit_price IS NOT NULL AND u <> unit_price) AS mismatches FROM r\n"
    "UNION ALL SELECT 'item_total', count(*) FILTER (WHERE t IS NOT NULL AND item_total IS NOT NULL),\n"
    "       count(*) FILTER (WHERE t IS NOT NULL AND item_total IS NOT NULL AND t <> item_total) FROM r\n"
    "UNION ALL SELECT 'discounted', count(*) FILTER (WHERE fl IS NOT NULL AND discounted IS NOT NULL),\n"
    "       count(*) FILTER (WHERE fl IS NOT NULL AND discounted IS NOT NULL AND fl <> discounted) FROM r\n"
    "UNION ALL SELECT 'discount_percent', count(*) FILTER (WHERE pct IS NOT NULL AND discount_percent IS NOT NULL),\n"
    "       count(*) FILTER (WHERE pct IS NOT NULL AND discount_percent IS NOT NULL AND pct <> discount_percent) FROM r\n"
    "UNION ALL SELECT 'total_amount', count(*) FILTER (WHERE recomputed IS NOT NULL AND stored IS NOT NULL),\n"
    "       count(*) FILTER (WHERE recomputed IS NOT NULL AND stored IS NOT NULL AND recomputed <> stored) FROM s)"
)

DAYS_TO_RELOAD_SQL = _WITH + (
    ", asked AS (SELECT try_strptime(ingestion_date, '%Y%m%d')::DATE AS sale_day, max(requested_at) AS last_requested_at\n"
    "  FROM ingest_requests WHERE regexp_full_match(ingestion_date, '\\d{8}') GROUP BY 1),\n"
    "once AS (SELECT *, last_requested_at IS NULL OR loaded_at > last_requested_at AS missed FROM (\n"
    "  SELECT DISTINCT ON (source_file, line_no) sale_day, item_id, loaded_at, source_file, line_no FROM lines\n"
    "  WHERE sale_day IS NOT NULL) LEFT JOIN asked USING (sale_day)),\n"
    "items AS (SELECT sale_day, item_id FROM once GROUP BY ALL HAVING bool_and(missed))\n"
    "SELECT sale_day, any_value(last_requested_at), count(*), count(*) FILTER (WHERE missed),\n"
    "       (SELECT count(*) FROM items i WHERE i.sale_day = once.sale_day)\n"
    "FROM once GROUP BY sale_day HAVING bool_or(missed)"
)
