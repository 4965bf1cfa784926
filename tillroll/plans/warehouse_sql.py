"""DuckDB SQL stating what the full build leaves and what the star view and
its reports return.

The build is written in closed form: each key's row comes from its first
line ordered by (sale day, file order) over the loadable days; a stored
customer's names and email come from its first line of the latest loaded
day that holds it. ``WAREHOUSE_CTE`` defines ``labels``, ``customers``,
``products``, ``sales``, ``sale_items`` and ``star``.
"""

from __future__ import annotations

from tillroll.model import LOOKUPS
from tillroll.operators.audit_sql import _fold
from tillroll.plans.checks_sql import _violation_rows
from tillroll.sources.extract_sql import CONFORMED_LINES_SQL

_ORDER = "loaded_at, source_file, line_no"
_FIRST = f"sale_day, {_ORDER}"


def _label_union() -> str:
    parts = []
    for lk in LOOKUPS:
        campaign = "channel_campaigns" if lk.domain == "channel" else "CAST(NULL AS VARCHAR)"
        parts.append(
            f"SELECT '{lk.domain}' AS domain, {lk.source} AS label, {campaign} AS campaign, {_FIRST} FROM batch"
        )
    return "\n  UNION ALL ".join(parts)


def _label_id(alias: str, domain: str, value: str) -> str:
    return f"(SELECT label_id FROM labels {alias} WHERE {alias}.domain = '{domain}' AND {alias}.label = {value})"


def _named(domain: str) -> str:
    """The label that a row's id of ``domain`` stands for."""
    return f"(SELECT label FROM labels WHERE domain = '{domain}' AND label_id = {domain}_id) AS {domain}"


WAREHOUSE_CTE = (
    "WITH lines AS (" + CONFORMED_LINES_SQL + "),\n"
    "b AS (SELECT * FROM lines WHERE sale_day IS NOT NULL),\n"
    f"fc AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY sale_day, customer_id ORDER BY {_ORDER}) = 1),\n"
    f"fp AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY sale_day, product_id ORDER BY {_ORDER}) = 1),\n"
    "v AS (SELECT DISTINCT * FROM (" + _violation_rows("sale_day") + ") AS t(sale_day, table_name, rule, column_name, row_key)),\n"
    "ok AS (SELECT DISTINCT sale_day FROM b WHERE sale_day NOT IN (SELECT sale_day FROM v)\n"
    "       AND NOT EXISTS (SELECT 1 FROM lines WHERE sale_date IS NOT NULL AND sale_day IS NULL)),\n"
    "batch AS (SELECT * FROM b WHERE sale_day IN (SELECT sale_day FROM ok)),\n"
    "lab AS (SELECT * FROM (" + _label_union() + ") WHERE label IS NOT NULL),\n"
    f"firstlab AS (SELECT * FROM lab QUALIFY row_number() OVER (PARTITION BY domain, label ORDER BY {_FIRST}) = 1),\n"
    "newlab AS (SELECT f.domain, f.label, CASE WHEN f.domain = 'channel' THEN f.campaign END AS campaign_name, f.sale_day,\n"
    "       coalesce((SELECT max(label_id) FROM known_labels k WHERE k.domain = f.domain), 0)\n"
    f"         + row_number() OVER (PARTITION BY f.domain ORDER BY f.sale_day, f.loaded_at, f.source_file, f.line_no) AS label_id\n"
    "       FROM firstlab f WHERE NOT EXISTS (SELECT 1 FROM known_labels k WHERE k.domain = f.domain AND k.label = f.label)),\n"
    "labels AS (SELECT domain, label_id, label, campaign_name FROM known_labels\n"
    "           UNION ALL SELECT domain, label_id, label, campaign_name FROM newlab),\n"
    f"cfirst AS (SELECT * FROM batch QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {_FIRST}) = 1),\n"
    f"clast AS (SELECT * FROM batch QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sale_day DESC, {_ORDER}) = 1),\n"
    "customers AS (\n"
    "  SELECT k.customer_id,\n"
    "         CASE WHEN cl.customer_id IS NOT NULL THEN cl.first_name ELSE k.first_name END AS first_name,\n"
    "         CASE WHEN cl.customer_id IS NOT NULL THEN cl.last_name ELSE k.last_name END AS last_name,\n"
    "         CASE WHEN cl.customer_id IS NOT NULL THEN cl.email ELSE k.email END AS email,\n"
    "         k.gender, k.age_range_id, k.signup_date, k.country_id\n"
    "  FROM known_customers k LEFT JOIN clast cl ON cl.customer_id = k.customer_id\n"
    "  UNION ALL\n"
    "  SELECT f.customer_id, cl.first_name, cl.last_name, cl.email, f.gender,\n"
    "         " + _label_id("a", "age_range", "f.age_range") + " AS age_range_id, f.signup_date,\n"
    "         " + _label_id("c", "country", "f.country") + " AS country_id\n"
    "  FROM cfirst f JOIN clast cl ON cl.customer_id = f.customer_id\n"
    "  WHERE NOT EXISTS (SELECT 1 FROM known_customers k WHERE k.customer_id = f.customer_id)),\n"
    f"pfirst AS (SELECT * FROM batch QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {_FIRST}) = 1),\n"
    "products AS (\n"
    "  SELECT product_id, product_name, category_id, brand_id, color_id, size_id, catalog_price, cost_price FROM known_products\n"
    "  UNION ALL\n"
    "  SELECT product_id, product_name, "
    + ", ".join(_label_id(d[0], d, f"f.{d}") for d in ("category", "brand", "color", "size"))
    + ", catalog_price, cost_price\n"
    "  FROM pfirst f WHERE NOT EXISTS (SELECT 1 FROM known_products k WHERE k.product_id = f.product_id)),\n"
    f"sfirst AS (SELECT * FROM batch QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY {_FIRST}) = 1),\n"
    "sales AS (SELECT sale_id, sale_day AS sale_date, customer_id, " + _label_id("h", "channel", "f.channel")
    + " AS channel_id FROM sfirst f),\n"
    f"ifirst AS (SELECT * FROM batch QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY {_FIRST}) = 1),\n"
    "sale_items AS (SELECT item_id, sale_id, product_id, quantity, original_price, discount_applied FROM ifirst),\n"
    # buyers, goods and headers carry their labels; one without a label drops out
    "buyers AS (SELECT *, " + _named("age_range") + ", " + _named("country") + " FROM customers),\n"
    "goods AS (SELECT *, " + ", ".join(map(_named, ("category", "brand", "color", "size"))) + " FROM products),\n"
    "headers AS (SELECT sales.*, label AS channel, campaign_name AS channel_campaigns\n"
    "            FROM labels, sales WHERE domain = 'channel' AND label_id = channel_id),\n"
    "priced AS (SELECT *, original_price - discount_applied AS unit_price,\n"
    "                  CAST(original_price * 100 AS HUGEINT) AS cents, CAST(discount_applied * 100 AS HUGEINT) AS off\n"
    "           FROM sale_items),\n"
    "star AS (\n"
    "  SELECT item_id, sale_id, sale_date, customer_id, first_name, last_name, email, gender, age_range, signup_date,\n"
    "         country, product_id, product_name, category, brand, color, size, catalog_price, cost_price, channel,\n"
    "         channel_campaigns, quantity, original_price, discount_applied,\n"
    "         coalesce(CAST(discount_applied > 0 AS INTEGER), 0) AS discounted,\n"
    "         CASE WHEN cents <> 0 THEN CAST((off * 20000 + cents) // (2 * cents) / 10000.0 AS DECIMAL(15,4)) END\n"
    "           AS discount_percent,\n"
    "         unit_price, quantity * unit_price AS item_total\n"
    "  FROM goods JOIN priced USING (product_id) JOIN headers USING (sale_id) JOIN buyers USING (customer_id)\n"
    "  WHERE (age_range || country || category || brand || color || size) IS NOT NULL)\n"
)

WAREHOUSE_LOOKUPS_SQL = WAREHOUSE_CTE + "SELECT domain, label_id, label, campaign_name FROM labels"
WAREHOUSE_CUSTOMERS_SQL = WAREHOUSE_CTE + "SELECT * FROM customers"
WAREHOUSE_PRODUCTS_SQL = WAREHOUSE_CTE + "SELECT * FROM products"
WAREHOUSE_SALES_SQL = WAREHOUSE_CTE + "SELECT * FROM sales"
WAREHOUSE_SALE_ITEMS_SQL = WAREHOUSE_CTE + "SELECT * FROM sale_items"
STAR_SCHEMA_SQL = WAREHOUSE_CTE + "SELECT * FROM star"
STAR_PREVIEW_SQL = WAREHOUSE_CTE + "SELECT * FROM star ORDER BY item_id LIMIT 5"
SALE_TOTALS_SQL = WAREHOUSE_CTE + (
    "SELECT sale_id, CAST(sum(quantity * (original_price - discount_applied)) AS DECIMAL(32,2)) AS total_amount\n"
    "FROM sale_items GROUP BY sale_id"
)
REVENUE_BY_COUNTRY_CATEGORY_SQL = WAREHOUSE_CTE + (
    "SELECT country, category, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,\n"
    "       CAST(sum(item_total) AS DECIMAL(32,2)) AS net_revenue FROM star GROUP BY country, category"
)
DAILY_NET_REVENUE_SQL = WAREHOUSE_CTE + (
    "SELECT sale_date, count(DISTINCT sale_id) AS sales, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,\n"
    "       CAST(sum(quantity * original_price) AS DECIMAL(32,2)) AS gross_amount,\n"
    "       CAST(sum(quantity * discount_applied) AS DECIMAL(32,2)) AS discount_amount,\n"
    "       CAST(sum(item_total) AS DECIMAL(32,2)) AS net_revenue FROM star GROUP BY sale_date"
)
PRODUCT_MARGIN_SQL = WAREHOUSE_CTE + (
    "SELECT product_id, product_name, category, CAST(sum(quantity) AS BIGINT) AS units,\n"
    "       CAST(sum(item_total) AS DECIMAL(32,2)) AS net_revenue,\n"
    "       CAST(sum(quantity * cost_price) AS DECIMAL(32,2)) AS cost_amount,\n"
    "       CAST(sum(item_total) - sum(quantity * cost_price) AS DECIMAL(33,2)) AS margin\n"
    "FROM star GROUP BY product_id, product_name, category"
)
CHANNEL_PERFORMANCE_SQL = WAREHOUSE_CTE + (
    "SELECT channel, channel_campaigns, count(DISTINCT sale_id) AS sales, count(*) AS lines,\n"
    "       count(*) FILTER (WHERE discounted = 1) AS discounted_lines,\n"
    "       CAST(sum(item_total) AS DECIMAL(32,2)) AS net_revenue FROM star GROUP BY channel, channel_campaigns"
)
CUSTOMER_REVENUE_SQL = WAREHOUSE_CTE + (
    "SELECT customer_id, count(DISTINCT sale_id) AS sales, count(*) AS lines,\n"
    "       CAST(sum(item_total) AS DECIMAL(32,2)) AS net_revenue, min(sale_date) AS first_sale_date,\n"
    "       max(sale_date) AS last_sale_date FROM star GROUP BY customer_id"
)
CATEGORY_DISCOUNT_DEPTH_SQL = WAREHOUSE_CTE + (
    "SELECT category, count(*) AS lines, count(*) FILTER (WHERE discounted = 1) AS discounted_lines,\n"
    "       sum(discount_percent)::DOUBLE / count(discount_percent) AS avg_discount_fraction,\n"
    "       CAST(sum(quantity * discount_applied) AS DECIMAL(32,2)) AS discount_amount FROM star GROUP BY category"
)
BUILD_WAREHOUSE_SQL = WAREHOUSE_CTE + (
    "SELECT d.sale_day, CASE WHEN ok.sale_day IS NULL THEN 'rejected' ELSE 'loaded' END AS status, d.lines,\n"
    "       coalesce(i.n, 0) AS items_inserted, coalesce(nc.n, 0) AS customers_inserted,\n"
    "       CASE WHEN ok.sale_day IS NULL THEN 0 ELSE coalesce(dc.n, 0) - coalesce(nc.n, 0) END AS customers_updated,\n"
    "       coalesce(np.n, 0) AS products_inserted, coalesce(ns.n, 0) AS sales_inserted, coalesce(nl.n, 0) AS labels_inserted\n"
    "FROM (SELECT sale_day, count(*) AS lines FROM b GROUP BY 1) d\n"
    "LEFT JOIN ok ON ok.sale_day = d.sale_day\n"
    "LEFT JOIN (SELECT sale_day, count(*) AS n FROM ifirst GROUP BY 1) i ON i.sale_day = d.sale_day\n"
    "LEFT JOIN (SELECT sale_day, count(*) AS n FROM cfirst f WHERE NOT EXISTS (\n"
    "           SELECT 1 FROM known_customers k WHERE k.customer_id = f.customer_id) GROUP BY 1) nc ON nc.sale_day = d.sale_day\n"
    "LEFT JOIN (SELECT sale_day, count(DISTINCT customer_id) AS n FROM batch GROUP BY 1) dc ON dc.sale_day = d.sale_day\n"
    "LEFT JOIN (SELECT sale_day, count(*) AS n FROM pfirst f WHERE NOT EXISTS (\n"
    "           SELECT 1 FROM known_products k WHERE k.product_id = f.product_id) GROUP BY 1) np ON np.sale_day = d.sale_day\n"
    "LEFT JOIN (SELECT sale_day, count(*) AS n FROM sfirst GROUP BY 1) ns ON ns.sale_day = d.sale_day\n"
    "LEFT JOIN (SELECT sale_day, count(*) AS n FROM newlab GROUP BY 1) nl ON nl.sale_day = d.sale_day"
)
WAREHOUSE_INTEGRITY_SQL = WAREHOUSE_CTE + (
    "SELECT DISTINCT * FROM (\n"
    "  SELECT 'customers', 'foreign_key', 'age_range_id', CAST(customer_id AS VARCHAR) FROM customers c\n"
    "   WHERE age_range_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM labels l WHERE l.domain = 'age_range' AND l.label_id = c.age_range_id)\n"
    "  UNION ALL SELECT 'customers', 'foreign_key', 'country_id', CAST(customer_id AS VARCHAR) FROM customers c\n"
    "   WHERE country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM labels l WHERE l.domain = 'country' AND l.label_id = c.country_id)\n"
    + "".join(
        f"  UNION ALL SELECT 'products', 'foreign_key', '{d}_id', CAST(product_id AS VARCHAR) FROM products p\n"
        f"   WHERE {d}_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM labels l WHERE l.domain = '{d}' AND l.label_id = p.{d}_id)\n"
        for d in ("category", "brand", "color", "size")
    )
    + "  UNION ALL SELECT 'sales', 'foreign_key', 'customer_id', CAST(sale_id AS VARCHAR) FROM sales s\n"
    "   WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id)\n"
    "  UNION ALL SELECT 'sales', 'foreign_key', 'channel_id', CAST(sale_id AS VARCHAR) FROM sales s\n"
    "   WHERE channel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM labels l WHERE l.domain = 'channel' AND l.label_id = s.channel_id)\n"
    "  UNION ALL SELECT 'sale_items', 'foreign_key', 'sale_id', CAST(item_id AS VARCHAR) FROM sale_items i\n"
    "   WHERE NOT EXISTS (SELECT 1 FROM sales s WHERE s.sale_id = i.sale_id)\n"
    "  UNION ALL SELECT 'sale_items', 'foreign_key', 'product_id', CAST(item_id AS VARCHAR) FROM sale_items i\n"
    "   WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)\n"
    "  UNION ALL SELECT 'customers', 'primary_key', 'customer_id', CAST(customer_id AS VARCHAR) FROM customers\n"
    "   WHERE customer_id IN (SELECT customer_id FROM customers GROUP BY 1 HAVING count(*) > 1)\n"
    "  UNION ALL SELECT 'products', 'primary_key', 'product_id', CAST(product_id AS VARCHAR) FROM products\n"
    "   WHERE product_id IN (SELECT product_id FROM products GROUP BY 1 HAVING count(*) > 1)\n"
    ") AS t(table_name, rule, column_name, row_key)"
)
CUSTOMER_COHORTS_SQL = WAREHOUSE_CTE + (
    ", bought AS (SELECT customer_id, item_total, CAST(date_trunc('month', sale_date) AS DATE) AS month,\n"
    "             CAST(date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort FROM star),\n"
    "sizes AS (SELECT cohort, count(DISTINCT customer_id) AS n FROM bought GROUP BY cohort)\n"
    "SELECT cohort, datediff('month', cohort, month), n, count(DISTINCT customer_id),\n"
    "       count(DISTINCT customer_id) / n, CAST(sum(item_total) AS DECIMAL(32,2))\n"
    "FROM bought JOIN sizes USING (cohort) GROUP BY cohort, month, n"
)
_COMPARED = ("brand", "catalog_price", "category", "color", "cost_price", "product_name", "size")
STALE_PRODUCTS_SQL = WAREHOUSE_CTE + (
    ", newest AS (SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY product_id\n"
    "             ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1)\n"
    "SELECT * FROM (SELECT g.product_id, list_filter(["
    + ", ".join(f"CASE WHEN g.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED)
    + "], lambda c: c IS NOT NULL) AS changed, g.catalog_price, n.catalog_price, g.cost_price, n.cost_price\n"
    "FROM goods g JOIN newest n ON n.product_id = g.product_id) WHERE len(changed) > 0"
)
WAREHOUSE_CATALOG_SQL = WAREHOUSE_CTE + "\nUNION ALL ".join(
    [
        f"SELECT '{lk.table}', 'table', {3 if lk.domain == 'channel' else 2}, count(*) FROM labels WHERE domain = '{lk.domain}'"
        for lk in LOOKUPS
    ]
    + [
        f"SELECT '{name}', 'table', {columns}, count(*) FROM {name}"
        for name, columns in (("customers", 8), ("products", 8), ("sales", 4), ("sale_items", 6))
    ]
    + [
        "SELECT 'v_star_schema', 'view', 28, count(*) FROM star",
        "SELECT 'v_sale_totals', 'view', 2, count(DISTINCT sale_id) FROM sale_items",
    ]
)

# Each customer as stored before the loads, then as each loaded day leaves it.
CUSTOMER_EMAIL_HISTORY_SQL = WAREHOUSE_CTE + (
    ", states AS (SELECT customer_id, CAST(NULL AS DATE) AS day, first_name, last_name, email FROM known_customers\n"
    "  UNION ALL SELECT customer_id, sale_day, first_name, last_name, email FROM batch\n"
    f"  QUALIFY row_number() OVER (PARTITION BY customer_id, sale_day ORDER BY {_ORDER}) = 1),\n"
    "r AS (SELECT *, lead(day) OVER w AS next_day, row_number() OVER w AS k,\n"
    + ",\n".join(f"  lag({c}) OVER w AS old_{c}" for c in ("email", "first_name", "last_name"))
    + "\n  FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY day NULLS FIRST))\n"
    "SELECT customer_id, day, next_day, first_name, last_name, email, list_filter(["
    + ", ".join(f"CASE WHEN k > 1 AND {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in ("email", "first_name", "last_name"))
    + "], lambda c: c IS NOT NULL) FROM r"
)
RECONCILE_BUILD_SQL = WAREHOUSE_CTE + (
    f", numbered AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY (sale_day IN (SELECT sale_day FROM ok)) DESC NULLS LAST,\n"
    f"             {_FIRST}) AS k FROM lines)\n"
    "SELECT sale_day, CASE WHEN sale_day IS NULL THEN 'undated' WHEN sale_day NOT IN (SELECT sale_day FROM ok) THEN 'rejected'\n"
    "                      WHEN k = 1 THEN 'stored' ELSE 'repeated' END AS outcome, count(*) AS lines,\n"
    "       coalesce(CAST(sum(quantity * (original_price - discount_applied)) AS DECIMAL(32,2)), 0) AS net_amount\n"
    "FROM numbered GROUP BY 1, 2"
)
PRODUCTS_BOUGHT_TOGETHER_SQL = WAREHOUSE_CTE + (
    ", held AS (SELECT DISTINCT sale_id, product_id FROM star),\n"
    "single AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1)\n"
    "SELECT a.product_id, b.product_id, count(*), any_value(x.n), any_value(y.n),\n"
    "       count(*)::DOUBLE * (SELECT count(DISTINCT sale_id) FROM held) / (any_value(x.n)::DOUBLE * any_value(y.n))\n"
    "FROM held a JOIN held b ON a.sale_id = b.sale_id AND a.product_id < b.product_id\n"
    "JOIN single x ON x.product_id = a.product_id JOIN single y ON y.product_id = b.product_id GROUP BY 1, 2"
)
_BOOKED = ("country", "age_range", "category", "brand", "color", "size", "channel", "channel_campaigns")
MISATTRIBUTED_REVENUE_SQL = WAREHOUSE_CTE + "\nUNION ALL ".join(
    f"SELECT '{name}', d.{name}, s.{name}, count(*), CAST(sum(s.item_total) AS DECIMAL(32,2))\n"
    f"FROM star s JOIN ifirst d ON d.item_id = s.item_id WHERE s.{name} IS DISTINCT FROM d.{name} GROUP BY d.{name}, s.{name}"
    for name in _BOOKED
)
APPLY_CORRECTIONS_SQL = WAREHOUSE_CTE + (
    ", latest AS (SELECT * FROM batch QUALIFY row_number() OVER (PARTITION BY item_id\n"
    "             ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1)\n"
    "SELECT i.item_id, i.sale_id, i.quantity, n.quantity, i.quantity * (i.original_price - i.discount_applied),\n"
    "       n.quantity * (n.original_price - n.discount_applied), n.source_file\n"
    "FROM sale_items i JOIN latest n ON n.item_id = i.item_id\n"
    "WHERE (i.quantity, i.original_price, i.discount_applied) IS DISTINCT FROM (n.quantity, n.original_price, n.discount_applied)"
)
_HOLDERS = {"customers": ("age_range", "country"), "products": ("category", "brand", "color", "size"), "sales": ("channel",)}
MERGE_LABELS_SQL = WAREHOUSE_CTE + (
    ", folded AS (SELECT *, " + _fold("label") + " AS f FROM labels WHERE label IS NOT NULL),\n"
    "holders AS (" + "\n UNION ALL ".join(
        f"SELECT '{domain}' AS domain, {domain}_id AS id FROM {table}" for table, domains in _HOLDERS.items() for domain in domains
    ) + ")\n"
    "SELECT l.domain, l.label_id, l.label, k.label_id, k.label,\n"
    "       (SELECT count(*) FROM holders h WHERE h.domain = l.domain AND h.id = l.label_id)\n"
    "FROM folded l JOIN (SELECT * FROM folded QUALIFY row_number() OVER (PARTITION BY domain, f ORDER BY label_id) = 1) k\n"
    "  ON k.domain = l.domain AND k.f = l.f AND k.label_id < l.label_id"
)

# Loads after each delivery: a load's batch has the sale day's lines landed so far.
CATCH_UP_LOAD_SQL = (
    "WITH lines AS (SELECT *, CAST(loaded_at AS DATE) AS landed FROM (" + CONFORMED_LINES_SQL + ")),\n"
    "loads AS (SELECT landed AS dd, sale_day AS sd, count(*) AS new_lines FROM lines WHERE sale_day IS NOT NULL GROUP BY 1, 2),\n"
    "b AS (SELECT dd, l.* FROM lines l JOIN loads ON l.sale_day = sd AND landed <= dd),\n"
    f"fc AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY dd, sale_day, customer_id ORDER BY {_ORDER}) = 1),\n"
    f"fp AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY dd, sale_day, product_id ORDER BY {_ORDER}) = 1),\n"
    "v AS (SELECT DISTINCT dd, sale_day FROM (" + _violation_rows("dd, sale_day")
    + ") AS t(dd, sale_day, table_name, rule, column_name, row_key)\n"
    "      UNION SELECT dd, sd FROM loads, lines WHERE sale_date IS NOT NULL AND sale_day IS NULL AND landed <= dd),\n"
    "good AS (SELECT * FROM b ANTI JOIN v USING (dd, sale_day)),\n"
    "firsts AS (SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY dd, sale_day) = 1)\n"
    "SELECT dd, sd, CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.dd = loads.dd AND v.sale_day = sd) THEN 'rejected' ELSE 'loaded' END,\n"
    "       new_lines, (SELECT count(*) FROM b WHERE b.dd = loads.dd AND b.sale_day = sd),\n"
    "       (SELECT count(*) FROM firsts f WHERE f.dd = loads.dd AND f.sale_day = sd)\n"
    "FROM loads"
)
