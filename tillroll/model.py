"""The warehouse model: extract columns, lookup domains, tables and limits.

The warehouse is a snowflake of seven lookup tables (generated id plus a
unique label) and four entity tables keyed by ids taken from the source::

    sale_items -+- sales ----+- customers -+- countries
                |            |             +- age_ranges
                |            +- channels
                +- products --- categories, brands, colors, sizes
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

# Columns that carry the delivery order of a line; file order is ascending
# (loaded_at, source_file, line_no).
ORDER_COLUMNS = ("loaded_at", "source_file", "line_no")

# The delivered extract, in table order: three delivery columns, then the 29
# source columns (item_id through discounted).
EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("sale_id", T.LongType()),
        T.StructField("sale_date", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age_range", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("catalog_price", MONEY),
        T.StructField("cost_price", MONEY),
        T.StructField("channel", T.StringType()),
        T.StructField("channel_campaigns", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("original_price", MONEY),
        T.StructField("discount_applied", MONEY),
        T.StructField("unit_price", MONEY),
        T.StructField("item_total", T.DecimalType(12, 2)),
        T.StructField("total_amount", T.DecimalType(12, 2)),
        T.StructField("discount_percent", T.StringType()),
        T.StructField("discounted", T.IntegerType()),
    ]
)

EXTRACT_COLUMNS = tuple(f.name for f in EXTRACT_SCHEMA.fields)
SOURCE_COLUMNS = EXTRACT_COLUMNS[3:]
TEXT_COLUMNS = tuple(
    f.name for f in EXTRACT_SCHEMA.fields if isinstance(f.dataType, T.StringType)
)

# Declared column defaults of the line schema, applied only when a delivery
# lacks the column altogether.
COLUMN_DEFAULTS = {"discount_applied": "0.00"}


@dataclass(frozen=True)
class Lookup:
    """One lookup table: a generated id and a unique label."""

    domain: str  # domain name, as in stored label rows
    table: str  # warehouse table
    id_column: str  # generated key
    label_column: str  # unique label column in the warehouse table
    source: str  # extract column holding the label
    max_length: int  # declared label length


# The seven lookups, with the label lengths declared by the warehouse.
LOOKUPS = (
    Lookup("country", "countries", "country_id", "country_name", "country", 100),
    Lookup("category", "categories", "category_id", "category_name", "category", 100),
    Lookup("brand", "brands", "brand_id", "brand_name", "brand", 100),
    Lookup("color", "colors", "color_id", "color_name", "color", 50),
    Lookup("size", "sizes", "size_id", "size_label", "size", 10),
    Lookup("age_range", "age_ranges", "age_range_id", "age_range_label", "age_range", 20),
    Lookup("channel", "channels", "channel_id", "channel_name", "channel", 50),
)
LOOKUP_BY_DOMAIN = {lk.domain: lk for lk in LOOKUPS}
CAMPAIGN_MAX_LENGTH = 100

# Allowed gender values (case-sensitive); NULL is also allowed.
GENDERS = ("Female", "Male", "Other")

# Text length limits of entity columns.
CUSTOMER_TEXT_LIMITS = {"first_name": 100, "last_name": 100, "email": 255}
PRODUCT_TEXT_LIMITS = {"product_name": 255}

# Lookup rows in the long form the warehouse stores and reads them.
LABELS_SCHEMA = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("label_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
    ]
)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age_range_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("country_id", T.LongType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("brand_id", T.LongType()),
        T.StructField("color_id", T.LongType()),
        T.StructField("size_id", T.LongType()),
        T.StructField("catalog_price", MONEY),
        T.StructField("cost_price", MONEY),
    ]
)

SALES_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("channel_id", T.LongType()),
    ]
)

SALE_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("sale_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("original_price", MONEY),
        T.StructField("discount_applied", MONEY),
    ]
)

ENTITY_SCHEMAS = {
    "customers": CUSTOMERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "sales": SALES_SCHEMA,
    "sale_items": SALE_ITEMS_SCHEMA,
}
ENTITY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "sales": "sale_id",
    "sale_items": "item_id",
}

# The eleven warehouse tables, parents before children (the write order).
WAREHOUSE_TABLES = tuple(lk.table for lk in LOOKUPS) + (
    "customers",
    "products",
    "sales",
    "sale_items",
)

# Foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS = (
    ("customers", "age_range_id", "age_ranges", "age_range_id"),
    ("customers", "country_id", "countries", "country_id"),
    ("products", "category_id", "categories", "category_id"),
    ("products", "brand_id", "brands", "brand_id"),
    ("products", "color_id", "colors", "color_id"),
    ("products", "size_id", "sizes", "size_id"),
    ("sales", "customer_id", "customers", "customer_id"),
    ("sales", "channel_id", "channels", "channel_id"),
    ("sale_items", "sale_id", "sales", "sale_id"),
    ("sale_items", "product_id", "products", "product_id"),
)
