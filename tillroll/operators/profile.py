"""Profiling reports over a conformed extract.

Each report is one DataFrame. Reports that need many per-column statistics
unpivot the columns into (column_name, value) rows and aggregate once,
instead of asking Spark for dozens of distinct counts side by side.
Percentages are exact ratios rounded half to even.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import percent_half_even
from tillroll.functions.text import is_blank
from tillroll.model import EXTRACT_SCHEMA, ORDER_COLUMNS, SOURCE_COLUMNS
from tillroll.operators.ordering import with_position
from tillroll.sources.extract import file_order

STORED_TYPES = {f.name: f.dataType.simpleString() for f in EXTRACT_SCHEMA.fields}


def source_view(conformed: DataFrame) -> DataFrame:
    """The 29 source columns (sale_date as cleaned text) plus delivery order
    and sale day, from ``conform(..., keep_sale_date=True)``."""
    return conformed.select(*ORDER_COLUMNS, *SOURCE_COLUMNS, "sale_day")


def _as_text(name: str) -> Column:
    """A source value as text: decimals with two places, dates YYYY-MM-DD."""
    return F.col(name).cast("string")


def _unpivot(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, column): column_name and value as text."""
    entries = [
        F.struct(F.lit(c).alias("column_name"), _as_text(c).alias("value")) for c in columns
    ]
    return df.select(*keep, F.explode(F.array(*entries)).alias("_u")).select(
        *keep, "_u.column_name", "_u.value"
    )


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column counts of each table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _column_counts(src: DataFrame) -> DataFrame:
    """Per source column: non-null, null and distinct non-null counts."""
    long = _unpivot(src, SOURCE_COLUMNS)
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_null"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )


def _positions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(c, i + 1, STORED_TYPES[c]) for i, c in enumerate(SOURCE_COLUMNS)],
        "column_name string, position int, data_type string",
    )


def column_profile(src: DataFrame) -> DataFrame:
    """Type, non-null, null and distinct counts, and the first row's value,
    for each source column."""
    spark = src.sparkSession
    counts = _column_counts(src)
    first = src.agg(
        F.min_by(F.struct(*[_as_text(c).alias(c) for c in SOURCE_COLUMNS]), file_order()).alias("f")
    )
    examples = _unpivot(first.select("f.*"), SOURCE_COLUMNS).withColumnRenamed("value", "example")
    zero = F.lit(0).cast("bigint")
    return (
        _positions(spark)
        .join(counts, "column_name", "left")
        .join(examples, "column_name", "left")
        .select(
            "column_name",
            "position",
            "data_type",
            F.coalesce(F.col("non_null").cast("bigint"), zero).alias("non_null"),
            F.coalesce(F.col("nulls").cast("bigint"), zero).alias("nulls"),
            F.coalesce(F.col("distinct_values").cast("bigint"), zero).alias("distinct_values"),
            "example",
        )
    )


def approx_column_profile(src: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact null counts and HyperLogLog distinct estimates per column.

    Columns are unpivoted so that each column gets one small sketch per
    task, rather than one very wide aggregation buffer holding all of them.
    """
    long = _unpivot(src, SOURCE_COLUMNS)
    return long.groupBy("column_name").agg(
        F.count("value").alias("non_null"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"),
    )


def entity_cardinalities(src: DataFrame) -> DataFrame:
    """Distinct items, sales, products, customers and channels."""
    keys = {"items": "item_id", "sales": "sale_id", "products": "product_id", "customers": "customer_id", "channels": "channel"}
    return src.agg(*[F.count_distinct(c).alias(name) for name, c in keys.items()])


def avg_items_per_sale(src: DataFrame) -> DataFrame:
    out = src.agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("sale_id").alias("sales"))
    return out.withColumn(
        "avg_items_per_sale",
        F.when(F.col("sales") > 0, F.col("lines").cast("double") / F.col("sales")),
    )


def items_per_sale_distribution(src: DataFrame) -> DataFrame:
    sizes = src.where(F.col("sale_id").isNotNull()).groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("items_per_sale")
    )
    return sizes.groupBy("items_per_sale").agg(F.count(F.lit(1)).alias("sales"))


def redundancy_factors(src: DataFrame) -> DataFrame:
    one = src.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("dc"),
        F.count_distinct("product_id").alias("dp"),
    )
    rows = F.explode(
        F.array(
            F.struct(F.lit("customer").alias("entity"), F.col("dc").alias("distinct_keys")),
            F.struct(F.lit("product").alias("entity"), F.col("dp").alias("distinct_keys")),
        )
    )
    return one.select("rows", rows.alias("e")).select(
        "e.entity",
        "rows",
        "e.distinct_keys",
        F.when(F.col("e.distinct_keys") > 0, F.col("rows") / F.col("e.distinct_keys")).alias("repeats"),
    )


def missing_values(src: DataFrame) -> DataFrame:
    """Null count and percent for the columns with any nulls."""
    total = F.count(F.lit(1))
    one = src.agg(total.alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in SOURCE_COLUMNS])
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in SOURCE_COLUMNS])
    )
    out = one.select("_rows", rows.alias("m")).select("_rows", "m.*")
    return out.where(F.col("missing") > 0).select(
        "column_name", "missing", percent_half_even(F.col("missing"), F.col("_rows")).alias("percent")
    )


def blank_or_missing(src: DataFrame) -> DataFrame:
    """Nulls and white-space-only values of names, email and sale total; the
    original report shows nulls when there are any, else blanks."""
    text_cols = ("first_name", "last_name", "email")
    aggs = []
    for c in (*text_cols, "total_amount"):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        blank = F.count_if(is_blank(F.col(c))) if c in text_cols else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"b_{c}"))
    one = src.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n_{c}").alias("nulls"),
                    F.col(f"b_{c}").alias("blanks"),
                )
                for c in (*text_cols, "total_amount")
            ]
        )
    )
    out = one.select(rows.alias("r")).select("r.*")
    return out.withColumn(
        "reference_figure", F.when(F.col("nulls") > 0, F.col("nulls")).otherwise(F.col("blanks"))
    )


def _consistency(src: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Per key, distinct non-null values of each attribute; keys where any
    attribute takes more than one value."""
    counted = src.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.count_distinct(a).cast("int").alias(a) for a in attrs]
    )
    return counted.where(F.greatest(*[F.col(a) for a in attrs]) > 1)


PRODUCT_ATTRIBUTES = ("product_name", "category", "brand", "color", "size", "catalog_price", "cost_price")
CUSTOMER_ATTRIBUTES = ("gender", "age_range", "signup_date", "country")


def product_consistency(src: DataFrame) -> DataFrame:
    return _consistency(src, "product_id", PRODUCT_ATTRIBUTES)


def customer_consistency(src: DataFrame) -> DataFrame:
    return _consistency(src, "customer_id", CUSTOMER_ATTRIBUTES)


def _value_counts(src: DataFrame, columns: Sequence[str], name: str = "column_name") -> DataFrame:
    long = _unpivot(src, columns).where(F.col("value").isNotNull())
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.withColumnRenamed("column_name", name)


def _by_frequency(name: str) -> Window:
    return Window.partitionBy(name).orderBy(F.desc("rows"), F.col("value").cast("binary"))


CATEGORICAL_COLUMNS = (
    "channel", "channel_campaigns", "category", "brand", "color", "size", "gender", "age_range", "country",
)


def domain_value_counts(src: DataFrame) -> DataFrame:
    """Frequencies of every value of the categorical columns, with each
    column's distinct count and the value's rank (most frequent first)."""
    counted = _value_counts(src, CATEGORICAL_COLUMNS)
    return counted.select(
        "column_name",
        "value",
        "rows",
        F.count(F.lit(1)).over(Window.partitionBy("column_name")).cast("bigint").alias("distinct_values"),
        F.row_number().over(_by_frequency("column_name")).cast("int").alias("rank"),
    )


def discount_share(src: DataFrame) -> DataFrame:
    one = src.agg(
        F.count_if(F.col("discount_applied") > 0).alias("discounted_lines"),
        F.count(F.lit(1)).alias("lines"),
    )
    return one.withColumn("percent", percent_half_even(F.col("discounted_lines"), F.col("lines")))


def discount_percent_counts(src: DataFrame) -> DataFrame:
    counted = (
        src.where(F.col("discount_percent").isNotNull())
        .groupBy(F.col("discount_percent").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    ranked = with_position(counted.withColumn("fewest", -F.col("rows")), ["fewest", "value"], "rank")
    return ranked.select("value", "rows", F.col("rank").cast("int").alias("rank"))


DIMENSIONS = ("category", "country", "channel", "age_range")


def dimension_distributions(src: DataFrame) -> DataFrame:
    """Line counts by category, country and channel (most frequent first)
    and by age range (in label order), as the report's bar charts."""
    counted = _value_counts(src, DIMENSIONS, name="dimension")
    by_label = Window.partitionBy("dimension").orderBy(F.col("value").cast("binary"))
    position = F.when(
        F.col("dimension") == "age_range", F.row_number().over(by_label)
    ).otherwise(F.row_number().over(_by_frequency("dimension")))
    return counted.select("dimension", "value", "rows", position.cast("int").alias("position"))


def price_histogram(src: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins of original_price, empty bins included.

    Bounds come from one aggregate (two scalars); bin numbers are computed
    in exact integer cents, so no rounding moves a price across a bin edge.
    """
    spark = src.sparkSession
    prices = src.where(F.col("original_price").isNotNull()).select(
        (F.col("original_price") * 100).cast("long").alias("cents")
    )
    lo_hi = prices.agg(F.min("cents").alias("lo"), F.max("cents").alias("hi")).first()
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo_hi is None or lo_hi["lo"] is None:
        return grid.select(
            "bin",
            F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"),
            F.lit(0).cast("bigint").alias("lines"),
        )
    lo, hi = int(lo_hi["lo"]), int(lo_hi["hi"])
    if lo == hi:
        lo, hi = lo - 50, hi + 50
    span = hi - lo
    offset = (F.col("cents") - F.lit(lo)) * F.lit(bins)
    raw_bin = ((offset - F.pmod(offset, F.lit(span))) / F.lit(span)).cast("long")
    counted = prices.groupBy(F.least(raw_bin, F.lit(bins - 1)).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    lo_d, span_d = lo / 100.0, span / 100.0
    return grid.join(counted, "bin", "left").select(
        "bin",
        (F.lit(lo_d) + F.col("bin") * F.lit(span_d) / F.lit(bins)).alias("lower"),
        (F.lit(lo_d) + (F.col("bin") + 1) * F.lit(span_d) / F.lit(bins)).alias("upper"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


def daily_sales(src: DataFrame) -> DataFrame:
    return (
        src.where(F.col("sale_day").isNotNull())
        .groupBy("sale_day")
        .agg(F.count_distinct("sale_id").alias("sales"))
    )


def date_range(src: DataFrame) -> DataFrame:
    return src.agg(
        F.min("sale_day").alias("first_day"),
        F.max("sale_day").alias("last_day"),
        F.count_distinct("sale_day").alias("days"),
    )


def preview_rows(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` delivered rows in file order, values as delivered.

    A distributed top-n: each task keeps its own first ``n`` rows."""
    first = raw.orderBy(*ORDER_COLUMNS).limit(n)
    pos = F.row_number().over(Window.orderBy(*ORDER_COLUMNS)).cast("int")
    return first.select(pos.alias("position"), *raw.columns)


def discounted_lines(raw_or_conformed: DataFrame) -> DataFrame:
    """Lines sold with a positive per-unit discount (null discounts are not
    kept); repeats included."""
    return raw_or_conformed.where(F.col("discount_applied") > 0).select(
        "source_file", "line_no", "item_id", "original_price", "discount_applied", "quantity"
    )


def filter_by_day(conformed: DataFrame, day) -> DataFrame:
    """Lines of one sale day."""
    return conformed.where(F.col("sale_day") == F.lit(day).cast("date"))


def approx_daily_customers(src: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        src.where(F.col("sale_day").isNotNull())
        .groupBy("sale_day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        )
    )


def approx_price_quantiles(src: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of original price per category, with rank
    error at most n / accuracy."""
    rows = src.where(F.col("category").isNotNull() & F.col("original_price").isNotNull())
    q = F.percentile_approx("original_price", [0.5, 0.9], accuracy)
    out = rows.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return out.select(
        "category",
        "lines",
        F.col("q")[0].cast("double").alias("median_price"),
        F.col("q")[1].cast("double").alias("p90_price"),
    )
