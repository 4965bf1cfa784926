"""Delivered sale-line extracts: reading and conforming to the line schema.

An extract arrives as Parquet or headed CSV files, one row per delivered
line. :func:`conform` turns any such DataFrame into the declared line
schema: columns are selected by name (never by position), missing-value
tokens become NULL, ``sale_date`` text becomes a ``sale_day`` date, and a
column absent from the delivery takes its declared default (or NULL).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import sale_day, unparseable_date
from tillroll.functions.text import null_if_token
from tillroll.model import COLUMN_DEFAULTS, EXTRACT_SCHEMA, ORDER_COLUMNS


NUMBER, WHOLE_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)$", r"^[+-]?\d+$"


def table_path(base_dir: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_extract(
    spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Read delivered extract files.

    Parquet keeps its stored types. CSV is read with a header, every column
    as text and doubled quotes as escapes; :func:`conform` then casts by
    column name, so a file with reordered columns reads the same.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        reader = spark.read.option("header", True).option("escape", '"')
        reader = reader.option("inferSchema", False).option("mode", "PERMISSIVE")
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.csv(path)
    return spark.read.format(fmt).options(**(options or {})).load(path)


def typed_column(df: DataFrame, field: T.StructField) -> Column:
    """A column of the declared schema taken by name from ``df``."""
    if field.name not in df.columns:
        default = COLUMN_DEFAULTS.get(field.name)
        value = F.lit(default) if default is not None else F.lit(None)
        return value.cast(field.dataType).alias(field.name)
    src = F.col(field.name)
    given = dict(df.dtypes)[field.name]
    if isinstance(field.dataType, T.StringType):
        return null_if_token(src.cast(T.StringType())).alias(field.name)
    if given == "string":
        # Text input (CSV): tokens are missing values; anything else that
        # does not fit the declared type becomes NULL rather than failing.
        return null_if_token(src).try_cast(field.dataType).alias(field.name)
    if given == field.dataType.simpleString():
        return src.alias(field.name)
    return src.try_cast(field.dataType).alias(field.name)


def conform(df: DataFrame, keep_sale_date: bool = False, beside: tuple[str, ...] = ()) -> DataFrame:
    """Conform a delivery to the line schema.

    Returns the 32 declared columns in table order with ``sale_date``
    replaced by ``sale_day`` (NULL when missing or malformed). With
    ``keep_sale_date`` the cleaned text stays beside it, for reporting
    unparseable values. Columns named in ``beside`` are passed on as they are.
    """
    cols = []
    for field in EXTRACT_SCHEMA.fields:
        typed = typed_column(df, field)
        if field.name == "sale_date":
            text = typed
            cols.append(sale_day(text).alias("sale_day"))
            if keep_sale_date:
                cols.append(text)
        else:
            cols.append(typed)
    return df.select(*cols, *beside)


def _broken_rule(text: Column, kind: T.DataType) -> Column:
    """``range`` for a number too large for its type, ``type`` for anything else."""
    if not isinstance(kind, (T.IntegralType, T.DecimalType)):
        return F.lit("type")
    number = F.trim(text).rlike(NUMBER if isinstance(kind, T.DecimalType) else WHOLE_NUMBER)
    return F.when(number, "range").otherwise("type")


def unfit_in_line(df: DataFrame) -> Column:
    """The values of a line that the line schema can't hold, with the rule each breaks.

    :func:`conform` makes them NULL. They are text that is no number or date where
    one is due, fractions of whole numbers, and numbers beyond the declared size.
    Missing-value tokens are no such values, and ``sale_date`` has its own report.
    """
    values = []
    for field in EXTRACT_SCHEMA.fields:
        if field.name not in df.columns or isinstance(field.dataType, T.StringType):
            continue
        given = null_if_token(F.col(field.name).cast("string"))
        value = F.struct(
            F.lit(field.name).alias("column_name"), given.alias("value"), _broken_rule(given, field.dataType).alias("rule")
        )
        values.append(F.when(given.isNotNull() & typed_column(df, field).isNull(), value))
    return F.array_compact(F.array(*values))


def unfit_values(df: DataFrame) -> DataFrame:
    """One row for each value that a delivery holds but the line schema can't."""
    return df.select(
        "source_file", F.col("line_no").cast("string").alias("line_no"), F.explode(unfit_in_line(df)).alias("_v")
    ).select("source_file", "line_no", "_v.column_name", "_v.value")


def with_fitting_ids(df: DataFrame) -> DataFrame:
    """The lines of a delivery whose ids all fit the line schema.

    The others would lose an id and merge into one row; :func:`unfit_values` reports them.
    """
    fits = F.lit(True)
    for field in EXTRACT_SCHEMA.fields:
        if field.name in ("item_id", "sale_id", "customer_id", "product_id") and field.name in df.columns:
            fits &= null_if_token(F.col(field.name).cast("string")).isNull() | typed_column(df, field).isNotNull()
    return df.where(fits)


def unparseable_dates(conformed: DataFrame) -> DataFrame:
    """Lines whose non-null sale_date gave no sale day (needs
    ``conform(..., keep_sale_date=True)``)."""
    return conformed.where(unparseable_date(F.col("sale_date"), F.col("sale_day")))


def file_order(*extra_first: str | Column) -> Column:
    """Struct that sorts lines in file order, optionally after leading keys."""
    lead = [F.col(c) if isinstance(c, str) else c for c in extra_first]
    return F.struct(*lead, *[F.col(c) for c in ORDER_COLUMNS])
