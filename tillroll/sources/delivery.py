"""Deliveries as text files: typed lines, and the values that no type can hold.

A text file states no types, so any value may be unfit: a fraction of a unit, a date that
does not exist, a price beyond its column. Such a value is read as null and stays with its
line as ``unfit``, which makes every batch with that line break a rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import wide_rows
from tillroll.sources.extract import conform, read_extract, unfit_in_line

#: Text with line breaks is quoted, and outer spaces belong to the value.
CSV = {"multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def typed_lines(delivered: DataFrame) -> DataFrame:
    """The delivered lines in the declared schema, each with its ``unfit`` values.

    ``sale_date`` is text in the schema, so it is never unfit here; one that is no date has
    no ``sale_day``, which loads reject by themselves."""
    return conform(delivered.withColumn("unfit", unfit_in_line(delivered)), keep_sale_date=True, beside=("unfit",))


def load_text_delivery(spark: SparkSession, path: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Reads CSV files by column name and stores their typed lines and unfit values.

    Returns both as stored under ``folder``. Each delivered line gives one typed line, also
    if its ids are unreadable. The files are read once.
    """
    lines = typed_lines(read_extract(spark, path, "csv", CSV))
    with wide_rows(spark):
        lines.write.parquet(f"{folder}/lines")
    stored = spark.read.schema(lines.schema).parquet(f"{folder}/lines")
    report = stored.select("source_file", "line_no", F.explode("unfit").alias("v")).select("source_file", "line_no", "v.*")
    report.write.parquet(f"{folder}/unfit_values")
    return stored, spark.read.schema(report.schema).parquet(f"{folder}/unfit_values")
