"""Exporting warehouse tables to a relational database over JDBC.

Spark's JDBC writer can only insert, so the export reads the keys already
in the database, anti-joins the warehouse rows against them on the key, and
appends just the missing rows, parents before children. Running the export
again inserts nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_keys(spark: SparkSession, url: str, table: str, key: str, props: Mapping[str, str]) -> DataFrame | None:
    """The keys stored in ``table``, or None when the table does not exist."""
    try:
        return spark.read.jdbc(url, f"(SELECT {key} FROM {table}) k", properties=dict(props))
    except Exception as err:
        text = str(err).lower()
        if "does not exist" in text or "not found" in text or "no such table" in text:
            return None
        raise


def export_tables(
    spark: SparkSession,
    url: str,
    tables: Mapping[str, tuple[DataFrame, str]],
    props: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Insert, table by table in the given (parents-first) order, the rows
    whose key is absent from the database. ``tables`` maps a table name to
    (rows, key column). Returns the rows inserted per table."""
    props = dict(props or {})
    inserted = {}
    for name, (rows, key) in tables.items():
        stored = read_keys(spark, url, name, key, props)
        missing = rows if stored is None else rows.join(stored, key, "left_anti")
        missing = missing.checkpoint(eager=True)
        n = missing.count()
        if n or stored is None:
            missing.write.jdbc(url, name, mode="append", properties=props)
        inserted[name] = n
    return inserted


def read_back(spark: SparkSession, url: str, table: str, props: Mapping[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(props or {}))
