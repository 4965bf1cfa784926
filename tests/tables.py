"""The input folders and a DuckDB connection over their tables."""

from __future__ import annotations

import os

import duckdb

TABLES = ("line_extract", "known_customers", "known_products", "known_labels", "ingest_requests")


def data_dir(name: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
