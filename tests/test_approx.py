"""Approximate queries against exact figures: distinct-count estimates
within 5 percent, quantiles within 1 percent of rank."""

from __future__ import annotations

import pytest

from tables import data_dir, duck
from tillroll.model import SOURCE_COLUMNS
from tillroll.plans import jobs
from tillroll.sources.extract_sql import CONFORMED_LINES_SQL

WITH = "WITH lines AS (" + CONFORMED_LINES_SQL + ")\n"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_column_profile_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {r["column_name"]: r for r in jobs.approx_column_profile(spark, path).collect()}
    con = duck(path)
    for c in SOURCE_COLUMNS:
        exact, nulls = con.sql(WITH + f"SELECT count(DISTINCT {c}), count(*) FILTER (WHERE {c} IS NULL) FROM lines").fetchall()[0]
        assert got[c]["nulls"] == nulls, c
        assert abs(got[c]["approx_distinct"] - exact) <= 0.05 * exact, c


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_approx_daily_customers_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {r["sale_day"]: r for r in jobs.approx_daily_customers(spark, path).collect()}
    exact = duck(path).sql(
        WITH + "SELECT sale_day, count(*), count(DISTINCT customer_id) FROM lines WHERE sale_day IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for day, lines, customers in exact:
        assert got[day]["lines"] == lines
        assert abs(got[day]["approx_customers"] - customers) <= 0.05 * customers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_price_quantiles_rank_error(spark, folder):
    path = data_dir(folder)
    got = {r["category"]: r for r in jobs.approx_price_quantiles(spark, path).collect()}
    con = duck(path)
    cats = con.sql(WITH + "SELECT DISTINCT category FROM lines WHERE category IS NOT NULL AND original_price IS NOT NULL").fetchall()
    assert len(got) == len(cats)
    for (cat,) in cats:
        prices = sorted(
            float(p) for (p,) in con.execute(
                WITH + "SELECT original_price FROM lines WHERE category = ? AND original_price IS NOT NULL", [cat]
            ).fetchall()
        )
        n = len(prices)
        assert got[cat]["lines"] == n
        for q, col in ((0.5, "median_price"), (0.9, "p90_price")):
            v = got[cat][col]
            lo = sum(1 for p in prices if p < v)
            hi = sum(1 for p in prices if p <= v)
            target = q * n
            # some rank of v among the sorted prices lies within 0.01 n of q n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (cat, col)
