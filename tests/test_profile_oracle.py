"""Profiling and conformance reports against their DuckDB statements, on
the small table set and on the odd one (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tables import data_dir, duck
from tillroll.operators import profile_sql as P
from tillroll.plans import jobs
from tillroll.sources import extract_sql as X

CASES = {
    "entity_cardinalities": P.ENTITY_CARDINALITIES_SQL,
    "avg_items_per_sale": P.AVG_ITEMS_PER_SALE_SQL,
    "items_per_sale_distribution": P.ITEMS_PER_SALE_DISTRIBUTION_SQL,
    "redundancy_factors": P.REDUNDANCY_FACTORS_SQL,
    "missing_values": P.MISSING_VALUES_SQL,
    "blank_or_missing": P.BLANK_OR_MISSING_SQL,
    "product_consistency": P.PRODUCT_CONSISTENCY_SQL,
    "customer_consistency": P.CUSTOMER_CONSISTENCY_SQL,
    "domain_value_counts": P.DOMAIN_VALUE_COUNTS_SQL,
    "discount_share": P.DISCOUNT_SHARE_SQL,
    "discount_percent_counts": P.DISCOUNT_PERCENT_COUNTS_SQL,
    "dimension_distributions": P.DIMENSION_DISTRIBUTIONS_SQL,
    "price_histogram": P.PRICE_HISTOGRAM_SQL,
    "daily_sales": P.DAILY_SALES_SQL,
    "date_range": P.DATE_RANGE_SQL,
    "preview_rows": P.PREVIEW_ROWS_SQL,
    "table_shape": P.TABLE_SHAPE_SQL,
    "column_profile": P.COLUMN_PROFILE_SQL,
    "conform_extract": X.CONFORMED_EXTRACT_SQL,
    "apply_discount_default": X.DISCOUNT_DEFAULT_SQL,
    "discounted_lines": X.DISCOUNTED_LINES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    path = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), duck(path), CASES[name])
