"""The full build, the star view and its reports against DuckDB
statements of the same rules in closed form."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tables import data_dir, duck
from tillroll.plans import jobs
from tillroll.plans import warehouse_sql as W

CASES = {
    "warehouse_lookups": W.WAREHOUSE_LOOKUPS_SQL,
    "warehouse_customers": W.WAREHOUSE_CUSTOMERS_SQL,
    "warehouse_products": W.WAREHOUSE_PRODUCTS_SQL,
    "warehouse_sales": W.WAREHOUSE_SALES_SQL,
    "warehouse_sale_items": W.WAREHOUSE_SALE_ITEMS_SQL,
    "star_schema": W.STAR_SCHEMA_SQL,
    "star_preview": W.STAR_PREVIEW_SQL,
    "sale_totals": W.SALE_TOTALS_SQL,
    "revenue_by_country_category": W.REVENUE_BY_COUNTRY_CATEGORY_SQL,
    "daily_net_revenue": W.DAILY_NET_REVENUE_SQL,
    "product_margin": W.PRODUCT_MARGIN_SQL,
    "channel_performance": W.CHANNEL_PERFORMANCE_SQL,
    "customer_revenue": W.CUSTOMER_REVENUE_SQL,
    "category_discount_depth": W.CATEGORY_DISCOUNT_DEPTH_SQL,
    "customer_cohorts": W.CUSTOMER_COHORTS_SQL,
    "stale_products": W.STALE_PRODUCTS_SQL,
    "warehouse_catalog": W.WAREHOUSE_CATALOG_SQL,
    "warehouse_integrity": W.WAREHOUSE_INTEGRITY_SQL,
    "customer_email_history": W.CUSTOMER_EMAIL_HISTORY_SQL,
    "reconcile_build": W.RECONCILE_BUILD_SQL,
    "products_bought_together": W.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "merge_labels": W.MERGE_LABELS_SQL,
    "misattributed_revenue": W.MISATTRIBUTED_REVENUE_SQL,
    "apply_corrections": W.APPLY_CORRECTIONS_SQL,
    "catch_up_load": W.CATCH_UP_LOAD_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    path = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), duck(path), CASES[name])


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_build_report_matches_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(jobs.build_warehouse(spark, path), duck(path), W.BUILD_WAREHOUSE_SQL)
