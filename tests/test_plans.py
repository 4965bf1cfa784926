"""Physical plan checks: no Python in the plans, lookups broadcast, scans
pruned, and no window that gathers all lines into one task."""

from __future__ import annotations

from tables import data_dir
from tillroll.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_view_broadcasts_lookups_and_runs_no_python(spark):
    plan = _plan(jobs.star_schema(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_prune_the_extract_scan(spark):
    plan = _plan(jobs.daily_sales(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("product_name" not in s and "email" not in s for s in scans)


def test_no_job_plan_runs_python(spark):
    folder = data_dir("sf0.001")
    for name in ("violations_by_day", "column_profile", "duplicate_deliveries", "derived_field_audit",
                 "email_changes", "warehouse_customers", "sale_totals"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "EvalPython" not in plan, name


def test_no_step_gathers_all_lines_into_one_task(spark):
    folder = data_dir("sf0.001")
    for name in ("violations_by_day", "warehouse_sale_items", "domain_value_counts", "email_changes",
                 "file_manifest", "star_schema"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "SinglePartition" not in plan, name
