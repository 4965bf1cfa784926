"""The stored warehouse: commits, invisible unfinished writes, resuming a
stopped build, and JSON staging round trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from tables import data_dir
from tillroll.plans import jobs, loads
from tillroll.plans import warehouse as wh
from tillroll.session import stage


def test_unfinished_attempt_is_invisible(spark):
    path = data_dir("sf0.001")
    store = jobs.new_store(spark, path, "invisible")
    before = store.read_state().customers.count()
    store.write_tables("load-x", "crashed", {"customers": store.read_state().customers.limit(3)})
    assert store.read_state().customers.count() == before
    assert [c.load_id for c in store.commits()] == ["seed"]


def test_stopped_and_resumed_build_equals_one_run(spark):
    out = {r["table_name"]: r for r in jobs.restart_interrupted_ingest(spark, data_dir("sf0.001")).collect()}
    assert len(out) == 11
    assert all(r["same"] and r["rows_resumed"] == r["rows_uninterrupted"] for r in out.values())


def test_build_resumes_after_last_committed_chunk(spark):
    path = data_dir("sf0.001")
    ln = jobs.staged_lines(spark, path)
    plan = wh.plan_days(ln)
    store = jobs.new_store(spark, path, "resume")
    loads.build_warehouse(store, ln, chunk_days=60, max_chunks=1, plan=plan)
    first = [c for c in store.commits() if c.kind == "build"]
    assert len(first) == 1
    report = loads.build_warehouse(store, ln, chunk_days=60, plan=plan)
    builds = [c for c in store.commits() if c.kind == "build"]
    assert builds[0] == first[0] and len(builds) > 1
    assert report.count() == len(plan.days)
    assert {r["status"] for r in report.collect()} <= {"loaded", "rejected"}


def test_json_staging_round_trip_is_exact(spark):
    rows = jobs.json_records_staging(spark, data_dir("odd")).collect()
    assert len(rows) == 11
    assert all(r["same"] and r["rows_read"] == r["rows_written"] for r in rows)


def test_compaction_keeps_customers_equal(spark):
    path = data_dir("sf0.001")
    ln = jobs.staged_lines(spark, path)
    store = jobs.new_store(spark, path, "compact")
    loads.build_warehouse(store, ln, chunk_days=90)
    before = store.read_state().customers
    store.compact_customers()
    after = store.read_state().customers
    assert before.count() == after.count()
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def _tables(store):
    return {name: sorted(map(str, df.collect())) for name, df in store.read_state().tables().items()}


def test_same_request_log_twice_keeps_the_warehouse(spark):
    path = data_dir("sf0.001")
    store = jobs.new_store(spark, path, "twice")
    ln = jobs.staged_lines(spark, path)
    requests = spark.createDataFrame([(1, "20240302"), (2, "20240301"), (3, "20240302")], "request_id long, ingestion_date string")
    loads.ingest_requested_days(store, ln, requests)
    first = _tables(store)
    again = loads.ingest_requested_days(store, ln, requests)
    assert _tables(store) == first and first["sale_items"]
    assert {r["items_inserted"] for r in again.collect()} == {0}


def test_build_loads_lines_that_came_late(spark):
    path = data_dir("sf0.001")
    ln = jobs.staged_lines(spark, path).where("sale_day < '2024-03-20'")
    day = wh.plan_days(ln).loaded_days()[0]
    one = ln.where(F.col("sale_day") == day).agg(F.max("item_id")).first()[0]
    store = jobs.new_store(spark, path, "late")
    loads.build_warehouse(store, ln.where(F.col("item_id") != one), chunk_days=None)
    assert store.read_table("sale_items").where(F.col("item_id") == one).isEmpty()
    report = loads.build_warehouse(store, ln, chunk_days=None)
    assert store.read_table("sale_items").where(F.col("item_id") == one).count() == 1
    assert report.count() == report.select("sale_day").distinct().count()


def test_renamed_label_is_stored_under_its_id(spark):
    store = jobs.new_store(spark, data_dir("sf0.001"), "rename")
    before = {r["label"]: r["label_id"] for r in store.read_state().labels.where("domain = 'color'").collect()}
    old = min(before)
    loads.rename_label(store, "color", old, "made-up color")
    after = {r["label"]: r["label_id"] for r in store.read_state().labels.where("domain = 'color'").collect()}
    assert after == {("made-up color" if label == old else label): key for label, key in before.items()}


def test_quarantined_day_without_good_lines_is_kept(spark):
    path = data_dir("sf0.001")
    store = jobs.new_store(spark, path, "quarantine")
    day = jobs.first_sale_day(jobs.lines(spark, path))
    broken = jobs.lines(spark, path).where(F.col("sale_day") == day).withColumn("quantity", F.lit(0))
    found = loads.ingest_day_quarantine(store, broken, day)
    assert store.read_reports(found.schema, "quarantine").count() == found.count() > 0
    good = loads.ingest_day(store, jobs.lines(spark, path).where(F.col("sale_day") == day), day)
    counts = {r["table_name"]: r["rows_after"] for r in good.collect()}
    assert counts["sale_items"] == store.read_table("sale_items").count()


def test_a_pass_over_staged_lines_reads_only_its_columns(spark):
    staged = stage(spark.range(3).selectExpr("id AS item_id", "CAST(id AS STRING) AS email"))
    plan = staged.select("item_id")._jdf.queryExecution().toString()
    assert "ReadSchema: struct<item_id:bigint>" in plan
    assert sorted(r["email"] for r in staged.collect()) == ["0", "1", "2"]
