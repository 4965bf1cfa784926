"""Loads that follow the deliveries, text deliveries, and upkeep of the stored warehouse,
over small hand-made rows. All names, emails and labels are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from small_rows import customers, extract, labels, line, products
from tables import data_dir
from tillroll.operators import audit
from tillroll.operators.merge import initial_state
from tillroll.plans import corrections, deliveries, jobs, live_views, loads, star, warehouse_reports
from tillroll.plans import labels as upkeep
from tillroll.plans import warehouse as wh
from tillroll.session import scratch_path
from tillroll.sources import delivery
from tillroll.sources.extract import read_extract
from tillroll.sources.store import WarehouseStore
from tillroll.streaming import set_aside
from tillroll.streaming.ingest import run_to_end


def landed(day: int, number: int, **changes) -> tuple:
    """A line of the file delivered on that day of March."""
    return line(source_file=f"lines_202403{day:02}_000.csv", line_no=number, loaded_at=dt.datetime(2024, 3, day, 2), **changes)


LATE = [
    landed(2, 1, item_id=1, email="first@example.test"),
    landed(2, 2, item_id=2, customer_id=11, country="Spain"),
    # late lines of the first day: a redelivery, a new item and newer names
    landed(3, 1, item_id=1, quantity=9, email="second@example.test"),
    landed(3, 2, item_id=3, sale_id=2, customer_id=11, last_name="Vidal"),
    landed(3, 3, item_id=4, sale_id=3, sale_date="2024-03-02"),
    # this line makes the first day invalid; what it stored before stays
    landed(4, 1, item_id=5, quantity=0),
    landed(4, 2, item_id=6, sale_id=4, sale_date="2024-03-02", color="Red"),
    landed(5, 1, item_id=7, sale_id=5),
    landed(5, 2, item_id=8, sale_id=6, sale_date=None),
]


def new_store(spark, name: str, known_labels=None) -> WarehouseStore:
    store = WarehouseStore(spark, scratch_path(spark, name))
    loads.init_warehouse(store, initial_state(spark, labels(spark, known_labels), customers(spark), products(spark)))
    return store


def rows_of(store) -> dict[str, list]:
    return {name: sorted(map(str, rows.collect())) for name, rows in store.read_state().tables().items()}


def test_deliveries_load_as_day_loads_would_and_resume(spark):
    lines = wh.extract_lines(spark, extract(spark, LATE)).checkpoint()
    one_by_one, wanted = new_store(spark, "one-by-one"), []
    for day in (2, 3, 4, 5):
        seen = lines.where(F.to_date("loaded_at") <= dt.date(2024, 3, day))
        brought = seen.where(F.to_date("loaded_at") == dt.date(2024, 3, day)).where("sale_day is not null")
        for (sale_day,) in sorted(brought.select("sale_day").distinct().collect()):
            report = {r["table_name"]: r for r in loads.ingest_day(one_by_one, seen, sale_day).collect()}
            wanted.append((
                dt.date(2024, 3, day), sale_day, report["sale_items"]["status"], brought.where(F.col("sale_day") == sale_day).count(),
                seen.where(F.col("sale_day") == sale_day).count(), report["sale_items"]["rows_inserted"],
            ))
    assert [row[2] for row in wanted] == ["loaded", "loaded", "loaded", "rejected", "loaded", "rejected"]
    stopped = new_store(spark, "stopped")
    assert deliveries.load_deliveries(stopped, lines, days_per_commit=1, max_commits=2).count() == 3
    found = deliveries.load_deliveries(stopped, lines)
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    assert rows_of(stopped) == rows_of(one_by_one)
    commits = len(stopped.commits())
    deliveries.load_deliveries(stopped, lines)
    assert len(stopped.commits()) == commits


def test_views_show_later_loads_renames_merges_and_snapshots(spark):
    store = new_store(spark, "views")
    lines = wh.extract_lines(spark, extract(spark, LATE[:7]))
    live_views.register_views(store)

    def shown() -> int:
        view, now = spark.table("v_star_schema"), star.star_view(store.read_state())
        assert [(c, t) for c, t in view.dtypes] == now.dtypes
        assert sorted(map(str, view.collect())) == sorted(map(str, now.collect()))
        totals = spark.sql("select * from v_sale_totals").collect()
        assert sorted(map(str, totals)) == sorted(map(str, star.sale_totals(store.read_state()).collect()))
        return view.count()

    loads.ingest_day(store, lines.where("quantity > 0"), dt.date(2024, 3, 1))
    assert shown() == 3
    loads.ingest_day(store, lines.where("quantity > 0"), dt.date(2024, 3, 2))
    loads.rename_label(store, "color", "Blue", " red")
    assert shown() == 5 and spark.table("v_star_schema").where("color = ' red'").count() == 5
    assert upkeep.merge_labels(store).count() == 1
    assert spark.table("v_star_schema").select("color").distinct().count() == 1
    before = rows_of(store)
    store.compact()
    assert shown() == 5 and rows_of(store) == before
    loads.ingest_day(store, lines.where("quantity > 0").withColumn("email", F.lit("new@example.test")), dt.date(2024, 3, 2))
    assert spark.table("v_star_schema").where("email = 'new@example.test'").count() > 0


def test_merged_labels_are_gone_and_merging_again_removes_nothing(spark):
    known = [("color", 3, "blue ", None), ("color", 1, "Blue", None), ("color", 7, "BLUE", None), ("country", 1, "France", None),
             ("country", 4, " france", None), ("channel", 2, "website", "Late"), ("channel", 1, "Website", "Early"),
             ("category", 1, "Dresses", None), ("brand", 1, "Ardelle", None), ("size", 1, "M", None), ("age_range", 1, "25-34", None)]
    store = new_store(spark, "merge", known)
    lines = wh.extract_lines(spark, extract(spark, [
        landed(2, 1, item_id=1, color="BLUE", country=" france", channel="website"), landed(2, 2, item_id=2, product_id=101, sale_id=2),
    ]))
    loads.ingest_day(store, lines, dt.date(2024, 3, 1))
    size = star.star_view(store.read_state()).count()
    found = {(r.domain, r.label_id): (r.kept_id, r.kept_label, r.rows_moved) for r in upkeep.merge_labels(store).collect()}
    assert found == {("color", 3): (1, "Blue", 0), ("color", 7): (1, "Blue", 1), ("country", 4): (1, "France", 1), ("channel", 2): (1, "Website", 1)}
    view = star.star_view(store.read_state())
    assert view.count() == size == 2
    assert {(r.color, r.country, r.channel, r.channel_campaigns) for r in view.collect()} == {("Blue", "France", "Website", "Early")}
    assert store.row_counts()["colors"] == store.read_lookup("colors").count() == 1
    commits = len(store.commits())
    assert upkeep.merge_labels(store).count() == 0 and len(store.commits()) == commits


def test_corrections_reach_stored_lines_once(spark):
    store = new_store(spark, "corrections")
    first = [landed(2, 1, item_id=1, quantity=2), landed(2, 2, item_id=2, quantity=1)]
    corrected = [landed(3, 1, item_id=1, quantity=3), landed(3, 2, item_id=9, quantity=7, sale_date="2024-03-05")]
    lines = wh.extract_lines(spark, extract(spark, first + corrected))
    loads.ingest_day(store, lines, dt.date(2024, 3, 1))
    days = spark.createDataFrame([(dt.date(2024, 3, 1), "loaded"), (dt.date(2024, 3, 5), "rejected")], "sale_day date, status string")
    found = corrections.apply_corrections(store, lines, days).collect()
    assert [(r.item_id, r.old_quantity, r.new_quantity, r.new_amount - r.old_amount) for r in found] == [(1, 2, 3, 31)]

    def quantities():
        return {r.item_id: r.quantity for r in store.read_table("sale_items").collect()}

    assert quantities() == {1: 3, 2: 1}
    assert corrections.apply_corrections(store, lines, days).isEmpty()
    loads.ingest_day(store, lines, dt.date(2024, 3, 1))
    assert quantities() == {1: 3, 2: 1}


def test_quarantine_of_a_day_is_reported_once(spark):
    store, lines = new_store(spark, "quarantine"), wh.extract_lines(spark, extract(spark, LATE))
    first = loads.ingest_day_quarantine(store, lines, dt.date(2024, 3, 1)).collect()
    before = rows_of(store)
    assert loads.ingest_day_quarantine(store, lines, dt.date(2024, 3, 1)).collect() == first
    assert loads.quarantined_lines(store).collect() == first and len(first) == 1 and rows_of(store) == before


def test_every_pair_of_a_very_large_sale_comes_once(spark):
    many = spark.range(2000).selectExpr("1L sale_id", "id product_id")
    few = spark.createDataFrame([(2, 5), (2, 5), (2, 7), (3, 7)], "sale_id long, product_id long")
    found = warehouse_reports.bought_together(many.union(few))
    assert found.count() == found.select("product_a", "product_b").distinct().count() == 2000 * 1999 // 2
    assert tuple(found.where("product_a = 5 and product_b = 7").first()) == (5, 7, 2, 2, 3, 2 * 3 / (2 * 3))


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_label_equals_a_comparison_with_all(spark, monkeypatch):
    monkeypatch.setattr(audit, "LABEL_BLOCK", 5)
    draw = random.Random(3)
    known = sorted({"".join(draw.choices("abéd ", k=draw.randint(1, 9))) for _ in range(60)} - {"a"})
    given = {"".join(draw.choices("abéd ", k=draw.randint(1, 11))) for _ in range(150)} | {k + "x" for k in known} | {known[0]}
    stored = spark.createDataFrame([("color", n, k, None) for n, k in enumerate(known)], "domain string, label_id long, label string, campaign_name string")
    lines = wh.extract_lines(spark, extract(spark, [line(color=text, country=None, size="M") for text in sorted(given)] * 2))
    found = {(r.column_name, r.label): (r.lines, r.nearest, r.distance) for r in audit.unlisted_labels(lines, stored).collect()}
    for text in given - set(known):
        distance, nearest = min((edits(text, k), k) for k in known)
        assert found.pop(("color", text)) == (2, nearest, distance)
    assert found.pop(("size", "M")) == (2 * len(given), None, None) and ("country", None) not in found


def test_text_delivery_keeps_text_and_rejects_days_with_unfit_values(spark):
    odd = [landed(2, 1, item_id=1, first_name='A "quoted", name\nin two lines ', last_name=" \\"), landed(2, 2, item_id=2),
           landed(3, 1, item_id=3, sale_id=2, sale_date="2024-03-02")]
    given, folder = extract(spark, odd), scratch_path(spark, "text")
    text = given.select(*(F.col(c).cast("string").alias(c) for c in reversed(given.columns)))
    text = text.withColumn("signup_date", F.when(F.col("item_id") == "2", "2024-02-30").otherwise(F.col("signup_date")))
    text = text.withColumn("catalog_price", F.when(F.col("item_id") == "2", "123456789.00").otherwise(F.col("catalog_price")))
    text = text.withColumn("item_id", F.when(F.col("item_id") == "2", "12a").otherwise(F.col("item_id")))
    text.write.csv(f"{folder}/csv", header=True, escape='"', quoteAll=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    lines, report = delivery.load_text_delivery(spark, f"{folder}/csv", folder)
    assert sorted(map(tuple, report.select("line_no", "column_name", "value", "rule").collect())) == [
        (2, "catalog_price", "123456789.00", "range"), (2, "item_id", "12a", "type"), (2, "signup_date", "2024-02-30", "type")]
    typed, wanted = lines.drop("unfit"), wh.extract_lines(spark, given)
    assert sorted(map(str, typed.where("item_id is not null").collect())) == sorted(map(str, wanted.where("item_id <> 2").collect()))
    assert lines.count() == 3
    status = {r.sale_day.day: (r.status, r.unfit_values, r.items_inserted) for r in loads.build_from_text(new_store(spark, "text"), lines).collect()}
    assert status == {1: ("rejected", 3, 0), 2: ("loaded", 0, 1)}
    report = loads.ingest_day(new_store(spark, "text-day"), lines, dt.date(2024, 3, 1))
    assert {r.status for r in report.collect()} == {"rejected"}


def test_lines_set_aside_by_a_stream_are_listed_once(spark):
    root = scratch_path(spark, "set-aside")
    landing, target, state = (f"{root}/{name}" for name in ("landing", "target", "state"))
    broken = [landed(2, 1, item_id=1, quantity=None, original_price=None), landed(2, 1, item_id=1, quantity=None, original_price=None),
              landed(2, 2, item_id=2), landed(2, 3, item_id=3, quantity=-1, sale_date=None)]
    wanted = [(1, "original_price", "not_null", 1, dt.date(2024, 3, 1)), (1, "quantity", "not_null", 1, dt.date(2024, 3, 1)), (3, "quantity", "check", 3, None)]

    def listed():
        run_to_end(set_aside.start_set_aside_stream(spark, landing, target, state))
        return sorted(tuple(r)[1:] for r in set_aside.set_aside_lines(spark, target).collect())

    extract(spark, broken).write.parquet(f"{landing}/delivery=1")
    assert listed() == wanted and listed() == wanted
    extract(spark, [*broken, landed(3, 9, item_id=9, quantity=0)]).write.parquet(f"{landing}/delivery=2")
    assert listed() == [*wanted, (9, "quantity", "check", 9, dt.date(2024, 3, 1))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reconciled_lines_add_up(spark, folder):
    path = data_dir(folder)
    rows = jobs.reconcile_build(spark, path).collect()
    stored = [row for row in rows if row.outcome == "stored"]
    assert sum(row.lines for row in rows) == read_extract(spark, f"{path}/line_extract.parquet").count()
    assert sum(row.lines for row in stored) == jobs.warehouse_sale_items(spark, path).count()
    total = jobs.sale_totals(spark, path).agg(F.sum("total_amount")).first()[0]
    assert sum(row.net_amount for row in stored) == (total or Decimal(0))


def test_daily_jobs_read_their_day_alone(spark):
    rows = jobs.day_lines(spark, data_dir("sf0.001"), dt.date(2024, 3, 25))
    plan = jobs.checks.validate_batch(rows, dt.date(2024, 3, 25))._jdf.queryExecution().executedPlan().toString()
    scans = [part for part in plan.splitlines() if "FileScan parquet" in part]
    assert scans and all("PushedFilters" in part and "GreaterThanOrEqual(sale_date,2024-03-25)" in part for part in scans)


def test_the_view_behind_baskets_is_computed_once(spark):
    sold = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "sale_id bigint, product_id bigint")
    files = warehouse_reports.bought_together(sold).inputFiles()
    assert files and all("/staged-" in name for name in files)
