"""Structured Streaming loads over small, hand-made delivered files: each
item kept once from its first line, late files updating days already
reported, and restarts that neither lose nor repeat a file."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from small_rows import extract, line
from tillroll.session import scratch_path
from tillroll.streaming.ingest import (
    STATE_PARTITIONS, daily_sales, has_sale_day, loaded_lines, run_to_end, start_line_stream,
)
from tillroll.streaming.set_aside import set_aside_lines, start_set_aside_stream


def _deliver(spark, folder: str, name: str, rows, when: dt.datetime) -> None:
    """Write one made-up delivered file and date it by its arrival."""
    path = os.path.join(folder, f"delivery={name}")
    extract(spark, rows).coalesce(1).write.parquet(path)
    stamp = when.timestamp()
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def _day1_and_day2(spark, landing):
    t1, t2 = dt.datetime(2024, 3, 2, 2), dt.datetime(2024, 3, 3, 2)
    _deliver(spark, landing, "f1", [
        line(source_file="lines_20240301_000.csv", loaded_at=t1, line_no=1, item_id=1, sale_id=1),
        line(source_file="lines_20240301_000.csv", loaded_at=t1, line_no=2, item_id=2, sale_id=1, quantity=0),
    ], t1)
    _deliver(spark, landing, "f2", [
        # a redelivery of item 1 with a changed quantity: ignored
        line(source_file="lines_20240302_000.csv", loaded_at=t2, line_no=1, item_id=1, sale_id=1, quantity=5),
        # a valid redelivery of item 2, whose first line was set aside
        line(source_file="lines_20240302_000.csv", loaded_at=t2, line_no=2, item_id=2, sale_id=1, quantity=1),
        # a late line for the first day
        line(source_file="lines_20240302_000.csv", loaded_at=t2, line_no=3, item_id=3, sale_id=2,
             original_price=Decimal("10.00"), discount_applied=Decimal("0.00"), quantity=3),
    ], t2)


def _load(spark, root, **options):
    """Runs the stream over what has landed, one file per batch; returns the folder of lines."""
    target = os.path.join(root, "lines")
    run_to_end(start_line_stream(spark, os.path.join(root, "landing"), target, os.path.join(root, "checkpoint"),
                                 files_per_trigger=1, **options))
    return target


def test_stream_keeps_the_first_valid_line(spark):
    root = scratch_path(spark, "stream-test")
    _day1_and_day2(spark, os.path.join(root, "landing"))
    target = _load(spark, root)
    got = {r["item_id"]: r for r in loaded_lines(spark, target).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["quantity"] == 2 and got[1]["source_file"] == "lines_20240301_000.csv"
    assert got[2]["quantity"] == 1 and got[2]["source_file"] == "lines_20240302_000.csv"
    # the redelivery of item 1 was not appended
    assert spark.read.parquet(target).count() == 3


def test_late_files_update_reported_days_and_restarts_repeat_nothing(spark):
    root = scratch_path(spark, "stream-daily-test")
    landing = os.path.join(root, "landing")
    _day1_and_day2(spark, landing)
    target = _load(spark, root, accept=has_sale_day())
    first = {r["sale_day"]: r for r in daily_sales(spark, target).collect()}[dt.date(2024, 3, 1)]
    # Items 1 (q 2), 2 (q 0, first line counts) and the late item 3 (q 3).
    assert (first["sales"], first["items"], first["units"]) == (2, 3, 5)
    assert first["net_amount"] == Decimal("2") * Decimal("31.00") + Decimal("30.00")
    stored = spark.read.parquet(target).count()
    _load(spark, root, accept=has_sale_day())
    assert spark.read.parquet(target).count() == stored
    # a restarted stream still knows the items of the files read before it stopped
    later = dt.datetime(2024, 3, 4, 2)
    _deliver(spark, landing, "f3", [
        line(source_file="lines_20240303_000.csv", loaded_at=later, line_no=1, item_id=1, sale_id=1, quantity=9),
        line(source_file="lines_20240303_000.csv", loaded_at=later, line_no=2, item_id=4, sale_id=3, quantity=1),
    ], later)
    _load(spark, root, accept=has_sale_day())
    assert spark.read.parquet(target).count() == stored + 1
    assert [(r["sales"], r["items"], r["units"]) for r in daily_sales(spark, target).collect()] == [(3, 4, 6)]


def test_a_day_that_loses_its_only_item_leaves_the_result(spark):
    root = scratch_path(spark, "stream-moved-test")
    early, late = dt.datetime(2024, 3, 2, 2), dt.datetime(2024, 3, 3, 2)
    # the later file is delivered first; the earlier one then moves the item to the day before
    landing = os.path.join(root, "landing")
    _deliver(spark, landing, "f2", [line(source_file="lines_20240302_000.csv", loaded_at=late,
                                         sale_date="2024-03-02")], early)
    _deliver(spark, landing, "f1", [line(loaded_at=early)], late)
    target = _load(spark, root, accept=has_sale_day())
    assert [(r["sale_day"], r["items"]) for r in daily_sales(spark, target).collect()] == [(dt.date(2024, 3, 1), 1)]


def test_a_batch_written_twice_changes_nothing(spark):
    root = scratch_path(spark, "stream-repeat-test")
    _day1_and_day2(spark, os.path.join(root, "landing"))
    target = _load(spark, root)
    before = sorted(loaded_lines(spark, target).collect())
    # as after a stop between a batch's write and its commit
    again = spark.createDataFrame(spark.read.parquet(target).collect(), spark.read.parquet(target).schema)
    again.write.mode("append").parquet(target)
    assert sorted(loaded_lines(spark, target).collect()) == before


def test_many_files_and_partitions_make_few_batches_and_bounded_state(spark):
    root = scratch_path(spark, "stream-batches-test")
    landing, when = os.path.join(root, "landing"), dt.datetime(2024, 3, 2, 2)
    for n in range(12):
        _deliver(spark, landing, f"f{n}", [line(source_file=f"lines_{n:03}.csv", item_id=n, quantity=n)], when)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        loads = [start_line_stream(spark, landing, os.path.join(root, "lines"), os.path.join(root, "c1")),
                 start_set_aside_stream(spark, landing, os.path.join(root, "aside"), os.path.join(root, "c2"))]
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
        for load in loads:
            run_to_end(load)
            batches = [p for p in load.recentProgress if p.numInputRows]
            assert len(batches) == 1 and batches[0].stateOperators[0].numShufflePartitions <= STATE_PARTITIONS
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert loaded_lines(spark, os.path.join(root, "lines")).count() == 11
    assert [r["item_id"] for r in set_aside_lines(spark, os.path.join(root, "aside")).collect()] == [0]
