"""Hand-made edge cases of the warehouse rules, measures and reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from small_rows import customers, extract, labels, line, products
from tables import data_dir
from tillroll.operators import profile
from tillroll.operators.merge import initial_state, replay, schedule_frame
from tillroll.operators.rules import batch_violations
from tillroll.plans import checks, loads, star
from tillroll.plans import warehouse as wh
from tillroll.session import scratch_path
from tillroll.sources.extract import conform, read_extract, unfit_values, with_fitting_ids
from tillroll.sources.store import WarehouseStore

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


def build(spark, rows, known_customers=(), known_products=(), label_rows=None):
    lines = wh.extract_lines(spark, extract(spark, rows))
    state = initial_state(spark, labels(spark, label_rows), customers(spark, known_customers), products(spark, known_products))
    return wh.built_state(spark, lines, state), lines


def test_first_row_of_a_day_wins_whole_nulls_included(spark):
    rows = [
        line(line_no=1, item_id=1, email="NULL"),
        line(line_no=2, item_id=2, email="second@example.test"),
    ]
    state, _ = build(spark, rows)
    got = state.customers.where("customer_id = 10").first()
    assert got["email"] is None


def test_known_customer_gets_names_overwritten_but_keeps_country(spark):
    known = [(10, "Old", "Name", "old@example.test", "Female", 1, dt.date(2020, 1, 1), 1)]
    rows = [line(country="Spain", email="N/A", first_name="Ana")]
    state, _ = build(spark, rows, known_customers=known)
    got = state.customers.where("customer_id = 10").first()
    assert (got["first_name"], got["email"], got["country_id"]) == ("Ana", None, 1)
    spain = state.labels.where("domain = 'country' AND label = 'Spain'").first()
    assert spain["label_id"] == 2


def test_replaying_an_older_day_reverts_names(spark):
    rows = [
        line(line_no=1, item_id=1, email="day1@example.test"),
        line(source_file="lines_20240302_000.csv", loaded_at=dt.datetime(2024, 3, 3), line_no=1, item_id=2,
             sale_id=2, sale_date="2024-03-02", email="day2@example.test"),
    ]
    lines = wh.extract_lines(spark, extract(spark, rows))
    state = initial_state(spark, labels(spark), customers(spark), products(spark))
    result = replay(state, lines, schedule_frame(spark, [(1, D1), (2, D2), (3, D1)]))
    assert result.state.customers.first()["email"] == "day1@example.test"
    stats = {(r["load_seq"], r["table_name"]): r for r in result.stats.collect()}
    assert stats[(3, "sale_items")]["rows_inserted"] == 0
    assert stats[(3, "customers")]["rows_updated"] == 1


def test_known_product_keeps_its_old_price(spark):
    known = [(100, "Linen Dress", 1, 1, 1, 1, Decimal("30.00"), Decimal("10.00"))]
    state, _ = build(spark, [line(catalog_price=Decimal("35.00"))], known_products=known)
    assert state.products.first()["catalog_price"] == Decimal("30.00")


def test_channel_keeps_its_first_campaign(spark):
    rows = [
        line(line_no=1, item_id=1, channel="Email", channel_campaigns="Welcome"),
        line(line_no=2, item_id=2, channel="Email", channel_campaigns="Autumn"),
    ]
    state, _ = build(spark, rows)
    got = state.labels.where("domain = 'channel' AND label = 'Email'").first()
    assert got["campaign_name"] == "Welcome"


def test_new_labels_get_max_plus_one_in_order_of_appearance(spark):
    label_rows = [("color", 3, "Blue", None), ("color", 7, "Red", None)] + [
        (d, 1, v, c) for d, v, c in [("country", "France", None), ("category", "Dresses", None),
                                     ("brand", "Ardelle", None), ("size", "M", None),
                                     ("age_range", "25-34", None), ("channel", "Website", "Spring Newsletter")]
    ]
    rows = [line(line_no=1, item_id=1, color="green"), line(line_no=2, item_id=2, color="Green")]
    state, _ = build(spark, rows, label_rows=label_rows)
    got = {r["label"]: r["label_id"] for r in state.labels.where("domain = 'color'").collect()}
    assert got == {"Blue": 3, "Red": 7, "green": 8, "Green": 9}


def test_sale_on_two_days_keeps_first_loaded_date(spark):
    rows = [
        line(line_no=1, item_id=1, sale_id=5),
        line(source_file="lines_20240302_000.csv", loaded_at=dt.datetime(2024, 3, 3), line_no=1, item_id=2,
             sale_id=5, sale_date="2024-03-02"),
    ]
    state, _ = build(spark, rows)
    view = star.star_view(state)
    assert {r["sale_date"] for r in view.collect()} == {D1}


def test_measures_are_exact_decimals(spark):
    rows = [
        line(line_no=1, item_id=1),
        line(line_no=2, item_id=2, original_price=Decimal("0.00"), discount_applied=Decimal("0.00")),
        line(line_no=3, item_id=3, original_price=Decimal("5.00"), discount_applied=Decimal("6.00"), quantity=1),
    ]
    state, _ = build(spark, rows)
    view = {r["item_id"]: r for r in star.star_view(state).collect()}
    assert len(star.star_view(state).columns) == 28
    assert (view[1]["discount_percent"], view[1]["unit_price"], view[1]["item_total"]) == (
        Decimal("0.0313"), Decimal("31.00"), Decimal("62.00"))
    assert view[2]["discount_percent"] is None
    assert view[3]["unit_price"] == Decimal("-1.00")


def test_discount_default_only_when_the_column_is_absent(spark):
    raw = extract(spark, [line(discount_applied=None)])
    assert conform(raw.drop("discount_applied")).first()["discount_applied"] == Decimal("0.00")
    assert conform(raw).first()["discount_applied"] is None
    v = checks.validate_batch(conform(raw, keep_sale_date=True), D1).collect()
    assert ("sale_items", "not_null", "discount_applied", "1") in [tuple(r) for r in v]


def test_rule_breaking_line_rejects_the_whole_day(spark):
    rows = [line(line_no=1, item_id=1), line(line_no=2, item_id=1, quantity=0)]
    lines = wh.extract_lines(spark, extract(spark, rows))
    plan = wh.plan_days(lines)
    assert plan.loaded_days() == []
    v = {tuple(r) for r in checks.validate_batch(lines, D1).collect()}
    assert ("sale_items", "check", "quantity", "1") in v


def test_bad_date_anywhere_rejects_every_day(spark):
    rows = [line(line_no=1, item_id=1), line(line_no=2, item_id=2, sale_date="2024-02-30")]
    lines = wh.extract_lines(spark, extract(spark, rows))
    plan = wh.plan_days(lines)
    assert not plan.dates_parse and plan.loaded_days() == []
    store = WarehouseStore(spark, scratch_path(spark, "bad-date"))
    loads.init_warehouse(store, initial_state(spark, labels(spark), customers(spark), products(spark)))
    report = {r["table_name"]: r for r in loads.ingest_day(store, lines, D1).collect()}
    assert report["sale_items"]["status"] == "rejected" and report["sale_items"]["rows_after"] == 0


def test_blank_and_missing_counts(spark):
    rows = [line(line_no=1, item_id=1, first_name=None), line(line_no=2, item_id=2, first_name=" "),
            line(line_no=3, item_id=3, first_name=" \t")]
    src = profile.source_view(wh.extract_lines(spark, extract(spark, rows)))
    got = {r["column_name"]: r for r in profile.blank_or_missing(src).collect()}
    assert (got["first_name"]["nulls"], got["first_name"]["blanks"], got["first_name"]["reference_figure"]) == (1, 2, 1)


def test_null_beside_one_value_is_consistent(spark):
    rows = [line(line_no=1, item_id=1, color=None), line(line_no=2, item_id=2, color="Blue")]
    src = profile.source_view(wh.extract_lines(spark, extract(spark, rows)))
    assert profile.product_consistency(src).count() == 0


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    rows = [line(line_no=i, item_id=i, original_price=Decimal(p)) for i, p in enumerate(["1.00", "2.50", "31.00"], 1)]
    src = profile.source_view(wh.extract_lines(spark, extract(spark, rows)))
    bins = {r["bin"]: r["lines"] for r in profile.price_histogram(src).collect()}
    assert len(bins) == 30 and bins[29] == 1 and bins[0] == 1 and sum(bins.values()) == 3


def test_histogram_of_constant_prices_widens_the_range(spark):
    rows = [line(line_no=i, item_id=i, original_price=Decimal("10.00")) for i in (1, 2)]
    src = profile.source_view(wh.extract_lines(spark, extract(spark, rows)))
    hist = {r["bin"]: r for r in profile.price_histogram(src).collect()}
    assert hist[0]["lower"] == pytest.approx(9.5) and hist[29]["upper"] == pytest.approx(10.5)
    assert hist[15]["lines"] == 2


def test_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 16), (3, 16), (1, 3)], "a long, b long")
    from tillroll.functions.measures import percent_half_even

    got = [r[0] for r in df.select(percent_half_even(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("6.2"), Decimal("18.8"), Decimal("33.3")]


def test_csv_with_quotes_accents_and_reordered_columns(spark, tmp_path):
    # A made-up delivery written as CSV with its columns in another order.
    df = extract(spark, [line(first_name='Zoé "Zo"', product_name="Robe, été")])
    cols = list(reversed(df.columns))
    df.select(*cols).coalesce(1).write.option("header", True).option("escape", '"').csv(str(tmp_path / "d"))
    got = conform(read_extract(spark, str(tmp_path / "d"), fmt="csv")).first()
    assert (got["first_name"], got["product_name"], got["quantity"]) == ('Zoé "Zo"', "Robe, été", 2)
    assert got["original_price"] == Decimal("32.00") and got["sale_day"] == D1


def test_quarantine_sets_aside_only_breaking_lines(spark):
    rows = [line(line_no=1, item_id=1), line(line_no=2, item_id=2, gender="female"),
            line(line_no=2, item_id=2, gender="female")]
    lines = wh.extract_lines(spark, extract(spark, rows))
    store = WarehouseStore(spark, scratch_path(spark, "quarantine"))
    loads.init_warehouse(store, initial_state(spark, labels(spark), customers(spark), products(spark)))
    out = loads.ingest_day_quarantine(store, lines, D1).collect()
    assert [(r["item_id"], r["rules"], r["columns"]) for r in out] == [(2, ["enum"], ["gender"])]
    assert [r["item_id"] for r in store.read_state().sale_items.collect()] == [1]


def test_quarantine_counts_by_day_rule_and_column(spark):
    rows = [
        line(line_no=1, item_id=1),
        line(line_no=2, item_id=2, gender="female", quantity=None),
        line(line_no=2, item_id=2, gender="female", quantity=None),
        line(line_no=3, item_id=3, quantity=0),
        line(line_no=4, item_id=4, gender="male"),
        line(line_no=5, item_id=5, sale_date="2024-03-02"),
        line(line_no=6, item_id=6, sale_date=None, quantity=0),
    ]
    found = checks.quarantine_by_day(wh.extract_lines(spark, extract(spark, rows)))
    assert found.columns == ["sale_day", "rule", "column_name", "lines", "day_lines"]
    assert sorted(map(tuple, found.collect())) == [
        (D1, "check", "quantity", 1, 3), (D1, "enum", "gender", 2, 3), (D1, "not_null", "quantity", 1, 3),
    ]


def test_quarantine_counts_agree_with_the_lines_set_aside(spark):
    lines = wh.load_lines(spark, data_dir("odd"))
    days = {r["sale_day"]: r["day_lines"] for r in checks.quarantine_by_day(lines).collect()}
    dated = lines.where("sale_day IS NOT NULL")
    aside = checks.line_violations(dated).join(
        dated.select("source_file", "line_no", "sale_day").distinct(), ["source_file", "line_no"]
    )
    want = aside.groupBy("sale_day").agg(F.count_distinct("source_file", "line_no").alias("n")).collect()
    assert days == {r["sale_day"]: r["n"] for r in want}


def test_label_rename_keeps_ids_and_ignores_clashes(spark):
    from tillroll.operators.normalize import rename_label

    lab = labels(spark, [("color", 1, "Écru", None), ("color", 2, "Ecru2", None)])
    got = {r["label_id"]: r["label"] for r in rename_label(lab, "color", "Écru", "Ecru").collect()}
    assert got == {1: "Ecru", 2: "Ecru2"}
    same = {r["label_id"]: r["label"] for r in rename_label(lab, "color", "Écru", "Ecru2").collect()}
    assert same == {1: "Écru", 2: "Ecru2"}


def test_global_positions_follow_file_order_across_partitions(spark):
    from tillroll.operators.ordering import with_position

    rows = [line(line_no=n, item_id=n) for n in range(200, 0, -1)] + [line(line_no=7, item_id=7)]
    df = extract(spark, rows).repartition(5)
    got = sorted((r["position"], r["line_no"]) for r in with_position(df, ["loaded_at", "source_file", "line_no"]).collect())
    assert [p for p, _ in got] == list(range(1, 202))
    assert [n for _, n in got] == sorted([*range(1, 201), 7])


def test_values_that_do_not_fit_are_reported_and_their_lines_do_not_merge(spark, tmp_path):
    # A made-up delivery with two broken ids, a fraction of a unit and a price of nine digits.
    rows = extract(spark, [line(line_no=n, item_id=n, discount_percent=None) for n in range(1, 6)])
    changed = {"item_id": {1: "A-1", 2: "A-2"}, "quantity": {3: "1.5"}, "original_price": {4: "123456789.00"}}
    for name, values in changed.items():
        text = F.col(name).cast("string")
        for number, value in values.items():
            text = F.when(F.col("line_no") == number, value).otherwise(text)
        rows = rows.withColumn(name, text)
    rows.coalesce(1).write.option("header", True).csv(str(tmp_path / "d"))
    delivered = read_extract(spark, str(tmp_path / "d"), fmt="csv")
    assert sorted(map(tuple, unfit_values(delivered).collect())) == [
        ("lines_20240301_000.csv", "1", "item_id", "A-1"), ("lines_20240301_000.csv", "2", "item_id", "A-2"),
        ("lines_20240301_000.csv", "3", "quantity", "1.5"),
        ("lines_20240301_000.csv", "4", "original_price", "123456789.00"),
    ]
    assert sorted(r["item_id"] for r in conform(with_fitting_ids(delivered)).collect()) == [3, 4, 5]


def test_only_days_with_a_line_at_fault_are_searched_for_first_lines(spark, monkeypatch):
    searched = []

    def watched(rows, *args):
        searched.extend(r["sale_day"] for r in rows.select("sale_day").distinct().collect())
        return batch_violations(rows, *args)

    monkeypatch.setattr(wh, "batch_violations", watched)
    rows = [
        line(line_no=1, item_id=1),
        # only the customer's first line of a day counts, so the second one's gender rejects nothing
        line(line_no=2, item_id=2, sale_date="2024-03-02"),
        line(line_no=3, item_id=3, sale_date="2024-03-02", gender="unknown"),
        line(line_no=4, item_id=4, sale_date="2024-03-03", quantity=0),
    ]
    plan = wh.plan_days(wh.extract_lines(spark, extract(spark, rows)))
    assert [(d.sale_day.day, d.valid) for d in plan.days] == [(1, True), (2, True), (3, False)]
    assert sorted(day.day for day in searched) == [2, 3]
