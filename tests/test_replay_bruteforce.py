"""The set-based replay against a brute-force, one-load-at-a-time
simulation of the warehouse rules written with pandas.

The simulation follows the daily load literally: validate the day, then
for each table add the keys it lacks from their first line in file order,
and overwrite stored customers' names and email from the day's first line.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tables import data_dir
from tillroll.model import LOOKUPS
from tillroll.plans import jobs, loads
from tillroll.plans import warehouse as wh
from tillroll.plans.checks import violations_by_day
from tillroll.sources.store import WarehouseStore

ORDER = ["loaded_at", "source_file", "line_no"]


class Simulated:
    def __init__(self, labels: pd.DataFrame, customers: pd.DataFrame, products: pd.DataFrame):
        self.labels = {
            (r.domain, r.label): (int(r.label_id), r.campaign_name) for r in labels.itertuples()
        }
        self.customers = {int(r.customer_id): r._asdict() for r in customers.itertuples(index=False)}
        self.products = {int(r.product_id): r._asdict() for r in products.itertuples(index=False)}
        self.sales: dict[int, dict] = {}
        self.items: dict[int, dict] = {}

    def label_id(self, domain, label):
        return self.labels[(domain, label)][0]

    def load(self, day_lines: pd.DataFrame) -> dict:
        lines = day_lines.sort_values(ORDER, kind="stable")
        counts = {"items": 0, "customers_updated": 0}
        for lk in LOOKUPS:
            top = max((i for (d, _), (i, _) in self.labels.items() if d == lk.domain), default=0)
            for r in lines.itertuples(index=False):
                label = getattr(r, lk.source)
                if (lk.domain, label) not in self.labels:
                    top += 1
                    campaign = r.channel_campaigns if lk.domain == "channel" else None
                    self.labels[(lk.domain, label)] = (top, campaign)
        seen_customers = set()
        for r in lines.itertuples(index=False):
            cid = int(r.customer_id)
            if cid in seen_customers:
                continue
            seen_customers.add(cid)
            if cid in self.customers:
                counts["customers_updated"] += 1
                self.customers[cid].update(first_name=r.first_name, last_name=r.last_name, email=r.email)
            else:
                self.customers[cid] = dict(
                    customer_id=cid, first_name=r.first_name, last_name=r.last_name, email=r.email,
                    gender=r.gender, age_range_id=self.label_id("age_range", r.age_range),
                    signup_date=r.signup_date, country_id=self.label_id("country", r.country),
                )
        for r in lines.itertuples(index=False):
            if int(r.product_id) not in self.products:
                self.products[int(r.product_id)] = dict(
                    product_id=int(r.product_id), product_name=r.product_name,
                    category_id=self.label_id("category", r.category), brand_id=self.label_id("brand", r.brand),
                    color_id=self.label_id("color", r.color), size_id=self.label_id("size", r.size),
                    catalog_price=r.catalog_price, cost_price=r.cost_price,
                )
            if int(r.sale_id) not in self.sales:
                self.sales[int(r.sale_id)] = dict(
                    sale_id=int(r.sale_id), sale_date=r.sale_day, customer_id=int(r.customer_id),
                    channel_id=self.label_id("channel", r.channel),
                )
            if int(r.item_id) not in self.items:
                counts["items"] += 1
                self.items[int(r.item_id)] = dict(
                    item_id=int(r.item_id), sale_id=int(r.sale_id), product_id=int(r.product_id),
                    quantity=int(r.quantity), original_price=r.original_price, discount_applied=r.discount_applied,
                )
        return counts


def _frame_rows(df: pd.DataFrame, cols) -> list:
    def norm(v):
        if v is None or (isinstance(v, float) and pd.isna(v)):
            return None
        if isinstance(v, pd.Timestamp):
            return v.date()
        return v

    return sorted((tuple(norm(x) for x in row) for row in df[list(cols)].itertuples(index=False, name=None)), key=repr)


@pytest.fixture(scope="module")
def inputs(spark):
    path = data_dir("sf0.001")
    ln = wh.load_lines(spark, path)
    broken = {r["sale_day"] for r in violations_by_day(ln).select("sale_day").distinct().collect()}
    pdf = ln.where("sale_day IS NOT NULL").toPandas()
    known = (
        spark.read.parquet(f"{path}/known_labels.parquet").toPandas(),
        spark.read.parquet(f"{path}/known_customers.parquet").toPandas(),
        spark.read.parquet(f"{path}/known_products.parquet").toPandas(),
    )
    return path, pdf, broken, known


def _simulate(pdf, broken, known, days):
    sim = Simulated(*known)
    counts = []
    for day in days:
        if day in broken:
            counts.append(None)
            continue
        counts.append(sim.load(pdf[pdf.sale_day == day]))
    return sim, counts


def test_full_build_equals_daily_loads(spark, inputs):
    path, pdf, broken, known = inputs
    days = sorted(pdf.sale_day.unique())
    sim, _ = _simulate(pdf, broken, known, days)
    state = jobs.built_state(spark, path)
    got = state.customers.toPandas()
    want = pd.DataFrame(list(sim.customers.values()))
    cols = ["customer_id", "first_name", "last_name", "email", "gender", "age_range_id", "country_id"]
    assert _frame_rows(got, cols) == _frame_rows(want, cols)
    got_items = state.sale_items.toPandas()
    want_items = pd.DataFrame(list(sim.items.values()))
    cols = ["item_id", "sale_id", "product_id", "quantity", "original_price", "discount_applied"]
    assert _frame_rows(got_items, cols) == _frame_rows(want_items, cols)
    got_sales = state.sales.toPandas()
    want_sales = pd.DataFrame(list(sim.sales.values()))
    cols = ["sale_id", "sale_date", "customer_id", "channel_id"]
    assert _frame_rows(got_sales, cols) == _frame_rows(want_sales, cols)
    labels = state.labels.toPandas()
    got_labels = sorted((r.domain, r.label, int(r.label_id)) for r in labels.itertuples())
    want_labels = sorted((d, lbl, i) for (d, lbl), (i, _) in sim.labels.items())
    assert got_labels == want_labels


def test_request_replay_equals_sequential_loads(spark, inputs):
    """Replaying the request log (replays and retries included) equals
    loading each valid request's day one after another."""
    path, pdf, broken, known = inputs
    store = jobs.new_store(spark, path, "bruteforce-requests")
    requests = spark.read.parquet(f"{path}/ingest_requests.parquet")
    report = loads.ingest_requested_days(store, wh.load_lines(spark, path), requests).toPandas()
    reqs = requests.orderBy("request_id").toPandas()
    sim = Simulated(*known)
    present = set(pdf.sale_day.unique())
    for r in reqs.itertuples():
        text = r.ingestion_date
        try:
            day = dt.datetime.strptime(text, "%Y%m%d").date() if len(text) == 8 and text.isdigit() else None
        except ValueError:
            day = None
        row = report[report.request_id == r.request_id].iloc[0]
        if day is None:
            assert row.status == "invalid"
            continue
        if day in broken:
            assert row.status == "rejected"
            continue
        if day not in present:
            assert row.status == "empty"
            continue
        counts = sim.load(pdf[pdf.sale_day == day])
        assert row.status == "loaded"
        assert row.items_inserted == counts["items"]
        assert row.customers_updated == counts["customers_updated"]
    got = store.read_state().customers.toPandas()
    want = pd.DataFrame(list(sim.customers.values()))
    cols = ["customer_id", "first_name", "last_name", "email", "gender", "age_range_id", "country_id"]
    assert _frame_rows(got, cols) == _frame_rows(want, cols)


def test_ingest_day_twice_changes_nothing(spark, inputs):
    path, pdf, broken, known = inputs
    day = min(d for d in pdf.sale_day.unique() if d not in broken)
    store = jobs.new_store(spark, path, "ingest-twice")
    ln = wh.load_lines(spark, path)
    first = {r["table_name"]: r for r in loads.ingest_day(store, ln, day).collect()}
    before = {t: df.toPandas() for t, df in store.read_state().tables().items()}
    second = {r["table_name"]: r for r in loads.ingest_day(store, ln, day).collect()}
    after = {t: df.toPandas() for t, df in store.read_state().tables().items()}
    assert all(r["status"] == "loaded" for r in first.values())
    assert first["sale_items"]["rows_inserted"] == len(pdf[pdf.sale_day == day].item_id.unique())
    assert all(r["rows_inserted"] == 0 for r in second.values())
    assert {t: r["rows_after"] for t, r in second.items()} == {t: len(df) for t, df in after.items()}
    assert {t: r["rows_after"] for t, r in first.items()} == {t: len(df) for t, df in before.items()}
    for t in before:
        assert _frame_rows(before[t], before[t].columns) == _frame_rows(after[t], after[t].columns)
    assert WarehouseStore(spark, store.root).commits()[-1].kind == "day"
