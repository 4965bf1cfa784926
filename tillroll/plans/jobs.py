"""Runnable jobs: each takes a session and the folder holding the input
tables (``line_extract``, ``known_labels``, ``known_customers``,
``known_products``, ``ingest_requests`` as ``<name>.parquet``) and returns
a DataFrame.

Jobs over the warehouse read the stored tables that the full build leaves;
the first of them in a Spark application runs that build. Jobs that load data
write a warehouse under a fresh folder in the cluster's shared checkpoint
folder and return what the load reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.model import COLUMN_DEFAULTS, ORDER_COLUMNS
from tillroll.operators import audit, profile
from tillroll.operators.normalize import changed_by_split, split_3nf
from tillroll.operators.merge import WarehouseState
from tillroll.operators.ordering import partitions_for, with_position
from tillroll.plans import checks, corrections, deliveries, labels, loads, star
from tillroll.plans import warehouse as wh
from tillroll.plans import warehouse_reports
from tillroll.session import file_marks, scratch_path, stage, wide_rows
from tillroll.sources.extract import conform, read_extract, read_table, table_path, unparseable_dates
from tillroll.sources.staging import round_trip_report, split_frames
from tillroll.sources.store import WarehouseStore

INPUT_TABLES = ("line_extract", "known_customers", "known_products", "known_labels", "ingest_requests")


# Inputs ---------------------------------------------------------------------------


def raw_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_extract(spark, f"{sf_dir}/line_extract.parquet")


def lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conformed extract lines, cleaned sale_date text kept."""
    return wh.load_lines(spark, sf_dir)


def source(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.source_view(lines(spark, sf_dir))


def staged_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conformed lines staged once in the shared folder, for jobs that read
    them in several passes."""
    with wide_rows(spark):
        return stage(lines(spark, sf_dir))


_built: dict[tuple[str, ...], str] = {}


def built_store(spark: SparkSession, sf_dir: str) -> WarehouseStore:
    """The stored warehouse after loading every loadable day in order.

    It is built once per application, tables folder and state of its files; all
    later reports read the stored tables.
    """
    marks = file_marks(spark, [table_path(sf_dir, name) for name in INPUT_TABLES])
    key = (spark.sparkContext.applicationId, sf_dir, marks)
    if key not in _built:
        store = new_store(spark, sf_dir, "warehouse")
        loads.build_warehouse(store, staged_lines(spark, sf_dir), chunk_days=None)
        _built[key] = store.root
    return WarehouseStore(spark, _built[key])


def built_state(spark: SparkSession, sf_dir: str) -> WarehouseState:
    return built_store(spark, sf_dir).read_state()


def built_copy(spark: SparkSession, sf_dir: str, name: str) -> WarehouseStore:
    """A warehouse of its own in the state that the full build leaves, for jobs that change it."""
    store = WarehouseStore(spark, scratch_path(spark, name))
    loads.init_warehouse(store, built_state(spark, sf_dir))
    return store


def day_lines(spark: SparkSession, sf_dir: str, day: dt.date) -> DataFrame:
    """Conformed lines of one sale day; the scan reads only that day's texts.

    A sale date's text begins with its day, so the day is a range of texts.
    """
    text, after = day.isoformat(), (day + dt.timedelta(days=1)).isoformat()
    raw = raw_extract(spark, sf_dir).where((F.col("sale_date") >= text) & (F.col("sale_date") < after))
    return wh.extract_lines(spark, raw)


def first_sale_day(ln: DataFrame) -> dt.date | None:
    return ln.agg(F.min("sale_day")).first()[0]


def first_rejected_day(ln: DataFrame) -> dt.date | None:
    """The earliest sale day whose batch breaks a rule (else the first day)."""
    got = checks.violations_by_day(ln).agg(F.min("sale_day")).first()[0]
    return got or first_sale_day(ln)


# Extract conformance ------------------------------------------------------------


def conform_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The extract in the declared line schema with its file-order rank."""
    conformed = conform(raw_extract(spark, sf_dir))
    numbered = with_position(conformed, list(ORDER_COLUMNS), "src_order", partitions_for(conformed))
    return numbered.select("src_order", *conformed.columns)


def unparseable_sale_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines whose non-null sale_date is not a date (the conform report)."""
    return unparseable_dates(lines(spark, sf_dir)).select("source_file", "line_no", "item_id", "sale_date")


def apply_discount_default(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Declared default for a delivery without a discount column, beside
    the given values (an explicit NULL stays a violation)."""
    given = conform(raw_extract(spark, sf_dir)).dropDuplicates(["source_file", "line_no"])
    default = F.lit(COLUMN_DEFAULTS["discount_applied"]).cast(given.schema["discount_applied"].dataType)
    return given.select(
        "source_file", "line_no", "item_id", default.alias("defaulted_discount"),
        F.col("discount_applied").alias("given_discount"), F.col("discount_applied").isNull().alias("violation"),
    )


def discounted_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.discounted_lines(conform(raw_extract(spark, sf_dir)))


# Profiling --------------------------------------------------------------------------


def table_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.table_shape({t: read_table(spark, sf_dir, t) for t in INPUT_TABLES})


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.column_profile(source(spark, sf_dir))


def approx_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.approx_column_profile(source(spark, sf_dir))


def entity_cardinalities(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.entity_cardinalities(source(spark, sf_dir))


def avg_items_per_sale(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.avg_items_per_sale(source(spark, sf_dir))


def items_per_sale_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.items_per_sale_distribution(source(spark, sf_dir))


def redundancy_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.redundancy_factors(source(spark, sf_dir))


def missing_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.missing_values(source(spark, sf_dir))


def blank_or_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.blank_or_missing(source(spark, sf_dir))


def product_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.product_consistency(source(spark, sf_dir))


def customer_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.customer_consistency(source(spark, sf_dir))


def domain_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.domain_value_counts(source(spark, sf_dir))


def discount_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.discount_share(source(spark, sf_dir))


def discount_percent_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.discount_percent_counts(source(spark, sf_dir))


def dimension_distributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.dimension_distributions(source(spark, sf_dir))


def price_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.price_histogram(source(spark, sf_dir))


def daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.daily_sales(source(spark, sf_dir))


def date_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.date_range(source(spark, sf_dir))


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.preview_rows(raw_extract(spark, sf_dir))


def approx_daily_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.approx_daily_customers(source(spark, sf_dir))


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.approx_price_quantiles(source(spark, sf_dir))


# Delivery audits -------------------------------------------------------------------


def file_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.file_manifest(source(spark, sf_dir))


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.late_arrivals(source(spark, sf_dir))


def duplicate_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.duplicate_deliveries(source(spark, sf_dir))


def sale_header_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.sale_header_conflicts(source(spark, sf_dir))


def channel_campaign_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.channel_campaign_conflicts(source(spark, sf_dir))


def email_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.email_changes(source(spark, sf_dir))


def label_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.label_variants(source(spark, sf_dir))


def derived_field_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.derived_field_audit(source(spark, sf_dir))


def days_to_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sale days that the requested loads left incomplete."""
    return audit.days_to_reload(lines(spark, sf_dir), read_table(spark, sf_dir, "ingest_requests"))


def unlisted_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered labels that the stored lookups don't hold, each beside the most similar stored one."""
    return audit.unlisted_labels(lines(spark, sf_dir), read_table(spark, sf_dir, "known_labels"))


# Validation ----------------------------------------------------------------------------


def validate_batch(spark: SparkSession, sf_dir: str, day: dt.date | None = None) -> DataFrame:
    """Violations of one day's batch (default: the first day that has any)."""
    day = day or first_rejected_day(lines(spark, sf_dir))
    return checks.validate_batch(day_lines(spark, sf_dir, day), day)


def violations_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.violations_by_day(lines(spark, sf_dir))


def quarantine_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines that each day's quarantine load would set aside, for all days at once."""
    return checks.quarantine_by_day(lines(spark, sf_dir))


def check_known_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.check_known_state(
        read_table(spark, sf_dir, "known_labels"),
        read_table(spark, sf_dir, "known_customers"),
        read_table(spark, sf_dir, "known_products"),
    )


# The built warehouse -----------------------------------------------------------------


def star_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    return star.star_view(built_state(spark, sf_dir))


def sale_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return star.sale_totals(built_state(spark, sf_dir))


def warehouse_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored tables and the two named views, with their sizes."""
    return warehouse_reports.warehouse_catalog(built_store(spark, sf_dir))


def customer_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly retention and spending of customers by the month of their first purchase."""
    return warehouse_reports.customer_cohorts(star_schema(spark, sf_dir))


def stale_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored products that no longer match what is delivered."""
    return warehouse_reports.stale_products(built_state(spark, sf_dir), lines(spark, sf_dir))


def customer_email_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The names and email of each stored customer after each loaded day."""
    days = loads.day_reports(built_store(spark, sf_dir)).where("status = 'loaded'")
    return warehouse_reports.customer_history(read_table(spark, sf_dir, "known_customers"), lines(spark, sf_dir), days)


def reconcile_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What became of every delivered line, and the money it stands for."""
    return warehouse_reports.reconcile(lines(spark, sf_dir), loads.day_reports(built_store(spark, sf_dir)))


def misattributed_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue booked under other labels than it was delivered with."""
    days = loads.day_reports(built_store(spark, sf_dir))
    return warehouse_reports.misattributed_revenue(star_schema(spark, sf_dir), lines(spark, sf_dir), days)


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of products that share sales, to place and promote them together."""
    return warehouse_reports.bought_together(star_schema(spark, sf_dir))


def star_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    return star.star_preview(star_schema(spark, sf_dir))


def revenue_by_country_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return star.revenue_by_country_category(star_schema(spark, sf_dir))


def daily_net_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    return star.daily_net_revenue(star_schema(spark, sf_dir))


def product_margin(spark: SparkSession, sf_dir: str) -> DataFrame:
    return star.product_margin(star_schema(spark, sf_dir))


def channel_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return star.channel_performance(star_schema(spark, sf_dir))


def customer_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    return star.customer_revenue(star_schema(spark, sf_dir))


def category_discount_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    return star.category_discount_depth(star_schema(spark, sf_dir))


def warehouse_lookups(spark: SparkSession, sf_dir: str) -> DataFrame:
    return built_state(spark, sf_dir).labels


def warehouse_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return built_state(spark, sf_dir).customers


def warehouse_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return built_state(spark, sf_dir).products


def warehouse_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return built_state(spark, sf_dir).sales


def warehouse_sale_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    return built_state(spark, sf_dir).sale_items


def warehouse_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.warehouse_integrity(built_state(spark, sf_dir))


# Loads into a stored warehouse ---------------------------------------------------------


def new_store(spark: SparkSession, sf_dir: str, name: str) -> WarehouseStore:
    """A fresh warehouse folder holding the initial state."""
    store = WarehouseStore(spark, scratch_path(spark, name))
    loads.init_warehouse(store, wh.known_state(spark, sf_dir))
    return store


def ingest_day(spark: SparkSession, sf_dir: str, day: dt.date | None = None) -> DataFrame:
    """Load one day (default: the first sale day) into a new warehouse."""
    ln = lines(spark, sf_dir)
    day = day or first_sale_day(ln)
    return loads.ingest_day(new_store(spark, sf_dir, "ingest-day"), ln, day, day_lines(spark, sf_dir, day))


def build_warehouse(spark: SparkSession, sf_dir: str, chunk_days: int | None = 31) -> DataFrame:
    """Load every sale day in date order into a new warehouse, a month of
    days per commit."""
    ln = staged_lines(spark, sf_dir)
    return loads.build_warehouse(new_store(spark, sf_dir, "build"), ln, chunk_days)


def ingest_requested_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the request log into a new warehouse."""
    ln = staged_lines(spark, sf_dir)
    store = new_store(spark, sf_dir, "requests")
    return loads.ingest_requested_days(store, ln, read_table(spark, sf_dir, "ingest_requests"))


def ingest_day_quarantine(spark: SparkSession, sf_dir: str, day: dt.date | None = None) -> DataFrame:
    """Quarantine load of one day (default: the first day with a broken rule)."""
    ln = lines(spark, sf_dir)
    store = new_store(spark, sf_dir, "quarantine")
    day = day or first_rejected_day(ln)
    return loads.ingest_day_quarantine(store, ln, day, day_lines(spark, sf_dir, day))


def catch_up_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the extract delivery by delivery, late lines included."""
    return deliveries.load_deliveries(new_store(spark, sf_dir, "catch-up"), staged_lines(spark, sf_dir))


def merge_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the built warehouse's label variants, in a copy of it."""
    return labels.merge_labels(built_copy(spark, sf_dir, "merge-labels"))


def apply_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bring corrected redeliveries into the built warehouse's sale lines, in a copy of it."""
    days = loads.day_reports(built_store(spark, sf_dir))
    return corrections.apply_corrections(built_copy(spark, sf_dir, "corrections"), lines(spark, sf_dir), days)


def restart_interrupted_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a full build after its first chunk and abandon the next chunk's
    writes before their commit (as a crash would), then run the build
    again; compare every table with an uninterrupted build.

    One row per warehouse table: rows after the resumed build, rows after
    the uninterrupted build, and whether the two tables are equal as
    multisets.
    """
    ln = staged_lines(spark, sf_dir)
    plan = wh.plan_days(ln)
    resumed = new_store(spark, sf_dir, "restart-resumed")
    loads.build_warehouse(resumed, ln, chunk_days=31, max_chunks=1, plan=plan)
    state = resumed.read_state()
    abandoned = {t: df.limit(0) if t != "customers" else df for t, df in state.tables().items()}
    resumed.write_tables("build-abandoned", "crashed", abandoned)
    loads.build_warehouse(resumed, ln, chunk_days=31, plan=plan)
    straight = new_store(spark, sf_dir, "restart-straight")
    loads.build_warehouse(straight, ln, chunk_days=None, plan=plan)
    a, b = resumed.read_state().tables(), straight.read_state().tables()
    rows = []
    for name in a:
        x, y = a[name].checkpoint(eager=True), b[name].checkpoint(eager=True)
        same = x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty()
        rows.append((name, x.count(), y.count(), bool(same)))
    return spark.createDataFrame(
        rows, "table_name string, rows_resumed bigint, rows_uninterrupted bigint, same boolean"
    )


def json_records_staging(spark: SparkSession, sf_dir: str, day: dt.date | None = None) -> DataFrame:
    """Stage one day's split frames as JSON records and read them back
    (default day: the first sale day)."""
    day = day or first_sale_day(lines(spark, sf_dir))
    return round_trip_report(spark, split_frames(day_lines(spark, sf_dir, day)), scratch_path(spark, "json-staging"))


def normalize_3nf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the five third-normal-form tables of the extract to a new folder
    of the shared checkpoint folder. One row per table: its path, rows,
    distinct keys and columns."""
    folder = scratch_path(spark, "third-normal-form")
    keys = {"customers": "customer_id", "products": "product_id", "channels": "channel_id", "sales": "sale_id", "sale_items": "item_id"}
    parts = []
    for name, table in split_3nf(lines(spark, sf_dir)).items():
        path = f"{folder}/{name}"
        table.write.parquet(path)
        df = spark.read.schema(table.schema).parquet(path)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(keys[name]).alias("distinct_keys")).select(
                F.lit(name).alias("table_name"), "rows", "distinct_keys", F.lit(len(df.columns)).alias("columns"),
                F.lit(path).alias("path"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejoin_3nf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the third normal form loses: values that differ once its stored
    tables are joined back, per source column."""
    folder, ln, tables = scratch_path(spark, "third-normal-form"), lines(spark, sf_dir), {}
    for name, table in split_3nf(ln).items():
        table.write.parquet(f"{folder}/{name}")
        tables[name] = spark.read.schema(table.schema).parquet(f"{folder}/{name}")
    return changed_by_split(tables, ln)


def rename_lookup_value(
    spark: SparkSession, sf_dir: str, domain: str = "color", old: str = "Écru", new: str = "Ecru"
) -> DataFrame:
    """Rename one stored label in place (default: color Écru to Ecru)."""
    return loads.rename_label(new_store(spark, sf_dir, "rename"), domain, old, new)
