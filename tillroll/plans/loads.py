"""Loading extract days into the stored warehouse.

- :func:`ingest_day` loads one sale day, all or nothing.
- :func:`build_warehouse` loads every loadable day in date order, a chunk
  of consecutive days per commit, and resumes after the last committed
  chunk when it is run again.
- :func:`ingest_requested_days` replays a log of load requests.
- :func:`ingest_day_quarantine` loads a day after setting aside the lines
  that break a rule.

Each load validates first and writes only when the whole batch passes.
The rows to write are materialised once (staged in the cluster's shared
folder) and both the writes and the load counts read them from
there, so the merge against the stored state runs once per load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import parse_compact_date, unparseable_date
from tillroll.model import LOOKUP_BY_DOMAIN, LOOKUPS
from tillroll.operators import normalize
from tillroll.operators.profile import filter_by_day
from tillroll.operators.merge import (
    ReplayResult,
    WarehouseState,
    replay,
    schedule_frame,
)
from tillroll.plans.checks import line_violations, validate_batch
from tillroll.plans.warehouse import (
    REPORT_SCHEMA,
    Build,
    DayPlan,
    build_report,
    pivot_stats,
    plan_days,
)
from tillroll.session import stage
from tillroll.sources.store import CUSTOMER_NAMES_SCHEMA, WarehouseStore, new_attempt, run_concurrently

QUARANTINE_SCHEMA = (
    T.StructType().add("source_file", "string").add("line_no", "long").add("item_id", "long")
    .add("rules", T.ArrayType(T.StringType())).add("columns", T.ArrayType(T.StringType()))
)

INGEST_REPORT_SCHEMA = (
    "table_name string, rows_inserted bigint, rows_updated bigint, rows_after bigint, status string"
)


def init_warehouse(store: WarehouseStore, state: WarehouseState) -> None:
    """Commit the initial state (stored lookups, customers, products) once."""
    if store.commits():
        return
    names = store.spark.createDataFrame([], CUSTOMER_NAMES_SCHEMA)
    tables = state.tables() | {"customer_names": names}
    store.write_load("seed", 0, "seed", tables, row_counts=_table_counts(state))


def _new_rows_by_table(result: ReplayResult) -> dict[str, DataFrame]:
    """Rows each table gains, in write order (parents first), plus the
    names and email this load gives each customer it holds."""
    out: dict[str, DataFrame] = {}
    for lk in LOOKUPS:
        rows = result.new_labels.where(F.col("domain") == lk.domain)
        cols = [F.col("label_id").alias(lk.id_column), F.col("label").alias(lk.label_column)]
        if lk.domain == "channel":
            cols.append(F.col("campaign_name"))
        out[lk.table] = rows.select(*cols, "load_seq")
    out["customers"] = result.new_customers
    out["customer_names"] = result.customer_names
    out["products"] = result.new_products
    out["sales"] = result.new_sales
    out["sale_items"] = result.new_sale_items
    return out


def _materialize(result: ReplayResult) -> ReplayResult:
    """Stage the new rows so that writing and counting share them."""
    names = ["new_customers", "new_products", "new_sales", "new_sale_items", "customer_names"]
    done = dict(zip(names, run_concurrently(lambda n: stage(getattr(result, n)), names)))
    names_log = done.pop("customer_names")
    out = result.with_new_rows(**done)
    out.customer_names = names_log
    return out


def _dates_parse(lines: DataFrame) -> bool:
    """True when no non-null sale_date in the extract fails to parse."""
    bad = lines.where(unparseable_date(F.col("sale_date"), F.col("sale_day")))
    return bad.limit(1).count() == 0


def _table_counts(state: WarehouseState) -> dict[str, int]:
    """Row counts of the eleven tables, in one job."""
    parts = [df.select(F.lit(name).alias("t")) for name, df in state.tables().items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    got = {r["t"]: int(r["n"]) for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: got.get(name, 0) for name in state.tables()}


def _ingest_report(
    spark: SparkSession, status: str, after: dict[str, int], inserted: dict[str, int], updated: int
) -> DataFrame:
    rows = [
        (t, int(inserted.get(t, 0)), int(updated if t == "customers" else 0), int(n), status)
        for t, n in after.items()
    ]
    return spark.createDataFrame(rows, INGEST_REPORT_SCHEMA)


def load_schedule(
    store: WarehouseStore,
    lines: DataFrame,
    loads: list[tuple[int, dt.date]] | DataFrame,
    load_id: str,
    kind: str,
    report_of=None,
    last_seq: int | None = None,
    days: tuple[dt.date, dt.date] | None = None,
    row_counts_before: dict[str, int] | None = None,
) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
    """Replay ``loads`` (pairs held by the driver, or a schedule DataFrame
    with ``last_seq`` and ``days`` given) on the stored state, write and
    commit the result. Returns the counts per load and table, and each
    table's rows inserted and updated by all loads together."""
    spark = store.spark
    state = store.read_state()
    schedule = loads if isinstance(loads, DataFrame) else schedule_frame(spark, loads)
    if not isinstance(loads, DataFrame):
        last_seq = loads[-1][0]
        days = (min(d for _, d in loads), max(d for _, d in loads))
    result = _materialize(replay(state, lines, schedule))
    attempt = new_attempt()
    tables = _new_rows_by_table(result)
    # The table writes and the counts both read the materialised rows; run
    # them side by side, then write the report and the commit record.
    written, stats = run_concurrently(
        lambda task: task(),
        [lambda: store.write_tables(load_id, attempt, tables), lambda: result.stats.checkpoint(eager=True)],
    )
    sums = stats.groupBy("table_name").agg(F.sum("rows_inserted"), F.sum("rows_updated")).collect()
    totals = {name: (int(inserted), int(updated)) for name, inserted, updated in sums}
    report = report_of(result, stats) if report_of else None
    before = row_counts_before if row_counts_before is not None else store.row_counts()
    after = None
    if before is not None:
        after = dict(before)
        for name, (inserted, _) in totals.items():
            after[name] = after.get(name, 0) + inserted
    store.finish_load(load_id, attempt, last_seq, kind, written, report, days, after)
    return stats, totals


def ingest_day(
    store: WarehouseStore, lines: DataFrame, day: dt.date, day_lines: DataFrame | None = None
) -> DataFrame:
    """Load one sale day onto the stored warehouse, all or nothing.

    Rejected (nothing written) when the day's proposed rows break a rule or
    any sale_date of the extract fails to parse; empty (nothing written)
    when the day has no lines; loaded otherwise. Loading a day again
    inserts nothing and leaves every table equal. Returns one row per
    warehouse table: rows inserted, rows updated, rows after, status.
    ``day_lines`` may give the day's lines from a scan pruned to that day.
    """
    spark = store.spark
    # The day's lines are staged once; every later step reads that copy.
    day_lines = stage(filter_by_day(lines if day_lines is None else day_lines, day))
    broken = validate_batch(day_lines, day).limit(1).count() > 0
    if broken or not _dates_parse(lines):
        status = "rejected"
    else:
        status = "empty" if day_lines.isEmpty() else "loaded"
    before = store.row_counts() or _table_counts(store.read_state())
    if status != "loaded":
        return _ingest_report(spark, status, before, {}, 0)
    seq = store.next_seq()
    # Counts after the load are the counts before plus the rows inserted;
    # they travel in the commit record, so no load scans the warehouse.
    _, totals = load_schedule(
        store, day_lines, [(seq, day)], f"day-{day.isoformat()}-{seq}", "day", row_counts_before=before
    )
    inserted = {name: rows for name, (rows, _) in totals.items()}
    updated = totals.get("customers", (0, 0))[1]
    after = {t: n + int(inserted.get(t, 0)) for t, n in before.items()}
    return _ingest_report(spark, status, after, inserted, updated)


def _chunks(days: list[dt.date], size: int | None) -> Iterable[list[dt.date]]:
    if not size:
        yield days
        return
    for i in range(0, len(days), size):
        yield days[i : i + size]


def build_warehouse(
    store: WarehouseStore,
    lines: DataFrame,
    chunk_days: int | None = 31,
    max_chunks: int | None = None,
    plan: DayPlan | None = None,
) -> DataFrame:
    """Load every sale day in ascending order onto the stored state.

    Days are validated in one pass; the loadable ones are loaded a chunk of
    ``chunk_days`` consecutive days per commit (``None``: all at once),
    each chunk on the state the earlier chunks left. Running it again loads
    the days not loaded yet, and again those that have got new lines since.
    ``max_chunks`` stops early (to bound one run's work). Returns one row
    per sale day: status, lines, and the rows all its loads added.
    """
    spark = store.spark
    plan = plan or plan_days(lines)
    status_of = {d.sale_day: d for d in plan.days}
    loaded = set(plan.loaded_days())
    # One row per calendar day, and only days that hold a line not stored yet.
    reported = {r["sale_day"]: r["status"] for r in day_reports(store).select("sale_day", "status").collect()}
    late = set()
    if "loaded" in reported.values():  # else every loadable day is pending anyway
        stored = store.read_table("sale_items").select("item_id")
        late = {r["sale_day"] for r in lines.join(stored, "item_id", "left_anti").select("sale_day").distinct().collect()}
    pending = [d.sale_day for d in plan.days if d.sale_day in loaded
               and (reported.get(d.sale_day) != "loaded" or d.sale_day in late)]
    rejected = [d.sale_day for d in plan.days if d.sale_day not in loaded and d.sale_day not in reported]
    chunks = list(_chunks(pending, chunk_days)) if pending else []
    for n, chunk in enumerate(chunks):
        if max_chunks is not None and n >= max_chunks:
            break
        # A chunk's report also covers the rejected days up to its end, the
        # last chunk's all others.
        last = n == len(chunks) - 1
        beside = [d for d in rejected if last or d <= chunk[-1]]
        rejected = [d for d in rejected if d not in beside]
        covered = sorted([*chunk, *beside])
        base = store.next_seq()
        loads = [(base + i, d) for i, d in enumerate(chunk)]
        chunk_lines = lines.where(F.col("sale_day").isin(*chunk))
        if len(chunks) > 1:  # a single chunk has nearly all lines, which need no second copy
            chunk_lines = stage(chunk_lines)
        sub_plan = DayPlan([status_of[d] for d in covered], plan.dates_parse)

        def report_of(result, stats, loads=loads, sub_plan=sub_plan):
            return build_report(spark, Build(sub_plan, result, loads), stats)

        load_schedule(
            store, chunk_lines, loads, f"build-{chunk[0].isoformat()}-{base}", "build", report_of
        )
    if not chunks and rejected:
        # Nothing loads (every remaining day rejected): record them once.
        report = spark.createDataFrame(
            [(d, "rejected", status_of[d].lines, 0, 0, 0, 0, 0, 0) for d in rejected], REPORT_SCHEMA
        )
        store.write_load(
            f"build-rejected-{rejected[0].isoformat()}", store.next_seq(), "build", {}, report,
            (rejected[0], rejected[-1]),
        )
    return day_reports(store)


def day_reports(store: WarehouseStore) -> DataFrame:
    """One row per sale day over all build reports; a day loaded once is loaded."""
    added = [f.name for f in REPORT_SCHEMA.fields[3:]]
    return store.read_reports(REPORT_SCHEMA, "build").groupBy("sale_day").agg(
        F.when(F.max((F.col("status") == "loaded").cast("int")) == 1, "loaded").otherwise("rejected").alias("status"),
        F.max("lines").alias("lines"), *(F.sum(name).alias(name) for name in added),
    )


def build_from_text(store: WarehouseStore, lines: DataFrame) -> DataFrame:
    """The full build from lines read from text, with the unfit values of each day.

    ``lines`` come from ``sources.delivery``; a day with a value that its column can't
    hold is rejected whole."""
    unfit = lines.groupBy("sale_day").agg(F.sum(F.size("unfit")).cast("bigint").alias("unfit_values"))
    return build_warehouse(store, lines, chunk_days=None).join(F.broadcast(unfit), "sale_day").select(
        "sale_day", "status", "lines", "unfit_values", "items_inserted"
    )


REQUEST_REPORT_SCHEMA = (
    "request_id bigint, ingestion_date string, status string, lines bigint, "
    "items_inserted bigint, customers_updated bigint"
)


def ingest_requested_days(
    store: WarehouseStore, lines: DataFrame, requests: DataFrame, plan: DayPlan | None = None
) -> DataFrame:
    """Replay a request log: each valid request loads its day on the state
    the earlier requests left.

    A request whose ingestion_date is not exactly eight digits forming a
    real date is invalid and does nothing; otherwise it is rejected, empty
    or loaded as :func:`ingest_day` decides. Because every rule depends only
    on which load first or last holds a key, the whole log is applied in one
    replay in request order and committed once. Statuses come from a join of
    the requests with the per-day statuses (one row per calendar day); the
    log itself never passes through the driver.
    """
    spark = store.spark
    plan = plan or plan_days(lines)
    days = spark.createDataFrame(
        [(d.sale_day, d.lines, d.valid) for d in plan.days], "sale_day date, day_lines bigint, valid boolean"
    )
    reqs = requests.select(
        "request_id", "ingestion_date", parse_compact_date(F.col("ingestion_date")).alias("day")
    )
    status = (
        F.when(F.col("day").isNull(), "invalid")
        .when(F.lit(not plan.dates_parse) | (F.col("sale_day").isNotNull() & ~F.col("valid")), "rejected")
        .when(F.col("sale_day").isNull(), "empty")
        .otherwise("loaded")
    )
    decided = (
        reqs.join(F.broadcast(days), reqs["day"] == days["sale_day"], "left")
        .select(
            "request_id",
            "ingestion_date",
            status.alias("status"),
            F.coalesce("day_lines", F.lit(0)).cast("bigint").alias("lines"),
            "day",
        )
        .checkpoint(eager=True)
    )
    # Loads are numbered on from the last stored one, in request order.
    base = store.next_seq()
    load_seq = (F.col("request_id") + base).cast("bigint")
    schedule = decided.where(F.col("status") == "loaded").select(
        load_seq.alias("load_seq"), F.col("day").alias("sale_day")
    )
    bounds = schedule.agg(
        F.count(F.lit(1)).alias("n"), F.max("load_seq").alias("last"), F.min("sale_day").alias("lo"),
        F.max("sale_day").alias("hi"), F.min("load_seq").alias("first"),
    ).first()
    zero = F.lit(0).cast("bigint")
    if not bounds["n"]:
        return decided.select(
            "request_id", "ingestion_date", "status", "lines",
            zero.alias("items_inserted"), zero.alias("customers_updated"),
        )
    loaded_days = F.broadcast(schedule.select("sale_day").distinct())
    staged = stage(lines.join(loaded_days, "sale_day", "left_semi"))
    stats, _ = load_schedule(
        store, staged, schedule, f"requests-{bounds['first']}-{bounds['last']}", "requests",
        last_seq=int(bounds["last"]), days=(bounds["lo"], bounds["hi"]),
    )
    counts = pivot_stats(stats)
    loaded = F.col("status") == "loaded"
    return decided.join(counts, decided["request_id"] + base == counts["load_seq"], "left").select(
        "request_id",
        "ingestion_date",
        "status",
        "lines",
        F.when(loaded, F.coalesce(F.col("items_inserted").cast("bigint"), zero)).otherwise(zero).alias("items_inserted"),
        F.when(loaded, F.coalesce(F.col("customers_updated").cast("bigint"), zero)).otherwise(zero).alias(
            "customers_updated"
        ),
    )


def ingest_day_quarantine(
    store: WarehouseStore, lines: DataFrame, day: dt.date, day_lines: DataFrame | None = None
) -> DataFrame:
    """Load one sale day after setting aside every line that breaks a rule
    on its own values; the remaining lines load as :func:`ingest_day`
    would load a batch holding only them. Returns the quarantined lines
    with the rules and extract columns they broke; they are also written
    with the load, and :func:`quarantined_lines` reads those of each day's
    latest load. ``day_lines`` may give the day's lines from a pruned scan."""
    batch = stage(filter_by_day(lines if day_lines is None else day_lines, day))
    quarantined = line_violations(batch).checkpoint(eager=True)
    keep = batch.join(quarantined.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
    seq = store.next_seq()
    load_id = f"quarantine-{day.isoformat()}-{seq}"
    before = store.row_counts() or _table_counts(store.read_state())
    if _dates_parse(lines) and not keep.isEmpty():
        load_schedule(
            store, keep, [(seq, day)], load_id, "quarantine", lambda result, stats: quarantined, row_counts_before=before
        )
    elif not batch.isEmpty():
        # no line loads; the report is kept, an empty one too, as it replaces the day's last
        store.write_load(load_id, seq, "quarantine", {}, quarantined, (day, day), before)
    return quarantined


def quarantined_lines(store: WarehouseStore) -> DataFrame:
    """The lines that the latest quarantine load of each day set aside."""
    return store.read_reports(QUARANTINE_SCHEMA, "quarantine", latest_of_day=True)


def rename_label(store: WarehouseStore, domain: str, old: str, new: str) -> DataFrame:
    """Rename one stored label; its id and every row that points at it stay.

    Only the renamed row is written; readers take the latest row of an id.
    Nothing changes when ``old`` is not a label of the domain or ``new``
    already is. Returns all labels after it.
    """
    lookup = LOOKUP_BY_DOMAIN[domain]
    before = store.read_state().labels
    after = normalize.rename_label(before, domain, old, new)
    changed = after.exceptAll(before).checkpoint(eager=True)
    if not changed.isEmpty():
        seq = store.next_seq()
        row = changed.select(
            F.col("label_id").alias(lookup.id_column), F.col("label").alias(lookup.label_column),
            *(["campaign_name"] if domain == "channel" else []), F.lit(seq).cast("bigint").alias("load_seq"),
        )
        store.write_load(f"rename-{domain}-{seq}", seq, "rename", {lookup.table: row}, row_counts=store.row_counts())
    return store.read_state().labels


__all__ = [
    "REPORT_SCHEMA",
    "day_reports",
    "load_schedule",
    "quarantined_lines",
    "build_from_text",
    "build_warehouse",
    "ingest_day",
    "ingest_day_quarantine",
    "ingest_requested_days",
    "init_warehouse",
    "pivot_stats",
    "rename_label",
]
