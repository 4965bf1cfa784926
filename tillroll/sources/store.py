"""The stored warehouse: Parquet tables with load commits.

Layout under the warehouse root::

    tables/<table>/load=<load_id>/attempt=<id>/part-*.parquet
    reports/load=<load_id>/attempt=<id>/part-*.parquet
    commits/load=<load_id>/attempt=<id>/part-*.json

A load writes the rows it adds to each table into a folder of its own
attempt, then writes one small commit record. Customers are merged on
read: a load appends the new customers and, to ``customer_names``, the
names and email its batch gives each customer it holds (so a load writes
rows in proportion to its own batch, never the whole customer table);
readers take each customer's latest names. A snapshot holds all rows of its
tables; readers of those start from it. Readers take only
committed attempts, so a load that stops mid-write leaves nothing visible;
running it again writes a new attempt and commits that one. Nothing is ever
overwritten or deleted, and every write targets a fresh folder, so a lazy
read of the previous state can never see its own output.

This is designed for one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.model import (
    CUSTOMERS_SCHEMA,
    LABELS_SCHEMA,
    LOOKUPS,
    PRODUCTS_SCHEMA,
    SALE_ITEMS_SCHEMA,
    SALES_SCHEMA,
)
from tillroll.operators.merge import WarehouseState

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("first_day", T.DateType()),
        T.StructField("last_day", T.DateType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("row_counts", T.MapType(T.StringType(), T.LongType())),
    ]
)

ENTITY_TABLES = {
    "customers": CUSTOMERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "sales": SALES_SCHEMA,
    "sale_items": SALE_ITEMS_SCHEMA,
}


def _lookup_schema(table: str) -> T.StructType:
    lk = next(x for x in LOOKUPS if x.table == table)
    fields = [T.StructField(lk.id_column, T.LongType()), T.StructField(lk.label_column, T.StringType())]
    if lk.domain == "channel":
        fields.append(T.StructField("campaign_name", T.StringType()))
    return T.StructType(fields)


CUSTOMER_NAMES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("load_seq", T.LongType()),
    ]
)

#: Kinds of commits that hold all rows of their tables, not only new ones.
SNAPSHOTS = ("seed", "compact", "merge", "correct")

TABLE_SCHEMAS = (
    {lk.table: _lookup_schema(lk.table) for lk in LOOKUPS}
    | ENTITY_TABLES
    | {"customer_names": CUSTOMER_NAMES_SCHEMA}
)


@dataclass(frozen=True)
class Commit:
    load_id: str
    attempt: str
    seq: int
    kind: str
    tables: tuple[str, ...]
    first_day: dt.date | None
    last_day: dt.date | None
    row_counts: dict[str, int] | None = None  # table sizes after the load, when known


def run_concurrently(fn, items: list) -> list:
    """Apply ``fn`` to each item as concurrent Spark jobs; results in order."""
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(len(items), 16)) as pool:
        return list(pool.map(fn, items))


class WarehouseStore:
    """Committed loads of a warehouse stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # paths --------------------------------------------------------------------
    def _attempt_path(self, area: str, load_id: str, attempt: str, table: str | None = None) -> str:
        parts = [self.root, area] + ([table] if table else []) + [f"load={load_id}", f"attempt={attempt}"]
        return os.path.join(*parts)

    # commits ------------------------------------------------------------------
    def commits(self) -> list[Commit]:
        """Committed loads in sequence order (one small record per load)."""
        path = os.path.join(self.root, "commits")
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).json(os.path.join(path, "*", "*")).collect()
        except Exception as err:  # no commit folder yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise
        done = [
            Commit(
                r["load_id"], r["attempt"], int(r["seq"]), r["kind"], tuple(r["tables"] or ()),
                r["first_day"], r["last_day"], dict(r["row_counts"]) if r["row_counts"] else None,
            )
            for r in sorted(rows, key=lambda r: (r["seq"], r["committed_at"]))
        ]
        return done

    def next_seq(self) -> int:
        done = self.commits()
        return (done[-1].seq + 1) if done else 0

    # reading ------------------------------------------------------------------
    def read_table(
        self, table: str, commits: list[Commit] | None = None, schema: T.StructType | None = None
    ) -> DataFrame:
        """A stored table, as written by its committed attempts."""
        commits = self.commits() if commits is None else commits
        schema = schema or TABLE_SCHEMAS[table]
        holding = [c for c in _since_snapshot(commits, table) if table in c.tables]
        paths = [self._attempt_path("tables", c.load_id, c.attempt, table) for c in holding]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_lookup(self, table: str, commits: list[Commit] | None = None) -> DataFrame:
        """A lookup table with the latest label of each id."""
        schema = T.StructType(list(TABLE_SCHEMAS[table].fields))
        key, *values = schema.fieldNames()
        stored = self.read_table(table, commits, schema.add("load_seq", T.LongType()))
        latest = F.max_by(F.struct(*values), F.coalesce("load_seq", F.lit(-1)))
        return stored.groupBy(key).agg(latest.alias("row")).select(key, "row.*")

    def read_state(self) -> WarehouseState:
        commits = self.commits()
        labels = None
        for lk in LOOKUPS:
            t = self.read_lookup(lk.table, commits)
            campaign = F.col("campaign_name") if lk.domain == "channel" else F.lit(None).cast("string")
            part = t.select(
                F.lit(lk.domain).alias("domain"),
                F.col(lk.id_column).alias("label_id"),
                F.col(lk.label_column).alias("label"),
                campaign.alias("campaign_name"),
            )
            labels = part if labels is None else labels.unionByName(part)
        return WarehouseState(
            labels=labels.select(*[f.name for f in LABELS_SCHEMA.fields]),
            customers=self.read_customers(commits),
            products=self.read_table("products", commits),
            sales=self.read_table("sales", commits),
            sale_items=self.read_table("sale_items", commits),
        )

    def read_customers(self, commits: list[Commit] | None = None) -> DataFrame:
        """Customers with each one's latest stored names and email.

        The name log holds one row per customer per load; taking the latest
        is a ``max_by`` aggregate, and the join back is on the key."""
        commits = self.commits() if commits is None else commits
        since = _since_snapshot(commits, "customers")
        base = self.read_table("customers", since)
        # a snapshot's customers have the names logged before it
        names = self.read_table("customer_names", [c for c in since if c.kind not in SNAPSHOTS])
        latest = names.groupBy("customer_id").agg(
            F.max_by(F.struct("first_name", "last_name", "email"), "load_seq").alias("_n")
        )
        merged = base.join(latest, "customer_id", "left")
        return merged.select(
            "customer_id",
            *[
                F.when(F.col("_n").isNotNull(), F.col(f"_n.{c}")).otherwise(F.col(c)).alias(c)
                for c in ("first_name", "last_name", "email")
            ],
            "gender",
            "age_range_id",
            "signup_date",
            "country_id",
        )

    def compact(self, tables: list[str] | None = None) -> Commit:
        """Write all rows of the tables (default: all eleven) as a snapshot.

        Later reads no longer list the small files of the loads before it, nor
        fold the names logged before it."""
        held = self.read_state().tables()
        chosen = {name: held[name] for name in tables or held}
        return self.write_load(
            f"compact-{new_attempt()}", self.next_seq(), "compact", chosen, row_counts=self.row_counts()
        )

    def compact_customers(self) -> Commit:
        """A snapshot of the customers alone."""
        return self.compact(["customers"])

    def read_reports(self, schema: T.StructType, kind: str, latest_of_day: bool = False) -> DataFrame:
        """The reports of all loads of one kind, or the latest of each day they load."""
        done = [c for c in self.commits() if "report" in c.tables and c.kind == kind]
        if latest_of_day:
            done = list({(c.first_day, c.last_day): c for c in done}.values())
        paths = [self._attempt_path("reports", c.load_id, c.attempt) for c in done]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # writing ------------------------------------------------------------------
    def write_tables(self, load_id: str, attempt: str, tables: dict[str, DataFrame]) -> list[str]:
        """Write table rows of one load attempt (not yet visible).

        The tables are written as concurrent Spark jobs: nothing is visible
        before the commit record, so their order does not matter here."""

        def write(table: str) -> str:
            df = tables[table]
            schema = TABLE_SCHEMAS[table]
            cols = [F.col(f.name).cast(f.dataType) for f in schema.fields]
            if "load_seq" not in schema.fieldNames():
                # rows of a snapshot come from no load of their own
                seq = F.col("load_seq") if "load_seq" in df.columns else F.lit(None)
                cols.append(seq.cast("bigint").alias("load_seq"))
            df.select(*cols).write.mode("errorifexists").parquet(
                self._attempt_path("tables", load_id, attempt, table)
            )
            return table

        return run_concurrently(write, list(tables))

    def write_load(
        self,
        load_id: str,
        seq: int,
        kind: str,
        tables: dict[str, DataFrame],
        report: DataFrame | None = None,
        days: tuple[dt.date | None, dt.date | None] = (None, None),
        row_counts: dict[str, int] | None = None,
    ) -> Commit:
        """Write one load's table rows, its report, then its commit record.
        Only the commit makes the load visible."""
        attempt = new_attempt()
        written = self.write_tables(load_id, attempt, tables)
        return self.finish_load(load_id, attempt, seq, kind, written, report, days, row_counts)

    def finish_load(
        self,
        load_id: str,
        attempt: str,
        seq: int,
        kind: str,
        written: list[str],
        report: DataFrame | None = None,
        days: tuple[dt.date | None, dt.date | None] = (None, None),
        row_counts: dict[str, int] | None = None,
    ) -> Commit:
        """Write the report of an attempt whose tables are written, then the
        commit record that makes the attempt visible (with the tables' row
        counts after the load, when the caller knows them)."""
        written = list(written)
        if report is not None:
            report.write.mode("errorifexists").parquet(self._attempt_path("reports", load_id, attempt))
            written.append("report")
        counts = {k: int(v) for k, v in row_counts.items()} if row_counts else None
        record = self.spark.createDataFrame(
            [(load_id, attempt, seq, kind, written, days[0], days[1], dt.datetime.now(dt.timezone.utc), counts)],
            COMMIT_SCHEMA,
        )
        record.coalesce(1).write.mode("errorifexists").json(self._attempt_path("commits", load_id, attempt))
        return Commit(load_id, attempt, seq, kind, tuple(written), days[0], days[1], counts)

    def row_counts(self) -> dict[str, int] | None:
        """Row counts of the tables after the latest committed load that
        recorded them (None if none did)."""
        for c in reversed(self.commits()):
            if c.row_counts:
                return dict(c.row_counts)
        return None


def new_attempt() -> str:
    """A fresh attempt id: every write goes to a folder no one wrote before.

    It begins with a letter, so that no reader takes the folder's name for a number."""
    return f"a{uuid.uuid4().hex[:12]}"


def _since_snapshot(commits: list[Commit], table: str) -> list[Commit]:
    """The commits from the latest one on that holds all rows of ``table``."""
    whole = [i for i, c in enumerate(commits) if c.kind in SNAPSHOTS and table in c.tables]
    return commits[whole[-1] :] if whole else commits
