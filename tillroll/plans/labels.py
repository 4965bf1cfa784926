"""Upkeep of the stored lookups: merging labels that are variants of one another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import fold
from tillroll.model import LOOKUP_BY_DOMAIN, LOOKUPS
from tillroll.sources.store import WarehouseStore, new_attempt

#: The tables that point at labels, and the domains they point at.
POINTING = {
    "customers": ("age_range", "country"),
    "products": ("category", "brand", "color", "size"),
    "sales": ("channel",),
}


def label_moves(labels: DataFrame) -> DataFrame:
    """Labels to remove, each with the one that stays in its place.

    Labels of a domain that are equal after trimming and lower-casing are variants; the one
    with the lowest id stays."""
    named = labels.where("label is not null").withColumn("folded", fold(F.col("label")))
    kept = named.groupBy("domain", "folded").agg(F.min(F.struct("label_id", "label")).alias("kept"))
    return named.join(kept, ["domain", "folded"]).where("label_id <> kept.label_id").select(
        "domain", "label_id", "label", F.col("kept.label_id").alias("kept_id"), F.col("kept.label").alias("kept_label")
    )


def merge_labels(store: WarehouseStore) -> DataFrame:
    """Removes label variants and points the rows that hold them at the label kept.

    The changed lookups and the customers, products and sales that point at a removed label
    are written as snapshots in one commit, so readers see all of it or nothing. Returns one
    row per removed label with the number of rows moved; merging again removes nothing.
    """
    state = store.read_state()
    moves = label_moves(state.labels).checkpoint(eager=True)
    removed = {row["domain"]: row["n"] for row in moves.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).collect()}
    held, changed, moved = state.tables(), {}, None
    for table, domains in POINTING.items():
        rows = held[table]
        for domain in filter(removed.__contains__, domains):
            column = LOOKUP_BY_DOMAIN[domain].id_column
            of_domain = moves.where(F.col("domain") == domain).select(F.col("label_id").alias(column), "kept_id")
            counts = held[table].join(of_domain, column).groupBy(F.col(column).alias("label_id")).agg(
                F.count(F.lit(1)).alias("rows_moved")
            ).withColumn("domain", F.lit(domain))
            moved = counts if moved is None else moved.unionByName(counts)
            rows = rows.join(of_domain, column, "left").withColumn(column, F.coalesce("kept_id", column)).drop("kept_id")
            changed[table] = rows
    if not removed:
        return moves.withColumn("rows_moved", F.lit(0).cast("bigint"))
    report = moves.join(moved, ["domain", "label_id"], "left").fillna(0, "rows_moved").checkpoint(eager=True)
    for lookup in LOOKUPS:
        if lookup.domain in removed:
            gone = moves.where(F.col("domain") == lookup.domain).select(F.col("label_id").alias(lookup.id_column))
            changed[lookup.table] = held[lookup.table].join(gone, lookup.id_column, "left_anti")
    counts = store.row_counts()
    if counts:
        counts |= {LOOKUP_BY_DOMAIN[domain].table: counts[LOOKUP_BY_DOMAIN[domain].table] - n for domain, n in removed.items()}
    store.write_load(f"merge-{new_attempt()}", store.next_seq(), "merge", changed, row_counts=counts)
    return report
