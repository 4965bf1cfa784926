"""Corrected redeliveries of stored sale lines.

Loads keep an item's first line and ignore later ones. Corrections bring the newest
delivered quantity, price and discount into the stored line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import item_total
from tillroll.sources.extract import file_order
from tillroll.sources.store import WarehouseStore, new_attempt

CORRECTED = ("quantity", "original_price", "discount_applied")


def corrections(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Stored sale lines whose newest delivered line has other values, with both."""
    newest = delivered.groupBy("item_id").agg(F.max_by(F.struct(*CORRECTED, "source_file"), file_order()).alias("newest"))
    same = [F.col(name).eqNullSafe(F.col(f"newest.{name}")) for name in CORRECTED]
    return stored.join(newest, "item_id").where(~(same[0] & same[1] & same[2]))


def apply_corrections(store: WarehouseStore, lines: DataFrame, days: DataFrame) -> DataFrame:
    """Brings each item's newest line into the stored sale lines; returns what it changed.

    ``days`` has the status of each sale day; only lines of loaded days count. The changed
    table is written as a snapshot in one commit, so readers see all corrections or none.
    Applying them again changes nothing, and neither does loading a day again, since loads
    only add items that aren't stored.
    """
    loaded = lines.join(F.broadcast(days.where("status = 'loaded'").select("sale_day")), "sale_day", "left_semi")
    stored = store.read_table("sale_items")
    changed = corrections(stored, loaded).checkpoint(eager=True)
    if not changed.isEmpty():
        rows = stored.join(changed.select("item_id", "newest"), "item_id", "left")
        given = F.col("newest").isNotNull()
        rows = rows.withColumns({name: F.when(given, F.col(f"newest.{name}")).otherwise(F.col(name)) for name in CORRECTED})
        store.write_load(
            f"correct-{new_attempt()}", store.next_seq(), "correct", {"sale_items": rows.drop("newest")},
            row_counts=store.row_counts(),
        )
    return changed.select(
        "item_id", "sale_id", F.col("quantity").alias("old_quantity"), F.col("newest.quantity").alias("new_quantity"),
        item_total(*map(F.col, CORRECTED)).alias("old_amount"),
        item_total(*(F.col(f"newest.{name}") for name in CORRECTED)).alias("new_amount"), "newest.source_file",
    )
