"""Audits of delivered extracts: repeated, late and conflicting deliveries.

These reports explain what the warehouse's merge rules will decide: which
copy of an item wins, which campaign a channel keeps, which email a
customer ends with, and which stored derived fields disagree with the
values recomputed from the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import delivery_day, parse_compact_date
from tillroll.functions.measures import discounted_flag
from tillroll.functions.text import fold
from tillroll.model import LOOKUPS, ORDER_COLUMNS, SOURCE_COLUMNS
from tillroll.operators.ordering import keep_first
from tillroll.operators.rules import label_rows
from tillroll.sources.extract import file_order


def file_manifest(src: DataFrame) -> DataFrame:
    """One row per delivered file: arrival, line counts, repeats and the
    sale days it covers."""
    return src.groupBy("source_file").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.max("line_no").alias("max_line_no"),
        F.count_distinct("item_id").alias("distinct_items"),
        F.min("sale_day").alias("first_day"),
        F.max("sale_day").alias("last_day"),
    )


def late_arrivals(src: DataFrame) -> DataFrame:
    """Per sale day: lines, lines delivered after the day, largest delay."""
    delay = F.date_diff(delivery_day(F.col("source_file")), F.col("sale_day"))
    return (
        src.where(F.col("sale_day").isNotNull())
        .select("sale_day", delay.alias("delay"))
        .groupBy("sale_day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("delay") > 0).alias("late_lines"),
            F.greatest(F.coalesce(F.max("delay"), F.lit(0)), F.lit(0)).cast("int").alias("max_delay_days"),
        )
    )


def duplicate_deliveries(src: DataFrame) -> DataFrame:
    """Items delivered more than once, with the columns whose values differ
    among the copies (NULL equal to NULL).

    A column differs when its minimum and maximum differ or when it is NULL
    on some copies only; both need just min, max and count per item, so the
    aggregate combines map-side.
    """
    cols = [c for c in SOURCE_COLUMNS if c != "item_id"]
    # Most items are delivered once: find the repeated ones with a narrow
    # count first, and run the wide per-column aggregate on their rows only.
    repeated = (
        src.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("item_id")
    )
    rows = src.join(repeated, "item_id", "left_semi")
    aggs = [F.count(F.lit(1)).alias("deliveries"), F.count_distinct("source_file").alias("files")]
    for c in cols:
        aggs += [F.min(c).alias(f"mn_{c}"), F.max(c).alias(f"mx_{c}"), F.count(c).alias(f"nn_{c}")]
    per_item = rows.groupBy("item_id").agg(*aggs)
    changed = [
        F.when(
            (F.col(f"mn_{c}") != F.col(f"mx_{c}"))
            | ((F.col(f"nn_{c}") > 0) & (F.col(f"nn_{c}") < F.col("deliveries"))),
            F.lit(c),
        )
        for c in sorted(cols)
    ]
    arr = F.filter(F.array(*changed), lambda x: x.isNotNull())
    return per_item.select(
        "item_id", "deliveries", "files", arr.alias("changed_columns")
    ).withColumn("identical", F.size("changed_columns") == 0)


def sale_header_conflicts(src: DataFrame) -> DataFrame:
    """Sales whose lines disagree on sale day, customer or channel."""
    counted = src.where(F.col("sale_id").isNotNull()).groupBy("sale_id").agg(
        F.count_distinct("sale_day").cast("int").alias("days"),
        F.count_distinct("customer_id").cast("int").alias("customers"),
        F.count_distinct("channel").cast("int").alias("channels"),
        F.min("sale_day").alias("first_day"),
        F.max("sale_day").alias("last_day"),
    )
    return counted.where(F.greatest("days", "customers", "channels") > 1)


def channel_campaign_conflicts(src: DataFrame) -> DataFrame:
    """Channels carrying two or more distinct campaigns."""
    per_pair = (
        src.where(F.col("channel").isNotNull())
        .groupBy("channel", "channel_campaigns")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_channel = per_pair.groupBy("channel").agg(
        F.array_sort(F.collect_list("channel_campaigns")).alias("campaigns"),
        F.sum("n").cast("bigint").alias("lines"),
    )
    return per_channel.where(F.size("campaigns") >= 2)


def email_changes(src: DataFrame) -> DataFrame:
    """Customers whose email differs between lines: exact and folded
    distinct counts, first and last non-null email in file order."""
    per_customer = src.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("email").alias("emails"),
        F.count_distinct(fold(F.col("email"))).alias("folded_emails"),
        F.min_by("email", F.when(F.col("email").isNotNull(), file_order())).alias("first_email"),
        F.max_by("email", F.when(F.col("email").isNotNull(), file_order())).alias("last_email"),
    )
    return per_customer.where(F.col("emails") >= 2).select(
        "customer_id", "emails", "folded_emails", "first_email", "last_email", "lines"
    )


def label_variants(src: DataFrame) -> DataFrame:
    """Label values that differ only by case or surrounding white space."""
    entries = [F.struct(F.lit(lk.source).alias("column_name"), F.col(lk.source).alias("value")) for lk in LOOKUPS]
    long = src.select(F.explode(F.array(*entries)).alias("u")).select("u.*").where(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_fold = per_value.groupBy("column_name", fold(F.col("value")).alias("folded")).agg(
        F.array_sort(F.collect_list("value")).alias("variants"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return per_fold.where(F.size("variants") >= 2)


def derived_field_audit(src: DataFrame) -> DataFrame:
    """How often the stored derived fields disagree with recomputed values,
    over the first delivery of each item."""
    firsts = keep_first(
        src,
        ["item_id"],
        [file_order()],
        [*ORDER_COLUMNS, "sale_id", "quantity", "original_price", "discount_applied", "unit_price",
         "item_total", "total_amount", "discount_percent", "discounted"],
    )
    p, d, q = F.col("original_price"), F.col("discount_applied"), F.col("quantity")
    unit = p - d
    total = q * unit
    # Whole percent rounded half up, in integer cents so that no
    # intermediate decimal rounding can move a tie.
    dc, pc = (d * 100).cast("long"), (p * 100).cast("long")
    num, den = dc * 200 + pc, F.nullif(pc * 2, F.lit(0).cast("long"))
    whole_pct = ((num - F.pmod(num, den)) / den).cast("long")
    pct_text = F.concat(whole_pct.cast("string"), F.lit("%"))
    checks = {
        "unit_price": (unit, F.col("unit_price")),
        "item_total": (total, F.col("item_total")),
        "discounted": (F.coalesce(discounted_flag(d), F.lit(0)), F.col("discounted")),
        "discount_percent": (F.when(p != 0, pct_text), F.col("discount_percent")),
    }
    aggs = []
    for name, (mine, theirs) in checks.items():
        both = mine.isNotNull() & theirs.isNotNull()
        aggs += [F.count_if(both).alias(f"c_{name}"), F.count_if(both & (mine != theirs)).alias(f"m_{name}")]
    line_part = firsts.agg(*aggs)

    per_sale = firsts.groupBy("sale_id").agg(
        F.sum(total).alias("recomputed"),
        F.min_by("total_amount", file_order()).alias("stored"),
    )
    both = F.col("recomputed").isNotNull() & F.col("stored").isNotNull()
    sale_part = per_sale.agg(
        F.count_if(both).alias("c_total_amount"),
        F.count_if(both & (F.col("recomputed") != F.col("stored"))).alias("m_total_amount"),
    )
    line_rows = line_part.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("field"),
                        F.col(f"c_{f}").alias("checked"),
                        F.col(f"m_{f}").alias("mismatches"),
                    )
                    for f in checks
                ]
            )
        ).alias("r")
    ).select("r.*")
    sale_rows = sale_part.select(
        F.lit("total_amount").alias("field"),
        F.col("c_total_amount").alias("checked"),
        F.col("m_total_amount").alias("mismatches"),
    )
    return line_rows.unionByName(sale_rows)


def days_to_reload(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Sale days whose latest requested load came before some of their lines, or never.

    A request counts if its date is eight digits that form a real day. ``missed_items`` are
    those whose lines of the day were all missed.
    """
    asked = requests.select(parse_compact_date(F.col("ingestion_date")).alias("sale_day"), "requested_at")
    asked = asked.where("sale_day is not null").groupBy("sale_day").agg(F.max("requested_at").alias("last_requested_at"))
    once = lines.where("sale_day is not null").select("sale_day", "source_file", "line_no", "item_id", "loaded_at")
    once = once.dropDuplicates(["source_file", "line_no"]).join(F.broadcast(asked), "sale_day", "left")
    missed = F.col("last_requested_at").isNull() | (F.col("loaded_at") > F.col("last_requested_at"))
    items = once.groupBy("sale_day", "item_id").agg(
        F.max("last_requested_at").alias("last_requested_at"), F.count(F.lit(1)).alias("lines"),
        F.count_if(missed).alias("missed"),
    )
    return items.groupBy("sale_day").agg(
        F.max("last_requested_at").alias("last_requested_at"), F.sum("lines").alias("lines"),
        F.sum("missed").alias("missed_lines"), F.count_if(F.col("missed") == F.col("lines")).alias("missed_items"),
    ).where("missed_lines > 0")


#: Edits within which the nearest label is found by a part that both labels share.
NEAR_EDITS = 2
#: Stored labels that a label far from all of them is compared with at a time.
LABEL_BLOCK = 1000


def _near_labels(unknown: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """Pairs of labels at most ``edits`` edits apart, with their distance.

    Cut a stored label into one part more than there are edits: one part at least stays
    whole, and moves by at most that many places. So only labels that share such a part are
    compared.
    """
    parts = F.sequence(F.lit(0), F.lit(edits))
    stored = known.select("column_name", "nearest", F.char_length("nearest").alias("size"), F.explode(parts).alias("part"))
    begin, end = (F.expr(f"cast(floor(size * (part + {k}) / {edits + 1}) as int)") for k in (0, 1))
    stored = stored.withColumn("piece", F.substring("nearest", begin + 1, end - begin))
    length = F.char_length("label")
    asked = unknown.select(
        "column_name", "label", F.explode(F.sequence(F.greatest(length - edits, F.lit(0)), length + edits)).alias("size")
    )
    asked = asked.select("*", F.explode(parts).alias("part"))
    asked = asked.select("*", F.explode(F.sequence(F.greatest(begin - edits, F.lit(0)), begin + edits)).alias("at"))
    asked = asked.withColumn("piece", F.substring("label", F.col("at") + 1, end - begin)).drop("at").distinct()
    pairs = asked.join(stored, ["column_name", "size", "part", "piece"]).select("column_name", "label", "nearest").distinct()
    return pairs.withColumn("distance", F.levenshtein("label", "nearest")).where(F.col("distance") <= edits)


def unlisted_labels(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Labels that the stored lookups don't hold, each with the stored one it resembles most.

    Labels compare as exact text. The nearest one has the fewest edits (characters to insert,
    delete or replace), the first in code point order among equals. Labels close to a
    stored one are found through a shared part; the few others are compared with the
    lookup's labels block by block.
    """
    known = known.where("label is not null").select(F.col("domain").alias("column_name"), F.col("label").alias("nearest")).distinct()
    counts = label_rows(lines).where("label is not null").groupBy(F.col("domain").alias("column_name"), "label").agg(
        F.count(F.lit(1)).alias("lines")
    )
    listed = known.withColumnRenamed("nearest", "label")
    unknown = counts.join(listed, ["column_name", "label"], "left_anti").checkpoint(eager=True)
    best = F.min(F.struct("distance", "nearest")).alias("best")
    near = _near_labels(unknown, known, NEAR_EDITS).groupBy("column_name", "label").agg(best).checkpoint(eager=True)

    numbered = known.groupBy("column_name").agg(F.ceil(F.count(F.lit(1)) / LABEL_BLOCK).alias("blocks"))
    blocks = known.join(numbered, "column_name").groupBy(
        "column_name", F.pmod(F.xxhash64("nearest"), "blocks").alias("block")
    ).agg(F.collect_list("nearest").alias("held"))
    far = unknown.join(near, ["column_name", "label"], "left_anti").join(blocks, "column_name")
    closest = F.array_min(F.transform("held", lambda name: F.struct(
        F.levenshtein("label", name).alias("distance"), name.alias("nearest")
    )))
    far = far.select("column_name", "label", closest.alias("closest")).groupBy("column_name", "label").agg(F.min("closest").alias("best"))
    return unknown.join(near.unionByName(far), ["column_name", "label"], "left").select(
        "column_name", "label", "lines", "best.nearest", "best.distance"
    )
