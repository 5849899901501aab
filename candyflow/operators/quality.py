"""Data-quality jobs over delivered crush events: redeliveries, unknown players, late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candyflow.operators import lookup
from candyflow.schema import CRUSH_COLUMNS, MICROS_PER_SECOND


def dedupe_crush_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the delivery with the smallest ``batch_id``.

    A single aggregation by ``event_id``: ``min_by`` keeps the whole earliest row and is
    combined map-side, so a redelivery storm of one id is reduced inside each task.
    """
    others = [c for c in CRUSH_COLUMNS if c not in ("event_id", "batch_id")]
    first = events.groupBy("event_id").agg(
        F.min_by(F.struct(*others), F.col("batch_id")).alias("_row"),
        F.min("batch_id").alias("batch_id"),
    )
    return first.select("event_id", *[F.col(f"_row.{c}").alias(c) for c in others], "batch_id")


def duplicate_delivery_report(events: DataFrame) -> DataFrame:
    """Per ``event_id`` delivered more than once: copies, distinct batches, first and last."""
    # Counting per (event_id, batch_id) first turns the distinct count into a plain count.
    per_batch = events.groupBy("event_id", "batch_id").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_batch.groupBy("event_id")
        .agg(
            F.sum("c").cast("long").alias("copies"),
            F.count(F.lit(1)).alias("batches"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        .where(F.col("copies") > 1)
    )


def unknown_user_report(events: DataFrame, homes: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Non-null handles missing from the dimension, with counts, time range and a trim hint."""
    per_user = (
        events.where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    known = lookup.sized(homes.select("user").where(F.col("user").isNotNull()), broadcast)
    unknown = per_user.join(known, "user", "left_anti")
    trimmed = known.select(F.col("user").alias("_trimmed"), F.lit(True).alias("_hit"))
    return (
        unknown.join(trimmed, F.trim(unknown["user"]) == trimmed["_trimmed"], "left")
        .select("user", "n", "first_ts", "last_ts", F.coalesce("_hit", F.lit(False)).alias("known_after_trim"))
    )


def batch_watermarks(events: DataFrame, delay_seconds: int = 30) -> DataFrame:
    """Per arrival batch: ``wm_us``, the largest non-null ts of earlier batches minus the delay.

    The per-batch maxima form a table with one row per arrival batch (a few hundred per
    day), and the running maximum over it runs in a single window partition of that table.
    """
    per_batch = events.groupBy("batch_id").agg(F.max(F.unix_micros("ts")).alias("_max_us"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        "batch_id",
        (F.max("_max_us").over(earlier) - F.lit(delay_seconds * MICROS_PER_SECOND)).alias("wm_us"),
    )


def late_row_audit(
    events: DataFrame, delay_seconds: int = 30, broadcast: bool | None = None
) -> DataFrame:
    """Per arrival batch: rows, rows without ts, rows behind the watermark and the worst lag.

    The watermark table has one row per arrival batch; it is cached, size-checked and then
    broadcast into the event scan, so the events are scanned twice (once for the table) and
    never shuffled, only per-batch partial counts.
    """
    marks = batch_watermarks(events, delay_seconds).cache()
    rows = events.select("batch_id", F.unix_micros("ts").alias("ts_us"))
    joined = rows.join(lookup.sized(marks, broadcast), "batch_id", "left")
    late = F.col("ts_us").isNotNull() & F.col("wm_us").isNotNull() & (F.col("ts_us") < F.col("wm_us"))
    lag = F.floor((F.col("wm_us") - F.col("ts_us")) / F.lit(MICROS_PER_SECOND))
    return joined.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ts_us").isNull()).alias("null_ts"),
        F.count_if(late).alias("late"),
        F.max(F.when(late, lag)).cast("long").alias("max_lag_s"),
    )
