"""Cheap distribution summaries: distinct-player estimates and per-minute quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candyflow.functions import candy as C
from candyflow.operators import filters, lookup
from candyflow.schema import COLORS, MINUTES_PER_DAY


def approx_distinct_users_per_city(
    events: DataFrame, homes: DataFrame, rsd: float = 0.01, broadcast: bool | None = None
) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per home city (null for unknown).

    With a broadcast dimension the lookup happens in the scan and only per-task sketches
    are shuffled. Beyond the broadcast limit, players are first reduced to one row each, so
    the join sees one row per player.
    """
    named = events.where(F.col("user").isNotNull()).select("user")
    if broadcast is None:
        broadcast = lookup.fits_broadcast(homes)
    if not broadcast:
        named = named.distinct()
    joined = lookup.with_home_city(named, homes, broadcast)
    return joined.groupBy("city").agg(F.approx_count_distinct("user", rsd).alias("users_est"))


def minute_count_quantiles(
    events: DataFrame, quantiles=(0.5, 0.95), colors=COLORS
) -> DataFrame:
    """Per colour: quantiles of its row counts over all 1,440 minutes of the day.

    A minute without rows counts as zero. Counts per (colour, minute) form at most 1,440
    values per colour, a bound fixed by the clock, so each colour's counts are gathered into
    one sorted array, padded with zeros, and read at rank ``ceil(q * 1440)``; the result is
    exact.
    """
    per_minute = (
        filters.filter_candy(events, colors, filters.ANY)
        .groupBy(C.color().alias("color"), C.minute_of_day().alias("minute"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    gathered = per_minute.groupBy("color").agg(F.collect_list("c").alias("_c"))
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(MINUTES_PER_DAY) - F.size("_c"))
    full = F.array_sort(F.concat(zeros, F.col("_c")))
    out = gathered.select("color", full.alias("_all"))
    names = [f"p{round(q * 100)}" for q in quantiles]
    ranks = [max(1, math.ceil(q * MINUTES_PER_DAY)) for q in quantiles]
    return out.select("color", *[F.element_at("_all", r).alias(n) for r, n in zip(ranks, names)])
