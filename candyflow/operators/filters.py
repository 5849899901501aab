"""Row filters over crush events. They keep every column and every repeated row.

Conditions are plain column predicates, so on a Parquet read Catalyst pushes them into the
scan (nested candy fields included) and prunes row groups by their statistics.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candyflow.functions import candy as C

ANY = "any"


def _in_set(col, values) -> F.Column | None:
    if values == ANY or values is None:
        return None
    values = [values] if isinstance(values, str) else list(values)
    return col.isin(values)


def candy_condition(colors: Iterable[str] | str = ("RED",), decos: Iterable[str] | str = ANY):
    """Predicate: colour in ``colors`` and decoration in ``decos``; ``"any"`` keeps all."""
    conds = [c for c in (_in_set(C.color(), colors), _in_set(C.deco(), decos)) if c is not None]
    if not conds:
        return F.lit(True)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    # A comparison with null is null, which a filter treats as false: null candies and
    # fields fall out of every set. A plain predicate is pushed into the Parquet scan.
    return cond


def filter_candy(
    events: DataFrame,
    colors: Iterable[str] | str = ("RED",),
    decos: Iterable[str] | str = ("HSTRIPES", "VSTRIPES"),
) -> DataFrame:
    """Events whose colour is in ``colors`` and decoration in ``decos``, compared exactly."""
    return events.where(candy_condition(colors, decos))


def time_between_condition(lo="12:00", hi="13:00"):
    """Predicate ``lo < time_us < hi``: both bounds excluded."""
    lo_us, hi_us = C.as_time_of_day_us(lo), C.as_time_of_day_us(hi)
    return (F.col("time_us") > F.lit(lo_us)) & (F.col("time_us") < F.lit(hi_us))


def filter_time_of_day(events: DataFrame, lo="12:00", hi="13:00") -> DataFrame:
    """Events whose time of day lies strictly between ``lo`` and ``hi``."""
    return events.where(time_between_condition(lo, hi))


def filter_user(events: DataFrame, user: str) -> DataFrame:
    """Events of one handle, compared byte for byte; null users never match."""
    return events.where(F.col("user") == F.lit(user))


def busiest_user(events: DataFrame):
    """The non-null handle with the most rows; ties go to the smallest in byte order.

    One aggregation per player (combined map-side), then a top-1 taken per partition and
    merged; nothing but the winning handle reaches the driver. Spark orders strings by their
    UTF-8 bytes.
    """
    per_user = events.where(F.col("user").isNotNull()).groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    row = per_user.orderBy(F.col("n").desc(), F.col("user").asc()).limit(1).first()
    return None if row is None else row["user"]
