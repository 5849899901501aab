"""Grouped counts over crush events.

Every count aggregates map-side first (partial ``HashAggregate``), so a hot key such as one very
active player is combined inside each task before the shuffle and cannot overload a reducer.
Per-city questions count per player before joining the player dimension: the join then
sees one row per player, never one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candyflow.functions import candy as C
from candyflow.operators import filters, lookup
from candyflow.schema import COLORS

def n_rows():
    """Row count of each group, named ``n``."""
    return F.count(F.lit(1)).alias("n")


def _total(df: DataFrame) -> DataFrame:
    """One row ``n``: the row count, 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def count_red_striped(events: DataFrame) -> DataFrame:
    """Number of RED events with HSTRIPES or VSTRIPES decoration."""
    return _total(filters.filter_candy(events, ("RED",), ("HSTRIPES", "VSTRIPES")))


def count_wrapped_in_range(events: DataFrame, lo="12:00", hi="13:00") -> DataFrame:
    """Number of WRAPPED events with ``lo < time_us < hi``."""
    kept = filters.filter_time_of_day(filters.filter_candy(events, filters.ANY, ("WRAPPED",)), lo, hi)
    return _total(kept)


def count_by_color(events: DataFrame) -> DataFrame:
    """Events per stored colour value; null candy or colour is the null group."""
    return events.groupBy(C.color().alias("color")).agg(n_rows())


def count_blue_by_deco(events: DataFrame, color: str = "BLUE") -> DataFrame:
    """Events of one colour per stored decoration value."""
    return filters.filter_candy(events, (color,), filters.ANY).groupBy(C.deco().alias("deco")).agg(n_rows())


def count_by_candy(events: DataFrame) -> DataFrame:
    """Events per stored (colour, decoration) pair."""
    return events.groupBy(C.color().alias("color"), C.deco().alias("deco")).agg(n_rows())


def count_by_user(events: DataFrame) -> DataFrame:
    """Events per handle as stored; null users form one group."""
    return events.groupBy("user").agg(n_rows())


def count_by_city(events: DataFrame, homes: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Events per home city; null, unknown or city-less players form the null group."""
    per_user = count_by_user(events)
    joined = lookup.with_home_city(per_user, homes, broadcast)
    return joined.groupBy("city").agg(F.sum("n").alias("n"))


def count_by_known_city(events: DataFrame, homes: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Events per non-null home city of players found in the dimension."""
    per_user = count_by_user(events).where(F.col("user").isNotNull())
    joined = lookup.known_city_rows(per_user, homes, broadcast)
    return joined.groupBy("city").agg(F.sum("n").alias("n"))


def city_counts_with_join(events: DataFrame, homes: DataFrame, strategy: str) -> DataFrame:
    """``count_by_known_city`` with the join strategy fixed: ``"merge"`` (shuffle sort-merge)
    or ``"broadcast"``.

    Events are counted per player first, so the join meets one row per player; with
    ``"broadcast"`` the dimension is size-checked and falls back to the merge join when it
    is too large.
    """
    per_user = count_by_user(events).where(F.col("user").isNotNull())
    dim = homes.where(F.col("city").isNotNull()).select("user", "city")
    if strategy == "broadcast":
        dim = lookup.sized(dim)
    elif strategy == "merge":
        dim = dim.hint("merge")
    else:
        raise ValueError("strategy must be 'merge' or 'broadcast'")
    return per_user.join(dim, "user", "inner").groupBy("city").agg(F.sum("n").alias("n"))


def city_colors_in_range(
    events: DataFrame, homes: DataFrame, city: str = "Velmora", lo="14:00", hi="15:00",
    broadcast: bool | None = None,
) -> DataFrame:
    """Per stored colour, events of ``city``'s residents with ``lo < time_us < hi``."""
    in_range = filters.filter_time_of_day(events, lo, hi)
    per_user = in_range.groupBy("user", C.color().alias("color")).agg(n_rows())
    residents = lookup.in_home_city(per_user, homes, city, broadcast)
    return residents.groupBy("color").agg(F.sum("n").alias("n"))


def avg_per_minute(events: DataFrame, color: str = "BLUE") -> DataFrame:
    """``events``, occupied ``minutes`` and their ratio ``avg`` for one colour.

    Two-level aggregation: rows per minute (combined map-side), then one global row. The
    denominator counts only minutes that hold the colour; with none, ``avg`` is null.
    """
    per_minute = (
        filters.filter_candy(events, (color,), filters.ANY)
        .groupBy(C.minute_of_day().alias("minute"))
        .agg(n_rows())
    )
    return per_minute.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("events"),
        F.count(F.lit(1)).alias("minutes"),
    ).withColumn("avg", F.try_divide(F.col("events").cast("double"), F.col("minutes")))


def avg_per_minute_by_color(events: DataFrame) -> DataFrame:
    """``avg_per_minute`` for each exact colour that occurs."""
    per_minute = (
        filters.filter_candy(events, COLORS, filters.ANY)
        .groupBy(C.color().alias("color"), C.minute_of_day().alias("minute"))
        .agg(n_rows())
    )
    return per_minute.groupBy("color").agg(
        F.sum("n").cast("long").alias("events"), F.count(F.lit(1)).alias("minutes")
    ).withColumn("avg", F.col("events").cast("double") / F.col("minutes"))


def _deco_counts(events: DataFrame) -> DataFrame:
    """Per non-null user: ``h`` HSTRIPES rows and ``w`` WRAPPED rows (VSTRIPES ignored)."""
    return (
        events.where(F.col("user").isNotNull() & C.deco().isin("HSTRIPES", "WRAPPED"))
        .groupBy("user")
        .agg(
            F.count_if(C.deco() == "HSTRIPES").alias("h"),
            F.count_if(C.deco() == "WRAPPED").alias("w"),
        )
    )


def deco_surplus_per_user(events: DataFrame) -> DataFrame:
    """Per user with at least one WRAPPED and more HSTRIPES: ``surplus = h - w``.

    One aggregation, no join: both counts come from conditional counts in the same pass.
    """
    counts = _deco_counts(events)
    return counts.where((F.col("w") > 0) & (F.col("h") > F.col("w"))).select(
        "user", (F.col("h") - F.col("w")).alias("surplus")
    )


def deco_surplus_by_join(events: DataFrame) -> DataFrame:
    """The same answer as ``deco_surplus_per_user`` from two counts and an inner join.

    Kept as the formulation that joins two per-user counts; the inner join is what drops
    players without WRAPPED rows. It shuffles twice, so prefer ``deco_surplus_per_user``.
    """
    named = events.where(F.col("user").isNotNull())
    h = filters.filter_candy(named, filters.ANY, ("HSTRIPES",)).groupBy("user").agg(F.count(F.lit(1)).alias("h"))
    w = filters.filter_candy(named, filters.ANY, ("WRAPPED",)).groupBy("user").agg(F.count(F.lit(1)).alias("w"))
    return h.join(w, "user", "inner").where(F.col("h") > F.col("w")).select(
        "user", (F.col("h") - F.col("w")).alias("surplus")
    )


def deco_surplus_by_city(events: DataFrame, homes: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Per home city (null for unknown): qualifying players and their summed surplus."""
    surplus = deco_surplus_per_user(events)
    joined = lookup.with_home_city(surplus, homes, broadcast)
    return joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("users"), F.sum("surplus").cast("long").alias("surplus")
    )


def daily_city_color_counts(events: DataFrame, homes: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Rows per (UTC day, home city, stored colour); null ts rows are left out."""
    per_user = (
        events.where(F.col("ts").isNotNull())
        .groupBy(C.utc_day().alias("day"), "user", C.color().alias("color"))
        .agg(n_rows())
    )
    joined = lookup.with_home_city(per_user, homes, broadcast)
    return joined.groupBy("day", "city", "color").agg(F.sum("n").alias("n"))


def hourly_active_users(events: DataFrame, homes: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Distinct players and events per (UTC hour, home city).

    Counting per (hour, player) first makes each player one row per hour, so the distinct
    count is a plain count and no distinct-aggregation expansion is needed.
    """
    per_user = (
        events.where(F.col("ts").isNotNull() & F.col("user").isNotNull())
        .groupBy(C.utc_hour().alias("hour"), "user")
        .agg(n_rows())
    )
    joined = lookup.with_home_city(per_user, homes, broadcast)
    return joined.groupBy("hour", "city").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").alias("events")
    )


def top_users_per_city(
    events: DataFrame, homes: DataFrame, k: int = 10, broadcast: bool | None = None
) -> DataFrame:
    """The ``k`` players with most events per home city, ties by handle in byte order.

    The rank filter lets Spark insert a partial per-task top-k (``WindowGroupLimit``)
    before the shuffle, so even the largest city sends only ``k`` rows per task.
    """
    per_user = count_by_user(events).where(F.col("user").isNotNull())
    joined = lookup.known_city_rows(per_user, homes, broadcast)
    w = Window.partitionBy("city").orderBy(F.col("n").desc(), F.col("user").asc())
    return (
        joined.withColumn("user_rank", F.row_number().over(w))
        .where(F.col("user_rank") <= k)
        .select("city", F.col("user_rank").cast("int"), "user", "n")
    )
