"""Joins of events with the player dimension (user -> home city).

The dimension has one row per player. It is broadcast only after a bounded check proves it
small (at most ``max_rows`` rows and ``max_bytes`` bytes of handle and city text); beyond that
the join is a shuffle join, and adaptive execution splits a skewed hot player's partition.
Aggregating jobs count per player before the join, so only one row per player meets the
dimension whatever the event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Limits for broadcasting a dimension. The built hash relation takes about two to three times
# the string bytes on every executor, so 128 MB of text stays well within executor memory.
DEFAULT_MAX_ROWS = 1_000_000
DEFAULT_MAX_BYTES = 128 * 1024 * 1024

# A dimension that is too large to broadcast to a stream is kept in this many copies, told apart by
# a column, so that the events of one player are spread over as many tasks.
SALTS, SALT = 16, "_salt"


def fits_broadcast(
    dim: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, max_bytes: int = DEFAULT_MAX_BYTES
) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows and ``max_bytes`` bytes of strings.

    One aggregation over the dimension, combined in every task (no row is gathered in one
    place); it costs a scan of the dimension's columns, never of the events.
    """
    size = F.lit(0)
    for name, dtype in dim.dtypes:
        if dtype == "string":
            size = size + F.coalesce(F.octet_length(F.col(name)), F.lit(0))
        else:
            size = size + F.lit(8)
    row = dim.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).first()
    return row["n"] <= max_rows and (row["b"] or 0) <= max_bytes


def sized(dim: DataFrame, broadcast: bool | None = None, **limits) -> DataFrame:
    """``dim`` with a broadcast hint when allowed: ``broadcast=None`` checks the size."""
    if broadcast is None:
        broadcast = fits_broadcast(dim, **limits)
    return F.broadcast(dim) if broadcast else dim


def with_home_city(
    events: DataFrame, homes: DataFrame, broadcast: bool | None = None, city_col: str = "city"
) -> DataFrame:
    """All event columns plus the home city of the byte-equal user; null when unknown.

    A left join keeps every event row (repeats included); null users never match. With copies of
    the dimension from ``pinned``, every event meets one of them, chosen by a hash of the event.
    """
    dim = homes.select(F.col("user").alias("_home_user"), F.col("city").alias(city_col), *([SALT] if SALT in homes.columns else []))
    if SALT in homes.columns:
        salt = F.pmod(F.xxhash64(*events.columns), F.lit(SALTS)).cast("int")
        salted = events.withColumn("_event_salt", salt)
        met = (salted["user"] == dim["_home_user"]) & (salted["_event_salt"] == dim[SALT])
        return salted.join(dim, met, "left").drop("_home_user", SALT, "_event_salt")
    dim = sized(dim, broadcast)
    return events.join(dim, events["user"] == dim["_home_user"], "left").drop("_home_user")


def known_city_rows(
    per_user: DataFrame, homes: DataFrame, broadcast: bool | None = None
) -> DataFrame:
    """Inner join on ``user`` that keeps rows of players with a non-null home city."""
    dim = homes.where(F.col("city").isNotNull()).select("user", "city")
    return per_user.join(sized(dim, broadcast), "user", "inner")


def in_home_city(
    events: DataFrame, homes: DataFrame, city: str, broadcast: bool | None = None
) -> DataFrame:
    """Events of players whose home city equals ``city`` exactly (left semi join)."""
    dim = homes.where(F.col("city") == F.lit(city)).select("user")
    return events.join(sized(dim, broadcast), "user", "left_semi").select(*events.columns)


def pinned(dim: DataFrame, key: str = "user", broadcast: bool | None = None) -> DataFrame:
    """A fixed dimension cached for a stream-static join.

    A streaming query plans its static side again in every micro-batch; with the dimension
    cached, each batch joins the cached rows instead of re-reading the table's files. A
    dimension too large to broadcast is cached in ``SALTS`` copies, partitioned by ``key`` and
    copy: each micro-batch shuffles only its own rows, and those of a very active player, or
    without a player, go to many tasks. Streams need this, as adaptive execution does not split
    their partitions. Such a table serves ``with_home_city`` only.
    """
    if broadcast is None:
        broadcast = fits_broadcast(dim)
    if broadcast:
        return dim.cache()
    copies = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    return dim.withColumn(SALT, copies).repartition(key, SALT).cache()
