"""Column expressions over crush events. All are built-in Spark expressions (codegen-able)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from candyflow.schema import (
    COLORS,
    DECOS,
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
)


def color() -> Column:
    """The crushed candy's colour; null when the candy is null."""
    return F.col("candy.color")


def deco() -> Column:
    """The crushed candy's decoration; null when the candy is null."""
    return F.col("candy.deco")


def time_of_day_us(hour: int, minute: int = 0, second: int = 0) -> int:
    """Microseconds since midnight of a wall-clock time."""
    return ((hour * 60 + minute) * 60 + second) * MICROS_PER_SECOND


def as_time_of_day_us(value) -> int:
    """Accepts microseconds, an ``(h, m[, s])`` tuple, a ``datetime.time`` or ``"HH:MM[:SS]"``."""
    if isinstance(value, int):
        return value
    if isinstance(value, _dt.time):
        return time_of_day_us(value.hour, value.minute, value.second) + value.microsecond
    if isinstance(value, str):
        parts = [int(p) for p in value.split(":")]
        return time_of_day_us(*parts)
    return time_of_day_us(*value)


def minute_of_day(time_us: Column | str = "time_us") -> Column:
    """Minute of the day, 0 to 1439; seconds are dropped."""
    c = F.col(time_us) if isinstance(time_us, str) else time_us
    return F.floor(c / F.lit(MICROS_PER_MINUTE)).cast("long")


def candy_label() -> Column:
    """``COLOR/DECO`` text, null when candy, colour or decoration is null."""
    return F.concat(color(), F.lit("/"), deco())


def _rank(value: Column, domain: tuple[str, ...]) -> Column:
    pos = F.array_position(F.array(*[F.lit(v) for v in domain]), value).cast("int")
    return F.when(pos > 0, pos)


def color_rank() -> Column:
    """1 to 6 for the exact colours in declaration order, null for anything else."""
    return _rank(color(), COLORS)


def deco_rank() -> Column:
    """1 to 4 for the exact decorations in declaration order, null for anything else."""
    return _rank(deco(), DECOS)


def utc_day(ts: Column | str = "ts") -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str = "ts") -> Column:
    """Timestamp truncated to its UTC hour, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def time_of_day_of(ts: Column | str) -> Column:
    """Microseconds since UTC midnight of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.unix_micros(c), F.lit(MICROS_PER_DAY))


def event_time(day: _dt.date | str = "1970-01-01") -> Column:
    """``ts`` when present, else the UTC midnight of ``day`` plus ``time_us`` microseconds."""
    d = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    day_start_us = (d - _dt.date(1970, 1, 1)).days * MICROS_PER_DAY
    return F.coalesce(F.col("ts"), F.timestamp_micros(F.lit(day_start_us) + F.col("time_us")))
