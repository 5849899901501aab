"""Batch jobs over the tables of one folder. Each takes ``(spark, folder)``.

``folder`` holds ``crush_log.parquet``, ``home_cities.parquet``, ``crush_messages.parquet``
and ``rate_ticks.parquet``. Parameters keep the defaults of the game's questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candyflow.functions import candy as C
from candyflow.functions import json_codec
from candyflow.operators import activity, cleaning, counts, filters, lookup, messages, quality, reports, sketches
from candyflow.sources import tables

DEFAULT_CITY = "Velmora"


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return tables.crush_log(spark, folder)


def _homes(spark: SparkSession, folder: str) -> DataFrame:
    return tables.home_cities(spark, folder)


def count_red_striped(spark: SparkSession, folder: str) -> DataFrame:
    return counts.count_red_striped(_events(spark, folder))


def count_wrapped_in_range(spark: SparkSession, folder: str, lo="12:00", hi="13:00") -> DataFrame:
    return counts.count_wrapped_in_range(_events(spark, folder), lo, hi)


def count_by_color(spark: SparkSession, folder: str) -> DataFrame:
    return counts.count_by_color(_events(spark, folder))


def count_blue_by_deco(spark: SparkSession, folder: str) -> DataFrame:
    return counts.count_blue_by_deco(_events(spark, folder))


def count_by_candy(spark: SparkSession, folder: str) -> DataFrame:
    return counts.count_by_candy(_events(spark, folder))


def count_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return counts.count_by_user(_events(spark, folder))


def count_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return counts.count_by_city(_events(spark, folder), _homes(spark, folder))


def count_by_known_city(spark: SparkSession, folder: str) -> DataFrame:
    return counts.count_by_known_city(_events(spark, folder), _homes(spark, folder))


def city_counts_shuffle_join(spark: SparkSession, folder: str) -> DataFrame:
    return counts.city_counts_with_join(_events(spark, folder), _homes(spark, folder), "merge")


def city_counts_broadcast_join(spark: SparkSession, folder: str) -> DataFrame:
    return counts.city_counts_with_join(_events(spark, folder), _homes(spark, folder), "broadcast")


def deco_surplus_join(spark: SparkSession, folder: str) -> DataFrame:
    return counts.deco_surplus_by_join(_events(spark, folder))


def city_colors_in_range(
    spark: SparkSession, folder: str, city: str = DEFAULT_CITY, lo="14:00", hi="15:00"
) -> DataFrame:
    return counts.city_colors_in_range(_events(spark, folder), _homes(spark, folder), city, lo, hi)


def avg_per_minute(spark: SparkSession, folder: str, color: str = "BLUE") -> DataFrame:
    return counts.avg_per_minute(_events(spark, folder), color)


def avg_per_minute_by_color(spark: SparkSession, folder: str) -> DataFrame:
    return counts.avg_per_minute_by_color(_events(spark, folder))


def deco_surplus_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return counts.deco_surplus_per_user(_events(spark, folder))


def deco_surplus_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return counts.deco_surplus_by_city(_events(spark, folder), _homes(spark, folder))


def daily_city_color_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.daily_city_color_counts(_events(spark, folder), _homes(spark, folder))


def hourly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return counts.hourly_active_users(_events(spark, folder), _homes(spark, folder))


def top_users_per_city(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return counts.top_users_per_city(_events(spark, folder), _homes(spark, folder), k)


def basic_crush_report(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    return reports.basic_crush_report(_events(spark, folder), _homes(spark, folder), city)


def advanced_crush_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.advanced_crush_report(_events(spark, folder), _homes(spark, folder))


def project_candy(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder).select(C.color().alias("color"), C.deco().alias("deco"))


def filter_candy(
    spark: SparkSession, folder: str, colors=("RED",), decos=("HSTRIPES", "VSTRIPES")
) -> DataFrame:
    return filters.filter_candy(_events(spark, folder), colors, decos)


def filter_time_of_day(spark: SparkSession, folder: str, lo="12:00", hi="13:00") -> DataFrame:
    return filters.filter_time_of_day(_events(spark, folder), lo, hi)


def filter_user(spark: SparkSession, folder: str, user: str | None = None) -> DataFrame:
    events = _events(spark, folder)
    if user is None:
        user = filters.busiest_user(events)
    return filters.filter_user(events, user)


def lookup_city(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.with_home_city(_events(spark, folder), _homes(spark, folder))


def filter_home_city(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    return lookup.in_home_city(_events(spark, folder), _homes(spark, folder), city)


def candy_label(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder).select("event_id", "batch_id", C.candy_label().alias("label"))


def with_event_time(spark: SparkSession, folder: str, day: str = "1970-01-01") -> DataFrame:
    return _events(spark, folder).withColumn("event_ts", C.event_time(day))


def order_by_candy(spark: SparkSession, folder: str) -> DataFrame:
    """All rows with their declaration-order ranks, sorted by colour then decoration.

    The global sort range-partitions its rows by the sort key. The ranks alone have about 25
    distinct values, and a range partitioner never splits equal keys, so one frequent candy
    (a colour with PLAIN holds about an eighth of all rows) would land in a single task;
    ``event_id`` and ``batch_id`` as tie-breakers let the ranges cut through hot ranks. The
    order among equal ranks is otherwise free.
    """
    ranked = _events(spark, folder).select(
        "event_id", "batch_id", C.color().alias("color"), C.deco().alias("deco"),
        C.color_rank().alias("color_rank"), C.deco_rank().alias("deco_rank"),
    )
    return ranked.orderBy(
        F.col("color_rank").asc_nulls_last(), F.col("deco_rank").asc_nulls_last(), "event_id", "batch_id"
    )


def dedupe_crush_events(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_crush_events(_events(spark, folder))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_delivery_report(_events(spark, folder))


def unknown_user_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_user_report(_events(spark, folder), _homes(spark, folder))


def late_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_row_audit(_events(spark, folder))


def approx_distinct_users_per_city(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_users_per_city(_events(spark, folder), _homes(spark, folder))


def approx_minute_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.minute_count_quantiles(_events(spark, folder))


def decode_json(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_messages(tables.spread(tables.crush_messages(spark, folder)))


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return messages.message_quarantine(tables.spread(tables.crush_messages(spark, folder)))


def message_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return messages.message_lag_quantiles(tables.spread(tables.crush_messages(spark, folder)))


def encode_json(spark: SparkSession, folder: str) -> DataFrame:
    return json_codec.encode_crush(tables.spread(_events(spark, folder)))


def standard_city_names(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.standard_city_names(_homes(spark, folder))


def player_retention(spark: SparkSession, folder: str) -> DataFrame:
    return activity.player_retention(_events(spark, folder))


def peak_concurrent_players(spark: SparkSession, folder: str, gap_s: int = 1800) -> DataFrame:
    """Per hour, the most players whose sessions overlap at one moment."""
    sessions = activity.joined_sessions(activity.short_sessions(_events(spark, folder), gap_s), gap_s)
    return activity.peak_concurrent_players(sessions)
