"""When players play: how many come back, and the sessions their crushes form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candyflow.functions import candy as C
from candyflow.schema import MICROS_PER_SECOND

SESSIONS = "user string, start_us bigint, end_us bigint, crushes bigint"


def player_retention(events: DataFrame) -> DataFrame:
    """``(first_day, day_no, players, share)``: players first seen on a day who play again ``day_no`` days later.

    Each task reduces a player's crushes to a set of days before the shuffle, so a very active
    player costs no more than any other.
    """
    days = events.where("user is not null and ts is not null").groupBy("user").agg(
        F.collect_set(F.unix_date(C.utc_day("ts"))).alias("days"))
    first = F.array_min("days")
    active = days.select(first.alias("first"), F.explode("days").alias("day"))
    counts = active.groupBy("first", (F.col("day") - F.col("first")).alias("day_no")).agg(F.count(F.lit(1)).alias("players"))
    everyone = F.max(F.when(F.col("day_no") == 0, F.col("players"))).over(Window.partitionBy("first"))
    return counts.select(F.date_from_unix_date("first").alias("first_day"), "day_no", "players", (F.col("players") / everyone).alias("share"))


def joined_sessions(sessions: DataFrame, gap_s: int) -> DataFrame:
    """``SESSIONS`` rows with all joined that lie at most ``gap_s`` apart.

    Players are spread over all shuffle partitions. Left to itself, adaptive execution gathers them
    in few large ones, as their rows are small when compressed, and sorting these takes far more memory.
    """
    sessions = sessions.repartition(int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions")), "user")
    by_start = Window.partitionBy("user").orderBy("start_us", "end_us")
    before = F.max("end_us").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("start_us") <= before + gap_s * MICROS_PER_SECOND, 0).otherwise(1)
    return (
        sessions.withColumn("_starts", starts).withColumn("_no", F.sum("_starts").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user", "_no").agg(F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"), F.sum("crushes").alias("crushes"))
        .drop("_no"))


def short_sessions(events: DataFrame, gap_s: int) -> DataFrame:
    """``SESSIONS`` rows that each hold the crushes of a player within one stretch of ``gap_s`` seconds.

    Such crushes always belong together. Counting them in every task leaves few rows per player
    to be put in order, however active the player is. Rows without ``user`` or ``ts`` are left out.
    """
    us = F.unix_micros("ts")
    return events.where("user is not null and ts is not null").groupBy(
        "user", F.floor(us / F.lit(gap_s * MICROS_PER_SECOND)).alias("_stretch")).agg(
        F.min(us).alias("start_us"), F.max(us).alias("end_us"), F.count(F.lit(1)).alias("crushes")).drop("_stretch")


def session_report(sessions: DataFrame) -> DataFrame:
    """``SESSIONS`` rows with times and their length in whole seconds."""
    return sessions.select(
        "user", F.timestamp_micros("start_us").alias("session_start"), F.timestamp_micros("end_us").alias("session_end"),
        F.floor((F.col("end_us") - F.col("start_us")) / MICROS_PER_SECOND).alias("length_s"), "crushes")


def peak_concurrent_players(sessions: DataFrame) -> DataFrame:
    """``(hour, players, peak, peak_at)``: per UTC hour, who was online and the most at one moment.

    ``sessions`` are ``SESSIONS`` rows, online from start to end, both included. They are cut at the
    full hours, so each hour is counted on its own. Moments are put in order within each minute;
    what changed in the earlier minutes of the hour is then added, so no task orders a whole hour.
    """
    hour_us = 3600 * MICROS_PER_SECOND
    hours = F.sequence(F.floor(F.col("start_us") / hour_us), F.floor(F.col("end_us") / hour_us))
    parts = sessions.withColumn("hour", F.explode(hours)).select(
        "hour", "user", F.greatest("start_us", F.col("hour") * hour_us).alias("start_us"),
        F.least("end_us", (F.col("hour") + 1) * hour_us - 1).alias("end_us"))
    changes = parts.select("hour", F.inline(F.array(
        F.struct(F.col("start_us").alias("at"), F.lit(1).alias("change")), F.struct((F.col("end_us") + 1).alias("at"), F.lit(-1).alias("change")))))
    moments = changes.groupBy("hour", "at").agg(F.sum("change").alias("change"))
    minute = ["hour", F.floor(F.col("at") / (60 * MICROS_PER_SECOND)).alias("minute")]
    gained = moments.select(*minute, "at", "change").withColumn(
        "gained", F.sum("change").over(Window.partitionBy("hour", "minute").orderBy("at")))
    minutes = gained.groupBy("hour", "minute").agg(
        F.sum("change").alias("change"), F.max("gained").alias("gained"), F.min_by("at", F.struct(-F.col("gained"), "at")).alias("at"))
    before = F.sum("change").over(Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    online = minutes.withColumn("online", F.coalesce(before, F.lit(0)) + F.col("gained"))
    peaks = online.groupBy("hour").agg(F.max("online").alias("peak"), F.min_by("at", F.struct(-F.col("online"), "at")).alias("at"))
    players = parts.select("hour", "user").distinct().groupBy("hour").agg(F.count(F.lit(1)).alias("players"))
    return players.join(peaks, "hour").select(
        F.timestamp_micros(F.col("hour") * hour_us).alias("hour"), "players", "peak", F.timestamp_micros("at").alias("peak_at"))
