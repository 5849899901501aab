"""The basic and advanced batch reports: many labelled answers in one table.

Each report derives its questions from compact pre-aggregates of the events: one row per player,
or per candy, not per event. The aggregates are checkpointed to the session's shared checkpoint
folder, so the number of scans and shuffles of the events does not grow with the questions; left
alone, Catalyst would push each question's filter below the aggregate and rescan the events per
question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candyflow.functions import candy as C
from candyflow.operators import counts, filters, lookup
from candyflow.session import checkpoint_root


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, lineage cut."""
    checkpoint_root(SparkSession.getActiveSession() or df.sparkSession)
    return df.checkpoint(eager=True)


def _single(question: str, df: DataFrame, value: str = "n") -> DataFrame:
    return df.agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("n")).select(
        F.lit(question).alias("question"), F.lit(None).cast("string").alias("grp"), "n"
    )


def _grouped(question: str, df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.sum("n").cast("long").alias("n")).select(
        F.lit(question).alias("question"), F.col(key).alias("grp"), "n"
    )


def player_counts(events: DataFrame) -> DataFrame:
    """Events per player: those between 14:00 and 15:00 by colour, all others in one row."""
    afternoon = F.coalesce(filters.time_between_condition("14:00", "15:00"), F.lit(False))
    return events.groupBy("user", afternoon.alias("afternoon"), F.when(afternoon, C.color()).alias("color")).agg(counts.n_rows())


def basic_crush_report(
    events: DataFrame, homes: DataFrame, city: str = "Velmora", broadcast: bool | None = None
) -> DataFrame:
    """Labelled counts ``(question, grp, n)``.

    Questions: ``events``; ``red_striped``; ``wrapped_12_13`` (both bounds excluded);
    ``by_color`` (stored values); ``blue_by_deco``; ``by_city`` (unknown players null);
    ``city_colors_14_15`` for residents of ``city``. Single counts are always present.
    """
    print(f"basic report over {events.rdd.getNumPartitions()} partitions of events")
    base = reliable_checkpoint(events.groupBy(
        C.color().alias("color"), C.deco().alias("deco"), filters.time_between_condition("12:00", "13:00").alias("noon"),
    ).agg(counts.n_rows()))
    players = reliable_checkpoint(player_counts(events))
    red_striped = base.where((F.col("color") == "RED") & F.col("deco").isin("HSTRIPES", "VSTRIPES"))
    wrapped = base.where((F.col("deco") == "WRAPPED") & F.col("noon"))
    per_user = players.groupBy("user").agg(F.sum("n").alias("n"))
    by_city = lookup.with_home_city(per_user, homes, broadcast)
    residents = lookup.in_home_city(players.where(F.col("afternoon")), homes, city, broadcast)
    parts = [
        _single("events", base),
        _single("red_striped", red_striped),
        _single("wrapped_12_13", wrapped),
        _grouped("by_color", base, "color"),
        _grouped("blue_by_deco", base.where(F.col("color") == "BLUE"), "deco"),
        _grouped("by_city", by_city, "city"),
        _grouped("city_colors_14_15", residents, "color"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def events_and_partitions(events: DataFrame) -> tuple[int, int]:
    """Row count and partition count of a loaded event table (runs one count job)."""
    return events.count(), events.rdd.getNumPartitions()


def advanced_crush_report(
    events: DataFrame, homes: DataFrame, color: str = "BLUE", broadcast: bool | None = None
) -> DataFrame:
    """Labelled values ``(question, grp, value)``.

    ``blue_per_minute``: rows of ``color`` per occupied minute; ``deco_surplus``: each player's
    HSTRIPES surplus over WRAPPED; ``city_events``: rows per known non-null home city.
    """
    avg = counts.avg_per_minute(events, color).select(
        F.lit("blue_per_minute").alias("question"), F.lit(None).cast("string").alias("grp"),
        F.col("avg").alias("value"),
    )
    per_user = events.groupBy("user").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(C.deco() == "HSTRIPES").alias("h"),
        F.count_if(C.deco() == "WRAPPED").alias("w"),
    )
    per_user = reliable_checkpoint(per_user)
    surplus = per_user.where(
        F.col("user").isNotNull() & (F.col("w") > 0) & (F.col("h") > F.col("w"))
    ).select(
        F.lit("deco_surplus").alias("question"), F.col("user").alias("grp"),
        (F.col("h") - F.col("w")).cast("double").alias("value"),
    )
    known = lookup.known_city_rows(per_user.where(F.col("user").isNotNull()), homes, broadcast)
    cities = known.groupBy("city").agg(F.sum("n").alias("n")).select(
        F.lit("city_events").alias("question"), F.col("city").alias("grp"),
        F.col("n").cast("double").alias("value"),
    )
    return avg.unionByName(surplus).unionByName(cities)
