"""Tables with one row per key that a stream keeps up to date, without any limit on lateness.

Every micro-batch writes a new version of the table from the last one and its own rows. Versions
carry the number of their micro-batch, so one that is repeated after a stop replaces its own version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candyflow.operators import activity
from candyflow.streaming.arrivals import EpochTables, start_steps

COUNTS = "user string, color string, n bigint, first_ts timestamp, last_ts timestamp"
#: Neighbouring event ids that are remembered in one folder.
BLOCK = 1_000_000


def _profiles(counts: DataFrame) -> DataFrame:
    colors = F.collect_list(F.when(F.col("color").isNotNull(), F.struct("color", "n")))
    return counts.groupBy("user").agg(
        F.sum("n").alias("crushes"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.map_from_entries(colors).alias("colors"))


def start_profiles(events: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Keeps table ``profiles`` of ``folder``: crushes, first and last time, and counts per colour of every player.

    Each event id counts once, with the values of its earliest delivery. The ids that were counted
    stay in table ``events``, in folders of neighbouring ids, so that a micro-batch reads only
    those near its own. Crushes without a player count for nobody.
    """
    tables = EpochTables(folder)

    def update(batch: DataFrame, epoch: int) -> None:
        values = F.struct("ts", "user", F.col("candy.color").alias("color"))
        block = F.floor(F.col("event_id") / BLOCK)
        new = batch.groupBy("event_id").agg(F.min_by(values, "batch_id").alias("v")).select("event_id", "v.*", block.alias("block"))
        if epoch:
            seen = batch.sparkSession.read.schema("event_id bigint, epoch bigint, block bigint").parquet(f"{folder}/events")
            near = F.broadcast(new.select("block").distinct())
            seen = seen.where(F.col("epoch") < epoch).join(near, "block", "left_semi")
            new = new.join(seen.select("event_id"), "event_id", "left_anti")
        new = new.persist()
        # Neighbouring ids go to one task, so that a block is one file, not one for every task.
        new.select("event_id", "block").repartition("block").write.mode("overwrite").partitionBy("block").parquet(f"{folder}/events/epoch={epoch}")
        fresh = new.where("user is not null").groupBy("user", "color").agg(
            F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        counts = fresh.union(tables.part(batch, "counts", epoch - 1, COUNTS)).groupBy("user", "color").agg(
            F.sum("n").alias("n"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
        tables.write(counts, "counts", epoch)
        tables.write(_profiles(tables.part(batch, "counts", epoch, COUNTS)), "profiles", epoch)
        new.unpersist()

    return start_steps(events, folder, update, available_now)


def start_sessions(events: DataFrame, folder: str, gap_s: int = 1800, available_now: bool = True) -> StreamingQuery:
    """Keeps table ``sessions`` of ``folder``: stretches in which a player's crushes are at most ``gap_s`` apart.

    A late crush extends a session or joins two. Repeated deliveries count.
    """
    tables = EpochTables(folder)

    def update(batch: DataFrame, epoch: int) -> None:
        stored = tables.part(batch, "sessions", epoch - 1, activity.SESSIONS)
        new = activity.short_sessions(batch, gap_s)
        tables.write(activity.joined_sessions(stored.unionByName(new), gap_s), "sessions", epoch)

    return start_steps(events, folder, update, available_now)


def latest(spark, folder: str, name: str) -> DataFrame:
    """The last version of table ``name``."""
    versions = spark.read.parquet(f"{folder}/{name}")
    last = versions.agg(F.max("epoch")).first()[0]
    return versions.where(F.col("epoch") == F.lit(last)).drop("epoch")
