"""Sessions and hourly peaks: how they are spread over tasks, and peaks that build up over minutes."""

from pyspark.sql import functions as F

from candyflow.operators import activity

MINUTE = 60_000_000


def test_sessions_are_joined_in_all_shuffle_partitions(spark):
    sessions = spark.createDataFrame([(f"p{i}", i, i, 1) for i in range(1_000)], activity.SESSIONS)
    tasks = activity.joined_sessions(sessions, 1800).select(F.spark_partition_id()).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_peak_counts_players_of_earlier_minutes_and_takes_the_earliest_moment(spark):
    sessions = [("a", 0, 70 * MINUTE, 2), ("b", 5 * MINUTE, 9 * MINUTE, 2), ("c", 7 * MINUTE + 3, 7 * MINUTE + 3, 1), ("d", 8 * MINUTE, 8 * MINUTE, 1)]
    rows = activity.peak_concurrent_players(spark.createDataFrame(sessions, activity.SESSIONS)).select(
        F.unix_micros("hour"), "players", "peak", F.unix_micros("peak_at")).collect()
    assert sorted(map(tuple, rows)) == [(0, 4, 3, 7 * MINUTE + 3), (60 * MINUTE, 1, 1, 60 * MINUTE)]
