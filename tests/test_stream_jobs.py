"""Stream jobs over the tables of a folder return what their result SQL states."""

import math
import os

import pytest
from pyspark.sql import functions as F
from candyflow.operators import lookup
from candyflow.sources import tables
from data_folders import sf_dir


def within(count: int, n: int, p: float) -> bool:
    return abs(count - n * p) <= 4 * math.sqrt(n * p * (1 - p))


@pytest.fixture(scope="module")
def tick_total(spark):
    return tables.rate_ticks(spark, sf_dir("0.01")).agg(F.sum(F.col("tick") % 10)).first()[0]


@pytest.mark.parametrize("user, city", [("hot", "Cluj"), (None, None), ("guest", None)])
def test_a_large_dimension_spreads_one_players_events(spark, user, city):
    events = spark.range(4_000).select(F.col("id").alias("event_id"), F.lit(user).cast("string").alias("user"))
    homes = spark.createDataFrame([("hot", "Cluj"), ("cold", "Passau")], "user string, city string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a stateful stream
    try:
        joined = lookup.with_home_city(events, lookup.pinned(homes, broadcast=False))
        assert joined.columns == ["event_id", "user", "city"]
        tasks = joined.groupBy("city", F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert {r.city for r in tasks} == {city} and sum(r["count"] for r in tasks) == 4_000
    assert max(r["count"] for r in tasks) <= 2_000
