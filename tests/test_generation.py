"""Synthetic events: value domains, shares within 4 binomial standard deviations, and the
same rows under any partitioning."""

import math

import pytest
from pyspark.sql import functions as F

from candyflow.plans import generation
from candyflow.schema import COLORS, DECO_WEIGHTS, DECOS
from candyflow.sources import parquet_store as P
from candyflow.sources import synthetic, tables
from data_folders import sf_dir

N = 120_000


def within(count: int, n: int, p: float) -> bool:
    return abs(count - n * p) <= 4 * math.sqrt(n * p * (1 - p))


@pytest.fixture(scope="module")
def homes(spark):
    return tables.home_cities(spark, sf_dir("0.01"))


@pytest.fixture(scope="module")
def generated(spark, homes):
    return synthetic.generate_crushes(spark, homes, N, 4, seed=7).cache()


def test_rows_and_ids(generated):
    assert generated.count() == N
    assert generated.agg(F.min("row_id"), F.max("row_id"), F.countDistinct("row_id")).first() == (0, N - 1, N)


def test_colour_and_decoration_shares(generated):
    colors = {r["color"]: r["count"] for r in generated.groupBy("color").count().collect()}
    decos = {r["deco"]: r["count"] for r in generated.groupBy("deco").count().collect()}
    assert set(colors) == set(COLORS) and set(decos) == set(DECOS)
    assert all(within(colors[c], N, 1 / 6) for c in COLORS)
    assert all(within(decos[d], N, p) for d, p in zip(DECOS, DECO_WEIGHTS))


def test_users_and_hours_are_uniform(generated, homes):
    users = homes.select("user").distinct().count()
    per_user = generated.groupBy("user").count()
    assert per_user.count() <= users
    assert per_user.join(homes, "user", "left_anti").count() == 0
    worst = per_user.agg(F.min("count"), F.max("count")).first()
    assert within(worst[0], N, 1 / users) and within(worst[1], N, 1 / users)
    hours = generated.groupBy((F.col("time_us") / 3_600_000_000).cast("int").alias("h")).count().collect()
    assert len(hours) == 24 and all(within(r["count"], N, 1 / 24) for r in hours)
    assert generated.where(F.col("time_us") % 60_000_000 != 0).count() == 0


def test_same_rows_under_any_partitioning(spark, homes, generated):
    again = synthetic.generate_crushes(spark, homes, N, 11, seed=7)
    assert P.same_rows(generated, again)
    other = synthetic.generate_crushes(spark, homes, N, 4, seed=8)
    assert not P.same_rows(generated, other)


def test_distributed_generation_fills_every_partition(spark):
    rows = generation.distributed_crush_generation(spark, sf_dir("0.01"), 500, 6).collect()
    assert sorted((r["part"], r["rows"]) for r in rows) == [(p, 500) for p in range(6)]


def test_dense_index_is_a_rank(spark):
    df = spark.createDataFrame([(v,) for v in ["d", "b", "a", "c", "e"]], "v string").repartition(3)
    got = {r["v"]: r["idx"] for r in synthetic.dense_index(df, "v").collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 3, "e": 4}


def test_home_city_assignment_is_repeatable_and_uniform(spark):
    folder = sf_dir("0.01")
    first = generation.assign_home_cities(spark, folder, seed=3)
    again = generation.assign_home_cities(spark, folder, seed=3)
    assert P.same_rows(first, again)
    events = tables.crush_log(spark, folder)
    players = events.where("user IS NOT NULL").select("user").distinct().count()
    assert first.count() == players
    cities = tables.home_cities(spark, folder).where("city IS NOT NULL").select("city").distinct().count()
    shares = first.groupBy("city").count().collect()
    assert all(within(r["count"], players, 1 / cities) for r in shares)
