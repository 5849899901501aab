"""Physical plans: filters and column selections reach the scan, batch jobs evaluate no
Python, dimensions are broadcast only when small, and hot keys aggregate map-side."""

import pytest
from pyspark.sql import functions as F

from candyflow.operators import lookup
from candyflow.plans import batch
from candyflow.sources import tables
from data_folders import sf_dir

NO_PYTHON = ["ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["count_by_city", "basic_crush_report", "advanced_crush_report", "decode_json", "message_quarantine",
     "late_row_audit", "dedupe_crush_events", "top_users_per_city", "hourly_active_users", "encode_json"],
)
def test_batch_jobs_stay_in_the_jvm(spark, name):
    plan = plan_of(getattr(batch, name)(spark, sf_dir("0.01")))
    assert not any(op in plan for op in NO_PYTHON)


def test_candy_filter_is_pushed_and_columns_pruned(spark):
    plan = plan_of(batch.count_red_striped(spark, sf_dir("0.01")))
    assert "PushedFilters: [IsNotNull(candy.color), EqualTo(candy.color,RED), In(candy.deco, [HSTRIPES,VSTRIPES])]" in plan
    assert "ReadSchema: struct<candy:struct<color:string,deco:string>>" in plan


def test_time_filter_is_pushed(spark):
    plan = plan_of(batch.filter_time_of_day(spark, sf_dir("0.01")))
    assert "GreaterThan(time_us,43200000000)" in plan and "LessThan(time_us,46800000000)" in plan


def test_per_user_counts_combine_before_the_shuffle(spark):
    plan = plan_of(batch.count_by_user(spark, sf_dir("0.01")))
    assert "partial_count" in plan


def test_partial_top_k_before_the_shuffle(spark):
    plan = plan_of(batch.top_users_per_city(spark, sf_dir("0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_small_dimension_is_broadcast_and_a_large_one_is_not(spark):
    homes = tables.home_cities(spark, sf_dir("0.01"))
    events = tables.crush_log(spark, sf_dir("0.01"))
    assert lookup.fits_broadcast(homes)
    assert not lookup.fits_broadcast(homes, max_rows=10)
    small = plan_of(lookup.with_home_city(events, homes))
    assert "BroadcastHashJoin" in small
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        large = plan_of(lookup.with_home_city(events, homes, broadcast=False))
        assert "SortMergeJoin" in large
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_player_is_split_when_the_dimension_is_not_broadcast(spark):
    # One player holds a third of 300,000 rows; the other rows spread over 1,000 players.
    events = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .otherwise(F.concat(F.lit("p"), (F.col("id") % 1000).cast("string"))).alias("user"),
        F.col("id").alias("event_id"),
    )
    homes = spark.range(1000).select(
        F.concat(F.lit("p"), F.col("id").cast("string")).alias("user"), F.lit("C").alias("city")
    ).union(spark.createDataFrame([("hot", "H")], "user string, city string"))
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for key, value in SKEW_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        joined = lookup.with_home_city(events, homes, broadcast=False)
        rows = joined.collect()
        assert len(rows) == 300_000 and sum(r["city"] == "H" for r in rows) == 100_000
        assert "SortMergeJoin(skew=true)" in plan_of(joined)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
