"""Synthetic-data jobs. Each takes ``(spark, folder)`` and reads the player dimension (and
for city assignment the events) from ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candyflow.operators import lookup
from candyflow.sources import parquet_store as P
from candyflow.sources import synthetic, tables


def generate_crushes(
    spark: SparkSession, folder: str, n: int = 12_000_000, partitions: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """``n`` repeatable synthetic events over the players of the dimension."""
    return synthetic.generate_crushes(spark, tables.home_cities(spark, folder), n, partitions, seed)


def distributed_events(
    spark: SparkSession, homes: DataFrame, rows_per_partition: int, partitions: int, seed: int
) -> DataFrame:
    """``rows_per_partition * partitions`` events laid out as ``partitions`` equal partitions.

    With a broadcastable player pool the player draw is a map-side join that keeps the
    generated layout; otherwise each row is sent back to the partition its ``row_id`` names.
    """
    n = rows_per_partition * partitions
    events = synthetic.generate_crushes(spark, homes, n, partitions, seed)
    pool, _ = synthetic.indexed_values(homes, "user")
    if not lookup.fits_broadcast(pool.select("idx", "user")):
        events = events.repartitionById(partitions, F.floor(F.col("row_id") / rows_per_partition).cast("int"))
    return events


def distributed_crush_generation(
    spark: SparkSession, folder: str, rows_per_partition: int = 80_000, partitions: int = 150,
    seed: int = 42,
) -> DataFrame:
    """Generates events over ``partitions`` partitions, caches them, and reports the rows
    each partition holds (``part``, ``rows``). The cached events stay cached."""
    homes = tables.home_cities(spark, folder)
    events = distributed_events(spark, homes, rows_per_partition, partitions, seed)
    cached, _, _ = P.materialize(events)
    return P.rows_per_partition(cached).select(F.col("part").cast("int"), "rows")


def assign_home_cities(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A home city for every player seen in the events, drawn from the dimension's cities."""
    return synthetic.assign_home_cities(
        tables.crush_log(spark, folder), tables.home_cities(spark, folder), seed
    )
