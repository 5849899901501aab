"""Storage jobs: archive crush events as Parquet and read them back. Each takes
``(spark, folder)``; output folders are created fresh under the session's shared
checkpoint root (``spark.checkpoint.dir``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candyflow.operators import cleaning, filters
from candyflow.session import work_folder
from candyflow.sources import parquet_store as P
from candyflow.sources import tables


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return tables.crush_log(spark, folder)


def crush_parquet_archive(
    spark: SparkSession, folder: str, user: str | None = None, mode: str = "error",
    target: str | None = None,
) -> DataFrame:
    """Stores all events in a new Parquet folder, checks the full read-back, and returns the
    read of one player's rows with the player condition pushed into the scan."""
    events = _events(spark, folder)
    target = target or work_folder(spark, "crush-archive")
    P.write_parquet(events, target, mode)
    back = P.read_parquet(spark, target)
    if not P.same_rows(events, back):
        raise RuntimeError(f"Parquet archive at {target} does not hold the written rows")
    if user is None:
        user = filters.busiest_user(events)
    return P.read_parquet_where(spark, target, F.col("user") == F.lit(user))


def parquet_roundtrip_check(spark: SparkSession, folder: str) -> DataFrame:
    """Installation check: write, read back, compare as multisets, delete the folder."""
    return P.roundtrip_check(spark, _events(spark, folder), work_folder(spark, "roundtrip"))


def parquet_write(
    spark: SparkSession, folder: str, mode: str = "error", target: str | None = None
) -> DataFrame:
    """Writes the events under ``mode`` and returns what the folder holds afterwards."""
    target = target or work_folder(spark, "crush-write")
    P.write_parquet(_events(spark, folder), target, mode)
    return P.read_parquet(spark, target)


def parquet_write_compact(
    spark: SparkSession, folder: str, files: int = 1, target: str | None = None
) -> DataFrame:
    """Writes the events into exactly ``files`` Parquet files and returns the read-back."""
    target = target or work_folder(spark, "crush-compact")
    P.write_parquet_files(_events(spark, folder), target, files)
    return P.read_parquet(spark, target)


def parquet_read(spark: SparkSession, folder: str) -> DataFrame:
    """The stored events read with the declared crush schema."""
    return P.read_parquet(spark, tables.table_path(folder, "crush_log"))


def parquet_read_where(
    spark: SparkSession, folder: str, condition: str | Column | None = None
) -> DataFrame:
    """The stored events for which ``condition`` holds, evaluated inside the scan.

    By default the condition selects the busiest player's rows.
    """
    path = tables.table_path(folder, "crush_log")
    if condition is None:
        condition = F.col("user") == F.lit(filters.busiest_user(P.read_parquet(spark, path)))
    return P.read_parquet_where(spark, path, condition)


def materialize_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Caches the events, forces them, and reports rows and partitions of the cached table."""
    _, rows, parts = P.materialize(_events(spark, folder))
    return spark.createDataFrame([(rows, parts)], "rows bigint, partitions int")


def clean_crush_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stores one row per crush, standardised and divided by day, and returns those that are usable.

    Usable crushes lie under ``rejected=false`` of the new folder ``target``, all others with their
    reason under ``rejected=true``. One write makes both, so they appear together or not at all.
    """
    target = target or work_folder(spark, "clean-crushes")
    rows = cleaning.clean_crushes(_events(spark, folder), tables.home_cities(spark, folder))
    rows = rows.withColumn("rejected", F.col("reason").isNotNull())
    # Adaptive execution evens out the days, so that few files are written and none is huge.
    rows.hint("rebalance", "rejected", "day").write.partitionBy("rejected", "day").parquet(target)
    stored = spark.read.schema(rows.schema).parquet(target)
    return stored.where(~F.col("rejected")).select(*cleaning.CLEAN_COLUMNS)
