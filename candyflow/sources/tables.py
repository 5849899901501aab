"""Loaders for the game's tables, always with the declared schema (never inferred)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from candyflow import schema as S


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: a ``name.parquet`` file or folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads one of the game's tables with its declared schema."""
    return spark.read.schema(S.TABLES[name]).parquet(table_path(folder, name))


def crush_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crush_log")


def home_cities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "home_cities")


def crush_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crush_messages")


def rate_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rate_ticks")


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least as many partitions as the cluster has cores.

    A scan makes one partition per file split, so a small table in one row group is read by a
    single task. For per-row CPU work such as JSON parsing, such an input is spread
    round-robin; an input already split at least that finely is returned as scanned, with no
    shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
