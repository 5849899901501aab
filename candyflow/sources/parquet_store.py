"""Parquet storage of crush events: writes under a save mode, compacted writes, typed reads,
reads with a condition evaluated inside the scan, and an exact round-trip check."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candyflow.schema import CRUSH_LOG
from candyflow.sources.synthetic import dense_index

SAVE_MODES = ("error", "errorifexists", "append", "overwrite", "ignore")


def write_parquet(df: DataFrame, path: str, mode: str = "error") -> None:
    """Writes ``df`` as Parquet files into ``path`` (local folder or object-store URI).

    ``error`` fails when ``path`` exists and changes nothing; ``append`` adds files;
    ``overwrite`` replaces the folder's contents; ``ignore`` leaves an existing folder as is.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"save mode must be one of {SAVE_MODES}, not {mode!r}")
    df.write.mode(mode).parquet(path)


def write_parquet_files(df: DataFrame, path: str, files: int = 1, mode: str = "error") -> None:
    """Writes ``df`` into exactly ``files`` Parquet data files, or one per row if it has fewer rows.

    Rows are numbered and dealt out by their number, so no file stays empty; an even spread by
    chance could leave some out when ``files`` is close to the number of rows. An empty table
    makes one file without rows.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    if files > 1:
        numbered = dense_index(df.withColumn("_order", F.xxhash64(*df.columns)), "_order", "_number")
        df = numbered.repartitionById(files, F.pmod("_number", F.lit(files)).cast("int")).select(df.columns)
    else:
        df = df.repartition(1)
    write_parquet(df, path, mode)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType = CRUSH_LOG) -> DataFrame:
    """Reads a Parquet folder or file with a declared schema; missing columns read as null."""
    return spark.read.schema(schema).parquet(path)


def read_parquet_where(
    spark: SparkSession, path: str, condition: str | Column, schema: T.StructType = CRUSH_LOG
) -> DataFrame:
    """Reads only rows where ``condition`` is true. The condition becomes a pushed Parquet
    filter, so row groups whose statistics rule it out are skipped inside the scan."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return read_parquet(spark, path, schema).where(cond)


def data_file_count(spark: SparkSession, path: str) -> int:
    """Number of Parquet data files under ``path``."""
    return (
        spark.read.parquet(path).select(F.input_file_name().alias("f")).distinct().count()
    )


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same rows as multisets (nulls equal to nulls).

    One aggregation over both tables: every distinct row sums +1 per copy in ``a`` and -1 per
    copy in ``b``; the multisets are equal exactly when no row's sum is non-zero. Partial
    aggregation combines repeated rows before the shuffle.
    """
    if [f.dataType for f in a.schema.fields] != [f.dataType for f in b.schema.fields]:
        return False
    cols = a.columns
    b = b.toDF(*cols)
    signed = a.withColumn("_sign", F.lit(1)).unionByName(b.withColumn("_sign", F.lit(-1)))
    unequal = signed.groupBy(*cols).agg(F.sum("_sign").alias("_d")).where(F.col("_d") != 0)
    return unequal.limit(1).count() == 0


def compare_rows(a: DataFrame, b: DataFrame) -> tuple[int, int, bool]:
    """Row counts of ``a`` and ``b`` and whether they hold the same multiset, in one job.

    Every distinct row gets its copy counts in ``a`` and in ``b`` from one aggregation over
    both tables; a second, global aggregation sums them and checks that they agree per row.
    """
    cols = a.columns
    signed = a.withColumn("_in_a", F.lit(1)).withColumn("_in_b", F.lit(0)).unionByName(
        b.toDF(*cols).withColumn("_in_a", F.lit(0)).withColumn("_in_b", F.lit(1))
    )
    per_row = signed.groupBy(*cols).agg(F.sum("_in_a").alias("_a"), F.sum("_in_b").alias("_b"))
    row = per_row.agg(
        F.coalesce(F.sum("_a"), F.lit(0)).alias("a"),
        F.coalesce(F.sum("_b"), F.lit(0)).alias("b"),
        F.coalesce(F.bool_and(F.col("_a") == F.col("_b")), F.lit(True)).alias("same"),
    ).first()
    return int(row["a"]), int(row["b"]), bool(row["same"])


def remove_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder this library created, on any Hadoop-compatible file system."""
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is not None:
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(jpath, True)
    elif os.path.isdir(path):
        shutil.rmtree(path)


def roundtrip_check(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to the new folder ``path``, reads it back, compares, deletes ``path``.

    Returns one row: ``rows_written``, ``rows_read`` and ``same`` (exact multiset equality).
    """
    write_parquet(df, path, "error")
    try:
        written, read, same = compare_rows(df, read_parquet(spark, path, df.schema))
    finally:
        remove_folder(spark, path)
    schema = "rows_written bigint, rows_read bigint, same boolean"
    return spark.createDataFrame([(written, read, same)], schema)


def materialize(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Caches ``df``, computes it in full and returns it with its row and partition counts.

    The table stays cached for later queries; call ``unpersist()`` when done.
    """
    cached = df.cache()
    rows = cached.count()
    return cached, rows, cached.rdd.getNumPartitions()


def rows_per_partition(df: DataFrame) -> DataFrame:
    """Rows held by each non-empty partition of ``df`` (``part``, ``rows``)."""
    return df.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("rows"))
