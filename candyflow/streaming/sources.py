"""Stream sources: landed event files, the rate source and the crush topic of a broker."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candyflow import schema as S

# Kafka source columns renamed to the stored record layout, so one decoder serves both.
KAFKA_TO_RECORD = {
    "topic": "topic",
    "partition": "kafka_partition",
    "offset": "kafka_offset",
    "timestamp": "msg_ts",
    "timestampType": "timestamp_type",
    "key": "msg_key",
    "value": "msg_value",
}


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Parquet files landing in ``path`` as a stream with a declared schema.

    Files are taken in order of modification time; ``max_files_per_trigger`` bounds each
    micro-batch. The source's log in the checkpoint records which files were consumed, so a
    restarted query neither skips nor repeats a file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One of the game's tables in ``folder`` read as a stream: a ``name.parquet`` folder of
    files, or a single ``name.parquet`` file picked out of ``folder`` by name."""
    path = os.path.join(folder, f"{name}.parquet")
    if os.path.isfile(path):
        return file_stream(spark, folder, S.TABLES[name], max_files_per_trigger, f"{name}.parquet")
    return file_stream(spark, path, S.TABLES[name], max_files_per_trigger)


def rate_ticks(spark: SparkSession, rows_per_second: int = 50, partitions: int = 2) -> DataFrame:
    """Live ticks of Spark's rate source as ``tick`` and ``tick_ts``."""
    raw = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", rows_per_second)
        .option("numPartitions", partitions)
        .load()
    )
    return raw.select(F.col("value").alias("tick"), F.col("timestamp").alias("tick_ts"))


def kafka_records(
    spark: SparkSession, bootstrap_servers: str, topic: str, max_offsets_per_trigger: int = 200,
    starting_offsets: str = "earliest", options: dict[str, str] | None = None, partition: int | None = None,
) -> DataFrame:
    """The crush topic as a stream of broker records in the stored record layout.

    Reads all partitions of the topic, or only ``partition``, from ``starting_offsets`` with at most ``max_offsets_per_trigger`` offsets per
    micro-batch and does not fail when offsets were lost to retention. ``options`` carries
    the client settings of the cluster, such as ``kafka.security.protocol`` and
    ``kafka.sasl.mechanism`` for SASL_SSL with OAUTHBEARER. Needs the Spark Kafka connector.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option(*(("subscribe", topic) if partition is None else ("assign", json.dumps({topic: [partition]}))))
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        .option("failOnDataLoss", "false")
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(*[F.col(k).alias(v) for k, v in KAFKA_TO_RECORD.items()])
