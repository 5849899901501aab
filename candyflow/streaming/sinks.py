"""Stream sinks and the readers of what they stored.

- ``append_parquet``: Spark's file sink, exactly once through its ``_spark_metadata`` log.
- ``epoch_store``: ``foreachBatch`` that writes each micro-batch to its own ``epoch=N`` folder
  with overwrite, so a batch replayed after a failure replaces its own output; update and
  complete outputs are then read back as the last emitted row per key.
- ``console``: Spark's console sink; ``epoch_store`` can also print each batch's head.
- ``kafka``: one message per row to a topic.

Every sink takes a checkpoint folder, which must be on storage shared by the cluster.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def append_parquet(
    df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Appends every micro-batch to the Parquet folder ``path``, each row exactly once."""
    writer = (
        df.writeStream.format("parquet").outputMode("append")
        .option("path", path).option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def console(
    df: DataFrame, mode: str = "update", checkpoint: str | None = None, num_rows: int = 20,
    available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Prints each micro-batch (its first ``num_rows`` rows) to standard output."""
    writer = (
        df.writeStream.format("console").outputMode(mode)
        .option("numRows", num_rows).option("truncate", "false")
    )
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def epoch_store(
    df: DataFrame, path: str, checkpoint: str, mode: str = "append", print_rows: int = 0,
    available_now: bool = True, processing_time: str | None = None, on_batch=None,
) -> StreamingQuery:
    """Writes micro-batch ``N`` to ``path/epoch=N`` (replacing it on a replay).

    With ``print_rows`` > 0 each batch's first rows are also printed to standard output;
    ``on_batch(batch, epoch)`` runs on each stored batch, for checks and alerts.
    """

    def store(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
            if print_rows:
                print(f"-- batch {epoch}")
                batch.show(print_rows, truncate=False)
            if on_batch is not None:
                on_batch(batch, epoch)
        finally:
            batch.unpersist()

    writer = (
        df.writeStream.outputMode(mode).foreachBatch(store)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def kafka(
    values: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
    options: dict[str, str] | None = None, available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publishes column ``value`` (and ``key`` when present) of each row to ``topic``."""
    writer = (
        values.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    return _trigger(writer, available_now, processing_time).start()


def finish(query: StreamingQuery) -> None:
    """Waits for a query started with an available-now trigger; re-raises its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_together(starts: Iterable[Callable[[], StreamingQuery]]) -> None:
    """Starts several available-now queries and waits for all; stops the others when one fails."""
    queries = []
    try:
        for start in starts:
            queries.append(start())
        for query in queries:
            finish(query)
    finally:
        for query in queries:
            query.stop()


def read_appended(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Rows an append sink stored (the file sink's log decides which files count)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_epochs(spark: SparkSession, path: str) -> DataFrame:
    """All rows ``epoch_store`` wrote, with their ``epoch``."""
    return spark.read.parquet(path)


def read_latest(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key, the row of the last epoch that emitted it: the final state of an update or
    complete output. Null keys are one key each, as in the aggregation."""
    rows = read_epochs(spark, path)
    last = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return (
        rows.withColumn("_r", F.row_number().over(last))
        .where(F.col("_r") == 1)
        .select(*columns)
    )


def read_all_epochs(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Every row stored by an append-mode ``epoch_store``."""
    return read_epochs(spark, path).select(*columns)
