"""Small landing folders for stream tests: one Parquet file per micro-batch, rising mtimes."""

from __future__ import annotations

import glob
import os
import time


def land_batches(spark, folder: str, batches: list[list[tuple]], schema: str) -> str:
    """Writes each batch as one file in ``folder/landing``, oldest first; returns the folder."""
    landing = os.path.join(folder, "landing")
    os.makedirs(landing, exist_ok=True)
    start = time.time() - 1000
    for i, rows in enumerate(batches):
        tmp = os.path.join(folder, f"tmp-{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
        (part,) = glob.glob(os.path.join(tmp, "part-*.parquet"))
        target = os.path.join(landing, f"b{i:04d}.parquet")
        os.rename(part, target)
        os.utime(target, (start + i, start + i))
    return landing


def add_batch(spark, folder: str, index: int, rows: list[tuple], schema: str) -> None:
    """Lands one more batch file after the existing ones."""
    landing = os.path.join(folder, "landing")
    tmp = os.path.join(folder, f"tmp-{index}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    (part,) = glob.glob(os.path.join(tmp, "part-*.parquet"))
    target = os.path.join(landing, f"b{index:04d}.parquet")
    os.rename(part, target)
    stamp = time.time() - 1000 + index
    os.utime(target, (stamp, stamp))
