"""Helpers shared by the text operators: table loading and Arrow column functions.

Texts reach Python as UTF-8 bytes. ``bytes.lower`` changes A-Z alone, and ``bytes.split``
and ``bytes.strip`` without arguments treat exactly space and \\x09 to \\x0D as white space.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candyflow.session import checkpoint_root, work_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost executor costs no rerun."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def saved_by(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Like ``saved``, but as a table in buckets of ``key``, so that grouping by it later exchanges nothing.

    The table's name is dropped at once; its files stay in the shared checkpoint folder.
    """
    spark, name = df.sparkSession, f"saved_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, key).saveAsTable(name, format="parquet", path=work_folder(spark, "buckets"))
    out = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return out


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, where the optimizer would repeat it for every use."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def binary_list(values: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null gives the empty text."""
    return [v or b"" for v in values.cast(pa.large_binary()).to_pylist()]


def text_function(fields: str, make: Callable[[], Callable[..., tuple]]):
    """A column function from a text (and more columns) to a struct of ``fields``.

    ``make`` runs once per task and returns the function of one row, which gets the text as
    bytes and every further column as a Python value, and returns the fields as a tuple.
    Marked non-deterministic so that the optimizer never copies the call into both a filter
    and a projection.
    """
    schema = StructType.fromDDL(fields)
    state: list[Callable[..., tuple]] = []

    def run(texts: pa.Array, *others: pa.Array) -> pa.Array:
        if not state:
            state.append(make())
        one = state[0]
        rows = [one(*row) for row in zip(binary_list(texts), *(o.to_pylist() for o in others))]
        types = to_arrow_schema(schema)
        columns = list(zip(*rows)) if rows else [()] * len(types)
        arrays = [pa.array(c, type=f.type) for c, f in zip(columns, types)]
        return pa.StructArray.from_arrays(arrays, fields=list(types))

    return F.arrow_udf(run, schema).asNondeterministic()


class WordHashes(dict):
    """64-bit signed hashes of words, kept for words met before up to a bound."""

    def __init__(self, most: int = 1_000_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word) - (1 << 63)
        return value
