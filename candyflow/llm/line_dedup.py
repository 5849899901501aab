"""Removes lines that many documents repeat, such as menus, notices and license lines.

Line hashes are counted over the whole corpus. Those that reach the limit go into a sharded
minimal perfect hash: per shard a bit table, an array of fingerprints and an array of
counts. Documents probe these arrays, so no line is ever joined to another table while the
arrays stay within ``broadcast_bytes``. A larger index stays distributed: the hashes of the
documents' lines are sent to the shards, salted so that a frequent line spreads over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candyflow.llm.minimal_hash import MinimalHash
from candyflow.llm.texts import free_name, saved, table, text_function

INDEX = "shard int, bits binary, sizes array<bigint>, prints binary, counts binary"
LINES_PER_SHARD = 1_000_000
PROBES_PER_TASK = 2_000_000


def line_keys(text: bytes) -> list[bytes]:
    """Each line stripped of white space at both ends, with A-Z in lower case."""
    return [line.strip() for line in text.lower().split(b"\n")]


def _hash(key: bytes) -> int:
    return xxhash.xxh3_64_intdigest(key) - (1 << 63)


def _characters(key: bytes) -> int:
    return len(key.decode("utf-8", "replace"))


def _hashes(min_chars: int):
    def one(text: bytes) -> tuple:
        return ([_hash(k) for k in set(line_keys(text)) if _characters(k) >= min_chars],)

    return text_function("hashes array<bigint>", lambda: one)


def _build_shard(rows: pa.Table) -> pa.Table:
    keys = rows["hash"].to_numpy().astype(np.int64).view(np.uint64)
    bits, sizes = MinimalHash.build(keys)
    order = np.argsort(MinimalHash(bits, sizes).numbers(keys))
    counts = np.minimum(rows["docs"].to_numpy(), 2**32 - 1).astype(np.uint32)
    return pa.table({
        "shard": pa.array([rows["shard"][0].as_py()], pa.int32()), "bits": [bits],
        "sizes": pa.array([sizes], pa.list_(pa.int64())),
        "prints": [keys[order].tobytes()], "counts": [counts[order].tobytes()],
    })


class Shard:
    """The arrays of one shard, ready to be probed."""

    def __init__(self, bits: bytes, sizes: list[int], prints: bytes, counts: bytes):
        self.numbers = MinimalHash(bits, sizes).numbers
        self.prints = np.frombuffer(prints, dtype=np.uint64)
        self.counts = np.frombuffer(counts, dtype=np.uint32)

    def documents(self, keys: np.ndarray) -> np.ndarray:
        """In how many documents each line hash was found; 0 for hashes not in the index."""
        at = self.numbers(keys)
        known = at >= 0
        known[known] = self.prints[at[known]] == keys[known]
        return np.where(known, self.counts[np.where(known, at, 0)], 0)


def line_index(docs: DataFrame, min_docs: int, min_chars: int, text_col: str = "text") -> tuple[DataFrame, int]:
    """One row of arrays per shard over the lines found in ``min_docs`` rows, and the shard count."""
    counted = saved(
        docs.select(F.explode(_hashes(min_chars)(F.col(text_col))["hashes"]).alias("hash"))
        .groupBy("hash").agg(F.count(F.lit(1)).alias("docs"))
        .where(F.col("docs") >= min_docs)
    )
    shards = counted.count() // LINES_PER_SHARD + 1
    built = (
        counted.withColumn("shard", F.pmod("hash", F.lit(shards)).cast("int"))
        .groupBy("shard").applyInArrow(_build_shard, INDEX)
    )
    return saved(built), shards


def _kept(text: bytes, dropped: list[bool]) -> tuple:
    lines = text.split(b"\n")
    kept = b"\n".join(line for line, drop in zip(lines, dropped) if not drop)
    return kept.decode("utf-8", "replace"), len(lines), sum(dropped)


def _probing(index: list, shards: int, min_docs: int, min_chars: int):
    def make():
        by_shard = {row[0]: Shard(*row[1:]) for row in index.value}

        def one(text: bytes) -> tuple:
            keys = line_keys(text)
            hashes = np.array([_hash(k) for k in keys], dtype=np.int64)
            found = np.zeros(len(keys), dtype=np.int64)
            shard_of = hashes % shards
            for shard in np.unique(shard_of):
                if shard in by_shard:
                    at = shard_of == shard
                    found[at] = by_shard[shard].documents(hashes[at].view(np.uint64))
            dropped = [n >= min_docs and _characters(k) >= min_chars for n, k in zip(found.tolist(), keys)]
            return _kept(text, dropped)

        return one

    return make


def _probe_group(probes: pa.Table, arrays: pa.Table) -> pa.Table:
    if not len(arrays) or not len(probes):
        return probes.select(["row", "hash"]).slice(0, 0)
    row = arrays.slice(0, 1).to_pylist()[0]
    shard = Shard(row["bits"], row["sizes"], row["prints"], row["counts"])
    found = shard.documents(probes["hash"].to_numpy().astype(np.int64).view(np.uint64))
    return probes.select(["row", "hash"]).filter(pa.array(found > 0))


def _routed(docs: DataFrame, index: DataFrame, shards: int, min_chars: int, text_col: str, out: str) -> DataFrame:
    """The same result with the index left distributed: line hashes travel to their shard."""
    row, found = free_name(docs, "_row"), free_name(docs, "_hits")
    keyed = docs.withColumn(row, F.xxhash64(F.col(text_col)))
    probes = saved(keyed.select(
        F.col(row).alias("row"), F.explode(_hashes(min_chars)(F.col(text_col))["hashes"]).alias("hash")
    ).distinct())
    salts = probes.count() // (PROBES_PER_TASK * shards) + 1
    probes = probes.withColumn("shard", F.pmod("hash", F.lit(shards)).cast("int")).withColumn(
        "salt", F.pmod("row", F.lit(salts)).cast("int"))
    arrays = index.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    hits = (
        probes.groupBy("shard", "salt").cogroup(arrays.groupBy("shard", "salt"))
        .applyInArrow(_probe_group, "row bigint, hash bigint")
        .groupBy(F.col("row").alias(row)).agg(F.collect_list("hash").alias(found))
    )

    def one(text: bytes, hits: list[int] | None) -> tuple:
        known = set(hits or ())
        return _kept(text, [_hash(k) in known for k in line_keys(text)])

    drop = text_function("text string, n_lines bigint, n_dropped bigint", lambda: one)
    return keyed.join(hits, row, "left").withColumn(out, drop(F.col(text_col), F.col(found))).select(*docs.columns, out)


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, text_col: str = "text",
    out: str = "deduped", broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """``docs`` with a struct ``out`` of ``text``, ``n_lines`` and ``n_dropped``.

    Lines are compared without white space at their ends and without regard to the case of
    A-Z. A line of at least ``min_chars`` characters found in at least ``min_docs`` rows is
    removed everywhere; the other lines stay as they are, joined by line feeds. A line
    repeated within one document counts once for it. Null and empty texts are one empty
    line; repeated rows count as documents of their own; a column already named ``out`` is
    replaced, and all other columns pass through unread.
    """
    index, shards = line_index(docs, min_docs, min_chars, text_col)
    total = index.agg(F.sum(F.length("bits") + F.length("prints") + F.length("counts"))).first()[0] or 0
    docs = docs.drop(out)
    if total > broadcast_bytes:
        return _routed(docs, index, shards, min_chars, text_col, out)
    arrays = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in index.collect()])
    drop = text_function("text string, n_lines bigint, n_dropped bigint", _probing(arrays, shards, min_docs, min_chars))
    return docs.withColumn(out, drop(F.col(text_col)))


def deduped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, the lines dropped as repeated, and a digest of what is kept."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    result = drop_repeated_lines(docs)
    return result.select(
        "doc_id", "deduped.n_lines", "deduped.n_dropped",
        F.sha2(F.col("deduped.text").cast("binary"), 256).alias("kept_sha256"),
    )
