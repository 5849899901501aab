"""Groups documents whose sets of word shingles have a high Jaccard similarity.

1. Equal shingle sets are one node of the graph, however many documents share them.
2. Every set keeps its ``SKETCH`` least shingle hashes. Two similar sets share at least
   ``SHARED`` of them, so they also share one of the ``SKETCH - SHARED + 1`` rarest, rarity
   being the number of sets that hold a hash in their sketch. Sets that share such a rare
   hash belong to one block; passages common to many documents are not rare and join nothing.
3. Within a block, a T-occurrence search over whole sets finds the partners of each set: the
   short inverted lists are heap-merged, the long ones probed by binary search, and only
   sets that occur in enough lists remain. Partners already known to be in the same group
   are skipped, so a large group of near copies costs about as much as its links.

Sets of up to ``WHOLE`` shingles are compared on all of them in step 2, so nothing is missed.
For larger ones, two sets at a similarity of 0.8 share on average 51 of 64 hashes; they share
fewer than ``SHARED`` with a probability below 1e-11.
"""

from __future__ import annotations

import heapq
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candyflow.llm.components import connected_components
from candyflow.llm.texts import WordHashes, saved, table, text_function

SKETCH, SHARED, WHOLE = 64, 27, 51
BLOCK_SHINGLES = 10_000_000
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                    0x85EBCA77C2B2AE63], dtype=np.uint64)


def shingle_set(text: bytes, hashes: WordHashes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words, or of the one shorter run."""
    words = np.array([hashes[w] for w in text.lower().split()], dtype=np.int64).view(np.uint64)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        runs += words[i:i + len(runs)]
        runs *= FACTORS[i % len(FACTORS)]
        runs ^= runs >> np.uint64(31)
    return np.unique(runs)


def _set_key(runs: np.ndarray) -> int:
    """One 64-bit hash for a whole set."""
    return xxhash.xxh3_64_intdigest(runs.tobytes()) - (1 << 63)


def _sketches(size: int):
    def make():
        hashes = WordHashes()

        def one(text: bytes) -> tuple:
            runs = shingle_set(text, hashes, size)
            return (len(runs), _set_key(runs) if len(runs) else None, runs[:SKETCH].view(np.int64))

        return one

    return text_function("n bigint, set_key bigint, sketch array<bigint>", make)


def _whole_sets(size: int):
    def make():
        hashes = WordHashes()

        def one(text: bytes) -> tuple:
            runs = shingle_set(text, hashes, size)
            return (_set_key(runs), runs.tobytes())

        return one

    return text_function("set_key bigint, runs binary", make)


def _rare_hashes(sets: DataFrame, percent: int) -> DataFrame:
    """``(set_key, token)``: the rarest sketch hashes of each set that other sets hold too."""
    tokens = sets.select("set_key", F.explode("sketch").alias("token"))
    held = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = tokens.join(held, "token").groupBy("set_key").agg(
        F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("shared"))
    whole = F.ceil(F.col("n") * percent / 100)
    width = F.least(F.col("n"), F.lit(SKETCH))
    needed = width - F.when(F.col("n") <= WHOLE, whole).otherwise(SHARED) + 1
    taken = needed - (width - F.size("shared"))  # hashes that no other set holds come first and join nothing
    return (
        shared.join(sets.select("set_key", "n"), "set_key").where(taken > 0)
        .select("set_key", F.explode(F.slice("shared", F.lit(1), taken.cast("int"))["token"]).alias("token"))
    )


def _blocks(sets: DataFrame, percent: int) -> DataFrame:
    """``(node, root)``: sets that may be similar, directly or through others, share a root."""
    rare = saved(_rare_hashes(sets, percent))
    hubs = rare.groupBy("token").agg(F.min("set_key").alias("hub"), F.count(F.lit(1)).alias("sets"))
    edges = rare.join(hubs.where("sets > 1"), "token").select(F.col("set_key").alias("a"), F.col("hub").alias("b"))
    return connected_components(edges)


class InvertedLists:
    """For each shingle, the ascending numbers of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        runs = np.concatenate(sets) if sets else np.array([], dtype=np.uint64)
        order = np.argsort(runs, kind="stable")
        self.owners = owners[order]
        self.runs, self.starts = np.unique(runs[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(runs))

    def search(self, runs: np.ndarray, least: int, wanted) -> list[tuple[int, int]]:
        """``(set, overlap)`` of the sets holding at least ``least`` of ``runs`` for which ``wanted`` holds."""
        at = np.searchsorted(self.runs, runs)
        at[at == len(self.runs)] = 0
        at = at[self.runs[at] == runs]
        if len(at) < least:
            return []
        at = at[np.argsort(self.ends[at] - self.starts[at], kind="stable")]
        lists = [self.owners[s:e] for s, e in zip(self.starts[at], self.ends[at])]
        short, long = lists[:len(lists) - least + 1], lists[len(lists) - least + 1:]
        merged = groupby(heapq.merge(*(part.tolist() for part in short)))
        counts = {owner: sum(1 for _ in same) for owner, same in merged if wanted(owner)}
        if not counts:
            return []
        found, overlap = np.array(list(counts)), np.array(list(counts.values()))
        for i, part in enumerate(long):
            place = np.minimum(np.searchsorted(part, found), len(part) - 1)
            overlap = overlap + (part[place] == found)
            possible = overlap + len(long) - i - 1 >= least
            if not possible.all():
                found, overlap = found[possible], overlap[possible]
                if not len(found):
                    break
        return list(zip(found.tolist(), overlap.tolist()))


def _linking(percent: int):
    """Links within one block, or between two parts of a block too large for one task."""

    def link(rows: pa.Table) -> pa.Table:
        first, second = rows["first"][0].as_py(), rows["second"][0].as_py()
        by_key = dict(zip(rows["set_key"].to_pylist(), zip(rows["part"].to_pylist(), rows["runs"].to_pylist())))
        keys = sorted(by_key, key=lambda k: (len(by_key[k][1]), k))
        sets = [np.frombuffer(by_key[k][1], dtype=np.uint64) for k in keys]
        parts = [by_key[k][0] for k in keys]
        group = list(range(len(keys)))

        def root(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        lists, links = InvertedLists(sets), []
        for i, runs in enumerate(sets):
            def wanted(j: int) -> bool:
                return (j < i and (first == second or parts[i] != parts[j])
                        and 100 * len(sets[j]) >= percent * len(runs) and root(j) != root(i))

            for j, overlap in lists.search(runs, -(-percent * len(runs) // 100), wanted):
                if 100 * overlap >= percent * (len(runs) + len(sets[j]) - overlap) and root(i) != root(j):
                    group[root(i)] = root(j)
                    links.append((keys[i], keys[j]))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def similar_groups(
    docs: DataFrame, percent: int = 80, size: int = 5, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row ``(doc_id, n_shingles, component_id)`` per row of ``docs``.

    Two documents are linked when ``100 * intersection >= percent * union`` over their distinct
    runs of ``size`` words, for a ``percent`` of 80 or more; a document with fewer words is
    one run. A component's id is its smallest document id. Documents without words (null,
    empty, blank) have no shingles and are alone; repeated rows each get a row and share a
    component; rows without an id link nothing and get the id of their equals, or null.
    """
    if percent < 80:
        raise ValueError("sketches are sized for a similarity of 80 percent or more")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = saved(docs.select("doc_id", _sketches(size)(F.col("text")).alias("s")).select("doc_id", "s.*"))
    sets = saved(
        rows.where("set_key is not null and doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.min("n").alias("n"), F.any_value("sketch").alias("sketch")))
    blocks = saved(
        _blocks(sets, percent).join(sets.select(F.col("set_key").alias("node"), "doc_id", "n"), "node"))
    parts = blocks.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("parts"))
    members = blocks.join(parts, "root").select(
        "doc_id", "root", "parts", F.col("node").alias("set_key"), F.pmod("node", "parts").cast("int").alias("part"))
    whole = (
        docs.join(members, "doc_id")
        .select("root", "parts", "part", "set_key", _whole_sets(size)(F.col("text")).alias("s"))
        .where("s.set_key = set_key")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("root", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"),
                "part", "set_key", "s.runs"))
    links = whole.groupBy("root", "first", "second").applyInArrow(_linking(percent), "a bigint, b bigint")
    groups = connected_components(links)
    named = groups.join(sets.select(F.col("set_key").alias("node"), "doc_id"), "node")
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = groups.join(smallest, "root").select(F.col("node").alias("set_key"), "component_id")
    labels = sets.select("set_key", "doc_id").join(linked, "set_key", "left").select(
        "set_key", F.coalesce("component_id", "doc_id").alias("component_id"))
    return rows.join(labels, "set_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its shingle set and the group of similar documents it is in."""
    return similar_groups(table(spark, folder, "documents"))
