"""The trie of all prefixes that conversations share, built as a burst trie.

Every turn becomes an id of fixed width, so a conversation is one binary path, and equal
conversations are one path with a list of their ids.

1. At first all paths lie in one container, under the root. A container with more than ``LIMIT``
   paths is burst at the first turn in which they differ, and each next turn is the head of a new
   container. Only what lay in such containers is looked at again, so there are as many rounds
   as full containers lie below each other.
2. The remaining containers are dealt out by head, sorted, and swept: while paths pass in order,
   the open nodes are those of the last path, and a node is complete once a path leaves it.
3. The nodes that were burst add up what the containers below them report.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candyflow.llm.texts import saved

LIMIT = 250
#: Bytes of a turn in a path: an MD5 digest of role and text, and the length of the text.
WIDTH = 24
#: Ids of equal conversations are listed in blocks of this many bits of the id.
BLOCK_BITS = 16
#: Heads up to this number are sent to every task, about 100 MB; more are joined by shuffling.
MOST_SENT = 1_000_000
NO_ENDS = hashlib.sha256().hexdigest()
NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string")


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn as hexadecimal text; a null role or text counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)),
                    F.lpad(F.hex(F.octet_length(text)), WIDTH * 2 - 32, "0"))


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: the turn ids of each conversation of ``turns(conv_id, turn, role, text)``.

    Turns are in order of ``turn``, null first, and equal ones in order of role and text;
    repeated rows are turns of their own. Other columns are not read.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows")).select(
        "conv_id", F.transform("rows", lambda r: turn_id(r["role"], r["text"])).alias("turns"))


def _prefix(path: Column, depth: Column) -> Column:
    return F.substring(path, F.lit(1), (depth * WIDTH).cast("int"))


def _key(path: Column, depth: Column) -> Column:
    return F.unhex(F.md5(_prefix(path, depth)))


def _joined(rows: DataFrame, heads: DataFrame, count: int, how: str) -> DataFrame:
    return rows.join(F.broadcast(heads) if count <= MOST_SENT else heads, "head", how)


def _containers(paths: DataFrame, limit: int) -> DataFrame:
    """``paths`` with the ``depth`` and the ``head`` of their container; ``ends`` holds if the head is burst and its own path."""
    done, rest = [], paths.withColumn("depth", F.lit(0))
    first, last = F.col("first"), F.col("last")
    shared = F.size(F.filter(F.sequence(F.lit(0), F.floor(F.length("first") / WIDTH)), lambda i: _prefix(first, i) == _prefix(last, i))) - 1
    while True:
        here = rest.withColumn("head", _key(F.col("path"), F.col("depth")))
        full = saved(
            here.groupBy("head").agg(F.count(F.lit(1)).alias("paths"), F.min("path").alias("first"), F.max("path").alias("last"))
            .where((F.col("paths") > limit) & (first != last)).select("head", shared.alias("shared")))
        count = full.count()
        if not count:
            return reduce(DataFrame.union, [*done, here.withColumn("ends", F.lit(False))])
        marked = _joined(here, full, count, "left").withColumn("depth", F.coalesce("shared", "depth"))
        burst, over = F.col("shared").isNotNull(), F.length("path") == F.col("depth") * WIDTH
        done.append(marked.where(~burst | over).select(*paths.columns, "depth", _key(F.col("path"), F.col("depth")).alias("head"),
                                                       burst.alias("ends")))
        rest = saved(marked.where(burst & ~over).select(*paths.columns, (F.col("depth") + 1).alias("depth")))


class Node:
    """A prefix on the way from a container's head to the last path."""

    __slots__ = ("depth", "parent", "conv_id", "n", "size", "children", "leaves", "saved", "ends", "path")

    def __init__(self, depth: int, parent: Node | None, size: int):
        self.depth, self.parent, self.size = depth, parent, size
        self.conv_id, self.n, self.children, self.leaves, self.saved, self.ends = None, 0, 0, 0, 0, None
        self.path: bytes | None = None

    def add(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n += n

    def end(self, ids: str) -> None:
        if self.ends is None:
            self.ends = hashlib.sha256(ids.encode())
        else:
            self.ends.update(b"," + ids.encode())

    def close(self) -> None:
        """Called once all paths through this node have passed."""
        self.leaves = self.leaves or 1
        self.saved += (self.n - 1) * self.size
        if self.parent:
            self.parent.add(self.conv_id, self.n)
            self.parent.children += 1
            self.parent.leaves += self.leaves
            self.parent.saved += self.saved


def sweep(depth: int, paths: Iterator[tuple[bytes, int, int, str]]) -> list[Node]:
    """The nodes of one container whose head has ``depth`` turns, the head first.

    Only the head keeps its path. ``paths`` gives the path, the number of its conversations, their least id and all their
    ids as text, in order of the path; parts of one path follow in order of the ids.
    """
    nodes: list[Node] = []
    open_nodes: list[Node] = []
    last = b""
    for path, n, conv_id, ids in paths:
        shared = len(commonprefix([last, path])) // WIDTH
        while open_nodes and open_nodes[-1].depth > shared:
            open_nodes.pop().close()
        for at in range(shared + 1 if open_nodes else depth, len(path) // WIDTH + 1):
            size = int.from_bytes(path[at * WIDTH - 8:at * WIDTH]) if at else 0
            open_nodes.append(Node(at, open_nodes[-1] if open_nodes else None, size))
            nodes.append(open_nodes[-1])
        nodes[0].path = path[:depth * WIDTH]
        open_nodes[-1].add(conv_id, n)
        open_nodes[-1].end(ids)
        last = path
    while open_nodes:
        open_nodes.pop().close()
    return nodes


def _swept(containers: DataFrame) -> DataFrame:
    """All nodes of ``containers``; ``top`` is the path of a container's head and null for the nodes below it."""
    schema = to_arrow_schema(StructType.fromDDL(NODE + ", top binary, ends boolean"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        found = []
        for (_, depth, ends), paths in groupby(rows, itemgetter(0, 1, 2)):
            nodes = sweep(depth, map(itemgetter(3, 5, 6, 7), paths))
            found += [(node.conv_id, node.depth, node.parent and node.parent.conv_id, node.n, node.children,
                       0 if ends else node.leaves, 0 if ends else node.saved, node.ends and node.ends.hexdigest(),
                       node.path, ends) for node in nodes]
            if len(found) > 10_000:
                yield batch_of(found)
                found = []
        if found:
            yield batch_of(found)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    order = ["head", "depth", "ends", "path", "block"]
    return containers.select(*order, "n", "conv_id", "ids").repartition("head").sortWithinPartitions(*order).mapInArrow(
        run, NODE + ", top binary, ends boolean")


def _burst_heads(tops: DataFrame) -> DataFrame:
    """The nodes that were burst, with their key ``head`` and that of their parent, ``above``."""
    last = F.col("depth") - F.when(F.col("ends"), 0).otherwise(1)
    below = tops.where(last >= 0).withColumn("at", F.explode(F.sequence(F.lit(0), last)))
    heads = below.groupBy(_key(F.col("top"), F.col("at")).alias("head")).agg(
        F.min("conv_id").alias("conv_id"), F.max("at").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.count_if(~F.col("ends") & (F.col("at") == last)).alias("tops"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved"), F.max(F.when(F.col("ends") & (F.col("at") == last), F.col("ends_sha256"))).alias("ends_sha256"),
        F.min(_prefix(F.col("top"), F.col("at"))).alias("path"))
    size = F.when(F.col("depth") == 0, 0).otherwise(F.conv(F.hex(F.substring("path", -8, 8)), 16, 10).cast("bigint"))
    heads = saved(heads.withColumn("own", (F.col("n_convs") - 1) * size))
    sums = heads.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("depth")))).groupBy(
        _key(F.col("path"), F.col("at")).alias("head")).agg(
        F.sum("own").alias("own_saved"), F.count_if(F.col("at") == F.col("depth") - 1).alias("heads"))
    return heads.join(sums, "head").select(
        "head", F.when(F.col("depth") > 0, _key(F.col("path"), F.col("depth") - 1)).alias("above"), "conv_id", "depth",
        "n_convs", (F.col("tops") + F.col("heads")).alias("n_children"), "n_leaves",
        (F.col("saved") + F.col("own_saved")).alias("saved_tokens"), "ends_sha256")


def prefix_trie(sequences: DataFrame, limit: int = LIMIT) -> DataFrame:
    """One row per different prefix of ``sequences(conv_id, turns)``, the empty one included.

    Returns ``conv_id`` (the least of the conversations that start with the prefix), ``depth``
    (its number of turns), ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children, the node included), ``saved_tokens`` (bytes of turn
    texts that need not be processed again when conversations share them) and ``ends_sha256``
    (a digest of the ids of the conversations that end there, ascending, joined by commas).

    ``turns`` is as in ``turn_sequences``; null or empty means no turns. Conversations without
    an id are left out, and without any conversation there is no node. An id may occur once.
    ``limit`` decides how the work is divided, not the result.
    """
    rows = sequences.where("conv_id is not null").select(
        "conv_id", F.unhex(F.array_join(F.coalesce("turns", F.array().cast("array<string>")), "")).alias("path"))
    paths = saved(
        rows.groupBy("path", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
            F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .select("path", "block", "n", F.get("ids", F.lit(0)).alias("conv_id"),
                F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))
    nodes = saved(_swept(_containers(paths, limit)))
    heads = saved(_burst_heads(nodes.where("top is not null")))
    parents = heads.select("head", F.col("conv_id").alias("parent"))
    count = heads.count()
    columns = [c.split()[0] for c in NODE.split(", ")]
    tops = nodes.where("top is not null and not ends").withColumn(
        "head", F.when(F.col("depth") > 0, _key(F.col("top"), F.col("depth") - 1))).union(
        heads.select(*(c if c != "parent_conv_id" else F.lit(None).cast("bigint").alias(c) for c in columns),
                     F.lit(None).cast("binary"), F.lit(False), "above"))
    tops = _joined(tops, parents, count, "left").withColumn("parent_conv_id", F.col("parent"))
    return nodes.where("top is null").select(columns).union(tops.select(columns)).withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
