"""Aligns the tokens that two tokenizers make of the same texts.

Byte offsets where tokens of both end cut a text into groups, the smallest spans that both
tokenizers cover with whole tokens. A chunk of a text gives a ``Fragment``: the tokens up to its first
such offset, the closed groups, and the tokens after its last one. Joining two fragments closes
the group between them; how joins are nested does not matter. Long texts are therefore cut into
chunks that any task can take, and their fragments are joined in a tree.

Neither tokenizer has tokens that reach across a single space between two other characters, except
with the space in front, so chunks that are cut there keep the tokens of the whole text.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import re
from base64 import b64decode
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candyflow.llm.texts import saved, table, text_function
from candyflow.session import work_folder

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: The pattern that belongs to the byte-level vocabulary: texts are split by it before bytes are merged.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts above this number of characters are cut into chunks of about this size.
CHUNK = 1 << 16
#: Fragments joined by one task in one step.
FAN_IN = 16
#: Counts of up to this many pairs of ids are sent to every task, about 200 MB; more are joined by shuffling.
MOST_SENT = 4_000_000
WORD_START = re.compile(r"(?<=\S) (?=\S)")
ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
           "pairs array<bigint>, times array<bigint>")


def spelt(tokens: pa.Array, ids: np.ndarray) -> bytes:
    """The bytes of ``tokens`` number ``ids``, one after the other."""
    taken = tokens.take(pa.array(ids))
    size = int(np.frombuffer(taken.buffers()[1], np.int32, len(ids) + 1)[-1])
    return taken.buffers()[2].slice(0, size).to_pybytes() if size else b""


class Tokenizers:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, folder: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(os.path.join(folder, BYTE_LEVEL_FILE), "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.a_bytes = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        self.b_bytes = pa.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                 for i, p in enumerate(pieces)], pa.binary())
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens.to_pylist()]) for tokens in (self.a_bytes, self.b_bytes))
        # Ids as text, each followed by what separates it from the next one: within its side, or at the side's end.
        names = [f"{i}{end}".encode() for ends, n in ((",|", len(ranks)), (",;", len(pieces))) for i in range(n) for end in ends]
        self.names = pa.array(names, pa.binary())

    def encode(self, text: str) -> Run | None:
        """The tokens of ``text`` with a space in front; None for an empty text or if its tokens do not spell it."""
        if not text:
            return None
        a = np.array(self.a.encode_ordinary(" " + text), np.int64)
        b = np.array(self.b.encode(text, num_threads=1), np.int64)
        if not spelt(self.a_bytes, a) == (" " + text).encode() == spelt(self.b_bytes, b):
            return None
        return Run(a, np.cumsum(self.a_sizes[a]), b, np.cumsum(self.b_sizes[b]))


@cache
def tokenizers_in(folder: str) -> Tokenizers:
    """The tokenizers of ``folder``, loaded once by each Python worker and kept for its later tasks."""
    return Tokenizers(folder)


@dataclass
class Run:
    """Consecutive tokens of both tokenizers, with the offsets at which they end."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: Run) -> Run:
        return Run(*(np.concatenate(pair) for pair in zip(vars(self).values(), vars(other).values())))

    def cut(self, start: int, end: int) -> Run:
        """The tokens that end after ``start`` and not after ``end``."""
        a = slice(*np.searchsorted(self.a_ends, [start, end], "right"))
        b = slice(*np.searchsorted(self.b_ends, [start, end], "right"))
        return Run(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])

    def moved(self, by: int) -> Run:
        return Run(self.a, self.a_ends + by, self.b, self.b_ends + by)


@dataclass
class Groups:
    """Closed groups: their text, their number, the tokens in them, and the linked pairs of ids, one per link."""

    text: bytes
    n_groups: int
    n_a: int
    n_b: int
    pairs: np.ndarray

    def __add__(self, other: Groups) -> Groups:
        return Groups(self.text + other.text, self.n_groups + other.n_groups, self.n_a + other.n_a, self.n_b + other.n_b,
                      np.concatenate([self.pairs, other.pairs]))


def closed(run: Run, tokenizers: Tokenizers) -> Groups:
    """The groups of a run that begins and ends at an offset where tokens of both end."""
    if not len(run.a):
        return Groups(b"", 0, 0, 0, np.array([], np.int64))
    over_a, over_b = np.searchsorted(run.b_ends, run.a_ends), np.searchsorted(run.a_ends, run.b_ends)
    last_a, last_b = run.b_ends[over_a] == run.a_ends, run.a_ends[over_b] == run.b_ends
    # Every offset at which some token ends lies in one link, that of the tokens that hold the byte before it.
    a, b = run.a, run.b
    pairs = np.concatenate([(a << 32) + b[over_a], ((a[over_b] << 32) + b)[~last_b]])
    starts_a, starts_b = (np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (last_a, last_b))
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + starts_b[group_a]] = a * 2 + last_a
    order[np.arange(len(b)) + starts_a[group_b + 1]] = (b + len(tokenizers.a_bytes)) * 2 + last_b
    return Groups(spelt(tokenizers.names, order), int(last_a.sum()), len(a), len(b), pairs)


@dataclass
class Fragment:
    """A chunk of ``size`` bytes: ``head`` up to its first common offset, ``groups``, ``tail``.

    Offsets count from the start of the chunk. Without a common offset, all of it is head.
    """

    size: int
    head: Run
    groups: Groups | None = None
    tail: Run | None = None


def fragment(run: Run, size: int, tokenizers: Tokenizers) -> Fragment:
    common = np.intersect1d(run.a_ends, run.b_ends, assume_unique=True)
    if not len(common):
        return Fragment(size, run)
    first, last = int(common[0]), int(common[-1])
    return Fragment(size, run.cut(-size, first), closed(run.cut(first, last), tokenizers), run.cut(last, 2 * size))


def joined(left: Fragment, right: Fragment, tokenizers: Tokenizers) -> Fragment:
    """The fragment of two chunks in a row; this is associative."""
    size, head = left.size + right.size, right.head.moved(left.size)
    tail = right.tail and right.tail.moved(left.size)
    if left.groups is None:
        return Fragment(size, left.head + head, right.groups, tail)
    if right.groups is None:
        return Fragment(size, left.head, left.groups, left.tail + head)
    return Fragment(size, left.head, left.groups + closed(left.tail + head, tokenizers) + right.groups, tail)


def whole(text: Fragment | None, tokenizers: Tokenizers) -> tuple:
    """The fields of ``ALIGNED`` for the fragment of a whole text."""
    if text is None:
        return 0, 0, 0, 0, "", [], []
    groups = closed(text.head, tokenizers)
    groups = groups + text.groups if text.groups else groups
    pairs, times = np.unique(groups.pairs, return_counts=True)
    digest = hashlib.sha256(memoryview(groups.text)[:-1]).hexdigest()
    return groups.n_a, groups.n_b, groups.n_groups, len(groups.pairs), digest, pairs, times


def cut_text(text: str, size: int) -> list[str]:
    """``text`` cut at word starts into parts of at least ``size`` characters; each lacks the space in front of it."""
    parts, start = [], 0
    while cut := WORD_START.search(text, start + size):
        parts.append(text[start:cut.start()])
        start = cut.end()
    return [*parts, text[start:]]


def _with_tokenizers(folder: str, fields: str, one):
    """A column function from texts to ``fields``, given by ``one`` of the text's bytes and the tokenizers."""
    return text_function(fields, lambda: lambda text: one(text, tokenizers_in(folder)))


def _fragment_of(text: bytes, tokenizers: Tokenizers) -> Fragment | None:
    run = tokenizers.encode(text.decode())
    return run and fragment(run, len(text) + 1, tokenizers)


def _long_texts(docs: DataFrame, folder: str, chunk: int) -> DataFrame:
    """``(doc_id, fragment)`` of texts that are cut into chunks; fragments are joined in steps of ``FAN_IN``."""
    cut = text_function("parts array<string>", lambda: lambda text: (cut_text(text.decode(), chunk),))
    make = _with_tokenizers(folder, "fragment binary", lambda text, tokenizers: (pickle.dumps(_fragment_of(text, tokenizers)),))
    chunks = docs.withColumn("row", F.monotonically_increasing_id()).select(
        "doc_id", "row", F.posexplode(cut(F.col("text"))["parts"]).alias("chunk", "text")).repartition("row", "chunk")
    fragments = chunks.select("doc_id", "row", "chunk", make(F.col("text"))["fragment"].alias("fragment"))

    def join(rows: pa.Table) -> pa.Table:
        parts = [pickle.loads(f) for f in rows.sort_by("chunk")["fragment"].to_pylist()]
        total = None if None in parts else reduce(lambda x, y: joined(x, y, tokenizers_in(folder)), parts)
        return rows.slice(0, 1).select(["doc_id", "row", "next"]).append_column("fragment", pa.array([pickle.dumps(total)], pa.binary()))

    most = (docs.agg(F.max(F.length("text"))).first()[0] or 0) // chunk + 1
    while most > 1:
        fragments = fragments.withColumn("next", F.floor(F.col("chunk") / FAN_IN).cast("int")).groupBy("row", "next").applyInArrow(
            join, "doc_id bigint, row bigint, next int, fragment binary").withColumnRenamed("next", "chunk")
        most = -(-most // FAN_IN)
    return fragments.select("doc_id", "fragment")


def align_texts(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """How the tokens of both tokenizers in ``folder`` lie over each other in every text, with a space in front.

    Returns one row ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` per
    row of ``docs``, repeated rows included. Two tokens are linked where they share bytes. The count
    of a pair of ids is the number of its links in all texts: ``count_sum`` adds it up over the
    text's links, and ``n_best`` counts the links whose pair no other pair with the same second id
    outdoes. Groups are written as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those that
    some tokenizer does not spell byte by byte, have no tokens: all counts are 0, the digest is
    empty. ``chunk`` decides how the work is divided, not the result. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    align = _with_tokenizers(folder, ALIGNED, lambda text, tokenizers: whole(_fragment_of(text, tokenizers), tokenizers))
    finish = _with_tokenizers(folder, ALIGNED, lambda part, tokenizers: whole(pickle.loads(part), tokenizers))
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    aligned = docs.where(~is_long).select("doc_id", align(F.col("text")).alias("t")).union(
        _long_texts(docs.where(is_long), folder, chunk).select("doc_id", finish(F.col("fragment"))))
    stored = work_folder(docs.sparkSession, "aligned")
    aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "t.*").write.parquet(stored)
    texts = docs.sparkSession.read.parquet(stored)
    links = texts.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    counts = saved(links.groupBy("pair").agg(F.sum("times").alias("count")))
    second = F.col("pair").bitwiseAND((1 << 32) - 1)
    highest = counts.groupBy(second.alias("b")).agg(F.max("count").alias("highest"))
    counts_sent = counts.count() <= MOST_SENT
    counts = counts.withColumn("b", second).join(F.broadcast(highest), "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    sums = links.join(F.broadcast(counts) if counts_sent else counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return texts.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The alignment of all documents, by the tokenizers in the folder that TOKENIZER_DIR names."""
    return align_texts(table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
