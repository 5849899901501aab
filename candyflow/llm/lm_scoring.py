"""Scores texts with an n-gram language model, a weighted backoff automaton.

A state is a history of words that the corpus holds, and every n-gram of the corpus is an arc
from its history, also one that occurs once. A word without an arc takes the state's failure
arc, which costs the state's backoff weight, to the next shorter history, and in the end to
single words. Each text is read once from left to right; the traversal carries its state and
adds up log probabilities.

The automaton grows with the corpus, so no task holds all of it. Texts are read into chunks of
about ``CHUNK_TOKENS`` tokens. A chunk sends each n-gram it holds once, with how often it holds
it, to the range of hashes that counts it, gets the count over the whole corpus back, and
builds the part of the automaton that its own texts can reach. This goes by length: an n-gram
around a shorter one that occurs nowhere else occurs nowhere else either, and is not sent.
Smoothing needs the counts of n-grams alone, never all arcs of one history, so no frequent word
or phrase gathers in a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candyflow.llm.quality import in_fold
from candyflow.llm.texts import binary_list, saved, saved_by, table

ORDER = 3
#: Occurrences that the next shorter history counts for, beside those of a history itself.
PRIOR = 30.0
ADDED = 0.1
#: The end of a text counts as a token; no word is empty, so the empty word stands for it.
END = b""
CHUNK_TOKENS = 1_000_000
RANGE_TOKENS = 500_000
ANSWER = "length int, chunk bigint, range bigint, totals binary, alone binary, learned bigint"


def tokens_of(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def packed(values: np.ndarray) -> bytes:
    """The numbers compressed with their first bytes together, then their second bytes, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, kept as differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


class _Chunk:
    """Texts of one task, with their words numbered as they come."""

    def __init__(self):
        self.ids, self.codes, self.numbers, self.size = [], [], {}, 0

    def add(self, doc_id, text: bytes) -> None:
        tokens, numbers = tokens_of(text), self.numbers
        self.ids.append(doc_id)
        self.codes.append(np.fromiter((numbers.setdefault(t, len(numbers)) for t in tokens), np.int32, len(tokens)))
        self.size += len(tokens)

    def row(self, learn: bool, id_type: pa.DataType) -> pa.RecordBatch:
        hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in self.numbers], np.uint64)
        words, codes = np.unique(hashes, return_inverse=True)
        return pa.RecordBatch.from_pydict({
            "ids": pa.array([self.ids], pa.list_(id_type)), "learn": [learn], "size": [self.size],
            "lengths": pa.array([[len(c) for c in self.codes]], pa.list_(pa.int32())), "words": [packed_keys(words)],
            "codes": [packed(codes.astype(np.int32)[np.concatenate(self.codes)])]})


def _chunks(docs: DataFrame) -> DataFrame:
    """All texts in chunks, those to learn from apart from the others, stored by chunk once for all later steps."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, id_type = {}, None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text, learn in zip(batch.column(0).to_pylist(), binary_list(batch.column(1)), batch.column(2).to_pylist()):
                chunk = waiting.setdefault(learn, _Chunk())
                chunk.add(doc_id, text)
                if chunk.size >= CHUNK_TOKENS:
                    yield waiting.pop(learn).row(learn, id_type)
        for learn, chunk in waiting.items():
            yield chunk.row(learn, id_type)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", "learn").mapInArrow(
        gather, f"ids array<{id_type}>, learn boolean, size bigint, lengths array<int>, words binary, codes binary")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return saved_by(rows.withColumn("chunk", F.monotonically_increasing_id()), "chunk", buckets)


def _look_up(chunk: pa.Table, answers: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The corpus counts of the n-grams that end at each token of a chunk, as far as answered.

    Returns the counts, a row for each length; which n-grams exist, as those that would begin
    before their text do not; and the different keys of the first length without answers with
    their counts in the chunk, in the order in which they are asked for and answered.
    """
    (row,) = chunk.select(["learn", "lengths", "words", "codes"]).to_pylist()
    lengths, codes, words = np.array(row["lengths"]), unpacked(row["codes"], np.int32), unpacked_keys(row["words"])
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    real = place >= np.arange(order)[:, None]
    found = np.where(real, int(row["learn"]), 0)
    answered = answers.sort_by([("length", "ascending"), ("range", "ascending")]).to_pydict()
    single, keys = words[codes], words[codes]
    different, which, sent = words, codes, real[0]
    for length in range(order):
        if length:
            # The key of an n-gram mixes that of its history with its last word.
            keys = np.roll(keys, 1) * np.uint64(0x9E3779B97F4A7C15) + single
            keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            keys ^= keys >> np.uint64(31)
            sent = real[length] & ~alone & ~np.roll(alone, 1)
            different, which = np.unique(keys[sent], return_inverse=True)
        parts = [i for i, n in enumerate(answered["length"]) if n == length]
        if len(different) and not parts:
            break
        alone = np.ones(len(codes), bool)
        if parts:
            found[length][sent] = np.concatenate([unpacked(answered["totals"][i], np.int64) for i in parts])[which]
            alone[sent] = np.concatenate([unpacked(answered["alone"][i], np.bool_) for i in parts])[which]
    return found, real, different, np.bincount(which, minlength=len(different))


def _answers(chunks: DataFrame, answers: DataFrame, length: int, ranges: int) -> DataFrame:
    """Corpus counts of the n-grams of one length, for each chunk and range of keys that it asks for.

    ``totals`` counts the texts to learn from, ``alone`` marks what occurs once in all texts, and
    ``learned`` adds up to the number of different n-grams in the texts to learn from.
    """
    def ask(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        _, _, keys, counts = _look_up(chunk, answers, length + 1)
        edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
        cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
        parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.table({
            "chunk": pa.array(chunk["chunk"].to_pylist() * len(parts), pa.int64()),
            "learn": pa.array(chunk["learn"].to_pylist() * len(parts), pa.bool_()),
            "range": pa.array([k for k, _, _ in parts], pa.int64()),
            "keys": pa.array([packed_keys(keys[a:b]) for _, a, b in parts], pa.binary()),
            "counts": pa.array([packed(counts[a:b]) for _, a, b in parts], pa.binary())})

    def count(asked: pa.Table) -> pa.Table:
        keys = [unpacked_keys(k) for k in asked["keys"].to_pylist()]
        sizes = [len(k) for k in keys]
        counts = np.concatenate([unpacked(c, np.int64) for c in asked["counts"].to_pylist()])
        different, which = np.unique(np.concatenate(keys), return_inverse=True)
        everywhere, totals = np.zeros((2, len(different)), np.int64)
        np.add.at(everywhere, which, counts)
        np.add.at(totals, which, counts * np.repeat(asked["learn"].to_numpy(), sizes))
        ends = np.cumsum(sizes)[:-1]
        return pa.table({
            "length": pa.array([length] * len(keys), pa.int32()), "chunk": asked["chunk"], "range": asked["range"],
            "totals": pa.array([packed(t) for t in np.split(totals[which], ends)], pa.binary()),
            "alone": pa.array([packed(t) for t in np.split((everywhere == 1)[which], ends)], pa.binary()),
            "learned": pa.array([int((totals > 0).sum())] + [0] * (len(keys) - 1), pa.int64())})

    requests = chunks.drop("ids").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        ask, "chunk bigint, learn boolean, range bigint, keys binary, counts binary")
    return saved(requests.groupBy("range").applyInArrow(count, ANSWER))


def _traverse(known: np.ndarray, arcs: np.ndarray, failures: np.ndarray, lengths: list[int]) -> list[float]:
    """The log probability of each text: one pass from left to right that carries the state.

    The state is the number of words before a token that the automaton remembers. ``known`` is
    the longest history with an arc for each token; ``arcs`` and ``failures`` hold the weights
    of a token's arc and of the failure arc from a history of each length.
    """
    longest, scores = len(arcs) - 1, []
    depths, arcs, failures = iter(known.tolist()), zip(*arcs.tolist()), zip(*failures.tolist())
    for length in lengths:
        state, score = 0, 0.0
        for _ in range(length):
            depth, arc, failure = next(depths), next(arcs), next(failures)
            while state > depth:
                score += failure[state]
                state -= 1
            score += arc[state]
            if state < longest:
                state += 1
        scores.append(score)
    return scores


def _score_chunk(chunk: pa.Table, answers: pa.Table, order: int, scale: float, prior: float) -> pa.Table:
    """Scores of a chunk's texts."""
    counts, real, _, _ = _look_up(chunk, answers, order)
    chance = (counts[0] + ADDED) / scale
    arcs, failures = [np.log10(chance)], [np.zeros(len(chance))]
    for longer in range(1, order):
        history = np.where(real[longer], np.roll(counts[longer - 1], 1), 0)
        chance = (counts[longer] + prior * chance) / (history + prior)
        arcs.append(np.log10(chance))
        failures.append(np.log10(prior / (history + prior)))
    (lengths,) = chunk["lengths"].to_pylist()
    starts = np.cumsum([0, *lengths[:-1]])
    return pa.table({
        "doc_id": chunk["ids"].combine_chunks().flatten(), "n_tokens": pa.array(lengths, pa.int64()),
        "n_known": np.add.reduceat((counts[0] > 0).astype(np.int64), starts),
        "base_score": np.add.reduceat(arcs[0], starts),
        "score": _traverse((counts[1:] > 0).sum(axis=0), np.stack(arcs), np.stack(failures), lengths)})


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """Token counts and log10 probabilities of every text under a model of the rows where ``learn`` holds.

    Returns ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every row,
    repeated ones included. Null and empty texts consist of their end alone. ``base_score``
    adds up single-word probabilities; ``score`` is that of the automaton. With nothing to
    learn from, all tokens are unknown and equally likely.

    A word after a history has the probability ``(n + prior * p) / (N + prior)``: ``n`` and ``N``
    count the n-gram and its history, and ``p`` is its probability after the next shorter history.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    chunks = _chunks(docs)
    size, total = chunks.agg(F.sum("size"), F.coalesce(F.sum(F.when(F.col("learn"), F.col("size"))), F.lit(0))).first()
    ranges = max(1, ceil((size or 0) / RANGE_TOKENS))
    answers = docs.sparkSession.createDataFrame([], ANSWER)
    for length in range(order):
        answers = answers.union(_answers(chunks, answers, length, ranges))
    distinct = answers.where("length = 0").agg(F.coalesce(F.sum("learned"), F.lit(0))).first()[0]
    scale = total + ADDED * (distinct + 1)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda chunk, answers: _score_chunk(chunk, answers, order, scale, prior),
        f"doc_id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log probability under a model of nine in ten documents, and under single words."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 10, 0)
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", in_fold(F.col("doc_id"), 10, 0).alias("held_out"), *scored.columns[1:])
