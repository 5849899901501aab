"""Finds passages of benchmark items in documents.

Every item is cut into windows of consecutive words. A window is a set of positioned one-word
shingles that a document must contain whole, so the prefix that a matching document cannot
avoid is a single shingle: the window's rarest word over all documents. Documents are joined
to windows on that word alone; its offset bounds where the window would start and end in the
document, and the words between are then compared one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candyflow.llm.texts import binary_list, saved, table, text_function

#: Letters and digits of ASCII, A-Z lowered, and all bytes of other characters; the rest parts words.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)
RESULT = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def windows(words: list[bytes], length: int) -> list[tuple[bytes, ...]]:
    """All runs of ``length`` words; the whole list where it is shorter, and none of no words."""
    if not words:
        return []
    return [tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))]


def _document_frequency(docs: DataFrame, vocabulary: set[bytes], text_col: str) -> dict[bytes, int]:
    """In how many of all rows each word of ``vocabulary`` occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in binary_list(batch.column(0)):
                found.update(shared.value.intersection(words_of(text)))
        yield pa.RecordBatch.from_pydict({
            "word": pa.array(list(found), pa.binary()), "docs": pa.array(list(found.values()), pa.int64())})

    counts = docs.select(text_col).mapInArrow(count, "word binary, docs bigint")
    return {bytes(w): n for w, n in counts.groupBy("word").agg(F.sum("docs")).collect()}


class WindowIndex:
    """Windows under their rarest word, then under (offset of that word, number of words)."""

    def __init__(self, items: list[tuple[str | None, bytes]], length: int, frequency: dict[bytes, int]):
        self.by_word: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        for item, text in items:
            for window in windows(words_of(text), length):
                rarest = min(window, key=lambda w: (frequency.get(w, 0), w))
                if frequency.get(rarest, 0):
                    self.by_word[rarest][window.index(rarest), len(window)][window].add(item)
        self.by_word = {w: {k: dict(v) for k, v in by.items()} for w, by in self.by_word.items()}

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Word spans (end exclusive) where a window occurs, in order, and the items they come from."""
        spans, items = [], set()
        if self.by_word.keys().isdisjoint(words):
            return spans, items
        for at, word in enumerate(words):
            for (offset, size), here in self.by_word.get(word, {}).items():
                start = at - offset
                if start < 0 or start + size > len(words):
                    continue
                found = here.get(tuple(words[start:start + size]))
                if found:
                    spans.append((start, start + size))
                    items |= found
        return spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as disjoint spans in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _searching(index):
    def one(text: bytes, before: dict | None) -> tuple:
        words = words_of(text)
        spans, items = index.value.search(words)
        if before:
            spans += [(s["start"], s["end"]) for s in before["spans"]]
            items |= set(before["items"])
        named = sorted(i for i in items if i is not None)
        return len(words), [{"start": a, "end": b} for a, b in merged(spans)], named

    return text_function(RESULT, lambda: one)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", out: str = "overlap",
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """``docs`` with a struct ``out``: word count, spans of benchmark words, and item ids as text.

    Words are runs of ASCII letters and digits and of all non-ASCII characters, with A-Z in
    lower case. An item with fewer words than ``window`` is one window; items and documents
    without words (null, empty or only signs) match nothing. Items without an id mark spans
    but are not listed; repeated items count once. The benchmark is searched in blocks of at
    most ``block_bytes`` of text (or one longer item), one pass over the documents each, so
    its size is not limited by memory. A column already named ``out`` is replaced.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(2 * total // block_bytes) + 1 if total > block_bytes else 1
    docs = docs.withColumn(out, F.lit(None).cast(StructType.fromDDL(RESULT)))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        block_items = [(r["item"], (r["text"] or "").encode()) for r in rows]
        vocabulary = {w for _, text in block_items for w in words_of(text)}
        frequency = _document_frequency(docs, vocabulary, text_col) if vocabulary else {}
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex(block_items, window, frequency))
        docs = docs.withColumn(out, _searching(index)(F.col(text_col), F.col(out)))
        if block < blocks - 1:
            docs = saved(docs)
    return docs


def hit_words(overlap: Column) -> Column:
    """The number of words within any span of ``overlap``."""
    return F.aggregate(overlap["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(overlap: Column) -> Column:
    """Whether benchmark words make up at least one in twenty of a document's words."""
    return (hit_words(overlap) > 0) & (20 * hit_words(overlap) >= overlap["n_words"])


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items met, and the verdict."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, table(spark, folder, "benchmark"))
    overlap = F.col("overlap")
    return found.select(
        "doc_id", "overlap.n_words", hit_words(overlap).alias("n_hit"),
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(overlap).alias("contaminated"),
    )
