"""Scores toxicity by how well two zstandard dictionaries compress a text.

One dictionary is trained on ordinary text, the other on the passages of toxic text that
ordinary text lacks. A window is one word between spaces. Windows that the toxic dictionary
shortens, and reduces to about one match, are alarms; both limits are calibrated on the labelled
texts, as is the probability of toxicity for each number of alarms.

The compressor stores very short inputs as they are, which would hide any difference, so
every window is compressed behind a lead-in that both dictionaries hold.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candyflow.llm.quality import in_fold
from candyflow.llm.texts import binary_list, table, text_function

#: Labelled documents a model is fitted on at most.
SAMPLE_ROWS = 4_000
#: Bytes of the two dictionaries at most.
ORDINARY_BYTES, TOXIC_BYTES = 16_384, 8_192
#: Words of toxic text go into training when met between this many different neighbours ...
LEAST_CONTEXTS = 4
#: ... and this many times as often as in ordinary text.
CONTRAST = 20
MOST_ALARMS = 4
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def _contexts(texts: list[list[bytes]], of: set[bytes] | None = None) -> dict[bytes, int]:
    """For each word, between how many different pairs of neighbours it stands."""
    found: dict[bytes, set[int]] = defaultdict(set)
    for words in texts:
        framed = [b"", *words, b""]
        for before, word, after in zip(framed, framed[1:], framed[2:]):
            if of is None or word in of:
                found[word].add(hash((before, after)))
    return {word: len(pairs) for word, pairs in found.items()}


def _trained(samples: list[bytes], most: int) -> bytes:
    """The content of a trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(most, samples, k=50, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-most:]


class Compressors:
    """Compression lengths of single words under the ordinary and the toxic dictionary."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.content = ordinary, ordinary + toxic
        self.lead = ordinary[-48:]
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTULTRA2, min_match=3, window_log=16, hash_log=14, chain_log=16,
            search_log=6, target_length=64, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0)
        made = []
        for content in self.content:
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=known, compression_params=settings))
        self.ordinary, self.toxic = made
        self.base = len(self.toxic.compress(self.lead + b"    "))

    def lengths(self, word: bytes) -> tuple[int, int]:
        """Bytes the toxic dictionary saves, and bytes it needs beyond those of an empty window."""
        window = self.lead + b"  " + word + b"  "
        toxic = len(self.toxic.compress(window))
        needs = toxic - self.base
        return (len(self.ordinary.compress(window)) - toxic if needs < 4 else 0), needs


class ToxicityModel:
    """Two dictionaries, the calibrated limits of an alarm, and the probability per number of alarms."""

    def __init__(self, texts: list[bytes], labels: list[int]):
        by_label: tuple[list, list] = ([], [])
        for text, label in zip(texts, labels):
            by_label[label].append(words_of(text))
        toxic = _contexts(by_label[1])
        ordinary = _contexts(by_label[0], set(toxic))
        total = [max(sum(map(len, side)), 1) for side in by_label]
        telling = {
            word for word, n in toxic.items()
            if n >= LEAST_CONTEXTS and n * total[0] > CONTRAST * (ordinary.get(word, 0) + 0.5) * total[1]}
        passages = [b"  " + b"  ".join(sorted(telling.intersection(w))) + b"  " for w in by_label[1]]
        plain = [b" ".join(w[i:i + 16]) + b" " for w in by_label[0] for i in range(0, len(w), 16)]
        self.dictionaries = (
            _trained(plain, ORDINARY_BYTES), _trained([p for p in passages if len(p) > 4], TOXIC_BYTES))
        self.saves, self.needs, self.chances = 1, 1, [0.0] * (MOST_ALARMS + 1)
        self._calibrate([(w, label) for label in (0, 1) for w in by_label[label]])

    def _calibrate(self, texts: list[tuple[list[bytes], int]]) -> None:
        """Picks the limits under which the number of alarms tells most about the labels."""
        lengths, best = self.lengths(), -np.inf
        seen = [(Counter(lengths[w] for w in set(words)), label) for words, label in texts]
        for saves, needs in product((2, 3, 4), (0, 1, 2)):
            table = np.full((MOST_ALARMS + 1, 2), 0.0)
            for windows, label in seen:
                alarms = sum(n for (s, r), n in windows.items() if s >= saves and r <= needs)
                table[min(alarms, MOST_ALARMS), label] += 1
            prior = (table[:, 1].sum() + 0.01) / (table.sum() + 1)
            chances = (table[:, 1] + prior) / (table.sum(axis=1) + 1)
            chances = np.maximum.accumulate(chances)
            gain = (table * np.log(np.clip(np.stack([1 - chances, chances], axis=1), 1e-9, 1))).sum()
            if gain > best:
                best, self.saves, self.needs, self.chances = gain, saves, needs, chances.tolist()

    def lengths(self) -> dict[bytes, tuple[int, int]]:
        compressors = Compressors(*self.dictionaries)

        class Known(dict):
            def __missing__(self, word: bytes) -> tuple[int, int]:
                if len(self) >= 500_000:
                    self.clear()
                value = self[word] = compressors.lengths(word)
                return value

        return Known()

    def scorer(self):
        """The function from a text to its probability of being toxic, for use within one task."""
        lengths = self.lengths()

        def score(text: bytes) -> tuple[float]:
            windows = [lengths[w] for w in set(words_of(text))]
            alarms = sum(saves >= self.saves and needs <= self.needs for saves, needs in windows)
            return (self.chances[min(alarms, MOST_ALARMS)],)

        return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fits a model on up to ``most`` labelled documents, picked by a hash of the id.

    Rows whose label is neither 0 nor 1 teach nothing; without toxic examples nothing scores
    as toxic.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("label"))
    share = min(1.0, most / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select("doc_id", "text").join(picked, "doc_id").select("text", "label").orderBy("text").toArrow()
    return ToxicityModel(binary_list(rows["text"].combine_chunks()), rows["label"].to_pylist())


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The probability that ``text`` is toxic; null counts as the empty text."""
    return text_function("score double", model.scorer)(text)["score"]


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity score and verdict; every third document is kept out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = fit_toxicity(docs, table(spark, folder, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))
