"""Scores the quality of documents with a regularised quadratic discriminant.

Each text becomes a vector of statistics (shares of letters, signs, upper case, repeated
words and lines, and lengths), taken through logarithms to make them closer to normal. Both
classes get a mean and a covariance shrunk towards a common spherical one; the score
is the logistic of the difference of the two log-densities, whose Mahalanobis distances use
Cholesky factors computed once.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candyflow.llm.texts import table, text_function

#: Labelled documents a model is fitted on at most; more change the estimates little.
SAMPLE_ROWS = 20_000
LOWER, UPPER = b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS, SPACES = b"0123456789", b" \t\n\x0b\x0c\r"
PAUSES = b".,;:'\"?-()"
OTHER_SIGNS = bytes(b for b in range(33, 127) if b not in LOWER + UPPER + DIGITS + PAUSES)


def statistics(text: bytes) -> list[float]:
    """The transformed statistics of one text; the empty text has defined ones too."""
    def share(part: bytes, of: int) -> float:
        return (size - len(text.translate(None, part))) / max(of, 1)

    size = len(text)
    words = text.split()
    lines = text.split(b"\n")
    letters = size - len(text.translate(None, LOWER + UPPER))
    shares = [
        share(UPPER, letters), share(DIGITS, size), share(OTHER_SIGNS, size), share(PAUSES, size),
        share(SPACES, size), 1 - len(set(words)) / max(len(words), 1), 1 - len(set(lines)) / len(lines),
        text.count(b"http") / max(len(words), 1),
    ]
    return [math.log(s + 0.01) for s in shares] + [
        math.log1p(len(words)), math.log1p(size / max(len(words), 1)), math.log1p(len(words) / len(lines))]


class Discriminant:
    """Two normal densities over standardised statistics."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, shrinkage: float = 0.02):
        self.center, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
        rows = (rows - self.center) / self.scale
        self.classes = []
        for label in (0, 1):
            own = rows[labels == label]
            mean = own.mean(axis=0) if len(own) else np.zeros(rows.shape[1])
            spread = np.cov(own, rowvar=False) if len(own) > 1 else np.eye(rows.shape[1])
            ball = np.eye(rows.shape[1]) * max(np.trace(spread) / rows.shape[1], 1e-3)
            factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * ball)
            share = (len(own) + 1) / (len(rows) + 2)
            constant = np.log(share) - np.log(np.diag(factor)).sum()
            self.classes.append((mean, np.linalg.inv(factor), constant))

    def score(self, row: np.ndarray) -> float:
        """The probability of label 1."""
        row = (row - self.center) / self.scale
        bad, good = (c - 0.5 * np.square(inverse @ (row - mean)).sum() for mean, inverse, c in self.classes)
        return float(1 / (1 + np.exp(np.clip(bad - good, -700, 700))))


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", most: int = SAMPLE_ROWS) -> Discriminant:
    """Fits the discriminant on up to ``most`` labelled documents, picked by a hash of the id.

    Rows whose label is neither 0 nor 1 teach nothing. Without any labelled row every text
    gets a score of one half.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select("doc_id", F.col(label_col).cast("int").alias("label"))
    share = min(1.0, most / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = text_function("row array<double>", lambda: lambda text: (statistics(text),))
    taught = docs.select("doc_id", "text").join(picked, "doc_id").select("label", rows(F.col("text"))["row"]).collect()
    if not taught:
        return Discriminant(np.zeros((1, len(statistics(b"")))), np.array([-1]))
    return Discriminant(np.array([r[1] for r in taught]), np.array([r[0] for r in taught]))


def quality_score(model: Discriminant, text: Column) -> Column:
    """The probability that ``text`` is good; null counts as the empty text."""
    return text_function("score double", lambda: lambda t: (model.score(np.array(statistics(t))),))(text)["score"]


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score and verdict; every fourth document is kept out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = fit_quality(docs, table(spark, folder, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))
