"""Likeness of fingerprints against the weighted similarity counted run by run."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from candyflow.llm.fingerprints import fingerprint, likeness


def runs(text):
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def similarity(one, other):
    one, other = runs(one), runs(other)
    return sum((one & other).values()) / sum((one | other).values())


@pytest.mark.parametrize("n, pairs", [(200, 40), (8_000, 40), (60_000, 20)])
def test_repeated_runs_weigh_in_texts_of_any_length(spark, n, pairs):
    texts = [" ".join(f"p{pair}w{i}" for i in range(n)) for pair in range(pairs)]
    again = [f"{text} {text[:len(text) // 2]}" for text in texts]  # half of the runs occur twice
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(texts, again))]
    docs = spark.createDataFrame(rows, "id long, one string, other string").repartition(8)
    prints = fingerprint(docs, ["id"], "one").join(fingerprint(docs, ["id"], "other").toDF("id", "second"), "id")
    mean = prints.select(F.avg(likeness(prints.fingerprint, prints.second))).first()[0]
    assert abs(mean - similarity(texts[0], again[0])) < 0.05
