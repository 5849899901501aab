"""Finds credentials in texts: known forms by pattern, others because they look random.

Runs of encoded characters that no pattern covers go through three tests of randomness under the
encoding they seem to use: chi-squared uniformity over its alphabet, the number of runs, and
serial correlation. Truly random strings have combined p-values spread evenly from 0 to 1, other
strings have p-values near 0. For each length the corpus-wide distribution therefore shows how
many strings above a limit are not random, and the limit is set where that share stays below
``FALSE_SHARE``. Short strings, which the tests can hardly tell apart, get a stricter limit.
"""

from __future__ import annotations

import re
from math import erfc, exp, log, pi, sqrt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candyflow.llm.texts import saved, table, text_function

#: Runs in the upper half of the bins from which a length class is judged alone.
ENOUGH = 10
FALSE_SHARE = 0.05
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
KINDS = ("assign", "access", "hex", "random")
#: Alphabets from the narrowest to the widest, in the order of their values.
ALPHABETS = (
    "0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)
BINS, LENGTH_STEP, LONGEST = 20, 8, 12


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the matches of each pattern, in order; kinds are numbered as in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def randomness(run: str) -> float:
    """The combined p-value of ``run`` being drawn evenly from its alphabet; 0 where no alphabet fits."""
    run = run.rstrip("=")
    letters = set(run)
    alphabet = next((a for a in ALPHABETS if letters <= set(a)), None)
    if alphabet is None or run.isdigit():
        return 0.0
    values = np.array([alphabet.index(c) for c in run]) / (len(alphabet) - 1)
    n = len(values)
    cells = np.bincount(np.minimum((values * 4).astype(int), 3), minlength=4)
    chi = float(np.square(cells - n / 4).sum() / (n / 4))
    uniform = erfc(sqrt(chi / 2)) + sqrt(2 * chi / pi) * exp(-chi / 2)
    high = values >= 0.5
    runs = 1 + int((high[1:] != high[:-1]).sum())
    changes = erfc(abs(runs - (n + 1) / 2) / sqrt((n - 1) / 4) / sqrt(2))
    centered = values - 0.5
    serial = erfc(abs(float((centered[1:] * centered[:-1]).sum())) * 12 / sqrt(n - 1) / sqrt(2))
    half = -sum(log(max(p, 1e-300)) for p in (uniform, changes, serial))
    return exp(-half) * (1 + half + half * half / 2)


def _scan(text: bytes) -> tuple:
    text = text.decode("utf-8", "replace")
    known = known_secrets(text)
    covered = [(start, end) for start, _, end in known]
    runs = []
    for m in ENCODED.finditer(text):
        if not any(start < m.end() and m.start() < end for start, end in covered):
            chance = randomness(m[0])
            if chance * BINS >= 1:
                runs.append({"start": m.start(), "end": m.end(), "bin": min(int(chance * BINS), BINS - 1),
                             "length": min((m.end() - m.start()) // LENGTH_STEP, LONGEST)})
    return [{"start": s, "kind": k, "end": e} for s, k, e in known], runs


def length_limits(counts: dict[int, list[int]]) -> dict[int, int]:
    """For each length class, the lowest p-value bin in which a run passes as random.

    ``counts`` has the number of runs per bin. The upper half of the bins shows how many runs
    are random; whatever a limit lets through beyond them is false. A class with fewer than
    ``ENOUGH`` runs there is judged together with its neighbours, as many as it takes. Where all
    classes together have too few, one more is taken to be there, so that a lone random run is found.
    """
    limits = {}
    for length in counts:
        near = sorted(counts, key=lambda other: (abs(other - length), other))
        bins = np.zeros(BINS, np.int64)
        for other in near:
            bins += counts[other]
            if bins[BINS // 2:].sum() >= ENOUGH:
                break
        upper = int(bins[BINS // 2:].sum())
        random = 2 * (upper + (upper < ENOUGH))
        for limit in range(1, BINS // 2 + 1):
            passed = int(bins[limit:].sum())
            if passed and 1 - min(1.0, random * (1 - limit / BINS) / passed) <= FALSE_SHARE:
                limits[length] = limit
                break
    return limits


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, found)`` per row: the spans of secrets as ``struct<start, kind, end>``, in order.

    Positions are code points, the end exclusive; kinds are numbered as in ``KINDS``. Null
    and empty texts have none; repeated rows are scanned each; other columns are not read.
    """
    scan = text_function(
        "known array<struct<start: int, kind: int, end: int>>, "
        "runs array<struct<start: int, end: int, bin: int, length: int>>", lambda: _scan)
    scanned = saved(docs.select(F.col(id_col).alias("doc_id"), scan(F.col(text_col)).alias("s")).select("doc_id", "s.*"))
    rows = scanned.select(F.explode("runs").alias("r")).groupBy("r.length", "r.bin").count().collect()
    counts: dict[int, list[int]] = {}
    for length, at, n in rows:
        counts.setdefault(length, [0] * BINS)[at] = n
    limits = length_limits(counts)
    passing = F.array(*(F.lit(limits.get(length, BINS)) for length in range(LONGEST + 1)))
    random = F.transform(
        F.filter("runs", lambda r: r["bin"] >= F.get(passing, r["length"])),
        lambda r: F.struct(r["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), r["end"].alias("end")))
    return scanned.select("doc_id", F.array_sort(F.concat("known", random)).alias("found"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each known form it has, and where all secrets are."""
    found = F.col("found")
    names = F.array(*map(F.lit, KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter(found, lambda s: s["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    base = F.filter(found, lambda s: s["kind"] < KINDS.index("random"))
    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(found).alias("spans"))
