"""Document fingerprints by consistent weighted sampling.

A text is the set of its runs of five words, each weighted by how often it occurs. For every
slot of the fingerprint, each weighted run draws a value from gamma and uniform variates that
depend only on the run and the slot, and the run with the least value is the slot's sample.
Two texts agree in a slot with a probability equal to their generalised Jaccard similarity:
the sum of the smaller weights over the sum of the larger ones.

Everything is a column expression. The variates come from bits of one hash: sixteen bits each pick
a quantile of the gamma distribution, sixteen give the uniform offset. The more runs a text has, the
further out in a tail lies the one that is sampled, so the outermost of 256 quantiles is divided into
256 again. That serves texts of up to about 100,000 different runs; beyond, likenesses come out low.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candyflow.llm.texts import let

SLOTS = 32
QUANTILES = 256
WORDS = r"[\x20\x09-\x0D]+"


def gamma_quantile(share: float) -> float:
    """The value below which a gamma variate of shape 2 and scale 1 falls with probability ``share``."""
    low, high = 0.0, 60.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if 1 - (1 + middle) * exp(-middle) < share else (low, middle)
    return low


def _weighted_runs(texts: DataFrame, keep: list[str], text_col: str, size: int) -> DataFrame:
    """One row ``(*keep, run, log_weight)`` per different run of words; one with a null run for no words."""
    def pairs(runs: Column) -> Column:
        """Each different run of the sorted ``runs`` with the logarithm of its count."""
        def counted(ends: Column) -> Column:  # places of the last of equal runs
            return F.transform(ends, lambda end, i: F.struct(
                F.get(runs, end - 1).alias("run"),
                F.ln(end - F.when(i == 0, 0).otherwise(F.get(ends, i - 1))).alias("log_weight")))

        places = F.sequence(F.lit(1), F.size(runs))
        ends = F.filter(places, lambda i: ~F.get(runs, i - 1).eqNullSafe(F.get(runs, i)))
        once = F.transform(runs, lambda run: F.struct(run.alias("run"), F.lit(0.0).alias("log_weight")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), once).otherwise(let(ends, counted))

    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
        runs = F.sort_array(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size))))
        return F.when(words != F.array(F.lit("")), let(runs, pairs))

    words = F.split(F.trim(F.regexp_replace(F.coalesce(text_col, F.lit("")), WORDS, " ")), " ")
    return texts.select(*keep, F.inline_outer(let(words, hashed))).withColumn(
        "log_weight", F.coalesce("log_weight", F.lit(0.0)))


def _quantile(values: Column, bits: Column) -> Column:
    """The value at the quantile that 16 ``bits`` pick; 256 finer ones follow and replace the first."""
    first = F.shiftright(bits, 8).bitwiseAND(QUANTILES - 1).cast("int")
    finer = bits.bitwiseAND(QUANTILES - 1).cast("int") + QUANTILES
    return F.get(values, F.when(first == 0, finer).otherwise(first))


def _constants(values: list[float]) -> Column:
    """An array that the optimizer folds into one literal, which keeps the expression tree small."""
    return F.split(F.lit(" ".join(f"{v:.6f}" for v in values)), " ").cast("array<double>")


def _sample(slot: int, steps: Column, logs: Column) -> Column:
    """Least for the run that ``slot`` samples; the low 16 bits name that run and its weight level."""
    bits = F.xxhash64("run", F.lit(slot))
    step, height = _quantile(steps, bits), _quantile(logs, F.shiftright(bits, 16))
    offset = F.shiftright(bits, 32).bitwiseAND(0xFFFF) / F.lit(65536.0)
    level = F.floor(F.col("log_weight") / step + offset)
    value = height - step * (level - offset + 1)
    name = F.shiftright(bits, 48).bitwiseXOR(level * 40503).bitwiseAND(0xFFFF)
    return ((value + 1000) * float(1 << 32)).cast("bigint") * 65536 + name


def fingerprint(
    texts: DataFrame, keep: list[str], text_col: str = "text", slots: int = SLOTS, size: int = 5,
) -> DataFrame:
    """``(*keep, fingerprint)``: four hexadecimal digits for each of ``slots`` samples.

    ``keep`` must tell rows apart; rows equal in all of its columns get one fingerprint of their
    joint text runs. A text of fewer than ``size`` words is one run. Texts without words (null,
    empty, blank) share one fingerprint. Other columns are not read.
    """
    shares = [(i + 0.5) / n for n in (QUANTILES, QUANTILES ** 2) for i in range(QUANTILES)]
    # Long steps and small heights are sampled.
    steps = _constants([gamma_quantile(1 - s) for s in shares])
    logs = _constants([log(gamma_quantile(s)) for s in shares])
    samples = [F.min(_sample(k, steps, logs)).alias(f"_slot{k}") for k in range(slots)]
    digits = [F.lpad(F.hex(F.col(f"_slot{k}").bitwiseAND(0xFFFF)), 4, "0") for k in range(slots)]
    return _weighted_runs(texts, keep, text_col, size).groupBy(*keep).agg(*samples).select(
        *keep, F.lower(F.concat(*digits)).alias("fingerprint"))


def likeness(one: Column, other: Column, slots: int = SLOTS) -> Column:
    """The share of slots in which two fingerprints agree, which estimates the texts' similarity."""
    same = [F.when(F.substring(one, 4 * k + 1, 4) == F.substring(other, 4 * k + 1, 4), 1).otherwise(0) for k in range(slots)]
    return sum(same[1:], same[0]) / F.lit(float(slots))
