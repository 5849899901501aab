"""Finds personal data in texts: certain forms by pattern, variants of them by a semi-Markov random field.

The patterns know e-mail and IP addresses, card numbers and international phone numbers. What they
find in a sample of documents teaches the model how such data look as a whole: how many digits a
span has, what separates them, what stands next to it. It then reads the places that the patterns
leave, where it may find a phone number without a country code or an address without a domain.

A place is cut into segments: single tokens that are nothing, or spans of up to ``LONGEST`` tokens with a
kind. Each span is scored as a whole, and each kind by the kind before it; dynamic programming picks
the boundaries and kinds that score best together.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candyflow.llm.texts import table, text_function

KINDS = ("email", "ip", "card", "phone")
#: Tokens in a span at most, and in a place that the model learns from.
LONGEST, PLACE = 14, 45
#: Texts and places to learn from at most, steps of the fit, and the weight of small weights in it.
TEXTS, PLACES, STEPS, RIDGE = 4_000, 400, 60, 0.02
#: A span is reported if it scores this much above being nothing; the odds are e to this power.
SURE = 3.0
AROUND = 24

# Each pattern enters a run of its first characters only at the run's start, so that long runs take linear time.
LOCAL = r"[A-Za-z0-9._%+-]"
ADDRESS = LOCAL + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"
EMAIL, EMAIL_HERE = re.compile(f"(?<!{LOCAL})" + ADDRESS), re.compile(ADDRESS)
IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CORE = re.compile(r"[0-9](?:[ ().:/-]{0,2}[0-9]){6,}|@")
TOKEN = re.compile(r"[A-Za-z0-9]+|.", re.DOTALL)
FEATURES = (
    "any", "at", "dot after at", "dots: 1", "dots: 3", "dots: other", "plus first", "brackets", "dashes", "spaces", "letters",
    "other signs", "few digits", "digits: 7 to 9", "digits: 10 to 12", "digits: 13 to 15", "digits: 16", "digits: 17 to 19",
    "more digits", "parts up to 255", "check digit", "one run", "sign first", "sign last", "joined before", "joined after")


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def has_check_digit(digits: str) -> bool:
    """Whether the last digit is right by the rule of card numbers (Luhn)."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def is_byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 3 or len(number) == 3 and number <= "255"


def known_data(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what each pattern finds, in order; kinds are numbered as in ``KINDS``."""
    found, at = [], 0
    while "@" in text and (m := EMAIL_HERE.match(text, at) or EMAIL.search(text, at)):
        found.append((m.start(), 0, m.end()))
        at = m.end()
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(map(is_byte, m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := digits_of(m[0])) <= 19 and has_check_digit(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def span_features(text: str, start: int, end: int) -> list[int]:
    """Numbers of the ``FEATURES`` that the span has."""
    span = text[start:end]
    digits, dots, at = digits_of(span), span.count("."), span.find("@")
    n, parts = len(digits), span.split(".")
    has = (
        True, at >= 0, "." in span[at + 1:] and at >= 0, dots == 1, dots == 3, dots not in (0, 1, 3), span[0] == "+",
        "(" in span and ")" in span, "-" in span, " " in span, any(c.isalpha() for c in span),
        any(not c.isalnum() and c not in "@.+()- " for c in span), n < 7, 7 <= n < 10, 10 <= n < 13, 13 <= n < 16, n == 16,
        17 <= n < 20, n >= 20, len(parts) == 4 and all(p.isdigit() and is_byte(p) for p in parts), n > 12 and has_check_digit(digits),
        n == len(span), not span[0].isalnum() and span[0] not in "+(", not span[-1].isalnum(),
        start > 0 and (text[start - 1].isalnum() or text[start - 1] in "@.-+"),
        end < len(text) and (text[end].isalnum() or text[end] in "@-" or text[end:end + 2].strip(".")[:1].isalnum() and text[end] == "."))
    return [i for i, holds in enumerate(has) if holds]


def places(text: str) -> list[tuple[int, int]]:
    """Where a text may hold personal data: around each ``@`` and each group of seven or more digits."""
    found: list[tuple[int, int]] = []
    for m in CORE.finditer(text):
        start, end = max(0, m.start() - AROUND), min(len(text), m.end() + AROUND)
        if found and start <= found[-1][1]:
            start, _ = found.pop()
        found.append((start, end))
    return found


def candidates(text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int, list[int]]]]:
    """The offsets between the tokens of a place, and its spans as ``(first, next, features)`` in tokens."""
    ends = [start, *(m.end() for m in TOKEN.finditer(text, start, end))]
    spans = []
    for first in range(len(ends) - 1):
        if text[ends[first]].isspace():
            continue
        for last in range(first + 1, min(first + LONGEST, len(ends) - 1) + 1):
            span = text[ends[first]:ends[last]]
            if not span[-1].isspace() and ("@" in span[1:-1] or len(digits_of(span)) >= 7):
                spans.append((first, last, span_features(text, ends[first], ends[last])))
    return ends, spans


@dataclass
class Field:
    """Weights of each feature for each kind, and of each kind after each other one; the last kind is nothing."""

    spans: np.ndarray
    steps: np.ndarray


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = np.maximum(values.max(axis), -1e30)
    return most + np.log(np.exp(values - np.expand_dims(most, axis)).sum(axis) + 1e-300)


def _pass(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all segmentations up to each token: of those that end in a kind there, and that go on with a kind."""
    n_places, n, most, kinds = scores.shape
    ends, goes_on = np.full((n_places, n, kinds), -1e30), np.full((n_places, n + most, kinds), -1e30)
    goes_on[:, most] = 0.0
    for at in range(1, n):
        before = goes_on[:, at:at + most][:, ::-1]  # from one token back to the most
        ends[:, at] = _log_sum(before + scores[:, at], 1)
        goes_on[:, at + most] = _log_sum(ends[:, at, :, None] + steps[None], 1)
    return ends, goes_on[:, most:]


def fit_field(examples: list[tuple[str, list[tuple[int, int, int]]]], steps: int = STEPS) -> Field:
    """The random field that makes the given spans of ``(text, [(start, kind, end), ...])`` most likely.

    Each text is one place. Spans that do not begin and end with tokens make the place unusable.
    """
    kinds, used = len(KINDS) + 1, []
    for text, spans in examples:
        ends, found = candidates(text, 0, len(text))
        at = {offset: i for i, offset in enumerate(ends)}
        truth = {(at.get(start), at.get(end)): kind for start, kind, end in spans}
        if len(ends) <= PLACE and set(truth) <= {(first, last) for first, last, _ in found}:
            used.append((len(ends), found, truth))
    field = Field(np.zeros((len(FEATURES), kinds - 1)), np.zeros((kinds, kinds)))
    if not used:
        field.spans[0] = -10.0
        return field
    place, first, last, rows = [], [], [], []
    given, given_steps = np.zeros_like(field.spans), np.zeros_like(field.steps)
    for i, (n, found, truth) in enumerate(used):
        begins = {f: (l, kind) for (f, l), kind in truth.items()}
        for f, l, features in found:
            place.append(i), first.append(f), last.append(l)
            rows.append(np.isin(np.arange(len(FEATURES)), features))
            if (f, l) in truth:
                given[features, truth[f, l]] += 1
        at, before = 0, None
        while at < n - 1:
            at, kind = begins.get(at, (at + 1, kinds - 1))
            if before is not None:
                given_steps[before, kind] += 1
            before = kind
    place, first, last, rows = np.array(place), np.array(first), np.array(last), np.array(rows, float)
    sizes = np.array([n for n, _, _ in used])
    width = int(sizes.max())
    mean, square = np.zeros(field.spans.size + field.steps.size), np.zeros(field.spans.size + field.steps.size)
    for step in range(1, steps + 1):
        scores = np.full((len(used), width, LONGEST, kinds), -1e30)
        scores[:, 1:, 0, -1] = 0.0
        scores[place, last, last - first - 1, :-1] = rows @ field.spans
        ends, goes_on = _pass(scores, field.steps)
        total = _log_sum(ends[np.arange(len(used)), sizes - 1], 1)
        # The same pass from the last token back gives what can follow; places are turned around for it.
        turned = np.full_like(scores, -1e30)
        turned[np.arange(width)[None] < sizes[:, None], 0, -1] = 0.0
        turned[:, 0] = -1e30
        turned[place, sizes[place] - 1 - first, last - first - 1, :-1] = rows @ field.spans
        back, back_on = _pass(turned, field.steps.T)
        chance = np.exp(goes_on[place, first, :-1] + rows @ field.spans + back_on[place, sizes[place] - 1 - last, :-1] - total[place, None])
        expected_steps = np.zeros_like(field.steps)
        for at in range(1, width - 1):
            inside = np.flatnonzero(sizes - 1 > at)
            pair = ends[inside, at, :, None] + field.steps + back[inside, sizes[inside] - 1 - at, None, :]
            expected_steps += np.exp(pair - total[inside, None, None]).sum(0)
        slope = np.concatenate([(given - rows.T @ chance).ravel(), (given_steps - expected_steps).ravel()]) / len(used)
        slope -= RIDGE / 10 * np.concatenate([field.spans.ravel(), field.steps.ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.3 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        field.spans += move[:field.spans.size].reshape(field.spans.shape)
        field.steps += move[field.spans.size:].reshape(field.steps.shape)
    return field


def best_spans(text: str, start: int, end: int, taken: list[tuple[int, int]], field: Field) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the spans in the best segmentation of a place, none over ``taken`` ones."""
    ends, spans = candidates(text, start, end)
    spans = [s for s in spans if not any(a < ends[s[1]] and ends[s[0]] < b for a, b in taken)]
    if not spans:
        return []
    nothing = len(KINDS)
    by_end: dict[int, list[tuple[int, np.ndarray]]] = {}
    for first, last, features in spans:
        by_end.setdefault(last, []).append((first, field.spans[features].sum(0)))
    best, came = [np.where(np.arange(nothing + 1) == nothing, 0.0, -np.inf)], [[]]
    for at in range(1, len(ends)):
        here, way = np.full(nothing + 1, -np.inf), [None] * (nothing + 1)
        choices = [(at - 1, nothing, 0.0)] + [
            (first, kind, float(scores[kind])) for first, scores in by_end.get(at, []) for kind in range(nothing)]
        for first, kind, score in choices:
            ways = best[first] + (field.steps[:, kind] if first else 0.0)
            before = int(ways.argmax())
            if ways[before] + score > here[kind]:
                here[kind], way[kind] = ways[before] + score, (first, before, score)
        best.append(here)
        came.append(way)
    found, at, kind = [], len(ends) - 1, int(best[-1].argmax())
    while at:
        first, before, score = came[at][kind]
        if kind != nothing and score >= SURE:
            found.append((ends[first], kind, ends[at]))
        at, kind = first, before
    return found[::-1]


def sample_places(docs: DataFrame, text_col: str = "text") -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Up to ``PLACES`` places of up to ``TEXTS`` texts, chosen by hash, with what the patterns find in them."""
    def look(text: bytes) -> tuple:
        text = text.decode()
        return ([text[s:e] for s, e in places(text)[:20] if e - s < 300],)

    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("@|[0-9][0-9 ().-]{5,}[0-9]"))
    # Hashes are chosen first, so that only chosen texts are read in full and repeated ones count once.
    hashes = texts.select(F.xxhash64("text").alias("hash")).distinct().orderBy("hash").limit(TEXTS)
    chosen = texts.where(F.xxhash64("text") <= (hashes.agg(F.max("hash")).first()[0] or 0))
    look = text_function("places array<string>", lambda look=look: look)
    rows = chosen.select(F.explode(look(F.col("text"))["places"]).alias("place")).distinct().orderBy(F.xxhash64("place")).limit(PLACES)
    examples = []
    for (place,) in rows.collect():
        spans: list[tuple[int, int, int]] = []
        for span in sorted(known_data(place), key=lambda s: s[0] - s[2]):
            if not any(s < span[2] and span[0] < e for s, _, e in spans):
                spans.append(span)
        examples.append((place, sorted(spans)))
    return examples


def personal_spans(field: Field, text: Column) -> Column:
    """``known`` and ``likely`` spans of each text, as ``struct<start, kind, end>`` in order.

    Positions are code points, the end exclusive; kinds are numbered as in ``KINDS``. Null and empty
    texts have none. Likely spans never lie over known ones.
    """
    def find(text: bytes) -> tuple:
        text = text.decode()
        known = known_data(text)
        taken = [(start, end) for start, _, end in known]
        likely, low = [], 0
        for start, end in places(text):
            while low < len(taken) and taken[low][1] <= start - 1000:
                low += 1
            near = [span for span in taken[low:] if span[0] < end] if low < len(taken) else []
            likely += best_spans(text, start, end, near, field)
        return tuple([{"start": s, "kind": k, "end": e} for s, k, e in spans] for spans in (known, likely))

    spans = "array<struct<start: int, kind: int, end: int>>"
    return text_function(f"known {spans}, likely {spans}", lambda: find)(text)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, known, likely)`` per row of ``docs``, as in ``personal_spans``, with a model fitted on ``docs``.

    Repeated rows are read each; other columns are not read. If the patterns find nothing to
    learn from, there are no likely spans.
    """
    field = fit_field(sample_places(docs, text_col))
    return docs.select(F.col(id_col).alias("doc_id"), personal_spans(field, F.col(text_col)).alias("p")).select("doc_id", "p.*")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many spans each pattern finds, their digest, and all spans, likely ones named as such."""
    def named(spans: str, prefix: str = "") -> Column:
        names = F.array(*(F.lit(prefix + kind) for kind in KINDS))
        return F.transform(spans, lambda s: F.struct(
            s["start"], s["kind"], F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]).alias("name")))

    def joined(spans: Column) -> Column:
        return F.array_join(F.array_sort(spans)["name"], ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    return find_personal_data(table(spark, folder, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(joined(named("known")).cast("binary"), 256).alias("base_sha256"),
        joined(F.concat(named("known"), named("likely", "likely_"))).alias("spans"))
