"""Personal data: patterns against their plain forms, the field against all segmentations, and what it adds.

All addresses and numbers here are made up for the test.
"""

import hashlib
import os
import random
import re

import numpy as np

from candyflow.llm import personal_data as P
from candyflow.llm.texts import table

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    def passes(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else True,
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    return sorted((m.start(), i, m.end()) for i, (kind, rule) in enumerate(PLAIN.items())
                  for m in re.finditer(rule, text) if passes(kind, m[0]))


def test_patterns_match_their_plain_forms():
    draw = random.Random(2)
    parts = ["a", "b@c", "@", ".de", "_", "%", "é", " ", "-", "+4", "(0)", "10.0.0.", "255", "256", "4111 1111 1111 1111", "5500005555555559", "7"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randrange(1, 14)))
        assert P.known_data(text) == expected(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 1_000_000, "1" * 1_000_000, "1 " * 300_000, "1." * 300_000, "@" * 3_000):
        assert all(kind == 1 for _, kind, _ in P.known_data(text))


def test_best_segmentation_beats_all_others():
    draw = np.random.default_rng(4)
    text = "x (415) 555-2671 a@b"
    for _ in range(5):
        field = P.Field(draw.normal(0, 2, (len(P.FEATURES), 4)), draw.normal(0, 1, (5, 5)))
        ends, spans = P.candidates(text, 0, len(text))
        scores = {(f, l): field.spans[features].sum(0) for f, l, features in spans}

        def best(at, before):
            if at == len(ends) - 1:
                return 0.0, ()
            options = [(at + 1, 4, 0.0)] + [(l, k, s[k]) for (f, l), s in scores.items() if f == at for k in range(4)]
            ways = []
            for end, kind, score in options:
                rest, found = best(end, kind)
                step = field.steps[before, kind] if at else 0.0
                ways.append((score + step + rest, ((ends[at], kind, ends[end], score),) * (kind < 4) + found))
            return max(ways)

        want = [found[:3] for found in best(0, 4)[1] if found[3] >= P.SURE]
        assert P.best_spans(text, 0, len(text), [], field) == want


def test_variants_are_found_and_plain_numbers_are_not(spark):
    field = P.fit_field(P.sample_places(table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "documents")))
    texts = ["call (415) 555-2671 now", "see 2024-01-15 and 20240115 there", "1,234,567.89 of 9582442921002355", None, "", "é +1 (415) 555-2671"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, known string")
    rows = [r.p for r in docs.select(P.personal_spans(field, docs.text).alias("p")).collect()]
    assert [tuple(s) for s in rows[0].likely] == [(5, 3, 19)] and not any(r.likely for r in rows[1:])
    assert [tuple(s) for s in rows[5].known] == [(2, 3, 19)] and not any(r.known for r in rows[:5])


def test_repeated_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a@b.de"), (1, "a@b.de"), (None, None), (2, "")], "doc_id long, text string")
    rows = P.find_personal_data(docs).collect()
    assert sorted(len(r.known) for r in rows) == [0, 0, 1, 1]
    assert P.find_personal_data(docs.limit(0)).count() == 0


def test_given_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text or "" for r in table(spark, folder, "documents").collect()}
    rows = P.document_personal_data(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base = expected(texts[row.doc_id])
        names = [f"{P.KINDS[k]}:{s}:{e}" for s, k, e in base]
        assert row.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == i for _, k, _ in base) for i in range(4)]
        assert [n for n in row.spans.split(",") if n and not n.startswith("likely_")] == names
