"""Alignment of two tokenizers against one that compares all tokens of a text pair by pair."""

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from candyflow.llm import alignment
from candyflow.llm.texts import table

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = ["the", "Straße", "naïve", "x", "日本語", "<|endoftext|>", "</s>", "don't", "12,345.67", "\n", " ", "\t", "tokenizers", "🙂", "é", " "]


def spans(ids, tokens):
    out, end = [], 0
    for i in ids:
        out.append((i, end, end + len(tokens[i])))
        end = out[-1][2]
    return out


def expected(texts):
    own = alignment.Tokenizers(TOKENIZERS)
    a_bytes, b_bytes = own.a_bytes.to_pylist(), own.b_bytes.to_pylist()
    ours = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    ours.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, alignment.PIECE_FILE))
    rows, links = {}, {}
    for key, text in texts:
        a = spans(ours.encode(" " + (text or ""), add_special_tokens=False).ids if text else [], a_bytes)
        b = spans(pieces.encode(text or ""), b_bytes)
        spelt = b"".join(b_bytes[i] for i, _, _ in b)
        if not text or spelt != (" " + text).encode():
            rows[key], links[key] = (0, 0, 0, ""), []
            continue
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        sides = [[[] for _ in ends] for _ in "ab"]
        for side, found in zip(sides, (a, b)):
            for i, _, e in found:
                side[bisect_left(ends, e)].append(str(i))
        groups = [f"{','.join(x)}|{','.join(y)}" for x, y in zip(*sides)]
        rows[key] = (len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
        low, links[key] = 0, []
        for i, s, e in a:
            while b[low][2] <= s:
                low += 1
            at = low
            while at < len(b) and b[at][1] < e:
                links[key].append((i, b[at][0]))
                at += 1
    counts = Counter(pair for own_links in links.values() for pair in own_links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return sorted((key, n_a, n_b, n_groups, len(links[key]), sum(counts[p] == best[p[1]] for p in links[key]),
                   sum(counts[p] for p in links[key]), digest) for key, (n_a, n_b, n_groups, digest) in rows.items())


def made_up_texts():
    draw = random.Random(7)
    texts = [None, "", " ", "  two  spaces ", "a", "▁ is the mark of a space", "word " * 30_000, "no-space" * 2_000]
    return list(enumerate(texts + ["".join(draw.choice(["", " ", "  "]) + draw.choice(WORDS) for _ in range(60)) for _ in range(80)]))


@pytest.mark.parametrize("chunk, most_sent", [(alignment.CHUNK, alignment.MOST_SENT), (40, 0)])
def test_odd_texts_match_pair_by_pair(spark, monkeypatch, chunk, most_sent):
    monkeypatch.setattr(alignment, "MOST_SENT", most_sent)
    texts = made_up_texts() if chunk > 40 else [t for t in made_up_texts() if len(t[1] or "") < 3_000]
    docs = spark.createDataFrame([(*t, "x", "y") for t in texts], "doc_id long, text string, pairs string, row string")
    assert sorted(map(tuple, alignment.align_texts(docs, TOKENIZERS, chunk=chunk).collect())) == expected(texts)


def test_given_documents_match_pair_by_pair(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = [tuple(r) for r in table(spark, folder, "documents").select("doc_id", "text").collect()]
    assert sorted(map(tuple, alignment.aligned_documents(spark, folder).collect())) == expected(texts)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, None)], "doc_id long, text string")
    rows = alignment.align_texts(docs, TOKENIZERS).collect()
    assert len(rows) == 3 and sum(r.n_a > 0 for r in rows) == 2
    assert alignment.align_texts(docs.limit(0), TOKENIZERS).count() == 0


def test_fragments_join_in_any_nesting():
    tokenizers, draw = alignment.Tokenizers(TOKENIZERS), random.Random(3)
    text = "Antidisestablishmentarianism naïvely überprüft 日本語 " * 3
    run, size = tokenizers.encode(text), len(text.encode()) + 1
    want = alignment.whole(alignment.fragment(run, size, tokenizers), tokenizers)[:5]
    for _ in range(30):
        cuts = [0, *sorted(draw.sample(range(1, size), 12)), size]  # also inside tokens, which belong to the chunk they end in
        parts = [alignment.fragment(run.cut(s, e).moved(-s), e - s, tokenizers) for s, e in zip(cuts, cuts[1:])]
        while len(parts) > 1:
            i = draw.randrange(len(parts) - 1)
            parts[i:i + 2] = [alignment.joined(parts[i], parts[i + 1], tokenizers)]
        assert alignment.whole(parts[0], tokenizers)[:5] == want
