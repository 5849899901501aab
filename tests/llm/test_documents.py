"""Small tables with odd rows, each operator against a plain restatement of its rule."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candyflow.llm import decontamination, line_dedup, lm_scoring, mixing, ngram_join
from candyflow.llm.components import connected_components
from candyflow.llm.fingerprints import fingerprint, likeness

SCHEMA = "doc_id long, text string, source string, extra string"


def frame(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, source, "x") for i, t in enumerate(texts)], SCHEMA)


def words(seed, n, vocabulary=3000):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 0])
def test_repeated_lines_go_by_either_path(spark, broadcast_bytes):
    texts = [f"own line {i}\n  Notice É \nown line {i}" for i in range(10)] + ["notice É", "notice é", None, "", "\n\n"]
    rows = line_dedup.drop_repeated_lines(frame(spark, texts), broadcast_bytes=broadcast_bytes).collect()
    got = {r.doc_id: tuple(r.deduped) for r in rows}
    assert got[0] == ("own line 0\nown line 0", 3, 1)
    assert got[10] == ("", 1, 1) and got[11] == ("notice é", 1, 0)
    assert got[12] == got[13] == ("", 1, 0) and got[14] == ("\n\n", 3, 0)
    assert len(rows) == len(texts)


def test_columns_of_any_name_pass_through(spark, tmp_path):
    """Names that the steps use for columns of their own are no trouble in the input."""
    names = ["row", "_row", "_hits", "_cut", "_overlap", "_copies", "_copy", "_id", "_Source", "_hash", "_own_hash"]
    docs = frame(spark, [f"shared line\n{' '.join(words(i, 30))}" for i in range(12)] + [None]).withColumn("n_chars", F.lit(0))
    docs = docs.select("*", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names))
    spark.createDataFrame([("1", "an item that no text holds")], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    routed = line_dedup.drop_repeated_lines(docs, broadcast_bytes=0)
    kept = {r.doc_id: r.deduped.n_dropped for r in routed.collect()}
    assert kept == {**dict.fromkeys(range(12), 1), 12: 0}
    results = [routed] + [stage(spark, docs, str(tmp_path)) for name, stage in corpus_pipeline.STAGES if name != "toxicity"]
    for result in results:
        assert result.columns[:len(docs.columns)] == docs.columns
        rows = result.collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_benchmark_passages_are_found_in_blocks_too(spark):
    item, long = words(1, 20), words(2, 200)
    texts = [" ".join(long[:50] + item[3:17] + long[50:60]), " ".join(item[:12] + long), "Short, ITEM!", None, "", "?!"]
    items = spark.createDataFrame(
        [(1, " ".join(item)), (2, "short item"), (2, "short item"), (3, None), (None, "?")], "item_id long, text string")
    for block_bytes in (32 << 20, 60):
        found = decontamination.find_contamination(frame(spark, texts), items, block_bytes=block_bytes)
        got = {r.doc_id: r for r in found.select("doc_id", "overlap.*", decontamination.hit_words(found.overlap).alias("hit"),
                                                 decontamination.is_contaminated(found.overlap).alias("bad")).collect()}
        assert (got[0].hit, got[0]["items"], got[0].bad) == (14, ["1"], True)
        assert (got[1].hit, got[1].bad) == (0, False)
        assert (got[2].hit, got[2]["items"]) == (2, ["2"])
        assert all((got[i].n_words, got[i].hit, got[i].bad) == (0, 0, False) for i in (3, 4, 5))


def test_near_copies_match_all_pairs(spark):
    draw, texts = random.Random(3), [None, "", " \n ", "two words", "TWO words", "a b c d e", "a b c d e f"]
    for family in range(6):
        base = words(family, draw.choice([12, 60, 400]))
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randrange(1 + len(base) // 40)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets, root = [], list(range(len(texts)))
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    rows = ngram_join.similar_groups(frame(spark, texts)).collect()
    assert sorted(tuple(r) for r in rows) == [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]


def test_one_of_each_group_stays_whatever_the_ids(spark):
    one, other, third = (" ".join(words(seed, 60)) for seed in (1, 2, 3))
    rows = [(1, one), (2, one + " more"), (2, other), (1, third), (None, other + " more"), (None, "no id " + third + " a"),
            (None, "alone"), (None, "alone"), (3, None), (4, None)]
    docs = spark.createDataFrame([(i, t, "a", "x") for i, t in rows], SCHEMA)
    kept = Counter((r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect())
    assert kept == Counter([(1, one), (2, other), (1, third), (None, "alone"), (3, None), (4, None)])


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_mix_meets_targets_and_reruns_agree(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(["w"] * draw.randrange(60)), draw.choice(["a", "b", None]), "x") for i in range(900)]
    rows += [(5000, None, "a", "x"), (5001, "", "c", "x"), (None, "no id", "b", "x"), rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs).collect()
    assert sorted(mixed, key=str) == sorted(mixing.mix_sources(docs.repartition(7)).collect(), key=str)
    assert mixing.with_copies(docs).count() == len(rows)
    taken, target = Counter(), {}
    for r in mixed:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert all(abs(taken[s] - target[s]) <= 60 for s in target) and target["c"] == 0


def test_mixed_corpus_holds_each_document_as_often_as_taken(spark):
    rows = [(i, " ".join(["w"] * (i % 40)), "abc"[i % 7 % 3], "x") for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter(copies) - Counter()
    assert {0, 1, 2} == set(copies.values())


def test_fingerprints_estimate_weighted_similarity(spark):
    base = words(9, 300)
    texts = [" ".join(base), "  ".join(base) + "\n", " ".join(base[:200] + words(10, 100)), None, "", "  ", "one", " ".join(["a"] * 50)]
    prints = {r.doc_id: r.fingerprint for r in fingerprint(frame(spark, texts), ["doc_id"], slots=64).collect()}
    assert len(prints) == len(texts)
    assert prints[0] == prints[1] and prints[3] == prints[4] == prints[5] != prints[6]
    pair = spark.createDataFrame([(prints[0], prints[2])], "a string, b string")
    assert abs(pair.select(likeness(pair.a, pair.b, 64)).first()[0] - 0.5) < 0.25


def test_language_model_is_a_distribution(spark):
    """Over texts of up to six words, all probabilities sum to no more than one, and nearly to it."""
    from itertools import product

    learned = ["a b", "a b a", "b", "a", "b a b", "a b"] * 20
    asked = [" ".join(t) for n in range(7) for t in product("ab", repeat=n)]
    docs = frame(spark, learned + asked)
    rows = lm_scoring.score_texts(docs, F.col("doc_id") < len(learned)).where(
        F.col("doc_id") >= len(learned)).collect()
    assert 0.9 < sum(10 ** r.score for r in rows) <= 1.0001


def test_language_model_knows_every_ngram(spark):
    """Scores equal those of a plain backoff model that keeps n-grams seen once, in a corpus where each is a tiny share."""
    from math import isclose, log10

    texts = [" ".join(words(seed, 40, vocabulary=60)) for seed in range(60)]
    texts += [texts[0], " ".join(words(99, 30, vocabulary=70)), texts[1] + " new", texts[2], None]
    learned = 61
    runs = [[*(t or "").split(), ""] for t in texts]
    seen = Counter(tuple(r[i:i + n]) for r in runs[:learned] for n in (1, 2, 3) for i in range(len(r) - n + 1))
    single = [n for g, n in seen.items() if len(g) == 1]
    scale = sum(single) + 0.1 * (len(single) + 1)

    def chance(gram):
        history = gram[:-1]
        if not history:
            return (seen[gram] + 0.1) / scale
        return (seen[gram] + 0.5 * chance(gram[1:])) / (seen[history] + 0.5)

    scored = lm_scoring.score_texts(frame(spark, texts), F.col("doc_id") < learned, prior=0.5).collect()
    assert len(scored) == len(texts)
    for r in scored:
        run = runs[r.doc_id]
        assert isclose(r.score, sum(log10(chance(tuple(run[max(i - 2, 0):i + 1]))) for i in range(len(run))), rel_tol=1e-9)


def test_language_model_base_counts(spark):
    from math import isclose, log10

    texts = ["a a b", "A c", None, "zz a"]
    got = {r.doc_id: r for r in lm_scoring.score_texts(frame(spark, texts), F.col("doc_id") < 3).collect()}
    assert (got[3].n_tokens, got[3].n_known, got[3].train_tokens) == (3, 2, 8)
    assert isclose(got[3].base_score, sum(log10((c + 0.1) / (8 + 0.5)) for c in (0, 3, 3)))
    empty = lm_scoring.score_texts(frame(spark, texts), F.lit(False)).collect()
    assert all(r.n_known == 0 and r.base_score == 0 for r in empty)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert decontamination.find_contamination(none, items).count() == 0
    assert ngram_join.similar_groups(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert fingerprint(none, ["doc_id"]).count() == 0
    assert lm_scoring.score_texts(none, F.lit(True)).count() == 0
