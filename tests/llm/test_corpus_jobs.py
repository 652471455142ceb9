"""Source mixing, language identification, exact search and the pipeline."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snaplake.llm import exact_search as X
from snaplake.llm import language_id as L
from snaplake.llm import mixing as M
from tests.support import data_dir


def test_targets_share_by_weight_below_their_limits():
    assert M.fill_targets([10, 10, 10], [5, 2, 1]) == [18.75, 7.5, 3.75]
    targets = M.fill_targets([1, 10, 100, 0], [5, 2, 1, 5])
    assert targets == [3, 30, 78, 0] and math.isclose(sum(targets), 111)
    assert M.fill_targets([], []) == [] and M.fill_targets([0], [5]) == [0]


def test_the_splitting_tree_deals_every_block_once():
    dealt = M.split_blocks([1000, 30, 0, 7], 9)
    assert dealt.sum(axis=0).tolist() == [1000, 30, 0, 7]
    assert np.ptp(dealt.sum(axis=1)) <= 1 and dealt[:, 0].min() > 90
    assert (dealt == M.split_blocks([1000, 30, 0, 7], 9)).all()


@pytest.mark.parametrize("subtrees", [1, 4, 1024])
def test_tasks_deal_every_block_once(spark, monkeypatch, subtrees):
    monkeypatch.setattr(M, "SUBTREES", subtrees)
    blocks = [1000, 30, 0, 7, 463]
    rows = M.deal_shards(spark, blocks, 13).collect()
    numbers = sorted((r.source_no, b) for r in rows for b in range(r.first, r.first + r.n))
    assert numbers == [(s, b) for s, n in enumerate(blocks) for b in range(n)]
    totals = [sum(r.n for r in rows if r.shard == k) for k in range(13)]
    assert sum(totals) == 1500 and max(totals) - min(totals) <= 1
    assert all(50 < r.n < 105 for r in rows if r.source_no == 0)


def test_draws_equal_reading_the_random_order(spark):
    # One source, read in its random order one and a half times.
    sizes = [random.Random(i).randint(0, 9) for i in range(80)]
    total = sum(sizes)
    sized = spark.createDataFrame([(i, "a", n) for i, n in enumerate(sizes)], "doc_id long, source string, size long")
    plan = [{"source": "a", "total": total, "target": 1.5 * total}]
    got = {r.doc_id: r for r in M.draw(sized, plan, block_words=10, shard_blocks=3).collect()}
    order = sized.where("size > 0").select("doc_id", F.xxhash64("doc_id", F.lit(M.SEED)).alias("o")).orderBy("o").collect()
    at, expected = 0, {}
    for r in order:
        expected[r.doc_id] = 1 + (at + sizes[r.doc_id] <= total / 2)
        at += sizes[r.doc_id]
    different = [i for i, n in expected.items() if got[i].copies != n]
    assert len(different) <= 3  # around the place where the second reading ends
    assert abs(sum(sizes[i] * r.copies for i, r in got.items()) - 1.5 * total) <= 5
    blocks = -(-3 * total // 20)
    shards = {b: s.shard for s in M.deal_shards(spark, [blocks], -(-blocks // 3)).collect()
              for b in range(s.first, s.first + s.n)}
    at = 0
    for r in order:
        assert shards[at // 10] in got[r.doc_id].shards
        at += sizes[r.doc_id]


def test_a_source_without_words_is_drawn_apart(spark):
    sized = spark.createDataFrame([(i, "empty", 0) for i in range(500)] + [(900, "b", 40), (None, "b", 7)],
                                  "doc_id long, source string, size long")
    drawn = M.draw(sized, M.source_plan(sized))
    got = drawn.collect()
    assert len(got) == 502 and all(r.copies == 0 and r.shards == [] for r in got if r.size == 0)
    assert all(len(r.shards) == r.copies > 0 for r in got if r.size)


def test_a_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randint(0, 60)) for i in range(600)]
    rows += rows[:5]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = M.source_plan(sized)
    first, again = ({(r.doc_id, r.source, r.size): (r.copies, tuple(r.shards), r.rows)
                     for r in M.draw(sized, plan, block_words=500, shard_blocks=8).collect()}
                    for _ in range(2))
    assert first == again
    for p in plan:
        taken = sum(k[2] * v[0] * v[2] for k, v in first.items() if k[1] == p["source"])
        assert abs(taken - p["target"]) <= 60
    assert all(v[0] == len(v[1]) <= 3 for v in first.values())
    assert sum(v[2] for v in first.values()) == len(rows)


def test_languages_are_told_apart_on_held_out_texts(spark):
    # Texts made up of each language's own syllables, with a few odd labels.
    rng = random.Random(4)
    syllables = {"xa": ["ka", "to", "mi", "ra"], "xb": ["sch", "ung", "ein", "er"], "xc": ["é", "que", "au"]}
    rows = []
    for i in range(300):
        lang = rng.choice(list(syllables))
        words = ["".join(rng.choices(syllables[lang], k=3)) for _ in range(12)]
        rows.append((i, " ".join(words), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = L.fit(docs.where("doc_id % 5 <> 0"))
    odd = spark.createDataFrame([(1000, None, "xa"), (1001, "12 34!", None), (1002, "", None),
                                 (1003, "² ½ 3 _", None)], docs.schema)
    got = {r.doc_id: r for r in L.identify_languages(docs.union(odd), model).collect()}
    held = [r for r in rows if r[0] % 5 == 0]
    assert sum(got[i].lang_pred == lang for i, _, lang in held) >= 0.97 * len(held)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (1000, 1001, 1002, 1003))
    assert all(0 <= r.score <= 1 for r in got.values())


def slow_code_length(samples: list[str], text: str) -> float:
    """Code length worked out byte by byte from counts of what followed each context."""
    followers: dict[bytes, Counter] = {}
    for order in range(L.ORDER + 1):
        corpus = b"".join(L.START + t.encode() for t in samples)
        for i in range(order, len(corpus)):
            followers.setdefault(corpus[i - order:i], Counter())[corpus[i]] += 1

    def cost(context: bytes, byte: int) -> float:
        met = followers.get(context, Counter())
        if sum(met.values()) < L.MIN_CONTEXT:
            return cost(context[1:], byte) if context else 8.0
        total = sum(met.values()) + len(met)
        if byte in met:
            return math.log2(total / met[byte])
        return math.log2(total / len(met)) + (cost(context[1:], byte) if context else 8.0)

    data = L.START + text.encode()
    return sum(cost(data[i - L.ORDER:i], data[i]) for i in range(L.ORDER, len(data)))


def test_code_lengths_equal_counting_followers():
    rng = random.Random(8)
    samples = ["".join(rng.choice("abc d") for _ in range(rng.randint(3, 90))) for _ in range(12)]
    model = L.LanguageModel({"x": samples})
    for text in ["abc", "a", "dddd aaaa", "abcd" * 9, "zab?", *samples[:3]]:
        assert math.isclose(model.code_lengths(text)[0], slow_code_length(samples, text), rel_tol=1e-5)


def test_long_texts_teach_their_language(spark):
    docs = spark.createDataFrame([(1, "lorem ipsum " * 3000, "xa"), (2, "kato mira " * 30, "xb")],
                                 "doc_id long, text string, lang string")
    assert [r.lang_pred for r in L.identify_languages(docs, L.fit(docs)).collect()] == ["xa", "xb"]


def test_code_lengths_are_those_of_the_context_tree():
    model = L.LanguageModel({"x": ["abab" * 50], "y": ["abcb" * 50]})
    whole = model.code_lengths("abab" * 10)
    assert whole[0] < whole[1]
    # A byte after known contexts costs at most an escape per order and a uniform guess.
    assert model.code_lengths("z").max() <= 4 * math.log2(400) + 8


def test_without_labels_every_language_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert L.identify_languages(docs, L.fit(docs)).first().lang_pred == "und"


@pytest.mark.parametrize("k", [1, 5])
def test_search_equals_sorting_all_scores(spark, k):
    rng = random.Random(k)
    vectors = {i: [rng.choice([-1.0, 0.0, 0.25, 0.5]) for _ in range(6)] for i in range(120)}
    rows = [*vectors.items(), (500, None), (501, [1.0, None]), (502, [math.inf]), (503, [math.nan]),
            (7, vectors[7]), (504, [])]
    table = X.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = X.search(table.where("vec_id % 10 = 0"), table, k).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()} | {504: []}
    expected = set()
    for q in range(0, 120, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i)
                        for i, v in whole.items() if i != q)[:k]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in got} == expected


def test_the_pipeline_keeps_columns_and_survives_odd_rows(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    odd = spark.createDataFrame([(None,) * 5, (None, "a b " * 60, None, None, 3), (7, "", "en", "s", 0)],
                                docs.schema)
    docs = docs.union(odd).union(odd)
    # Columns that have the names of what the stages work out come through as they are.
    clashing = ["n_words", "kept", "base_failed", "host_rate", "host_failed", "secret_spans", "mix_shard",
                "component_id", "simhash", "size", "rows", "copies", "shards", "host"]
    for c in clashing:
        docs = docs.withColumn(c, F.concat(F.lit(f"{c} of "), F.coalesce("doc_id", F.lit(-1))))
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, "")
        if name != "tokens":
            assert after.columns == docs.columns
            assert after.where(" OR ".join(
                f"{c} <> concat('{c} of ', coalesce(doc_id, -1)) OR {c} IS NULL" for c in clashing)).count() == 0
        docs = spark.createDataFrame(after.collect(), after.schema)
        assert docs.count() > 100
    assert all(r.token_ids for r in docs.collect())


@pytest.mark.parametrize("most", [1, 300, 2**24])
def test_blocks_are_scored_exactly_whatever_the_weights(most):
    rng = np.random.default_rng(most)
    vectors = rng.integers(-most, most + 1, (7, 90))
    queries = rng.integers(-most, most + 1, (9, 150)) * (rng.random((9, 150)) < 0.5)
    queries[:, 3], vectors[:, 5] = 0, 0
    query_ids, ids = np.arange(0, 300, 2), np.arange(90)
    scores = queries[:7].T @ vectors
    expected = [(q, i, s) for q, row in zip(query_ids, scores, strict=True)
                for s, i in sorted(((s, i) for i, s in zip(ids, row, strict=True) if i != q),
                                   key=lambda hit: (-hit[0], hit[1]))[:4]]
    found = X.score_block(query_ids, queries, ids, vectors, 4)
    assert all(part.dtype == np.int64 for part in found)
    assert sorted(zip(*found, strict=True)) == sorted(expected)


def test_scoring_holds_few_queries_scores_at_a_time():
    weights = np.random.default_rng(0).integers(-256, 257, (8, X.BLOCK_ROWS))
    ids = np.arange(X.BLOCK_ROWS)
    tracemalloc.start()
    X.score_block(ids, weights, ids, weights, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < X.BLOCK_ROWS * X.BLOCK_ROWS * 2  # all pairs at once take 8 bytes each
