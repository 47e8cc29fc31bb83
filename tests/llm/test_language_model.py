"""The language model against brute force, on small rows made up for the tests and on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickmeter.llm import language_model

LOWER = {i: i + 32 for i in range(65, 91)}


def _tokens(text):
    return [w.translate(LOWER) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


@pytest.fixture(scope="module")
def documents(spark):
    """Texts in two invented languages whose words never follow each other; the last rows are odd ones."""
    rng = random.Random(8)
    texts = [" ".join(f"{'ab'[i % 2]}{int(rng.paretovariate(0.7)) % 400}" for _ in range(rng.randint(1, 60))) for i in range(300)]
    texts += [None, "", " \t ", "Ü ü É a1 A1", " ".join(f"a{rng.randint(0, 50)}" for _ in range(40_000)), texts[0], texts[0]]
    rows = [(i, t, 1, "clash") for i, t in enumerate(texts)] + [(None, texts[1], 2, "clash"), (5, texts[2], 3, "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, vector string")


@pytest.mark.parametrize("table", [50_000, 60])
def test_base_score_matches_brute_force(documents, monkeypatch, table):
    monkeypatch.setattr(language_model, "TABLE_WORDS", table)
    monkeypatch.setattr(language_model, "CORE_WORDS", 40)
    rows = documents.collect()
    learned = [r for r in rows if r.doc_id is not None and r.doc_id % 3]
    counts = Counter(t for r in learned for t in _tokens(r.text))
    total = sum(counts.values())
    divisor = math.log10(total + 0.1 * (len(counts) + 1))
    expected = sorted((r.doc_id or -1, len(_tokens(r.text)), sum(t in counts for t in _tokens(r.text)), total,
                       round(sum(math.log10(counts[t] + 0.1) - divisor for t in _tokens(r.text)), 4)) for r in rows)
    scored = language_model.score_texts(documents, F.col("doc_id") % 3 != 0, F.col("doc_id") % 3 == 0).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in scored) == expected
    assert all(np.isfinite(r.score) and r.score < 0 for r in scored)


def test_every_frequent_word_has_a_vector_and_chances_add_up_to_one(documents, monkeypatch):
    monkeypatch.setattr(language_model, "TABLE_WORDS", 60)
    monkeypatch.setattr(language_model, "CORE_WORDS", 40)
    model = language_model.learn_model(documents)
    counts = Counter(t for r in documents.collect() for t in _tokens(r.text))
    words = model.words.toArrow()
    assert len(words) == len(counts) > 60
    assert len(words) - words.column("vector").null_count == sum(n >= language_model.LEAST_COUNT for n in counts.values())
    vectors = model.vectors(words.column("vector").combine_chunks(), words.column("n").to_numpy())
    unseen = model.vectors(pa.array([None], pa.binary()), np.array([0]))
    chances = np.exp(np.vstack([vectors, unseen]) @ model.contexts.vectors.T - model.sums)
    assert np.allclose(chances.sum(axis=0), 1)


def test_nothing_to_learn_from(documents):
    scored = language_model.score_texts(documents, F.lit(False), F.lit(True)).collect()
    assert len(scored) == documents.count()
    assert {(r.n_known, r.train_tokens) for r in scored} == {(0, 0)}
    assert language_model.score_texts(documents.limit(0), F.lit(True), F.lit(False)).isEmpty()


def test_word_vectors_solve_their_regression():
    rng = np.random.default_rng(2)
    contexts = language_model.make_contexts(rng.normal(size=(30, 3)), rng.integers(50, 500, 30).astype(float))
    found = rng.poisson(3, (5, 30)).astype(float)
    fitted = language_model.fit_words(found, contexts)

    def loss(word, vector):
        share = (found[word].sum() + language_model.SMOOTHING) / (contexts.counts.sum() + language_model.SMOOTHING)
        odds = contexts.vectors @ vector - np.log(language_model.NOISE * share)
        pulled = vector - np.array([0, 0, 0, np.log(share)])
        noise = language_model.NOISE * share * contexts.counts
        return (found[word] * np.log1p(np.exp(-odds)) + noise * np.log1p(np.exp(odds))).sum() + 0.5 * (pulled**2 * [1, 1, 1, 0.1]).sum()

    for word in range(5):
        least = loss(word, fitted[word])
        assert all(loss(word, fitted[word] + step) > least for step in 0.05 * np.vstack([np.eye(4), -np.eye(4)]))


def test_held_out_texts_are_likelier_than_by_the_base(spark, sf_dir):
    scored = language_model.document_likelihood(spark, sf_dir).where("held_out")
    gain = scored.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
    assert gain > 0.1
