"""Each stage of the corpus pipeline on small rows made up for the tests, with shared and missing keys."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickmeter.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, secrets string, row string"


def _texts(seed, n, words):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(3, 8))) for _ in range(2_000)]
    return [" ".join(rng.choice(vocabulary) for _ in range(words)) for _ in range(n)]


def _documents(spark, rows):
    """(doc_id, text) or (doc_id, text, source) as documents; three columns have names that the stages use themselves."""
    return spark.createDataFrame([(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or ""), 7, "mine", "x") for r in rows], SCHEMA)


@pytest.fixture()
def tables(spark, scratch):
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    passage = _texts(9, 1, 40)[0]
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, passage


def test_near_copies_with_shared_and_missing_keys(spark):
    a, b, c = _texts(1, 3, 60)
    docs = _documents(spark, [(5, a), (5, b), (7, f"{b} more"), (8, a), (None, a), (None, a), (9, None), (9, None), (3, c), (3, c)])
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(5, a), (5, b), (None, a), (None, a), (9, None), (9, None), (3, c)])


def test_toxicity_keeps_clean_documents(spark, tables):
    docs = _documents(spark, [(i, t) for i, t in enumerate([*_texts(2, 20, 30), None, ""])])
    kept = corpus_pipeline.without_toxic(spark, docs, tables[0])
    assert kept.columns == docs.columns and kept.count() == 22


def test_benchmark_passages_go(spark, tables):
    folder, passage = tables
    clean = _texts(3, 3, 50)
    docs = _documents(spark, [(1, clean[0]), (1, f"{clean[1]} {passage} {clean[2]}"), (None, passage.upper()), (2, None)])
    kept = corpus_pipeline.without_benchmark(spark, docs, folder)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, clean[0]), (2, None)}


def test_secrets_are_replaced_in_every_row(spark):
    # The password is made up for the test.
    docs = _documents(spark, [(1, "password: hunter2222 ok"), (1, "plain"), (None, "password: hunter2222 ok"), (2, None)])
    clean = corpus_pipeline.without_secrets(spark, docs, "")
    assert clean.columns == docs.columns
    assert Counter((r.doc_id, r.text, r.n_chars, r.secrets) for r in clean.collect()) == Counter(
        [(1, "[SECRET] ok", 11, "mine"), (1, "plain", 5, "mine"), (None, "[SECRET] ok", 11, "mine"), (2, None, None, "mine")])


def test_mix_repeats_each_row_as_planned(spark):
    texts = _texts(4, 90, 20)
    rows = [(None if i % 3 == 0 else i % 20, " ".join(t.split()[:3 + i % 15]), f"s{i % 3}") for i, t in enumerate(texts)]
    docs = _documents(spark, rows).withColumn("copy", F.lit("old"))
    planned = mixing.mix_sources(docs).groupBy("source").agg(F.sum("copies").alias("n"), F.sum(F.col("size") * F.col("copies")).alias("words")).collect()
    mixed = corpus_pipeline.mixed(spark, docs, "")
    assert mixed.columns == [*docs.columns, "_copy"]
    got = mixed.groupBy("source").agg(F.count("*").alias("n"), F.sum(F.size(F.split("text", " "))).alias("words")).collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in planned}
    assert mixed.groupBy("text").count().agg(F.max("count")).first()[0] <= 2


def test_empty_corpus_passes_every_stage(spark, tables):
    docs = _documents(spark, [(1, "x")]).where("doc_id > 1")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables[0])
        assert docs.isEmpty(), name
