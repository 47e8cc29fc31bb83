"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickmeter.llm import (decontamination, language, language_model, mixing, near_copies, quality, secrets, storage,
                           token_counts, toxicity, vector_search)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int"
LABELS = "doc_id long, quality int, toxic int"


def _sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


_rng = random.Random(5)
WORDS = ["".join(_rng.choice("abcdefghilmnoprstu") for _ in range(_rng.randint(2, 8))) for _ in range(3000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, NULLs, empty and very long ones; the column ``size`` clashes with names used inside."""
    rng = random.Random(1)
    texts = [_sentence(rng, rng.randint(1, 80)) for _ in range(60)]
    near = texts[0].split() + _sentence(rng, 60).split()
    texts += [" ".join(near), " ".join(near[:-1] + ["changed"]), " ".join(near), None, "", "  ", "one", "ONE", _sentence(rng, 30_000)]
    rows = [(i, t, "en" if i % 7 else None, None if i % 5 == 0 else f"s{i % 3}", len(t or ""), i) for i, t in enumerate(texts)]
    rows += [(None, texts[1], "en", "s1", 3, 0), rows[2]]
    return spark.createDataFrame(rows, SCHEMA)


def test_secrets_match_regular_expressions(spark):
    # All credentials here are made up for the test.
    texts = ["password = 'hunter22' é token:abc", "AKIA" + "Z" * 16 + " 0123456789abcdef01234567", "secret=token: abcdefgh",
             None, "", "api_key==" + "x" * 9, "é" * 9 + "TOKEN=\"" + "a1" * 20 + '"']
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = storage.run_folder(spark, "ledger")
    ledger = secrets.update_ledger(frame, path)
    assert ledger.count() == 6  # NULL and the empty text are one
    assert secrets.scan_new_texts(frame, ledger).isEmpty()
    kinds = [("assign", re.compile(secrets.RULES[0].pattern, re.ASCII), 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
             ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    for row in secrets.find_secrets(frame, ledger).collect():
        want = sorted((m.start(), k, kind, m.end()) for k, (kind, p, g, least) in enumerate(kinds)
                      for m in p.finditer(row.text or "") if len(m[g]) >= least)
        assert [tuple(s) for s in row.secrets] == want
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(frame, ledger).collect()}
    assert clean[0] == "[SECRET]' é token:abc" and clean[3] is None and "a1a1" not in clean[6]


def test_private_keys_are_redacted_whole(spark):
    # These keys are random letters made up for the test.
    rng = random.Random(8)
    lines = ["".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcxyz+/") for _ in range(64)) for _ in range(2_000)]
    body, last = "\n".join(lines[:20]), "QUJD+zYx=="
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    head = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123ABCD\n"
    cases = {
        f"a {begin}\n{body}\n{last}\n{end} b": "a [SECRET] b",
        f"a {begin}\n{head}\n{body}\n{last}\n{end}\nb {begin}\n{body}\n{end}": "a [SECRET]\nb [SECRET]",
        f"a {begin}\n{head}\n{body}\n{last}\nthe rest is lost": "a [SECRET]\nthe rest is lost",
        f"a {begin}\n{body}\n\nmore text\n{begin}\n{last}\n{end} b": "a [SECRET]\n\nmore text\n[SECRET] b",
        'k = "' + f"{begin}\n{body}\n{last}\n".replace("\n", "\\n") + '"': 'k = "[SECRET]\\n"',
        f"{begin} {' '.join(lines[:9])} and on": "[SECRET] and on",
        f"{begin} opens a key": "[SECRET] opens a key",
        begin + "\r\n" + "\r\n".join(lines) + "\r\n" + end: "[SECRET]",
        begin + "\n" + "\n".join(lines): "[SECRET]",
    }
    frame = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    path = storage.run_folder(spark, "ledger")
    # An earlier version of the rule has seen these texts.
    secrets.update_ledger(frame, path, rules=(secrets.Rule("private_key", 1, "-----BEGIN [A-Z ]+-----"),))
    clean = secrets.redact_secrets(frame, secrets.update_ledger(frame, path)).orderBy("doc_id").collect()
    assert [r.text for r in clean] == list(cases.values())


def _groups(texts):
    """The smallest key that each text reaches over pairs of similar texts."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for i, t in texts.items()}
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in words.items()}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if v == high else v for i, v in label.items()}
    return label


def test_near_copies_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 2_000)
    got = near_copies.near_copies(docs).collect()
    label = _groups({r.doc_id: r.text for r in docs.where("doc_id is not null").collect()})
    assert len(got) == docs.count()
    for r in got:
        assert r.component_id == (None if r.doc_id is None else label[r.doc_id])
        assert r.kept == (r.doc_id is None or r.doc_id == r.component_id)


def test_near_copies_in_a_chain_of_half_alike_texts(spark, monkeypatch):
    """Windows over one long text share bands with their neighbours, but only some windows are similar."""
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 3_000)
    rng = random.Random(4)
    words, at, texts = _sentence(rng, 4_000).split(), 0, {}
    for i in rng.sample(range(1_000), 90):
        texts[i] = " ".join(words[at:at + 100])
        at += rng.choice((8, 30, 35, 40))
    label = _groups(texts)
    assert 20 < len(set(label.values())) < 80
    got = near_copies.near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == label


def test_texts_around_one_passage_meet_once_in_bounded_blocks(spark, monkeypatch):
    """Texts that share a long passage share bands too, though few of them are similar."""
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 5_000)
    dealt, run = [], near_copies._links
    monkeypatch.setattr(near_copies, "_links", lambda texts: dealt.append(texts.drop("text").toPandas()) or run(texts))
    rng = random.Random(6)
    passage = _sentence(rng, 100)
    texts = {i: f"{passage} {_sentence(rng, 45)}" for i in range(200)}
    texts |= {200 + i: f"{texts[i]} more" for i in range(0, 40, 2)}
    got = near_copies.near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == _groups(texts)
    across = dealt[-1]
    widest = across.groupby("area").doc_id.nunique().max()
    assert widest > 40 and across[across.deal == across.area].groupby(["deal", "block"]).size().max() < widest / 2
    for _, area in across.groupby("area"):
        met = []
        for _, task in area.groupby("block"):
            rows = list(task.itertuples())
            met += [(a.doc_id, b.doc_id) for a in rows for b in rows
                    if a.doc_id < b.doc_id and (a.asks and b.answers or b.asks and a.answers)]
        groups = dict(zip(area.doc_id, area.group, strict=True))
        asks = area.groupby("doc_id").asks.any()  # those of a connected group only answer
        want = {(a, b) for a in groups for b in groups if a < b and groups[a] != groups[b] and (asks.all() or asks[a] != asks[b])}
        assert len({groups[i] for i in groups if not asks[i]}) <= 1
        assert len(met) == len(set(met)) and {(a, b) for a, b in met if groups[a] != groups[b]} == want


def test_reordered_passages_are_found(spark):
    rng = random.Random(2)
    first, second, other = (_sentence(rng, 12) for _ in range(3))
    bench = spark.createDataFrame([(7, f"{first}. {second}."), (8, None), (9, "too short")], "item_id long, text string")
    texts = [f"{other} {second.upper()}! {first}, {other}", f"{other} {first}", None, "", "too short"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.benchmark_matches(frame, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, len(r.tiles)) for r in found) == [(0, 7, 1.0, 2), (4, 9, 1.0, 1)]
    assert {r.doc_id for r in decontamination.drop_contaminated(frame, bench).collect()} == {1, 2, 3}


def test_short_items_and_scripts_without_blanks(spark):
    bench = spark.createDataFrame([(1, "Why not?"), (2, "今天天气很好我们去公园散步吧"), (3, "!?"), (4, "")], "item_id long, text string")
    texts = ["and why \u2014 NOT \u201cnow\u201d", "not why", "他说今天天气很好，我们去公园散步吧。", "今天我们去", "why", "!?"]
    frame = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(0, texts[0], 9)], "doc_id long, text string, item_id int")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.benchmark_matches(frame, bench).collect()) == [(0, 1), (0, 1), (2, 2)]


def test_parsing_takes_the_longest_phrases(spark):
    rng = random.Random(4)
    known = _sentence(rng, 60).encode()
    machine = language.edges(language.suffix_automaton(known))
    texts = [_sentence(rng, n).encode() for n in (0, 3, 40)] + [known, b"?" + known[:30] + b"??", known[7:20] * 9]

    def phrases(text):
        n = at = 0
        while at < len(text):
            stop = at + 1
            while stop < len(text) and text[at:stop + 1] in known:
                stop += 1
            n, at = n + 1, stop
        return n

    texts.sort(key=len, reverse=True)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    got = language.count_phrases(np.frombuffer(b"".join(texts), dtype=np.uint8), ends - sizes, ends, machine)
    assert got.tolist() == [phrases(t) for t in texts]


def test_held_out_languages(spark, sf_dir):
    lang = spark.read.parquet(f"{sf_dir}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right = language.document_languages(spark, sf_dir).where("held_out AND lang_pred <> 'und'").join(lang, "doc_id")
    assert right.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.97


def test_a_text_full_of_secrets(spark):
    # Made-up credentials; overlapping spans and a full last block are among them.
    texts = ["".join(f"é token={k:06d}{'0123456789abcdef' * (k % 3)} " for k in range(n)) for n in (256, 257, 30_000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = secrets.update_ledger(frame, storage.run_folder(spark, "ledger"))
    found = {r.doc_id: r.secrets for r in secrets.find_secrets(frame, ledger).collect()}
    assign = re.compile(secrets.RULES[0].pattern, re.ASCII)
    for k, text in enumerate(texts):
        assert [(s.start, s.end) for s in found[k] if s.kind == "assign"] == [m.span() for m in assign.finditer(text)]
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(frame, ledger).collect()}
    assert all(clean[k] == assign.sub("[SECRET]", text) for k, text in enumerate(texts))


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(r.copies in (0, 1, 2) for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].target <= 2 * own[0].source_size
        # Whole copies can't come nearer than half the source's largest document.
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own) / 2
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))


def test_token_counts_match_a_greedy_search(docs):
    end = token_counts.END
    pieces = {(c,) for c in range(97, 123)} | {(c, end) for c in range(97, 123)} | {tuple(w[:3].encode()) for w in WORDS}
    pieces |= {(*w.encode(), end) for w in WORDS[::3]} | {(end,)}
    texts = [r.text for r in docs.collect()]
    got = [r.n_tokens for r in token_counts.count_tokens(docs, r"\S+", sorted(pieces)).collect()]
    assert got == [sum(_greedy(w, pieces) for w in (t or "").lower().split()) for t in texts]


def _greedy(word, pieces):
    symbols, n, at = (*word.encode(), token_counts.END), 0, 0
    while at < len(symbols):
        stop = max(stop for stop in range(at + 1, len(symbols) + 1) if symbols[at:stop] in pieces)
        n += symbols[at:stop] != (token_counts.END,)  # an end that is left over adds no piece
        at = stop
    return n


def test_token_counts_follow_the_tokenizer_file(spark, sf_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pattern, vocabulary = token_counts.read_tokenizer(path)
    pieces = {*vocabulary, (token_counts.END,)}
    texts = [r[0] for r in spark.read.parquet(f"{sf_dir}/documents.parquet").orderBy("doc_id").select("text").head(100)]
    texts += ["Don't \u00dcber 12\u00bd \u201cx\u201d e\u0301 \u039f\u03a3 \u4eca\u5929", "ab" * 500, None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in token_counts.count_tokens(frame, pattern, vocabulary).collect():
        text = tokenizer.normalizer.normalize_str(texts[r.doc_id] or "")
        words = [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        assert (r.n_words, r.n_tokens) == (len(words), sum(_greedy(w, pieces) for w in words))


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(size=(900, 6)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6)]
    frame = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = [tuple(r) for r in vector_search.nearest_vectors(frame, vector_search.F.col("id") % 100 == 0).orderBy("query_id", "rank").collect()]
    whole = np.floor(1024 * values).astype(int)
    want = []
    for q in range(0, 900, 100):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:10]
        want += [(q, k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert got == want


def test_models_score_odd_rows_and_empty_tables(spark, docs):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(40)] + [(3, 0, None), (None, 1, 1)], LABELS)
    learn = toxicity.not_held_out(3, 1)
    for frame in (docs, docs.limit(0)):
        grammar = toxicity.learn_grammar(frame, labels, learn)
        machine = quality.learn_quality(frame, labels, learn)
        known = language.learn_languages(frame, learn)
        for score in (lambda t: toxicity.score_texts(t, grammar), lambda t: quality.score_texts(t, machine)):
            rows = toxicity.score_documents(docs, score, 0.7, ~learn).collect()
            assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
        predicted = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, known, ~learn).collect()}
        assert predicted[63] == predicted[64] == "und"
        scored = language_model.score_texts(frame, learn, ~learn).collect()
        assert len(scored) == frame.count() and all(np.isfinite(r.score) and r.n_known <= r.n_tokens for r in scored)


@pytest.mark.parametrize(("score", "column"), [(toxicity.document_toxicity, "toxic"), (quality.document_quality, "quality")])
def test_held_out_accuracy(spark, sf_dir, score, column):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", column)
    right = score(spark, sf_dir).where("held_out").join(labels, "doc_id").selectExpr(f"avg(int(predicted = {column}))").first()[0]
    assert right >= 0.95
