"""Source divergences, vector codes and exact copies against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tickmeter.llm import exact_copies, source_audit, vector_codes


def _plain_divergences(rows, least, top):
    docs = [(lang or "", source or "", [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")])
            for text, lang, source in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        seen = Counter(w for d in own for w in set(d[2]))
        kept = {w for w, n in seen.items() if n >= least}
        count = {s: Counter(w for d in own if d[1] == s for w in d[2] if w in kept) for s in {d[1] for d in own}}
        rate = lambda c: {w: 1 + 10 ** 9 * (c[w] + 2) // (sum(c.values()) + 2 * len(kept)) for w in kept}
        f = lambda p, q: (p - q) * (p - q) // (p + q)
        q = rate(sum(count.values(), Counter()))
        for s in count:
            p = rate(count[s])
            pairs = [("pair", t, sum(f(p[w], rate(count[t])[w]) for w in kept)) for t in count if t != s]
            terms = [("term", w, f(p[w], q[w])) for w in kept if count[s][w] and p[w] > q[w]]
            for part, items in (("pair", pairs), ("term", terms)):
                order = sorted(items, key=lambda x: (-x[2], x[1].encode()))
                out |= {(lang, s, *x, i + 1) for i, x in enumerate(order) if part == "pair" or i < top}
    return out


LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.mark.parametrize("cells", [1 << 21, 40])
def test_divergences_match_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(source_audit, "SHARD_CELLS", cells)
    rng = random.Random(3)
    words = ["Über", "éa", "ÉA", "word", "WORD", "x", "日本", "don't", "a1b", "İ"] + [f"w{'abcdefgh'[i % 8]}{'klmno'[i // 8]}" for i in range(40)]
    rows = [(" ".join(rng.choice(words[:10 + 10 * (i % 5)]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None]),
             rng.choice(["a", "b", "c", None])) for i in range(150)]
    rows += [(None, "en", "silent"), ("", "xx", "a"), ("only here", "xx", "b"), ("a b " * 20_000, "en", "a"), rows[0], rows[0]]
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, source string, term string, n int")
    got = source_audit.source_divergences(frame, min_documents=4, top=5)
    assert {tuple(r) for r in got.collect()} == _plain_divergences(rows, 4, 5)
    assert source_audit.source_divergences(frame.where("n > 1")).isEmpty()


def test_rates_are_exact_for_large_counts():
    part, whole = np.array([7 * 10 ** 14, 3, 5]), np.array([9 * 10 ** 14, 10 ** 15, 5])
    assert source_audit.parts_per_billion(part, whole).tolist() == [10 ** 9 * int(a) // int(b) for a, b in zip(part, whole)]


def _plain_codes(rows, parts, entries, rounds):
    fit = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v in rows]
    split = lambda v: [v[k * len(v) // parts:(k + 1) * len(v) // parts] for k in range(parts)]
    cut = [split(v) for _, v in fit]
    books = [[cut[i][p] for i in sorted(range(len(fit)), key=lambda i: (fit[i][0], rows[i][1]))[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [[min(range(len(books[p])), key=lambda e: (far(c[p], books[p][e]), e)) for p in range(parts)] for c in cut]
    for _ in range(rounds):
        code = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [c[p] for c, k in zip(cut, code) if k[p] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    return {(i, "".join(f"{e:02x}" for e in k), sum(far(c[p], books[p][e]) for p, e in enumerate(k)))
            for (i, _), c, k in zip(fit, cut, assign())}, books


@pytest.mark.parametrize("entries, rounds, spread", [(16, 2, 1.0), (16, 6, 0.02), (64, 4, 0.3)])
def test_codes_match_brute_force(spark, entries, rounds, spread):
    rng = np.random.default_rng(entries + rounds)
    centres = rng.normal(size=(9, 12))
    vectors = [[float(np.float32(x)) for x in centres[i % 9] * spread + rng.normal(size=12) * 0.05] for i in range(400)]
    vectors[3:12] = [vectors[2]] * 9  # equal first entries
    rows = [(1000 - i, v) for i, v in enumerate(vectors)]
    odd = [(0, None), (1, [None] * 12), (2, [float("nan")] * 12), (3, [float("inf")] + [0.0] * 11), (5000, [0.0] * 8), (5001, [])]
    frame = spark.createDataFrame([(*r, None if r[0] % 3 else r[0] % 5, 1) for r in rows + odd],
                                  "vec_id long, embedding array<float>, label int, near int")
    codes, books = vector_codes.vector_codes(frame, parts=4, entries=entries, rounds=rounds)
    want, want_books = _plain_codes(rows, 4, entries, rounds)
    assert {(r.id, r.code, r.error) for r in codes.collect()} == want
    assert books.tolist() == want_books


def test_codes_of_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    frame = spark.createDataFrame([(4, [0.5] * 16, 1), (4, [0.5] * 16, 1), (9, [-0.1] * 16, None)], schema)
    codes, books = vector_codes.vector_codes(frame)
    assert books.shape == (16, 3, 1)
    assert sorted((r.id, r.code, r.error) for r in codes.collect()) == [(4, "00" * 16, 0), (4, "00" * 16, 0), (9, "02" * 16, 0)]
    codes, books = vector_codes.vector_codes(frame.where("vec_id > 9"))
    assert codes.isEmpty() and books.size == 0


@pytest.mark.parametrize("memory", [1 << 26, 3_000])
def test_exact_copies_match_grouping(spark, memory):
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab é") for _ in range(rng.randint(0, 7))) for _ in range(400)]
    texts += [None, "", " ", "\t\n", "a\x0b\x0cb", "a b", "a b", "long " * 40_000, "long  " * 40_000, "long " * 40_000 + "er"]
    rows = [(5_000 - i, t, i) for i, t in enumerate(texts)] + [(5_000, texts[0], 0), (None, texts[1], 0), (None, "alone", 0), (None, "alone", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, size int").repartition(3)
    got = exact_copies.exact_copies(frame, memory=memory).collect()
    groups = {}
    for key, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(key)
    want = Counter((k, min((x for x in keys if x is not None), default=None), len(keys), hashlib.sha256(t.encode()).hexdigest())
                   for t, keys in groups.items() for k in keys)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in kept}) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    assert exact_copies.exact_copies(frame.where("size < 0")).isEmpty()


def test_trie_keeps_every_text():
    rng = random.Random(4)
    texts = {bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 12))) for _ in range(2_000)}
    root = exact_copies.Node(b"")
    for t in texts:
        exact_copies.insert(root, t).found = [len(t)]
    assert {t: f for t, f in exact_copies.texts_below(root)} == {t: [len(t)] for t in texts}


def test_full_trie_gives_up_subtrees():
    texts = [b"%c%d" % (97 + i % 5, i // 10) for i in range(400)]
    batches = [pa.RecordBatch.from_pydict({"doc_id": range(a, a + 40), "row": range(a, a + 40), "text": texts[a:a + 40]}) for a in range(0, 400, 40)]
    rows = [r for b in exact_copies.merge_own(iter(batches), 8_000) for r in b.to_pylist()]
    groups = {r["group"]: r for r in rows if r["text"] is not None}
    marked = [r for r in rows if r["text"] is None]
    assert [texts[r["row"]] for r in marked] == texts and all(groups[r["group"]]["text"] == texts[r["row"]] for r in marked)
    assert sum(r["size"] for r in groups.values()) == 400 and len(groups) >= len(set(texts))
