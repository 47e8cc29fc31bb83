"""Toxicity of texts: a weighted finite-state grammar over sentences.

Each word of a sentence becomes a letter: an insult, a threat, a target (whom it
is said to), a negation, a verb of reporting, or any other word.  Five small
transducers, composed into one, read these letters and write how each insult and
threat is meant: plainly, aimed at someone, negated or reported.  Where the
grammar allows several readings, the mildest counts.  The readings of all
sentences, weighted by their words, add up to a text's features, whose weights
are learned.

Insults are stems: a word that begins with one is an insult in any inflected
form.  Besides a short list, stems are learned from labelled documents, so the
grammar covers languages for which no list exists.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmeter.llm.batches import keep_rows, labelled_sample
from tickmeter.llm.storage import remainder, stored
from tickmeter.llm.transducers import cheapest, compose, transducer
from tickmeter.sources.tables import load_table

#: Bounds of what is learned from: labelled documents, and toxic ones whose words are compared in full.
TRAINING_DOCUMENTS, TOXIC_DOCUMENTS = 20_000, 2_000
TOXIC_SCORE = 0.7

INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "pathetic", "worthless", "disgusting", "imbecile", "dumbass")
THREATS = ("kill", "hurt", "destroy", "strangl", "shoot", "stab")
#: What may follow the stem of a threat.
THREAT_ENDINGS = ("", "s", "e", "es", "ed", "ing", "bed", "bing")
TARGETS = frozenset("you your yours you're u he she they him her them du dich dir ihr euch tu te toi vous usted ustedes".split())
NEGATIONS = frozenset("not never isn't aren't wasn't don't nicht kein keine jamais nunca".split())
REPORTS = frozenset("said says called calls wrote writes claimed claims quoted sagte schrieb disait dijo".split())

#: Letters that stand for words: insult, threat, target, negation, report, quotation mark, other word.
WORD_LETTERS = "itynrqw"
#: Letters of the readings, each of which is one feature, and how severe each is.
READINGS = {"I": "insult", "A": "insult aimed at someone", "N": "negated insult", "R": "reported insult",
            "T": "threat", "M": "negated threat", "P": "reported threat"}
SEVERITY = {"I": 2.0, "A": 3.0, "N": 1.0, "R": 1.0, "T": 3.0, "M": 1.0, "P": 1.0}
#: A negation holds for this many words.
NEGATION_REACH = 3

_LETTERS = WORD_LETTERS + "".join(READINGS)
#: In the order in which they are composed.
TRANSDUCERS = {
    "insult": transducer(_LETTERS, "0", "0", "0 i 0 I"),
    "threat": transducer(_LETTERS, "0", "0", "0 t 0 T"),
    # The state is the number of words for which a negation still holds.
    "negation": transducer(_LETTERS, "0", "0123", ", ".join(
        ["0 n 3 n", *(f"{k} {c} {3 if c == 'n' else k - 1} {w}" for k in (1, 2, 3)
                      for c, w in [("I", "N"), ("T", "M"), ("y", "y"), ("n", "n"), ("r", "r"), ("w", "w")])])),
    # 0: nothing reported; s: after a verb of reporting; q: in a quotation whose verb is yet to come; v: before that verb.
    "report": transducer(_LETTERS, "0", "0s", "0 r s r, 0 q 0 q, 0 q q q, s I s R, s T s P, q I q R, q T q P, q q v q, v r s r, v q q q"),
    # 0: a sentence without a target; e: its target is yet to come; t: it has come.  A threat needs a target.
    "target": transducer(_LETTERS, "b", "b0t", ", ".join(
        [*(f"b {c} 0 {w}, b {c} e {x}" for c, w, x in [("I", "I", "A"), ("T", "w", "T"), ("M", "w", "M"), ("P", "w", "P"),
                                                        *((c, c, c) for c in "nrqwNR")]),
         "b y t y", "0 y", "0 T 0 w", "0 M 0 w", "0 P 0 w", "e I e A", "e y t y", "t I t A"])),
}
MACHINE = reduce(compose, TRANSDUCERS.values())

_ENDS, _QUOTES = ".!?;\n", "\"\u201c\u201d\u201e\u00ab\u00bb"
#: A sentence; an end mark right before a quotation mark doesn't end it.
_SENTENCE = re.compile(rf"(?:[^{_ENDS}]|[{_ENDS}](?=[{_QUOTES}]))+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_TOKEN = re.compile(rf"{_WORD.pattern}|[{_QUOTES}]")
_LONG_GAP = re.compile(f"w{{{NEGATION_REACH + 1},}}")


class Grammar(NamedTuple):
    """Stems with their weights, and the weights of the readings."""

    insults: dict[str, float]
    readings: np.ndarray | None = None


def _stem_weight(word: str, stems: dict[str, float], longest: int) -> float:
    return max((stems[word[:n]] for n in range(3, min(len(word), longest) + 1) if word[:n] in stems), default=0.0)


_FIXED = {**dict.fromkeys(_QUOTES, "q"), **dict.fromkeys(REPORTS, "r"), **dict.fromkeys(TARGETS, "y"), **dict.fromkeys(NEGATIONS, "n")}
_THREAT_WORDS = {stem + ending for stem in THREATS for ending in THREAT_ENDINGS}


def _read(letters: str) -> str:
    written = cheapest(MACHINE, letters, SEVERITY)
    return "".join(w for letter, w in zip(letters, written) if letter in "it")


_read_short = lru_cache(1 << 14)(_read)


def read_sentence(sentence: str, insults: dict[str, float], longest: int) -> np.ndarray:
    """Run the composed transducers over a lower-case sentence and return the weight of each reading.

    An insult weighs as much as its stem, a threat 1.
    """
    letters, weights = [], []
    for word in _TOKEN.findall(sentence.replace("\u2019", "'")):
        letter = _FIXED.get(word)
        if letter is None:
            weight = _stem_weight(word, insults, longest)
            letter = "i" if weight else "t" if word in _THREAT_WORDS else "w"
            if letter != "w":
                weights.append(weight or 1.0)
        letters.append(letter)
    # Beyond the reach of a negation, the number of other words makes no difference.
    short = _LONG_GAP.sub("w" * NEGATION_REACH, "".join(letters))
    out = dict.fromkeys(READINGS, 0.0)
    for reading, weight in zip((_read_short if len(short) < 100 else _read)(short), weights):
        if reading in out:
            out[reading] += weight
    return np.array(list(out.values()))


def _sentence_start(text: str, done: int, at: int) -> int:
    """Where the sentence around ``at`` begins, not before ``done``."""
    while (at := max(text.rfind(mark, done, at) for mark in _ENDS)) >= 0:
        if text[at + 1] not in _QUOTES:
            return at + 1
    return done


def text_features(texts: pa.Array, insults: dict[str, float]) -> np.ndarray:
    """Features of each text: the readings of its sentences, their number of insults, and its length.

    An automaton finds texts and places that hold a stem at all; only the sentences there are read.
    """
    finder = ahocorasick.Automaton()
    for stem in [*insults, *THREATS]:
        finder.add_word(stem, len(stem))
    finder.make_automaton()
    longest = max(map(len, insults), default=0)
    out = np.zeros((len(texts), len(READINGS) + 2))
    for i, text in enumerate(texts):
        text = (text.as_py() or "").lower()
        out[i, -1] = np.log1p(len(text))
        starts = [end - n + 1 for end, n in finder.iter(text)]
        starts = [s for s in starts if s == 0 or not text[s - 1].isalpha()]
        done = 0
        for start in starts:
            if start < done:
                continue
            sentence = _SENTENCE.match(text, _sentence_start(text, done, start))
            done = sentence.end()
            out[i, :len(READINGS)] += read_sentence(sentence[0], insults, longest)
        out[i, -2] = out[i, :4].sum() / (1 + len(text) / 1000)
    out[:, :-1] = np.log1p(out[:, :-1])
    return out


def _words(sample: DataFrame) -> DataFrame:
    return sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).where(F.length("word").between(3, 40))


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Stems that mark toxic texts, with their log-odds.

    Counts per stem come from the whole sample.  Then stems are chosen one at a
    time, each time the one that explains most toxic texts which hold fewer than
    two chosen stems; of equals, the longest.  Words that only repeat within a few copies add little and are passed over.
    """
    totals = {r[0]: r[1] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {}
    stem = F.explode(F.transform(F.sequence(F.lit(3), F.length("word")), lambda n: F.substring("word", F.lit(1), n)))
    counts = (_words(sample).groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
              .where("toxic > 0").select(stem.alias("stem"), "toxic", "clean").groupBy("stem").agg(F.sum("toxic").alias("toxic")))
    least = max(3, toxic // 200)
    counts = counts.where(F.col("toxic") >= least)
    every = _words(sample.where("label = 0")).select(stem.alias("stem")).groupBy("stem").agg(F.count("*").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.coalesce("clean", F.lit(0)) + 0.5) / (clean + 1))
    weights = {r[0]: r[1] for r in counts.join(every, "stem", "left").select("stem", odds.alias("odds")).where("odds > 1.5").collect()}
    texts = [r[0] for r in sample.where("label = 1").select("text").distinct().orderBy(F.xxhash64("text")).limit(TOXIC_DOCUMENTS).collect()]

    holders: dict[str, Counter] = defaultdict(Counter)
    for i, text in enumerate(texts):
        for word in set(_WORD.findall((text or "").lower())):
            for n in range(3, len(word) + 1):
                if word[:n] in weights:
                    holders[word[:n]][i] += 1
    chosen: dict[str, float] = {}
    needs = np.full(len(texts), 2)
    while holders:
        gains = {s: weights[s] * sum(min(n, needs[i]) for i, n in found.items()) for s, found in holders.items()}
        best = max(gains, key=lambda s: (gains[s], len(s), s))
        if gains[best] < weights[best] * max(3, len(texts) / 200):
            break
        chosen[best] = min(weights[best], 6.0)
        for i, n in holders.pop(best).items():
            needs[i] = max(0, needs[i] - n)
        holders = {s: found for s, found in holders.items() if not s.startswith(best) and gains[s] > 0}
    return chosen


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, the constant last."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (len(w) - 1) + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _features(sample: DataFrame, insults: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column(0), insults)
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), batch.column(1)], names=["x", "y"])

    rows = sample.select("text", "label").mapInArrow(run, "x array<double>, y int").toPandas()
    return np.array(rows["x"].tolist()).reshape(len(rows), len(READINGS) + 2), rows["y"].to_numpy(dtype=float)


def learn_grammar(documents: DataFrame, labels: DataFrame, learn: F.Column) -> Grammar:
    """Learn stems and reading weights from labelled documents for which ``learn`` holds.

    Without both toxic and clean labels, the listed insults get fixed weights.
    """
    sample = stored(labelled_sample(documents, labels, "toxic", learn, TRAINING_DOCUMENTS), "toxicity-sample")
    insults = {**dict.fromkeys(INSULTS, 5.0), **learn_stems(sample)}
    x, y = _features(sample, insults)
    if len(set(y)) < 2:
        return Grammar(insults, np.array([1.5, 2.0, 0.3, 0.3, 2.0, 0.3, 0.3, 0.0, 0.0, -3.0]))
    return Grammar(insults, fit_logistic(x, y))


def score_texts(texts: pa.Array, grammar: Grammar) -> np.ndarray:
    """Chance that each text is toxic; NULL and empty texts are scored like any without an insult."""
    x = text_features(texts, grammar.insults)
    return 1 / (1 + np.exp(-np.clip(np.column_stack([x, np.ones(len(x))]) @ grammar.readings, -30, 30)))


def not_held_out(divisor: int, held: int) -> F.Column:
    return remainder("doc_id", divisor) != held


def drop_toxic(documents: DataFrame, grammar: Grammar) -> DataFrame:
    """``documents`` without those that score as toxic."""
    return keep_rows(documents, "text", lambda texts: score_texts(texts, grammar) < TOXIC_SCORE)


def score_documents(documents: DataFrame, score, least: float, held_out: F.Column) -> DataFrame:
    """Per document: its key, whether it was held out, the score of its whole text and the prediction."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score(batch.column(2)), pa.float64())],
                                             names=["doc_id", "held_out", "score"])

    rows = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    kind = dict(rows.dtypes)["doc_id"]
    return (rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= least).cast("int")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its toxicity score, learned without a held-out third of the labels."""
    documents = load_table(spark, data_dir, "documents")
    grammar = learn_grammar(documents, load_table(spark, data_dir, "labels"), not_held_out(3, 1))
    return score_documents(documents, lambda texts: score_texts(texts, grammar), TOXIC_SCORE, ~not_held_out(3, 1))
