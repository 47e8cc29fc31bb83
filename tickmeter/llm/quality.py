"""Text quality by a factorisation machine.

Features are a text's hashed words, the shares of its kinds of characters, and
its measures of length and repetition.  Besides one weight per feature, every
pair of features interacts through the product of their low-rank factors.  The
sum over all pairs equals half of (square of the sum - sum of the squares), so
scoring takes time in proportion to the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tickmeter.llm.batches import labelled_sample
from tickmeter.llm.toxicity import not_held_out, score_documents
from tickmeter.llm.words import find_words, text_slices, word_hashes
from tickmeter.sources.tables import load_table

#: The model learns from about so many labelled documents.
TRAINING_DOCUMENTS = 5_000
WORD_FEATURES = 1 << 14
FACTORS = 8
GOOD_SCORE = 0.7

#: Bytes are counted one by one for punctuation and as groups otherwise.
_GROUPS = np.arange(256)
for _k, _group in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789")):
    _GROUPS[[ord(c) for c in _group]] = 128 + _k
_GROUPS[128:] = 131
SHARES = 132
STRUCTURE = SHARES + 4


class Features(NamedTuple):
    """Sparse word features by text, and dense structure features."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    structure: np.ndarray


class Machine(NamedTuple):
    constant: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


def text_features(texts: pa.Array) -> Features:
    """Features of whole texts; NULL counts as empty, and an empty text has zeros only."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
    lengths = np.diff(bounds)
    shares = np.bincount(np.repeat(np.arange(n) * SHARES, lengths) + _GROUPS[data], minlength=n * SHARES).reshape(n, SHARES)
    words = find_words(texts)
    counts = np.diff(words.offsets)
    owner = np.repeat(np.arange(n), counts)
    cells, times = np.unique(owner * WORD_FEATURES + (word_hashes(words) % np.uint64(WORD_FEATURES)).astype(np.int64), return_counts=True)
    rows = cells // WORD_FEATURES
    offsets = np.searchsorted(rows, np.arange(n + 1))
    values = np.sqrt(times / np.maximum(counts, 1)[rows])
    extra = [np.log1p(counts), np.log1p(lengths), np.diff(offsets) / np.maximum(counts, 1), lengths / np.maximum(counts, 1) / 10]
    structure = np.column_stack([np.sqrt(shares / np.maximum(lengths, 1)[:, None]), *extra])
    return Features(offsets, cells % WORD_FEATURES, values, structure)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each text's rows of ``values``."""
    total = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0)])
    return total[offsets[1:]] - total[offsets[:-1]]


def margins(x: Features, machine: Machine) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score before the logistic function, the factor sums, and the scaled structure."""
    dense = np.clip((x.structure - machine.mean) / machine.spread, -5, 5) / np.sqrt(STRUCTURE)
    v, w = machine.factors[x.columns] * x.values[:, None], machine.weights[x.columns] * x.values
    parts = _sums(np.column_stack([w, v, v * v]), x.offsets)
    own, dense_own = machine.factors[WORD_FEATURES:], machine.weights[WORD_FEATURES:]
    total = parts[:, 1:1 + FACTORS] + dense @ own
    squares = parts[:, 1 + FACTORS:] + dense**2 @ own**2
    return machine.constant + parts[:, 0] + dense @ dense_own + 0.5 * (total**2 - squares).sum(axis=1), total, dense


def score_texts(texts: pa.Array, machine: Machine) -> np.ndarray:
    scores = [margins(text_features(part), machine)[0] for _, part in text_slices(texts)]
    return 1 / (1 + np.exp(-np.clip(np.concatenate(scores) if scores else np.zeros(0), -30, 30)))


def fit(x: Features, y: np.ndarray, epochs: int = 8, rate: float = 0.05, decay: float = 1e-4, seed: int = 7) -> Machine:
    """Fit by mini-batches with AdaGrad steps on the logistic loss."""
    rng = np.random.default_rng(seed)
    size = WORD_FEATURES + STRUCTURE
    machine = Machine(0.0, np.zeros(size), rng.normal(0, 0.05, (size, FACTORS)), x.structure.mean(axis=0), x.structure.std(axis=0) + 1e-3)
    seen_w, seen_v, seen_b, constant = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6), 1e-6, 0.0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for start in range(0, len(y), 128):
            rows = order[start:start + 128]
            spans = [np.arange(x.offsets[r], x.offsets[r + 1]) for r in rows]
            at = np.concatenate(spans)
            batch = Features(np.concatenate([[0], np.cumsum([len(s) for s in spans])]), x.columns[at], x.values[at], x.structure[rows])
            score, total, dense = margins(batch, machine._replace(constant=constant))
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y[rows]) / len(rows)
            owner = np.repeat(np.arange(len(rows)), np.diff(batch.offsets))
            value = batch.values[:, None]
            grad_w, grad_v = decay * machine.weights, decay * machine.factors
            np.add.at(grad_w, batch.columns, error[owner] * batch.values)
            np.add.at(grad_v, batch.columns, error[owner][:, None] * value * (total[owner] - machine.factors[batch.columns] * value))
            grad_w[WORD_FEATURES:] += dense.T @ error
            grad_v[WORD_FEATURES:] += dense.T @ (error[:, None] * total) - machine.factors[WORD_FEATURES:] * (dense**2).T.dot(error)[:, None]
            seen_w += grad_w**2
            seen_v += grad_v**2
            seen_b += error.sum() ** 2
            machine.weights[:] -= rate * 4 * grad_w / np.sqrt(seen_w)
            machine.factors[:] -= rate * grad_v / np.sqrt(seen_v)
            constant -= rate * error.sum() / np.sqrt(seen_b)
    return machine._replace(constant=constant)


def learn_quality(documents: DataFrame, labels: DataFrame, learn: Column) -> Machine:
    """Fit the machine to documents labelled good (1) or bad (0) for which ``learn`` holds.

    With one kind of label or none, every text scores near that label or one half.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column(0)):
                x = text_features(part)
                cells = [pa.ListArray.from_arrays(pa.array(x.offsets, pa.int32()), pa.array(v, t)) for v, t in ((x.columns, pa.int32()), (x.values, pa.float32()))]
                yield pa.RecordBatch.from_arrays([*cells, pa.array(list(x.structure), pa.list_(pa.float64())), batch.column(1).slice(first, len(part))],
                                                 names=["columns", "values", "structure", "label"])

    sample = labelled_sample(documents, labels, "quality", learn, TRAINING_DOCUMENTS)
    rows = sample.mapInArrow(run, "columns array<int>, values array<float>, structure array<double>, label int").toArrow()
    if not rows.num_rows:
        size = WORD_FEATURES + STRUCTURE
        return Machine(0.0, np.zeros(size), np.zeros((size, FACTORS)), np.zeros(STRUCTURE), np.ones(STRUCTURE))
    columns = rows.column("columns").combine_chunks()
    x = Features(np.concatenate([[0], np.cumsum(columns.value_lengths().to_numpy())]), columns.flatten().to_numpy(),
                 rows.column("values").combine_chunks().flatten().to_numpy(),
                 rows.column("structure").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, STRUCTURE))
    return fit(x, rows.column("label").to_numpy().astype(float))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its quality score, learned without a held-out quarter of the labels."""
    documents = load_table(spark, data_dir, "documents")
    machine = learn_quality(documents, load_table(spark, data_dir, "labels"), not_held_out(4, 2))
    return score_documents(documents, lambda texts: score_texts(texts, machine), GOOD_SCORE, ~not_held_out(4, 2))
