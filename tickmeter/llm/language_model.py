"""Score texts with a log-bilinear language model, beside a unigram base.

A token's chance depends on the product of two vectors, its own and that of the
token before it.  Learning takes four steps:

1. Count all tokens of the training documents.
2. Train vectors in NumPy, by noise-contrastive estimation, on how often the
   most frequent words (the core) follow each other.  Each word of a larger
   table then joins the core word whose successors are most like its own, and
   counts as that word when it comes before another.
3. Count which of these contexts every token follows.  Each word seen often
   enough gets a vector from its own counts, on the executors, by the same
   estimation; so the model grows with the vocabulary of the corpus.
4. Add up, for each context, the weights of all words.  Dividing by that sum
   gives probabilities that add up to one over the whole vocabulary.

Words seen too rarely share one vector, within which their counts decide, and
so do words never seen.  In estimation, the noise's expectation is worked out
instead of sampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmeter.llm.storage import stored
from tickmeter.llm.toxicity import not_held_out
from tickmeter.llm.words import find_words, text_slices, word_hashes
from tickmeter.sources.tables import load_table

#: Words that define the contexts, and words each executor knows by heart; all others are joined.
CORE_WORDS, TABLE_WORDS = 1_024, 50_000
#: A word seen this often in training has a vector of its own.
LEAST_COUNT = 5
DIMENSIONS, NOISE, STEPS = 16, 10, 80
SMOOTHING = 0.1
#: Stands for the end of a text, which counts as a token and comes before the first word.
END = np.uint64(0x5EED0FE2D)


class Contexts(NamedTuple):
    """What the model knows of contexts: their vectors, a constant 1 included, and their counts."""

    vectors: np.ndarray
    counts: np.ndarray


class Table(NamedTuple):
    """The most frequent tokens in order of their hashes, with a value each."""

    hashes: np.ndarray
    values: np.ndarray

    def find(self, tokens: np.ndarray, missing: int = 0) -> np.ndarray:
        """Each token's value, or ``missing`` if the token isn't here."""
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        return np.where(self.hashes[at] == tokens, self.values[at], missing)


def _table(hashes: np.ndarray, values: np.ndarray) -> Table:
    order = np.argsort(hashes)
    return Table(hashes[order], values[order])


def _hashes(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().astype(np.int64).view(np.uint64)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' tokens, each text's end included, and their offsets."""
    words = find_words(texts)
    offsets = words.offsets + np.arange(len(words.offsets))
    tokens = np.full(offsets[-1], END, dtype=np.uint64)
    inner = np.ones(len(tokens), dtype=bool)
    inner[offsets[1:] - 1] = False
    tokens[inner] = word_hashes(words)
    return tokens, offsets


def previous(values: np.ndarray, offsets: np.ndarray, end: int) -> np.ndarray:
    """The value of the token before each; a text's first token follows an end, whose value is ``end``."""
    before = np.concatenate([values[:1], values[:-1]])
    before[offsets[:-1]] = end
    return before


def _counted(documents: DataFrame, pairs) -> DataFrame:
    """How often two integers meet in all texts, as ``cell``, ``before`` and ``n``.

    ``pairs`` gets a batch's distinct tokens, each token's place among them, and
    the texts' offsets.  It returns distinct cells, each token's place among those, and the second integer.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                tokens, offsets = tokens_of(texts)
                values, at, before = pairs(*np.unique(tokens, return_inverse=True), offsets)
                width = int(before.max(initial=0)) + 1
                both, n = np.unique(at * width + before, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values[both // width].astype(np.int64)), pa.array(both % width, pa.int32()),
                                                  pa.array(n, pa.int64())], names=["cell", "before", "n"])

    return (documents.select("text").mapInArrow(run, "cell long, before int, n long")
            .groupBy("cell", "before").agg(F.sum("n").alias("n")))


def _log_shares(scores: np.ndarray) -> np.ndarray:
    top = scores.max(axis=1, keepdims=True)
    return scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))


def train(pairs: np.ndarray, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Learn the core from pair counts: each row's predicted vector, and log-probabilities of each column after each row.

    Predicted vector: the context's vector times a matrix; score: its product
    with the word's vector, plus the word's bias.
    """
    rng = np.random.default_rng(seed)
    pairs = pairs / max(pairs.sum(), 1)
    context = pairs.sum(axis=1, keepdims=True)
    noise = (pairs.sum(axis=0) + 1e-7) / (pairs.sum(axis=0) + 1e-7).sum()
    parts = [rng.normal(0, 0.1, (len(pairs), DIMENSIONS)), np.eye(DIMENSIONS), np.log(noise)]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, STEPS + 1):
        vectors, matrix, bias = parts
        predicted = vectors @ matrix
        odds = predicted @ vectors.T + bias - np.log(NOISE * noise)
        real = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        error = NOISE * context * noise * real - pairs * (1 - real)
        back = error @ vectors
        slopes = [back @ matrix.T + error.T @ predicted, vectors.T @ back, error.sum(axis=0)]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            parts[k] = parts[k] - 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    vectors, matrix, bias = parts
    return vectors @ matrix, _log_shares(vectors @ matrix @ vectors.T + bias)


def make_contexts(predicted: np.ndarray, counts: np.ndarray) -> Contexts:
    """Contexts with vectors of mean 0 and deviation 1 in each dimension over the corpus."""
    weights = (counts + 1) / (counts + 1).sum()
    centred = predicted - weights @ predicted
    spread = np.sqrt(weights @ centred**2) + 1e-9
    return Contexts(np.column_stack([centred / spread, np.ones(len(counts))]), counts)


def fit_words(found: np.ndarray, contexts: Contexts) -> np.ndarray:
    """A vector and a bias per word from ``found``, its counts after each context.

    Noise-contrastive estimation with fixed contexts is a logistic regression
    for each word, solved by Newton's method for a whole batch at once.  It
    starts at the word's plain share, and pulls the vector towards zero.  Words
    leave the batch once they move by less than 0.05; as errors shrink with their
    square, what is left is far smaller.
    """
    x, size = contexts.vectors.astype(np.float32), contexts.vectors.shape[1]
    share = (found.sum(axis=1, keepdims=True) + SMOOTHING) / (contexts.counts.sum() + SMOOTHING)
    start = np.zeros((len(found), size))
    start[:, -1:] = np.log(share)
    level = np.log(NOISE * share).astype(np.float32)
    seen = found.astype(np.float32)
    both = seen + (NOISE * share * contexts.counts).astype(np.float32)
    target = seen @ x
    upper = np.triu_indices(size)
    products = x[:, upper[0]] * x[:, upper[1]]
    pull = np.diag([1.0] * (size - 1) + [0.1])
    out, open_rows = start.copy(), np.arange(len(found))
    for step in range(20):
        real = out[open_rows].astype(np.float32) @ x.T
        real -= level[open_rows]
        np.clip(real, -30, 30, out=real)
        np.exp(-real, out=real)
        real += 1
        np.reciprocal(real, out=real)
        weight = both[open_rows] * real
        slope = weight @ x - target[open_rows] + (out[open_rows] - start[open_rows]) @ pull
        weight *= 1 - real
        curve = np.empty((len(open_rows), size, size))
        curve[:, upper[0], upper[1]] = curve[:, upper[1], upper[0]] = weight @ products
        # Later steps are kept shorter, which ends any swinging around the solution.
        most = 4 / (4 + step)
        change = np.clip(np.linalg.solve(curve + pull, slope[:, :, None])[:, :, 0], -most, most)
        out[open_rows] -= change
        open_rows = open_rows[np.abs(change).max(axis=1) > 0.05]
        if not len(open_rows):
            break
    return out


def _packed(vectors: np.ndarray) -> pa.Array:
    """Each row's 32-bit numbers as one binary value, which Spark moves faster than an array."""
    return pa.array([row.tobytes() for row in vectors.astype(np.float32)], pa.binary())


def _unpacked(column: pa.Array, size: int) -> np.ndarray:
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0]:offsets[-1]].view(np.float32).reshape(-1, size) if len(column) else np.zeros((0, size), dtype=np.float32)


def _dense(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of ``width`` counts from lists of (place, count)."""
    cells = column.flatten()
    rows = np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))
    out = np.zeros((len(column), width))
    out[rows, cells.field(0).to_numpy()] = cells.field(1).to_numpy()
    return out


def _per_batch(df: DataFrame, run_on, schema: str, rows: int = 1_000) -> DataFrame:
    """``run_on`` applied to ``rows`` rows at a time, so that dense counts stay small."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield run_on(batch.slice(at, rows))

    return df.mapInArrow(run, schema)


def _learn_contexts(known: DataFrame, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The core's predicted vectors, and the context that each table word counts as; ``hashes`` start with the core.

    Context 0 stands for all words outside the table, and core class 0 for all outside the core.
    """
    core = min(len(hashes), CORE_WORDS)
    ranks = _table(hashes, np.arange(1, len(hashes) + 1))

    end = int(ranks.find(np.array([END]))[0])

    def successors(tokens: np.ndarray, at: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = ranks.find(tokens)[at]
        return np.arange(len(hashes) + 1), previous(own, offsets, end), np.where(own <= core, own, 0)

    found = stored(_counted(known, successors), "successors")
    row = F.when(F.col("cell") <= core, F.col("cell")).otherwise(0)
    # One row per pair of core classes at most, however large the corpus is.
    cells = found.groupBy(row.alias("cell"), "before").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros((core + 1, core + 1))
    pairs[cells.column("cell").to_numpy(), cells.column("before").to_numpy()] = cells.column("n").to_numpy()
    predicted, chances = train(pairs)
    prior = np.log((pairs.sum(axis=1) + 1) / (pairs.sum() + core + 1))

    def closest(batch: pa.RecordBatch) -> pa.RecordBatch:
        likely = _dense(batch.column(1), core + 1) @ chances.T + prior
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(likely.argmax(axis=1), pa.int64())], names=["cell", "context"])

    lists = found.where(F.col("cell") > core).groupBy("cell").agg(F.collect_list(F.struct("before", "n")).alias("found"))
    chosen = _per_batch(lists, closest, "cell long, context long").toArrow()
    contexts = np.where(np.arange(1, len(hashes) + 1) <= core, np.arange(1, len(hashes) + 1), 0)
    contexts[chosen.column("cell").to_numpy() - 1] = chosen.column("context").to_numpy()
    return predicted, contexts


class Model(NamedTuple):
    """A trained model.

    ``words`` has every training token as ``cell``, its count ``n`` and its
    packed ``vector``, which is NULL for rare ones.  These and unseen words use
    ``rare``, less ``rest``, the log of all their smoothed counts.  ``sums`` holds the log of each context's sum.
    """

    words: DataFrame
    classes: Table
    contexts: Contexts
    rare: np.ndarray
    rest: float
    sums: np.ndarray
    total: int
    distinct: int

    def vectors(self, column: pa.Array, n: np.ndarray) -> np.ndarray:
        """Vectors of words with counts ``n``; rare and unseen ones get the shared vector and their part of it."""
        out = np.tile(self.rare, (len(column), 1))
        out[:, -1] += np.log(n + SMOOTHING) - self.rest
        own = column.is_valid().to_numpy(zero_copy_only=False)
        out[own] = _unpacked(column.drop_null(), len(self.rare))
        return out


def learn_model(known: DataFrame) -> Model:
    """Learn from all ``known`` documents; without any, every token is unseen."""
    counts = stored(_counted(known, lambda tokens, at, _: (tokens, at, np.zeros(len(at), dtype=np.int64))), "counts")
    few = F.col("n") < LEAST_COUNT
    total, distinct, rare_total, rare_distinct = (int(x or 0) for x in counts.agg(
        F.sum("n"), F.count("*"), F.sum(F.when(few, F.col("n"))), F.count(F.when(few, 1))).first())
    hashes = _hashes(counts.orderBy(F.desc("n"), "cell").limit(TABLE_WORDS).select("cell").toArrow().column(0))
    hashes = hashes if total else np.array([END])
    predicted, context = _learn_contexts(known, hashes)
    classes, size = _table(hashes, context), len(predicted)

    end = int(classes.find(np.array([END]))[0])
    pairs = _counted(known, lambda tokens, at, offsets: (tokens, at, previous(classes.find(tokens)[at], offsets, end)))
    # A word's list has one entry per context at most.
    lists = stored(pairs.groupBy("cell").agg(F.sum("n").alias("n"), F.collect_list(F.struct("before", "n")).alias("found")), "contexts")

    def by_context(rows: DataFrame) -> np.ndarray:
        cells = rows.select(F.inline("found")).groupBy("before").agg(F.sum("n").alias("n")).toArrow()
        out = np.zeros(size)
        out[cells.column("before").to_numpy()] = cells.column("n").to_numpy()
        return out

    rare_counts = by_context(lists.where(few))
    contexts = make_contexts(predicted, rare_counts + by_context(lists.where(~few)))

    def fit(batch: pa.RecordBatch) -> pa.RecordBatch:
        fitted = fit_words(_dense(batch.column(2), size), contexts)
        return pa.RecordBatch.from_arrays([*batch.columns[:2], _packed(fitted)], names=["cell", "n", "vector"])

    schema = "cell long, n long, vector binary"
    frequent = _per_batch(lists.where(~few), fit, schema)
    words = stored(frequent.unionByName(lists.where(few).select("cell", "n", F.lit(None).cast("binary").alias("vector"))), "words")

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _unpacked(batch.column(0), contexts.vectors.shape[1]).astype(float)
        return pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(np.exp(vectors @ contexts.vectors.T).sum(axis=0))], names=["context", "weight"])

    weights = (_per_batch(words.where("vector IS NOT NULL").select("vector"), weigh, "context long, weight double")
               .groupBy("context").agg(F.sum("weight").alias("weight")).toArrow())
    rare = fit_words(rare_counts[None, :], contexts)[0]
    sums = np.exp(contexts.vectors @ rare)
    sums[weights.column("context").to_numpy()] += weights.column("weight").to_numpy()
    rest = float(np.log(rare_total + SMOOTHING * (rare_distinct + 1)))
    return Model(words, classes, contexts, rare, rest, np.log(sums), total, distinct)


def score_texts(documents: DataFrame, learn: Column, held_out: Column) -> DataFrame:
    """Per document: its tokens, how many are known, and log10 probabilities by the base and by the model.

    ``learn`` says which documents the counts and the model come from.  A NULL or
    empty text has one token, its end.  Without documents to learn from, every
    token has the same small chance.  Repeated rows and keys are scored one by one.
    """
    model = learn_model(documents.where(learn))
    words, model = model.words, model._replace(words=None)
    head = words.orderBy(F.desc("n"), "cell").limit(TABLE_WORDS).toArrow().combine_chunks()
    number = head.column("n").to_numpy()
    places = _table(_hashes(head.column("cell")), np.arange(len(head))) if len(head) else Table(np.array([END]), np.array([-1]))
    vectors = model.vectors(pa.chunked_array(head.column("vector").chunks, pa.binary()).combine_chunks(), number).astype(np.float32)
    around = model.contexts.vectors.astype(np.float32)
    sums, classes = model.sums, model.classes
    end = int(classes.find(np.array([END]))[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(3)):
                tokens, offsets = tokens_of(texts)
                values, at = np.unique(tokens, return_inverse=True)
                before, place = previous(classes.find(values)[at], offsets, end), places.find(values, -1)[at]
                here, others = np.flatnonzero(place >= 0), np.flatnonzero(place < 0)
                weight, chance = np.zeros(len(tokens)), np.zeros(len(tokens))
                weight[here] = np.log10(number[place[here]] + SMOOTHING)
                # In blocks that fit a processor's cache.
                for some in np.array_split(here, len(here) // 16_384 + 1):
                    chance[some] = np.einsum("ij,ij->i", vectors[place[some]], around[before[some]]) - sums[before[some]]
                summed = lambda x, o=offsets: np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.float64)])[o])
                cells = pa.StructArray.from_arrays([pa.array(tokens[others].view(np.int64)), pa.array(before[others], pa.int32())], names=["cell", "before"])
                rest = pa.ListArray.from_arrays(pa.array(np.searchsorted(others, offsets), pa.int32()), cells)
                own_columns = [c.slice(first, len(texts)) for c in batch.columns[:3]]
                yield pa.RecordBatch.from_arrays([*own_columns, pa.array(np.diff(offsets)), pa.array(summed(place >= 0).astype(np.int64)),
                                                  pa.array(summed(weight)), pa.array(summed(chance)), rest],
                                                 names=["row", "doc_id", "held_out", "n_tokens", "n_found", "weight", "chance", "rest"])

    def run_rest(batch: pa.RecordBatch) -> pa.RecordBatch:
        n, before = batch.column(2).fill_null(0).to_numpy(), batch.column(1).to_numpy()
        chance = np.einsum("ij,ij->i", model.vectors(batch.column(3), n), model.contexts.vectors[before]) - sums[before]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array((n > 0).astype(np.int64)), pa.array(np.log10(n + SMOOTHING)), pa.array(chance)],
                                          names=["row", "known", "weight", "chance"])

    read = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    texts = stored(read.mapInArrow(run, "row long, doc_id long, held_out boolean, n_tokens long, n_found long, weight double, chance double, "
                                        "rest array<struct<cell:long,before:int>>"), "texts")
    looked_up = texts.select("row", F.inline("rest")).join(words, "cell", "left").select("row", "before", "n", "vector")
    rest = (_per_batch(looked_up, run_rest, "row long, known long, weight double, chance double", 50_000).groupBy("row")
            .agg(*[F.sum(c).alias(f"rest_{c}") for c in ("known", "weight", "chance")]))
    with_rest = lambda own, other: F.col(own) + F.coalesce(f"rest_{other}", F.lit(0))
    divisor = float(np.log10(model.total + SMOOTHING * (model.distinct + 1)))
    return texts.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", with_rest("n_found", "known").alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (with_rest("weight", "weight") - F.col("n_tokens") * divisor).alias("base_score"),
        (with_rest("chance", "chance") / float(np.log(10))).alias("score"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how likely the language model finds its whole text, learned without a held-out tenth."""
    return score_texts(load_table(spark, data_dir, "documents"), not_held_out(10, 0), ~not_held_out(10, 0))
