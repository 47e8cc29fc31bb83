"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks come from k-means in whole numbers.  Between rounds, a table keeps for
each part of each vector its closest entries, in the order of lower bounds of
their distances, and one bound for all other entries.  When the entries move, the
bounds shrink by as much.  Only entries whose bound doesn't rule them out are
compared again, in whole numbers, so bounds save work but never change a result.
How many of the closest entries are looked at follows from what the round before
needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmeter.llm.storage import stored
from tickmeter.sources.tables import load_table

SCALE, PARTS, ENTRIES, ROUNDS = 256, 16, 64, 2
#: Larger components count as not finite, which keeps all distances within 64 bits.
LIMIT = 1 << 16

#: Bounds are kept a little below, and moves a little above, their true values.
_DOWN, _UP = 1 - 1e-6, 1 + 1e-6
_STATE = "id long, label {}, vector binary, code binary, near binary, low binary, looked int"


def pack(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    rows = np.ascontiguousarray(rows)
    width = rows.itemsize * rows.shape[1]
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def unpack(column: pa.Array, kind: type) -> np.ndarray:
    """The matrix whose rows were packed into a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1)


def pack_bounds(low: np.ndarray) -> pa.Array:
    """Bounds as the upper halves of 32-bit numbers, which rounds them down."""
    return pack((low.astype(np.float32).view(np.uint32) >> 16).astype(np.uint16))


def unpack_bounds(column: pa.Array) -> np.ndarray:
    return (unpack(column, np.uint16).astype(np.uint32) << 16).view(np.float32).astype(np.float64)


def _distances(part: np.ndarray, entries: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Squared distances to the entries ``at``, each joined with its index, so that the least is the nearest entry."""
    return ((part - entries[at]) ** 2).sum(axis=-1) * len(entries) + at


def search_all(part: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row its nearest entry, its ``keep`` nearest ones, and their distances with the next one's after them."""
    size = len(entries)
    every = ((part ** 2).sum(axis=1)[:, None] - 2 * (part @ entries.T) + (entries ** 2).sum(axis=1)) * size + np.arange(size)
    if size > keep + 1:
        every = np.partition(every, keep, axis=1)[:, :keep + 1]
    every.sort(axis=1)
    low = np.sqrt(every // size) * _DOWN
    if size <= keep:
        low = np.hstack([low, np.full((len(part), 1), np.inf)])
    return every[:, 0] % size, every[:, :keep] % size, low


def search_near(part: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, near: np.ndarray,
                low: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`search_all` after the entries moved, and how many of the nearest ones each row had to compare.

    Only the first ``keep`` of the persisted entries are looked at; one bound holds for all others.
    """
    size, near = len(entries), near[:, :keep]
    low = np.hstack([low[:, :keep] - moved[near], low[:, keep:].min(axis=1, keepdims=True) - moved.max()]).clip(0)
    best = _distances(part, entries, code)
    open_ = (low[:, :keep] ** 2 <= (best // size)[:, None]) | (near == code[:, None])
    rows, cols = np.nonzero(open_)
    compared = np.full(near.shape, np.iinfo(np.int64).max)
    compared[rows, cols] = _distances(part[rows], entries, near[rows, cols])
    low[rows, cols] = np.sqrt(compared[rows, cols] // size) * _DOWN
    best = np.minimum(best, compared.min(axis=1))
    code = best % size
    looked = keep - open_[:, ::-1].argmax(axis=1)
    order = np.argsort(np.where(near == code[:, None], -1, low[:, :keep]), axis=1)
    near, low[:, :keep] = np.take_along_axis(near, order, axis=1), np.take_along_axis(low[:, :keep], order, axis=1)
    far = np.flatnonzero(low[:, keep] ** 2 <= best // size)
    if len(far):
        code[far], near[far], low[far] = search_all(part[far], entries, keep)
        looked[far] = keep
    return code, near, low * _DOWN, looked


def _first_codes(books: np.ndarray, keep: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vector = np.floor(batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1) * SCALE).astype(np.int32)
            parts = vector.reshape(len(vector), len(books), -1).astype(np.int64)
            found = [search_all(parts[:, p], book, keep) for p, book in enumerate(books)]
            yield _state(batch.columns[:2], pack(vector), found, np.full(len(vector), keep))
    return run


def _next_codes(books: np.ndarray, moved: np.ndarray, keep: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts, code, near = (unpack(batch.column(c), t).reshape(batch.num_rows, len(books), -1).astype(np.int64)
                                 for c, t in (("vector", np.int32), ("code", np.uint8), ("near", np.uint8)))
            low = unpack_bounds(batch.column("low")).reshape(batch.num_rows, len(books), -1)
            found = [search_near(parts[:, p], book, moved[p], code[:, p, 0], near[:, p], low[:, p], keep) for p, book in enumerate(books)]
            yield _state(batch.columns[:2], batch.column("vector"), found, np.max([f[3] for f in found], axis=0))
    return run


def _state(keys: list[pa.Array], vector: pa.Array, found: list[tuple], looked: np.ndarray) -> pa.RecordBatch:
    code = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
    near, low = np.hstack([f[1] for f in found]).astype(np.uint8), np.hstack([f[2] for f in found])
    return pa.RecordBatch.from_arrays([*keys, vector, pack(code), pack(near), pack_bounds(low), pa.array(looked, pa.int32())],
                                      names=["id", "label", "vector", "code", "near", "low", "looked"])


def _entry_sums(shape: tuple[int, int, int]):
    """Per entry, the sums of its parts' components and, as one component more, their number."""
    parts, entries, width = shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, parts * entries), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                slot = (unpack(batch.column("code"), np.uint8) + np.arange(parts) * entries).ravel()
                vector = unpack(batch.column("vector"), np.int32).reshape(-1, width)
                for i in range(width):
                    total[i] += np.bincount(slot, vector[:, i], parts * entries).astype(np.int64)
                total[width] += np.bincount(slot, minlength=parts * entries)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total.ravel()[at], pa.int64())], names=["at", "total"])
    return run


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's new place, the mean of its parts rounded down; the sums have a row per component of the codebooks."""
    parts, entries, width = books.shape
    sums = state.select("vector", "code").mapInArrow(_entry_sums(books.shape), "at long, total long").groupBy("at").agg(F.sum("total").alias("total"))
    total = np.zeros((width + 1) * parts * entries, dtype=np.int64)
    for row in sums.collect():
        total[row["at"]] = row["total"]
    total = np.moveaxis(total.reshape(width + 1, parts, entries), 0, -1)
    n = total[..., width:]
    return np.where(n > 0, total[..., :width] // np.maximum(n, 1), books)


def _hex_codes(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            code = unpack(batch.column("code"), np.uint8)
            parts = unpack(batch.column("vector"), np.int32).reshape(len(code), len(books), -1).astype(np.int64)
            error = ((parts - books[np.arange(len(books)), code]) ** 2).sum(axis=(1, 2))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([c.tobytes().hex() for c in code], pa.string()),
                                              pa.array(error, pa.int64())], names=["id", "label", "code", "error"])
    return run


def vector_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (``id``, ``label``, ``code``, ``error``) and the codebooks (part, entry, component).

    ``entries`` can be 256 at most.  The vectors with the smallest keys are the first entries; fewer vectors make
    smaller codebooks.  A vector is left out if it is NULL, has a NULL or non-finite component or one beyond
    ``LIMIT``, or has another length than the vector with the smallest key, which the parts must share evenly.
    Repeated rows are coded one by one.  Without vectors there are no codes and no codebooks.
    """
    spark, kind = vectors.sparkSession, vectors.schema[label].dataType.simpleString()
    whole = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LIMIT, F.lit(False)))
    kept = (vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & (F.size(vector) % parts == 0)).where(whole)
            .select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")))
    first = [r["vector"] for r in kept.orderBy(F.asc_nulls_last("id"), "vector").select("id", "vector").limit(entries).collect()]
    if not first:
        return spark.createDataFrame([], f"id long, label {kind}, code string, error long"), np.zeros((parts, 0, 0), dtype=np.int64)
    width = len(first[0])
    start = np.floor(np.array([v for v in first if len(v) == width]) * SCALE).astype(np.int64)
    books = np.ascontiguousarray(start.reshape(len(start), parts, -1).swapaxes(0, 1))
    keep = min(max(1, entries // 4), len(start))
    schema = _STATE.format(kind)
    state = stored(kept.where(F.size("vector") == width).mapInArrow(_first_codes(books, keep), schema), "codes")
    for _ in range(rounds):
        before, books = books, _moved_books(state, books)
        moved = np.sqrt(((books - before) ** 2).sum(axis=2)) * _UP
        state = stored(state.mapInArrow(_next_codes(books, moved, keep), schema), "codes")
        needed = state.agg(F.percentile_approx("looked", 0.9)).first()[0]
        keep = min(keep, max(entries // 8, needed))
    return state.select("id", "label", "vector", "code").mapInArrow(_hex_codes(books), f"id long, label {kind}, code string, error long"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's code and error, the error of its label, and a digest of the codebooks."""
    codes, books = vector_codes(load_table(spark, data_dir, "embeddings"))
    codes = stored(codes, "codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("same")))
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
