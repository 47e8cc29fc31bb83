"""Exact nearest vectors by inner product, with sorted lists and score bounds.

Per dimension, a block of vectors has a list sorted by value.  A query reads all
lists in step from their better end.  What it has read gives each vector a
lower and an upper bound of its score.  Vectors whose upper bound is below the
k-th best lower bound drop out.  When few remain and no unread vector can
qualify, the remaining scores are worked out in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmeter.sources.tables import load_table

SCALE = 1024
#: Sizes of the blocks that are compared; every block of queries meets every block of vectors.
BLOCK_VECTORS, BLOCK_QUERIES = 8_192, 2_048
#: Queries bounded at once, and the shares of the lists after which bounds are compared.
TOGETHER, DEPTHS = 128, (0.25, 0.5, 0.75, 0.9)


def whole_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` with components scaled and floored; rows with a NULL or non-finite component go."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(finite)
            .select(F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column; shorter vectors end in zeros."""
    lengths = np.array(column.combine_chunks().value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = column.combine_chunks().flatten().to_numpy()
    return out


def candidates(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Which vectors (columns) can be among the ``k`` best of each query (rows), ties included.

    What has been read at a depth is the same for all queries with the same sign
    in a dimension, so matrix products give the bounds of many queries at once.
    """
    n = len(vectors)
    lists = np.sort(vectors, axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    worst = np.hstack([up * lists[0], down * lists[-1]])
    alive = np.ones((len(queries), n), dtype=bool)
    for depth in DEPTHS:
        if n <= k or alive.sum(axis=1).max() <= max(4 * k, n // 32):
            break
        read = max(1, int(n * depth))
        high, low = lists[n - read], lists[read - 1]
        seen = np.hstack([vectors >= high, vectors <= low])
        known = np.hstack([up, down]) @ np.where(seen, np.hstack([vectors, vectors]), 0).T
        unread = (~seen).T.astype(float)
        lower = known + worst @ unread
        upper = known + np.hstack([up * high, down * low]) @ unread
        alive &= upper >= np.partition(lower, n - k, axis=1)[:, n - k, None]
    return alive


def _search_block(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids, scores, found = [], [], []
        if queries.num_rows and vectors.num_rows:
            width = max(max(t.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for t in (queries, vectors)), 1)
            asked, given = _matrix(queries.column("vector"), width), _matrix(vectors.column("vector"), width)
            given_ids = vectors.column("id").to_numpy()
            whole = given.astype(np.int64)
            keys = queries.column("id").to_numpy()
            for i in range(len(keys)):
                if i % TOGETHER == 0:
                    alive = candidates(asked[i:i + TOGETHER], given, k + 1)
                key, rows = keys[i], np.flatnonzero(alive[i % TOGETHER])
                rows = rows[given_ids[rows] != key]
                exact = whole[rows] @ asked[i].astype(np.int64)
                top = np.lexsort((given_ids[rows], -exact))[:k]
                ids.append(np.full(len(top), key))
                found.append(given_ids[rows][top])
                scores.append(exact[top])
        joined = [np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (ids, found, scores)]
        return pa.table({n: pa.array(x, pa.int64()) for n, x in zip(("query_id", "vec_id", "score"), joined, strict=True)})
    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """Each query's ``k`` best other rows: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` comes from ``whole_vectors``.  Ties go to the smaller id.  A
    query without another row to compare with gets no rows.
    """
    n = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, parts = 1 + n[0] // BLOCK_VECTORS, 1 + n[1] // BLOCK_QUERIES
    spread = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count).cast("long"))
    asked = vectors.where(is_query).withColumn("part", own(parts)).withColumn("block", spread(blocks))
    given = vectors.withColumn("block", own(blocks)).withColumn("part", spread(parts))
    best = (asked.groupBy("block", "part").cogroup(given.groupBy("block", "part"))
            .applyInArrow(_search_block(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding."""
    return nearest_vectors(whole_vectors(load_table(spark, data_dir, "embeddings")), F.col("id") % 100 == 0)
