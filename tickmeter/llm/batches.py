"""Row filters and bounded labelled samples for operators that read texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, column: str, judge: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Rows of ``df`` whose ``column`` passes ``judge``, which maps a batch of values to booleans."""
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(judge(batch.column(at)), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int) -> DataFrame:
    """About ``rows`` documents with a label of 0 or 1, as ``text`` and ``label``.

    ``learn`` says which keys may be learned from.  Keys are picked by hash, so
    reruns agree.  A key whose labels contradict each other is left out.
    """
    known = (labels.where(learn & F.col(label).isin(0, 1)).groupBy("doc_id")
             .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("_most"))
             .where("label = _most").drop("_most"))
    share = min(1.0, rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    # The number of picked keys is bounded by ``rows``, whatever the size of the tables.
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
