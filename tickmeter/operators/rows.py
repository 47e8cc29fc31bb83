"""Row identity and lineage: source paths, row ids, stable keys and keyed attachment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_source_path(df: DataFrame, out: str = "path") -> DataFrame:
    """Tag each row with the URI of the file it was read from.

    Must be applied directly to a file-source DataFrame (it reads the hidden
    ``_metadata`` column of the scan).
    """
    return df.withColumn(out, F.col("_metadata.file_path"))


def with_row_id(df: DataFrame, out: str = "id") -> DataFrame:
    """A unique 64-bit id per row (not consecutive).  It is recomputed on every scan,
    so it is not a key to join a later read against; use :func:`with_stable_key` for that."""
    return df.withColumn(out, F.monotonically_increasing_id())


def with_stable_key(df: DataFrame, out: str = "row_key") -> DataFrame:
    """A key that survives re-reading: (file URI, row position within the file).

    Applied directly to a Parquet scan; the same files read again give every
    row the same key, whatever the partitioning.
    """
    return df.withColumn(out, F.struct(F.col("_metadata.file_path").alias("file"),
                                       F.col("_metadata.row_index").alias("row")))


def attach_by_key(rows: DataFrame, labels: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """Attach per-key results (cluster labels, group statistics) to rows by an equi-join.

    With a unique key on the ``labels`` side, no row is duplicated; with
    ``how='inner'`` rows without a result drop out.  Spark picks the join
    strategy from the sides' sizes (broadcasting a small ``labels`` side).
    """
    return rows.join(labels, key, how)


def with_content_key(df: DataFrame, out: str = "row_id", chunk: int = 10_000) -> DataFrame:
    """A 64-bit key per row that depends on the rows' values alone, not on files, order or partitions.

    Equal rows are first merged into one with a count.  A hash spreads the merged rows over
    65,536 groups, each numbered in the order of its values.  The copies are then written out
    again in chunks of ``chunk``, so that no task repeats a very common row by itself.
    """
    columns = df.columns
    merged = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    group = F.shiftrightunsigned(F.xxhash64(*columns), 48)
    order = Window.partitionBy("_group").orderBy(*columns)
    numbered = (merged.withColumn("_group", group)
                .withColumn("_first", F.shiftleft("_group", 46) + F.sum("_copies").over(order) - F.col("_copies")))
    chunks = numbered.withColumn("_chunk", F.explode(F.expr(f"sequence(0L, (_copies - 1) div {chunk})")))
    offsets = F.sequence(F.col("_chunk") * chunk, F.least((F.col("_chunk") + 1) * chunk, F.col("_copies")) - 1)
    spread = chunks.repartition(F.xxhash64("_first", "_chunk"))
    return (spread.withColumn("_offset", F.explode(offsets))
            .select((F.col("_first") + F.col("_offset")).alias(out), *columns))
