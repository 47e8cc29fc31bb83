"""Shared pieces of the streaming jobs: triggers, idempotent batch writes, latest-version reads."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tickmeter.sources.tables import read_if_any

#: Files count as new however old they are; Spark's default ignores those a week behind the newest.
MAX_FILE_AGE = "36500d"

#: Small files of a batch that one part of the state takes; opening and committing a part costs more than a few files do.
FILES_PER_PART = 10

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, spilling) unless the cluster chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """'available_now' processes what is there and stops; '<n> seconds' keeps running."""
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """The session with other ``settings`` for a while; it gets its own ones back."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_small_batches(spark: SparkSession, writer: DataStreamWriter, trigger: str | None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream whose batches are many and small, and :func:`run` it.

    Every batch opens and commits every part of the state, so there are no more parts than cores, nor than one for
    every ``FILES_PER_PART`` files of a batch, and a commit writes changes only.  The few files of a batch are listed
    without a job of their own; they are listed by the session that defined the stream, as long as it runs.
    """
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(1, spark.sparkContext.defaultParallelism))
    if max_files_per_trigger:
        parts = min(parts, math.ceil(max_files_per_trigger / FILES_PER_PART))
    with _settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}):
        with _settings(spark, {"spark.sql.shuffle.partitions": str(parts),
                               "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}):
            query = with_trigger(writer, trigger).start()
        return run(query, trigger)


def stream_identity(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream of a checkpoint folder; it survives restarts.

    A new or lost checkpoint gets another id, so its batches, numbered from 0
    again, can't replace those of an earlier stream.
    """
    return spark.read.json(f"{checkpoint}/metadata").first()["id"]


def identity_once(checkpoint: str) -> Callable[[SparkSession], str]:
    """:func:`stream_identity` for the batches of one run, read with the first of them."""
    known: list[str] = []

    def identity(spark: SparkSession) -> str:
        if not known:
            known.append(stream_identity(spark, checkpoint))
        return known[0]
    return identity


def write_batch(df: DataFrame, path: str, stream: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch under ``stream=<id>/batch_id=<n>`` (below any partition columns),
    replacing only the partitions this batch writes, so a replayed batch is idempotent."""
    if not partition_by:
        df.write.mode("overwrite").parquet(f"{path}/stream={stream}/batch_id={int(batch_id)}")
        return
    cols = [*partition_by, "stream", "batch_id"]
    (df.withColumns({"stream": F.lit(stream), "batch_id": F.lit(int(batch_id)).cast("bigint")})
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All micro-batch outputs under ``path``, with the columns ``stream`` and ``batch_id``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else StructType(list(schema.fields))
    return read_if_any(spark, path, schema.add("stream", "string").add("batch_id", "long"))


def latest_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the running totals of each stream's latest micro-batch, added up over the streams."""
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    per_stream = df.groupBy(*keys, "stream").agg(latest.alias("_v"))
    return per_stream.groupBy(*keys).agg(*[F.sum(f"_v.{v}").alias(v) for v in values])


def run(query: StreamingQuery, trigger: str | None) -> StreamingQuery:
    """Wait for an available-now query to finish; return a continuous one running."""
    if trigger in (None, "available_now"):
        query.awaitTermination()
        err = query.exception()
        if err is not None:
            raise RuntimeError(str(err))
    return query
