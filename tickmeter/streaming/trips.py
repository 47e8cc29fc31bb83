"""Trip streams: validated ingest into a month-partitioned table, running totals and dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickmeter.functions import parse_timestamp
from tickmeter.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from tickmeter.streaming.common import (MAX_FILE_AGE, latest_per_key, read_batches, run, stream_identity,
                                        use_rocksdb_state, with_trigger, write_batch)

INGEST_COLUMNS = ["VendorID", "pickup_time", "dropoff_time", "passenger_count", "trip_distance",
                  "RateCodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type",
                  "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                  "improvement_surcharge", "total_amount", "congestion_surcharge", "pickup_month"]


def trip_source(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Headed trip CSV files arriving in ``source``, bound by position to the 18-column schema."""
    reader = (spark.readStream.format("csv").schema(TRIP_SCHEMA)
              .option("header", "true").option("mode", "PERMISSIVE").option("enforceSchema", "true")
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source).select(*TRIP_COLUMNS, F.col("_metadata.file_path").alias("file"),
                                      F.col("_metadata.file_modification_time").alias("modified"))


def validate_trips(trips: DataFrame, year: int = 2019) -> DataFrame:
    """Add pickup_time, dropoff_time, pickup_month and ``reason`` (NULL for a valid row).

    A row is valid when both times parse as yyyy-MM-dd HH:mm:ss, the pickup
    falls in ``year`` and the drop-off is not before the pickup.  Negative
    money and zero distances are valid.
    """
    pu = parse_timestamp(F.col("tpep_pickup_datetime"))
    do = parse_timestamp(F.col("tpep_dropoff_datetime"))
    out = trips.withColumns({"pickup_time": pu, "dropoff_time": do})
    reason = (F.when(F.col("pickup_time").isNull(), F.lit("pickup_unparseable"))
              .when(F.col("dropoff_time").isNull(), F.lit("dropoff_unparseable"))
              .when(F.year("pickup_time") != year, F.lit("pickup_outside_year"))
              .when(F.col("dropoff_time") < F.col("pickup_time"), F.lit("dropoff_before_pickup")))
    return out.withColumns({"pickup_month": F.month("pickup_time"), "reason": reason})


_FILES = "file string, modified timestamp"


def _ingest_batch(output: str, year: int, checkpoint: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = stream_identity(spark, checkpoint)
        this_batch = (F.col("stream") == stream) & (F.col("batch_id") == batch_id)
        loaded = read_batches(spark, f"{output}/files", _FILES).where(~this_batch).select("file", "modified")
        # Sent to every task, for a join by file would bring all rows of a file into one.
        checked = validate_trips(batch.join(F.broadcast(loaded), ["file", "modified"], "left_anti"), year).persist()
        try:
            write_batch(checked.where(F.col("reason").isNull()).select(*INGEST_COLUMNS),
                        f"{output}/valid", stream, batch_id, ("pickup_month",))
            write_batch(checked.where(F.col("reason").isNotNull()).select(*TRIP_COLUMNS, "reason"),
                        f"{output}/quarantine", stream, batch_id)
            write_batch(checked.select("file", "modified").distinct(), f"{output}/files", stream, batch_id)
        finally:
            checked.unpersist()
    return handle


def ingest_trips(spark: SparkSession, source: str, output: str, checkpoint: str, year: int = 2019,
                 trigger: str | None = "available_now", max_files_per_trigger: int | None = None):
    """Validate arriving trip files into ``<output>/valid`` (partitioned by pickup month) and
    ``<output>/quarantine`` (with a reason).

    ``<output>/files`` names the files of each finished batch.  Readers take finished batches
    only, and a named file isn't loaded again, even after the checkpoint was lost.
    """
    stream = trip_source(spark, source, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(_ingest_batch(output, year, checkpoint))
              .option("checkpointLocation", checkpoint))
    return run(with_trigger(writer, trigger).start(), trigger)


def _finished(spark: SparkSession, output: str, part: str, schema) -> DataFrame:
    batches = read_batches(spark, f"{output}/files", _FILES).select("stream", "batch_id").distinct()
    rows = read_batches(spark, f"{output}/{part}", schema)
    return rows.join(batches, ["stream", "batch_id"], "left_semi").drop("stream", "batch_id")


def read_valid_trips(spark: SparkSession, output: str) -> DataFrame:
    """The ingested valid trips (one row per accepted input row)."""
    schema = validate_trips(spark.createDataFrame([], TRIP_SCHEMA)).select(*INGEST_COLUMNS).schema
    return _finished(spark, output, "valid", schema).select(*INGEST_COLUMNS)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """The rejected trips, as read, each with its reason."""
    return _finished(spark, output, "quarantine", StructType([*TRIP_SCHEMA.fields, StructField("reason", StringType())]))


# ---------------------------------------------------------------------------
# Running aggregates (stateful, update mode; no watermark, so late rows still count)

def _update_writer(path: str, checkpoint: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, stream_identity(batch.sparkSession, checkpoint), batch_id)
    return handle


def _start_update(spark: SparkSession, aggregated: DataFrame, output: str, checkpoint: str, trigger):
    use_rocksdb_state(spark)
    writer = (aggregated.writeStream.outputMode("update").foreachBatch(_update_writer(output, checkpoint))
              .option("checkpointLocation", checkpoint))
    return run(with_trigger(writer, trigger).start(), trigger)


def daily_counts_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                        trigger: str | None = "available_now", max_files_per_trigger: int | None = None):
    """Running rides and revenue per pickup date; each micro-batch writes the dates it changed."""
    trips = trip_source(spark, source, max_files_per_trigger)
    dated = trips.select(parse_timestamp(F.col("tpep_pickup_datetime")).cast("date").alias("date"),
                         "total_amount").where(F.col("date").isNotNull())
    agg = dated.groupBy("date").agg(F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue"))
    return _start_update(spark, agg, output, checkpoint, trigger)


def read_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(read_batches(spark, output, "date date, n_trips bigint, revenue double"), ["date"], ["n_trips", "revenue"])


def zone_hour_revenue_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                             trigger: str | None = "available_now",
                             max_files_per_trigger: int | None = None):
    """Rides and revenue per pickup zone in one-hour tumbling windows of pickup time."""
    trips = trip_source(spark, source, max_files_per_trigger)
    timed = trips.select("PULocationID", parse_timestamp(F.col("tpep_pickup_datetime")).alias("pickup_time"),
                         "total_amount").where(F.col("pickup_time").isNotNull())
    agg = (timed.groupBy("PULocationID", F.window("pickup_time", "1 hour"))
           .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue"))
           .select("PULocationID", F.col("window.start").alias("window_start"), "n_trips", "revenue"))
    return _start_update(spark, agg, output, checkpoint, trigger)


def read_zone_hour_revenue(spark: SparkSession, output: str) -> DataFrame:
    schema = "PULocationID int, window_start timestamp_ntz, n_trips bigint, revenue double"
    return latest_per_key(read_batches(spark, output, schema), ["PULocationID", "window_start"], ["n_trips", "revenue"])


def dedup_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                 trigger: str | None = "available_now", max_files_per_trigger: int | None = None):
    """One row per distinct trip row with its running copy count.

    The state store keeps one entry per distinct row (RocksDB, spilling to
    disk), so a copy arriving much later is still recognised.
    """
    trips = trip_source(spark, source, max_files_per_trigger)
    agg = trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    return _start_update(spark, agg, output, checkpoint, trigger)


def read_dedup(spark: SparkSession, output: str) -> DataFrame:
    """The de-duplicated rows: per distinct row, the copy count of its latest update.

    Grouping treats NULLs as equal, matching how rows were grouped in the stream.
    """
    schema = StructType([*TRIP_SCHEMA.fields, StructField("n_copies", LongType())])
    return latest_per_key(read_batches(spark, output, schema), TRIP_COLUMNS, ["n_copies"])
