"""Price-file streams: clean bar table with quarantine, newest bar per ticker, change outliers.

The newest bars and the outliers are kept by ticker: streaming state holds a ticker's bars in
the order of their dates, so a new bar, late ones included, costs work for its own ticker only.
A ticker's history is bounded by the trading calendar.

The bar table is too large for that.  Each micro-batch stages its checked rows, which belong to buckets
by a hash of the ticker, and buckets with new rows are brought up to date once per trigger.
A bucket gets a new version beside the old one, and readers move to it when it is
complete, so a stopped run leaves the earlier table readable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickmeter.operators.bars import BAR_VALUES, RAW_BAR_COLUMNS, resolve_repeats, tag_bars
from tickmeter.schemas import PRICE_FILE_SCHEMA
from tickmeter.sources.tables import read_if_any
from tickmeter.streaming.common import (MAX_FILE_AGE, identity_once, read_batches, run_small_batches, use_rocksdb_state,
                                        write_batch)

#: Parts of the bar table that are brought up to date on their own.
BUCKETS = 64

_VALUES = "open double, high double, low double, close double, volume bigint"
_RAW = f"source_file string, timestamp string, {_VALUES}"
_BAR = f"ticker string, date date, {_VALUES}"
_SCHEMAS = {
    "bars": _BAR,
    "quarantine": f"ticker string, {_RAW}, reason string",
    "newest": f"{_BAR}, n_days bigint",
    "outliers": "ticker string, date date, open double, change double, mean double, stddev double, upper double, lower double",
}


def price_source(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Headed daily-bar CSV files arriving in ``source``, tagged with their file URI."""
    reader = (spark.readStream.format("csv").schema(PRICE_FILE_SCHEMA)
              .option("header", "true").option("mode", "PERMISSIVE")
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(source)
    return df.select(F.col("_metadata.file_path").alias("source_file"), *PRICE_FILE_SCHEMA.fieldNames())


def check_bars(raw: DataFrame) -> DataFrame:
    """Tag bars with ticker and date and a ``reason`` (NULL for a usable bar)."""
    tagged = tag_bars(raw)
    missing = None
    for c in RAW_BAR_COLUMNS:
        cond = F.col(c).isNull()
        missing = cond if missing is None else missing | cond
    nan = None
    for c in ("open", "high", "low", "close"):
        cond = F.isnan(F.col(c))
        nan = cond if nan is None else nan | cond
    reason = (F.when(F.col("date").isNull(), F.lit("date_unparseable"))
              .when(F.col("ticker").isNull(), F.lit("ticker_undecodable"))
              .when(missing, F.lit("missing_value"))
              .when(nan, F.lit("nan_value")))
    return tagged.withColumns({"reason": reason, "bucket": _bucket()})


def _clean(staged: DataFrame) -> DataFrame:
    return resolve_repeats(staged.where("reason IS NULL"))


def _rejected(staged: DataFrame) -> DataFrame:
    """Bad rows, and all usable rows of the (ticker, date) keys whose rows disagree."""
    columns = ["ticker", *RAW_BAR_COLUMNS, "reason"]
    good = staged.where("reason IS NULL")
    keys = resolve_repeats(good, conflicts=True).select("ticker", "date")
    unresolved = good.join(keys, ["ticker", "date"], "left_semi").distinct().withColumn("reason", F.lit("unresolved"))
    return staged.where("reason IS NOT NULL").select(*columns).unionByName(unresolved.select(*columns))


def _refresh(spark: SparkSession, output: str, results: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Recompute the ``results`` for the buckets that got rows since their last version.

    A bucket's version is its number of staged batches, which only grows.
    """
    staged = read_batches(spark, f"{output}/staged", f"{_RAW}, ticker string, date date, reason string, bucket int")
    counted = staged.select("bucket", "stream", "batch_id").distinct().groupBy("bucket").count()
    batches = {r["bucket"]: r["count"] for r in counted.collect()}  # one entry per bucket
    for name, compute in results.items():
        done = {r["bucket"]: r["version"] for r in _versions(spark, output, name).collect()}
        versions = {bucket: n for bucket, n in batches.items() if n > done.get(bucket, 0)}
        if not versions:
            continue
        result = compute(staged.where(F.col("bucket").isin(list(versions))))
        number = F.create_map(*[F.lit(x) for pair in versions.items() for x in pair])
        (result.withColumn("bucket", _bucket()).withColumn("version", number[F.col("bucket")].cast("bigint"))
         .hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "version").parquet(f"{output}/{name}"))
        (spark.createDataFrame(list(versions.items()), "bucket int, version bigint").coalesce(1)
         .write.mode("append").parquet(f"{output}/{name}_versions"))


def _bucket():
    return F.pmod(F.xxhash64("ticker"), F.lit(BUCKETS)).cast("int")


def _versions(spark: SparkSession, output: str, name: str) -> DataFrame:
    rows = read_if_any(spark, f"{output}/{name}_versions", "bucket int, version bigint")
    return rows.groupBy("bucket").agg(F.max("version").alias("version"))


def _read(spark: SparkSession, output: str, name: str) -> DataFrame:
    rows = read_if_any(spark, f"{output}/{name}", f"{_SCHEMAS[name]}, bucket int, version bigint")
    return rows.join(F.broadcast(_versions(spark, output, name)), ["bucket", "version"]).drop("bucket", "version")


def ingest_bars(spark: SparkSession, source: str, output: str, checkpoint: str,
                trigger: str | None = "available_now", max_files_per_trigger: int | None = None):
    """Load daily-bar files into one table keyed by ticker and date; see :func:`read_bars`.

    Equal bars count once, so loading the same files again changes nothing, even with a new checkpoint.
    A batch writes its rows once, as they were checked; the table and the quarantine are made from them.
    """
    once = trigger in (None, "available_now")
    results = {"bars": _clean, "quarantine": _rejected}
    identity = identity_once(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = check_bars(batch).select("bucket", "ticker", "date", *RAW_BAR_COLUMNS, "reason")
        write_batch(rows, f"{output}/staged", identity(batch.sparkSession), batch_id)
        if not once:
            _refresh(spark, output, results)

    writer = (price_source(spark, source, max_files_per_trigger).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    query = run_small_batches(spark, writer, trigger, max_files_per_trigger)
    if once:
        _refresh(spark, output, results)
    return query


def read_bars(spark: SparkSession, output: str) -> DataFrame:
    """One row per ticker and date."""
    return _read(spark, output, "bars")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Rows that stay out of the bar table, as read, each with its reason.

    'unresolved' marks rows that disagree with another row of their ticker and date.
    """
    return _read(spark, output, "quarantine").drop("ticker")


# ---------------------------------------------------------------------------
# Results kept by ticker

#: A ticker's bars as they lie in the state; ``clash`` marks days with disagreeing rows.
_HISTORY = np.dtype([("day", "i4"), ("open", "f8"), ("high", "f8"), ("low", "f8"), ("close", "f8"), ("volume", "i8"), ("clash", "?")])


def add_bars(history: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Bars of one ticker by date, with ``new`` ones taken in: equal bars count once, and a day whose bars
    disagree is marked for good."""
    bars = np.concatenate([history, new])
    bars = bars[np.argsort(bars["day"], kind="stable")]
    first = np.flatnonzero(np.diff(bars["day"], prepend=np.int32(-2**31)))
    same = np.repeat(first, np.diff(first, append=len(bars)))
    clash = bars["clash"].copy()
    for v in BAR_VALUES:
        clash |= bars[v] != bars[v][same]
    out = bars[first]
    out["clash"] = np.logical_or.reduceat(clash, first) if len(first) else clash
    return out


def newest_bar(bars: np.ndarray) -> pd.DataFrame:
    """The last bar and the number of days."""
    return pd.DataFrame({**{c: bars[c][-1:] for c in ("day", *BAR_VALUES)}, "n_days": [len(bars)] * min(1, len(bars))})


def outlying_changes(rows: int, k: float) -> Callable[[np.ndarray], pd.DataFrame]:
    """As :func:`tickmeter.operators.bars.change_outliers`, for the bars of one ticker."""
    def find(bars: np.ndarray) -> pd.DataFrame:
        change = bars["open"][rows:] - bars["open"][:-rows]
        mean, deviation = (change.mean(), change.std(ddof=1)) if len(change) > 1 else (np.nan, np.nan)
        upper, lower = mean + k * deviation, mean - k * deviation
        at = np.flatnonzero((change > upper) | (change < lower))
        return pd.DataFrame({"day": bars["day"][at], "open": bars["open"][at], "change": change[at]}).assign(
            mean=mean, stddev=deviation, upper=upper, lower=lower)
    return find


def _update_ticker(compute: Callable[[np.ndarray], pd.DataFrame], columns: list[str]):
    """Take new bars into a ticker's state and return its whole new result, or a row without a day if that is empty."""
    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        history = np.frombuffer(state.get[0], _HISTORY) if state.exists else np.zeros(0, _HISTORY)
        for frame in frames:
            new = np.zeros(len(frame), _HISTORY)
            for c in ("day", *BAR_VALUES):
                new[c] = frame[c]
            history = add_bars(history, new)
        state.update((history.tobytes(),))
        result = compute(history[~history["clash"]])
        if result.empty:
            result = pd.DataFrame({"day": pd.array([None], "Int32")})
        yield result.assign(ticker=key[0]).reindex(columns=columns)
    return update


def _keyed_stream(spark: SparkSession, source: str, output: str, checkpoint: str, name: str,
                  compute: Callable[[np.ndarray], pd.DataFrame], trigger: str | None, max_files_per_trigger: int | None):
    """Keep result ``name`` of every ticker current; each batch adds the new results of its tickers."""
    use_rocksdb_state(spark)
    schema = _SCHEMAS[name].replace("date date", "day int")
    columns = [field.split()[0] for field in schema.split(", ")]
    bars = check_bars(price_source(spark, source, max_files_per_trigger)).where("reason IS NULL")
    results = bars.select("ticker", F.unix_date("date").alias("day"), *BAR_VALUES).groupBy("ticker").applyInPandasWithState(
        _update_ticker(compute, columns), schema, "history binary", "update", GroupStateTimeout.NoTimeout)

    identity = identity_once(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        written = batch.withColumn("written", F.current_timestamp())
        write_batch(written, f"{output}/{name}", identity(batch.sparkSession), batch_id)

    writer = results.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return run_small_batches(spark, writer, trigger, max_files_per_trigger)


def _read_keyed(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Each ticker's newest result, which is that of its last batch."""
    rows = read_batches(spark, f"{output}/{name}", _SCHEMAS[name].replace("date date", "day int") + ", written timestamp")
    newest = rows.groupBy("ticker").agg(F.max("written").alias("written"))
    fields = [F.date_from_unix_date("day").alias("date") if f == "date date" else f.split()[0] for f in _SCHEMAS[name].split(", ")]
    return rows.join(newest, ["ticker", "written"]).where("day IS NOT NULL").select(*fields)


def latest_bar_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                      trigger: str | None = "available_now", max_files_per_trigger: int | None = None):
    """Keep the newest clean bar of every ticker current as files arrive.

    What is known of a ticker lies in the checkpoint; a new checkpoint starts over with the files that are there.
    """
    return _keyed_stream(spark, source, output, checkpoint, "newest", newest_bar, trigger, max_files_per_trigger)


def read_latest_bars(spark: SparkSession, output: str) -> DataFrame:
    """Per ticker, its newest bar and number of usable days."""
    return _read_keyed(spark, output, "newest")


def outliers_stream(spark: SparkSession, source: str, output: str, checkpoint: str, rows: int = 14, k: float = 3.0,
                    trigger: str | None = "available_now", max_files_per_trigger: int | None = None):
    """Keep the fourteen-row change outliers current as files arrive; see :func:`latest_bar_stream`."""
    return _keyed_stream(spark, source, output, checkpoint, "outliers", outlying_changes(rows, k), trigger, max_files_per_trigger)


def read_outliers(spark: SparkSession, output: str) -> DataFrame:
    """The current outliers, with the statistics they were judged by."""
    return _read_keyed(spark, output, "outliers")
