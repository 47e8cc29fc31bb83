"""Streaming jobs: restarts on the same checkpoint neither lose nor repeat files."""

from __future__ import annotations

import os
import shutil
from urllib.parse import unquote

from pyspark.sql import functions as F

from tickmeter.operators.bars import change_outliers, clean_bars
from tickmeter.schemas import TRIP_COLUMNS
from tickmeter.sources import load_table
from tickmeter.streaming import prices as SP
from tickmeter.streaming import trips as ST


def _trip_files(spark, small_dir, folder):
    trips = load_table(spark, small_dir, "trips").select(*TRIP_COLUMNS)
    trips.repartition(6).write.option("header", "true").csv(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".csv"))


def test_ingest_restart_neither_loses_nor_repeats(spark, small_dir, scratch):
    staged = f"{scratch}/staged"
    files = _trip_files(spark, small_dir, staged)
    source = f"{scratch}/incoming"
    os.makedirs(source)
    out, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    for f in files[:3]:
        shutil.copy(os.path.join(staged, f), os.path.join(source, f))
    ST.ingest_trips(spark, source, out, ckpt, max_files_per_trigger=1)
    first = ST.read_valid_trips(spark, out).count()
    for f in files[3:]:
        shutil.copy(os.path.join(staged, f), os.path.join(source, f))
    ST.ingest_trips(spark, source, out, ckpt, max_files_per_trigger=2)
    ST.ingest_trips(spark, source, out, ckpt)
    got = ST.read_valid_trips(spark, out)
    expected = ST.validate_trips(load_table(spark, small_dir, "trips")).where(F.col("reason").isNull())
    assert 0 < first < got.count()
    assert got.count() == expected.count()
    cols = ["pickup_time", "dropoff_time", "total_amount", "pickup_month"]
    assert got.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    quarantined = ST.read_quarantine(spark, out)
    assert quarantined.count() + got.count() == load_table(spark, small_dir, "trips").count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_running_counts_survive_restart(spark, small_dir, scratch):
    staged = f"{scratch}/staged"
    files = _trip_files(spark, small_dir, staged)
    source = f"{scratch}/incoming"
    os.makedirs(source)
    out, ckpt = f"{scratch}/counts", f"{scratch}/ckpt"
    for f in files[:2]:
        shutil.copy(os.path.join(staged, f), os.path.join(source, f))
    ST.daily_counts_stream(spark, source, out, ckpt)
    for f in files[2:]:
        shutil.copy(os.path.join(staged, f), os.path.join(source, f))
    ST.daily_counts_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    got = {r.date: (r.n_trips, r.revenue) for r in ST.read_daily_counts(spark, out).collect()}
    trips = load_table(spark, small_dir, "trips")
    from tickmeter.functions import parse_timestamp
    want = (trips.select(parse_timestamp(F.col("tpep_pickup_datetime")).cast("date").alias("date"), "total_amount")
            .where(F.col("date").isNotNull()).groupBy("date")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev")).collect())
    assert len(got) == len(want)
    for r in want:
        assert got[r.date][0] == r.n
        assert abs(got[r.date][1] - r.rev) < 1e-6 * max(1.0, abs(r.rev))


def test_old_files_and_second_streams_are_kept(spark, small_dir, scratch):
    """A file dated long before the newest one still loads, and a new checkpoint replaces nothing."""
    staged = f"{scratch}/staged"
    files = _trip_files(spark, small_dir, staged)
    out, expected = f"{scratch}/table", 0
    for k in range(2):
        source = f"{scratch}/incoming{k}"
        os.makedirs(source)
        for i, name in enumerate(files[2 * k:2 * k + 2]):
            path = shutil.copy(os.path.join(staged, name), os.path.join(source, name))
            if i:
                os.utime(path, (1_600_000_000, 1_600_000_000))
            ST.ingest_trips(spark, source, out, f"{scratch}/ckpt{k}")
            expected += spark.read.option("header", "true").csv(path).count()
    assert ST.read_valid_trips(spark, out).count() + ST.read_quarantine(spark, out).count() == expected


def test_lost_checkpoint_loads_no_trip_twice(spark, small_dir, scratch):
    source = f"{scratch}/incoming"
    _trip_files(spark, small_dir, source)
    n = load_table(spark, small_dir, "trips").count()
    for checkpoint in ("first", "second"):
        ST.ingest_trips(spark, source, f"{scratch}/table", f"{scratch}/{checkpoint}", max_files_per_trigger=4)
        assert ST.read_valid_trips(spark, f"{scratch}/table").count() + ST.read_quarantine(spark, f"{scratch}/table").count() == n


def _price_file(folder, name, days):
    """Write made-up bars: (day of March 2021, open)."""
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as out:
        out.write("timestamp,open,high,low,close,volume\n")
        out.writelines(f"2021-03-{day:02d},{price},9,1,2,100\n" for day, price in days)


def test_price_results_follow_new_files(spark, scratch):
    """A restart takes in new files; rows that disagree leave the table and stay readable."""
    source, out = f"{scratch}/incoming", f"{scratch}/out"
    _price_file(f"{source}/a", "ABC", [(1, 1.0), (2, 2.0)])
    _price_file(f"{source}/a", "XYZ", [(1, 5.0)])
    for name, job in (("bars", SP.ingest_bars), ("newest", SP.latest_bar_stream), ("outliers", SP.outliers_stream)):
        job(spark, f"{source}/*", f"{out}/{name}", f"{scratch}/{name}")
    assert SP.read_quarantine(spark, f"{out}/bars").count() == 0
    assert SP.read_outliers(spark, f"{out}/outliers").count() == 0
    assert SP.read_bars(spark, f"{out}/bars").count() == 3
    _price_file(f"{source}/b", "ABC", [(2, 7.0), (3, 3.0), (4, "")])
    for checkpoint in ("bars", "another"):
        SP.ingest_bars(spark, f"{source}/*", f"{out}/bars", f"{scratch}/{checkpoint}", max_files_per_trigger=1)
        bars = {(r.ticker, r.date.day): r.open for r in SP.read_bars(spark, f"{out}/bars").collect()}
        assert bars == {("ABC", 1): 1.0, ("ABC", 3): 3.0, ("XYZ", 1): 5.0}
    rejected = SP.read_quarantine(spark, f"{out}/bars").distinct().collect()
    assert {(r.reason, r.timestamp, r.open) for r in rejected} == {
        ("unresolved", "2021-03-02", 2.0), ("unresolved", "2021-03-02", 7.0), ("missing_value", "2021-03-04", None)}
    SP.latest_bar_stream(spark, f"{source}/*", f"{out}/newest", f"{scratch}/newest")
    newest = {r.ticker: (r.date.day, r.n_days) for r in SP.read_latest_bars(spark, f"{out}/newest").collect()}
    assert newest == {"ABC": (3, 2), "XYZ": (1, 1)}


def test_a_result_without_its_version_is_not_read(spark, scratch):
    """A run that stopped before it finished a new version leaves the earlier one in place."""
    _price_file(f"{scratch}/in", "ABC", [(1, 1.0)])
    SP.ingest_bars(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt")
    before = SP.read_bars(spark, f"{scratch}/out").collect()
    bucket = os.path.basename(next(d for d, _, _ in os.walk(f"{scratch}/out/bars") if "bucket=" in os.path.basename(d)))
    spark.createDataFrame(before).write.parquet(f"{scratch}/out/bars/{bucket}/version=2")
    assert SP.read_bars(spark, f"{scratch}/out").collect() == before


def test_late_bars_change_only_their_ticker(spark, small_dir, scratch):
    """Bars arrive in shuffled parts over several runs; results equal the batch analyses of all bars, late ones included."""
    bars = load_table(spark, small_dir, "price_bars").toPandas()
    names = bars["source_file"].str.rsplit("/", n=1).str[1].map(unquote)
    late = names.min()
    for run in range(3):
        os.makedirs(f"{scratch}/in/{run}")
        for name, rows in bars.groupby(names):
            rows = rows.sample(frac=1, random_state=7).drop(columns="source_file")
            held = len(rows) // 3 if name == late else 0
            part = rows[:held] if run == 2 else rows[held + run::2]
            if len(part):
                part.to_csv(f"{scratch}/in/{run}/{name}", index=False)
        SP.outliers_stream(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/ckpt")
    last = spark.read.parquet(f"{scratch}/out/outliers").where("batch_id = 2")
    assert [r.ticker for r in last.select("ticker").distinct().collect()] == [late]
    want = change_outliers(clean_bars(load_table(spark, small_dir, "price_bars")))
    rounded = lambda df: {(r.ticker, r.date, round(r.change, 6), round(r.upper, 6)) for r in df.collect()}
    assert want.count() and rounded(SP.read_outliers(spark, f"{scratch}/out")) == rounded(want)
    assert SP.read_outliers(spark, f"{scratch}/nothing").isEmpty()


def test_state_of_price_streams_has_no_more_parts_than_cores(spark, scratch):
    """Every small batch commits all parts, however many partitions large shuffles are given."""
    _price_file(f"{scratch}/in", "ABC", [(1, 1.0)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        SP.latest_bar_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "23"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([d for d in os.listdir(f"{scratch}/ckpt/state/0") if d.isdigit()]) == spark.sparkContext.defaultParallelism
    assert [(r.ticker, r.n_days) for r in SP.read_latest_bars(spark, f"{scratch}/out").collect()] == [("ABC", 1)]


def test_a_batch_stages_its_bars_in_one_folder(spark, scratch):
    """The number of folders follows the batches, not the securities in them."""
    for name in ("ABC", "DEF", "GHI", "XYZ"):
        _price_file(f"{scratch}/in", name, [(1, 1.0), (2, "")])
    SP.ingest_bars(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=2)
    folders = [d for d, _, files in os.walk(f"{scratch}/out/staged") if any(f.endswith(".parquet") for f in files)]
    assert sorted(os.path.basename(d) for d in folders) == ["batch_id=0", "batch_id=1"]
    assert SP.read_bars(spark, f"{scratch}/out").count() == 4
    assert [r.reason for r in SP.read_quarantine(spark, f"{scratch}/out").collect()] == ["missing_value"] * 4


def test_a_large_trip_file_is_loaded_by_several_tasks(spark, small_dir, scratch):
    load_table(spark, small_dir, "trips").select(*TRIP_COLUMNS).coalesce(1).write.option("header", "true").csv(f"{scratch}/in")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "50000")
    try:
        ST.ingest_trips(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt")
    finally:
        spark.conf.set(key, before)
    written = [sum(f.endswith(".parquet") for f in files) for _, _, files in os.walk(f"{scratch}/out/valid")]
    assert max(written) > 1


def test_late_bars_clear_outliers_of_many_state_parts(spark, scratch):
    """Made-up prices: a jump is outlying until many like it arrive, whatever part of the state holds the ticker."""
    days = [(day, 1.0 if day < 31 else 50.0) for day in range(1, 32)]
    for name in ("ABC", "DEF", "GHI"):
        _price_file(f"{scratch}/in/a", name, days)
    SP.outliers_stream(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1)
    assert {(r.ticker, r.date.day) for r in SP.read_outliers(spark, f"{scratch}/out").collect()} == {(t, 17) for t in ("ABC", "DEF", "GHI")}
    _price_file(f"{scratch}/in/b", "DEF", [(31, 7.0)])  # disagrees with the jump, so that day no longer counts
    SP.outliers_stream(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/ckpt")
    assert {r.ticker for r in SP.read_outliers(spark, f"{scratch}/out").collect()} == {"ABC", "GHI"}
    assert len([d for d in os.listdir(f"{scratch}/ckpt/state/0") if d.isdigit()]) <= spark.sparkContext.defaultParallelism


def test_a_batch_of_small_files_costs_few_tasks(spark, scratch):
    """Its files are listed without a task for each, and its few tickers don't open one part of the state per core."""
    for n in range(40):
        _price_file(f"{scratch}/in", f"T{n}", [(day, float(day)) for day in range(1, 4)])
    query = SP.latest_bar_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=40)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages) < 40
    assert SP.read_latest_bars(spark, f"{scratch}/out").count() == 40
    SP.outliers_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/few", max_files_per_trigger=20)
    assert len([d for d in os.listdir(f"{scratch}/few/state/0") if d.isdigit()]) == 2
