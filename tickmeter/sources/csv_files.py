"""CSV readers for the raw layouts.

Declared schemas bind by position, except in the readers "by header".  Short rows
are padded with NULL, extra fields are dropped and bad values become NULL
(PERMISSIVE mode).
"""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from tickmeter.schemas import (LEGACY_TRIP_SCHEMA, LISTING_SCHEMA, PRICE_FILE_SCHEMA, SUN_SCHEMA,
                               TRIP_SCHEMA)


def _reader(spark: SparkSession, header: bool):
    return (spark.read.format("csv")
            .option("header", str(header).lower())
            .option("mode", "PERMISSIVE")
            .option("enforceSchema", "true"))


def read_trips(spark: SparkSession, paths) -> DataFrame:
    """Headed trip files (one file, a list, or a year/month glob) with the 18-column schema."""
    return _reader(spark, True).schema(TRIP_SCHEMA).load(paths)


def file_headers(spark: SparkSession, paths, at_once: int = 32) -> dict[tuple[str, ...], list[str]]:
    """The files under ``paths`` by their header fields, trimmed and in lower case.

    Only the first line of each file is read, compressed or not.  Empty files have no header and are left out.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def header(file: str) -> tuple[str, tuple[str, ...] | None]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        stream, codec = path.getFileSystem(conf).open(path), codecs.getCodec(path)
        try:
            text = codec.createInputStream(stream) if codec else stream
            line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
        finally:
            stream.close()
        fields = next(csv.reader([line.removeprefix("\ufeff")], skipinitialspace=True), []) if line else []
        return path.toString(), tuple(f.strip().lower() for f in fields) or None

    layouts: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(at_once) as pool:
        for file, fields in pool.map(header, sorted(spark.read.text(paths).inputFiles())):
            if fields:
                layouts.setdefault(fields, []).append(file)
    return layouts


def read_by_header(spark: SparkSession, paths, schema: StructType, renamed: Mapping[str, str] | None = None,
                   multi_line: bool = False) -> DataFrame:
    """Headed CSV files as one table with ``schema``, whatever the order of columns in each file.

    Columns are matched by name, ignoring case and surrounding blanks.  ``renamed`` maps other
    headers to the declared names.  A column that a file lacks is NULL there, and unknown columns are
    ignored.  Where two headers of a file mean the same column, the first one counts.  Files with equal
    headers are read together, so there is one scan per layout, and each reads only the columns asked for.
    ``multi_line`` allows line breaks in quoted text, which keeps a file in one task.
    """
    names = {f.name.lower(): f.name for f in schema.fields}
    names |= {old.strip().lower(): names[new.lower()] for old, new in (renamed or {}).items()}
    tables = []
    for header, files in file_headers(spark, paths).items():
        found: dict[str, int] = {}
        for i, field in enumerate(header):
            if field in names:
                found.setdefault(names[field], i)
        places = {i: name for name, i in found.items()}
        layout = StructType([StructField(f"_{i}", schema[places[i]].dataType if i in places else StringType()) for i in range(len(header))])
        rows = (_reader(spark, True).schema(layout).option("quote", '"').option("escape", '"').option("multiLine", str(multi_line).lower())
                .load([re.sub(r"([\\*?\[\]{},])", r"\\\1", f) for f in files]))
        tables.append(rows.select(*[(F.col(f"_{found[f.name]}") if f.name in found else F.lit(None).cast(f.dataType)).alias(f.name)
                                    for f in schema.fields]))
    return reduce(DataFrame.unionAll, tables) if tables else spark.createDataFrame([], schema)


def read_trips_by_header(spark: SparkSession, paths, renamed: Mapping[str, str] | None = None, multi_line: bool = False) -> DataFrame:
    """Trip files of any column order as one table with the 18 declared columns; see :func:`read_by_header`."""
    return read_by_header(spark, paths, TRIP_SCHEMA, renamed, multi_line)


def read_legacy_trips(spark: SparkSession, paths) -> DataFrame:
    """Headed files in the older 11-column layout; money stays text."""
    return _reader(spark, True).schema(LEGACY_TRIP_SCHEMA).load(paths)


def read_price_files(spark: SparkSession, paths, infer_schema: bool = False) -> DataFrame:
    """One headed daily-bar CSV per security, tagged with its file URI as ``source_file``.

    With ``infer_schema`` the column types are inferred from the files (an
    extra pass over the data); otherwise the declared bar layout is used.
    The trading day is returned as text either way.
    """
    reader = _reader(spark, True)
    if infer_schema:
        reader = reader.option("inferSchema", "true").option("preferDate", "false")
    else:
        reader = reader.schema(PRICE_FILE_SCHEMA)
    df = reader.load(paths)
    df = df.withColumn("source_file", F.col("_metadata.file_path"))
    day = F.col("timestamp")
    if isinstance(df.schema["timestamp"].dataType, (DateType, TimestampType, TimestampNTZType)):
        day = F.date_format(day, "yyyy-MM-dd")
    typed = {"open": "double", "high": "double", "low": "double", "close": "double", "volume": "bigint"}
    return df.select("source_file", day.cast("string").alias("timestamp"),
                     *[F.col(c).try_cast(t).alias(c) for c, t in typed.items()])


def read_sun_times(spark: SparkSession, path, header: bool = False) -> DataFrame:
    """The sunrise/sunset calendar as text columns Date, Sunrise, Sunset.

    The file is headerless by default; a headed file is accepted with
    ``header=True`` (its header row is skipped, fields still bind by position).
    """
    return _reader(spark, header).schema(SUN_SCHEMA).load(path)


def read_listing(spark: SparkSession, path) -> DataFrame:
    """The listing snapshot as headed CSV with real quoting: commas and quotes in names stay."""
    return (_reader(spark, True).schema(LISTING_SCHEMA)
            .option("quote", '"').option("escape", '"').option("multiLine", "true")
            .load(path))


def read_raw_csv(spark: SparkSession, paths, infer_schema: bool = False) -> DataFrame:
    """Headed CSVs of any layout: every column as text, or with inferred types (an extra pass over the data)."""
    return _reader(spark, True).option("inferSchema", str(infer_schema).lower()).load(paths)


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Write rows as headerless CSV part files, replacing earlier output in ``path``.

    Fields holding a comma or quote are quoted, so they read back intact.
    """
    (df.write.mode("overwrite")
       .option("header", "false").option("quote", '"').option("escape", '"')
       .option("quoteAll", "false")
       .csv(path))
