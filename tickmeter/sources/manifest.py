"""A queryable listing of the files under a storage root."""

from __future__ import annotations

import re
from datetime import datetime, timezone
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from tickmeter.session import run_folder

_SCHEMA = "path string, name string, size bigint, modified timestamp"


def _statuses(spark: SparkSession, root: str, glob: str, recursive: bool):
    """(path, name, size, modified) of each matching file, as the file system lists them."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    matches = jvm.org.apache.hadoop.fs.GlobFilter(glob)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, recursive)
    while files.hasNext():
        file = files.next()
        path = file.getPath()
        if matches.accept(path):
            modified = datetime.fromtimestamp(file.getModificationTime() / 1000, timezone.utc)
            yield re.sub(r"^(\w+):/(?!/)", r"\1:///", path.toUri().toString()), path.getName(), file.getLen(), modified


def list_files(spark: SparkSession, root: str, glob: str = "*", recursive: bool = True, batch: int = 100_000) -> DataFrame:
    """One row per regular file under ``root`` whose name matches ``glob``.

    Columns: path (full URI), name (last segment, decoded), size (bytes) and modified (last
    modification time).  Hidden files count like any other, so ``*`` finds them and ``[!._]*``
    leaves them out.  File contents are never read.  The listing goes to shared storage
    ``batch`` files at a time, so its length isn't bounded by the memory of the driver.
    """
    table = run_folder(spark, "manifest")
    spark.createDataFrame([], _SCHEMA).write.parquet(table)
    for rows in batched(_statuses(spark, root, glob, recursive), batch):
        spark.createDataFrame(rows, _SCHEMA).write.mode("append").parquet(table)
    return spark.read.schema(_SCHEMA).parquet(table)
