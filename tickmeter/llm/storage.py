"""Storage shared by all executors, and a split of rows that any engine can repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmeter.session import run_folder, stored

__all__ = ["free_name", "numbered", "remainder", "run_folder", "stored"]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` on shared storage with a number for each row, and the name of that column.

    Decisions about rows are joined back by it, so rows with equal or missing keys stay apart.
    """
    row = free_name(df, "row")
    return stored(df.withColumn(row, F.monotonically_increasing_id()), "rows"), row


def remainder(column: str, divisor: int) -> Column:
    """crc32 of a key's text, modulo ``divisor``: a split that any engine can repeat."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
