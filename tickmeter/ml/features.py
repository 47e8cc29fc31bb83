"""Feature packing shared by the models."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmeter.functions import finite


def finite_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every column in ``cols`` is neither NULL nor NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & finite(c)
    return df.where(cond)


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Pack ``cols`` (in order, unscaled) into a vector column."""
    cast = df.withColumns({c: F.col(c).cast("double") for c in cols})
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="error").transform(cast)
