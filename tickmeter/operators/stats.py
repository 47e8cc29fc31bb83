"""Correlation, summaries and quantiles as single distributed aggregations."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmeter.functions import finite


def _corr_expr(x: str, y: str) -> Column:
    """Sample covariance over the product of sample deviations; NULL when undefined."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def pearson(df: DataFrame, x: str, y: str, nulls: str = "drop") -> DataFrame:
    """One row (x, y, n_pairs, corr) over rows where both values are finite.

    ``nulls='zero'`` instead treats a NULL as 0, which is what the older
    ``DataFrame.corr`` call did.  NULL with fewer than two pairs or a constant side.
    """
    if nulls == "zero":
        df = df.withColumns({x: F.coalesce(F.col(x), F.lit(0.0)),
                             y: F.coalesce(F.col(y), F.lit(0.0))})
    elif nulls != "drop":
        raise ValueError("nulls must be 'drop' or 'zero'")
    pairs = df.where(finite(x) & finite(y))
    return pairs.agg(F.count(F.lit(1)).alias("n_pairs"), _corr_expr(x, y).alias("corr")).select(
        F.lit(x).alias("x"), F.lit(y).alias("y"), "n_pairs", "corr")


def pearson_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """All ordered pairs (x, y, n, corr) over rows finite in every column, in one pass.

    The diagonal is 1.0 unless the column is constant; a constant column gives
    NULL across its row and column.
    """
    kept = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    kept = kept.where(_all_finite(cols))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.stddev_samp(c).alias(f"sd_{i}") for i, c in enumerate(cols)]
    aggs += [_corr_expr(a, b).alias(f"c_{i}_{j}") for (i, a), (j, b) in combinations(enumerate(cols), 2)]
    one = kept.agg(*aggs)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                value = F.when(F.col(f"sd_{i}") > 0, F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                value = F.col(f"c_{lo}_{hi}")
            cells.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"),
                                  value.cast("double").alias("corr")))
    return one.select("n", F.explode(F.array(*cells)).alias("cell")).select(
        "cell.x", "cell.y", "n", "cell.corr")


def _all_finite(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & finite(c)
    return cond


def _average_ranks(kept: DataFrame, col: str, cuts: list[float]) -> DataFrame:
    """(value, rank) for each distinct value: ties share the average of their row ranks.

    ``cuts``, quantiles of the column, part its values into ranges.  Each range is numbered on its own and
    shifted by the rows in the ranges below, so no task sees all distinct values.
    """
    counts = kept.groupBy(col).agg(F.count(F.lit(1)).alias("_cnt"))
    splits = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<double>")
    counts = counts.withColumn("_range", F.size(F.filter(splits, lambda c: c < F.col(col))))
    ranges = counts.groupBy("_range").agg(F.sum("_cnt").alias("_rows"))
    below = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    upto = F.sum("_cnt").over(Window.partitionBy("_range").orderBy(col))
    offsets = ranges.select("_range", below.alias("_below"))
    return (counts.withColumn("_upto", upto).join(F.broadcast(offsets), "_range")
            .select(col, (F.col("_below") + F.col("_upto") - (F.col("_cnt") - 1) / 2.0).alias(f"_r_{col}")))


def spearman_matrix(df: DataFrame, cols: list[str], buckets: int = 100) -> DataFrame:
    """All ordered pairs (x, y, n, corr) of Spearman rank correlation (Pearson on average ranks).

    Each column's table of distinct values and ranks joins back to the rows; Spark picks the join
    by the table's size.  A constant column gives NULL.  ``buckets`` sets how many ranges share
    the ranking of a column.
    """
    kept = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).where(_all_finite(cols))
    ranked = kept
    cuts = kept.approxQuantile(cols, [i / buckets for i in range(1, buckets)], 0.5 / buckets)
    for c, own in zip(cols, cuts):
        ranked = ranked.join(_average_ranks(kept, c, own), c)
    return pearson_matrix(ranked.select(*[F.col(f"_r_{c}").alias(c) for c in cols]), cols)


def column_summary(df: DataFrame, cols: list[str], accuracy: int = 10000, exact: bool = False) -> DataFrame:
    """Per column: n, mean, sample stddev, min, quartiles, max — one pass.

    Quartiles use ``percentile_approx`` (a mergeable sketch per task), whose
    rank error is at most n / accuracy.  ``exact=True`` uses ``percentile_disc``
    instead, which keeps a count per distinct value: only for low-cardinality
    columns.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        if exact:
            q = F.array(*[F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY CAST(`{c}` AS DOUBLE))")
                          for p in (0.25, 0.5, 0.75)])
        else:
            q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                 F.stddev_samp(v).alias(f"sd{i}"), F.min(v).alias(f"min{i}"),
                 q.alias(f"q{i}"), F.max(v).alias(f"max{i}")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"),
                     F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("stddev"),
                     F.col(f"min{i}").alias("min"), F.col(f"q{i}")[0].alias("p25"),
                     F.col(f"q{i}")[1].alias("p50"), F.col(f"q{i}")[2].alias("p75"),
                     F.col(f"max{i}").alias("max"))
            for i, c in enumerate(cols)]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def exact_quartiles(col: str) -> list[Column]:
    """Exact discrete quartiles: the smallest value with at least q of the values at or below it.

    ``percentile_disc`` keeps a count per distinct value, so use it on columns
    with few distinct values (hours, codes).
    """
    return [F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {col})") for q in (0.25, 0.5, 0.75)]
