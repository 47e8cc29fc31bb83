"""A profile of every column of a table: counts, moments, exact quartiles and text extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

QUARTILES = (0.25, 0.5, 0.75)
#: A sketch places each quartile between two values; its ranks are off by one in so many rows at most.
ACCURACY = 10_000


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``, over all rows, repeats counted.

    ``n_values`` counts values that are neither NULL nor NaN, ``n_missing`` the others, and all else is
    over the values.  Numeric columns get moments and exact quartiles, where pX is the smallest value with at
    least X% of the values at or below it.  Other columns are taken as text and get their first and last
    value by code point.  ``n_distinct`` is exact.

    A first pass brackets each quartile with a sketch.  A second one counts every distinct value,
    combined in each task first.  Values below a bracket are only added up, so just the few inside it
    are ever put in order.
    """
    numeric = {f.name: f.dataType for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    off = 2 / ACCURACY
    cuts = [p for q in QUARTILES for p in (max(0.0, q - off), min(1.0, q + off))]
    summary, values = [], []
    for name in df.columns:
        column = F.col(f"`{name}`")
        if name in numeric:
            value = column.cast("double")
            value = F.when(~F.isnan(value), value)
            exact = column.cast("bigint") if isinstance(numeric[name], IntegralType) else F.lit(None).cast("bigint")
            text, bounds = F.lit(None).cast("string"), F.percentile_approx(value, cuts, ACCURACY)
        else:
            value, exact, text = F.lit(None).cast("double"), F.lit(None).cast("bigint"), column.cast("string")
            bounds = F.lit(None).cast("array<double>")
        present = value if name in numeric else text
        label = F.lit(name).alias("column_name")
        summary.append(F.struct(label, F.count(present).alias("n_values"), (F.count("*") - F.count(present)).alias("n_missing"),
                                F.avg(value).alias("mean"), F.stddev_samp(value).alias("stddev"), F.min(value).alias("min"),
                                F.max(value).alias("max"), F.min(text).alias("min_text"), F.max(text).alias("max_text"), bounds.alias("bounds")))
        values.append(F.struct(label, value.alias("value"), exact.alias("exact"), text.alias("text")))
    columns = df.agg(F.array(*summary).alias("c")).select(F.explode("c").alias("c")).select("c.*")

    counted = (df.select(F.explode(F.array(*values)).alias("v")).select("v.*").where("value IS NOT NULL OR text IS NOT NULL")
               .groupBy("column_name", "value", "exact", "text").agg(F.count("*").alias("n")))
    bounds = F.broadcast(columns.select("column_name", "bounds"))  # one row per column
    value = F.col("value")
    places = [F.struct(F.lit(None).cast("int").alias("quartile"), F.lit(None).cast("double").alias("value"), F.lit(1).cast("bigint").alias("n"))]
    for i in range(len(QUARTILES)):
        low, high = F.col("bounds")[2 * i], F.col("bounds")[2 * i + 1]
        places.append(F.when(value <= high, F.struct(F.lit(i).alias("quartile"), F.when(value >= low, value).alias("value"), F.col("n"))))
    placed = (counted.join(bounds, "column_name").select("column_name", F.explode(F.array_compact(F.array(*places))).alias("p"))
              .groupBy("column_name", "p.quartile", "p.value").agg(F.sum("p.n").alias("n")))
    upto = F.sum("n").over(Window.partitionBy("column_name", "quartile").orderBy(F.asc_nulls_first("value")))
    reached = placed.withColumn("upto", upto).join(F.broadcast(columns.select("column_name", "n_values")), "column_name")
    found = reached.groupBy("column_name").agg(
        F.max(F.when(F.col("quartile").isNull(), F.col("n"))).alias("n_distinct"),
        *[F.min(F.when((F.col("quartile") == i) & (F.col("upto") >= q * F.col("n_values")), F.col("value"))).alias(f"p{round(100 * q)}")
          for i, q in enumerate(QUARTILES)])
    return (columns.join(F.broadcast(found), "column_name", "left")
            .select("column_name", "n_values", "n_missing", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"), "mean", "stddev", "min",
                    *[f"p{round(100 * q)}" for q in QUARTILES], "max", "min_text", "max_text"))
