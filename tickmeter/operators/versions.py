"""Merging repeated downloads: the current version of each keyed record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmeter.functions import parse_decimal_text
from tickmeter.operators.bars import resolve_repeats


def latest_versions(df: DataFrame, keys: list[str], version: str, values: list[str],
                    count_versions: str | None = "n_versions") -> DataFrame:
    """One row per key: the values of its greatest ``version``.

    Exact repeats count once.  If two different rows share a key's greatest
    version, the key gets no row (there is no fallback to older versions).
    Two aggregations: per (key, version), map-side combined so copies merge
    before the shuffle; then per key, over versions only.
    """
    per_version = (resolve_repeats(df, keys=tuple(keys) + (version,), values=tuple(values))
                   .withColumn("_ok", F.lit(True)))
    clashes = (resolve_repeats(df, keys=tuple(keys) + (version,), values=tuple(values), conflicts=True)
               .select(*keys, version, *[F.lit(None).cast(df.schema[v].dataType).alias(v) for v in values],
                       F.lit(False).alias("_ok")))
    versions = per_version.unionByName(clashes)
    latest = F.max_by(F.struct("_ok", version, *values), F.col(version))
    aggs = [latest.alias("_latest")]
    if count_versions:
        aggs.append(F.count(F.lit(1)).cast("int").alias(count_versions))
    merged = versions.groupBy(*keys).agg(*aggs).where(F.col("_latest._ok"))
    out = [*keys, F.col(f"_latest.{version}").alias(version)]
    out += [F.col(f"_latest.{v}").alias(v) for v in values]
    if count_versions:
        out.append(count_versions)
    return merged.select(*out)


def new_rows(history: DataFrame, download: DataFrame) -> DataFrame:
    """Rows of ``download`` not yet in ``history`` (exact, NULL-safe comparison of all columns).

    Appending only these keeps a history table free of repeats, so loading the
    same download again adds nothing.
    """
    return download.distinct().exceptAll(history.select(*download.columns))


def restatements(financials: DataFrame) -> DataFrame:
    """Per security and line item, how often a later download changed a value, and by how much.

    A download without a number, or with several for one fact, is passed over.
    """
    fact = ["symbol", "statement", "period", "fiscalDateEnding", "reportedCurrency", "item"]
    number = parse_decimal_text("value")
    versions = financials.groupBy(*fact, "retrieved_at").agg(F.min(number).alias("low"), F.max(number).alias("high"))
    versions = versions.withColumn("new", F.when(F.col("low") == F.col("high"), F.col("low")))
    earlier = Window.partitionBy(*fact).orderBy("retrieved_at").rowsBetween(Window.unboundedPreceding, -1)
    versions = versions.withColumn("old", F.last("new", ignorenulls=True).over(earlier))
    change = F.when(F.col("new") != F.col("old"), F.abs(F.col("new") - F.col("old")))
    relative = F.when(F.col("old") != 0, change / F.abs("old"))
    facts = versions.groupBy(*fact).agg(F.count("new").alias("versions"), F.count(change).alias("changes"),
                                        F.sum(change).alias("total"), F.max(change).alias("most"),
                                        F.sum(relative).alias("relative"), F.count(relative).alias("n_relative"))
    changes = F.sum("changes")
    return facts.groupBy("symbol", "statement", "item").agg(
        F.count_if(F.col("versions") > 0).alias("n_facts"), F.count_if(F.col("changes") > 0).alias("n_restated"),
        changes.alias("n_changes"), F.try_divide(F.sum("total"), changes).alias("mean_abs_change"),
        F.max("most").alias("max_abs_change"),
        F.try_divide(F.sum("relative"), F.sum("n_relative")).alias("mean_rel_change"))
