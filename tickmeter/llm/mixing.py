"""Mix sources to target weights by entropy balancing.

Each document may be taken 0, 1 or 2 times.  Among all rates that meet the
sources' token targets, entropy balancing picks those that change the
documents' own distribution least.  They are exponentially tilted by document
size, one multiplier per source.  The dual problem separates by source, so
every source runs its own Newton iterations, in parallel, on counts per size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmeter.llm.storage import free_name, numbered, stored
from tickmeter.sources.tables import load_table

#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
#: A source is rounded in groups of about so many documents.
ROUNDING_DOCUMENTS = 50_000


def count_words(text: str) -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Per source: its size, its documents and its target.

    The targets share ``share`` times all words by weight.  None exceeds
    ``MOST_COPIES`` times its source; the excess goes to the others by weight.
    The table has one row per source, so ranking them in one task is safe.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights) + 1)
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
                     .withColumn("place", F.row_number().over(order) - 1)
                     .withColumn("weight", weight).drop("place").withColumn("most", F.col("source_size") * float(MOST_COPIES)), "sources")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    rate, full = 0.0, None
    while True:
        capped = F.col("most") <= F.col("weight") * rate
        row = sources.agg(F.sum(F.when(capped, F.col("most")).otherwise(0.0)), F.sum(F.when(~capped, F.col("weight")).otherwise(0.0)),
                          F.count_if(capped)).first()
        if row[2] == full or not row[1]:
            break
        full, rate = row[2], (total - row[0]) / row[1]
    return sources.select("source", "source_size", "documents", F.least("most", F.col("weight") * rate).alias("target"))


def balance(sizes: np.ndarray, counts: np.ndarray, target: float) -> float:
    """The multiplier with which tilted rates of one source meet its target.

    Safeguarded Newton steps on the convex dual; sizes are in units of their mean.
    """
    low, high, at = -np.inf, np.inf, 0.0
    for _ in range(200):
        rates = tilted(at * sizes)
        excess = float((counts * sizes * rates).sum()) - target
        if abs(excess) <= 1e-9 * target:
            break
        low, high = (low, at) if excess > 0 else (at, high)
        slope = float((counts * sizes**2 * rates * (1 - rates / MOST_COPIES)).sum())
        step = at - excess / slope if slope > 0 else np.nan
        if not low < step < high:
            step = (low + high) / 2 if np.isfinite(low + high) else 2 * at + (1 if excess < 0 else -1)
        at = step
    return at


def tilted(x: np.ndarray) -> np.ndarray:
    """Expected copies when an even choice of up to ``MOST_COPIES`` is tilted by exp(x) per copy."""
    return MOST_COPIES * 0.5 * (1 + np.tanh(x / 2))


def _multiplier(sizes: pd.DataFrame) -> pd.DataFrame:
    """One source's multiplier per word; infinite where every copy is needed."""
    first = sizes.iloc[0]
    total = float((sizes["size"] * sizes["n"]).sum())
    if total == 0 or first["target"] >= MOST_COPIES * total * (1 - 1e-9):
        tilt = np.inf
    elif first["target"] <= 0:
        tilt = -np.inf
    else:
        mean = total / sizes["n"].sum()
        tilt = balance(sizes["size"].to_numpy() / mean, sizes["n"].to_numpy(), first["target"] / mean) / mean
    return pd.DataFrame({"source": [first["source"]], "tilt": [tilt]})


def _round(documents: pd.DataFrame) -> pd.DataFrame:
    """Whole copies whose running total of words follows that of the rates, largest documents first."""
    documents = documents.sort_values(["size", "doc_id", "row"], ascending=[False, True, True], kind="stable")
    sizes = documents["size"].to_numpy()
    with np.errstate(invalid="ignore"):
        rates = tilted(documents["tilt"].to_numpy() * sizes)
    owed, copies = 0.0, np.ones(len(sizes), dtype=np.int32)
    for i in range(int((sizes > 0).sum())):
        owed += rates[i] * sizes[i]
        copies[i] = min(MOST_COPIES, max(0, int(owed / sizes[i] + 0.5)))
        owed -= copies[i] * float(sizes[i])
    return documents.assign(copies=copies, rate=np.where(sizes > 0, rates, 1.0))[["row", "doc_id", "source", "size", "source_size", "target", "rate", "copies"]]


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Per document: its size in words, its source's size and target, its rate and its whole copies.

    NULL sources form one source, the last.  A NULL or empty text has size 0,
    rate 1 and one copy.  Reruns give the same copies.
    """
    return _mix(documents, F.monotonically_increasing_id(), weights, share).drop("row")


def _mix(documents: DataFrame, row: Column, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """As :func:`mix_sources`, with the number of each ``row``."""
    sized = stored(documents.select(row.alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                    count_words("text").alias("size")), "sizes")
    targets = stored(source_targets(sized, weights, share), "targets")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    sizes = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    tilts = (sizes.join(targets, same(sizes, targets)).select(sizes.source, "size", "n", "target")
             .groupBy("source").applyInPandas(_multiplier, "source string, tilt double"))
    plan = stored(targets.join(tilts, same(targets, tilts)).select(targets["*"], "tilt"), "tilts")
    groups = F.ceil(F.col("documents") / ROUNDING_DOCUMENTS)
    return (sized.join(plan, same(sized, plan)).select(sized["*"], "source_size", "target", "tilt",
                                                       F.pmod(F.xxhash64(F.coalesce("doc_id", "row")), groups).alias("part"))
            .groupBy("source", "part")
            .applyInPandas(_round, "row long, doc_id long, source string, size long, source_size long, target double, rate double, copies int"))


def repeat_documents(documents: DataFrame, **options) -> DataFrame:
    """``documents`` repeated as the mix says, with ``copy`` counting from 1; rows without a copy go.

    Where the documents have a column ``copy``, the count gets underscores before its name.
    """
    rows, row = numbered(documents)
    copies = _mix(rows, F.col(row), **options).where("copies > 0").select(F.col("row").alias("_taken"), F.sequence(F.lit(1), "copies").alias("_copies"))
    return (rows.join(copies, F.col(row) == F.col("_taken"))
            .select(*[F.col(f"`{c}`") for c in documents.columns], F.explode("_copies").alias(free_name(documents, "copy"))))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words the mix takes, and what its source should give."""
    return mix_sources(load_table(spark, data_dir, "documents")).withColumn("taken", F.col("size") * F.col("copies"))
