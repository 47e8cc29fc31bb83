"""How sources of one language differ in their words: divergences from merged counts of terms.

A term is a run of ASCII letters and characters beyond ASCII, with A-Z lower-cased.
Each task counts the terms of its batches with Arrow's compute functions.
Spark merges these partial counts and deals the terms of each language out in
shards.  A shard holds all counts of its terms, so it can compare the sources
over them; what the shards find is added up.

All arithmetic is exact: rates are whole parts per billion, smoothed by two
occurrences, and every division rounds down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmeter.llm.storage import stored
from tickmeter.llm.words import text_slices
from tickmeter.sources.tables import load_table

#: A term must be in so many documents of a language to count there.
MIN_DOCUMENTS = 10
#: The most distinctive terms that are listed per source.
TOP_TERMS = 10
#: Counts that a shard holds: one for each of its terms and each source of the language.
SHARD_CELLS = 1 << 16

_BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_COUNTS = "lang string, source string, term string, n long, docs long"
_FOUND = "lang string, source string, part string, item string, value long"


def count_terms(texts: pa.Array, owners: pa.Array) -> tuple[pa.Table, pa.Array]:
    """Per owner and term, its occurrences ``n`` and documents ``docs``; ``term`` points into the array returned with it.

    ``owners`` has a number for each text.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(texts), _BETWEEN_TERMS)
    coded = pc.list_flatten(split).dictionary_encode()
    found = (pa.table({"doc": pc.list_parent_indices(split), "term": coded.indices})
             .group_by(["doc", "term"]).aggregate([([], "count_all")]))
    found = (pa.table({"owner": pc.take(owners, found["doc"]), "term": found["term"], "n": found["count_all"]})
             .group_by(["owner", "term"]).aggregate([("n", "sum"), ("n", "count")]).rename_columns(["owner", "term", "n", "docs"]))
    empty = pc.index_in(pa.scalar("", coded.dictionary.type), value_set=coded.dictionary)
    return found.filter(pc.not_equal(found["term"], pc.fill_null(empty, -1))), coded.dictionary


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        width = max(1, len(source.dictionary))
        owners = pc.add(pc.multiply(lang.indices.cast(pa.int64()), width), source.indices.cast(pa.int64()))
        for first, texts in text_slices(batch.column("text"), 1 << 23):
            found, terms = count_terms(texts, owners.slice(first, len(texts)))
            lang_at = pc.divide(found["owner"], width)
            yield from pa.table({
                "lang": pc.take(lang.dictionary, lang_at),
                "source": pc.take(source.dictionary, pc.subtract(found["owner"], pc.multiply(lang_at, width))),
                "term": pc.take(terms, found["term"]).cast(pa.string()), "n": found["n"], "docs": found["docs"]}).to_batches(65_536)


def parts_per_billion(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """floor(10**9 * part / whole) for part <= whole, three digits at a time so that nothing overflows."""
    out = np.zeros(np.broadcast_shapes(part.shape, whole.shape), dtype=np.int64)
    for _ in range(3):
        digits, part = np.divmod(part * 1000, whole)
        out = out * 1000 + digits
    return out


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)**2 / (p + q)), the part of a term in the triangular discrimination of two rates."""
    return (p - q) ** 2 // (p + q)


def _compare_shard(top: int):
    def compare(terms: pa.Table, groups: pa.Table) -> pa.Table:
        sources = groups["source"].to_pylist()
        lang = groups["lang"][0].as_py() if sources else ""
        words = terms["term"].combine_chunks().dictionary_encode()
        names = words.dictionary.to_pylist()
        order = {s: i for i, s in enumerate(sources)}
        counts = np.zeros((len(sources), len(names)), dtype=np.int64)
        counts[[order[s] for s in terms["source"].to_pylist()], words.indices.to_numpy()] = terms["n"].to_numpy()
        spread = 2 * groups["terms"].to_numpy()
        own = 1 + parts_per_billion(counts + 2, (groups["n"].to_numpy() + spread)[:, None])
        whole = 1 + parts_per_billion(counts.sum(axis=0) + 2, groups["lang_n"].to_numpy()[:1] + spread[:1])
        out = []
        for i, source in enumerate(sources):
            apart = divergence(own[i], own).sum(axis=1)
            out += [(lang, source, "pair", other, int(v)) for other, v in zip(sources, apart, strict=True) if other != source]
            value = divergence(own[i], whole)
            typical = np.flatnonzero((counts[i] > 0) & (own[i] > whole))
            if len(typical) > top:  # values tied with the last one stay too
                typical = typical[value[typical] >= np.partition(value[typical], -top)[-top]]
            best = sorted((-int(value[t]), names[t]) for t in typical)[:top]
            out += [(lang, source, "term", name, -v) for v, name in best]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 5, [pa.string()] * 4 + [pa.int64()], strict=True)],
                        names=["lang", "source", "part", "item", "value"])
    return compare


def source_divergences(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Per language and source: its divergence from every other source and its most distinctive terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair``
    has a row for each other source; part ``term`` has the ``top`` terms that the source
    uses more than its language does.  NULL in ``text``, ``lang`` or ``source`` counts as
    empty text.  Repeated rows count as documents of their own.  A source without terms
    is compared as well; where a language keeps no terms, its divergences are 0.
    """
    docs = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    merged = docs.mapInArrow(_partial_counts, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")  # a row for each source
    kept = stored(merged.withColumns({"docs": F.sum("docs").over(of_term), "first": F.min("source").over(of_term) == F.col("source")})
                  .where(F.col("docs") >= min_documents).drop("docs"), "terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count_if("first").alias("terms"))
    every = Window.partitionBy("lang")  # a row for each source
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").na.fill(0)
              .withColumns({"lang_n": F.sum("n").over(every), "terms": F.sum("terms").over(every), "sources": F.count("*").over(every)})
              .withColumn("shards", 1 + F.floor(F.col("sources") * F.col("terms") / SHARD_CELLS)))
    groups = stored(groups.drop("sources"), "groups")
    shards = groups.groupBy("lang").agg(F.max("shards").alias("shards"))
    dealt = kept.join(shards, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), "shards"))
    asked = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    found = (dealt.select("lang", "shard", "source", "term", "n").groupBy("lang", "shard")
             .cogroup(asked.drop("shards").groupBy("lang", "shard")).applyInArrow(_compare_shard(top), _FOUND))
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergences between the sources of each language, and each source's ten most distinctive terms."""
    return source_divergences(load_table(spark, data_dir, "documents"))
