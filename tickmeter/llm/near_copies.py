"""Near-copies: MinHash bands find candidates, sequential Bayesian tests prune them, full sets decide.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75.  The steps, each a Spark job of its own:

1. Fingerprint every whole text; texts with equal sets become one class.
2. Classes that share a band get into one neighbourhood.
3. Neighbourhoods are dealt out in blocks of bounded size.  Within a block,
   signatures are compared batch by batch.  A pair is dropped as soon as the
   posterior chance that it reaches the threshold falls below ``MISS``; what
   survives is tested on the full sets.  Pairs that are connected already are
   skipped, so a block returns at most one link per document.
4. A neighbourhood of many blocks shares its first block with all others, which
   joins most of what belongs together.  Documents that share a band but are
   still apart are then compared two blocks at a time: with the largest group of
   their bands once, with the others band by band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmeter.llm.components import connected_components
from tickmeter.llm.storage import numbered, stored
from tickmeter.llm.words import find_words, mix, shingle_hashes, text_slices, word_hashes
from tickmeter.sources.tables import load_table

#: 56 bands of 5 hashes miss a pair of similarity 0.75 with a chance below one in three million.
BANDS, ROWS = 56, 5
PERCENT = 75
MISS = 1e-7
BATCH = 40
#: A block holds about so many shingles; each document counts for its signature too.
BLOCK_SHINGLES, DOCUMENT_SHINGLES = 1 << 20, 500

_MULTIPLIERS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_FINGERPRINT = "doc_id long, n_shingles long, low long, high long, bands array<long>, key long"


def signatures(offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """MinHash signature of each text; texts without shingles get the largest values."""
    out = np.full((len(offsets) - 1, len(_MULTIPLIERS)), np.iinfo(np.uint32).max, dtype=np.uint32)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        for k, factor in enumerate(_MULTIPLIERS):
            out[full, k] = np.minimum.reduceat(shingles * factor, offsets[full]) >> np.uint64(32)
    return out


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column(1), 1 << 18):
            words = find_words(texts)
            shingles, offsets = shingle_hashes(words.offsets, word_hashes(words))
            sets = [np.unique(shingles[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            low = [int(s.sum(dtype=np.uint64).astype(np.int64)) for s in sets]
            high = [int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets]
            bands = np.zeros((len(texts), BANDS), dtype=np.uint64)
            signature = signatures(offsets, shingles).reshape(len(texts), BANDS, ROWS).astype(np.uint64)
            for row in range(ROWS):
                bands = mix(bands + signature[:, :, row] + np.arange(BANDS, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel())),
                batch.column(2).slice(first, len(texts))], names=["doc_id", "n_shingles", "low", "high", "bands", "key"])


@cache
def least_matches(compared: int) -> int:
    """Fewest equal hashes of ``compared`` with which the threshold is still likelier than ``MISS``.

    The similarity has a uniform prior, so its posterior is a beta distribution.
    """
    x = (np.arange(40_000) + 0.5) / 40_000
    for equal in range(compared + 1):
        density = equal * np.log(x) + (compared - equal) * np.log1p(-x)
        density = np.exp(density - density.max())
        if density[x >= PERCENT / 100].sum() >= MISS * density.sum():
            return equal
    return compared


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the threshold."""
    if 100 * min(len(a), len(b)) < PERCENT * max(len(a), len(b)):
        return False
    if len(a) > len(b):
        a, b = b, a
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


def link(sets: list[np.ndarray], signature: np.ndarray, label: np.ndarray, asks: np.ndarray, answers: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the groups in ``label``, one for each two groups joined.

    Each row in ``asks`` is compared with each row in ``answers``, and no pair twice.  ``label`` is changed in place.
    """
    sizes = np.array([len(s) for s in sets])
    out = []
    for i in np.flatnonzero(asks):
        others = answers & (label != label[i])
        if answers[i]:
            others[:i] &= ~asks[:i]
        others &= (100 * np.minimum(sizes, sizes[i]) >= PERCENT * np.maximum(sizes, sizes[i]))
        left = np.flatnonzero(others)
        equal = np.zeros(len(left), dtype=np.int64)
        for start in range(0, signature.shape[1], BATCH):
            if not len(left):
                break
            equal += (signature[left, start:start + BATCH] == signature[i, start:start + BATCH]).sum(axis=1)
            likely = equal >= least_matches(min(start + BATCH, signature.shape[1]))
            left, equal = left[likely], equal[likely]
        for j in left[np.argsort(-equal, kind="stable")]:
            if label[j] != label[i] and similar(sets[i], sets[j]):
                out.append((int(i), int(j)))
                label[label == label[j]] = label[i]
    return out


def _link_block(block: pa.Table) -> pa.Table:
    """Links within one block's neighbourhoods."""
    block = block.combine_chunks().sort_by("area")
    area, ids = block.column("area").to_numpy(), block.column("doc_id").to_numpy()
    group = block.column("group").to_numpy()
    asks, answers = (block.column(c).to_numpy(zero_copy_only=False) for c in ("asks", "answers"))
    sets: list[np.ndarray] = []
    signed = []
    for chunk in block.column("text").chunks:
        for _, texts in text_slices(chunk, 1 << 18):
            words = find_words(texts)
            shingles, offsets = shingle_hashes(words.offsets, word_hashes(words))
            signed.append(signatures(offsets, shingles))
            sets += [np.unique(shingles[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    signature = np.concatenate(signed)
    edges = []
    cuts = np.flatnonzero(np.diff(area)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(area)], strict=True):
        links = link(sets[start:stop], signature[start:stop], group[start:stop].copy(), asks[start:stop], answers[start:stop])
        edges += [(ids[start + i], ids[start + j]) for i, j in links]
    return pa.table({"a": pa.array([e[0] for e in edges], pa.int64()), "b": pa.array([e[1] for e in edges], pa.int64())})


def _links(texts: DataFrame) -> DataFrame:
    return texts.groupBy("deal", "block").applyInArrow(_link_block, "a long, b long")


def _deal(members: DataFrame) -> DataFrame:
    """Deal the documents of each ``area`` out in ``blocks`` of bounded ``weight``; small areas share a deal."""
    areas = members.groupBy("area").agg(F.ceil(F.sum("weight") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.sum("weight").alias("all"))
    deals = F.lit(max(1, round((areas.where("blocks = 1").agg(F.sum("all")).first()[0] or 0) / BLOCK_SHINGLES)) * 4)
    return (members.join(areas.drop("all"), "area")
            .withColumn("deal", F.when(F.col("blocks") > 1, F.col("area")).otherwise(-1 - F.pmod(F.xxhash64("area"), deals)))
            .withColumn("own", F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("doc_id"), "blocks")).otherwise(0)))


def _every_block() -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)


def near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``documents``: key, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key that a document reaches over links.
    ``kept`` marks one document of each component.  NULL and empty texts have
    no shingles and no links.  Rows with a NULL key are never linked: they have
    no component and are kept.  Of rows that share a key, each has the component
    of its own text.
    """
    rows, row = numbered(documents.select(F.col(key).alias("key"), F.col(text).alias("text")))
    return _components(rows, row, "key", "text").select(F.col("key").alias("doc_id"), "n_shingles", "component_id", "kept")


def _components(rows: DataFrame, row: str, key: str, text: str) -> DataFrame:
    """For numbered ``rows``: number, key, and what :func:`near_copies` returns; ``stays`` marks one row of each component."""
    source = rows.select(F.col(row).alias("doc_id"), F.col(text).alias("text"))
    keyed = rows.select(F.col(row).alias("doc_id"), F.col(text).alias("text"), F.col(key).cast("long").alias("key"))
    prints = stored(keyed.mapInArrow(_fingerprints, _FINGERPRINT), "fingerprints")
    classes = (prints.where("n_shingles > 0 and key is not null").groupBy("n_shingles", "low", "high")
               .agg(F.min("doc_id").alias("rep"), F.min(F.struct("key", "doc_id")).alias("first"), F.any_value("bands").alias("bands")))
    classes = stored(classes, "classes")

    banded = classes.select("rep", F.posexplode("bands").alias("at", "value")).select("rep", F.xxhash64("at", "value").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("rep").alias("low"), F.count("*").alias("n")).where("n > 1").drop("n"), "bands")
    near = connected_components(banded.join(shared, "band").select(F.col("rep").alias("a"), F.col("low").alias("b")))
    near = near.unionByName(near.select(F.col("component").alias("node"), "component").distinct())

    members = (near.join(classes, near.node == F.col("rep"))
               .select(F.col("rep").alias("doc_id"), F.col("component").alias("area"), (F.col("n_shingles") + DOCUMENT_SHINGLES).alias("weight")))
    texts = stored(source.join(_deal(members), "doc_id"), "candidates")
    first = (texts.withColumn("block", F.explode(F.when(F.col("own") == 0, _every_block()).otherwise(F.array("own"))))
             .select("deal", "block", "area", "doc_id", F.col("doc_id").alias("group"), F.lit(True).alias("asks"), F.lit(True).alias("answers"), "text"))
    links = stored(_links(first), "links")
    found = connected_components(links)
    wide = texts.where("blocks > 1").select("doc_id", "weight", "text")
    if not wide.isEmpty():
        shared_bands = banded.join(shared, "band").select(F.col("rep").alias("doc_id"), F.col("band").alias("area"))
        more = _across_blocks(wide, shared_bands, found)
        if not more.isEmpty():
            found = connected_components(links.unionByName(more))
    same_set = ["n_shingles", "low", "high"]
    placed = classes.join(found, F.col("rep") == F.col("node"), "left").select(*same_set, "first", F.coalesce("component", "rep").alias("component"))
    first = placed.groupBy("component").agg(F.min("first").alias("first"))
    placed = placed.drop("first").join(first, "component").select(*same_set, "first")
    linked = F.col("key").isNotNull() & F.col("first").isNotNull()
    component = F.when(linked, F.col("first.key")).otherwise(F.col("key"))
    return prints.select("doc_id", "key", *same_set).join(placed, same_set, "left").select(
        F.col("doc_id").alias("row"), "key", "n_shingles", component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"),
        (~linked | (F.col("doc_id") == F.col("first.doc_id"))).alias("stays"))


def _across_blocks(wide: DataFrame, bands: DataFrame, found: DataFrame) -> DataFrame:
    """Links between documents of wide neighbourhoods that share a band but no group yet.

    Bands whose documents are all connected need no more work, and of bands with
    the same documents one is enough.  A band's largest group is connected already,
    so the documents outside it meet that group once, however many bands they share
    with it.  Among themselves, they meet band by band.
    """
    grouped = (wide.drop("text").join(found, wide.doc_id == found.node, "left")
               .select("doc_id", "weight", F.coalesce("component", "doc_id").alias("group")))
    members = stored(bands.join(grouped, "doc_id"), "members")
    split = (members.groupBy("area", "group").agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"))
             .groupBy("area").agg(F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum("who").alias("who"),
                                  F.max(F.struct("n", "group")).alias("main"))
             .where("groups > 1").groupBy("n", "who").agg(F.min_by(F.struct("area", "groups", "main"), "area").alias("band")).select("band.*"))
    split = split.select("area", "groups", F.when(F.col("main.n") > 1, F.col("main.group")).alias("main"))
    inner = F.coalesce(F.col("group") == F.col("main"), F.lit(False))
    with_main = F.when(F.col("main").isNotNull(), F.struct(F.xxhash64("main", F.lit("group")).alias("area"), inner.alias("inner"), F.lit(True).alias("whole")))
    others = F.col("groups") - F.col("main").isNotNull().cast("int")
    in_band = F.when(~inner & (others > 1), F.struct("area", F.lit(False).alias("inner"), F.lit(False).alias("whole")))
    meets = (members.join(split, "area").select("doc_id", "weight", "group", F.explode(F.array_compact(F.array(with_main, in_band))).alias("m"))
             .select("m.*", "doc_id", "weight", "group").distinct())
    return stored(_links(_block_pairs(stored(meets, "meets")).join(wide.select("doc_id", "text"), "doc_id")), "links")


def _block_pairs(meets: DataFrame) -> DataFrame:
    """Deal each ``area`` out so that any two documents that have to meet do so once.

    In an area of a ``whole`` group, the documents outside the group ask and those ``inner`` ones answer.
    In any other area all documents meet each other.  A task holds two blocks at most, however
    many documents an area has: those of the first ask, those of the second answer.
    """
    inner, whole, own = F.col("inner"), F.col("whole"), F.col("own")
    blocks = lambda rows: F.ceil(F.sum(F.when(rows, F.col("weight")).otherwise(0)) / BLOCK_SHINGLES)
    sizes = meets.groupBy("area").agg(blocks(~inner).alias("outside"), blocks(inner).alias("inside"), F.sum("weight").alias("all"))
    small = F.col("all") <= BLOCK_SHINGLES
    deals = F.lit(max(1, round((sizes.where(small).agg(F.sum("all")).first()[0] or 0) / BLOCK_SHINGLES)) * 4)
    spot, outside, inside = F.xxhash64("doc_id"), F.col("outside"), F.col("inside")
    pair = lambda a, b: F.struct(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
    upto = lambda first, count: F.sequence(first.cast("long"), first + count - 1)
    partners = F.when(~whole | inner, upto(F.lit(0), outside)).otherwise(upto(outside, inside))
    first = F.lit(0).cast("long")
    return (meets.join(sizes, "area").withColumn("small", small)
            .withColumn("own", F.when(inner, outside + F.pmod(spot, inside)).otherwise(F.pmod(spot, outside)))
            .withColumn("pair", F.explode(F.when(F.col("small"), F.array(pair(first, first))).otherwise(F.transform(partners, lambda k: pair(own, k)))))
            .select(F.when(F.col("small"), -1 - F.pmod(F.xxhash64("area"), deals)).otherwise(F.col("area")).alias("deal"),
                    (F.col("pair.low") * (outside + inside) + F.col("pair.high")).alias("block"), "area", "doc_id", "group",
                    F.when(F.col("small"), ~inner).otherwise(own == F.col("pair.low")).alias("asks"),
                    F.when(F.col("small"), ~whole | inner).otherwise(own == F.col("pair.high")).alias("answers")))


def drop_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each component, the one with the smallest key.

    Different texts that share a key are kept apart.  Rows with a NULL key, and those without words, all stay.
    """
    rows, row = numbered(documents)
    gone = _components(rows, row, key, text).where("not stays").select(F.col("row").alias("_gone"))
    return rows.join(gone, F.col(row) == F.col("_gone"), "left_anti").drop(row)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: size of its shingle set, its component of near-copies, and whether it stays."""
    return near_copies(load_table(spark, data_dir, "documents").select("doc_id", "text"))
