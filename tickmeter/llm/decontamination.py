"""Benchmark passages in documents, found by greedy string tiling.

Words are compared without case and punctuation.  Runs of five words that a
document shares with an item are the seeds.  The longest common run of unmarked
words is marked as a tile, again and again, until no run of five is left.  A
document is contaminated when tiles cover at least 75% of an item's words.
Sentences in another order still count in full.  An item under five words must
occur whole.  Scripts without blanks between words are compared by character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmeter.llm.batches import keep_rows
from tickmeter.llm.words import SHINGLE_WORDS, find_words, shingle_hashes, text_slices, word_hashes
from tickmeter.sources.tables import load_table

COVERAGE = 0.75
#: Items are sent to the executors in blocks of about so many characters; each block takes one pass.
BLOCK_CHARACTERS = 1 << 24

#: A character of a script that puts no blanks between words; each counts as a word.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"

_MATCH = "doc_id long, item_id long, coverage double, tiles array<struct<document_word:int,item_word:int,words:int>>"


class Runs(NamedTuple):
    """Runs of equally many words of a block's items, in order of hash."""

    seeds: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    flags: np.ndarray


class Items(NamedTuple):
    """One block of benchmark items: ids, numbers of words, and runs by their length."""

    ids: np.ndarray
    sizes: np.ndarray
    runs: dict[int, Runs]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, made of letters, marks and digits, and their offsets by text."""
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N}]+", " ")
    words = find_words(pc.replace_substring_regex(plain, _UNSPACED, r" \1 "))
    return word_hashes(words), words.offsets


def index_items(rows: list) -> Items:
    """Index (item_id, text) rows by their five-word runs; a shorter item is one run of all its words."""
    hashes, offsets = _words(pa.array([r[1] for r in rows], pa.large_string()))
    sizes = np.diff(offsets)
    runs = {}
    for length in np.unique(np.minimum(sizes[sizes > 0], SHINGLE_WORDS)).tolist():
        seeds, starts = shingle_hashes(offsets, hashes, length)
        owners = np.repeat(np.arange(len(rows)), np.diff(starts))
        places = np.arange(len(seeds)) - starts[owners]
        own = sizes[owners] >= length if length == SHINGLE_WORDS else sizes[owners] == length
        order = np.argsort(seeds[own], kind="stable")
        seeds, owners, places = (x[own][order] for x in (seeds, owners, places))
        flags = np.zeros(1 << 22, dtype=bool)
        flags[seeds & np.uint64(len(flags) - 1)] = True
        runs[length] = Runs(seeds, owners, places, flags)
    return Items(np.array([r[0] for r in rows]), sizes, runs)


def tile(places: np.ndarray, item_places: np.ndarray, least: int = SHINGLE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles (document word, item word, length) from all pairs of equal ``least``-word runs."""
    tiles = []
    while len(places):
        order = np.lexsort((places, places - item_places))
        places, item_places = places[order], item_places[order]
        breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(places - item_places) != 0)) + 1
        starts = np.concatenate([[0], breaks])
        lengths = np.diff(np.concatenate([starts, [len(places)]])) + least - 1
        best = starts[np.lexsort((item_places[starts], places[starts], -lengths))[0]]
        length = int(lengths.max())
        at, item_at = int(places[best]), int(item_places[best])
        tiles.append((at, item_at, length))
        free = (places >= at + length) | (places + least <= at)
        free &= (item_places >= item_at + length) | (item_places + least <= item_at)
        places, item_places = places[free], item_places[free]
    return tiles


def find_passages(texts: pa.Array, items: Items) -> Iterator[tuple[int, int, float, list[tuple[int, int, int]]]]:
    """(row, item, coverage, tiles) for every text and item that reach the coverage."""
    for first, part in text_slices(texts):
        hashes, words = _words(part)
        for length, runs in items.runs.items():
            seeds, offsets = shingle_hashes(words, hashes, length)
            hits = np.flatnonzero(runs.flags[seeds & np.uint64(len(runs.flags) - 1)])
            low, high = (np.searchsorted(runs.seeds, seeds[hits], side=side) for side in ("left", "right"))
            hits, low, high = hits[high > low], low[high > low], high[high > low]
            rows = np.searchsorted(offsets, hits, side="right") - 1
            for row in np.unique(rows):
                own = slice(*np.searchsorted(rows, [row, row + 1]))
                times = high[own] - low[own]
                entry = np.repeat(low[own] - np.cumsum(times) + times, times) + np.arange(times.sum())
                places = np.repeat(hits[own] - offsets[row], times)
                for item, tiles in _tile_items(places, runs.owners[entry], runs.places[entry], items.sizes, length):
                    yield first + int(row), item, sum(t[2] for t in tiles) / items.sizes[item], tiles


def _tile_items(places: np.ndarray, owners: np.ndarray, item_places: np.ndarray, sizes: np.ndarray,
                length: int) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Items that one text covers, with their tiles."""
    for item in np.unique(owners):
        mine = owners == item
        reach = np.unique(item_places[mine][:, None] + np.arange(length))
        if len(reach) >= COVERAGE * sizes[item]:
            tiles = tile(places[mine], item_places[mine], length)
            if sum(t[2] for t in tiles) >= COVERAGE * sizes[item]:
                yield int(item), tiles


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """Index the benchmark in blocks of bounded size; of items with the same text, the smallest id stands for all."""
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id")).where("item_id is not null")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS
    for block in range(blocks):
        yield index_items(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
                          .select(F.col("item_id").cast("long"), "text").orderBy("item_id").collect())


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per contaminated document and benchmark item, with coverage and tiles.

    NULL and empty texts match nothing, and an empty benchmark gives no rows.
    Repeated documents give repeated rows.
    """
    found = None
    for items in item_blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [{"doc_id": batch.column(0)[row].as_py(), "item_id": int(items.ids[item]), "coverage": coverage,
                         "tiles": [dict(zip(("document_word", "item_word", "words"), t, strict=True)) for t in tiles]}
                        for row, item, coverage, tiles in find_passages(batch.column(1), items)]
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

        part = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _MATCH)
        found = part if found is None else found.unionByName(part)
    return found


_ARROW = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
                    ("tiles", pa.list_(pa.struct([("document_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())])))])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage."""
    for items in item_blocks(benchmark):
        def clean(texts: pa.Array, items: Items = items) -> np.ndarray:
            keep = np.ones(len(texts), dtype=bool)
            keep[[row for row, *_ in find_passages(texts, items)]] = False
            return keep

        documents = keep_rows(documents, "text", clean)
    return documents


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item, its coverage and the tiles."""
    return benchmark_matches(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
