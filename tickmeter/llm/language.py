"""Language of a text by cross-parsing against labelled text.

Each language gets a suffix automaton of running text, which accepts every run
of bytes that occurs there.  A text is parsed into the longest
phrases that an automaton accepts.  Foreign text falls into many short
phrases, so the language that needs the fewest bits for its phrases wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmeter.llm.automata import Edges, edges
from tickmeter.llm.toxicity import not_held_out
from tickmeter.llm.words import text_slices
from tickmeter.sources.tables import load_table

#: Learned from: about so many documents of each language, and so many of their characters, in passages.
LANGUAGE_DOCUMENTS, LANGUAGE_CHARACTERS, PASSAGE_CHARACTERS = 2_000, 48_000, 200
STRETCH_BYTES = 512
UNKNOWN = "und"
#: Whatever isn't a letter or a mark on one counts as a blank.
_BETWEEN_WORDS = r"[^\p{L}\p{M}]+"


class Language(NamedTuple):
    name: str
    automaton: Edges
    bits: float


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``text``; state 0 is the start."""
    following: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in text:
        state = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = state
            at = link[at]
        if at >= 0:
            to = following[at][symbol]
            if length[to] == length[at] + 1:
                link[state] = to
            else:
                copy = len(following)
                following.append(dict(following[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and following[at].get(symbol) == to:
                    following[at][symbol] = copy
                    at = link[at]
                link[to] = link[state] = copy
        last = state
    return following


def count_phrases(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, automaton: Edges) -> np.ndarray:
    """Longest-match phrases in each stretch of bytes; the longest stretches come first.

    A byte that the automaton never saw is a phrase of its own.
    """
    lengths = ends - starts
    state, phrases = np.zeros(len(starts), dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
    for at in range(int(lengths.max(initial=0))):
        live = int(np.searchsorted(-lengths, -at, side="left"))
        symbols = data[starts[:live] + at].astype(np.int64)
        to = np.where(state[:live] > 0, automaton.follow(state[:live], symbols), -1)
        fresh = np.flatnonzero(to < 0)
        phrases[fresh] += 1
        to[fresh] = np.maximum(automaton.follow(np.zeros_like(fresh), symbols[fresh]), 0)
        state[:live] = to
    return phrases


def learn_languages(documents: DataFrame, learn: Column) -> list[Language]:
    """One automaton per value of ``lang``, from documents for which ``learn`` holds.

    Its text is made of passages drawn by hash from all over the sampled
    documents.  Repeated passages are taken once.
    """
    known = documents.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    share = F.least(F.lit(1.0), F.lit(float(LANGUAGE_DOCUMENTS)) / F.count("*"))
    shares = known.groupBy("lang").agg(share.alias("share"), (LANGUAGE_CHARACTERS / (share * F.sum(F.length("text")) + 1)).alias("passages"))
    below = lambda column, part: F.pmod(F.xxhash64(column), F.lit(1 << 30)) <= F.col(part) * (1 << 30)
    # One row per language; without the broadcast, whole texts would be dealt by language.
    chosen = known.join(F.broadcast(shares), "lang").where(below("doc_id", "share"))
    passage = F.explode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARACTERS}}}"), F.lit(0)))
    drawn = (chosen.select("lang", "passages", passage.alias("passage")).where(below("passage", "passages"))
             .select("lang", F.regexp_replace(F.lower("passage"), _BETWEEN_WORDS, " ").alias("passage")))
    rows = drawn.groupBy("lang").agg(F.array_join(F.array_sort(F.collect_set("passage")), " ").alias("text")).orderBy("lang").collect()
    texts = [(r[0], r[1].encode()) for r in rows if r[1].strip()]
    return [Language(name, edges(suffix_automaton(text)), float(np.log2(len(text) + 1))) for name, text in texts]


def parse_texts(texts: pa.Array, languages: list[Language]) -> tuple[np.ndarray, np.ndarray]:
    """The best language's place for each text, and how clearly it wins, from 0 to 1.

    Texts are parsed across words.  A phrase ends after ``STRETCH_BYTES`` bytes at
    the latest counted from a text's start, so that one long text is parsed in many places at once.
    """
    best, clear = [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
    for _, part in text_slices(texts):
        part = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(part, "")), _BETWEEN_WORDS, " ")
        data = np.frombuffer(b"".join(part.cast(pa.large_binary()).to_pylist()), dtype=np.uint8)
        sizes = pc.binary_length(part).to_numpy(zero_copy_only=False).astype(np.int64)
        stretches = -(-sizes // STRETCH_BYTES)
        offsets = np.concatenate([[0], np.cumsum(stretches)])
        ends = np.repeat(np.cumsum(sizes), stretches)
        starts = np.repeat(np.cumsum(sizes) - sizes, stretches) + STRETCH_BYTES * (np.arange(offsets[-1]) - np.repeat(offsets[:-1], stretches))
        ends = np.minimum(ends, starts + STRETCH_BYTES)
        order = np.argsort(starts - ends, kind="stable")
        bits = []
        for language in languages:
            phrases = np.zeros(len(order), dtype=np.int64)
            phrases[order] = count_phrases(data, starts[order], ends[order], language.automaton)
            bits.append(np.diff(np.concatenate([[0], np.cumsum(phrases)])[offsets]) * language.bits / np.maximum(sizes, 1))
        bits = np.array(bits)
        odds = np.exp2(-8 * (bits - bits.min(axis=0)))
        best.append(bits.argmin(axis=0))
        clear.append(1 / odds.sum(axis=0))
    return np.concatenate(best), np.concatenate(clear)


def predict_languages(documents: DataFrame, languages: list[Language], held_out: Column) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` per document.

    A text that is NULL or has no letter gets ``und`` and score 0, as does any text when nothing was learned.
    """
    names = np.array([x.name for x in languages] or [UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2)
            written = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            written &= bool(languages)
            best, clear = parse_texts(texts, languages) if languages else (np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.where(written, names[best], UNKNOWN), pa.string()),
                                              pa.array(np.where(written, clear, 0.0))], names=["doc_id", "held_out", "lang_pred", "score"])

    return (documents.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
            .mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its predicted language, learned without a held-out fifth of the documents."""
    documents = load_table(spark, data_dir, "documents")
    return predict_languages(documents, learn_languages(documents, not_held_out(5, 0)), ~not_held_out(5, 0))
