"""Word-piece counts by linear longest-match, without building the pieces.

The vocabulary becomes a trie.  Where no branch continues, a failure link leads
to the node for what the longest match leaves over, and a stored number says
how many pieces that step completes.  Every byte of a word is read once,
so a word of a million bytes takes no longer than as many in short words.

Texts are split into words by the tokenizer file's own pattern.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmeter.sources.tables import load_table

#: Symbols are bytes and this mark, which ends a word.
END = 256
#: Counts that a task remembers, and the longest word among them.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 200_000, 40


class Matcher(NamedTuple):
    """The trie and, by node, the failure link and the pieces that it completes."""

    children: list[dict[int, int]]
    links: list[int]
    pieces: list[int]


def build_matcher(vocabulary: Iterable[tuple[int, ...]]) -> Matcher:
    """Compile pieces, given as symbols; a piece that may only end a word closes with ``END``.

    A node's link is -1 where the vocabulary can't cover what was read.  An end
    that the last piece leaves over adds no piece.
    """
    children: list[dict[int, int]] = [{}]
    complete = [False]
    parents = [(0, 0)]
    for piece in [*vocabulary, (END,)]:
        node = 0
        for symbol in piece:
            if symbol not in children[node]:
                children[node][symbol] = len(children)
                children.append({})
                complete.append(False)
                parents.append((node, symbol))
            node = children[node][symbol]
        complete[node] = node > 0
    links, pieces = [-1] * len(children), [0] * len(children)
    level = list(children[0].values())
    while level:
        for node in level:
            if complete[node]:
                links[node], pieces[node] = 0, int(parents[node] != (0, END))
                continue
            parent, symbol = parents[node]
            at, count = links[parent], pieces[parent]
            while at >= 0 and symbol not in children[at]:
                count += pieces[at]
                at = links[at]
            if at >= 0:
                links[node], pieces[node] = children[at][symbol], count
        level = [child for node in level for child in children[node].values()]
    return Matcher(children, links, pieces)


def count_pieces(word: str, matcher: Matcher) -> int:
    """Pieces of one word; a word that the vocabulary can't cover counts as one unknown piece."""
    children, links, pieces = matcher
    node = count = 0
    for symbols in (word.encode(), (END,)):
        for symbol in symbols:
            while symbol not in children[node]:
                if links[node] < 0:
                    return 1
                count += pieces[node]
                node = links[node]
            node = children[node][symbol]
    while node:
        if links[node] < 0:
            return 1
        count += pieces[node]
        node = links[node]
    return count


def read_tokenizer(path: str) -> tuple[str, list[tuple[int, ...]]]:
    """The pattern of words, and the pieces as bytes, of a byte-level tokenizer file whose words have an end mark."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    suffix = tokenizer["model"]["end_of_word_suffix"]
    # Byte-level vocabularies write printable Latin-1 characters as themselves and the other bytes from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    pieces = [(*(byte[c] for c in piece.removesuffix(suffix)), *[END] * piece.endswith(suffix)) for piece in tokenizer["model"]["vocab"]]
    return next(p["pattern"]["Regex"] for p in tokenizer["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"), pieces


def split_words(text: str, pattern: regex.Pattern) -> list[str]:
    """Words of a text in composed, lower-case form; a capital sigma becomes the same letter everywhere."""
    return pattern.findall(unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower())


def count_tokens(documents: DataFrame, pattern: str, vocabulary: Iterable[tuple[int, ...]]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each whole text; NULL and empty texts have none.

    ``pattern`` matches a word of a lower-case text.
    """
    matcher = build_matcher(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        compiled = regex.compile(pattern)

        def pieces_of(word: str) -> int:
            if len(word) > REMEMBERED_LENGTH:
                return count_pieces(word, matcher)
            if word not in known:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                known[word] = count_pieces(word, matcher)
            return known[word]

        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1):
                words = Counter(split_words(text.as_py() or "", compiled))
                n_words.append(words.total())
                n_tokens.append(sum(n * pieces_of(word) for word, n in words.items()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                                             names=["doc_id", "n_words", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: its number of word pieces by a tokenizer file, by default that of the folder TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(load_table(spark, data_dir, "documents"), *read_tokenizer(path))
