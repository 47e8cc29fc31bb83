"""Exact copies: compressed radix tries find equal texts, and each text's owner is its smallest key.

Each task first puts its own texts into a trie, so copies within a task merge
before anything is shuffled.  A trie that outgrows ``TRIE_BYTES`` gives up its
heaviest subtrees.  What is left, one row per distinct text and task, is dealt out
by length and content hash and meets again in the tries of the owners.  There rows
arrive sorted by length and hash, so a subtree is complete, and leaves memory, when
the next one begins.  Texts are compared byte by byte, never by hash alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmeter.llm.storage import stored
from tickmeter.sources.tables import load_table

#: A task's trie holds about so many bytes before it gives up subtrees.
TRIE_BYTES = 1 << 26
#: Memory that a node takes besides its label.
NODE_BYTES = 400

_MARKED = "doc_id long, row long, group long, text_sha256 string, text binary, size long"
_OWNERS = "group long, keep_id long, keep_row long, group_size long"


class Node:
    """Part of a text, the parts that follow it, and what is known of the text that ends here."""

    __slots__ = ("label", "next", "found")

    def __init__(self, label: bytes):
        self.label, self.next, self.found = label, {}, None


def _same_start(a: bytes, b: bytes, at: int) -> int:
    """Length of the common start of ``a`` and ``b[at:]``."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, text: bytes) -> Node:
    """The node at which ``text`` ends; it is added if it isn't there."""
    node, at = root, 0
    while at < len(text):
        child = node.next.get(text[at])
        if child is None:
            child = node.next[text[at]] = Node(text[at:])
            return child
        if not text.startswith(child.label, at):
            same = _same_start(child.label, text, at)
            upper = node.next[text[at]] = Node(child.label[:same])
            child.label = child.label[same:]
            upper.next[child.label[0]] = child
            child = upper
        node, at = child, at + len(child.label)
    return node


def texts_below(node: Node, start: bytes = b"") -> Iterator[tuple[bytes, list]]:
    """Each text that ends at or below ``node``, with what is known of it."""
    waiting = [(node, start)]
    while waiting:
        node, start = waiting.pop()
        text = start + node.label
        if node.found is not None:
            yield text, node.found
        waiting += [(child, text) for child in node.next.values()]


def _order(key: int | None, row: int) -> tuple:
    return key is None, key or 0, row


def _groups(tree: Node, memory: int) -> Iterator[pa.RecordBatch]:
    """A row with its text for each group of a trie, about ``memory`` bytes at a time."""
    rows, held = [], 0
    for text, (least, group, _, size) in texts_below(tree):
        rows.append((None if least[0] else least[1], least[2], group, None, text, size))
        held += len(text)
        if held > memory:
            yield _rows(rows, _MARKED)
            rows, held = [], 0
    yield _rows(rows, _MARKED)


def merge_own(batches: Iterator[pa.RecordBatch], memory: int) -> Iterator[pa.RecordBatch]:
    """Mark each row with the group of its text, and add a row with the text for each group.

    A trie of more than ``memory`` bytes gives up its heaviest subtrees until half of that is left.
    """
    root, weights = Node(b""), {}
    for batch in batches:
        out = []
        for key, row, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row", "text")), strict=True):
            node = insert(root, text)
            if node.found is None:
                node.found = [_order(key, row), row, hashlib.sha256(text).hexdigest(), 0]
                weights[text[:1]] = weights.get(text[:1], 0) + len(text) + NODE_BYTES
            found = node.found
            found[0] = min(found[0], _order(key, row))
            found[3] += 1
            out.append((key, row, found[1], found[2], None, None))
        yield _rows(out, _MARKED)
        held = sum(weights.values())
        if held > memory:
            for first in sorted(filter(None, weights), key=weights.get, reverse=True):
                if held > memory // 2:
                    held -= weights.pop(first)
                    yield from _groups(root.next.pop(first[0]), memory // 16)
    yield from _groups(root, memory // 16)


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def _find_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the groups of equal texts; rows come sorted by length and hash.

    A text has one group per task that met it, or a few if its trie gave up subtrees.
    """
    root, last = Node(b""), None

    def owners(tree: Node) -> list[tuple]:
        return [(g, None if least[0] else least[1], least[2], size) for _, (least, size, members) in texts_below(tree) for g in members]

    for batch in batches:
        out = []
        for key, row, group, text, size, length, spot in zip(*(batch.column(c).to_pylist() for c in (
                "doc_id", "row", "group", "text", "size", "length", "spot")), strict=True):
            if (length, spot) != last:
                out += owners(root)
                root, last = Node(b""), (length, spot)
            node = insert(root, text)
            if node.found is None:
                node.found = [_order(key, row), 0, []]
            node.found[0] = min(node.found[0], _order(key, row))
            node.found[1] += size
            node.found[2].append(group)
        yield _rows(out, _OWNERS)
    yield _rows(owners(root), _OWNERS)


def exact_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", memory: int = TRIE_BYTES) -> DataFrame:
    """One row per row of ``documents``: key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after each run of blanks, tabs and line breaks
    (U+0009 to U+000D) becomes one blank; NULL counts as empty text.  Of equal texts the row with
    the smallest key stays.  Of rows that share that key one stays; NULL keys come last.
    ``memory`` bounds the trie of a task, in bytes.
    """
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary")
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), plain.alias("text"))
    marked = stored(rows.mapInArrow(lambda batches: merge_own(batches, memory), _MARKED), "marked")
    distinct = (marked.where(F.col("text").isNotNull())
                .select("doc_id", "row", "group", "text", "size", F.length("text").alias("length"), F.xxhash64("text").alias("spot")))
    owners = distinct.repartition("length", "spot").sortWithinPartitions("length", "spot").mapInArrow(_find_owners, _OWNERS)
    return (marked.where(F.col("text").isNull()).select("doc_id", "row", "group", "text_sha256").join(owners, "group")
            .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the document that stays for its text, the size of its group and a digest of the text."""
    return exact_copies(load_table(spark, data_dir, "documents"))
