"""Secrets in text: scan each distinct text once, keep the findings in a ledger.

Texts are addressed by their SHA-256, so copies and re-used versions share one
scan.  The ledger remembers which rule versions have seen which text.  A later
run scans only the pairs that are new, then joins all findings back to every
document that holds the text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmeter.llm.storage import free_name, run_folder
from tickmeter.sources.tables import load_table


class Rule(NamedTuple):
    """A kind of secret.  Raise ``version`` whenever the pattern or length changes."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: A private key from its BEGIN line to its END line.  Where END is missing, the key goes on over
#: its header lines, long runs of base64 and whole lines of base64.  Line breaks can be escaped.
#: All repeats are possessive, so a long key needs neither backtracking nor a deep stack.
_BREAK = r"(?:\r?\n|\\r\\n|\\n)[\x20\t]*+"
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-{1,4}+[^-]++)*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:(?:\s|\\[rn])++[A-Za-z0-9+/]{{40,}}+=*+|{_BREAK}[A-Za-z0-9+/]++=*+(?=[\x20\t]*+(?:[\r\n\\\"']|\z)))*+)"
)

#: Spans that start together are listed in this order.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 2, _PRIVATE_KEY),
)

_SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
LEDGER_SCHEMA = f"blob_id string, rules array<string>, spans {_SPANS}"
#: Matches of a text that are put together at a time.
_BLOCK_ITEMS = 256


def blob_id(text: str) -> Column:
    """The address of a text; NULL counts as the empty text."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _distinct(spans: Column) -> Column:
    """Spans in order, each once; array_distinct would compare every two of them."""
    return _bind(F.array_sort(spans), lambda s: F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1) != x, F.lit(True))))


def _fold(items: Column, kind: str, add: Callable[[Column, Column, Column], Column],
          prepare: Callable[[Column, Column], Column] = lambda seen, _: seen["at"]) -> Column:
    """Fold an array into a position ``at`` and the array ``out``, block by block.

    Appending copies what is there, so one long fold would take time with the
    square of the items.  ``prepare(seen, block)`` is worked out once a block and
    handed to ``add`` with each item.
    """
    def add_block(seen: Column, place: Column) -> Column:
        def run(block: Column) -> Column:
            def start(ctx: Column) -> Column:
                zero = F.struct(seen["at"].alias("at"), F.array().cast(kind).alias("out"))
                return F.aggregate(block, zero, lambda done, item: add(done, item, ctx))
            return _bind(prepare(seen, block), start)

        fresh = _bind(F.slice(items, place * _BLOCK_ITEMS + 1, _BLOCK_ITEMS), run)
        return _bind(fresh, lambda new: F.struct(new["at"].alias("at"), F.concat(seen["out"], new["out"]).alias("out")))

    places = F.sequence(F.lit(0), F.floor(F.size(items) / _BLOCK_ITEMS).cast("int"))
    return F.aggregate(places, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("out")), add_block)


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of one rule's leftmost matches, in code points, end exclusive.

    The pieces between matches and the matches themselves add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)))

    def add(seen: Column, part: Column, _: Column) -> Column:
        start = seen["at"] + F.length(part["0"])
        end = start + F.coalesce(F.length(part["1"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        found = F.length(part["2"]) >= max(rule.least, 1)
        return F.struct(end.alias("at"), F.when(found, F.concat(seen["out"], F.array(span))).otherwise(seen["out"]).alias("out"))

    found = _bind(parts, lambda whole: _fold(whole, _SPANS, add)["out"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(_SPANS))


def scan_new_texts(documents: DataFrame, ledger: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for the pairs of text and rule version that ``ledger`` lacks."""
    names = F.array(*[F.lit(r.name) for r in rules])
    seen = ledger.groupBy("blob_id").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    texts = (documents.select(blob_id(text).alias("blob_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
             .groupBy("blob_id").agg(F.any_value("text").alias("text")))
    unseen = (texts.join(seen, "blob_id", "left")
              .withColumn("rules", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))))
              .where(F.size("rules") > 0))
    found = [F.when(F.array_contains("rules", r.name), _spans(F.col("text"), r, k)).otherwise(F.array())
             for k, r in enumerate(rules)]
    return unseen.select("blob_id", "rules", F.array_sort(F.concat(*found)).alias("spans"))


def update_ledger(documents: DataFrame, path: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger table at ``path`` lacks, append it there, and return the ledger.

    The folder is made by the first run.  A failed run appends nothing.
    """
    spark = documents.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    known = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    read = spark.read.schema(LEDGER_SCHEMA)
    ledger = read.parquet(path) if known else spark.createDataFrame([], LEDGER_SCHEMA)
    scan_new_texts(documents, ledger, text, rules).write.mode("append").parquet(path)
    return read.parquet(path)


def find_secrets(documents: DataFrame, ledger: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                 out: str = "secrets") -> DataFrame:
    """``documents`` with the column ``out``, the spans that the given rules found in each text.

    Spans are sorted by start, then by the order of the rules.  Texts that are
    NULL, empty or clean get an empty array.  Repeated rows keep their places.
    """
    versions = F.array(*[F.struct(F.lit(r.name), F.lit(r.kind)) for r in rules])
    current = F.transform(F.filter(versions, lambda v: F.array_contains("rules", v["col1"])), lambda v: v["col2"])
    found = (ledger.select("blob_id", F.filter("spans", lambda s: F.array_contains(current, s["kind"])).alias("spans"))
             .where(F.size("spans") > 0)
             .groupBy("blob_id").agg(_distinct(F.flatten(F.collect_list("spans"))).alias("_spans")))
    keyed = documents.withColumn("_blob", blob_id(text))
    return (keyed.join(found.withColumnRenamed("blob_id", "_blob"), "_blob", "left")
            .select(*[keyed[c] for c in documents.columns], F.coalesce("_spans", F.array()).alias(out)))


def redact_secrets(documents: DataFrame, ledger: DataFrame, text: str = "text", mark: str = "[SECRET]",
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; overlapping spans get one mark."""
    spans = free_name(documents, "secrets")
    found = find_secrets(documents, ledger, text, rules, spans)
    whole = F.col(text)

    def stretch(seen: Column, block: Column) -> Column:
        """The text that a block of spans covers, and where it starts: pieces are cut from it, not from the whole text."""
        stop = F.greatest(seen["at"], F.array_max(F.transform(block, lambda s: s["end"])))
        return F.struct(seen["at"].alias("at"), F.substring(whole, seen["at"] + 1, stop - seen["at"]).alias("text"))

    def cut(done: Column, span: Column, near: Column) -> Column:
        piece = F.substring(near["text"], done["at"] - near["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], F.concat(done["out"], F.array(piece, F.lit(mark)))).otherwise(done["out"]).alias("out"))

    clean = _bind(_fold(F.col(spans), "array<string>", cut, stretch), lambda done: F.concat(
        F.array_join(done["out"], ""), F.substring(whole, done["at"] + 1, F.length(whole))))
    return found.withColumn(text, F.when(F.size(spans) > 0, clean).otherwise(whole)).drop(spans)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of assigned, access-key and hexadecimal secrets, and all their spans."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = update_ledger(documents, run_folder(spark, "secrets"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(documents, ledger).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
