"""Secret scans that look at every text once, whoever holds it and however often it returns.

Texts are known by the SHA-256 of their content. A ledger, a Parquet table partitioned
by the version of the rules, records the findings of every text scanned. A scan reads
only texts that the ledger lacks under the current rules, adds them, and joins the
findings back to all documents. Everything runs on Spark's built-in functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstay.sources.scratch import fresh_folder

_ASSIGN = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"

_BASE64 = "[A-Za-z0-9+/=]"
#: A key from its BEGIN line to its END line or, if that is missing, over the lines of base64 and the
#: encryption headers that follow. Line ends may be written as \n. Possessive, so that long keys need no stack.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-{1,4}[^-]++)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:(?:\s|\\[nr])++(?:(?:Proc-Type|DEK-Info):[^\n\\]*+|{_BASE64}{{16,}}+|{_BASE64}++(?=[\x20\t\r]*+(?:[\n\\\"']|\z))))*+)"
)

#: What is looked for, in the order in which findings at one place are listed: kind and pattern.
#: A pattern with a group reports only matches whose group has 12 characters or more.
RULES = {
    "assign": _ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "private_key": _PRIVATE_KEY,
    "code_host": r"gh[oprsu]_[A-Za-z0-9]{36,}",
}
BASE_KINDS = ("assign", "access", "hex")
LEAST_VALUE = 12

#: Findings that are listed together.
_BLOCK = 128
#: Characters of a text that are cut out together.
_PAGE = 1024

SPAN = "struct<start:int,place:int,end:int,kind:string>"


def rules_version(rules: dict[str, str] = RULES) -> str:
    """Changes whenever a rule does."""
    return hashlib.sha256(repr((list(rules.items()), LEAST_VALUE)).encode()).hexdigest()[:16]


def content_hash(text: str = "text") -> Column:
    """The address of a text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed only once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _fold(items: Column, kind: str, add: Callable[[Column, Column], Column]) -> Column:
    """The list that ``add`` makes of an array from left to right, its state being a place (at) and the list so far (out).

    The list grows in blocks, as each addition copies it: a text may hold very many findings.
    """
    none = F.array().cast(f"array<{kind}>").alias("out")

    def fold(held: Column) -> Column:
        begins = F.when(F.size(held) > 0, F.sequence(F.lit(1), F.size(held), F.lit(_BLOCK))).otherwise(F.array().cast("array<int>"))
        start = F.array(F.struct(F.lit(0).alias("at"), none))

        def block(done: Column, begin: Column) -> Column:
            return F.concat(done, F.array(F.aggregate(F.slice(held, begin, F.lit(_BLOCK)), F.struct(F.element_at(done, -1)["at"].alias("at"), none), add)))

        return F.flatten(F.transform(F.aggregate(begins, start, block), lambda one: one["out"]))

    return _once(items, fold)


def _spans(text: Column, kind: str, pattern: str, place: int) -> Column:
    """Start and end, in characters, of the leftmost matches that do not overlap.

    Each match is taken together with the text since the one before, so lengths add up to places.
    """
    since_last = F.lit(rf"(?s)\G.*?({pattern})")
    steps = F.arrays_zip(F.regexp_extract_all(text, since_last, F.lit(0)).alias("step"), F.regexp_extract_all(text, since_last, F.lit(1)).alias("hit"))

    def add(state: Column, one: Column) -> Column:
        end = (state["at"] + F.length(one["step"])).cast("int")
        span = F.struct((end - F.length(one["hit"])).cast("int").alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"))
        listed = F.concat(state["out"], F.array(span).cast(f"array<{SPAN}>"))
        if pattern == _ASSIGN:
            listed = F.when(F.length(F.regexp_extract(one["hit"], pattern, 1)) >= LEAST_VALUE, listed).otherwise(state["out"])
        return F.struct(end.alias("at"), listed.alias("out"))

    return F.when(text.rlike(pattern), _fold(steps, SPAN, add)).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_spans(text: Column, rules: dict[str, str] = RULES) -> Column:
    """All findings in a text by start, then by the order of the rules."""
    return F.array_sort(F.concat(*[_spans(text, kind, pattern, place) for place, (kind, pattern) in enumerate(rules.items())]))


def update_ledger(docs: DataFrame, ledger: str, rules: dict[str, str] = RULES) -> DataFrame:
    """Scan the texts that the ledger lacks under these rules; returns content and spans of all it knows under them."""
    spark, version = docs.sparkSession, rules_version(rules)
    texts = docs.select(content_hash().alias("content"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = T.StructType.fromDDL(f"content string, spans array<{SPAN}>, version string")
    try:
        known = spark.read.schema(schema).parquet(ledger).where(F.col("version") == version)
        texts = texts.join(known.select("content"), "content", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    once = texts.groupBy("content").agg(F.any_value("text").alias("text"))
    scanned = once.select("content", find_spans(F.col("text"), rules).alias("spans"), F.lit(version).alias("version"))
    scanned.write.mode("append").partitionBy("version").parquet(ledger)
    return spark.read.schema(schema).parquet(ledger).where(F.col("version") == version).select("content", "spans")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """Findings of every document: doc_id, a count per base kind, their check sum and all spans.

    ``spans`` lists kind:start:end in characters, end exclusive, joined by commas; it is
    empty for a text without findings, as for null and empty texts. ``base_sha256`` is the
    SHA-256 of the list of the base kinds alone. Repeated rows and null ids are kept,
    other columns ignored. ``ledger`` is a folder kept between runs; without one the
    scan starts from an empty ledger.
    """
    known = update_ledger(docs, ledger or fresh_folder(docs.sparkSession, "secret-ledger"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    found = known.select("content", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
    return docs.select("doc_id", content_hash().alias("content")).join(found, "content").drop("content")


def redact(docs: DataFrame, ledger: str | None = None, mark: str = "[REDACTED]") -> DataFrame:
    """The documents with every finding in their text replaced by ``mark``.

    All columns and rows stay, whatever the columns' names; null and empty texts stay as they are.
    """
    known = update_ledger(docs, ledger or fresh_folder(docs.sparkSession, "secret-ledger")).where(F.size("spans") > 0)
    # the documents travel as one column, so theirs may have any name
    named = docs.select(F.struct(*docs.columns).alias("document"), content_hash().alias("content"))
    text = F.col("document.text")

    def clean(pages: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / _PAGE).cast("int")
            held = F.array_join(F.slice(pages, first + 1, F.floor(end / _PAGE).cast("int") - first + 1), "")
            return held.substr(start - first * _PAGE + 1, end - start)

        def cut(state: Column, span: Column) -> Column:
            written = F.concat(state["out"], F.array(between(state["at"], span["start"]), F.lit(mark)))
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] >= state["at"], written).otherwise(state["out"]).alias("out"))

        rest = between(F.array_max(F.transform("spans", lambda span: span["end"])), F.length(text))
        return F.concat(F.array_join(_fold(F.col("spans"), "string", cut), ""), rest)

    # places are counted from the start of a page, not of the whole text
    pages = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{_PAGE}}}"), F.lit(0))
    redacted = F.when(F.col("spans").isNull(), text).otherwise(_once(pages, clean)).alias("text")
    return named.join(known, "content", "left").select(*[redacted if name == "text" else F.col("document")[name].alias(name) for name in docs.columns])
