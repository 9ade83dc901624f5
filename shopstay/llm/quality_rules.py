"""Quality rules whose cutoffs follow the data of each language and source.

Every document is measured once. Mergeable quantile sketches of the measures, one set
per language and source, give the cutoffs: a document fails where it lies far above the
middle half of its own group. Small groups take the cutoffs of their language, from its
merged sketches, and small languages those of all documents. Everything runs on Spark's
built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstay.sources.scratch import fresh_folder

BLANKS = r"[ \t-\r]+"

#: What is compared within a group, and the least distance of a cutoff from the group's third quartile.
MARGINS = {"symbol_share": 0.05, "dup_line_share": 0.4, "repeat_share": 0.4, "word_length": 8.0}


def _in_repeated_runs(hashes: Column) -> Column:
    """How many positions lie in a run of three whose hash, at its first position, occurs more than once."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    last = F.size(hashes) - 1
    pairs = F.zip_with(F.slice(placed, 1, last), F.slice(placed, 2, last), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))
    return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))


def measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every text.

    n_words; word_chars: characters in words; n_symbols: characters of ``#*$%&|<>``;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words in
    runs of three words that occur more than once. A null text counts as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), text.alias("text"))
    rows = rows.withColumn("words", F.filter(F.split("text", BLANKS), lambda word: word != ""))
    rows = rows.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")))
    n = F.greatest(F.size("words") - 2, F.lit(0))
    pairs = F.zip_with(F.slice("hashes", 1, n), F.slice("hashes", 2, n), lambda a, b: F.xxhash64(a, b))
    rows = rows.withColumn("triples", F.zip_with(pairs, F.slice("hashes", 3, n), lambda ab, c: F.xxhash64(ab, c)))
    repeats = F.when(F.size(F.array_distinct("triples")) < F.size("triples"), _in_repeated_runs(F.col("triples"))).otherwise(0)
    return rows.select(
        "doc_id", "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
    )


def _cutoffs(sketches: DataFrame, reach: float) -> list[Column]:
    """For each measure its third quartile plus ``reach`` times the width of the middle half, or plus its margin."""
    quartile = lambda name, rank: F.kll_sketch_get_quantile_double(name, F.lit(rank))
    return [(quartile(c, 0.75) + F.greatest(reach * (quartile(c, 0.75) - quartile(c, 0.25)), F.lit(margin))).alias(c) for c, margin in MARGINS.items()]


def cutoffs(measured: DataFrame, folder: str, least_rows: int = 200, reach: float = 4.0) -> DataFrame:
    """One row per lang and source with the highest accepted value of each measure.

    The sketches are stored under ``folder``, so those of later documents can be merged in.
    Groups, then languages, with fewer than ``least_rows`` documents use the next wider group.
    """
    measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(c).alias(c) for c in MARGINS]).write.parquet(folder)
    groups = measured.sparkSession.read.parquet(folder)
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(c).alias(c) for c in MARGINS]]

    def level(frame: DataFrame, name: str, *keys: str) -> DataFrame:
        return frame.select(*keys, F.when(F.col("n") >= least_rows, F.struct(*_cutoffs(frame, reach))).alias(name))

    own = level(groups, "own", "lang", "source")
    language = level(groups.groupBy("lang").agg(*merged), "language", "lang").withColumnRenamed("lang", "of")
    everything = groups.agg(*merged)
    everything = everything.select(F.struct(*_cutoffs(everything, reach)).alias("everything"))
    chosen = own.join(language, F.col("lang").eqNullSafe(F.col("of"))).join(F.broadcast(everything))  # one row
    return chosen.select("lang", "source", F.coalesce("own", "language", "everything").alias("most"))


def filter_by_rules(docs: DataFrame, least_rows: int = 200, reach: float = 4.0) -> DataFrame:
    """The counts of every document, whether it fails the fixed base rules, and whether it is kept.

    A document fails the base rules with fewer than 50 words, or if more than half of its
    words are in repeated runs of three. Of the others those are kept that stay within the
    cutoffs of their language and source. Null languages and sources form groups of their
    own. Repeated rows and null ids are kept, other columns ignored; an empty table gives
    an empty result.
    """
    folder = fresh_folder(docs.sparkSession, "quality-rules")
    measures(docs).write.parquet(f"{folder}/measures")
    words = F.greatest("n_words", F.lit(1))
    measured = docs.sparkSession.read.parquet(f"{folder}/measures").withColumns({
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    })
    most = cutoffs(measured, f"{folder}/sketches", least_rows, reach).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = F.lit(True)
    for name in MARGINS:
        within &= F.col(name) <= F.col(f"most.{name}")
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return measured.join(most, same).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & within).alias("kept"),
    )
