"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shopstay.llm import phrases


def _collocations(rows, least, top):
    found, totals = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts = found.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update(tuple(words[i : i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    out = set()
    for lang, counts in found.items():
        chosen = {p: n for p, n in counts.items() if len(p) > 1 and n >= least}
        listed = []
        for phrase, a in chosen.items():
            inside = [n for other, n in chosen.items() if len(other) > len(phrase) and f"\0{chr(0).join(phrase)}\0" in f"\0{chr(0).join(other)}\0"]
            if any(100 * n >= 80 * a for n in inside):
                continue
            cuts = [(2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            listed.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(listed)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


@pytest.mark.parametrize("filter_bits", [26, 15])
def test_collocations_equal_a_plain_count(spark, filter_bits):
    random.seed(3)
    words = ["new", "York", "city", "hall", "élan", "vital", "über", "𝒳", "of", "the", "-", "'s"]
    rows = [(None, None), ("en", ""), ("en", " \t\n"), (None, "A b a b A b"), ("de", "eins zwei. drei")]
    for _ in range(300):
        text = "".join(random.choice(words) + random.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(random.randrange(1, 60)))
        rows.append((random.choice(["en", "en", "en", "de", None]), text + random.choice(["", " new york city hall", " Élan vital"])))
    rows += [("fr", "la la la la la " * 50)] * 3
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS w1", "2 AS n", "3 AS words")
    got = {tuple(r) for r in phrases.collocations(docs, least=5, top=40, filter_bits=filter_bits).collect()}
    assert got == _collocations(rows, 5, 40)
    assert {r[0] for r in got} >= {"en", "de", "fr", "und"}


def test_collocations_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_a_word_may_be_the_name_of_another_language(spark):
    rows = [("en", "es de en fr, es"), ("es", "en de es fr. en en"), ("de", "fr fr"), ("fr", "de"), (None, "en und")] * 6
    got = {tuple(r) for r in phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), least=5).collect()}
    assert got == _collocations(rows, 5, 2000)
