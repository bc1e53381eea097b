"""Collocations against plain counting, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from eventmix.llm import phrase_mining
from eventmix.llm.phrase_mining import collocations, frequent_phrases, grow

ROWS = "text string, lang string, phrase string, n int"  # the last two clash with the operator's own names


def plain_counts(rows):
    counts = defaultdict(Counter)
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            lang = "und" if lang is None else lang
            counts[lang][""] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang][" ".join(words[i : i + size])] += 1
    return counts


def plain_collocations(rows, least, best):
    out = []
    for lang, f in plain_counts(rows).items():
        frequent = [p.split(" ") for p, a in f.items() if a >= least and " " in p]
        held = {" ".join(w[i:j]) for w in frequent for i in range(len(w)) for j in range(i + 2, len(w) + 1) if j - i < len(w) and f[" ".join(w[i:j])] <= f[" ".join(w)]}
        ranked = []
        for words in frequent:
            phrase = " ".join(words)
            if phrase in held:
                continue
            cuts = []
            for k in range(1, len(words)):
                l, r = f[" ".join(words[:k])], f[" ".join(words[k:])]
                cuts.append((1000 * f[phrase] * f[""] // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            ranked.append((-score, -f[phrase], phrase.encode(), phrase, f[phrase], l, r, f[""], score))
        out += [(lang, rank, *row[3:]) for rank, row in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    phrases = ["of the", "in spite of it", "New York City hall", "é ö", "a a a", "x\x00y z"]
    out = [(None, "en"), ("", None), (" . ,\n", "en"), ("a " * 60, "en"), ("A a\x0ba a\ta", None), ("word " * 9, ""), ("of the " * 20, None)]
    for i in range(400):
        parts = [rng.choice([*phrases, *"abcdefgh", ", ", ".", "\r\n"]) for _ in range(rng.randint(1, 30))]
        out.append((" ".join(parts), rng.choice(["en", "en", "de", None])))
    return out


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0])
def test_equals_plain_counting(spark, rows, share):
    """Whatever the sample holds, even nothing, the result is the same."""
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS)
    got = collocations(df, least=12, share=share, best=40)
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations(rows, 12, 40)


def test_full_bitmaps_only_cost_time(spark, rows, monkeypatch):
    """With a bitmap that holds every hash, phrases are counted in vain but counts stay exact."""
    monkeypatch.setattr(phrase_mining, "MOST_BITS", 7)
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS).select("text", "lang")
    got = {(r.lang, r.phrase): r.n for r in grow(df, 12).collect()}
    plain = {(lang, p): a for lang, f in plain_counts(rows).items() for p, a in f.items() if a >= 12 or (p == "" and a)}
    assert {k: n for k, n in got.items() if n} == plain


def test_empty_table(spark, rows):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows[:3]], ROWS)
    assert collocations(df).count() == 0 and frequent_phrases(df.limit(0)).count() == 0
