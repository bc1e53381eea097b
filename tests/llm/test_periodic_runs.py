"""Periodic runs against a plain search, on texts made up for the tests."""

import hashlib
import random

import pyarrow as pa
import pytest

from eventmix.llm import periodic_runs
from eventmix.llm.periodic_runs import collapse, collapse_runs, run_digest


def plain_runs(words):
    """Every maximal stretch of each period, shortest period first; longer periods of a known stretch are left out."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start + period >= max(6, 4 * period):
                found.setdefault((start, stop - start + period), period)
            start = max(stop, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words):
    gone = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(rng):
    words = []
    while rng.random() < 0.8:
        part = rng.choices("abc", k=rng.choice([1, 1, 2, 3, 5, 6, 9]))
        words += (part * rng.randint(1, 30))[: rng.randint(1, 50)]
        words += rng.choices("abcd", k=rng.randint(0, 9))
    return words


@pytest.mark.parametrize("portion", [1, 5, 1000])
def test_equals_a_plain_search(monkeypatch, portion):
    monkeypatch.setattr(periodic_runs, "PORTION", portion)
    rng = random.Random(portion)
    for _ in range(40):
        texts = [made_up(rng) for _ in range(rng.randint(1, 5))]
        n_words, runs, collapsed = collapse(pa.array([" ".join(t) for t in texts]))
        assert n_words.to_pylist() == [len(t) for t in texts]
        assert [[tuple(r.values()) for r in found] for found in runs.to_pylist()] == [plain_runs(t) for t in texts]
        assert collapsed.to_pylist() == [plain_collapse(t) for t in texts]


def test_odd_rows_and_digest(spark):
    texts = [None, "", " \t\n ", "x", " a\x0ba  a\na a a ", "a b " * 5000 + "c", "the é " * 4, "p q r " * 4 + "z " * 9]
    rows = [(i, t, "n", 0) for i, t in enumerate(texts)] + [(None, "k " * 6, "n", 0), (3, "x", "n", 0), (3, "x", "m", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    found = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert found[5].collapsed == "a b c" and found[None].collapsed == "k" and found[0].collapsed == ""
    digests = run_digest(docs).collect()
    assert len(digests) == len(rows) and run_digest(docs.limit(0)).count() == 0
    by_id = {r.doc_id: r for r in digests}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        row = by_id[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(found[i].collapsed.encode()).hexdigest()
        if i != 5:
            assert found[i].collapsed == plain_collapse([w.decode() for w in words])
