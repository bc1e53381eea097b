"""Benchmark passages in documents against a plain search, on small rows made up for the tests."""

import hashlib
import random
import re

import pytest

from eventmix.llm import benchmark_overlap
from eventmix.llm.benchmark_overlap import find_overlaps, remove_overlaps

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def plain_search(text, items, window):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        parts = words(item)
        size = min(window, len(parts))
        grams = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in grams:
                hit.update(range(i, i + size))
                found.add(item_id)
    return len(own), hit, found


def made_up(rng, n):
    return " ".join(rng.choices(["ab", "Cd", "é", "7", "ef-g", "É", "x"], k=n))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    items = [(i, made_up(rng, n)) for i, n in enumerate([0, 1, 2, 3, 4, 4, 5, 9, 12])] + [(20, None), (21, "Only, here!"), (22, "only here")]
    texts = [None, "", " -- ", "x", "only\x00HERE and only", made_up(rng, 3000), items[8][1] + " ... " + items[8][1] + "?!"]
    docs = [(i, t, "a", 1) for i, t in enumerate([*texts, *(made_up(rng, rng.randint(1, 40)) for _ in range(30))])]
    docs += [docs[-1], docs[-1], (3, "another text: only here", "b", 2), (None, items[7][1], "c", 3), (None, None, None, None)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, items string, version int"),
        spark.createDataFrame(items, "item_id long, text string"),
    )


@pytest.mark.parametrize("passes", [1, 3])
def test_equals_a_plain_search(tables, passes, monkeypatch):
    docs, items = tables
    if passes > 1:
        monkeypatch.setattr(benchmark_overlap, "BROADCAST_BYTES", 2000)
    listed = [tuple(r) for r in items.collect()]
    expected = []
    for row in docs.collect():
        n, hit, found = plain_search(row.text, listed, 4)
        expected.append((str(row.doc_id), n, sorted(hit), sorted(found)))
    got = [
        (str(r.doc_id), r.n_words, [i for s in r.spans for i in range(s.start, s.stop)], sorted(r["items"]))
        for r in find_overlaps(docs, items, window=4).collect()
    ]
    assert sorted(got) == sorted(expected)


def test_removal_keeps_the_other_words(tables):
    docs, items = tables
    listed = [tuple(r) for r in items.collect()]
    expected, clean = [], []
    for row in docs.collect():
        hit = plain_search(row.text, listed, 4)[1]
        expected.append((str(row.doc_id), [w for i, w in enumerate(words(row.text)) if i not in hit]))
        if not hit:
            clean.append((str(row.doc_id), row.text or ""))
    cleaned = remove_overlaps(docs, items, window=4)
    assert cleaned.columns == docs.columns
    assert sorted((str(r.doc_id), words(r.text)) for r in cleaned.collect()) == sorted(expected)
    kept = remove_overlaps(docs, items, window=4, whole_documents=True).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in kept) == sorted(clean)


def test_removal_leaves_the_rest_of_the_text(spark):
    docs = spark.createDataFrame([(1, "Look: a b c d! (No more.)"), (2, "a b; c d")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "A B C D")], "item_id long, text string")
    assert sorted(r.text for r in remove_overlaps(docs, items).collect()) == ["", "Look! (No more.)"]


def test_empty_tables(tables):
    docs, items = tables
    assert find_overlaps(docs.limit(0), items).count() == 0
    assert {len(r.spans) for r in find_overlaps(docs, items.limit(0)).collect()} == {0}


def test_digest_of_each_document(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(10, item), (9, item.upper())], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = [(1, f"Zero {item}."), (2, "one two"), (3, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in benchmark_overlap.document_overlaps(spark, str(tmp_path)).collect()}
    named, none = (hashlib.sha256(names).hexdigest() for names in (b"10,9", b""))
    assert got == {1: (12, 11, 2, named, True), 2: (2, 0, 0, none, False), 3: (0, 0, 0, none, False)}
