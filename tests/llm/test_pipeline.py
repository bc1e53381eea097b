"""The corpus pipeline from documents to packed sequences, on texts made up for the test."""

import random

import pytest

import corpus_pipeline
from eventmix.llm.toxicity import score_toxicity


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


DOCS = "doc_id long, text string, _id long, _version string, _kept string, version string, kept_text string"


def test_every_different_text_is_packed(spark, tmp_path):
    passage = prose(99, 80)
    texts = [(1, prose(1)), (2, prose(2)), (2, prose(3)), (2, prose(2)), (3, prose(1)), (4, None), (None, prose(5))]
    texts += [(5, f"{prose(6)} {passage} {prose(7)}"), (6, f"{prose(8)} {passage} {prose(9)}"), (7, prose(6)[:300])]
    rows = [(i, t, 1, "v", "k", "w", "t") for i, t in texts]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        kept[name] = sorted((r.doc_id or 0, r.text or "") for r in docs.select("doc_id", "text").collect())
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert len(kept["toxicity"]) == len(texts)
    # The copy of document 1 and the repeated row go; two texts share the id 2, and both stay.
    assert [i for i, _ in kept["near duplicates"]] == [0, 1, 2, 2, 4, 5, 6, 7]
    assert dict(kept["repeated passages"])[6] == f"{prose(8)} {prose(9)}"
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} >= {1, 2, 5, 6, 7, None}


@pytest.mark.parametrize("n", [1, 2, 3, 5, 10])
def test_few_labels_are_enough_to_score(spark, n):
    docs = spark.createDataFrame([(i, f"you awful fool {i}" if i % 2 else f"a calm day {i}") for i in range(n)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(n)], "doc_id long, toxic int")
    scores = score_toxicity(docs, labels).collect()
    assert len(scores) == n and all(0 <= r.score <= 1 for r in scores)
