"""Prepares a corpus for training: drops toxic and repeated texts, then packs the rest.

Every stage is a function of ``(spark, docs, data_dir)`` that returns the
documents it keeps, with their columns; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.llm.common import corpus_table, documents, share_package, stored, text_version, tokenizer_file
from eventmix.llm.packing import pack_documents
from eventmix.llm.repeated_passages import remove_repeats
from eventmix.llm.simhash import near_duplicates
from eventmix.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents predicted to be toxic."""
    scores = score_toxicity(docs, corpus_table(spark, data_dir, "labels"))
    toxic = scores.where("predicted = 1").select("doc_id", "version").distinct()
    return without(docs, toxic)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Documents without an id cannot be told apart by name and are kept. Of rows
    that repeat both id and text one stays; other texts under the same id stay.
    """
    share_package(spark)
    groups = near_duplicates(docs)
    extra = groups.where("doc_id > component_id").select("doc_id", "version").distinct()
    kept = without(docs, extra)
    # Hardly any row repeats id and text, so only these are shuffled.
    named = groups.where("doc_id is not null").groupBy("doc_id", "version")
    repeated = stored(named.agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id", "version"), "repeated-rows")
    copies = kept.join(repeated, same_text(kept, repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return without(kept, repeated).unionByName(copies)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop documents left without words.

    Documents that lose nothing keep their text as it was.
    """
    share_package(spark)
    changed = (
        remove_repeats(docs)
        .where("n_removed > 0")
        .select("doc_id", "version", "kept_text")
        .dropDuplicates(["doc_id", "version"])
    )
    left = changed["kept_text"]
    joined = docs.join(changed, same_text(docs, changed), "left").where(left.isNull() | (left != ""))
    columns = {"text": F.coalesce(left, docs["text"])}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(left.isNull(), docs["n_chars"]).otherwise(F.length(left).cast("long"))
    return joined.select(*(columns[c].alias(c) if c in columns else docs[c] for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 4096 tokens."""
    share_package(spark)
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id and text are not among ``rejected`` (``doc_id, version``)."""
    return docs.join(rejected, same_text(docs, rejected), "left_anti")


def same_text(docs: DataFrame, found: DataFrame) -> Column:
    """Whether a document is the one that a row of an operator's result (``doc_id, version``) stands for."""
    return docs["doc_id"].eqNullSafe(found["doc_id"]) & (text_version(docs["text"]) == found["version"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each reading what the one before has written."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
