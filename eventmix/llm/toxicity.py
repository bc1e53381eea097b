"""Toxicity scores: boosted trees over a few dense features, with isotonic calibration.

The word list is learned too. Insults take many endings, so besides whole words
it holds word beginnings, marked with ``*``.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.llm.common import REMEMBERED_WORDS, corpus_table, documents, map_columns, stored, text_version

# Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch tú ti usted ustedes vosotros".split()
)
# Signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
BEGINNINGS = (4, 5, 6)

# What a word can be, one bit each.
LISTED, DISGUISED, ADDRESS, CAPITALS, CAPITAL, SHOUT, MIXED = (1 << i for i in range(7))
# Listed words count as aimed at the reader within so many words of an address;
# the densest run of so many words gets a feature of its own.
NEAR, RUN = 5, 50

FEATURES = (
    "log_words",
    "listed",
    "log_listed",
    "densest_listed",
    "disguised",
    "listed_near_address",
    "address",
    "capital_words",
    "capital_starts",
    "shouts",
    "mixed_signs",
)


class WordFeatures:
    """Turns texts into feature values with a list of words and word beginnings."""

    def __init__(self, listed: frozenset[str]):
        self.listed, self.known = listed, {}

    def is_listed(self, word: str) -> bool:
        return word in self.listed or any(word[:n] + "*" in self.listed for n in BEGINNINGS if len(word) > n)

    def word(self, word: str) -> int:
        bare = word.strip(".,;:!?\"'()[]«»¿¡…-")
        plain = bare.lower()
        kind = LISTED * self.is_listed(plain) | ADDRESS * (plain in SECOND_PERSON)
        kind |= CAPITALS * (len(bare) > 1 and bare.isupper()) | CAPITAL * bare[:1].isupper() | SHOUT * word.endswith(("!", "?"))
        if not bare.isalpha() and re.search(r"[^\W\d_][\d@$!*_.-]+[^\W\d_]", bare):
            letters = re.sub(r"[\W\d_]", "", plain.translate(DISGUISES))
            kind |= MIXED | DISGUISED * self.is_listed(letters)
        elif re.search(r"(.)\1\1", plain):
            kind |= MIXED | DISGUISED * self.is_listed(re.sub(r"(.)\1\1+", r"\1", plain))
        return kind

    def text(self, text: str | None) -> list[float]:
        words, known = (text or "").split(), self.known
        if not words:
            return [0.0] * len(FEATURES)
        for word in set(words).difference(known):
            known[word] = self.word(word)
        kinds = np.frombuffer(bytes(map(known.__getitem__, words)), dtype=np.uint8)
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        n = len(kinds)
        share = {kind: int(np.count_nonzero(kinds & kind)) / n for kind in (DISGUISED, ADDRESS, CAPITALS, CAPITAL, SHOUT, MIXED)}
        places = np.flatnonzero(kinds & (LISTED | DISGUISED))
        densest = aimed = 0
        if len(places):
            densest = int((np.searchsorted(places, places + RUN) - np.arange(len(places))).max())
            address = np.flatnonzero(kinds & ADDRESS)
            aimed = int((np.searchsorted(address, places + NEAR, "right") > np.searchsorted(address, places - NEAR)).sum())
        return [
            float(np.log1p(n)),
            len(places) / n,
            float(np.log1p(len(places))),
            densest / min(n, RUN),
            share[DISGUISED],
            aimed / n,
            share[ADDRESS],
            share[CAPITALS],
            share[CAPITAL],
            share[SHOUT],
            share[MIXED],
        ]


@lru_cache(maxsize=1)
def word_features(listed: frozenset[str]) -> WordFeatures:
    """The features of a word list, kept by a Python worker from task to task."""
    return WordFeatures(listed)


def text_features(df: DataFrame, listed: frozenset[str]) -> DataFrame:
    """``id, version`` and the features of every row's whole ``text``; a null text counts as empty."""

    def work():
        features = word_features(listed)

        def each(columns: dict[str, list]) -> dict[str, list]:
            values = [features.text(text) for text in columns.pop("text")]
            return columns | dict(zip(FEATURES, zip(*values) if values else [[]] * len(FEATURES)))

        return each

    id_type = df.schema["id"].dataType.simpleString()
    return map_columns(df, work, f"id {id_type}, version long, " + ", ".join(f"{name} double" for name in FEATURES))


def entries(word: Column) -> Column:
    """What the list may hold of a word: itself and its beginnings."""
    starts = [F.when(F.length(word) > n, F.concat(F.substring(word, 1, n), F.lit("*"))) for n in BEGINNINGS]
    return F.array_compact(F.array(word, *starts))


def learn_words(labelled: DataFrame, *, most: int = 5000, least_uses: int = 4, least_share: float = 0.01) -> frozenset[str]:
    """Words and word beginnings that mark toxic texts, at most ``most`` of them.

    ``labelled`` has ``text`` and ``toxic``. An entry needs ``least_uses`` uses in
    toxic texts, and at least ``least_share`` times as many as there are such
    texts; uses after the same word count once, or copies of one text would
    bring in all its words. It also has to be in ten times as large a share of
    the toxic texts as of the others.
    """
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}]+"), "")
    counts = {row.toxic: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    n_toxic, n_clean = counts.get(1, 0), counts.get(0, 0)
    used = F.explode(F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))).alias("use")
    uses = (
        labelled.where("toxic = 1")
        .select(F.xxhash64("text").alias("id"), used)
        .where("use.word is not null")
        .select("id", "use.before", F.explode(entries(F.col("use.word"))).alias("entry"))
        .groupBy("entry")
        .agg(F.count_distinct("before").alias("uses"), F.count_distinct("id").alias("hits"))
        .where(F.col("uses") >= max(least_uses, least_share * n_toxic))
    )
    others = (
        labelled.where("toxic = 0")
        .select(F.explode(F.array_distinct(F.flatten(F.transform(F.array_distinct(words), entries)))).alias("entry"))
        .join(uses.select("entry"), "entry")
        .groupBy("entry")
        .agg(F.count(F.lit(1)).alias("misses"))
    )
    odds = (F.col("hits") / n_toxic) / ((F.coalesce("misses", F.lit(0)) + 0.5) / (n_clean + 1))
    found = uses.join(others, "entry", "left").where(odds >= 10).orderBy(F.desc("uses"), "entry").limit(most)
    return frozenset(row.entry for row in found.select("entry").collect())


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a third of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, *, sample_rows: int = 12_000, threshold: float = 0.7, trees: int = 20
) -> DataFrame:
    """Score every whole text: ``doc_id, version, held_out, score, predicted``.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, toxic``; other columns
    are ignored. The word list, the trees and the calibration learn from at most
    ``sample_rows`` labelled texts outside the held-out third, chosen by a hash
    of their ids; a third of the sample is set aside to calibrate. ``score`` lies
    between 0 and 1, ``predicted`` is 1 from ``threshold`` on. Null texts are
    scored as empty ones, null labels ignored. Without both kinds of labels
    there is nothing to learn, and every score is 0. If either part of a small
    sample lacks one kind, all of it serves both purposes.
    """
    rows = docs.select(F.col("doc_id").alias("id"), text_version(F.col("text")).alias("version"), F.coalesce("text", F.lit("")).alias("text"))
    sample = F.broadcast(  # at most sample_rows rows of two numbers
        labels.where("doc_id is not null and toxic in (0, 1)")
        .where(~held_out(F.col("doc_id")))
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_rows)
    )
    labelled = stored(rows.join(sample, "id").select("text", "toxic"), "toxicity-texts")
    kinds = {row.toxic for row in labelled.select("toxic").distinct().collect()}
    if len(kinds) < 2:
        return rows.select(F.col("id").alias("doc_id"), "version", held_out(F.col("id")).alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    features = stored(text_features(rows, learn_words(labelled)), "toxicity-features")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    known = stored(assembler.transform(features.join(sample, "id")).select("id", "features", F.col("toxic").cast("double").alias("label")), "toxicity-sample")
    aside = F.pmod(F.xxhash64(F.lit("calibration"), "id"), F.lit(3)) == 0
    split = known.select(aside.alias("aside"), "label").distinct().count() == 4
    learning, calibrating = (known.where(~aside), known.where(aside)) if split else (known, known)
    model = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, seed=1).fit(learning)
    raw = lambda df: model.transform(df).withColumn("raw", vector_to_array("probability")[1])
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(raw(calibrating).select("raw", "label"))
    scored = calibration.transform(raw(assembler.transform(features)).select("id", "version", "raw"))
    return scored.select(
        F.col("id").alias("doc_id"),
        "version",
        held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(documents(spark, data_dir), corpus_table(spark, data_dir, "labels")).drop("version")
