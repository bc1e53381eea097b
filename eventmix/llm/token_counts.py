"""Token counts of whole texts by byte-pair merging, without producing token ids."""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.llm.common import REMEMBERED_WORDS, documents, map_columns, tokenizer_file
from eventmix.llm.pair_merging import merge_pairs

SPACE = "▁"  # stands for a blank inside pieces


class PieceCounter:
    """Counts the pieces a byte-pair SentencePiece model cuts a text into.

    The count of a word is its number of characters less the number of merges;
    a character outside the vocabulary counts once per UTF-8 byte. Pieces hold
    blanks only at their start, so words are independent of each other and
    their counts are remembered.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        self.ranks = {
            pieces.id_to_piece(i): -pieces.get_score(i)
            for i in range(pieces.get_piece_size())
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))
        }
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ranks):
            raise ValueError("the vocabulary has pieces that reach over several words")
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        symbols: list[str | None] = list(word)
        count = len(symbols) - merge_pairs(symbols, self.ranks)
        return count + sum(len(s.encode()) - 1 for s in symbols if s is not None and s not in self.ranks)

    def text(self, text: str | None) -> int:
        if not text:
            return 0
        words, known = self.words.findall(SPACE + text.replace(" ", SPACE)), self.known
        for word in set(words).difference(known):
            known[word] = self.word(word)
        total = sum(map(known.__getitem__, words))
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        return total


@lru_cache(maxsize=1)
def piece_counter(model: bytes) -> PieceCounter:
    """The counter of a model, kept by a Python worker from task to task."""
    return PieceCounter(model)


def count_tokens(df: DataFrame, model: bytes, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text: ``<id_col>, n_bytes, n_tokens``.

    ``model`` is the content of a SentencePiece model file. No begin, end or
    padding tokens are counted and nothing is cut off. A null text counts as
    empty: 0 bytes, 0 tokens. Every input row gives one output row, repeated
    and null ids included; other columns are ignored.
    """

    def work():
        counter = piece_counter(model)
        return lambda c: {"id": c["id"], "n_bytes": c["n_bytes"], "n_tokens": [counter.text(t) for t in c["text"]]}

    id_type = df.schema[id_col].dataType.simpleString()
    rows = df.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    return map_columns(rows, work, f"id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
    model_name: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    counts = count_tokens(documents(spark, data_dir), tokenizer_file(model_name, tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
