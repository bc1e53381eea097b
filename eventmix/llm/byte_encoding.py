"""Byte-level BPE encoding and decoding with a two-tier lookup of pre-tokens."""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from eventmix.llm.common import REMEMBERED_WORDS, documents, tokenizer_file
from eventmix.llm.pair_merging import merge_pairs

# How texts are split before merging: contractions, then words, numbers and
# other signs with one leading blank, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PerfectHash:
    """A minimal perfect hash: each of ``n`` keys has its own place from 0 to ``n`` - 1.

    Keys fall into small buckets; each bucket, largest first, gets the first
    shift that moves all its keys to free places. Buckets of one key take the
    places left over directly. Other keys land on some place too, so the key
    found there has to be compared.
    """

    def __init__(self, keys: Sequence[bytes], bucket_size: int = 2):
        self.size, self.buckets = len(keys), max(1, len(keys) // bucket_size)
        self.shifts = [0] * self.buckets
        by_bucket: dict[int, list[int]] = {}
        for h in map(xxh3_64_intdigest, keys):
            by_bucket.setdefault(h % self.buckets, []).append(h)
        free = [True] * self.size
        queue = sorted(by_bucket.items(), key=lambda item: -len(item[1]))
        singles = [item for item in queue if len(item[1]) == 1]
        for bucket, hashes in queue[: len(queue) - len(singles)]:
            shift = 1
            while True:
                places = {self._moved(h, shift) for h in hashes}
                if len(places) == len(hashes) and all(free[p] for p in places):
                    break
                shift += 1
            self.shifts[bucket] = shift
            for p in places:
                free[p] = False
        left = (p for p in range(self.size) if free[p])
        for (bucket, _), place in zip(singles, left):
            self.shifts[bucket] = -place

    def _moved(self, h: int, shift: int) -> int:
        return ((h >> 20) + shift * ((h >> 42) | 1) + shift * shift) % self.size

    def place(self, key: bytes) -> int:
        h = xxh3_64_intdigest(key)
        shift = self.shifts[h % self.buckets]
        return self._moved(h, shift) if shift > 0 else -shift


class ByteEncoder:
    """Turns texts into token ids by a table of byte sequences and their ranks.

    Ids are handled as packed 32-bit numbers, so a text's ids are one string of bytes.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.places = PerfectHash(list(ranks))
        self.table: list[tuple[bytes, bytes]] = [(b"", b"")] * len(ranks)
        for token, rank in ranks.items():
            self.table[self.places.place(token)] = (token, struct.pack("<i", rank))
        self.known: dict[str, bytes] = {}

    def pre_token(self, word: str) -> bytes:
        """Ids of one pre-token: a single lookup if it is a token itself, else by merging its bytes."""
        data = word.encode()
        token, ids = self.table[self.places.place(data)]
        if token == data:
            return ids
        symbols: list[bytes | None] = [data[i : i + 1] for i in range(len(data))]
        merge_pairs(symbols, self.ranks)
        ids = [self.ranks[s] for s in symbols if s is not None]
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str | None) -> bytes:
        words, known = self.split(text or ""), self.known
        for word in set(words).difference(known):
            known[word] = self.pre_token(word)
        ids = b"".join(map(known.__getitem__, words))
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        return ids


@lru_cache(maxsize=1)
def byte_encoder(rank_file: bytes) -> ByteEncoder:
    """The encoder of a rank file, kept by a Python worker from task to task."""
    return ByteEncoder(read_ranks(rank_file))


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Parse a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def encode_texts(df: DataFrame, rank_file: bytes, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``<id_col>, ids``.

    Each match of the split pattern is encoded on its own, and strings that
    look like special tokens are ordinary text. A null or empty text gives an
    empty list. Every input row gives one output row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(rank_file)
        for batch in batches:
            coded = [encoder.encode(text.as_py()) for text in batch["text"]]
            ends = np.cumsum([0, *map(len, coded)]) // 4
            ids = np.frombuffer(b"".join(coded), dtype="<i4")
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch["id"], lists], ["id", "ids"])

    id_type = df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(df: DataFrame, rank_file: bytes, *, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that each list of token ids stands for; a null list gives null.

    A list with a null or an id that no token has is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: data for data, rank in read_ranks(rank_file).items()}
        tokens = pa.array([token.get(i) for i in range(max(token) + 1)], pa.binary())
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, joined(tokens, batch[ids_col])], [*batch.schema.names, to])

    rest = df.drop(to)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(run, f"{fields}, `{to}` binary")


def joined(tokens: pa.BinaryArray, ids: pa.ListArray) -> pa.BinaryArray:
    """For each list of ids, the tokens at these places as one string of bytes."""
    found = tokens.take(ids.flatten())
    if found.null_count:
        raise ValueError("token ids outside the vocabulary")
    token_ends = np.concatenate([[0], np.cumsum(pc.binary_length(found), dtype=np.int64)])
    list_ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0), dtype=np.int64)])
    ends = pa.py_buffer(token_ends[list_ends].astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ids), [ids.is_valid().buffers()[1], ends, found.buffers()[2]])


def document_encodings(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None, rank_name: str = "byte_bpe_50k.tiktoken"
) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and the bytes."""
    ranks = tokenizer_file(rank_name, tokenizer_dir)
    coded = decode_ids(encode_texts(documents(spark, data_dir), ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
