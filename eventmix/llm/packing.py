"""Packing tokenised documents, in order, into training sequences of bounded length."""

from __future__ import annotations

import os
import re
import struct
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.llm.common import REMEMBERED_WORDS, documents, tokenizer_file

# Tokens of padding that are accepted rather than cutting a document at the end
# of a sentence, or anywhere else.
SENTENCE_CUT, FREE_CUT = 8, 48
# Where no sentence ends for so many tokens, a cut becomes possible anyway.
LONGEST_UNCUT = 32
# A run of English letters with signs after it, which most runs are.
PLAIN_RUN = re.compile(rb"([A-Za-z]+)([.,;:!?]*)").fullmatch
# Tokens that are packed at a time; what a task holds does not grow beyond
# these and one document.
BLOCK = 1 << 20


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that drops white space.

    Such a tokenizer treats the runs between white space independently, so the
    library encodes each distinct run once and its ids are remembered.
    """

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        vocabulary = self.tokenizer.get_vocab()
        self.ends_sentence = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_sentence[[i for token, i in vocabulary.items() if re.search(r"[.!?][\"')]*(</w>)?$", token)]] = True
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {}
        # Whether the tokenizer treats words and the signs after them as assumed for plain runs.
        plain = self.part(b"probe") + self.part(b".,")
        self.has_plain = plain == self.library([b"Probe.,"])[0] == self.library([b"pRobe.,"])[0]

    def library(self, runs: list[bytes]) -> list[bytes]:
        coded = self.tokenizer.encode_batch_fast([run.decode() for run in runs], add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (x.ids for x in coded)]

    def part(self, part: bytes) -> bytes:
        """The ids of a lower-case word or of a group of signs, without the library's text clean-up."""
        if (ids := self.parts.get(part)) is None:
            found = [token.id for token in self.tokenizer.model.tokenize(part.decode())]
            ids = self.parts[part] = struct.pack(f"<{len(found)}I", *found)
        return ids

    def learn(self, runs: set[bytes]) -> None:
        """Remember the ids of new runs. Plain ones share the ids of their word and their signs."""
        others = []
        for run in runs:
            if self.has_plain and (match := PLAIN_RUN(run)):
                word, signs = match.groups()
                self.known[run] = self.part(word.lower()) + (self.part(signs) if signs else b"")
            else:
                others.append(run)
        if others:
            self.known.update(zip(others, self.library(others)))

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """The ids of each text as unsigned 32-bit little-endian numbers."""
        known = self.known
        for some in batched(texts, 500):
            runs = [(text or "").encode().split() for text in some]
            self.learn(set().union(*runs).difference(known))
            for own in runs:
                yield b"".join(map(known.__getitem__, own))
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                self.parts.clear()


@lru_cache(maxsize=1)
def word_tokenizer(definition: bytes) -> WordTokenizer:
    """The tokenizer of a definition, kept by a Python worker from task to task."""
    return WordTokenizer(definition)


def best_cuts(places: np.ndarray, penalties: np.ndarray, size: int) -> np.ndarray:
    """Choose where sequences end so that padding plus cut penalties are least.

    ``places`` are the possible cuts in rising order, from 0 to the end of the
    stream and never more than ``size`` apart. A sequence from cut i to cut j
    costs ``size - (places[j] - places[i]) + penalties[j]``, so the best i for
    each j is the least of ``cost[i] + places[i]`` in a sliding window, which a
    monotone queue gives in constant time. Returns the chosen ends.
    """
    at, penalty = places.tolist(), penalties.tolist()
    came_from = [0] * len(at)
    queue = deque([(0, 0, 0)])  # value, place, index; values rise from left to right
    for j in range(1, len(at)):
        place = at[j]
        while queue[0][1] < place - size:
            queue.popleft()
        least, _, came_from[j] = queue[0]
        value = least + size + penalty[j]  # the cost of j plus its place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, j))
    ends, j = [], len(at) - 1
    while j:
        ends.append(at[j])
        j = came_from[j]
    return np.array(ends[::-1], dtype=np.int64)


def possible_cuts(ids: np.ndarray, document_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, with the penalty of each."""
    penalties = np.full(len(ids) + 1, -1, dtype=np.int32)
    penalties[1:][ends_sentence[ids]] = SENTENCE_CUT
    penalties[document_ends] = 0
    penalties[0] = 0
    places = np.flatnonzero(penalties >= 0)
    gaps = np.flatnonzero(np.diff(places) > LONGEST_UNCUT)
    for start, stop in zip(places[gaps], places[gaps + 1]):
        penalties[start + LONGEST_UNCUT : stop : LONGEST_UNCUT] = FREE_CUT
    places = np.flatnonzero(penalties >= 0)
    return places, penalties[places]


def split_rest(start: int, end: int, size: int) -> list[int]:
    """Ends that cut a last, short sequence into powers of two where that costs less than padding it."""
    parts = [1 << k for k in range(size.bit_length()) if (end - start) >> k & 1][::-1]
    if (len(parts) - 1) * FREE_CUT >= size - (end - start):
        return [end]
    return (start + np.cumsum(parts)).tolist()


def pack_documents(
    df: DataFrame,
    definition: bytes,
    *,
    size: int = 4096,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut the token stream of the documents into sequences of at most ``size`` tokens.

    Each task packs the documents of its part of the input in their order, so
    nothing is shuffled. Every document is followed by ``end_id``; a null or
    empty text is that one token. Sequences end where documents or sentences
    do, at the least cost of padding and cut documents; only the last sequence
    of a task may be much shorter, and is cut into powers of two if that saves
    padding.

    Returns a row per piece of a document: ``<id_col>, start, length,
    doc_tokens, sequence_id, offset, tokens``. ``tokens`` holds the ids as
    unsigned 32-bit little-endian numbers, ``start`` the document's ids before
    the piece, ``offset`` the place in the sequence. Repeated rows and null ids
    are packed like others. Give it a stored table: the sequence numbers follow
    the partitions, which a repeated task has to find unchanged.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    id_type = df.schema[id_col].dataType.simpleString()
    schema = (
        f"id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
    )
    fields = to_arrow_schema(_parse_datatype_string(schema))
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []  # id, ids already packed, ids in all, ids to pack
        held = 0

        def pack(last: bool) -> pa.RecordBatch:
            nonlocal waiting, held, sequence
            data = b"".join(w[3] for w in waiting)
            ids = np.frombuffer(data, dtype="<u4")
            starts = np.cumsum([0] + [len(w[3]) // 4 for w in waiting])
            ends = best_cuts(*possible_cuts(ids, starts[1:], tokenizer.ends_sentence), size)
            if last:
                before = int(ends[-2]) if len(ends) > 1 else 0
                ends = np.concatenate([ends[:-1], split_rest(before, int(ends[-1]), size)])
            else:
                ends = ends[:-1]  # the last one may still get longer
            borders = np.union1d(starts[starts < ends[-1]], np.concatenate([[0], ends]))
            a, b = borders[:-1], borders[1:]
            document = np.searchsorted(starts, a, side="right") - 1
            place = np.searchsorted(ends, a, side="right")
            done = [waiting[i] for i in document]
            columns = {
                "id": [w[0] for w in done],
                "start": [w[1] + int(x) for w, x in zip(done, a - starts[document])],
                "length": b - a,
                "doc_tokens": [w[2] for w in done],
                "sequence_id": sequence + place,
                "offset": a - np.concatenate([[0], ends])[place],
                "tokens": [data[4 * x : 4 * y] for x, y in zip(a.tolist(), b.tolist())],
            }
            sequence += len(ends)
            packed = int(ends[-1])
            keep = int(np.searchsorted(starts, packed, side="right")) - 1
            rest = waiting[keep:]
            if rest:
                i, skipped, total, left = rest[0]
                cut = packed - int(starts[keep])
                rest[0] = (i, skipped + cut, total, left[4 * cut :])
            waiting, held = rest, len(ids) - packed
            return pa.RecordBatch.from_pydict(columns, schema=fields)

        for batch in batches:
            for i, tokens in zip(batch["id"].to_pylist(), tokenizer.encode(batch["text"].to_pylist())):
                tokens += end
                waiting.append((i, 0, len(tokens) // 4, tokens))
                held += len(tokens) // 4
                if held >= BLOCK:
                    yield pack(last=False)
        if waiting:
            yield pack(last=True)

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def packed_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None, tokenizer_name: str = "word_bpe_49k.json"
) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    return placed(pack_documents(documents(spark, data_dir), tokenizer_file(tokenizer_name, tokenizer_dir)))


def placed(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 of their ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
