"""Removing passages that an earlier document has already.

Every run of ``width`` words has an anchor: the least hash of its short word
groups. Equal runs have equal anchors, so documents only need to be compared
where they share one. Neighbouring runs with the same anchor form a stretch.

1. Of the stretches that share an anchor, each different one goes to an index
   shard once, for the earliest document that has it (see ``fm_index``).
2. They stream past the index of their shard, and so does one later copy of
   each. The index tells how many words from each place on an earlier document
   has; from ``width`` words on, they are repeated.
3. An anchor with very many different stretches, as around a passage that
   countless documents quote, would overfill its shard. There the whole run
   serves as the anchor instead, which leaves one stretch to each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from eventmix.llm.common import documents, map_columns, stored, text_version
from eventmix.llm.fm_index import PassageIndex

ANCHOR_WORDS = 12
# Runs per stretch; words per shard; shards per task; different stretches of an
# anchor from which on it is too common for one shard. An index takes about 250
# bytes a word, and an anchor just below the limit brings about as many words as
# a shard is meant to have, so a task needs little over 100 MB.
LONGEST_STRETCH, SHARD_WORDS, TASK_SHARDS, COMMON_ANCHOR = 64, 1 << 18, 32, 2048

ODD = np.uint64(0x9E3779B97F4A7C15)  # golden ratio, the usual odd multiplier for hashing


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def anchors(words: np.ndarray, width: int) -> np.ndarray:
    """The least hash of any ``ANCHOR_WORDS`` consecutive words within each run of ``width`` words."""
    size = min(ANCHOR_WORDS, width)
    n = len(words) - size + 1
    hashes = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        hashes = hashes * ODD + words[i : i + n]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * ODD
    least, covered, left = hashes, 1, width - size + 1
    while covered < left:
        step = min(covered, left - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least


def stretches(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first word and number of words of each stretch of a document."""
    anchor = anchors(words, width)
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    runs = np.diff(np.concatenate([start, [len(anchor)]]))
    parts = -(-runs // LONGEST_STRETCH)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(start, parts) + part * LONGEST_STRETCH
    count = np.minimum(LONGEST_STRETCH, np.repeat(start + runs, parts) - first)
    return anchor[first], first, count + width - 1


def all_stretches(rows: DataFrame, width: int) -> DataFrame:
    """``anchor, content, id, version, start, n_words`` of every stretch of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in range(5)]
            for row, text in enumerate(batch["text"]):
                words = (text.as_py() or "").encode().split()
                if len(words) < width:
                    continue
                hashes = word_hashes(words)
                anchor, start, count = stretches(hashes, width)
                data = hashes.tobytes()
                content = [xxh3_64_intdigest(data[8 * s : 8 * (s + n)]) for s, n in zip(start.tolist(), count.tolist())]
                new = anchor, np.array(content, dtype=np.uint64), np.full(len(start), row), start, count
                for column, values in zip(columns, new):
                    column.append(values)
            if columns[0]:
                anchor, content, row, start, count = map(np.concatenate, columns)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor.view(np.int64)),
                        pa.array(content.view(np.int64)),
                        batch["id"].take(pa.array(row)),
                        batch["version"].take(pa.array(row)),
                        pa.array(start, pa.int32()),
                        pa.array(count, pa.int32()),
                    ],
                    ["anchor", "content", "id", "version", "start", "n_words"],
                )

    return rows.mapInArrow(run, "anchor long, content long, id long, version long, start int, n_words int")


def cut_texts(rows: DataFrame, wanted: DataFrame, cut: Callable[[bytes, dict], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``cut`` to every row of ``wanted`` and the words of the document it names by ``id, version``.

    The words come as hashes of 8 bytes each.
    """
    fields = [c for c in wanted.columns if c not in ("id", "version")]
    per_document = wanted.groupBy("id", "version").agg(F.collect_set(F.struct(*fields)).alias("wanted"))

    def work() -> Callable[[dict[str, list]], dict[str, list]]:
        def each(columns: dict[str, list]) -> dict[str, list]:
            out: dict[str, list] = {name: [] for name in names}
            for i, version, text, wanted in zip(*(columns[c] for c in ("id", "version", "text", "wanted"))):
                data = word_hashes(text.encode().split()).tobytes()
                for want in wanted:
                    for piece in cut(data, want | {"id": i, "version": version}):
                        for name in names:
                            out[name].append(piece[name])
            return out

        return each

    names = [field.split()[0] for field in schema.split(", ")]
    return map_columns(rows.join(per_document, ["id", "version"]).select("id", "version", "text", "wanted"), work, schema)


def single_runs(rows: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Each run of the wanted stretches by itself, with the hash of its words as ``anchor`` and ``content``."""

    def cut(data: bytes, want: dict) -> Iterator[dict]:
        for start in range(want["start"], want["start"] + want["n_words"] - width + 1):
            name = xxh3_64_intdigest(data[8 * start : 8 * (start + width)])
            name -= (name >> 63) << 64
            yield want | {"anchor": name, "content": name, "start": start, "n_words": width}

    schema = "anchor long, content long, id long, version long, start int, n_words int"
    return cut_texts(rows, wanted.select("id", "version", "start", "n_words"), cut, schema)


def with_words(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted stretches with their words: ``anchor, content, id, later, searched, words``."""

    def cut(data: bytes, want: dict) -> Iterator[dict]:
        yield want | {"words": data[8 * want["start"] : 8 * (want["start"] + want["n_words"])]}

    return cut_texts(rows, wanted, cut, "anchor long, content long, id long, later boolean, searched boolean, words binary")


def searched(shards: DataFrame, width: int) -> DataFrame:
    """Index the first copies of each shard's stretches and stream the others, and those wanted, past them.

    Returns the repeated parts: ``anchor, content, later, offset, part_words``.
    """

    def sequences(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = table["words"].to_pylist()
        return np.frombuffer(b"".join(words), dtype=np.uint64), np.array([len(w) // 8 for w in words]), table["id"].to_numpy()

    def search(table: pa.Table) -> pa.Table:
        index = PassageIndex(*sequences(table.filter(pc.invert(table["later"]))))
        asked = table.filter(table["searched"]).combine_chunks()
        words, lengths, owners = sequences(asked)
        found = index.matching_lengths(words, lengths, owners) >= width
        # Neighbouring places where a repeated run starts become one part.
        first = np.cumsum(lengths) - lengths
        edge = np.zeros(len(found) + 1, dtype=bool)
        edge[first] = True
        opens = np.flatnonzero(found & (edge[:-1] | ~np.concatenate([[False], found[:-1]])))
        closes = np.flatnonzero(found & (edge[1:] | ~np.concatenate([found[1:], [False]])))
        row = np.searchsorted(first, opens, side="right") - 1
        return pa.table(
            {name: asked[name].take(pa.array(row)) for name in ("anchor", "content", "later")}
            | {"offset": pa.array(opens - first[row], pa.int32()), "part_words": pa.array(closes - opens + width, pa.int32())}
        )

    return shards.groupBy("shard").applyInArrow(
        search, "anchor long, content long, later boolean, offset int, part_words int"
    )


def shared_stretches(found: DataFrame) -> DataFrame:
    """The stretches whose anchor several documents have.

    Adds ``later`` (an earlier document has the same content), ``searched``
    (an earlier document has the anchor) and ``contents`` (of the anchor).
    """
    anchors = found.groupBy("anchor").agg(F.min("id").alias("least"), F.max("id").alias("greatest"))
    shared = stored(found.join(anchors.where("least < greatest").drop("greatest"), "anchor"), "shared-anchors")
    contents = shared.groupBy("anchor", "content").agg(F.min("id").alias("first"))
    numbers = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents"))
    return shared.join(contents.join(numbers, "anchor"), ["anchor", "content"]).select(
        *found.columns, (F.col("id") > F.col("first")).alias("later"), (F.col("id") > F.col("least")).alias("searched"), "contents"
    )


def repeated_parts(rows: DataFrame, width: int) -> DataFrame:
    """Parts of documents that an earlier document holds too: ``id, version, start, n_words``."""
    named = rows.where("id is not null and text is not null")
    marked = stored(shared_stretches(stored(all_stretches(named, width), "stretches")), "shared-stretches")
    common = marked.where(F.col("contents") > COMMON_ANCHOR)
    if not common.isEmpty():
        runs = stored(single_runs(named, common, width), "runs")
        marked = stored(marked.where(F.col("contents") <= COMMON_ANCHOR).unionByName(shared_stretches(runs)), "shared-stretches")
    # One copy stands for all that are as early or as late.
    place = F.struct("id", "version", "start", "n_words", "searched")
    copies = marked.groupBy("anchor", "content", "later").agg(F.min(place).alias("place")).select("anchor", "content", "later", "place.*")
    copies = stored(copies, "copies")
    shards = max(1, -(-(copies.agg(F.sum("n_words")).first()[0] or 0) // SHARD_WORDS))
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), shards // TASK_SHARDS)
    words = with_words(named, copies).withColumn("shard", F.pmod("anchor", F.lit(shards))).repartition(tasks, "shard")
    return marked.join(searched(words, width), ["anchor", "content", "later"]).select(
        "id", "version", (F.col("start") + F.col("offset")).alias("start"), F.col("part_words").alias("n_words")
    )


def remove_repeats(df: DataFrame, *, width: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by ``width`` consecutive words that a document with a smaller id has too.

    Words are separated by ASCII white space and compared unchanged. Returns a
    row per input row: ``<id_col>, version, n_words, n_removed, kept_text``,
    the kept words joined by one blank. Passages are judged on the input, not
    on what other removals leave. A null text has no words. Rows without an id
    lose nothing and are no source for others. Rows that repeat an id are not
    earlier than each other.
    """
    rows = df.select(
        F.col(id_col).cast("long").alias("id"), text_version(F.col(text_col)).alias("version"), F.col(text_col).alias("text")
    )
    parts = repeated_parts(rows, width).groupBy("id", "version").agg(
        F.collect_set(F.struct("start", "n_words")).alias("parts")
    )
    schema = "id long, version long, n_words long, n_removed long, kept_text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, parts in zip(batch["text"], batch["parts"]):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if parts.is_valid:
                    kept, end = [], 0
                    for start, stop in sorted((p["start"], p["start"] + p["n_words"]) for p in parts.as_py()):
                        kept += words[end:start]
                        end = max(end, stop)
                    words = kept + words[end:]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["version"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                ["id", "version", "n_words", "n_removed", "kept_text"],
            )

    joined = rows.join(parts, ["id", "version"], "left").select("id", "version", "text", "parts")
    return joined.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of what remains."""
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
