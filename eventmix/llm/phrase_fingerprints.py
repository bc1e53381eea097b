"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases, each gets a name made from its content, and
the names are cut into phrases again. Where a cut falls depends only on the few
symbols around it: deterministic coin tossing shrinks each symbol to a label
from a handful, neighbours keeping different ones, and phrases start where
labels peak. So equal passages get the same names inside, wherever they stand.
The fingerprint samples the names of the upper levels.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmix.llm.common import documents, map_columns, stored, text_version

# Samples taken from the names of each level; level 1 phrases hold some 3 bytes,
# each further level about 3 times as many.
SAMPLES = {2: 16, 3: 24, 4: 24}
TOSSES = 4  # enough to bring 64-bit names down to labels below 6
SLICE_BYTES = 1 << 22

ODD = np.uint64(0x9E3779B97F4A7C15)  # golden ratio, the usual odd multiplier for hashing
POWERS = np.multiply.accumulate(np.full(64, ODD))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes evenly."""
    values = (values ^ (values >> np.uint64(32))) * ODD
    values = (values ^ (values >> np.uint64(29))) * ODD
    return values ^ (values >> np.uint64(32))


def without_runs(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace repeats of a symbol by one name for symbol and number, so that neighbours differ."""
    first = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (text[1:] != text[:-1])]))
    count = np.diff(np.concatenate([first, [len(names)]]))
    kept = names[first]
    return np.where(count > 1, mixed(kept + count.astype(np.uint64) * ODD), kept), text[first]


def tossed(labels: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """One round of coin tossing: where a label first differs from the one before, and its bit there."""
    before = np.concatenate([labels[:1], labels[:-1]])
    before[opens] = ~labels[opens]
    differing, one = labels ^ before, labels.dtype.type(1)
    lowest = differing & (~differing + one)
    return (np.bitwise_count(lowest - one) << 1) | ((labels & lowest) != 0)


def phrases(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut the symbols of each text into phrases and name them; returns names and their texts."""
    names, text = without_runs(names, text)
    opens = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    labels = names
    for _ in range(TOSSES):
        labels = tossed(labels, opens)
    peak = np.zeros(len(labels), dtype=bool)
    peak[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    peak[opens[1:] - 1] = False  # the symbol after these belongs to another text
    peak[opens] = True
    start = np.flatnonzero(peak)
    place = np.arange(len(names)) - np.repeat(start, np.diff(np.concatenate([start, [len(names)]])))
    return mixed(np.add.reduceat(names * POWERS[place % 64], start)), text[start]


def fingerprints(texts: list[str | None]) -> list[str]:
    """The fingerprint of each text: four hexadecimal digits per sample, zeros where there is none."""
    out: list[str] = []
    data = [(text or "").encode() for text in texts]
    at = 0
    while at < len(data):  # some texts at a time, to bound memory
        end, size = at + 1, len(data[at])
        while end < len(data) and size + len(data[end]) <= SLICE_BYTES:
            size += len(data[end])
            end += 1
        some, at = data[at:end], end
        least = np.full((len(some), sum(SAMPLES.values())), np.iinfo(np.uint64).max, dtype=np.uint64)
        names = np.frombuffer(b"".join(some), dtype=np.uint8).astype(np.uint64)
        text = np.repeat(np.arange(len(some)), [len(d) for d in some])
        column = 0
        for level in range(1, max(SAMPLES) + 1) if len(names) else ():
            names, text = phrases(names, text)
            if level in SAMPLES:
                place = column + (names % np.uint64(SAMPLES[level])).astype(np.int64)
                np.minimum.at(least, (text, place), names >> np.uint64(8))
                column += SAMPLES[level]
        empty = least == np.iinfo(np.uint64).max
        samples = np.where(empty, 0, np.maximum(least & np.uint64(0xFFFF), np.uint64(1))).astype(">u2")
        out += [row.tobytes().hex() for row in samples]
    return out


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples among those that either fingerprint has; two empty ones are alike."""
    places = F.sequence(F.lit(1), F.length(a), F.lit(4))
    pairs = F.filter(
        F.transform(places, lambda i: F.struct(F.substring(a, i, 4).alias("a"), F.substring(b, i, 4).alias("b"))),
        lambda p: (p.a != "0000") | (p.b != "0000"),
    )
    equal = F.size(F.filter(pairs, lambda p: p.a == p.b))
    return F.when(F.size(pairs) == 0, 1.0).otherwise(equal / F.size(pairs))


def fingerprint_texts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each text column named in ``columns`` by its fingerprint under the name given there."""

    def each(rows: dict[str, list]) -> dict[str, list]:
        return {columns.get(name, name): fingerprints(values) if name in columns else values for name, values in rows.items()}

    fields = ((columns.get(f.name, f.name), "string" if f.name in columns else f.dataType.simpleString()) for f in df.schema)
    return map_columns(df, lambda: each, ", ".join(f"`{name}` {kind}" for name, kind in fields))


def with_next(rows: DataFrame) -> DataFrame:
    """Add ``next_id, next_version, next_text``: the row that follows by falling ``id``, the first after the last.

    ``rows`` has ``id, version, text``; equal ids follow each other by version,
    rows without an id come last. The ids are cut into ranges of equal size,
    each ordered by one task. The first row of a range is also sent to the end
    of the range before, where it is the last row's successor.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("key", F.coalesce("id", F.lit(-(1 << 63))))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.1 / ranges))) if ranges > 1 else []
    part = F.size(F.filter(F.array(*map(F.lit, cuts or [0.0])), lambda cut: cut >= F.col("key"))) if cuts else F.lit(0)
    rows = rows.withColumn("part", part)
    heads = sorted(rows.groupBy("part").agg(F.max("key")).collect())  # one row per range
    if not heads:
        return rows.select("id", "version", "text", *(F.col(c).alias(f"next_{c}") for c in ("id", "version", "text")))
    follows = F.create_map(*(F.lit(x) for (_, key), (before, _) in zip(heads, heads[-1:] + heads[:-1]) for x in (key, before)))
    places = F.array(F.struct("part", F.lit(0).alias("guest")))
    guest = F.array(F.struct(F.try_element_at(follows, F.col("key")).alias("part"), F.lit(1).alias("guest")))
    dealt = rows.withColumn("place", F.explode(F.when(F.map_contains_key(follows, F.col("key")), F.concat(places, guest)).otherwise(places)))
    order = Window.partitionBy("place.part").orderBy("place.guest", F.desc("key"), "version")
    return (
        dealt.select("id", "version", "text", "key", "place", *(F.lead(c).over(order).alias(f"next_{c}") for c in ("id", "version", "text")))
        .where("place.guest = 0")
        .drop("key", "place")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are.

    The edit replaces the last third of the characters by the beginning of the
    next document, by falling id. ``near_edited`` compares the document with its
    edited form, ``near_next`` with the next document. A null text counts as empty.
    """
    docs = documents(spark, data_dir)
    text = F.coalesce("text", F.lit(""))
    rows = with_next(docs.select(F.col("doc_id").alias("id"), text_version(F.col("text")).alias("version"), text.alias("text")))
    changed = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.length("text") - changed), F.col("next_text").substr(F.lit(1), changed))
    both = rows.select(
        "id", "version", "next_id", "next_version", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited")
    ).withColumn("edited_sha256", F.sha2("edited", 256))
    prints = stored(fingerprint_texts(both, {"text": "fingerprint", "edited": "edited_fingerprint"}), "fingerprints")
    following = prints.groupBy(F.col("id").alias("next_id"), F.col("version").alias("next_version")).agg(
        F.first("fingerprint").alias("next_fingerprint")
    )
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("next_id", "next_version")]
    return prints.alias("p").join(following.alias("f"), same, "left").select(
        F.col("id").alias("doc_id"),
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
