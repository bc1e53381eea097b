"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most 2r bits have a common variant within r
bits of each. So every fingerprint offers all its variants within half the
radius, variants are brought together by a shuffle, and fingerprints that meet
at a variant are linked.

Variants are dealt out by their leading bits. A fingerprint is sent once to each
cell that holds any of its variants, and the cell lists those variants itself;
this moves a few dozen values per fingerprint rather than thousands.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventmix.llm.common import documents, map_columns, stored, text_version
from eventmix.llm.components import connected_components, join_labels

BITS = 64
SEED = 42
# Fingerprints a cell is meant to hold, and variants a task lists at a time.
CELL_ROWS = 8000
VARIANTS = 1 << 20


def fingerprint(text: str | None, words: int = 4) -> int:
    """The SimHash of a text as a signed 64-bit number.

    Shingles are ``words`` consecutive words in lower case (A-Z only), repeats
    included. A shorter text is one shingle, a text without words gives 0. A
    bit is 1 if it is 1 in more than half of the shingles' XXH64 hashes.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    count = max(1, len(parts) - words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, 1 << 14):
        some = parts[start : min(start + (1 << 14), count) + words - 1]
        shingles = map(b" ".join, zip(*(some[i:] for i in range(min(words, len(parts))))))
        hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > count, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(df: DataFrame, *, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """SimHash of every whole text: ``<id_col>, version, simhash``.

    A null text counts as empty. Every row gives one row; ``version`` tells
    apart repeated ids with different texts. Other columns are ignored.
    """

    def work():
        return lambda c: {"id": c["id"], "version": c["version"], "simhash": [fingerprint(t, words) for t in c["text"]]}

    id_type = df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col).alias("id"), text_version(F.col(text_col)).alias("version"), F.col(text_col).alias("text"))
    return map_columns(rows, work, f"id {id_type}, version long, simhash long").withColumnRenamed("id", id_col)


def flips(bits: int, most: int) -> np.ndarray:
    """All masks with up to ``most`` of the lowest ``bits`` bits set."""
    masks = [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(range(bits), n)]
    return np.array(masks, dtype=np.uint64)


def meetings(values: np.ndarray, spent: np.ndarray, free: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in ``values`` that meet at a variant within one cell.

    The leading bits of ``values`` are already those of the cell, at the price
    of ``spent`` flips; up to ``radius`` in all may be made, the rest of them
    in the lowest ``free`` bits. A cell with too many variants to list at once
    is halved by the next bit. Each variant ties those that reach it to the
    first of them, which is enough to connect them all.
    """
    masks = [flips(free, radius - n) for n in range(radius + 1)] if len(values) * 2 <= VARIANTS else None
    size = sum(int((spent == n).sum()) * len(m) for n, m in enumerate(masks)) if masks else VARIANTS + 1
    if size > VARIANTS and free > 1:
        bit = np.uint64(1 << (free - 1))
        for side in (np.uint64(0), bit):
            price = spent + ((values & bit) != side)
            near = np.flatnonzero(price <= radius)
            if len(near) > 1:
                moved = (values[near] & ~bit) | side
                for a, b in meetings(moved, price[near], free - 1, radius):
                    yield near[a], near[b]
        return
    variants, owners = [], []
    for n, mask in enumerate(masks or [flips(free, radius - n) for n in range(radius + 1)]):
        own = np.flatnonzero(spent == n)
        variants.append((values[own][:, None] ^ mask).ravel())
        owners.append(np.repeat(own, len(mask)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant)
    variant, owner = variant[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], variant[1:] != variant[:-1]]))
    sizes = np.diff(np.concatenate([first, [len(variant)]]))
    shared = sizes > 1
    yield np.repeat(owner[first[shared]], sizes[shared]), owner[np.repeat(shared, sizes)]


def links(prints: DataFrame, *, distance: int = 4) -> DataFrame:
    """Links that connect all fingerprints at most ``distance`` bits apart: ``src, dst``.

    ``prints`` has distinct, non-null values in ``simhash``. Fingerprints that
    differ in up to ``distance`` bits end up connected, and every link joins two
    that do. Within a cell only one link per fingerprint is kept, however many
    of them lie close together.
    """
    radius = (distance + 1) // 2
    lead = min(20, max(4, int(np.ceil(np.log2(max(1, prints.count()) / CELL_ROWS + 1)))))
    shift = BITS - lead
    masks = [int(m) for m in flips(lead, radius)]
    cells = prints.select(
        "simhash",
        F.explode(F.transform(F.array(*map(F.lit, masks)), lambda m: F.shiftrightunsigned("simhash", shift).bitwiseXOR(m))).alias("cell"),
    )

    def meet(table: pa.Table) -> pa.Table:
        prints = table["simhash"].to_numpy().view(np.uint64)
        cell = np.uint64(table["cell"][0].as_py())
        spent = np.bitwise_count((prints >> np.uint64(shift)) ^ cell).astype(np.int64)
        inside = (prints & np.uint64((1 << shift) - 1)) | (cell << np.uint64(shift))
        labels = np.arange(len(prints))
        src, dst = [labels[:0]], [labels[:0]]
        for a, b in meetings(inside, spent, shift, radius):
            near = np.bitwise_count(prints[a] ^ prints[b]) <= distance
            a, b = a[near], b[near]
            apart = labels[a] != labels[b]
            src.append(a[apart])
            dst.append(b[apart])
            labels = join_labels(labels, a, b)
        a, b = np.concatenate(src), np.concatenate(dst)
        return pa.table({"src": prints[a].view(np.int64), "dst": prints[b].view(np.int64)})

    return cells.groupBy("cell").applyInArrow(meet, "src long, dst long")


def near_duplicates(
    df: DataFrame, *, words: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group texts whose SimHashes are linked by steps of at most ``distance`` bits.

    Returns a row per input row: ``<id_col>, version, simhash, component_id``,
    the last being the smallest id of the group. Rows without an id get a group
    like others but never name one; a group of such rows only has null.
    """
    prints = stored(fingerprints(df, words=words, id_col=id_col, text_col=text_col), "simhashes")
    distinct = prints.groupBy("simhash").agg(F.min(id_col).alias("_first"))
    groups = connected_components(links(distinct.select("simhash"), distance=distance))
    rooted = distinct.join(groups.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "_root", F.coalesce("component", "simhash")
    )
    names = rooted.groupBy("_root").agg(F.min("_first").alias("component_id"))
    named = rooted.join(names, "_root").select("simhash", "component_id")
    return prints.join(named, "simhash").select(id_col, "version", "simhash", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash and near-duplicate group of every document."""
    return near_duplicates(documents(spark, data_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )
