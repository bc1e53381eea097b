"""Benchmark decontamination: find and remove passages that documents share with test items.

Every item is cut into windows of consecutive words. The distinct windows form
a hash table that is broadcast; all windows of the documents are looked up in
it, and a hit counts only if the words themselves are equal. Everything runs as
Spark expressions on the JVM.

A word is a run of digits, letters a-z (A-Z count as lower case) and characters
beyond ASCII. Items shorter than a window are looked for as a whole.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmix.llm.common import documents, stored, text_version
from eventmix.sources.tables import read_table

WINDOW = 10
# Windows of items that are broadcast at a time. More of them are looked up in
# several passes over the documents, each with its own share.
BROADCAST_BYTES = 64 << 20

_GAPS = "".join(c for c in map(chr, range(128)) if c not in digits + ascii_lowercase + ascii_uppercase)
# A word with all that stands between it and the word before.
_WORD_IN_TEXT = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in lower case; none for a null text."""
    plain = F.translate(text, ascii_uppercase + _GAPS, ascii_lowercase + " " * len(_GAPS))
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), " +"), "")


def item_windows(items: DataFrame, window: int, item_col: str, text_col: str) -> DataFrame:
    """Distinct windows of the items: ``gram, items, code`` (words, ids of the items, hash of the words)."""
    worded = items.select(F.col(item_col).alias("item"), words_of(F.col(text_col)).alias("words")).where("size(words) > 0")
    last = F.greatest(F.size("words") - window + 1, F.lit(1))
    grams = worded.select("item", "words", F.explode(F.sequence(F.lit(1), last)).alias("start")).select(
        "item", F.slice("words", F.col("start"), F.lit(window)).alias("gram")
    )
    return grams.groupBy("gram").agg(F.collect_set("item").alias("items")).withColumn("code", F.xxhash64("gram"))


def window_codes(length: int) -> Column:
    """A hash of the ``length`` words (fewer at the end) from each word of ``words`` on."""
    return F.transform(F.sequence(F.lit(1), F.col("n_words")), lambda i: F.xxhash64(F.slice("words", i, F.lit(length))))


def _joined(spans: Column) -> Column:
    """Sorted stretches ``(start, stop)`` with those that touch or overlap made one."""
    none = F.array().cast("array<struct<start:int,stop:int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        grown = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        before = F.slice(done, F.lit(1), F.size(done) - 1)
        apart = (F.size(done) == 0) | (last["stop"] < span["start"])
        return F.when(apart, F.concat(done, F.array(span))).otherwise(F.concat(before, F.array(grown)))

    return F.aggregate(F.array_sort(spans), none, add)


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Where documents hold windows of ``window`` consecutive words of an item.

    Returns a row per input row: ``<id_col>, version, n_words, spans, items``.
    ``spans`` are the stretches of words found, as ``(start, stop)`` from 0 with
    ``stop`` excluded, apart from each other and in order; ``items`` are the
    distinct ids of the items concerned. Null and wordless texts have no words.
    ``version`` tells apart repeated ids with different texts; rows that repeat
    both give as many equal rows. Items without an id are found but not named.
    Other columns of both tables are ignored.
    """
    grams = stored(item_windows(items, window, item_col, item_text_col), "item-windows")
    size = F.sum(F.aggregate("gram", F.lit(64).cast("long"), lambda n, w: n + 24 + F.octet_length(w)) + 16 * F.size("items"))
    found = grams.agg(size.alias("bytes"), F.sort_array(F.collect_set(F.size("gram"))).alias("lengths")).first()
    lengths, passes = found["lengths"] or [window], max(1, -(-(found["bytes"] or 0) // BROADCAST_BYTES))

    worded = docs.select(
        F.col(id_col).alias("id"), text_version(F.col(text_col)).alias("version"), words_of(F.col(text_col)).alias("words")
    ).withColumn("n_words", F.size("words"))
    # One code per word and length, for the window that starts there. Windows cut
    # short by the end of the text can only equal an item that is as short.
    codes = [window_codes(n) for n in lengths]
    coded = worded.withColumn("codes", F.when(F.col("n_words") > 0, F.concat(*codes)))
    places = coded.select("id", "version", "words", "n_words", F.posexplode_outer("codes").alias("place", "at"))
    start = F.col("place") % F.col("n_words")
    same = (F.col("at") == F.col("code")) & (F.slice("words", start + 1, F.size("gram")) == F.col("gram"))
    first = F.coalesce(F.col("place") == 0, F.lit(True))

    def look_up(number: int) -> DataFrame:
        share = grams.where(F.pmod("code", F.lit(passes)) == number) if passes > 1 else grams
        row = first if number == 0 else F.lit(False)
        return (
            places.join(F.broadcast(share), same, "left")
            .where(F.col("gram").isNotNull() | row)
            .select(
                "id",
                "version",
                "n_words",
                row.alias("row"),
                F.when(F.col("gram").isNotNull(), F.struct(start.alias("start"), (start + F.size("gram")).alias("stop"))).alias("span"),
                "items",
            )
        )

    hits = reduce(DataFrame.unionByName, map(look_up, range(passes)))
    per_text = hits.groupBy("id", "version", "n_words").agg(
        F.count_if("row").cast("int").alias("copies"),
        _joined(F.collect_set("span")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    return per_text.select(
        F.col("id").alias(id_col), "version", "n_words", "spans", "items", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    ).drop("copy")


def n_hit(spans: Column) -> Column:
    """Number of words within the stretches."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def remove_overlaps(docs: DataFrame, items: DataFrame, *, whole_documents: bool = False, **columns) -> DataFrame:
    """The documents without the passages they share with items, or without the documents concerned.

    Keeps all columns of ``docs``. A passage goes with what stands between its
    words and before its first one; texts without such passages stay as they are.
    Options are those of ``find_overlaps``.
    """
    id_col, text_col = columns.get("id_col", "doc_id"), columns.get("text_col", "text")
    found = find_overlaps(docs, items, **columns).where("size(spans) > 0").dropDuplicates([id_col, "version"])
    hit = found.select(F.struct(F.col(id_col).alias("id"), "version", "n_words", "spans").alias("_overlap"))
    text, overlap = docs[text_col], hit["_overlap"]
    same = docs[id_col].eqNullSafe(overlap["id"]) & (text_version(text) == overlap["version"])
    if whole_documents:
        return docs.join(hit, same, "left_anti")
    pieces = F.regexp_extract_all(text, F.lit(_WORD_IN_TEXT), F.lit(0))
    starts = F.concat(F.array(F.lit(0)), overlap["spans"]["stop"])
    stops = F.concat(overlap["spans"]["start"], F.array(overlap["n_words"]))
    kept = F.flatten(F.zip_with(starts, stops, lambda a, b: F.slice(pieces, a + 1, b - a)))
    rest = F.substr(text, F.length(F.array_join(pieces, "")) + 1)
    cleaned = F.when(overlap.isNull(), text).otherwise(F.concat(F.array_join(kept, ""), rest))
    joined = docs.join(hit, same, "left")
    return joined.select(*(cleaned.alias(c) if c == text_col else docs[c] for c in docs.columns))


def document_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark, and of which items."""
    found = find_overlaps(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
