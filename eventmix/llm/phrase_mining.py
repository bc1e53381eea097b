"""Collocations: phrases whose words occur together far more often than apart.

Frequent phrases are mined from a sample first. One pass over all texts then
counts the phrases that the sample proposes exactly, and with them their
negative border: phrases that were not proposed although all their parts were.
If one of those turns out to be frequent, the sample has missed it, and another
pass counts the phrases that it makes possible. So the result is exact whatever
the sample holds.

Tasks know the frequent phrases by a bitmap of their hashes, whose size is
bounded. A phrase that it lets through by mistake is counted in vain, and its
count is as exact as any other: phrases are told apart by their text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from eventmix.llm.common import documents, stored
from eventmix.llm.word_columns import Words, mixed, text_groups

LONGEST = 5
LEAST_COUNT = 100
SAMPLE_SHARE = 0.1
TEXT_BYTES = 4 << 20  # text whose phrases a task counts at a time
MOST_BITS = 27  # a bitmap has at most 2 ** 27 bits, 16 MB
PARTS = 64  # parts of a language that are ranked apart before the best are ranked together

NO_LANGUAGE = "und"
COUNTS = {"lang": "string", "size": "int", "phrase": "string", "code": "long", "n": "long"}
PHRASE = ("lang", "size", "phrase", "code")


def _letters() -> np.ndarray:
    """For each byte what it counts as: lower case for A-Z, a line feed for what ends a piece of text."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[[ord(c) for c in ".,;:!?\n\v\f\r"]] = ord("\n")
    table[ord("\t")] = ord(" ")
    return table


LETTERS = _letters()


def split_pieces(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of the texts, and for each word the number of its piece of text.

    Pieces end at punctuation, at line ends and with the text.
    """
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    letters = LETTERS[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)]
    offsets = offsets - offsets[0]
    words = Words.split(pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]))
    ends = letters == ord("\n")
    apart = ends | (letters == ord(" "))
    after = np.concatenate([[True], apart])
    after[offsets] = True
    begins = np.flatnonzero(~apart & after[:-1])
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    return words, np.cumsum(ends, dtype=np.int32)[begins] + text


class Bitmap:
    """Hashes of phrases: all that were put in are held, and few others."""

    def __init__(self, bits: int, blocks: np.ndarray):
        self.shift, self.blocks = np.uint64(64 - bits), blocks

    def holds(self, codes: np.ndarray) -> np.ndarray:
        place = codes >> self.shift
        return (self.blocks[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1

    @classmethod
    def of(cls, phrases: DataFrame) -> "Bitmap":
        """Bitmap of the column ``code``, put together by Spark; only its blocks come to the driver."""
        bits = min(MOST_BITS, max(12, ceil(np.log2(phrases.count() + 1)) + 4))
        place = F.shiftrightunsigned("code", 64 - bits)
        bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
        blocks = phrases.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits"))
        found, held = blocks.toArrow(), np.zeros(1 << (bits - 6), np.int64)
        held[found["at"].to_numpy()] = found["bits"].to_numpy()
        return cls(bits, held.view(np.uint64))


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal values alike: the number of each value, and the value of each number."""
    coded = pa.array(values).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_numpy()


def phrase_counts(
    texts: pa.Array, langs: pa.Array, known: Bitmap, fresh: Bitmap | None = None, ahead: bool = False, wanted: Bitmap | None = None
) -> Iterator[pa.RecordBatch]:
    """Count the phrases in some texts whose beginning and end, each a word shorter, are both known.

    With ``fresh``, one of the two must also be in it, or with ``ahead`` hold a
    phrase that is. Without, all words count too, and a phrase of size 0 stands
    for the number of words. Of ``wanted``, only phrases in it are returned.
    """
    words, piece = split_pieces(texts)
    if not len(words.ids):
        return
    langs = pc.fill_null(langs, NO_LANGUAGE).dictionary_encode()
    names = langs.dictionary
    seeds = np.array([xxh3_64_intdigest(x) for x in names.to_pylist()], np.uint64)
    spoken = np.repeat(langs.indices.to_numpy().astype(np.int64), np.diff(words.bounds))

    def counts(size: int, lang: np.ndarray, phrase: pa.Array, code: np.ndarray, n: np.ndarray, new: np.ndarray | bool = True) -> pa.RecordBatch:
        some = np.flatnonzero(new & (wanted.holds(code) if wanted and size else np.ones(len(code), bool)))
        sizes = np.full(len(some), size, np.int32)
        columns = [names.take(pa.array(lang[some])), pa.array(sizes), phrase.take(pa.array(some)), pa.array(code[some].view(np.int64)), pa.array(n[some])]
        return pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "code", "n"])

    # Words are numbered per language, and so are the phrases built from them.
    word, distinct = numbered(spoken * len(words.names) + words.ids)
    lang, name = distinct // len(words.names), distinct % len(words.names)
    text = words.names.take(pa.array(name))
    word_code = np.array([xxh3_64_intdigest(x) for x in words.names.cast(pa.binary()).to_pylist()], np.uint64)
    code = mixed(seeds[lang] + word_code[name])
    if fresh is None:
        yield counts(0, np.arange(len(names)), pa.array([""] * len(names)), seeds, np.bincount(spoken, minlength=len(names)))
        yield counts(1, lang, text, code, np.bincount(word, minlength=len(text)))
    phrase, first_codes, number, place = text, code, word, np.arange(len(word))
    at = np.empty(len(word) + 1, np.int64)  # the known phrase that starts at each word
    new = np.zeros(len(text), bool)
    for size in range(2, LONGEST + 1):
        at.fill(-1)
        at[place] = np.where((known.holds(code) | new & ahead)[number], number, -1)
        place = place[(at[place] >= 0) & (at[place + 1] >= 0)]
        place = place[piece[place] == piece[place + size - 1]]
        if not len(place):
            return
        number, distinct = numbered(at[place] * len(text) + word[place + size - 1])
        start, last = distinct // len(text), distinct % len(text)
        if fresh is None:
            new = np.ones(len(distinct), bool)
        else:
            end = np.empty(len(distinct), np.int64)
            end[number] = at[place + 1]
            new = fresh.holds(code) | new & ahead
            new = new[start] | new[end]
        phrase = pc.binary_join_element_wise(phrase.take(pa.array(start)), text.take(pa.array(last)), " ")
        code = mixed(code[start] * np.uint64(3) + first_codes[last])
        lang = lang[start]
        yield counts(size, lang, phrase, code, np.bincount(number, minlength=len(distinct)), new)


def count_phrases(texts: DataFrame, known: Bitmap, *, keys: Sequence[str] = PHRASE, **filters) -> DataFrame:
    """``phrase_counts`` over all of ``texts`` (``text, lang``): the ``keys`` and ``n``."""
    given = texts.sparkSession.sparkContext.broadcast({"known": known, **filters})
    schema = ", ".join(f"{name} {kind}" for name, kind in COUNTS.items() if name in (*keys, "n"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_groups(batch["text"], TEXT_BYTES):
                part = batch.slice(start, stop - start)
                for counts in phrase_counts(part["text"], part["lang"], **given.value):
                    yield counts.select([name for name in COUNTS if name in (*keys, "n")])
            pa.default_memory_pool().release_unused()

    return texts.mapInArrow(run, schema).groupBy(*keys).agg(F.sum("n").alias("n"))


def grow(texts: DataFrame, least: int, proposed: DataFrame | None = None) -> DataFrame:
    """All phrases that occur at least ``least`` times, with exact counts: ``lang, size, phrase, code, n``.

    Every pass counts what the phrases new to the last one make possible.
    ``proposed`` phrases save passes over the texts if they include most of
    these: few are new then, so that the second pass can count all phrases that
    hold one of them, and no third is needed.
    """
    frequent = (F.col("n") >= least) | (F.col("size") == 0)
    known, wanted = Bitmap(12, np.zeros(64, np.uint64)), None
    if proposed:
        # Most of the border is rare. Counted by hash first, it need not be shuffled as text.
        known = Bitmap.of(proposed)
        wanted = Bitmap.of(stored(count_phrases(texts, known, keys=["code"]).where(F.col("n") >= least), "phrase-codes"))
    found = stored(count_phrases(texts, known, wanted=wanted).where(frequent), "phrases")
    fresh = found.join(proposed, ["lang", "phrase"], "left_anti") if proposed else found
    ahead = proposed is not None
    while not (fresh := fresh.where((F.col("size") > 0) & (F.col("size") < LONGEST))).isEmpty():
        more = count_phrases(texts, Bitmap.of(found), fresh=Bitmap.of(fresh), ahead=ahead).where(frequent)
        fresh = stored(more.join(found, ["lang", "phrase"], "left_anti"), "phrases")
        found = found.unionByName(fresh)
        if ahead:
            break
    return found


def frequent_phrases(
    df: DataFrame, *, least: int = LEAST_COUNT, share: float = SAMPLE_SHARE, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Phrases of up to ``LONGEST`` words that occur at least ``least`` times in their language.

    The sample asks for two standard deviations less than the count expected in
    it. Returns ``lang, size, phrase, code, n``, with a row of size 0 per
    language for the number of its words.
    """
    texts = df.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sample = stored(texts.sample(share, seed=1), "phrase-sample")
    expected = share * least
    return grow(texts, least, grow(sample, max(2, ceil(expected - 2 * sqrt(expected)))))


def parts_of(phrase: Column, size: Column) -> Column:
    """All phrases of two words or more within a longer one."""
    words = F.split(phrase, " ")
    lengths = F.sequence(F.lit(2), size - 1)
    within = lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))
    return F.when(size > 2, F.array_distinct(F.flatten(F.transform(lengths, within))))


def cohesion(found: DataFrame) -> DataFrame:
    """Score of every phrase of two words or more: ``lang, phrase, a, l, r, n, score``.

    A phrase with ``a`` occurrences is cut in two where its parts, with ``l`` and
    ``r`` occurrences, explain it best; the score is ``1000 * a * n / (l * r)``
    rounded down, for ``n`` words in all. The first of equal cuts counts.
    """
    words, size = F.split("phrase", " "), F.col("size")
    cut = found.where("size > 1").select("lang", "phrase", size, F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cut = cut.withColumn("left", part(F.lit(1), F.col("k"))).withColumn("right", part(F.col("k") + 1, size - F.col("k")))
    known = found.where("size > 0")
    left = known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    totals = stored(found.where("size = 0").select("lang", "n"), "word-totals")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (
        cut.join(left, ["lang", "left"])
        .join(right, ["lang", "right"])
        .join(totals, "lang")
        .withColumn("over", exact("a") * exact("n") * F.lit(1000).cast("decimal(4,0)"))
        .withColumn("under", exact("l") * exact("r"))
        .withColumn("score", F.expr("over div under"))
    )
    least = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase", "a", "n").agg(least).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(df: DataFrame, *, best: int = 2000, whole_percent: int = 100, **options) -> DataFrame:
    """The ``best`` collocations of every language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are taken in lower case (A-Z only) and cut into pieces at punctuation
    and line ends; phrases don't cross pieces. A phrase is left out if a longer
    frequent one holds it in at least ``whole_percent`` of its occurrences. See
    ``cohesion`` for the score; ties go to the more frequent phrase, then to the
    first in byte order. A null text has no words, a null language counts as
    ``und``, and repeated rows count again. Other options are those of
    ``frequent_phrases``.
    """
    found = frequent_phrases(df, **options)
    longer = found.select("lang", F.explode(parts_of(F.col("phrase"), F.col("size"))).alias("phrase"), F.col("n").alias("whole"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("whole").alias("whole"))
    free = cohesion(found).join(longer, ["lang", "phrase"], "left").where(f"whole is null or 100 * whole < {int(whole_percent)} * a")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    top = free.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= best)
    top = top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return top.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of the documents, per language."""
    return collocations(documents(spark, data_dir))
