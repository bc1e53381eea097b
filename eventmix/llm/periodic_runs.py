"""Periodic runs: stretches of text that repeat the same words over and over.

Runs are found by catching squares (two equal halves in a row) while words are
appended. On every level, blocks of a power of two words wait for what follows:
each completed block is compared with the text that begins one to two blocks
later, and a match is a square whose period is the distance. Squares of the same
period that touch are parts of one run. A block that matches at two distances
repeats with a shorter period, which a lower level catches.

The comparisons of a level don't depend on each other, so those that a portion
of appended words completes are made together. A word takes part in one
comparison per level, and only the latest words and their hashes are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmix.llm.common import text_version
from eventmix.llm.word_columns import Words, mixed, text_groups

# A run is at least so many words long, and so many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
# Words appended at a time.
PORTION = 1 << 16
# Words a block waits for, in blocks: its square, and room to see where the run ends.
WAIT = 6


class SquareCatcher:
    """Runs in words that are appended in portions of any size.

    ``longest`` bounds the length of a run in words. Words are numbers; equal
    numbers are equal words, and negative ones are reserved.
    """

    def __init__(self, longest: int):
        self.levels = max(1, (longest // LEAST_PERIODS).bit_length())
        self.words, self.first = np.empty(0, np.int64), 0
        # Hashes of the blocks of 2 ** level words from each place on, and the place of the first one kept.
        self.hashes = [np.empty(0, np.uint64) for _ in range(self.levels + 1)]
        self.firsts = [0] * (self.levels + 1)
        self.waiting = [0] * self.levels  # start of the first block that is not judged yet
        self.squares: list[list[np.ndarray]] = [[] for _ in range(self.levels)]

    def append(self, words: np.ndarray) -> None:
        self.words = np.concatenate([self.words, words])
        self.hashes[0] = np.concatenate([self.hashes[0], mixed(words.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))])
        for level in range(self.levels):
            width, lower, begin = 1 << level, self.hashes[level], self.firsts[level]
            new = self.firsts[level + 1] + len(self.hashes[level + 1]) - begin
            if len(lower) - width > new:
                pairs = mixed(lower[new : len(lower) - width] * np.uint64(3) + lower[new + width :])
                self.hashes[level + 1] = np.concatenate([self.hashes[level + 1], pairs])
            self._judge(level)
        self._forget()

    def _judge(self, level: int) -> None:
        """Compare all blocks of the level for which enough words have come."""
        width, start = 1 << level, self.waiting[level]
        blocks = (self.first + len(self.words) - start) // width - WAIT
        if blocks < 1:
            return
        self.waiting[level] += blocks * width
        hashes, at = self.hashes[level + 1], start - self.firsts[level + 1]
        own = hashes[at : at + blocks * width : width]
        match = np.flatnonzero(hashes[at + width : at + width + blocks * width] == np.repeat(own, width))
        if not len(match):
            return
        block = match >> level
        other = np.concatenate([[True], block[1:] != block[:-1], [True]])
        once = other[1:] & other[:-1]
        block, period = block[once], width + (match[once] & (width - 1))
        if not len(block):
            return
        # Neighbouring blocks with the same period lie in the same run.
        apart = (np.diff(block) != 1) | (np.diff(period) != 0)
        begins, ends = np.concatenate([[True], apart]), np.concatenate([apart, [True]])
        period, low, high = period[begins], start + block[begins] * width, start + (block[ends] + 2) * width
        self.squares[level].append(
            np.stack([period, low - self._reach(low - 1, period, -1, width), high + self._reach(high, period, 1, width)])
        )

    def _reach(self, place: np.ndarray, period: np.ndarray, step: int, width: int) -> np.ndarray:
        """For how many places, at most ``width``, words equal those a period later."""
        places = place[:, None] + step * np.arange(width) - self.first
        inside = places >= 0
        places = np.where(inside, places, 0)
        equal = inside & (self.words[places] == self.words[places + period[:, None]])
        return np.where(equal.all(axis=1), width, equal.argmin(axis=1))

    def _forget(self) -> None:
        """Drop words and hashes that no later comparison needs."""
        keep = max(0, min(start - (1 << level) for level, start in enumerate(self.waiting)))
        self.words, self.first = self.words[max(0, keep - self.first) :], max(self.first, keep)
        for level in range(self.levels + 1):
            keep = self.firsts[level] + len(self.hashes[level])
            if level < self.levels:
                keep = min(keep, self.firsts[level + 1] + len(self.hashes[level + 1]))
            if level:
                keep = min(keep, self.waiting[level - 1])
            self.hashes[level] = self.hashes[level][keep - self.firsts[level] :]
            self.firsts[level] = keep

    def runs(self) -> np.ndarray:
        """All runs as rows ``start, length, period``, in this order. Nothing can be appended afterwards."""
        self.append(-1 - np.arange((WAIT + 1) << (self.levels - 1)))
        found = np.empty((3, 0), np.int64)
        for squares in self.squares:
            if not squares:
                continue
            period, low, high = np.concatenate(squares, axis=1)
            order = np.lexsort((low, period))
            period, low, high = period[order], low[order], high[order]
            scale = high.max() + 1
            reached = np.maximum.accumulate(period * scale + high)
            begins = np.concatenate([[0], 1 + np.flatnonzero((period * scale + low)[1:] > reached[:-1])])
            period, low = period[begins], low[begins]
            length = np.maximum.reduceat(high, begins) - low + period
            runs = np.stack([low, length, period])[:, length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)]
            found = np.concatenate([found, runs[:, ~self._within(runs, found)]], axis=1)
        return found[:, np.lexsort((found[2], found[0]))].T

    @staticmethod
    def _within(runs: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Which runs lie inside one of a shorter period, which is then theirs too."""
        if not shorter.shape[1]:
            return np.zeros(runs.shape[1], bool)
        order = np.argsort(shorter[0])
        reached = np.concatenate([[-1], np.maximum.accumulate((shorter[0] + shorter[1])[order])])
        return reached[np.searchsorted(shorter[0][order], runs[0], side="right")] >= runs[0] + runs[1]


def runs_of_texts(words: Words) -> np.ndarray:
    """Runs of several texts, as rows ``start, length, period``; starts count over all texts."""
    sizes = np.diff(words.bounds)
    catcher = SquareCatcher(int(sizes.max(initial=0)))
    # A word of its own between texts keeps runs inside them.
    text = np.repeat(np.arange(len(sizes)), sizes)
    stream = np.full(len(words.ids) + len(sizes), -1)
    stream[np.arange(len(words.ids)) + text] = words.ids
    gaps = words.bounds[1:] + np.arange(len(sizes))
    stream[gaps] = -2 - gaps - ((WAIT + 1) << catcher.levels)
    for start in range(0, len(stream), PORTION):
        catcher.append(stream[start : start + PORTION])
    runs = catcher.runs()
    runs[:, 0] -= np.searchsorted(gaps, runs[:, 0])
    return runs


def collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs, and text with one period of each run, for every text."""
    words = Words.split(texts)
    start, length, period = runs_of_texts(words).T
    n = len(words.ids)
    steps = np.bincount(start + period, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    kept = np.cumsum(steps[:n]) == 0
    kept_before = np.concatenate([[0], np.cumsum(kept)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(kept_before[words.bounds]), words.names.take(pa.array(words.ids[kept])))
    text = np.searchsorted(words.bounds, start, side="right") - 1
    parts = [pa.array(column, pa.int64()) for column in (start - words.bounds[text], length, period)]
    runs_before = np.searchsorted(start, words.bounds).astype(np.int32)
    runs = pa.ListArray.from_arrays(pa.array(runs_before), pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
    return pa.array(np.diff(words.bounds)), runs, pc.binary_join(lists, " ")


def collapse_runs(df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every whole text and cut each down to its first period.

    A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
    equal) that no neighbouring word continues, at least ``LEAST_WORDS`` long and
    ``LEAST_PERIODS * q``. Words are what ASCII white space separates. Returns a
    row per input row: ``<id_col>, version, n_words, runs, collapsed``; ``runs``
    holds ``start, length, period`` in this order, ``collapsed`` the words left,
    joined by single spaces. A null text has no words. ``version`` tells apart
    repeated ids with different texts. Other columns are ignored.
    """
    id_type = df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col).alias("id"), text_version(F.col(text_col)).alias("version"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_groups(batch["text"]):
                part = batch.slice(start, stop - start)
                n_words, runs, collapsed = collapse(part["text"])
                columns = [part["id"], part["version"], n_words, runs, collapsed]
                yield pa.RecordBatch.from_arrays(columns, ["id", "version", "n_words", "runs", "collapsed"])

    runs_type = "array<struct<start:long,length:long,period:long>>"
    return rows.mapInArrow(run, f"id {id_type}, version long, n_words long, runs {runs_type}, collapsed string").withColumnRenamed(
        "id", id_col
    )


def most_repeated(runs: Column) -> Column:
    """The run with the most periods, the first of several; null without runs."""
    more = lambda r, best: r["length"] * best["period"] > best["length"] * r["period"]
    return F.aggregate(runs, F.try_element_at(runs, F.lit(1)), lambda best, r: F.when(more(r, best), r).otherwise(best))


def run_digest(df: DataFrame, **columns) -> DataFrame:
    """One line per text about its runs: their number, the most repeated one, and hashes of all runs and of the text left.

    Options and the treatment of odd rows are those of ``collapse_runs``.
    """
    found = collapse_runs(df, **columns).withColumn("top", most_repeated(F.col("runs")))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    return found.select(
        columns.get("id_col", "doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
