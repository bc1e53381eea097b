"""Texts of an Arrow batch as numbered words, for operators that compare words by number."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are split into words at a time; a longer text is taken alone.
TEXT_BYTES = 16 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all values, so that their sums make good hashes."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_groups(texts: pa.Array, size: int = TEXT_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, stop
        start = stop


@dataclass
class Words:
    """The words of several texts: word ``i`` is ``names[ids[i]]``, text ``t`` has ``bounds[t]`` to ``bounds[t + 1]``."""

    ids: np.ndarray
    names: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space; a null text has no words."""
        parts = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
        words, ends = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
        filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
        coded = words.filter(pa.array(filled)).dictionary_encode()
        bounds = np.concatenate([[0], np.cumsum(filled)])[ends - ends[0]]
        return cls(coded.indices.to_numpy().astype(np.int64), coded.dictionary, bounds)
