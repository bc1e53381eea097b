"""A compressed full-text index over sequences of words.

The index is an FM-index: the Burrows-Wheeler transform of the sequences in a
wavelet matrix, whose packed bit rows answer rank queries. Searching goes
backwards, one word at a time, for many texts at once.
"""

from __future__ import annotations

import numpy as np


class BitRow:
    """Packed bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words[:-1]), dtype=np.int64)])

    def ones(self, place: np.ndarray) -> np.ndarray:
        word, mask = place >> 6, (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletMatrix:
    """Counts how often a symbol occurs before a place of a sequence."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for shift in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, int((~bits).sum()), BitRow(bits)))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        every = np.arange(n_symbols)
        self.origin = self._moved(every, np.zeros(n_symbols, dtype=np.int64))

    def _moved(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for shift, zeros, row in self.levels:
            ones = row.ones(place)
            place = np.where(symbol >> shift & 1, zeros + ones, place - ones)
        return place

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self._moved(symbol, place) - self.origin[symbol]


class RangeMinimum:
    """The least value in any range, from the minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = np.zeros((max(1, len(values).bit_length()), len(values)), dtype=values.dtype)
        self.levels[0] = values
        for n, (last, level) in enumerate(zip(self.levels, self.levels[1:])):
            half = 1 << n
            np.minimum(last[:-half], last[half:], out=level[:-half])

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Least value from ``low`` up to ``high``, which is excluded and larger."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        return np.minimum(self.levels[level, low], self.levels[level, high - (1 << level)])


def sorted_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes, and how many symbols each shares with the one before it.

    No two suffixes may be equal up to the end of the shorter one.
    """
    n = len(text)
    ranks = [np.unique(text, return_inverse=True)[1].astype(np.int32)]
    order = np.argsort(ranks[0], kind="stable")
    while ranks[-1][order[-1]] != n - 1:
        length = 1 << (len(ranks) - 1)
        later = np.zeros(n, dtype=np.int64)
        later[:-length] = ranks[-1][length:] + 1
        key = ranks[-1].astype(np.int64) * (n + 1) + later
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(n, dtype=np.int32)
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        ranks.append(rank)
    shared = np.zeros(n, dtype=np.int64)
    for level in reversed(range(len(ranks) - 1)):
        same = ranks[level][order[1:] + shared[1:]] == ranks[level][order[:-1] + shared[1:]]
        shared[1:] += same.astype(np.int64) << level
    return order, shared


class PassageIndex:
    """Finds how much of a text earlier documents have.

    ``words`` holds the indexed sequences one after the other, ``lengths``
    their lengths and ``owners`` the number of the document each comes from.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, owners: np.ndarray):
        n_ends = len(lengths)
        self.names, symbols = np.unique(words, return_inverse=True)
        # Every sequence ends with a symbol of its own, so no match runs past it.
        text = np.insert(symbols + n_ends, np.cumsum(lengths), np.arange(n_ends))
        order, shared = sorted_suffixes(text)
        self.size = len(text)
        self.shared = RangeMinimum(np.append(shared, 0).astype(np.int32))
        before = np.maximum(text[order - 1] - n_ends + 1, 0)  # 0 stands for every end
        self.wavelets = WaveletMatrix(before, len(self.names) + 1)
        counts = np.bincount(np.maximum(text - n_ends + 1, 0), minlength=len(self.names) + 1)
        self.smaller = np.cumsum(counts) - counts
        self.owners, owner = np.unique(owners, return_inverse=True)
        self.earliest = RangeMinimum(np.repeat(owner, lengths + 1)[order].astype(np.int32))

    def extended(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put a word before what is matched: the range of suffixes that start with the longer match."""
        base = self.smaller[symbol]
        return base + self.wavelets.rank(symbol, low), base + self.wavelets.rank(symbol, high)

    def shortened(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Drop as few words as possible from the end of a match so that more suffixes start with it."""
        shared = self.shared.levels
        length = np.maximum(shared[0, low], shared[0, high])
        for level in reversed(range(len(shared))):
            step = 1 << level
            first = low - step + 1
            low = np.where((first > 0) & (shared[level, np.maximum(first, 0)] >= length), low - step, low)
            fits = high + step <= self.size
            high = np.where(fits & (shared[level, np.where(fits, high, 0)] >= length), high + step, high)
        nothing = length == 0
        return np.where(nothing, 0, low), np.where(nothing, self.size, high), length

    def matching_lengths(self, words: np.ndarray, lengths: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """The matching statistics of texts laid out like the indexed ones.

        For every word: how many words from there on, within its text, stand
        together in an indexed sequence of a document with a smaller number
        than the text's own. All texts stream backwards past the index at once.
        """
        found = np.zeros(len(words), dtype=np.int64)
        name = np.minimum(np.searchsorted(self.names, words), len(self.names) - 1)
        symbols = np.where(self.names[name] == words, name + 1, 0)
        first = np.cumsum(lengths) - lengths
        place, owner = first + lengths - 1, np.searchsorted(self.owners, owners)
        low, high, matched = np.zeros_like(place), np.full_like(place, self.size), np.zeros_like(place)
        while len(place):
            symbol = symbols[place]
            new_low, new_high = self.extended(symbol, low, high)
            longer = (symbol > 0) & (new_low < new_high)
            longer[longer] = self.earliest.least(new_low[longer], new_high[longer]) < owner[longer]
            low, high = np.where(longer, new_low, low), np.where(longer, new_high, high)
            matched = matched + longer
            found[place[longer]] = matched[longer]
            again = ~longer & (matched > 0)
            low[again], high[again], matched[again] = self.shortened(low[again], high[again])
            place = place - ~again
            live = place >= first
            place, first, owner = place[live], first[live], owner[live]
            low, high, matched = low[live], high[live], matched[live]
        return found
