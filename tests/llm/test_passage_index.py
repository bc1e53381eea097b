"""Matching lengths of the full-text index against a plain search, on random words made up for the tests."""

import numpy as np

from eventmix.llm.fm_index import PassageIndex


def longest_match(text, start, sequences, owners, owner):
    """How many words of ``text`` from ``start`` on stand in a sequence of a smaller owner."""
    best = 0
    for sequence, other in zip(sequences, owners):
        for place in range(len(sequence) if other < owner else 0):
            n = 0
            while start + n < len(text) and place + n < len(sequence) and text[start + n] == sequence[place + n]:
                n += 1
            best = max(best, n)
    return best


def test_matching_lengths_equal_a_plain_search():
    random = np.random.default_rng(3)
    for _ in range(100):
        n_words = random.integers(1, 5)
        sequences = [random.integers(0, n_words, n).astype(np.uint64) for n in random.integers(1, 12, random.integers(1, 6))]
        owners = random.integers(0, 5, len(sequences))
        # Texts that are indexed themselves and others, some with words the index lacks.
        texts = sequences + [random.integers(0, n_words + 1, n).astype(np.uint64) for n in random.integers(1, 12, 3)]
        askers = np.concatenate([owners, random.integers(0, 6, 3)])
        index = PassageIndex(np.concatenate(sequences), np.array([len(s) for s in sequences]), owners)
        found = index.matching_lengths(np.concatenate(texts), np.array([len(t) for t in texts]), askers)
        assert found.tolist() == [
            longest_match(text, start, sequences, owners, owner) for text, owner in zip(texts, askers) for start in range(len(text))
        ]
