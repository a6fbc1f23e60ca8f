"""Shingle sets and their one-permutation MinHash signatures, computed inside a task.

Classic MinHash hashes every shingle once per signature value. One-permutation hashing (Li, Owen and
Zhang, 2012) hashes it once, cuts the range of hashes into bins and keeps the least of each. Optimal
densification (Shrivastava, 2017) fills an empty bin from the first occupied one in a random order
of its own, so two sets still agree in a bin with a probability equal to their Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paysieve.llm.batches import parent_and_local_indices
from paysieve.llm.words import hash_values, mix64, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """Shingles of ``words`` words, and signatures of ``bands`` bands with ``rows`` bins each.

    Sets of similarity s share no band with probability (1 - s**rows)**bands. By default that is 2
    in a million at 0.75, and 5 in a billion at 0.8.
    """

    words: int = 5
    bands: int = 48
    rows: int = 5

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Per text its sorted, distinct shingle hashes, with A to Z in lower case.

        A text of too few words is one shingle, and one without words has none.
        """
        words, bounds = split_words(pc.ascii_lower(texts))
        coded = words.dictionary_encode()
        counts = np.diff(bounds)
        # Zeros after each text keep shingles from reaching into the next one.
        gap = self.words - 1
        starts = bounds + gap * np.arange(len(bounds))
        owners, places = parent_and_local_indices(counts)
        spaced = np.zeros(starts[-1] + gap, np.uint64)
        spaced[starts[owners] + places] = hash_values(coded.dictionary)[
            coded.indices.to_numpy()
        ]

        shingles = _combine_hashes(
            [spaced[step : step + starts[-1]] for step in range(self.words)]
        )
        sizes = np.where(counts > 0, np.maximum(counts - gap, 1), 0)
        return [
            _unique_hashes(shingles[at : at + size]) for at, size in zip(starts, sizes)
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """A row of ``bands * rows`` values per set; zeros for an empty one."""
        bins = self.bands * self.rows
        sizes = np.array(list(map(len, sets)))
        hashes = np.concatenate(sets)
        own_bin = ((hashes >> 32) * np.uint64(bins) >> 32).astype(np.int64)
        cells = np.repeat(np.arange(len(sets)) * bins, sizes) + own_bin
        least = np.diff(cells, prepend=-1) > 0
        values = np.zeros(len(sets) * bins, np.uint64)
        occupied = np.zeros(len(sets) * bins, bool)
        values[cells[least]], occupied[cells[least]] = hashes[least], True

        empty = np.flatnonzero(~occupied & np.repeat(sizes > 0, bins))
        lots = mix64(
            np.arange(1, bins * bins + 1, dtype=np.uint64) * _HASH_MULTIPLIER
        ).reshape(bins, bins)
        for moves in np.argsort(lots, axis=0) - np.arange(bins):
            donors = empty + moves[empty % bins]
            found = occupied[donors]
            values[empty[found]] = values[donors[found]]
            if not len(empty := empty[~found]):
                break
        return values.reshape(len(sets), bins)

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """A row of ``bands`` bucket numbers per set."""
        banded = self.signatures(sets).reshape(len(sets), self.bands, self.rows)
        band_numbers = np.arange(self.bands, dtype=np.uint64)
        return _combine_hashes([band_numbers, *np.moveaxis(banded, 2, 0)]).view(
            np.int64
        )


def _combine_hashes(parts: list[np.ndarray]) -> np.ndarray:
    combined = parts[0]
    for part in parts[1:]:
        combined = combined * _HASH_MULTIPLIER + part
    return mix64(combined)


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
