"""Parity sketches of shingle sets, computed for a batch of texts inside a task.

Each shingle flips the sketch bit indexed by its 64-bit hash. Shared shingles cancel when two
sketches are XOR-ed, so their Hamming distance is at most the size of the symmetric difference.
The full sketch is too wide to store, so two compact representations are used:

* blocks, each stored as the XOR of its hashes, which serve as join keys between documents;
* a sketch folded to a few bits per shingle, which is used to compute distances.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketwise.llm.batches import (
    lengths_to_offsets,
    hash_shingles,
    hash_words,
    mix64,
    run_starts,
    sort_unique_per_row,
    unpack,
    unpack_with_separator,
)

# A set belongs to the lowest band b for which it has fewer than 2**b shingles.
_MIN_BAND = 7
_FOLDED_BITS_PER_SHINGLE = 4


class Entries(NamedTuple):
    """Non-empty shingle sets, with one entry per size band in which they may have a match."""

    rows: np.ndarray
    bands: np.ndarray
    is_guest: np.ndarray
    shingles: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes)[1], _MIN_BAND).astype(np.int64)


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their word shingles is at least ``threshold``.

    Results are exact for thresholds of 0.5 and above; blocking is selective from about 0.7.
    """

    shingle_words: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.5 <= self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and a threshold from 0.5 to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def allows(self, difference, total_size):
        """Return whether sets with this symmetric difference and total size meet the threshold."""
        numerator, denominator = self.ratio
        return difference * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def slack(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of each size and any match."""
        numerator, denominator = self.ratio
        return sizes * (denominator - numerator) // numerator

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct shingle hashes, using ASCII lowercasing and whitespace splitting."""
        data, offsets = unpack_with_separator(pc.ascii_lower(texts))
        word_hashes, starts, _ = hash_words(
            data, (data != 32) & ((data < 9) | (data > 13))
        )
        return sort_unique_per_row(
            *hash_shingles(
                word_hashes, starts.searchsorted(offsets), self.shingle_words
            )
        )

    def entries(self, texts: pa.Array) -> Entries:
        """Assign each set to its size band, replicating it to the next if a match could be there."""
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        needs_replica = _size_band(sizes + self.slack(sizes)) > _size_band(sizes)
        rows = np.concatenate([np.flatnonzero(sizes), np.flatnonzero(needs_replica)])
        is_replica = np.arange(len(rows)) >= np.count_nonzero(sizes)
        shingles = np.concatenate([shingles, shingles[np.repeat(needs_replica, sizes)]])
        bands = _size_band(sizes[rows]) + is_replica
        return Entries(
            rows, bands, is_replica, shingles, lengths_to_offsets(sizes[rows])
        )

    def blocks(self, entries: Entries) -> tuple[np.ndarray, np.ndarray]:
        """Return a join key per non-empty sketch block; equal blocks in a band share a key.

        A band has 1.5 times as many blocks as the maximum symmetric difference for its largest
        sets, so nearly every set has more non-empty blocks than can differ from a match.
        """
        block_counts = self.slack(1 << entries.bands) * 3 // 2 + 1
        block_ids = (entries.shingles >> np.uint64(32)).view(np.int64)
        block_ids *= np.repeat(block_counts, entries.sizes)
        block_ids >>= 32
        block_ids += np.repeat(lengths_to_offsets(block_counts)[:-1], entries.sizes)
        starts = run_starts(block_ids)
        offsets = starts.searchsorted(entries.bounds)
        parity = np.zeros(len(block_ids) + 1, np.uint64)
        np.bitwise_xor.accumulate(entries.shingles, out=parity[1:])
        parity = parity[np.append(starts, len(block_ids))]
        bands = np.repeat(entries.bands, np.diff(offsets)).view(np.uint64)
        return mix64((parity[1:] ^ parity[:-1]) + bands), offsets


def folded_sketches(entries: Entries) -> tuple[np.ndarray, np.ndarray]:
    """Fold each sketch to its band's width and return the packed bytes and their offsets."""
    widths = _FOLDED_BITS_PER_SHINGLE << entries.bands
    bit_offsets = lengths_to_offsets(widths)
    bit_indices = entries.shingles.view(np.int64) & np.repeat(widths - 1, entries.sizes)
    bit_indices += np.repeat(bit_offsets[:-1], entries.sizes)
    sketches = np.zeros(bit_offsets[-1] // 8, np.uint8)
    np.bitwise_xor.at(
        sketches, bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)
    )
    return sketches, bit_offsets // 8


def hamming_distances(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return pairwise Hamming distances between left and right folded sketches of one band."""
    left_sketches, right_sketches = (
        unpack(side, np.uint64)[0].reshape(len(side), -1) for side in (left, right)
    )
    return np.array(
        [
            np.bitwise_count(row ^ right_sketches).sum(axis=1, dtype=np.int64)
            for row in left_sketches
        ]
    )
