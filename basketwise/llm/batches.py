"""Array helpers for processing Arrow batches of text on executors.

Variable-length values are stored as one flat array plus ``offsets``: value ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_SLICE_BYTES = 1 << 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def text_slices(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` to bound task memory. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = run_starts(lengths_to_offsets(sizes)[1:] // max_bytes).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``max_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def unpack(values: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Convert string or binary values to a flat ``dtype`` array and offsets. Nulls become empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offset_buf, data_buf = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int32)[values.offset :][
        : len(values) + 1
    ].astype(np.int64)
    flat = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat, (offsets - offsets[0]) // flat.itemsize


def unpack_with_separator(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack texts with a space appended to each, so that no word spans two texts."""
    return unpack(pc.binary_join_element_wise(texts.cast(pa.string()), "", " "))


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array and offsets. Inverse of :func:`unpack`."""
    offset_buf = (
        pa.array(np.asarray(offsets) * flat.itemsize).cast(pa.int32()).buffers()[1]
    )
    data_buf = pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buf, data_buf]
    )


def split_at_byte_pairs(
    data: np.ndarray, offsets: np.ndarray, split_table: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts wherever ``split_table[byte, next_byte]`` is true.

    Returns the dictionary-encoded segments and their offsets in ``data``.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_table.ravel().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return pack(data, segment_offsets).dictionary_encode(), segment_offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_words(
    data: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the 64-bit hash, start and end of each run of bytes where ``in_word`` is true."""
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    prefix = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(lengths.astype(np.uint64) * _HASH_MULTIPLIER ^ prefix)
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for word_idx in pending:
        hashes[word_idx] = xxh3_64_intdigest(data[starts[word_idx] : ends[word_idx]])
    return hashes, starts, ends


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each shingle of ``shingle_size`` words. A shorter, non-empty text gets a single hash."""
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_size), 0)
    rolling_hashes = padded[:-shingle_size].copy()
    for shift in range(1, shingle_size):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[shift : shift - shingle_size]
    run_lengths = np.column_stack([counts, lengths + shingle_size - counts]).ravel()
    is_valid = np.repeat(np.tile([True, False], len(counts)), run_lengths)
    return mix64(rolling_hashes[is_valid[:-shingle_size]]), lengths_to_offsets(counts)


def sort_unique_per_row(
    flat: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct elements in ascending order. Sorts ``flat`` in place."""
    for start, end in pairwise(offsets.tolist()):
        flat[start:end].sort()
    is_first = np.ones(len(flat) + 1, bool)
    is_first[1:-1] = flat[1:] != flat[:-1]
    is_first[offsets] = True
    return flat[is_first[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )
