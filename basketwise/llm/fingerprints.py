"""Document fingerprints that support paragraph-level diffs between versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011). Every
paragraph is added to one cell in each of three rows. Subtracting two tables cancels the shared
paragraphs. The rest are decoded by peeling: a cell with a single entry yields its key, and
removing that key may make further cells decodable.

Each cell is a 96-bit sum. From the most significant bit, an entry holds a paragraph's digest
(48 bits), its length (12), a checksum (28) and a count of one (8).
"""

import re
from base64 import b64decode, b64encode
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest, xxh3_128_intdigest

_NUM_HASHES = 3
_CELL_BYTES = 12
_CELL_MASK = (1 << 8 * _CELL_BYTES) - 1
_KEY_SHIFT = 36
_LENGTH_BITS = 12
_INITIAL_WIDTH = 4
_RETRY_GROWTH = 4

# Each line is a paragraph. Long lines are chunked at sentence boundaries, so that texts without
# line breaks can still match partially.
_PARAGRAPH = re.compile(r".{1,400}+$|.{200}[^.!?\n]{0,800}+[.!?]?", re.MULTILINE)


def paragraph_keys(text: str) -> dict[int, str]:
    """Return the non-empty paragraphs by key. Each occurrence of a duplicate gets its own key."""
    return {
        xxh3_64_intdigest(paragraph.encode(), occurrence) >> 16 << _LENGTH_BITS
        | len(paragraph): paragraph
        for paragraph, count in Counter(_PARAGRAPH.findall(text)).items()
        for occurrence in range(count)
    }


def _count_chars(keys: list[int]) -> int:
    return sum(key % (1 << _LENGTH_BITS) for key in keys)


def _encode_key(key: int, width: int) -> tuple[int, tuple[int, int, int]]:
    """Return a key's packed entry and the indices of the cells it hashes to."""
    digest = xxh3_128_intdigest(key.to_bytes(8))
    indices = (
        digest % width,
        (digest >> 32) % width + width,
        (digest >> 64) % width + 2 * width,
    )
    return key << _KEY_SHIFT | digest >> 100 << 8 | 1, indices


def _build_cells(keys: list[int], width: int) -> list[int]:
    cells = [0] * (_NUM_HASHES * width)
    for key in keys:
        value, indices = _encode_key(key, width)
        for index in indices:
            cells[index] += value
    return cells


def _peel(sums: list[int]) -> tuple[list[int], list[int]] | None:
    """Decode a table into its added and subtracted keys, or return None if any are undecodable."""
    cells = [value & _CELL_MASK for value in sums]
    width = len(sums) // _NUM_HASHES
    keys_by_sign = {1: [], -1: []}
    pending = list(range(len(cells)))
    peels_left = len(cells)
    while pending and peels_left:
        cell = cells[pending.pop()]
        count = cell & 0xFF
        if count != 1 and count != 0xFF:
            continue
        sign = 1 if count == 1 else -1
        entry = sign * cell & _CELL_MASK
        value, indices = _encode_key(entry >> _KEY_SHIFT, width)
        if value == entry:
            keys_by_sign[sign].append(entry >> _KEY_SHIFT)
            peels_left -= 1
            for index in indices:
                cells[index] = cells[index] - cell & _CELL_MASK
                if cells[index]:
                    pending.append(index)
    return None if any(cells) else (keys_by_sign[1], keys_by_sign[-1])


class Difference(NamedTuple):
    """A diff of two texts: the keys unique to the first and to the second, the fraction of all
    paragraph characters they share, and the number of table sizes tried during decoding.
    """

    removed: list[int]
    added: list[int]
    likeness: float
    attempts: int


class Sketch:
    """An IBLT whose row width is a power of two, just large enough to decode all of its keys."""

    def __init__(self, chars: int, cells: list[int]):
        self.chars = chars
        self.cells = cells
        self.width = len(cells) // _NUM_HASHES

    @classmethod
    def of(cls, text: str) -> "Sketch":
        keys = list(paragraph_keys(text))
        width = 1 << (len(keys) * 2 // 5).bit_length()
        while _peel(cells := _build_cells(keys, width)) is None:
            width *= 2
        return cls(_count_chars(keys), cells)

    @classmethod
    def parse(cls, fingerprint: str) -> "Sketch":
        chars, _, encoded = fingerprint.partition(":")
        data = b64decode(encoded, validate=True)
        offsets = range(0, len(data), _CELL_BYTES)
        return cls(
            int(chars), [int.from_bytes(data[i : i + _CELL_BYTES]) for i in offsets]
        )

    def __str__(self) -> str:
        data = b"".join(
            [(cell & _CELL_MASK).to_bytes(_CELL_BYTES) for cell in self.cells]
        )
        return f"{self.chars}:{b64encode(data).decode()}"

    @cached_property
    def keys(self) -> list[int]:
        if (decoded := _peel(self.cells)) is None:
            raise ValueError("the fingerprint is damaged")
        return decoded[0]

    def at_width(self, width: int) -> list[int]:
        """Return the cells resized to ``width``, summing them to shrink or rebuilding to grow."""
        if width > self.width:
            return _build_cells(self.keys, width)
        return [
            sum(self.cells[row + column : row + self.width : width])
            for row in range(0, len(self.cells), self.width)
            for column in range(width)
        ]

    def minus(self, other: "Sketch") -> Difference:
        """Subtract ``other`` and decode the result, retrying at larger widths until it succeeds."""
        width, attempts = _INITIAL_WIDTH, 1
        while True:
            decoded = _peel(
                [a - b for a, b in zip(self.at_width(width), other.at_width(width))]
            )
            if decoded is not None:
                break
            width, attempts = width * _RETRY_GROWTH, attempts + 1
        removed, added = map(sorted, decoded)
        union_chars = self.chars + _count_chars(added)
        similarity = (
            (self.chars - _count_chars(removed)) / union_chars if union_chars else 1.0
        )
        return Difference(removed, added, similarity, attempts)


def _iter_values(column: pa.Array) -> Iterator:
    return (value.as_py() for value in column)


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a full text, as a string of about 30 characters per paragraph.

    The result depends on the paragraphs and their counts, not on their order or on empty lines.
    Null is treated as an empty string.
    """

    @F.arrow_udf("string")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [str(Sketch.of(value or "")) for value in _iter_values(texts)], pa.string()
        )

    return compute_fingerprints(text)


def diff_fingerprints(left: Column | str, right: Column | str) -> Column:
    """Return the :class:`Difference` of two fingerprints as a struct, or null if either is null.

    The diff is exact and does not need the source texts. Two empty texts have a ``likeness`` of 1.
    """
    keys_type = pa.list_(pa.int64())
    diff_type = pa.struct(
        list(zip(Difference._fields, [keys_type, keys_type, pa.float64(), pa.int32()]))
    )

    @F.arrow_udf(from_arrow_type(diff_type))
    def compute_diffs(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        results = [
            None if None in pair else Sketch.minus(*map(Sketch.parse, pair))
            for pair in zip(_iter_values(left_values), _iter_values(right_values))
        ]
        return pa.array(results, diff_type)

    return compute_diffs(left, right)


def compare_versions(docs: DataFrame, *version_cols: str) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``version_cols``.

    Adds ``fingerprint`` and, per version, ``<version>_fingerprint`` and ``<version>_difference``,
    overwriting existing columns with those names. Rows are processed independently, so there is
    no shuffle, duplicate rows get identical results, and empty input gives an empty result. Null
    texts are treated as empty, and long texts are not truncated.
    """
    source_cols = {"fingerprint": "text"} | {
        f"{name}_fingerprint": name for name in version_cols
    }
    fingerprinted = docs.withColumns(
        {name: fingerprint(text_col) for name, text_col in source_cols.items()}
    )
    differences = {
        f"{name}_difference": diff_fingerprints("fingerprint", f"{name}_fingerprint")
        for name in version_cols
    }
    return fingerprinted.withColumns(differences)
