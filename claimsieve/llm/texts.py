"""Text batches stored in a contiguous byte array, with vectorized word splitting and hashing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimsieve.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    flag_uncovered_positions,
    concat_ranges,
    compute_rolling_hashes,
)

_ASCII_SPACE = b" \t\n\v\f\r"
_NON_SPACE_TABLE = bytes(byte not in _ASCII_SPACE for byte in range(256))
_TERM_BYTE_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# UTF-8 prefixes (all but the last byte) of Latin-1 symbols, general punctuation and CJK punctuation.
_PUNCTUATION_PREFIXES = (b"\xc2", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Concatenated byte strings, where string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> Texts:
        """Create a view of an Arrow string or binary array, treating nulls as empty strings."""
        array = array.cast(pa.large_binary())
        if array.null_count:
            array = array.fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Return a copy of the given byte ranges, which may overlap."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Remove the given byte ranges, which must be sorted, disjoint, non-empty and each within a single text."""
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(
            self.data[flag_uncovered_positions(starts, ends, len(self.data))],
            self.offsets - removed_before,
        )

    def flags(self, lookup_table: bytes) -> np.ndarray:
        """Map each byte to a boolean using a 256-entry lookup table of zeros and ones."""
        return np.frombuffer(bytearray(self.data).translate(lookup_table), bool)

    def words(self) -> Words:
        """Split each text on ASCII whitespace."""
        return self._runs_of(self.flags(_NON_SPACE_TABLE))

    def lines(self) -> Words:
        """Split each text into non-empty lines on line feeds and carriage returns."""
        return self._runs_of((self.data != ord("\n")) & (self.data != ord("\r")))

    def terms(self) -> Words:
        """Split each text on whitespace and punctuation."""
        is_term_byte = self.flags(_TERM_BYTE_TABLE)
        multibyte_starts = np.flatnonzero(self.data >= 0xC2)
        for prefix in _PUNCTUATION_PREFIXES:
            matches = multibyte_starts[multibyte_starts + len(prefix) < len(self.data)]
            for offset, byte in enumerate(prefix):
                matches = matches[self.data[matches + offset] == byte]
            is_term_byte[matches[:, None] + np.arange(len(prefix) + 1)] = False
        return self._runs_of(is_term_byte)

    def _runs_of(self, mask: np.ndarray) -> Words:
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Byte ranges in ``texts``. The ranges for text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.texts.data)
        )
        return (
            Texts(self.texts.data, boundaries)
            .to_arrow()
            .take(2 * np.arange(len(self.starts)))
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, in eight-byte chunks."""
        padded = np.append(self.texts.data, np.zeros(8, np.uint8))
        uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)

        sizes = self.ends - self.starts
        hashes = hash_chunks(self.starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_words] - 1) >> 3
        tail_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_hashes = hash_chunks(
            np.repeat(self.starts[long_words], tail_counts) + tail_offsets,
            np.repeat(sizes[long_words], tail_counts) - tail_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash every ``width``-word shingle within each text. Return the hashes and per-text offsets into them."""
        counts = np.maximum(self.counts - width + 1, 0)
        return mix64(
            compute_rolling_hashes(self.hashes(), width)[
                concat_ranges(self.offsets[:-1], counts)
            ]
        ), lengths_to_offsets(counts)


def split_lowercase_terms(texts: pa.Array) -> Words:
    """Lowercase valid UTF-8 texts and split them on whitespace and punctuation."""
    return Texts.of(pc.utf8_lower(texts)).terms()


def join_items(
    items: pa.LargeBinaryArray, offsets: np.ndarray, separator: bytes
) -> pa.LargeBinaryArray:
    """Concatenate the items between each pair of consecutive offsets, delimited by ``separator``."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, items),
        pa.scalar(separator, pa.large_binary()),
    )
