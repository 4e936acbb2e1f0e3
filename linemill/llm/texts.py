"""Contiguous byte storage for a batch of texts, with vectorised word and shingle hashing."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from linemill.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    segment_sums,
)

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(
    sorted(set(range(128)) - set((string.ascii_letters + string.digits).encode()))
)

_PADDING = bytes(8)
_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in a single buffer, padded with eight trailing zero bytes.

    Text ``i`` is ``raw[offsets[i]:offsets[i + 1]]``.
    """

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string or binary column, treating nulls as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            return cls(_PADDING, np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        data_view = memoryview(data_buffer or b"")[offsets[0] : offsets[-1]]
        return cls(b"".join((data_view, _PADDING)), offsets - offsets[0])

    @property
    def data(self) -> np.ndarray:
        """The buffer as a uint8 array, including the padding."""
        return np.frombuffer(self.raw, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    @property
    def octets(self) -> np.ndarray:
        """A zero-copy view of the little-endian uint64 starting at each byte position."""
        return np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes in each half-open range."""
        return [
            self.raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range."""
        blocks = self.octets
        hashes = mix64(blocks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.astype(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        tail_offsets = 8 * expand_ranges(1, tail_counts)
        tail_blocks = blocks[np.repeat(starts[long_idx], tail_counts) + tail_offsets]
        tail_blocks &= _BYTE_MASKS[
            np.minimum(np.repeat(lengths[long_idx], tail_counts) - tail_offsets, 8)
        ]
        tail_blocks += tail_offsets.view(np.uint64) * GOLDEN_GAMMA
        hashes[long_idx] += segment_sums(
            mix64(tail_blocks), lengths_to_offsets(tail_counts)
        )
        return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """The byte range and hash of each word. The words of text ``i`` start at ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts on ``separators`` and hash each word, ignoring ASCII case."""
        lookup_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(
            texts.raw.translate(lookup_table), bool, texts.offsets[-1]
        )
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        hashes = Texts(texts.raw.lower(), texts.offsets).hashes(starts, ends - starts)
        return cls(starts, ends, hashes, np.searchsorted(starts, texts.offsets))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles and each text's offset into them.

        A text with fewer words yields one shingle of all its words. A text with no words yields none.
        """
        return shingles_of(self.hashes, self.offsets, size)


def shingles_of(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Shingle arbitrary segments of word hashes. See :meth:`Words.shingles`."""
    word_counts = np.diff(offsets)
    starts = lengths_to_offsets(word_counts)[:-1]
    rolling_hashes = hashes.copy()
    for step in range(1, size):
        rolling_hashes *= GOLDEN_GAMMA
        short_starts = starts[(word_counts > 0) & (word_counts <= step)]
        short_hashes = rolling_hashes[short_starts]
        rolling_hashes[:-step] += hashes[step:]
        rolling_hashes[short_starts] = short_hashes
    shingle_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
    is_valid = np.ones(len(hashes), bool)
    is_valid[expand_ranges(starts + shingle_counts, word_counts - shingle_counts)] = (
        False
    )
    return mix64(rolling_hashes[is_valid]), lengths_to_offsets(shingle_counts)
