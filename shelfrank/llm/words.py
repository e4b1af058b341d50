"""Word tokenization and hashing, as column expressions and as NumPy operations within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def to_valid_text(column: str) -> Column:
    """Cast a column to string, replacing null with '' and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null gives an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text.cast("string"), F.lit("")), F.lit(WORD_PATTERN), 0
    )


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_batch_slices(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = 2**19
) -> Iterator[slice]:
    """Split ``texts`` into slices of about ``target_bytes`` bytes and at most ``target_bytes / 16`` texts."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 16
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at each ``starts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def leading_bytes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Read the first eight bytes of each slice of ``data`` as a zero-padded little-endian integer."""
    sliding_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    return sliding_windows[starts] & BYTE_MASKS[np.minimum(sizes, 8)]


def hash_slices(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of ``data`` that depends only on the slice's bytes."""
    hashes = mix64(leading_bytes(data, starts, sizes)) + sizes.astype(np.uint64)
    long_slices = np.flatnonzero(sizes > 8)
    if len(long_slices):
        block_counts = (sizes[long_slices] - 1) // 8
        slice_indices = np.repeat(long_slices, block_counts)
        offsets = 8 * concat_ranges(np.ones_like(block_counts), block_counts)
        blocks = leading_bytes(
            data, starts[slice_indices] + offsets, sizes[slice_indices] - offsets
        )
        block_hashes = mix64(blocks ^ mix64(offsets.astype(np.uint64)))
        hashes[long_slices] += np.add.reduceat(
            block_hashes, np.cumsum(block_counts) - block_counts
        )
    return hashes


class WordIndex:
    """A flat index of the words in several texts. Text ``i`` has ``counts[i]`` words starting at ``first[i]``."""

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITE_SPACE):
        self.data = b" ".join([b"", *texts, b""])
        is_separator = np.frombuffer(
            self.data.translate(bytes(byte in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        self.starts = boundaries[::2]
        self.sizes = boundaries[1::2] - boundaries[::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.sizes)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the ``word_indices``."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def extent(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets in ``data`` of each word span ``[start, stop)``."""
        return self.starts[start], self.starts[stop - 1] + self.sizes[stop - 1]
