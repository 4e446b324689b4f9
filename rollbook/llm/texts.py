"""UTF-8 text buffers and hashing utilities, processed in blocks that fit in the CPU cache."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    counts_to_offsets,
    concat_ranges,
    mix64,
    segment_sums,
    find_true_runs,
)
from rollbook.session import use_small_arrow_batches

_BLOCK_BYTES = 1 << 18
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1, others to 0."""
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class TextBuffer:
    """A batch of texts in one buffer, newline-terminated so that words never span two texts."""

    def __init__(self, items: Sequence[bytes]):
        self.items = items
        self.offsets = counts_to_offsets(
            np.fromiter(map(len, items), np.int64, len(items)) + 1
        )
        # Pad the buffer so that an 8-byte read from any position in a text stays in bounds.
        self.data = b"\n".join([*items, b"\n" * 8])

    def __len__(self) -> int:
        return len(self.items)

    def lower(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased."""
        return TextBuffer([item.lower() for item in self.items])

    def flags(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the buffer's bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count each text's bytes in a ``byte_class``, which must not include the line feed."""
        return segment_sums(self.flags(class_table), self.offsets)


class WordSpans:
    """Words as maximal runs of a ``byte_class``; text i has words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: TextBuffer, class_table: bytes):
        self._data = texts.data
        self.starts, self.stops = find_true_runs(texts.flags(class_table))
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return string_hashes(self._data, self.starts, self.stops - self.starts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))


def string_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each given substring of a ``TextBuffer``'s data."""
    windows = _sliding_uint64_view(data)
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_ids = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_ids] - 1) // 8
    string_ids = np.repeat(long_ids, n_tail_chunks)
    byte_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = windows[starts[string_ids] + byte_offsets]
    tail_chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[string_ids] - byte_offsets, 8)]
    tail_chunks = mix64(mix64(tail_chunks) + byte_offsets.astype(np.uint64))
    hashes[long_ids] += segment_sums(
        tail_chunks, counts_to_offsets(n_tail_chunks), np.uint64
    )
    return mix64(hashes + lengths.astype(np.uint64))


def ngram_hashes(hashes: np.ndarray, remaining: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each word, truncated at its text's end."""
    ngrams, factor = hashes.copy(), 1
    for step in range(1, min(length, len(hashes))):
        factor = factor * int(GOLDEN_GAMMA) % 2**64
        ngrams[:-step] += hashes[step:] * np.uint64(factor) * (remaining[:-step] > step)
    return mix64(ngrams)


def rolling_hashes(data: bytes, length: int) -> np.ndarray:
    """Return a 64-bit hash of every window of ``length`` bytes, indexed by start offset."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    window_size = 8 if length >= 8 else 1
    hashes = (
        _sliding_uint64_view(data)
        if window_size == 8
        else np.frombuffer(data, np.uint8)
    ) * GOLDEN_GAMMA
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        window_size += step
    return hashes


def iter_text_blocks(
    column: pa.Array, max_bytes: int = _BLOCK_BYTES
) -> Iterator[tuple[slice, TextBuffer]]:
    """Split a binary column into blocks, yielding each block's row slice and texts."""
    column = column.fill_null(b"")
    for row_slice in bounded_slices(pc.binary_length(column).to_numpy() + 1, max_bytes):
        yield row_slice, TextBuffer(column[row_slice].to_pylist())


def map_text_blocks(
    func: Callable[[TextBuffer], pa.Array], result_type: str, text_col: str = "text"
) -> Column:
    """Apply ``func``, which returns one value per text, block by block in an Arrow UDF.

    Spark sets the Arrow batch size per session, not per UDF, so this keeps it small session-wide.
    """
    use_small_arrow_batches(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_blocks(batch):
                yield func(texts)

    return F.arrow_udf(process_batches, result_type)(F.col(text_col).cast("binary"))


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of every 8-byte window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)
