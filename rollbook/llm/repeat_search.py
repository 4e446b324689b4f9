"""Executor-side functions for ``repeats``: anchor selection, text splitting and suffix array search."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from rollbook.llm.arrays import (
    bounded_slices,
    equal_run_offsets,
    counts_to_offsets,
    concat_ranges,
    breaks_to_offsets,
    segment_sums,
    to_struct_array,
)
from rollbook.llm.suffix_array import suffix_arrays
from rollbook.llm.texts import TextBuffer, rolling_hashes, iter_text_blocks

ANCHOR_RUNS_TYPE = (
    "array<struct<anchor: bigint, start: int, stop: int, occurrences: int>>"
)
PIECE_SCHEMA = "home_doc bigint, home_tile int, doc bigint, variant bigint, start int, piece binary"
RANGE_SCHEMA = "doc bigint, variant bigint, start int, stop int"
VERDICT_SCHEMA = f"{RANGE_SCHEMA}, unsettled binary"
BUCKET_PAYLOAD_SCHEMA = "bucket bigint, parcel binary"
_POSITION_COLUMNS = ("doc", "variant", "start")
_OCCURRENCE_DTYPE = np.dtype(
    [("digest", "<i8", 2), ("doc", "<i8"), ("variant", "<i8"), ("start", "<i4")]
)

MAX_WINDOW_BYTES = 2_048
PIECE_WINDOWS = 1_024
WINDOWS_PER_BUCKET = 1 << 19
_LANE_BYTES = 8_192
_BYTES_PER_SORT = 3 << 20
_WINDOWS_PER_STEP = 1 << 16


def find_anchor_runs(window: int, texts: TextBuffer) -> pa.Array:
    """Return each text's runs of windows that share an anchor, with a bound on its occurrences per run."""
    starts, anchors, occurrences = map(
        np.concatenate, _find_anchor_changes(texts.data, window)
    )
    # The whole buffer is scanned at once, so select the anchor changes within each text's windows.
    text_starts = texts.offsets[:-1]
    window_stops = texts.offsets[1:] - window
    first_change = np.searchsorted(starts, text_starts, "right") - 1
    counts = np.where(
        window_stops > text_starts,
        np.searchsorted(starts, window_stops) - first_change,
        0,
    )
    changes = concat_ranges(first_change, counts)
    text_ids = np.repeat(np.arange(len(texts)), counts)
    run_offsets = equal_run_offsets(text_ids, anchors[changes])
    text_ids = text_ids[run_offsets[:-1]]
    run_first = changes[run_offsets[:-1]]
    run_last = changes[run_offsets[1:] - 1]
    stops = np.minimum(
        np.append(starts, len(texts.data))[run_last + 1], window_stops[text_ids]
    )
    fields = to_struct_array(
        anchor=anchors[run_first].view(np.int64),
        start=np.maximum(starts[run_first] - text_starts[text_ids], 0).astype(np.int32),
        stop=(stops - text_starts[text_ids]).astype(np.int32),
        occurrences=segment_sums(occurrences[changes], run_offsets, np.int32),
    )
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), fields)


def _find_anchor_changes(data: bytes, window: int) -> tuple[list[np.ndarray], ...]:
    """Return, per chunk, the window offsets where the anchor changes, the anchor hashes, and the
    number of positions at which each anchor is selected before the next change."""
    anchor_bytes = min(window, max(8, min(32, window // 3)))
    n_candidates = window - anchor_bytes + 1
    position_mask = np.uint64(2 * _WINDOWS_PER_STEP - 1)
    starts, anchors, occurrences = (
        [np.zeros(0, dtype)] for dtype in (np.int64, np.uint64, np.int64)
    )
    last_position = -1
    for base in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
        hashes = rolling_hashes(
            data[base : base + _WINDOWS_PER_STEP + window - 1], anchor_bytes
        )
        # Pack the position into the low bits so the sliding minimum locates the leftmost smallest hash.
        minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        positions = (minima & position_mask).view(np.int64)
        changes = np.flatnonzero(np.diff(positions, prepend=last_position - base))
        last_position = base + positions[-1]
        anchor_hashes = hashes[positions[changes]]
        run_offsets = equal_run_offsets(anchor_hashes)
        starts.append(base + changes[run_offsets[:-1]])
        anchors.append(anchor_hashes[run_offsets[:-1]])
        occurrences.append(np.diff(run_offsets))
    return starts, anchors, occurrences


def split_into_pieces(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each text's adjacent runs that share a group key, then split them into bounded pieces."""
    for batch in batches:
        for row_slice, texts in iter_text_blocks(batch["text"]):
            run_lists = batch["runs"][row_slice]
            row_ids = np.repeat(
                np.arange(len(texts)), run_lists.value_lengths().to_numpy()
            )
            fields = [field.to_numpy() for field in run_lists.flatten().flatten()]
            order = np.lexsort((fields[0], row_ids))
            start, stop, home_doc, home_tile = (field[order] for field in fields)
            segment_ids = np.cumsum(start != np.roll(stop, 1))
            merged_offsets = equal_run_offsets(
                row_ids, segment_ids, home_doc, home_tile
            )
            merged_stops = stop[merged_offsets[1:] - 1]
            counts = -((start[merged_offsets[:-1]] - merged_stops) // PIECE_WINDOWS)
            run_ids = np.repeat(merged_offsets[:-1], counts)
            starts = start[run_ids] + PIECE_WINDOWS * concat_ranges(0, counts)
            stops = (
                np.minimum(starts + PIECE_WINDOWS, np.repeat(merged_stops, counts))
                + window
                - 1
            )
            piece_ranges = zip(
                row_ids[run_ids].tolist(), starts.tolist(), stops.tolist(), strict=True
            )
            yield pa.record_batch(
                {
                    "home_doc": home_doc[run_ids],
                    "home_tile": home_tile[run_ids],
                    "doc": batch["doc"][row_slice].take(row_ids[run_ids]),
                    "variant": batch["variant"][row_slice].take(row_ids[run_ids]),
                    "start": starts.astype(np.int32),
                    "piece": [
                        texts.items[row_id][begin:end]
                        for row_id, begin, end in piece_ranges
                    ],
                }
            )


def find_repeats_in_pieces(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated and unresolved ranges of pieces sorted by group key, then by position.

    When a group spans several suffix arrays, the first occurrences from each are compared by digest.
    The remaining first occurrences are unresolved if their group may extend into another batch.
    """
    for batch in batches:
        pieces = _Pieces(batch, window)
        lanes, is_split = pieces.lanes()
        lane_pieces = np.fromiter(chain.from_iterable(lanes), np.int64)
        lane_offsets = counts_to_offsets(np.fromiter(map(len, lanes), np.int64))
        lane_bytes = segment_sums(pieces.sizes[lane_pieces], lane_offsets)
        is_repeat = np.zeros(pieces.offsets[-1], bool)
        n_sorts = -(-lane_bytes.sum() // _BYTES_PER_SORT)
        for chunk in bounded_slices(
            lane_bytes, lane_bytes.sum() // n_sorts + _LANE_BYTES
        ):
            chunk_pieces = lane_pieces[
                lane_offsets[chunk.start] : lane_offsets[chunk.stop]
            ]
            is_repeat[pieces.repeated_windows(chunk_pieces, lane_bytes[chunk])] = True
        candidates = pieces.windows(is_split)
        candidates = candidates[~is_repeat[candidates]]
        is_repeat[candidates[_duplicate_indices(pieces.digests(candidates))]] = True
        yield pieces.verdicts(np.flatnonzero(is_repeat), with_bytes=False)
        unresolved = pieces.windows(pieces.at_edge())
        yield pieces.verdicts(unresolved[~is_repeat[unresolved]], with_bytes=True)


def partition_unresolved_windows(
    window: int, n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition unresolved windows, packing digests and positions into one payload per bucket."""
    for batch in batches:
        counts = batch["stop"].to_numpy() - batch["start"].to_numpy() - window + 1
        for chunk in bounded_slices(counts, WINDOWS_PER_BUCKET):
            runs, occurrences = batch[chunk], np.empty(
                counts[chunk].sum(), _OCCURRENCE_DTYPE
            )
            occurrences["digest"] = _window_digests(
                runs["unsettled"].to_pylist(), window
            )
            occurrences["start"] = concat_ranges(
                runs["start"].to_numpy(), counts[chunk]
            )
            for name in ("doc", "variant"):
                occurrences[name] = runs[name].to_numpy().repeat(counts[chunk])
            buckets = occurrences["digest"][:, 0] % n_buckets
            order = np.argsort(buckets)
            bucket_indices = np.split(order, equal_run_offsets(buckets[order])[1:-1])
            payloads = [occurrences[indices].tobytes() for indices in bucket_indices]
            yield pa.record_batch({"bucket": np.unique(buckets), "parcel": payloads})


def find_repeats_in_bucket(window: int, payloads: pa.Table) -> pa.Table:
    """Return the byte ranges of the windows in one bucket that duplicate an earlier window."""
    occurrences = np.frombuffer(
        b"".join(payloads["parcel"].to_pylist()), _OCCURRENCE_DTYPE
    )
    occurrences = occurrences[
        np.lexsort([occurrences[name] for name in reversed(_POSITION_COLUMNS)])
    ]
    # Deduplicate by position so that duplicate input rows do not count as repeats.
    occurrences = occurrences[
        equal_run_offsets(*(occurrences[name] for name in _POSITION_COLUMNS))[:-1]
    ]
    repeats = occurrences[_duplicate_indices(occurrences["digest"])]
    return pa.table(
        {name: repeats[name] for name in _POSITION_COLUMNS}
        | {"stop": repeats["start"] + window}
    )


def _window_digests(runs: list[bytes], window: int) -> np.ndarray:
    """Return a 128-bit digest of every window in each byte string, as rows of two int64 values."""
    contents = (
        run[start : start + window]
        for run in runs
        for start in range(len(run) - window + 1)
    )
    return (
        np.fromiter(map(xxh3_128_digest, contents), "S16").view(np.int64).reshape(-1, 2)
    )


def _duplicate_indices(digests: np.ndarray) -> np.ndarray:
    """Return the indices of rows that duplicate an earlier row."""
    order = np.lexsort(digests.T)
    return np.delete(order, equal_run_offsets(*digests[order].T)[:-1])


class _Pieces:
    """A batch's deduplicated pieces in one buffer. Windows are identified by their buffer offset."""

    def __init__(self, batch: pa.RecordBatch, window: int):
        position_keys = (batch[name].to_numpy() for name in _POSITION_COLUMNS)
        self._batch = batch = batch.take(equal_run_offsets(*position_keys)[:-1])
        self._window = window
        self._homes = equal_run_offsets(
            batch["home_doc"].to_numpy(), batch["home_tile"].to_numpy()
        )
        self._items = batch["piece"].to_pylist()
        self._data = b"".join(self._items)
        self.sizes = np.fromiter(map(len, self._items), np.int64)
        self.offsets = counts_to_offsets(self.sizes)

    def lanes(self) -> tuple[list[list[int]], np.ndarray]:
        """Pack pieces into lanes, one per suffix array, and flag those whose group spans several.

        Every lane of a split group starts with the group's earliest piece, which resolves most windows.
        """
        lanes = []
        free_bytes = 0
        sizes = self.sizes.tolist()
        group_bytes = segment_sums(self.sizes, self._homes)
        for (first, stop), required_bytes in zip(
            pairwise(self._homes.tolist()), group_bytes, strict=True
        ):
            if required_bytes > free_bytes:
                lanes.append([])
                free_bytes = _LANE_BYTES
            for piece_id in range(first, stop):
                if sizes[piece_id] > free_bytes:
                    lanes.append([first])
                    free_bytes = _LANE_BYTES - sizes[first]
                lanes[-1].append(piece_id)
                free_bytes -= sizes[piece_id]
        return lanes, np.repeat(group_bytes > _LANE_BYTES, np.diff(self._homes))

    def at_edge(self) -> np.ndarray:
        """Return a mask of the pieces in the first or last group of the batch."""
        piece_ids = np.arange(len(self.sizes))
        return (piece_ids < self._homes[1]) | (piece_ids >= self._homes[-2])

    def windows(self, pieces: np.ndarray) -> np.ndarray:
        """Return the offsets of all windows in the selected pieces."""
        return concat_ranges(
            self.offsets[:-1][pieces], self.sizes[pieces] - self._window + 1
        )

    def digests(self, windows: np.ndarray) -> np.ndarray:
        """Return the digests of the given windows, which must be in ascending order."""
        return _window_digests(self._covered(*self._runs(windows)), self._window)

    def repeated_windows(
        self, piece_ids: np.ndarray, lane_bytes: np.ndarray
    ) -> np.ndarray:
        """Suffix-sort the lanes to group equal windows, and return all but the earliest of each."""
        data = b"".join([self._items[piece_id] for piece_id in piece_ids.tolist()])
        suffixes = suffix_arrays(data, lane_bytes)
        sizes = self.sizes[piece_ids]
        window_ids = np.full(len(data), -1, np.int32)
        window_ids[
            concat_ranges(counts_to_offsets(sizes)[:-1], sizes - self._window + 1)
        ] = self.windows(piece_ids)
        suffixes = suffixes[window_ids.take(suffixes) >= 0]
        run_offsets = breaks_to_offsets(
            _adjacent_windows_differ(data, suffixes, self._window), len(suffixes)
        )
        windows = window_ids.take(suffixes)
        earliest = np.minimum.reduceat(windows, run_offsets[:-1])
        return windows[windows != earliest.repeat(np.diff(run_offsets))]

    def verdicts(self, windows: np.ndarray, with_bytes: bool) -> pa.RecordBatch:
        """Convert ascending window offsets to the byte ranges they cover in their documents."""
        run_starts, counts = self._runs(windows)
        piece_ids = np.searchsorted(self.offsets, run_starts, "right") - 1
        starts = (
            self._batch["start"].to_numpy()[piece_ids]
            + run_starts
            - self.offsets[piece_ids]
        )
        contents = (
            self._covered(run_starts, counts)
            if with_bytes
            else [None] * len(run_starts)
        )
        return pa.record_batch(
            {
                "doc": self._batch["doc"].take(piece_ids),
                "variant": self._batch["variant"].take(piece_ids),
                "start": starts.astype(np.int32),
                "stop": (starts + counts + self._window - 1).astype(np.int32),
                "unsettled": pa.array(contents, pa.binary()),
            }
        )

    def _runs(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each run of consecutive windows within a piece."""
        is_piece_start = np.zeros(self.offsets[-1], bool)
        is_piece_start[self.offsets[:-1]] = True
        run_offsets = breaks_to_offsets(
            (np.diff(windows) != 1) | is_piece_start[windows[1:]], len(windows)
        )
        return windows[run_offsets[:-1]], np.diff(run_offsets)

    def _covered(self, starts: np.ndarray, counts: np.ndarray) -> list[bytes]:
        stops = starts + counts + self._window - 1
        return [
            self._data[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
        ]


def _adjacent_windows_differ(
    data: bytes, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return whether the window at each offset in ``starts`` differs from the one at the next."""
    contents = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=1)
    differs = np.empty(len(starts) - 1, bool)
    for offset in range(0, len(differs), 4_096):
        chunk = contents[starts[offset : offset + 4_097]]
        differs[offset : offset + 4_096] = chunk[1:] != chunk[:-1]
    return differs
