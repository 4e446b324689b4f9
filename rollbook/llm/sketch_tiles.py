"""Pairwise sketch comparison within a *tile*, a bounded subset of the pairs in one LSH band bucket."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import (
    bounded_slices,
    equal_run_offsets,
    from_list_array,
    concat_ranges,
)
from rollbook.llm.sketches import ODD_SKETCH_WORDS, Similarity

TILE_KEY = ("band", "low_block", "high_block")
CANDIDATE_PAIR_SCHEMA = "node bigint, partner bigint, distance bigint, has_more boolean"
_PAIRS_PER_STEP = 1 << 20
_WORDS_PER_STEP = 1 << 16


def generate_candidate_pairs(
    similarity: Similarity, most: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the nearest candidate neighbors of each node in each tile, excluding its own component.

    Each node keeps up to ``most`` neighbors with a smaller node ID and as many with a larger one;
    ``has_more`` indicates that the list was truncated.

    Input must be sorted by tile and block. A tile with two blocks yields only cross-block pairs.
    """
    for batch in _rebatch_by_tile(batches):
        sketches = _Sketches(batch, similarity)
        keys = [batch[name].to_numpy() for name in (*TILE_KEY, "block")]
        tile_offsets = equal_run_offsets(*keys[:-1])
        block_offsets = equal_run_offsets(*keys)
        row_ids = np.arange(len(batch))
        first_partner = np.where(
            keys[1] == keys[2],
            row_ids + 1,
            block_offsets[1:].repeat(np.diff(block_offsets)),
        )
        n_partners = tile_offsets[1:].repeat(np.diff(tile_offsets)) - first_partner
        for chunk in bounded_slices(n_partners, _PAIRS_PER_STEP):
            left = row_ids[chunk].repeat(n_partners[chunk])
            right = concat_ranges(first_partner[chunk], n_partners[chunk])
            yield _select_nearest_neighbors(*sketches.plausible(left, right), most)


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = equal_run_offsets(
            *(combined[name].to_numpy() for name in TILE_KEY)
        )[-2]
        pending = [combined[last_tile_start:]]
        yield combined[:last_tile_start]
    yield from pending


class _Sketches:
    def __init__(self, batch: pa.RecordBatch, similarity: Similarity):
        self._similarity = similarity
        self._nodes, self._components, self._sizes = (
            batch[name].to_numpy() for name in ("node", "component", "n_shingles")
        )
        self._odd = from_list_array(batch["odd_sketch"])[0].reshape(
            -1, ODD_SKETCH_WORDS
        )
        self._parity, self._parity_offsets = from_list_array(batch["set_parity"])

    def plausible(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the node IDs and distances of the row pairs that pass every filter.

        The odd sketch filter is permissive, so the parity bitmaps of the full sets are checked next.
        Their Hamming distance is a lower bound, usually tight, on the number of differing shingles.
        """
        similarity, sizes = self._similarity, self._sizes
        mask = self._components[left] != self._components[right]
        mask &= similarity.allows(
            np.abs(sizes[left] - sizes[right]), sizes[left] + sizes[right]
        )
        left, right = left[mask], right[mask]
        mask = similarity.is_plausible(_hamming_distances(self._odd, left, right))
        left, right = left[mask], right[mask]
        distances = self._least_differences(left, right)
        mask = similarity.allows(distances, sizes[left] + sizes[right])
        return self._nodes[left[mask]], self._nodes[right[mask]], distances[mask]

    def _least_differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        widths = np.diff(self._parity_offsets)
        min_widths = np.minimum(widths[left], widths[right])
        distances = np.empty(len(left), np.int64)
        for width in np.unique(widths):
            pairs = np.flatnonzero(min_widths == width)
            is_used = np.zeros(len(widths), bool)
            is_used[left[pairs]] = is_used[right[pairs]] = True
            n_folds = widths[is_used] // width
            parity_words = self._parity[
                concat_ranges(self._parity_offsets[:-1][is_used], widths[is_used])
            ]
            folded = np.bitwise_xor.reduceat(
                parity_words.reshape(-1, width), n_folds.cumsum() - n_folds
            )
            folded_index = is_used.cumsum() - 1
            distances[pairs] = _hamming_distances(
                folded, folded_index[left[pairs]], folded_index[right[pairs]]
            )
        return distances


def _hamming_distances(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    bitmaps = bitmaps.view(np.uint64)
    distances = np.empty(len(left), np.int64)
    step = max(1, _WORDS_PER_STEP // bitmaps.shape[1])
    for chunk in (slice(start, start + step) for start in range(0, len(left), step)):
        diff_bits = bitmaps.take(left[chunk], axis=0) ^ bitmaps.take(
            right[chunk], axis=0
        )
        distances[chunk] = np.bitwise_count(diff_bits).sum(axis=1)
    return distances


def _select_nearest_neighbors(
    left: np.ndarray, right: np.ndarray, distances: np.ndarray, most: int
) -> pa.RecordBatch:
    node = np.append(left, right)
    partner = np.append(right, left)
    distance = np.tile(distances, 2)
    order = np.lexsort((partner, distance, partner > node, node))
    # Pairs that share several bands appear in several tiles. Deduplicate so each counts once toward the limit.
    order = order[equal_run_offsets(node[order], partner[order])[:-1]]
    group_offsets = equal_run_offsets(node[order], (partner > node)[order])
    n_selected = np.minimum(np.diff(group_offsets), most)
    nearest = order[concat_ranges(group_offsets[:-1], n_selected)]
    columns = {
        "node": node[nearest],
        "partner": partner[nearest],
        "distance": distance[nearest],
    }
    return pa.record_batch(
        columns | {"has_more": (np.diff(group_offsets) > most).repeat(n_selected)}
    )
