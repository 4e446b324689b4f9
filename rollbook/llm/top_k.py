"""Exact top-k inner product search using histogram-based selection.

Sorting all scores would shuffle one row per query-vector pair. Instead, each task scores its
vectors against a block of queries and emits only histograms. The merged histograms locate the bin
containing each query's k-th score, and that bin is subdivided until it is one value wide. A final
pass keeps the scores at or above that threshold. Vectors are never shuffled, and a task's histogram
output does not grow with its row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.errors import InvalidRequest, require_range
from rollbook.llm.arrays import from_list_array, offsets_to_segment_ids, concat_ranges
from rollbook.operators.ordering import OrderedGroups
from rollbook.sources.scratch import write_scratch_table, scoped_scratch_tables
from rollbook.sources.tables import create_empty_df

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
_HISTOGRAM_BINS = 1_024
_TILE_QUERIES = 256
_TILE_VECTORS = 2_048


def quantize(vector_col: str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``; return null if any is null, infinite or NaN."""
    components = F.col(vector_col).cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(components, lambda x: F.floor(scale * x)))


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int, queries_per_block: int = 8_192
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to
    the smaller id, and a query never matches its own id. Rows with a null id, vector or component
    are dropped, and shorter vectors are zero-padded. Neither input is deduplicated. Raises
    ``InvalidRequest`` if the vector norms are large enough that a score could overflow.

    At most ``queries_per_block`` queries are broadcast at a time.
    """
    require_range("k", k, 1, 100_000)
    require_range("queries_per_block", queries_per_block, 1, 65_536)
    spark = vectors.sparkSession
    results = [create_empty_df(spark, StructType.fromDDL(_RESULT_SCHEMA))]
    with scoped_scratch_tables(spark) as materialize:
        vectors, queries = materialize(_filter_valid_vectors(vectors)), materialize(
            _filter_valid_vectors(queries)
        )
        numbered = materialize(
            OrderedGroups(queries, []).number(queries, ["vec_id", "vector"], "query_no")
        )
        squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
        (max_norm,) = vectors.selectExpr(
            f"sqrt(zeroifnull(max({squared_norm})))"
        ).first()
        for start in range(1, numbered.count() + 1, queries_per_block):
            block_queries = numbered.filter(
                F.col("query_no").between(start, start + queries_per_block - 1)
            )
            block = _init_score_ranges(block_queries.toArrow(), max_norm, k)
            while (block.low < block.high).any():
                block = _narrow_score_ranges(block, vectors)
            results.append(write_scratch_table(_select_top_k(block, vectors, k)))
    return reduce(DataFrame.union, results)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    return typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


@dataclass(frozen=True)
class _QueryBlock:
    """Search state: each query's k-th score is the ``needed``-th highest in ``[low, high]``."""

    ids: np.ndarray
    matrix: np.ndarray
    low: np.ndarray
    high: np.ndarray
    needed: np.ndarray

    def bin_widths(self) -> np.ndarray:
        return (self.high - self.low) // _HISTOGRAM_BINS + 1

    def histograms(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bin a task's scores in descending order, down to the last bin that may hold the k-th."""
        counts = np.zeros((len(self.ids), _HISTOGRAM_BINS), np.int32)
        widths = self.bin_widths()
        for query_slice, _, scores in self._score(batches):
            high = self.high[query_slice, None]
            in_range = (scores >= self.low[query_slice, None]) & (scores <= high)
            flat_bins = (high - scores) // widths[
                query_slice, None
            ] + _HISTOGRAM_BINS * np.arange(len(high))[:, None]
            tile_counts = np.bincount(
                flat_bins[in_range], minlength=high.size * _HISTOGRAM_BINS
            )
            counts[query_slice] += tile_counts.reshape(-1, _HISTOGRAM_BINS)
        n_above = counts.cumsum(axis=1, dtype=np.int32) - counts
        query_idx, bin_idx = np.nonzero((counts > 0) & (n_above < self.needed[:, None]))
        yield pa.record_batch(
            [query_idx, self.needed[query_idx], bin_idx, counts[query_idx, bin_idx]],
            ["query", "needed", "bin", "n"],
        )

    def survivors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield top-k candidates: scores above the k-th, plus ties that could win the tie-break."""
        for query_slice, ids, scores in self._score(batches):
            ties = scores == self.low[query_slice, None]
            ties &= ties.cumsum(axis=1) <= self.needed[query_slice, None]
            query_idx, vector_idx = np.nonzero(
                ties | (scores > self.low[query_slice, None])
            )
            yield pa.record_batch(
                {
                    "query": query_idx + query_slice.start,
                    "query_id": self.ids[query_slice][query_idx],
                    "vec_id": ids[vector_idx],
                    "score": scores[query_idx, vector_idx],
                }
            )

    def _score(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield score tiles, each sorted by ``vec_id``, with self-matches masked to ``low - 1``."""
        for batch in batches:
            for vector_start in range(0, len(batch), _TILE_VECTORS):
                rows = batch.slice(vector_start, _TILE_VECTORS).sort_by("vec_id")
                ids = rows["vec_id"].to_numpy()
                matrix = _to_matrix(rows["vector"], self.matrix.shape[1]).astype(
                    self.matrix.dtype
                )
                for query_start in range(0, len(self.ids), _TILE_QUERIES):
                    query_slice = slice(query_start, query_start + _TILE_QUERIES)
                    scores = (self.matrix[query_slice] @ matrix.T).astype(np.int64)
                    is_self_match = self.ids[query_slice, None] == ids
                    yield query_slice, ids, np.where(
                        is_self_match, self.low[query_slice, None] - 1, scores
                    )


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width``.

    Truncating to the query width is safe because extra components cannot affect the score.
    """
    values, offsets = from_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros(
        (len(lengths), lengths.max() if width is None else width), np.int64
    )
    columns = concat_ranges(0, lengths)
    in_bounds = columns < matrix.shape[1]
    matrix[offsets_to_segment_ids(offsets)[in_bounds], columns[in_bounds]] = values[
        in_bounds
    ]
    return matrix


def _init_score_ranges(queries: pa.Table, max_norm: float, k: int) -> _QueryBlock:
    """Initialize each query's score range from the product of the norms (Cauchy-Schwarz bound)."""
    matrix = _to_matrix(queries["vector"])
    bounds = np.linalg.norm(matrix, axis=1) * max_norm * (1 + 1e-9) + 1
    if bounds.max() >= 2**61:
        raise InvalidRequest(
            "the inner products of these vectors may not fit in 64 bits"
        )
    high = bounds.astype(np.int64)
    # Multiplying doubles is much faster than integers, and is exact while sums stay below 2**53.
    matrix = matrix.astype(float) if bounds.max() < 2**53 else matrix
    return _QueryBlock(
        queries["vec_id"].to_numpy(), matrix, -high, high, np.full(len(high), k)
    )


def _narrow_score_ranges(block: _QueryBlock, vectors: DataFrame) -> _QueryBlock:
    """Narrow each range to the bin of the k-th score, or of the lowest if fewer than k exist."""
    bin_window = Window.partitionBy("query").orderBy("bin")
    cutoff_bins = (
        vectors.mapInArrow(
            block.histograms, "query bigint, needed bigint, bin bigint, n int"
        )
        .groupBy("query", "needed", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("above", F.sum("n").over(bin_window) - F.col("n"))
        .filter("above < needed")
        .groupBy("query")
        .agg(F.max("bin"), F.max("above"))
    )
    query_idx, *values = (column.to_numpy() for column in cutoff_bins.toArrow().columns)
    bin_idx, n_above = np.zeros((2, len(block.ids)), np.int64)
    bin_idx[query_idx], n_above[query_idx] = values
    high = block.high - bin_idx * block.bin_widths()
    low = np.maximum(high - block.bin_widths() + 1, block.low)
    return replace(block, low=low, high=high, needed=block.needed - n_above)


def _select_top_k(block: _QueryBlock, vectors: DataFrame, k: int) -> DataFrame:
    candidates = vectors.mapInArrow(
        block.survivors, "query bigint, query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
