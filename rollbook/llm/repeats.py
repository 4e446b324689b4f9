"""Exact substring deduplication with suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within a document. A single suffix array over the
corpus would make equal windows adjacent. Instead, Spark shuffles equal windows into the same group,
and the groups are searched with many small suffix arrays.

1. A window's *anchor* is its minimizer: the shorter substring with the smallest hash. Equal windows
   have equal anchors, so a window whose anchor occurs once in the corpus is not repeated.
2. Every other anchor gets a *group key* (``home_doc``, ``home_tile``) based on where it first
   occurs. A copied passage has the same key throughout, so it is shuffled as one *piece* rather
   than window by window.
3. Pieces are range-partitioned by group key and position, which spreads a skewed group over many
   tasks, then suffix-sorted. A window that equals an earlier one in its suffix array is a repeat.
4. When a group spans several suffix arrays, the first occurrences from each are compared by digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.errors import require_range
from rollbook.llm import repeat_search as search
from rollbook.llm.frames import document_key, with_lookup_columns
from rollbook.llm.texts import map_text_blocks
from rollbook.operators.crowds import SkewedKeys
from rollbook.sources.scratch import (
    Materializer,
    write_scratch_table,
    scoped_scratch_tables,
)

_DOCUMENT_KEY = ["doc", "variant"]
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def mark_repeats(documents_df: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add a ``repeats`` column of the maximal byte ranges covered by windows that also occur earlier.

    Occurrences are ordered by ``document_key``, then by offset within the document. Windows may
    overlap but never span documents. Ranges are sorted, half-open ``[start, stop)`` byte offsets
    into the UTF-8 text. Null texts and texts shorter than ``min_bytes`` have no ranges. Rows with
    the same id and text are treated as one document and get the same ranges.
    """
    return with_lookup_columns(
        documents_df,
        _find_repeated_spans(documents_df, min_bytes),
        document_key(),
        lambda match: {
            "repeats": F.coalesce(match["spans"], F.array().cast(_SPANS_TYPE))
        },
    )


def remove_repeats(documents_df: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the ``mark_repeats`` ranges from ``text``, keeping each passage's first occurrence.

    A partially covered multi-byte character is removed entirely. No rows are dropped, even if their
    text becomes empty, and null texts stay null.
    """
    return with_lookup_columns(
        documents_df,
        _find_repeated_spans(documents_df, min_bytes),
        document_key(),
        lambda match: {
            "text": bytes_outside_spans(
                "text", match["spans"], whole_characters=True
            ).cast("string")
        },
    )


def bytes_outside_spans(
    text_col: str, spans: Column, *, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text_col`` that fall outside ``spans``, which must be sorted."""

    def strip_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            rows = zip(texts, span_lists, strict=True)
            stripped = (
                _remove_spans(data.as_py(), row_spans.as_py(), whole_characters)
                for data, row_spans in rows
            )
            yield pa.array(stripped, pa.binary(), size=len(texts))

    return F.arrow_udf(strip_spans, "binary")(F.col(text_col).cast("binary"), spans)


def _remove_spans(
    data: bytes | None, spans: list[dict] | None, whole_characters: bool
) -> bytes | None:
    if not spans:
        return data
    starts = [0, *(span["stop"] for span in spans)]
    stops = [*(span["start"] for span in spans), len(data)]
    parts = (data[start:stop] for start, stop in zip(starts, stops, strict=True))
    if whole_characters:
        parts = (part.decode(errors="ignore").encode() for part in parts)
    return b"".join(parts)


def _find_repeated_spans(documents_df: DataFrame, window: int) -> DataFrame:
    require_range("min_bytes", window, 1, search.MAX_WINDOW_BYTES)
    key_cols = (expr.alias(name) for name, expr in document_key().items())
    texts_df = documents_df.select(
        *key_cols, F.col("text").cast("binary").alias("text")
    )
    texts_df = texts_df.filter(F.length("text") >= window)
    with scoped_scratch_tables(documents_df.sparkSession) as materialize:
        candidates_df = texts_df.join(
            _find_candidate_runs(texts_df, window, materialize), _DOCUMENT_KEY
        )
        pieces_df = materialize(
            candidates_df.mapInArrow(
                partial(search.split_into_pieces, window), search.PIECE_SCHEMA
            )
        )
        sort_cols = ["home_doc", "home_tile", *_DOCUMENT_KEY, "start"]
        results_df = materialize(
            pieces_df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .mapInArrow(
                partial(search.find_repeats_in_pieces, window), search.VERDICT_SCHEMA
            )
        )
        repeats_df = results_df.filter("unsettled IS NULL").select(
            *_DOCUMENT_KEY, "start", "stop"
        )
        return write_scratch_table(
            _merge_ranges(
                repeats_df.union(_find_cross_batch_repeats(results_df, window))
            )
        )


def _find_candidate_runs(
    texts_df: DataFrame, window: int, materialize: Materializer
) -> DataFrame:
    """Return each document's ``runs`` of windows with a non-unique anchor, and their group keys."""
    with scoped_scratch_tables(texts_df.sparkSession) as materialize_temp:
        runs_col = map_text_blocks(
            partial(search.find_anchor_runs, window), search.ANCHOR_RUNS_TYPE
        )
        anchors_df = materialize_temp(
            texts_df.select(*_DOCUMENT_KEY, F.inline(runs_col))
        )
        group_keys_df = anchors_df.groupBy("anchor").agg(
            F.min("doc").alias("home_doc"),
            F.expr(f"int(min(start) DIV {search.PIECE_WINDOWS}) AS home_tile"),
            F.sum("occurrences").alias("occurrences"),
        )
        group_keys_df = materialize_temp(group_keys_df.filter("occurrences > 1"))
        keyed_runs_df = SkewedKeys(group_keys_df, ["anchor"], "occurrences").join(
            anchors_df, group_keys_df.drop("occurrences")
        )
        by_document = keyed_runs_df.repartition(*_DOCUMENT_KEY).groupBy(*_DOCUMENT_KEY)
        run_struct = F.struct("start", "stop", "home_doc", "home_tile")
        return materialize(by_document.agg(F.collect_set(run_struct).alias("runs")))


def _find_cross_batch_repeats(results_df: DataFrame, window: int) -> DataFrame:
    """Find windows that are the first occurrence in their batch of pieces but not in the corpus.

    Equal digests hash to the same bucket. The bucket count scales to keep buckets small, and skew
    is limited because even the most frequent window is emitted at most once per batch.
    """
    unresolved_df = results_df.filter("unsettled IS NOT NULL")
    (n_windows,) = unresolved_df.selectExpr(
        f"zeroifnull(sum(stop - start - {window - 1}))"
    ).first()
    n_partitions = int(results_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, n_windows // search.WINDOWS_PER_BUCKET + 1)
    return (
        unresolved_df.mapInArrow(
            partial(search.partition_unresolved_windows, window, n_buckets),
            search.BUCKET_PAYLOAD_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda payloads: search.find_repeats_in_bucket(window, payloads),
            search.RANGE_SCHEMA,
        )
    )


def _merge_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges, returning one row per document."""
    window_spec = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("span_no", F.count_if("after_gap").over(window_spec))
        .groupBy(*_DOCUMENT_KEY, "span_no")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
