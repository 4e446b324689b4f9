"""Plan file compaction and validate existing compaction manifests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.errors import InvalidRequest
from rollbook.functions.rules import any_empty, first_match
from rollbook.ingest.manifests import BATCH_KEY
from rollbook.ingest.pages import STATE_KEY
from rollbook.operators.packing import pack_in_order
from rollbook.operators.tallies import sum_by_key
from rollbook.sources.layout import BUCKET_LAYOUT, StoreLayout
from rollbook.sources.scratch import checkpoint

DEFAULT_MAX_ROWS = 100_000

_HAS_COUNT_MISMATCH = """
    record_count IS NULL OR record_count IS DISTINCT FROM
        aggregate(batches, 0L, (total, b) -> try_add(total, coalesce(b.record_count, 0)))
"""
_IS_INVALID_ENTRY = (
    f"{any_empty('batch_file', 'checksum')} OR batches IS NULL OR {_HAS_COUNT_MISMATCH}"
)
_ENTRY_VALIDATION_RULES = {
    "INVALID_RECORD": f"{any_empty('source_state')} OR batch_count = 0",
    "INCOMPLETE_BATCH": """
        exists(batches, b -> b.batch_id IS NULL OR b.batch_offset IS NULL
            OR b.record_count IS NULL OR b.checksum IS NULL OR b.source_file IS NULL)
    """,
    "COUNT_MISMATCH": _HAS_COUNT_MISMATCH,
    "MISSING_CHECKSUM": any_empty("checksum"),
    "BAD_PATH": "startswith(path, folder) IS NOT TRUE",
    "DUPLICATE_BATCH": "zeroifnull(first_listings) < batch_count",
    "BAD_BATCH": """
        exists(batches, b -> b.batch_id <> concat_ws('_', run_id, source_state, b.batch_offset)
            OR b.batch_offset < 0 OR b.record_count < 1 OR b.checksum = '')
    """,
    "BAD_SOURCE_PATH": "exists(batches, b -> NOT startswith(b.source_file, source_folder))",
}
_LISTING_MATCHES = """
    listing.batch_offset = source_offset AND listing.record_count = record_count
    AND listing.checksum = checksum AND listing.source_uri = batch_file
"""


def assign_chunks(batches: DataFrame, predicate: str) -> DataFrame:
    """Add ``chunk_no`` and ``chunk_rows`` to the batches that match the SQL ``predicate``.

    Within each run and state, batches are packed in offset order into chunks of at most
    ``max_rows`` records. An oversized batch gets its own chunk.
    """
    keys = ("max_rows", *STATE_KEY)
    eligible = batches.filter(predicate).withColumn(
        "room", F.least("record_count", "max_rows")
    )
    packed = pack_in_order(eligible, keys, "source_offset", "room", "max_rows")
    chunk_rows = F.greatest("chunk_size", "record_count").alias("chunk_rows")
    return packed.select(*batches.columns, "chunk_no", chunk_rows).unionByName(
        batches.filter(f"({predicate}) IS NOT TRUE"), allowMissingColumns=True
    )


def plan_compaction(
    batches: DataFrame, row_limits: Sequence[int] = (DEFAULT_MAX_ROWS,)
) -> DataFrame:
    """Assign valid batches to compacted files for each row limit, without reading any files."""
    if min(row_limits) < 1:
        raise InvalidRequest("a compacted file must be allowed at least one row")
    max_rows = F.explode(F.lit(sorted(set(row_limits))).cast("array<bigint>")).alias(
        "max_rows"
    )
    candidates = batches.filter("verdict = 'OK'").select(
        max_rows, *BATCH_KEY, "source_state", "source_offset", "record_count"
    )
    return assign_chunks(checkpoint(candidates), "record_count <= max_rows")


def validate_entries(
    entries: DataFrame,
    layout: StoreLayout = BUCKET_LAYOUT,
    sources: StoreLayout | None = None,
) -> DataFrame:
    """Add ``batch_count`` and ``verdict`` (first validation error, or OK) to compaction entries.

    ``sources`` is the layout of the batch files, if they are in a different store.
    """
    # An entry has no duplicate batches if it contains the first occurrence of as many batch ids
    # as it has batches.
    first_occurrence_counts = (
        explode_batches(entries)
        .groupBy(*BATCH_KEY)
        .agg(F.min("entry_id").alias("entry_id"))
        .groupBy("entry_id")
        .agg(F.count("*").alias("first_listings"))
    )
    enriched = entries.join(first_occurrence_counts, "entry_id", "left").withColumns(
        {
            "batch_count": F.zeroifnull(F.array_size("batches")),
            "folder": layout.batch_folder(*STATE_KEY),
            "source_folder": (sources or layout).batch_folder(*STATE_KEY),
            "path": layout.source_path("batch_file"),
        }
    )
    verdict = first_match(_ENTRY_VALIDATION_RULES, "OK").alias("verdict")
    return enriched.select(*entries.columns, "batch_count", verdict)


def check_coverage(batches: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare extraction and compaction manifests batch by batch, for the compacted runs."""
    compacted = (
        explode_batches(entries)
        .groupBy(*BATCH_KEY)
        .agg(F.count("*").alias("times_listed"), F.max("listing").alias("listing"))
    )
    extracted = batches.join(entries.select("run_id").distinct(), "run_id", "semi")
    verdict_rules = {
        "NOT_COMPACTED": "times_listed IS NULL",
        "NOT_IN_MANIFEST": "line_id IS NULL",
        "LISTED_TWICE": "times_listed > 1",
        "MATCH": _LISTING_MATCHES,
    }
    return extracted.join(compacted, list(BATCH_KEY), "full").select(
        *BATCH_KEY,
        F.zeroifnull("times_listed").alias("times_listed"),
        first_match(verdict_rules, "FIELDS_DIFFER").alias("verdict"),
    )


def check_reusability(
    batches: DataFrame, entries: DataFrame, checksums: DataFrame
) -> DataFrame:
    """Classify each run's compaction as REUSABLE, REBUILD or NO_COMPACTION.

    A compaction is reusable if it covers exactly the run's batches, its entries' record counts
    reconcile, and its files exist and match ``checksums``.
    """
    entry_metrics = _with_file_check(entries, checksums).selectExpr(
        "run_id",
        "1 AS entry_count",
        f"int({_IS_INVALID_ENTRY}) AS bad_entries",
        "int(is_intact IS NULL) AS bad_files",
    )
    batch_metrics = check_coverage(batches, entries).selectExpr(
        "run_id", "int(verdict <> 'MATCH') AS unmatched_batches"
    )
    verdict_rules = {
        "NO_COMPACTION": "entry_count = 0",
        "REUSABLE": "unmatched_batches + bad_entries + bad_files = 0",
    }
    return sum_by_key(
        ["run_id"], entry_metrics, batch_metrics, batches.select("run_id")
    ).select(
        "run_id",
        "entry_count",
        "unmatched_batches",
        "bad_entries",
        "bad_files",
        first_match(verdict_rules, "REBUILD").alias("verdict"),
    )


def filter_reusable_entries(
    batches: DataFrame, entries: DataFrame, checksums: DataFrame
) -> DataFrame:
    """Return entries that meet the ``check_reusability`` criteria, even if their run does not."""
    mismatched_batches = check_coverage(batches, entries).filter("verdict <> 'MATCH'")
    stale_entries = explode_batches(entries).join(
        mismatched_batches, list(BATCH_KEY), "semi"
    )
    valid_entries = _with_file_check(entries, checksums).filter(
        f"is_intact AND NOT ({_IS_INVALID_ENTRY})"
    )
    return valid_entries.join(stale_entries, "entry_id", "anti").select(
        *entries.columns
    )


def explode_batches(entries: DataFrame) -> DataFrame:
    """Explode entries into one row per batch, replacing null batch ids with an empty string."""
    exploded = entries.select(
        "entry_id", "run_id", F.explode("batches").alias("listing")
    )
    return exploded.withColumn("batch_id", F.expr("coalesce(listing.batch_id, '')"))


def _with_file_check(entries: DataFrame, checksums: DataFrame) -> DataFrame:
    non_empty_files = checksums.filter("size_bytes > 0").selectExpr(
        "file_uri AS batch_file", "sha256 AS checksum", "true AS is_intact"
    )
    return entries.join(non_empty_files, ["batch_file", "checksum"], "left")
