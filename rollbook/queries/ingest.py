"""Queries that read and validate extraction, compaction and load artifacts."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.ingest import checkpoints, compaction, files, ledger, manifests, pages
from rollbook.queries.workspace import read_raw
from rollbook.sources.scratch import checkpoint
from rollbook.sources.tables import read_documents, read_table

DEFAULT_STORE = "s3://landing.invalid"

_LOG = logging.getLogger(__name__)


def api_response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each API response as an accepted page, a duplicate or a failure with its reason."""
    outcomes = pages.classify_responses(
        read_documents(spark, data_dir, "api_responses")
    )
    return outcomes.select(
        "response_id", *pages.PAGE_KEY, "outcome", "record_count", "source_total"
    )


def api_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the accepted pages as nine string fields."""
    accepted = pages.get_accepted_responses(
        read_documents(spark, data_dir, "api_responses")
    )
    return pages.explode_records(pages.with_records(accepted))


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each state's pagination for unanswered pages, gaps, overlaps and truncation."""
    return pages.check_completeness(read_documents(spark, data_dir, "api_responses"))


def refetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges that must be refetched to complete each known state's run."""
    known_states = read_table(spark, data_dir, "known_states").toDF("source_state")
    responses = read_documents(spark, data_dir, "api_responses")
    return pages.find_missing_ranges(
        responses.join(known_states, "source_state", "semi")
    )


def stored_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored file with its run, state, size, checksum, kind and row count."""
    return files.build_inventory(read_documents(spark, data_dir, "stored_files"))


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored files that are empty or have an unrecognized header, with that header."""
    return files.find_invalid_headers(read_table(spark, data_dir, "stored_files"))


def batch_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all batch files. Files with an invalid header are skipped with a warning."""
    if unreadable_count := unreadable_files(spark, data_dir).count():
        _LOG.warning(
            "%d files have a wrong header or none; see unreadable_files",
            unreadable_count,
        )
    return files.parse_batch_records(read_documents(spark, data_dir, "stored_files"))


def compacted_csv_records(
    spark: SparkSession, data_dir: str, batch_ids: Sequence[str] | None = None
) -> DataFrame:
    """Parse the compacted files into rows with lineage, optionally filtered by batch ID."""
    return files.parse_compacted_records(
        read_documents(spark, data_dir, "stored_files"), batch_ids
    )


def manifest_entries(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse extraction manifests into typed entries; ``strict`` fails on any malformed line."""
    return manifests.entries(read_documents(spark, data_dir, "manifest_lines"), strict)


def manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest line's validation result and bucket-relative file path."""
    validated = manifests.validate_manifest(manifest_entries(spark, data_dir))
    return validated.select("line_id", *manifests.BATCH_KEY, "verdict", "source_path")


def manifest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one manifest entry per successful batch, flagging conflicting entries."""
    return listed_batches(spark, data_dir).drop("source_path")


def listed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``manifest_batches`` with the ``source_path`` column that the jobs need."""
    return manifests.batches(read_documents(spark, data_dir, "manifest_lines"))


def artifact_validation(
    spark: SparkSession, data_dir: str, store: str = DEFAULT_STORE
) -> DataFrame:
    """Check that each file in a manifest exists in the store and is non-empty and unmodified."""
    successful_entries = manifests.filter_successful(manifest_entries(spark, data_dir))
    stored_files = read_table(spark, data_dir, "stored_files")
    validated = manifests.verify_artifacts(successful_entries, stored_files, store)
    return validated.select("line_id", *manifests.BATCH_KEY, "verdict")


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored files with neither a successful extraction entry nor a compaction entry."""
    extracted = manifests.filter_successful(manifest_entries(spark, data_dir)).select(
        "batch_file"
    )
    compacted = read_table(spark, data_dir, "compaction_entries").select("batch_file")
    return files.find_orphan_files(
        read_table(spark, data_dir, "stored_files"), extracted.union(compacted)
    )


def state_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest checkpoint for each run and state."""
    return checkpoints.get_latest_checkpoints(
        read_table(spark, data_dir, "checkpoint_saves")
    )


def state_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each state's written record count with the total reported by the source."""
    return checkpoints.reconcile_states(state_checkpoints(spark, data_dir))


def compaction_plan(
    spark: SparkSession,
    data_dir: str,
    bounds: Sequence[int] = (100, compaction.DEFAULT_MAX_ROWS),
) -> DataFrame:
    """Plan how batches would be grouped into compacted files for each row limit in ``bounds``."""
    return compaction.plan_compaction(listed_batches(spark, data_dir), bounds)


def compaction_entry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each compaction manifest entry and the batches it contains."""
    validated = compaction.validate_entries(
        read_table(spark, data_dir, "compaction_entries")
    )
    return validated.select("entry_id", "run_id", "batch_count", "verdict")


def compaction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the extraction and compaction manifests batch by batch."""
    entries = read_table(spark, data_dir, "compaction_entries")
    return compaction.check_coverage(listed_batches(spark, data_dir), entries)


def compaction_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's compaction is still valid or must be rebuilt."""
    return compaction.check_reusability(
        checkpoint(listed_batches(spark, data_dir)),
        read_table(spark, data_dir, "compaction_entries"),
        files.compute_checksums(read_table(spark, data_dir, "stored_files")),
    )


def raw_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows per batch and check that their lineage is consistent."""
    return ledger.audit_batches(read_raw(spark, data_dir))


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch across the manifest, load ledger and raw table."""
    ledger_entries = read_table(spark, data_dir, "load_ledger")
    return ledger.reconcile_batches(
        listed_batches(spark, data_dir), ledger_entries, read_raw(spark, data_dir)
    )
