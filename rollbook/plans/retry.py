"""Retry interrupted runs from their checkpoints and files, then refresh and test the warehouse.

Each stage processes only the remaining work, and a run stops at its first failed stage.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.errors import InvalidRequest
from rollbook.functions.rules import first_match
from rollbook.ingest import ledger
from rollbook.operators.tallies import sum_by_key
from rollbook.plans.compact import compact, reusable_entries
from rollbook.plans.extract import resume, write_run_summaries
from rollbook.plans.leftovers import RunArtifacts
from rollbook.plans.load import LEDGER_TABLE, RAW_TABLE, load, read_or_empty
from rollbook.plans.refresh import ENTERPRISES
from rollbook.plans.registry import RegistryUpdate
from rollbook.session import run_concurrently
from rollbook.sources.catalog import Catalog
from rollbook.sources.scratch import checkpoint
from rollbook.sources.tables import filter_by_run

RETRY_OUTCOMES = "retry_outcomes"
HAS_FAILED = "endswith(outcome, 'FAILED')"

_LOG = logging.getLogger(__name__)


def retry(
    artifacts: RunArtifacts, catalog: Catalog, loaded_at: datetime | None = None
) -> DataFrame:
    """Resume the runs, then persist and return each run's ``outcome`` and row counts.

    The outcome is EXTRACT_FAILED, ALREADY_LOADED, COMPACT_FAILED, LOAD_FAILED or COMPLETED. If a
    load fails, files that were not rejected are still loaded into the raw table. The warehouse is
    refreshed unless every run failed, and the run ID stays active if any run failed.
    """
    if (
        artifacts.run_id is not None
        and artifacts.saves.isEmpty()
        and artifacts.lines.isEmpty()
    ):
        raise InvalidRequest(
            f"run {artifacts.run_id!r} has left no checkpoint and no manifest"
        )
    update = RegistryUpdate(artifacts.zone, catalog, artifacts.run_id)
    if update.run_id != artifacts.run_id:
        raise InvalidRequest(f"run {update.run_id} must be finished or abandoned first")

    batches = checkpoint(artifacts.batches())
    extraction_outcomes = checkpoint(
        _get_extraction_outcomes(artifacts, batches, catalog)
    )
    pending_batches = batches.join(
        extraction_outcomes.filter("outcome IS NULL"), "run_id", "semi"
    )
    load_counts = _compact_and_load(artifacts, pending_batches, catalog, loaded_at)
    failure_rules = {
        "COMPACT_FAILED": "refused_batches > 0",
        "LOAD_FAILED": "refused_files > 0",
    }
    runs = checkpoint(
        extraction_outcomes.join(load_counts, "run_id", "left").select(
            "run_id",
            F.coalesce("outcome", first_match(failure_rules, "COMPLETED")).alias(
                "outcome"
            ),
            "manifest_rows",
            F.zeroifnull("loaded_rows").alias("loaded_rows"),
        )
    )
    failed_runs = dict(runs.filter(HAS_FAILED).select("run_id", "outcome").collect())
    if len(failed_runs) < runs.count():
        update.refresh_and_test()
    report = catalog.replace(
        RETRY_OUTCOMES, _with_stored_counts(runs, catalog, artifacts.run_id)
    )
    if failed_runs:
        _LOG.error("these runs have failed and stay active: %s", failed_runs)
    else:
        update.close()
    return report


def _get_extraction_outcomes(
    artifacts: RunArtifacts, batches: DataFrame, catalog: Catalog
) -> DataFrame:
    """Resume extraction and return each run's ``outcome``, or null if it proceeds to compaction."""

    def resume_and_summarize() -> DataFrame:
        resumed = resume(
            artifacts.saves,
            artifacts.lines,
            artifacts.batch_files,
            artifacts.store,
            artifacts.zone,
        )
        return write_run_summaries(resumed.checkpoints, artifacts.zone)

    def find_unreconciled_batches() -> DataFrame:
        ledger_df, raw_df = (
            filter_by_run(read_or_empty(catalog, name), artifacts.run_id)
            for name in (LEDGER_TABLE, RAW_TABLE)
        )
        unreconciled = ledger.reconcile_batches(batches, ledger_df, raw_df).filter(
            "verdict <> 'OK'"
        )
        return checkpoint(unreconciled.selectExpr("run_id", "1 AS unsettled"))

    summaries, unreconciled = run_concurrently(
        catalog.spark, resume_and_summarize, find_unreconciled_batches
    )
    runs = sum_by_key(
        ["run_id"],
        *(
            df.selectExpr("run_id", "1 AS mentions")
            for df in (artifacts.saves, artifacts.lines)
        ),
        summaries.selectExpr(
            "run_id", "int(run_status = 'COMPLETED') AS complete", "actual_records"
        ),
        batches.selectExpr("run_id", "record_count AS manifest_rows"),
        unreconciled,
    )
    outcome_rules = {
        "EXTRACT_FAILED": "complete = 0 OR manifest_rows = 0 OR manifest_rows < actual_records",
        "ALREADY_LOADED": "unsettled = 0",
    }
    outcome = first_match(outcome_rules).alias("outcome")
    return runs.filter("mentions > 0").select("run_id", "manifest_rows", outcome)


def _compact_and_load(
    artifacts: RunArtifacts,
    batches: DataFrame,
    catalog: Catalog,
    loaded_at: datetime | None,
) -> DataFrame:
    """Compact and load, returning ``refused_batches``, ``refused_files`` and ``loaded_rows`` per run."""
    existing_entries = artifacts.entries().join(
        batches.select("run_id").distinct(), "run_id", "semi"
    )
    reused_entries = reusable_entries(
        batches, checkpoint(existing_entries), artifacts.compacted_files()
    )
    compacted_runs = compact(
        batches,
        artifacts.batch_files,
        reused_entries,
        artifacts.zone,
        whole_runs_only=True,
    ).runs
    entries = artifacts.entries().join(
        compacted_runs.filter("refused_batches = 0"), "run_id", "semi"
    )
    files = artifacts.compacted_files()
    load_units = load(
        catalog, files, entries=checkpoint(entries), loaded_at=loaded_at
    ).units()
    return sum_by_key(
        ["run_id"],
        compacted_runs.select("run_id", "refused_batches"),
        load_units.selectExpr(
            "run_id", "int(outcome <> 'LOADED') AS refused_files", "loaded_rows"
        ),
    )


def _with_stored_counts(
    runs: DataFrame, catalog: Catalog, run_id: str | None
) -> DataFrame:
    raw_df = read_or_empty(catalog, RAW_TABLE)
    enterprises_df = (
        catalog.read(ENTERPRISES) if ENTERPRISES in catalog else raw_df.limit(0)
    )
    counts = sum_by_key(
        ["run_id"],
        filter_by_run(raw_df, run_id).selectExpr("run_id", "1 AS raw_rows"),
        filter_by_run(enterprises_df, run_id).selectExpr("run_id", "1 AS enterprises"),
        runs.select("run_id"),
    )
    return runs.join(counts, "run_id")
