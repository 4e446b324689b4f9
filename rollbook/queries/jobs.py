"""Pipeline stages from landed API pages to the raw table, run individually or end to end.

Calling a job again with the same ``output_dir`` restarts it from its existing output.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.ingest import compaction
from rollbook.ingest.compaction import DEFAULT_MAX_ROWS
from rollbook.operators.merge import high_watermark, with_merge_action
from rollbook.plans import extract, load
from rollbook.plans.compact import compact, reusable_entries
from rollbook.plans.leftovers import RunArtifacts
from rollbook.plans.refresh import ACTIVITIES, Refresh
from rollbook.plans.registry import RegistryUpdate
from rollbook.plans.repair import IS_UNREPAIRED, repair
from rollbook.plans.retry import retry
from rollbook.queries.ingest import DEFAULT_STORE, listed_batches, state_checkpoints
from rollbook.queries.workspace import open_loaded_catalog, open_zone
from rollbook.session import run_concurrently
from rollbook.sources.catalog import Catalog
from rollbook.sources.scratch import checkpoint
from rollbook.sources.tables import filter_by_run, read_documents, read_table

DEFAULT_LOAD_TIME = datetime(2026, 8, 20)

_ENTERPRISE_COLUMNS = (
    "enterprise_key",
    "enterprise_name",
    "state_name",
    "district_name",
    "pincode",
    "registration_date",
    "communication_address",
    "run_id",
    "batch_id",
)
_UNIT_COLUMNS = ("outcome", "loaded_rows", "skipped_rows")

_LOG = logging.getLogger(__name__)


def extract_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    state: str | None = None,
) -> DataFrame:
    """Persist the landed pages, optionally filtered by run and state, and return the batches."""
    responses = read_documents(spark, data_dir, "api_responses")
    known_states = read_table(spark, data_dir, "known_states")
    return extract.extract(
        responses, known_states, open_zone(spark, output_dir), run_id, state
    ).batches


def extract_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str = DEFAULT_STORE,
) -> DataFrame:
    """Advance the checkpoints of interrupted extractions and return their resume points."""
    checkpoint_saves = read_table(spark, data_dir, "checkpoint_saves")
    manifest_lines = read_documents(spark, data_dir, "manifest_lines")
    files = read_table(spark, data_dir, "stored_files")
    return extract.resume(
        checkpoint_saves, manifest_lines, files, store, open_zone(spark, output_dir)
    ).points


def run_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each extraction run across its states and write its summary."""
    checkpoints = state_checkpoints(spark, data_dir)
    return extract.write_run_summaries(checkpoints, open_zone(spark, output_dir))


def compact_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    max_rows: int = DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Compact the batch files of one or all runs and return each batch's outcome."""
    artifacts = RunArtifacts.in_tables(
        data_dir, DEFAULT_STORE, open_zone(spark, output_dir), run_id
    )
    manifests = artifacts.batches(), artifacts.entries().drop("batch_count", "verdict")
    batches, entries = run_concurrently(
        spark, *(partial(checkpoint, df) for df in manifests)
    )
    reusable = reusable_entries(batches, entries, artifacts.compacted_files())
    return compact(
        batches, artifacts.batch_files, reusable, artifacts.zone, max_rows
    ).batches


def load_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uncompacted runs from their batch files and return each batch's outcome."""
    entries = read_table(spark, data_dir, "compaction_entries")
    batches = load.find_uncompacted_batches(listed_batches(spark, data_dir), entries)
    files = read_documents(spark, data_dir, "stored_files")
    result = load.load(
        open_loaded_catalog(spark, data_dir, output_dir), files, batches=batches
    )
    return result.units().select("run_id", "batch_id", *_UNIT_COLUMNS)


def load_compacted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the compacted files and return each file's outcome."""
    entries = compaction.validate_entries(
        read_table(spark, data_dir, "compaction_entries")
    )
    files = read_documents(spark, data_dir, "stored_files")
    result = load.load(
        open_loaded_catalog(spark, data_dir, output_dir), files, entries=entries
    )
    return result.units().select("entry_id", "run_id", *_UNIT_COLUMNS)


def load_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load the given run, or every run in the manifests, and return a summary per run."""
    catalog = open_loaded_catalog(spark, data_dir, output_dir)
    result = _load_runs(catalog, data_dir, loaded_at=None, run_id=run_id)
    run_ids = filter_by_run(read_table(spark, data_dir, "manifest_lines"), run_id)
    return result.runs(run_ids, filter_by_run(catalog.read(load.RAW_TABLE), run_id))


def loaded_raw_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load every run and return the rows added to the raw table."""
    catalog = open_loaded_catalog(spark, data_dir, output_dir)
    return _load_runs(catalog, data_dir, loaded_at).new_rows


def ledger_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every run and return the ledger with each row's merge action."""
    catalog = open_loaded_catalog(spark, data_dir, output_dir)
    before = catalog.read(load.LEDGER_TABLE)
    upserted = _load_runs(catalog, data_dir, loaded_at=None).new_ledger_rows
    after = catalog.read(load.LEDGER_TABLE).drop("loaded_at", "error_message")
    return with_merge_action(after, before, upserted, ["batch_id"])


def registry_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Extract, compact and load the landed pages, rebuild the warehouse, and list enterprises."""
    catalog = open_loaded_catalog(spark, data_dir, output_dir)
    enterprises = _update_registry(
        catalog, data_dir, output_dir, run_id, full_refresh=True
    )
    return enterprises.select(*_ENTERPRISE_COLUMNS, "activity_count")


def registry_incremental_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the twice-monthly job: extract, compact, load and merge into the existing warehouse.

    If the catalog has no warehouse yet, bronze and silver are first built from the raw table.
    """
    catalog = open_loaded_catalog(spark, data_dir, output_dir)
    _ensure_warehouse(catalog)
    enterprises = _update_registry(
        catalog, data_dir, output_dir, run_id, full_refresh=False
    )
    return enterprises.select(*_ENTERPRISE_COLUMNS, "merge_action", "activity_count")


def registry_retry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Retry one or all interrupted runs from their stored files and report each run's progress."""
    catalog = open_loaded_catalog(spark, data_dir, output_dir)
    _ensure_warehouse(catalog)
    artifacts = RunArtifacts.in_tables(
        data_dir, DEFAULT_STORE, open_zone(spark, output_dir), run_id
    )
    return retry(artifacts, catalog, _next_load_time(catalog))


def raw_batch_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Reload batches that fail reconciliation from verified files and report the changes."""
    artifacts = RunArtifacts.in_tables(
        data_dir, DEFAULT_STORE, open_zone(spark, output_dir), run_id
    )
    report = checkpoint(
        repair(artifacts, open_loaded_catalog(spark, data_dir, output_dir), loaded_at)
    )
    if unrepaired_count := report.filter(IS_UNREPAIRED).count():
        _LOG.error(
            "%d batches have no sound file to be repaired from", unrepaired_count
        )
    return report


def _load_runs(
    catalog: Catalog,
    data_dir: str,
    loaded_at: datetime | None,
    run_id: str | None = None,
) -> load.LoadResult:
    spark = catalog.spark
    entries = filter_by_run(read_table(spark, data_dir, "compaction_entries"), run_id)
    batches = load.find_uncompacted_batches(
        filter_by_run(listed_batches(spark, data_dir), run_id), entries
    )
    files = read_documents(spark, data_dir, "stored_files")
    entries = compaction.validate_entries(entries)
    return load.load(
        catalog, files, batches=batches, entries=entries, loaded_at=loaded_at
    )


def _ensure_warehouse(catalog: Catalog) -> None:
    if ACTIVITIES not in catalog:
        Refresh(catalog, full=True).run(
            catalog.read(load.RAW_TABLE), through=ACTIVITIES
        )


def _next_load_time(catalog: Catalog) -> datetime | None:
    """Return a deterministic load time one hour after the latest load, if there is one."""
    latest = high_watermark(catalog.read(load.RAW_TABLE), "ingested_at")
    return latest and latest + timedelta(hours=1)


def _update_registry(
    catalog: Catalog,
    data_dir: str,
    output_dir: str | None,
    run_id: str | None,
    full_refresh: bool,
) -> DataFrame:
    spark = catalog.spark
    return RegistryUpdate(open_zone(spark, output_dir), catalog, run_id).run(
        read_documents(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "known_states"),
        full_refresh=full_refresh,
        loaded_at=_next_load_time(catalog),
    )
