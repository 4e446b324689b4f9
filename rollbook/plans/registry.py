"""End-to-end pipeline: extract, compact and load landed pages, then refresh the warehouse."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.errors import IntegrityError, InvalidRequest
from rollbook.functions.rules import first_match
from rollbook.functions.times import utc_now
from rollbook.ingest import compaction, ledger, manifests
from rollbook.ingest.compaction import DEFAULT_MAX_ROWS
from rollbook.ingest.files import compute_checksums
from rollbook.operators.tallies import sum_by_key
from rollbook.plans.compact import compact
from rollbook.plans.extract import ExtractionResult, extract
from rollbook.plans.load import LEDGER_TABLE, RAW_TABLE, load, read_or_empty
from rollbook.plans.refresh import (
    ACTIVITIES,
    ENTERPRISES,
    Refresh,
    last_refresh_no,
    read_published_models,
)
from rollbook.quality.data_tests import run_tests
from rollbook.sources.catalog import Catalog
from rollbook.sources.landing import BATCH_FILE_GLOB, COMPACTED_FILE_GLOB, LandingZone
from rollbook.sources.scratch import checkpoint

DATA_TESTS = "data_tests"

_LOG = logging.getLogger(__name__)


def new_run_id() -> str:
    """Generate a run id from the current UTC time: ``YYYYMMDDTHHMMSSZ_<8 hex>``."""
    return f"{utc_now():%Y%m%dT%H%M%SZ}_{uuid.uuid4().hex[:8]}"


class RegistryUpdate:
    """Process landed pages through to gold for one run, or all landed runs without ``run_id``.

    The run stays active in the catalog until every stage has succeeded. A restart resumes it,
    and each stage skips work that is already complete.
    """

    def __init__(self, zone: LandingZone, catalog: Catalog, run_id: str | None = None):
        self.zone = zone
        self.catalog = catalog
        active_run = catalog.properties.get("active_run")
        self._is_first_attempt = active_run is None
        if self._is_first_attempt:
            active_run = {
                "run_id": run_id,
                "after_refresh_no": last_refresh_no(catalog),
            }
            catalog.publish(active_run=active_run)
        elif run_id not in (None, active_run["run_id"]):
            raise InvalidRequest(
                f"run {active_run['run_id']} must be finished or abandoned first"
            )
        self.run_id: str | None = active_run["run_id"]
        self.failed_states = 0
        self._after_refresh_no: int = active_run["after_refresh_no"]

    def run(
        self,
        responses_df: DataFrame,
        known_states: DataFrame,
        *,
        full_refresh: bool = False,
        loaded_at: datetime | None = None,
        max_rows: int = DEFAULT_MAX_ROWS,
        require_complete: bool = False,
    ) -> DataFrame:
        """Run all stages in order and return ``enterprises``.

        A state with missing pages is partially loaded and counted in ``failed_states``, unless
        ``require_complete`` aborts the update before anything is loaded. Raises
        ``IntegrityError`` if a landed page does not reach the raw table.
        """
        try:
            extraction = extract(responses_df, known_states, self.zone, self.run_id)
        except InvalidRequest:
            # A mistyped run id must not stay active and block the intended run.
            if self._is_first_attempt:
                self.close()
            raise
        for failed_run in extraction.runs.filter("run_status = 'FAILED'").collect():
            message = (
                f"the extraction of {failed_run.run_id} failed: {failed_run.reason}"
            )
            if require_complete:
                raise IntegrityError(message)
            _LOG.warning(
                "%s in %s",
                message,
                [state.source_state for state in failed_run.failures],
            )
            self.failed_states += failed_run.failed_states
        if invalid_batch := extraction.faults.first():
            raise IntegrityError(
                f"{invalid_batch.fault}: remove {invalid_batch.batch_file} and start again"
            )
        self.compact_and_load(extraction, loaded_at, max_rows)
        self.refresh_and_test(full_refresh)
        self.close()
        return self.enterprises()

    def compact_and_load(
        self, extraction: ExtractionResult, loaded_at: datetime | None, max_rows: int
    ) -> None:
        """Compact all manifest batches, load the unclaimed ones and reconcile row counts.

        Previously compacted files stay in the manifest as long as they are valid.
        """
        zone = self.zone
        catalog = self.catalog
        run_id = self.run_id
        manifest_df = checkpoint(
            manifests.batches(zone.manifest_lines(run_id), zone.layout)
        )
        existing_files_df = compute_checksums(
            zone.stored_files(run_id, COMPACTED_FILE_GLOB)
        )
        reusable_df = compaction.filter_reusable_entries(
            manifest_df, zone.compaction_entries(run_id), existing_files_df
        )
        compaction_result = compact(
            *(
                manifest_df,
                zone.stored_files(run_id, BATCH_FILE_GLOB),
                checkpoint(reusable_df),
                zone,
                max_rows,
            ),
            refuse_oversize=False,
            whole_runs_only=True,
        )
        if rejected_batch := compaction_result.batches.filter(
            "outcome NOT IN ('COMPACTED', 'REUSED')"
        ).first():
            raise IntegrityError(
                f"{rejected_batch.batch_id} cannot be compacted: {rejected_batch.outcome}"
            )

        ledger_df = read_or_empty(catalog, LEDGER_TABLE)
        raw_df = read_or_empty(catalog, RAW_TABLE)
        pending_df = checkpoint(
            ledger.find_unclaimed_batches(manifest_df, ledger_df, raw_df)
        )
        loaded_df = raw_df.limit(0)
        if not pending_df.isEmpty():
            entries_df = compaction.validate_entries(
                zone.compaction_entries(run_id), zone.layout
            )
            files_df = zone.stored_files(run_id, COMPACTED_FILE_GLOB)
            load_result = load(
                catalog,
                files_df,
                entries=entries_df,
                only=pending_df,
                loaded_at=loaded_at,
            )
            loaded_df = load_result.new_rows

        unlisted_df = extraction.batches.join(
            manifest_df, [*manifests.BATCH_KEY, "record_count"], "anti"
        )
        counts = sum_by_key(
            [],
            unlisted_df.selectExpr("record_count AS unlisted"),
            manifest_df.selectExpr("record_count AS listed"),
            compaction_result.runs.selectExpr("record_count AS compacted"),
            pending_df.selectExpr("record_count AS pending"),
            loaded_df.selectExpr("1 AS loaded"),
        ).first()
        _LOG.info("rows by stage: %s", counts.asDict())
        if (
            counts.unlisted
            or counts.listed != counts.compacted
            or counts.pending != counts.loaded
        ):
            raise IntegrityError(f"row counts differ between stages: {counts.asDict()}")

    def refresh_and_test(self, full_refresh: bool = False) -> None:
        """Refresh the warehouse and store the data test report. Test failures are non-blocking."""
        Refresh(self.catalog, full_refresh).run(read_or_empty(self.catalog, RAW_TABLE))
        self.catalog.replace(DATA_TESTS, run_tests(read_published_models(self.catalog)))

    def close(self) -> None:
        """Clear the active run so the next update can start a new one."""
        self.catalog.publish(active_run=None)

    def enterprises(self) -> DataFrame:
        """Return stored enterprises with this update's merge action and their activity count."""
        action_rules = {
            "INSERTED": f"first_refresh_no > {self._after_refresh_no}",
            "UPDATED": f"refresh_no > {self._after_refresh_no}",
        }
        activity_counts_df = (
            self.catalog.read(ACTIVITIES).groupBy("enterprise_key").count()
        )
        enriched_df = self.catalog.read(ENTERPRISES).join(
            activity_counts_df, "enterprise_key", "left"
        )
        return enriched_df.withColumns(
            {
                "merge_action": first_match(action_rules, "KEPT"),
                "activity_count": F.zeroifnull("count"),
            }
        ).drop("count")
