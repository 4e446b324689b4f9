"""Extract landed API pages into batch files, with a manifest, checkpoints and a run summary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.errors import InvalidRequest
from rollbook.functions.csv_text import format_csv_line, format_header_line
from rollbook.functions.keys import batch_id
from rollbook.functions.rules import first_match
from rollbook.functions.times import format_iso_timestamp, timestamp_literal, utc_now
from rollbook.ingest import checkpoints, manifests, pages
from rollbook.ingest.files import compute_checksums
from rollbook.ingest.pages import PAGE_KEY, STATE_KEY
from rollbook.ingest.resume import find_resume_points
from rollbook.schemas import SOURCE_FIELDS
from rollbook.session import run_concurrently
from rollbook.sources.landing import BATCH_FILE_GLOB, RUN_SUMMARY_FILE, LandingZone
from rollbook.sources.named_files import write_files
from rollbook.sources.scratch import checkpoint, write_scratch_table
from rollbook.sources.tables import filter_by_run


@dataclass(frozen=True)
class ExtractionResult:
    """The valid batches, the batches whose file has a ``fault``, and one summary per run."""

    batches: DataFrame
    faults: DataFrame
    runs: DataFrame


@dataclass(frozen=True)
class ResumeResult:
    """The resume point and current checkpoint for each run and state."""

    points: DataFrame
    checkpoints: DataFrame


def extract(
    responses: DataFrame,
    known_states: DataFrame,
    zone: LandingZone,
    run_id: str | None = None,
    state: str | None = None,
) -> ExtractionResult:
    """Write each accepted page of a known state as a batch, optionally filtered by run and state.

    Writes files first, then manifest lines, then checkpoints and the summary, so every referenced
    file exists. Batch files are never overwritten: on restart, a file with the expected content is
    reused and listed once, and a mismatched file fails its state until it is removed.
    """
    responses = _filter_requested_responses(responses, known_states, run_id, state)
    state_lookup = known_states.selectExpr(
        "state_name AS source_state", "true AS is_known"
    )
    outcomes = write_scratch_table(
        pages.classify_responses(responses)
        .join(state_lookup, "source_state", "left")
        .withColumn("outcome", F.expr("if(is_known, outcome, 'UNKNOWN_STATE')"))
    )
    rejected_responses = outcomes.filter("outcome <> 'ACCEPTED'").select(
        "response_id", *PAGE_KEY, "attempt", "http_status", "outcome"
    )
    batches, _ = run_concurrently(
        zone.spark,
        lambda: _write_batches(responses, outcomes, zone, run_id),
        lambda: zone.save_refusals(rejected_responses),
    )
    valid_batches = batches.filter("fault IS NULL")
    _, state_checkpoints = run_concurrently(
        zone.spark,
        lambda: _append_to_manifest(
            valid_batches.filter("listed_checksum IS NULL"), zone
        ),
        lambda: checkpoint(
            checkpoints.build_checkpoints(outcomes.filter("is_known"), batches)
        ),
    )
    zone.save_checkpoints(state_checkpoints, checkpoints.checkpoint_to_json(utc_now()))
    all_checkpoints = (
        state_checkpoints
        if state is None
        else checkpoints.get_latest_checkpoints(zone.checkpoint_saves(run_id))
    )
    run_summaries = write_run_summaries(all_checkpoints, zone)
    statuses = state_checkpoints.selectExpr(*STATE_KEY, "status AS state_status")
    persisted_batches = valid_batches.select(
        *STATE_KEY,
        "source_offset",
        "batch_id",
        "record_count",
        "batch_file",
        "checksum",
    )
    file_errors = batches.filter("fault IS NOT NULL").select("batch_file", "fault")
    return ExtractionResult(
        persisted_batches.join(statuses, list(STATE_KEY)), file_errors, run_summaries
    )


def write_run_summaries(state_checkpoints: DataFrame, zone: LandingZone) -> DataFrame:
    """Reconcile each run from its current checkpoints and overwrite its ``run_summary.json``."""
    run_summaries = checkpoint(checkpoints.summarize_runs(state_checkpoints))
    zone.save_summaries(
        run_summaries, RUN_SUMMARY_FILE, checkpoints.summary_to_json(utc_now())
    )
    return run_summaries


def resume_run(zone: LandingZone, run_id: str | None = None) -> DataFrame:
    """Call ``resume`` for one run, or all runs, in a landing zone and return the resume points."""
    checkpoint_saves = zone.checkpoint_saves(run_id)
    manifest_lines = zone.manifest_lines(run_id)
    files = zone.stored_files(run_id, BATCH_FILE_GLOB)
    return resume(checkpoint_saves, manifest_lines, files, zone.folder.uri, zone).points


def resume(
    checkpoint_saves: DataFrame,
    manifest_lines: DataFrame,
    files: DataFrame,
    store_uri: str,
    zone: LandingZone,
) -> ResumeResult:
    """Recover batches written after each checkpoint and save the updated checkpoints in ``zone``.

    States with outcome FETCH resume from ``next_offset``.
    """
    latest_checkpoints = checkpoint(
        checkpoints.get_latest_checkpoints(checkpoint_saves)
    )
    resume_points = checkpoint(
        find_resume_points(latest_checkpoints, manifest_lines, files, store_uri)
    )
    has_failed = F.expr("outcome NOT IN ('FETCH', 'COMPLETED')")
    status_rules = {"FAILED": has_failed, "IN_PROGRESS": "outcome = 'FETCH'"}
    updated_checkpoints = resume_points.filter("outcome <> 'SKIP'").withColumns(
        {
            "status": first_match(status_rules, "COMPLETED"),
            "last_completed_offset": F.col("next_offset"),
            "failure_reason": F.when(has_failed, F.col("outcome")),
            "failure_stage": F.when(has_failed, "ARTIFACT_VALIDATION"),
            "failure_detail": F.col("detail"),
            "retry_count": F.lit(0),
            "http_status": F.lit(None).cast("int"),
            "failed_at": F.when(
                has_failed, format_iso_timestamp(timestamp_literal(utc_now()))
            ),
        }
    )
    zone.save_checkpoints(
        updated_checkpoints, checkpoints.checkpoint_to_json(utc_now())
    )
    completed_checkpoints = latest_checkpoints.filter("status = 'COMPLETED'").drop(
        "is_readable"
    )
    current_checkpoints = completed_checkpoints.unionByName(
        updated_checkpoints.select(*completed_checkpoints.columns)
    )
    return ResumeResult(resume_points.drop("total_records"), current_checkpoints)


def _filter_requested_responses(
    responses: DataFrame, known_states: DataFrame, run_id: str | None, state: str | None
) -> DataFrame:
    if state is not None:
        if known_states.filter(F.col("state_name") == state).isEmpty():
            raise InvalidRequest(f"{state!r} is not a known state")
        responses = responses.filter(F.col("source_state") == state)
    responses = filter_by_run(responses, run_id)
    if run_id is not None and responses.isEmpty():
        raise InvalidRequest(f"no response has landed for run {run_id!r}")
    return responses


def _write_batches(
    responses: DataFrame, outcomes: DataFrame, zone: LandingZone, run_id: str | None
) -> DataFrame:
    """Write missing batch files and set ``fault`` for existing files with unexpected content."""
    file_name = F.format_string("batch_%d.csv", "page_offset")
    path = F.concat(zone.layout.batch_folder(*STATE_KEY), file_name).alias("path")
    expected_batches = outcomes.filter(
        "outcome = 'ACCEPTED' AND record_count > 0"
    ).select(
        "response_id",
        *STATE_KEY,
        F.expr("page_offset AS source_offset"),
        batch_id(*PAGE_KEY).alias("batch_id"),
        "record_count",
        F.concat(F.lit(f"{zone.folder.uri}/"), path).alias("batch_file"),
    )
    expected_batches = checkpoint(
        _with_previous_manifest_entry(expected_batches, zone, run_id)
    )
    pending_responses = _select_responses(
        responses, outcomes, expected_batches.filter("NOT is_verified")
    )
    csv_lines = F.transform(
        pages.parse_page_records(),
        lambda record: format_csv_line(*(record[f] for f in SOURCE_FIELDS)),
    )
    file_contents = pending_responses.select(
        path, F.array_join(csv_lines, "").alias("text")
    )
    header = format_header_line(SOURCE_FIELDS, byte_order_mark=True)
    write_results = write_files(file_contents, zone.folder.uri, header, overwrite=False)
    error_rules = {
        "ORPHAN_BATCH_ARTIFACT": "NOT is_stored AND listed_checksum IS NULL",
        "BATCH_ARTIFACT_INVALID": "NOT is_stored OR listed_checksum <> checksum",
    }
    return checkpoint(
        expected_batches.join(
            checkpoint(write_results), F.expr("batch_file = file_uri"), "left"
        )
        .withColumn("checksum", F.coalesce("checksum", "listed_checksum"))
        .withColumn("fault", first_match(error_rules))
    )


def _with_previous_manifest_entry(
    batches: DataFrame, zone: LandingZone, run_id: str | None
) -> DataFrame:
    """Add ``listed_checksum`` from a previous attempt and an ``is_verified`` flag for its file."""
    manifest_batches = manifests.batches(
        zone.manifest_lines(run_id), zone.layout
    ).selectExpr(
        *manifests.BATCH_KEY,
        "checksum AS listed_checksum",
        "record_count AS listed_count",
    )
    file_checksums = compute_checksums(zone.stored_files(run_id, BATCH_FILE_GLOB))
    is_verified = "(sha256 = listed_checksum AND record_count = listed_count) IS TRUE"
    return (
        batches.join(manifest_batches, list(manifests.BATCH_KEY), "left")
        .join(file_checksums, F.expr("batch_file = file_uri"), "left")
        .selectExpr(
            *batches.columns, "listed_checksum", f"{is_verified} AS is_verified"
        )
    )


def _select_responses(
    responses: DataFrame, outcomes: DataFrame, selected_df: DataFrame
) -> DataFrame:
    """Return the selected responses, including their bodies.

    A first attempt selects nearly all responses and a restart selects few. Joining on the smaller
    ID set (selected or excluded) keeps it small enough to broadcast and avoids shuffling bodies.
    """
    ids = selected_df.select("response_id")
    join_type = "semi"
    selected_count, total_count = run_concurrently(
        responses.sparkSession, ids.count, outcomes.count
    )
    if 2 * selected_count > total_count:
        ids = outcomes.select("response_id").join(ids, "response_id", "anti")
        join_type = "anti"
    return responses.join(write_scratch_table(ids), "response_id", join_type)


def _append_to_manifest(batches: DataFrame, zone: LandingZone) -> None:
    manifest_entry = F.struct(
        "batch_id",
        "run_id",
        F.expr("source_state AS state"),
        F.expr("source_offset AS offset"),
        "record_count",
        "batch_file",
        "checksum",
        F.lit("SUCCESS").alias("status"),
        format_iso_timestamp(timestamp_literal(utc_now())).alias("persisted_at"),
    )
    zone.append_manifest(
        batches, F.to_json(manifest_entry), ["source_state", "source_offset"]
    )
