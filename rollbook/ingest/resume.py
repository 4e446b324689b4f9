"""Find the offsets at which to resume an interrupted extraction.

A batch is written to the manifest before the checkpoint advances, so the manifest may be ahead
after an interruption. Those batches are recovered in offset order instead of being refetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.rules import first_match
from rollbook.ingest import manifests
from rollbook.ingest.files import filter_by_manifest
from rollbook.ingest.pages import STATE_KEY
from rollbook.operators.chains import follow_chains
from rollbook.operators.leading import keep_first
from rollbook.operators.ordering import OrderedGroups
from rollbook.sources.scratch import checkpoint

_STOP_CONDITIONS = {
    "BATCH_ARTIFACT_INVALID": "verdict <> 'OK'",
    "INVALID_COUNT": "(record_count >= 1) IS NOT TRUE",
    "COMPLETED": "try_add(records_written, batch_end - last_completed_offset) >= total_records",
}


def find_resume_points(
    checkpoints: DataFrame, manifest_lines: DataFrame, files: DataFrame, store_uri: str
) -> DataFrame:
    """Advance each checkpoint through the contiguous verified batches that follow it.

    ``outcome`` is the stop reason: SKIP if the state was already complete, COMPLETED if the total
    was reached, FETCH if no batch is listed, BATCH_ARTIFACT_INVALID (with the reason in
    ``detail``) or INVALID_COUNT. ``next_offset`` and ``records_written`` are the values at that
    point. Only files ahead of a checkpoint are hashed.
    """
    incomplete = checkpoints.filter("status <> 'COMPLETED'")
    candidates = incomplete.join(
        _get_successful_batches(manifest_lines), list(STATE_KEY)
    )
    candidates = checkpoint(candidates.filter("position >= last_completed_offset"))
    verified = manifests.verify_artifacts(
        candidates, filter_by_manifest(files, candidates), store_uri
    )
    links = checkpoint(_build_offset_links(incomplete, verified))
    visited = follow_chains(links, OrderedGroups(links, STATE_KEY))
    chain_ends = visited.groupBy(*STATE_KEY).agg(
        F.max("position").alias("position"), F.count("*").alias("steps")
    )
    resume_points = chain_ends.join(links, [*STATE_KEY, "position"]).selectExpr(
        *STATE_KEY,
        "stop",
        "if(stop = 'COMPLETED', batch_end, position) AS reached",
        "if(stop = 'COMPLETED', steps, steps - 1) AS recovered",
        "nullif(verdict, 'OK') AS detail",
    )
    return checkpoints.join(resume_points, list(STATE_KEY), "left").selectExpr(
        *STATE_KEY,
        "coalesce(stop, 'SKIP') AS outcome",
        "coalesce(reached, last_completed_offset) AS next_offset",
        "try_add(records_written, zeroifnull(reached - last_completed_offset)) AS records_written",
        "zeroifnull(recovered) AS recovered_batches",
        "detail",
        "total_records",
    )


def _get_successful_batches(manifest_lines: DataFrame) -> DataFrame:
    """Return the first SUCCESS entry per batch, with state and offset parsed from the batch id."""
    successful = manifests.entries(manifest_lines).filter("status = 'SUCCESS'")
    deduplicated = keep_first(successful, manifests.BATCH_KEY, ["line_id"])
    offset_text = "substring_index(batch_id, '_', -1)"
    state_length = f"length(batch_id) - length(run_id) - length({offset_text}) - 2"
    parsed = deduplicated.selectExpr(
        "run_id",
        "batch_id",
        f"substring(batch_id, length(run_id) + 2, {state_length}) AS source_state",
        f"try_cast({offset_text} AS bigint) AS position",
        "record_count",
        "batch_file",
        "checksum",
    )
    return parsed.filter("batch_id = concat(run_id, '_', source_state, '_', position)")


def _build_offset_links(checkpoints: DataFrame, batches: DataFrame) -> DataFrame:
    """Build one link per candidate offset, with either a ``stop`` reason or a ``target`` offset."""
    batch_links = (
        batches.withColumn("batch_end", F.try_add("position", "record_count"))
        .withColumn("stop", first_match(_STOP_CONDITIONS))
        .withColumn("target", F.expr("if(stop IS NULL, batch_end, NULL)"))
        .select(*STATE_KEY, "position", "target", "stop", "batch_end", "verdict")
    )
    start_offsets = checkpoints.selectExpr(
        *STATE_KEY, "last_completed_offset AS position"
    )
    target_offsets = batch_links.filter("target IS NOT NULL").selectExpr(
        *STATE_KEY, "target AS position"
    )
    fetch_links = start_offsets.union(target_offsets).withColumn("stop", F.lit("FETCH"))
    candidates = batch_links.unionByName(fetch_links, allowMissingColumns=True)
    return keep_first(
        candidates, [*STATE_KEY, "position"], [F.asc_nulls_last("verdict")]
    )
