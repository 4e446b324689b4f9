"""Compact small batch files into fewer, size-limited files while preserving row lineage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.errors import InvalidRequest
from rollbook.functions.csv_text import (
    format_csv_line,
    split_csv_records,
    format_header_line,
    pad_or_truncate_fields,
)
from rollbook.functions.rules import first_match
from rollbook.ingest import compaction, manifests
from rollbook.ingest.compaction import DEFAULT_MAX_ROWS
from rollbook.ingest.files import compute_checksums, build_inventory, filter_by_manifest
from rollbook.ingest.pages import STATE_KEY
from rollbook.operators.fan_out import join_documents
from rollbook.schemas import LINEAGE_FIELDS, SOURCE_FIELDS
from rollbook.session import run_concurrently
from rollbook.sources.landing import (
    BATCH_FILE_GLOB,
    COMPACTED_FILE_GLOB,
    COMPACTION_SUMMARY_FILE,
    LandingZone,
)
from rollbook.sources.named_files import CHECKSUM_PLACEHOLDER, write_files
from rollbook.sources.scratch import checkpoint, write_scratch_table


@dataclass(frozen=True)
class CompactionResult:
    """The ``outcome`` and chunk assignment of each batch, and the ``run_status`` of each run."""

    batches: DataFrame
    runs: DataFrame


def compact_run(
    zone: LandingZone, run_id: str, max_rows: int = DEFAULT_MAX_ROWS
) -> CompactionResult:
    """Compact one run's batches in a landing zone."""
    if not run_id:
        raise InvalidRequest("a compaction needs an explicit run id")
    manifest_lines = zone.manifest_lines(run_id)
    if manifest_lines.isEmpty():
        raise InvalidRequest(f"run {run_id!r} has no manifest in {zone.folder.uri}")
    batches = checkpoint(manifests.batches(manifest_lines, zone.layout))
    previous_compaction = zone.compaction_entries(run_id), zone.stored_files(
        run_id, COMPACTED_FILE_GLOB
    )
    files = zone.stored_files(run_id, BATCH_FILE_GLOB)
    return compact(
        batches, files, reusable_entries(batches, *previous_compaction), zone, max_rows
    )


def reusable_entries(
    batches: DataFrame, entries: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the entries of runs whose compaction is still valid, reading only compacted files."""
    reuse_checks = compaction.check_reusability(
        batches, entries, compute_checksums(filter_by_manifest(files, entries))
    )
    return checkpoint(
        entries.join(reuse_checks.filter("verdict = 'REUSABLE'"), "run_id", "semi")
    )


def compact(
    batches: DataFrame,
    files: DataFrame,
    kept: DataFrame,
    zone: LandingZone,
    max_rows: int = DEFAULT_MAX_ROWS,
    *,
    refuse_oversize: bool = True,
    whole_runs_only: bool = False,
) -> CompactionResult:
    """Validate the files of ``batches`` and merge them into files of at most ``max_rows`` rows.

    Batches in the ``kept`` compaction entries are reused without reading their files. New files
    are written to ``zone`` with their checksum in the name, so the previous manifest stays valid
    until it is replaced by one listing the reused and new entries. Batch files are never modified.

    A rejected batch fails its run, but blocks the run's other batches only if ``whole_runs_only``
    is set. If ``refuse_oversize`` is false, a batch exceeding ``max_rows`` gets its own file.
    """
    classified_batches = checkpoint(
        _with_outcome(batches, files, kept, max_rows, refuse_oversize)
    )
    chunk_plan, run_summaries = run_concurrently(
        zone.spark,
        lambda: write_scratch_table(
            compaction.assign_chunks(classified_batches, "outcome = 'COMPACTED'")
        ),
        lambda: checkpoint(_summarize_runs(classified_batches)),
    )
    runs_to_rewrite = run_summaries.filter("compacted_batches > 0")
    if whole_runs_only:
        runs_to_rewrite = runs_to_rewrite.filter("refused_batches = 0")
    if run_ids := [run_id for (run_id,) in runs_to_rewrite.select("run_id").collect()]:
        needs_rewrite = F.col("run_id").isin(run_ids)
        file_name = F.format_string(
            f"compacted_%05d_{CHECKSUM_PLACEHOLDER}.csv", "chunk_no"
        )
        chunk_batches = chunk_plan.filter(
            needs_rewrite & F.expr("outcome = 'COMPACTED'")
        ).withColumn("path", F.concat(zone.layout.batch_folder(*STATE_KEY), file_name))
        written_files = checkpoint(_write_chunks(chunk_batches, files, zone))
        new_entries = _entries(chunk_batches, written_files)
        reused_entries = kept.filter(needs_rewrite).select(*new_entries.columns)
        zone.replace_compaction_manifest(new_entries.unionByName(reused_entries))
    zone.save_summaries(
        run_summaries,
        COMPACTION_SUMMARY_FILE,
        F.to_json(F.struct(*run_summaries.columns)),
    )
    outcomes = chunk_plan.select(
        *manifests.BATCH_KEY, "outcome", "chunk_no", "chunk_rows"
    )
    return CompactionResult(outcomes, run_summaries)


def _with_outcome(
    batches: DataFrame,
    files: DataFrame,
    kept: DataFrame,
    max_rows: int,
    refuse_oversize: bool,
) -> DataFrame:
    reused_batches = compaction.explode_batches(kept).selectExpr(
        *manifests.BATCH_KEY, "true AS is_reused"
    )
    flagged_batches = batches.join(reused_batches, list(manifests.BATCH_KEY), "left")
    inventory = build_inventory(
        filter_by_manifest(files, flagged_batches.filter("is_reused IS NULL"))
    ).drop(*STATE_KEY)
    outcome_rules = {
        "REUSED": "is_reused",
        "INVALID": f"verdict <> 'OK' OR {refuse_oversize} AND record_count > max_rows",
        "FILE_MISSING": "sha256 IS NULL",
        "CHECKSUM_MISMATCH": "sha256 <> checksum",
        "BAD_HEADER": "file_kind <> 'BATCH'",
        "COUNT_MISMATCH": "row_count <> record_count",
    }
    return (
        flagged_batches.join(
            inventory.withColumnRenamed("file_uri", "batch_file"), "batch_file", "left"
        )
        .withColumn("max_rows", F.lit(max_rows))
        .select(
            *batches.columns,
            "max_rows",
            first_match(outcome_rules, "COMPACTED").alias("outcome"),
        )
    )


def _write_chunks(
    chunk_batches: DataFrame, files: DataFrame, zone: LandingZone
) -> DataFrame:
    """Repartition whole batch files by chunk, add lineage to each record and write the chunks."""
    lineage = format_csv_line("batch_id", "source_path", "source_offset").alias(
        "lineage"
    )
    sources = chunk_batches.select(
        F.expr("batch_file AS file_uri"), "path", "source_offset", lineage
    )
    sorted_files = (
        join_documents(files, sources, "file_uri")
        .repartition("path")
        .sortWithinPartitions("path", "source_offset")
    )
    csv_lines = F.transform(
        F.filter(split_csv_records("file_text"), lambda _, index: index > 0),
        lambda record: F.concat_ws(
            ",", pad_or_truncate_fields(record, len(SOURCE_FIELDS)), "lineage"
        ),
    )
    file_parts = sorted_files.select("path", F.array_join(csv_lines, "").alias("text"))
    return write_files(
        file_parts, zone.folder.uri, format_header_line(SOURCE_FIELDS + LINEAGE_FIELDS)
    )


def _entries(chunk_batches: DataFrame, written_files: DataFrame) -> DataFrame:
    batch_metadata_sql = """
        struct(source_offset, struct(batch_id, source_offset AS batch_offset, record_count,
            checksum, source_path AS source_file, batch_file AS source_uri) AS listing)
    """
    chunks = chunk_batches.groupBy(*STATE_KEY, "path").agg(
        F.sum("record_count").alias("record_count"),
        F.sort_array(F.collect_list(F.expr(batch_metadata_sql)))["listing"].alias(
            "batches"
        ),
    )
    return chunks.join(written_files, "path").selectExpr(
        *STATE_KEY,
        "'compacted_file' AS record_type",
        "file_uri AS batch_file",
        *("checksum", "record_count", "batches"),
    )


def _summarize_runs(batches: DataFrame) -> DataFrame:
    is_successful = "outcome IN ('COMPACTED', 'REUSED')"
    return (
        batches.groupBy("run_id")
        .agg(
            F.expr("count_if(outcome = 'COMPACTED') AS compacted_batches"),
            F.expr("count_if(outcome = 'REUSED') AS reused_batches"),
            F.expr(f"count_if(NOT {is_successful}) AS refused_batches"),
            F.expr(
                f"zeroifnull(sum(record_count) FILTER (WHERE {is_successful})) AS record_count"
            ),
        )
        .withColumn(
            "run_status", F.expr("if(refused_batches = 0, 'COMPLETED', 'FAILED')")
        )
    )
