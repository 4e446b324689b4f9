"""Reload batches that are missing, partial, duplicated or inconsistent with the ledger.

A regular load rejects these batches, so a repair must be triggered explicitly. No rows are
deleted until a file containing the complete batch has been verified.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.times import timestamp_literal, utc_now
from rollbook.ingest import ledger
from rollbook.ingest.files import filter_by_manifest, parse_records, with_file_kind
from rollbook.ingest.manifests import BATCH_KEY
from rollbook.operators.merge import filter_to_range
from rollbook.plans.leftovers import RunArtifacts
from rollbook.plans.load import (
    LEDGER_TABLE,
    RAW_TABLE,
    build_ledger_rows,
    read_or_empty,
)
from rollbook.plans.refresh import NEEDS_REBUILD
from rollbook.schemas import RAW_COLUMNS, RECORD_COLUMNS
from rollbook.sources.catalog import Catalog
from rollbook.sources.scratch import checkpoint, write_scratch_table
from rollbook.sources.tables import filter_by_run

IS_UNREPAIRED = "repaired_from = 'NONE'"

_BATCH_KEY_COLUMNS = list(BATCH_KEY)
_NEEDS_REPAIR = "verdict NOT IN ('OK', 'PENDING', 'NOT_IN_MANIFEST', 'BAD_MANIFEST')"


def repair(
    artifacts: RunArtifacts, catalog: Catalog, loaded_at: datetime | None = None
) -> DataFrame:
    """Atomically replace the raw rows of each invalid batch and mark it as loaded in the ledger.

    Returns one row per invalid batch with its pre-repair ``verdict``, its ``repaired_from`` source
    (BATCH_FILE, COMPACTED_FILE or NONE) and its row changes. Each batch keeps its earliest load
    time, which preserves its merge precedence. The next refresh will be a full refresh.
    """
    spark = catalog.spark
    loaded_at = loaded_at or utc_now()
    batches_df = checkpoint(artifacts.batches())
    ledger_df, raw_df = (
        filter_by_run(read_or_empty(catalog, name), artifacts.run_id)
        for name in (LEDGER_TABLE, RAW_TABLE)
    )
    mismatches_df = ledger.reconcile_batches(batches_df, ledger_df, raw_df).filter(
        _NEEDS_REPAIR
    )
    invalid_df = write_scratch_table(
        mismatches_df.join(batches_df.drop("verdict"), _BATCH_KEY_COLUMNS)
    )

    copies_df = write_scratch_table(_read_batch_copies(invalid_df, artifacts))
    row_counts_df = copies_df.groupBy(*_BATCH_KEY_COLUMNS, "copy").agg(
        F.count("*").alias("record_count")
    )
    complete_copies_df = row_counts_df.join(
        invalid_df, [*_BATCH_KEY_COLUMNS, "record_count"], "semi"
    )
    selected_df = write_scratch_table(
        complete_copies_df.groupBy(*_BATCH_KEY_COLUMNS).agg(F.min("copy").alias("copy"))
    )
    old_rows_df = filter_to_range(raw_df, "run_id", selected_df).join(
        selected_df, _BATCH_KEY_COLUMNS, "semi"
    )
    first_loads_df = old_rows_df.groupBy(*_BATCH_KEY_COLUMNS).agg(
        F.min("ingested_at").alias("first_load")
    )
    repaired_df = write_scratch_table(
        selected_df.join(invalid_df, _BATCH_KEY_COLUMNS)
        .join(first_loads_df, _BATCH_KEY_COLUMNS, "left")
        .withColumn(
            "ingested_at", F.coalesce("first_load", timestamp_literal(loaded_at))
        )
        .withColumnsRenamed({"source_path": "source_file", "batch_file": "source_uri"})
    )
    new_rows_df = copies_df.join(repaired_df, [*_BATCH_KEY_COLUMNS, "copy"]).select(
        *RAW_COLUMNS
    )
    if not repaired_df.isEmpty():
        staged_raw = catalog.stage(RAW_TABLE, new_rows_df)
        loaded_df = repaired_df.selectExpr(
            "*", "'LOADED' AS outcome", "string(NULL) AS error_message"
        )
        staged_ledger = catalog.stage(
            LEDGER_TABLE, build_ledger_rows(loaded_df, loaded_at)
        )
        tables = {
            RAW_TABLE: catalog.upserted(RAW_TABLE, staged_raw, _BATCH_KEY_COLUMNS),
            LEDGER_TABLE: catalog.upserted(LEDGER_TABLE, staged_ledger, ["batch_id"]),
        }
        catalog.publish(tables, **{NEEDS_REBUILD: True})
        new_rows_df = staged_raw.read(spark)
    return _build_repair_report(
        invalid_df, repaired_df, _count_row_changes(old_rows_df, new_rows_df)
    )


def _read_batch_copies(invalid_df: DataFrame, artifacts: RunArtifacts) -> DataFrame:
    """Read each batch's rows from every verified file expected to contain it.

    The ``copy`` column identifies the source and sorts the batch file first.
    """
    batch_files_df = invalid_df.selectExpr(
        *_BATCH_KEY_COLUMNS, "batch_file", "checksum AS sha256", "0L AS entry_id"
    )
    compacted_files_df = (
        artifacts.entries()
        .filter("verdict = 'OK'")
        .selectExpr(
            "run_id", "batch_file", "checksum AS sha256", "entry_id", "inline(batches)"
        )
        .join(invalid_df, [*_BATCH_KEY_COLUMNS, "checksum"], "semi")
    )
    return _read_verified_rows(
        batch_files_df, artifacts.batch_files, "BATCH"
    ).unionByName(
        _read_verified_rows(
            checkpoint(compacted_files_df),
            artifacts.compacted_files(),
            "COMPACTED",
            "batch_id",
        )
    )


def _read_verified_rows(
    sources_df: DataFrame, files_df: DataFrame, file_kind: str, *lineage_columns: str
) -> DataFrame:
    """Read records from checksum-verified files, matched to sources on ``lineage_columns``."""
    matching_files_df = with_file_kind(filter_by_manifest(files_df, sources_df)).filter(
        F.col("file_kind") == file_kind
    )
    hashed_df = matching_files_df.selectExpr(
        "*", "file_uri AS batch_file", "sha2(file_text, 256) AS sha256"
    )
    records_df = parse_records(hashed_df).select(
        "*", *(f"lineage.{name}" for name in lineage_columns)
    )
    copy_id = F.struct("file_kind", "entry_id").alias("copy")
    verified_df = records_df.join(
        sources_df, ["batch_file", "sha256", *lineage_columns]
    )
    return verified_df.select(*_BATCH_KEY_COLUMNS, copy_id, *RECORD_COLUMNS)


def _count_row_changes(old_rows_df: DataFrame, new_rows_df: DataFrame) -> DataFrame:
    columns = [*_BATCH_KEY_COLUMNS, *RECORD_COLUMNS]
    deltas_df = old_rows_df.selectExpr(*columns, "-1 AS gain").union(
        new_rows_df.selectExpr(*columns, "1")
    )
    net_changes_df = deltas_df.groupBy(*columns).agg(F.sum("gain").alias("gain"))
    return net_changes_df.groupBy(*_BATCH_KEY_COLUMNS).agg(
        F.expr("sum(greatest(gain, 0)) AS added"),
        F.expr("sum(greatest(-gain, 0)) AS removed"),
    )


def _build_repair_report(
    invalid_df: DataFrame, repaired_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    results_df = repaired_df.select(*_BATCH_KEY_COLUMNS, "copy", "ingested_at").join(
        changes_df, _BATCH_KEY_COLUMNS
    )
    return invalid_df.join(results_df, _BATCH_KEY_COLUMNS, "left").selectExpr(
        *_BATCH_KEY_COLUMNS,
        "verdict",
        "coalesce(copy.file_kind || '_FILE', 'NONE') AS repaired_from",
        "ingested_at",
        "raw_rows AS rows_before",
        "raw_rows + zeroifnull(added - removed) AS rows_after",
        "zeroifnull(added) AS rows_added",
        "zeroifnull(removed) AS rows_removed",
    )
