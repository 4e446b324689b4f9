"""Streaming upserts into the enterprise table from raw rows or batch files.

Unlike a batch refresh, these jobs use no watermark: an incoming row replaces the stored row only
if it takes precedence, so the result is independent of arrival order. Each micro-batch counts as a
refresh, which lets ``Refresh`` derive the activity and gold tables from the streamed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.rules import first_match
from rollbook.functions.text import is_valid_name
from rollbook.ingest import manifests
from rollbook.ingest.files import build_inventory, parse_records
from rollbook.models import bronze, silver
from rollbook.operators.fan_out import join_documents
from rollbook.operators.merge import high_watermark
from rollbook.plans.refresh import BRONZE, ENTERPRISES, Refresh, merge_enterprises
from rollbook.sources.catalog import Catalog, Table
from rollbook.sources.layout import BUCKET_LAYOUT, StoreLayout
from rollbook.sources.scratch import checkpoint
from rollbook.sources.tables import create_empty_table
from rollbook.streaming.sink import stage_merge, start

FILE_CHECKS = "file_checks"

_KEY_COLUMNS = ["enterprise_key"]


def upsert_enterprises(
    raw: DataFrame, catalog: Catalog, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each enterprise from a stream of raw rows."""

    def stage_updates(batch: DataFrame) -> dict[str, Table]:
        latest_records = silver.get_latest_versions(
            batch.filter(is_valid_name("enterprise_name"))
        )
        return {ENTERPRISES: _merge_latest_records(Refresh(catalog), latest_records)}

    _declare_enterprises(catalog)
    return start(raw, catalog, "raw_rows", stage_updates, interval)


def load_batch_files(
    files: DataFrame,
    manifest_lines: DataFrame,
    catalog: Catalog,
    layout: StoreLayout = BUCKET_LAYOUT,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate incoming files against a static manifest and merge them into bronze and silver.

    A file's modification time is used as its rows' ingestion time. Each file's validation result
    is recorded in ``file_checks``; only files marked OK are loaded.
    """
    spark = catalog.spark
    manifest_batches = checkpoint(
        manifests.batches(manifest_lines, layout).filter("verdict = 'OK'")
    )
    max_batch_size = high_watermark(manifest_batches, "record_count")

    def stage_updates(batch: DataFrame) -> dict[str, Table]:
        refresh = Refresh(catalog)
        staged_checks = catalog.stage(
            FILE_CHECKS, _verify_files(batch, manifest_batches)
        )
        valid_files = staged_checks.read(spark).filter("verdict = 'OK'")
        raw = parse_records(join_documents(batch, valid_files, "file_uri"))
        records = bronze.build_records(
            raw.withColumnRenamed("modified_at", "ingested_at"), max_batch_size
        )
        staged_bronze = catalog.stage(
            BRONZE, refresh.stamped(records, "bronze_loaded_at")
        )
        return {
            FILE_CHECKS: catalog.upserted(FILE_CHECKS, staged_checks, ["file_uri"]),
            BRONZE: catalog.upserted(BRONZE, staged_bronze, bronze.KEY),
            ENTERPRISES: _merge_latest_records(
                refresh, silver.enterprises(staged_bronze.read(spark))
            ),
        }

    _declare_enterprises(catalog)
    return start(files, catalog, "batch_files", stage_updates, interval)


def _verify_files(files: DataFrame, manifest_batches: DataFrame) -> DataFrame:
    failure_conditions = {
        "NOT_IN_MANIFEST": "batch_id IS NULL",
        "CHECKSUM_MISMATCH": "sha256 <> checksum",
        "BAD_HEADER": "file_kind <> 'BATCH'",
        "COUNT_MISMATCH": "row_count <> record_count",
    }
    inventory = build_inventory(files).drop("run_id", "source_state")
    return inventory.join(
        manifest_batches, F.expr("file_uri = batch_file"), "left"
    ).select(
        "file_uri",
        *bronze.BATCH_KEY,
        F.expr("source_path AS source_file"),
        "record_count",
        first_match(failure_conditions, "OK").alias("verdict"),
    )


def _merge_latest_records(refresh: Refresh, rows: DataFrame) -> Table:
    """Return the enterprise table with ``rows`` merged in, keeping the latest record per key."""
    catalog = refresh.catalog
    incoming = refresh.stamped_enterprises(rows)
    merged = stage_merge(
        catalog, ENTERPRISES, incoming, _KEY_COLUMNS, merge_enterprises
    )
    return catalog.upserted(ENTERPRISES, merged, _KEY_COLUMNS)


def _declare_enterprises(catalog: Catalog) -> None:
    empty_raw = create_empty_table(catalog.spark, "raw_records")
    catalog.declare(
        ENTERPRISES, silver.sightings(empty_raw, silver.ENTERPRISE_COLUMNS).schema
    )
