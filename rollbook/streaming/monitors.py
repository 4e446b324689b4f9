"""Streaming metrics over incoming rows and manifest lines.

Metrics changed by a micro-batch are upserted into a catalog table. There is deliberately no
watermark: every run redelivers the full registry and loads can arrive weeks late, so late data
must never be dropped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.text import is_valid_name
from rollbook.functions.times import format_year_month
from rollbook.ingest import manifests
from rollbook.models import silver
from rollbook.operators.tallies import sum_by_key
from rollbook.sources.catalog import Catalog, Table
from rollbook.streaming.sink import stage_merge, start, start_upserts

COUNTED_ENTERPRISES = "counted_enterprises"
MONTHLY_REGISTRATIONS = "monthly_registrations"
HOURLY_BATCH_LOADS = "hourly_batch_loads"
LISTED_BATCHES = "listed_batches"


def start_registration_counts(
    raw: DataFrame, catalog: Catalog, interval: str | None = None
) -> StreamingQuery:
    """Maintain an exact count of distinct enterprises per state code and registration month.

    Enterprises already counted are tracked in an append-only table. A streaming ``dropDuplicates``
    would cause skew by sending every duplicate of an enterprise to the same task.
    """
    group_keys = ["state_code", "period"]
    registrations = (
        silver.sightings(raw, ["enterprise_key", "state_code", "registration_date"])
        .dropna()
        .select(
            "enterprise_key",
            "state_code",
            format_year_month("registration_date").alias("period"),
        )
    )
    sum_counts = partial(sum_by_key, group_keys)

    def count_enterprises(enterprises: DataFrame) -> DataFrame:
        return sum_counts(enterprises.selectExpr(*group_keys, "1 AS enterprises"))

    def stage_updates(batch: DataFrame) -> dict[str, Table]:
        # Filter the stored keys to those in this batch to avoid shuffling the whole table.
        existing = catalog.read(COUNTED_ENTERPRISES).join(
            batch, "enterprise_key", "semi"
        )
        new_enterprises = batch.distinct().join(existing, "enterprise_key", "anti")
        staged = catalog.stage(COUNTED_ENTERPRISES, new_enterprises)
        increments = count_enterprises(staged.read(catalog.spark))
        totals = stage_merge(
            catalog, MONTHLY_REGISTRATIONS, increments, group_keys, sum_counts
        )
        return {
            COUNTED_ENTERPRISES: catalog.appended(COUNTED_ENTERPRISES, staged),
            MONTHLY_REGISTRATIONS: catalog.upserted(
                MONTHLY_REGISTRATIONS, totals, group_keys
            ),
        }

    catalog.declare(COUNTED_ENTERPRISES, registrations.schema)
    catalog.declare(MONTHLY_REGISTRATIONS, count_enterprises(registrations).schema)
    return start(registrations, catalog, MONTHLY_REGISTRATIONS, stage_updates, interval)


def start_load_counts(
    raw: DataFrame, catalog: Catalog, interval: str | None = None
) -> StreamingQuery:
    """Count rows and rejected names per batch and ingestion hour, for ``get_load_throughput``."""
    counts = (
        raw.groupBy("run_id", "batch_id", F.window("ingested_at", "1 hour"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_valid_name("enterprise_name")).alias("rejected_rows"),
        )
        .selectExpr("* EXCEPT (window)", "window.start AS hour_start")
    )
    keys = ["run_id", "batch_id", "hour_start"]
    return start_upserts(counts, catalog, HOURLY_BATCH_LOADS, keys, interval)


def get_load_throughput(catalog: Catalog) -> DataFrame:
    """Return row, batch and rejected-name counts per run and hour from ``start_load_counts``."""
    return (
        catalog.read(HOURLY_BATCH_LOADS)
        .groupBy("run_id", "hour_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("batch_count"),
            F.sum("rejected_rows").alias("rejected_rows"),
        )
    )


def ingest_manifests(
    lines: DataFrame, catalog: Catalog, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid manifest entry per batch, for ``get_extraction_progress``."""
    entry = F.struct(
        "line_id", "source_state", "source_offset", "record_count", "persisted_at"
    )
    latest_entries = (
        manifests.validate_manifest(manifests.entries(lines))
        .filter("verdict = 'OK'")
        .groupBy(*manifests.BATCH_KEY)
        .agg(F.max(entry).alias("entry"))
        .select(*manifests.BATCH_KEY, "entry.*")
    )
    return start_upserts(
        latest_entries, catalog, LISTED_BATCHES, manifests.BATCH_KEY, interval
    )


def get_extraction_progress(catalog: Catalog) -> DataFrame:
    """Return progress per run and state from the entries ``ingest_manifests`` has read so far."""
    return (
        catalog.read(LISTED_BATCHES)
        .groupBy("run_id", "source_state")
        .agg(
            F.count("*").alias("batch_count"),
            F.try_sum("record_count").alias("record_count"),
            F.max(F.try_add("source_offset", "record_count")).alias("next_offset"),
            F.max("persisted_at").alias("last_persisted_at"),
        )
    )
