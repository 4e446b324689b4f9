"""Streaming jobs that process all available data in an input table and then stop.

Calling a job again with the same ``output_dir`` processes only the files added since the last call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.refresh import ENTERPRISES
from rollbook.quality.history import VERSION_COLUMNS
from rollbook.queries.workspace import open_catalog
from rollbook.sources.tables import read_documents, stream_table
from rollbook.streaming import enterprises, monitors, pages

_ENTERPRISE_COLUMNS = (
    "enterprise_key",
    "enterprise_name",
    "state_code",
    "state_name",
    "district_code",
    "district_name",
    "pincode",
    "registration_date",
    "communication_address",
    "activities",
    *VERSION_COLUMNS,
)


def stream_batch_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the incoming batch files that match the manifest and return their enterprises."""
    catalog = open_catalog(spark, output_dir)
    files = stream_table(spark, data_dir, "stored_files")
    manifest_lines = read_documents(spark, data_dir, "manifest_lines")
    enterprises.load_batch_files(files, manifest_lines, catalog).awaitTermination()
    stored = catalog.read(ENTERPRISES).select(*_ENTERPRISE_COLUMNS)
    return stored.drop("state_name", "district_name", "activities")


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of raw rows into the silver enterprise table and return the table."""
    catalog = open_catalog(spark, output_dir)
    raw = stream_table(spark, data_dir, "raw_records")
    enterprises.upsert_enterprises(raw, catalog).awaitTermination()
    return catalog.read(ENTERPRISES).select(*_ENTERPRISE_COLUMNS)


def stream_page_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest API responses and summarize them per page, including which one was accepted."""
    catalog = open_catalog(spark, output_dir)
    pages.ingest_pages(
        stream_table(spark, data_dir, "api_responses"), catalog
    ).awaitTermination()
    return pages.get_page_status(catalog)


def stream_monthly_registrations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count distinct enterprises per state and registration month."""
    catalog = open_catalog(spark, output_dir)
    raw = stream_table(spark, data_dir, "raw_records")
    monitors.start_registration_counts(raw, catalog).awaitTermination()
    return catalog.read(monitors.MONTHLY_REGISTRATIONS)


def stream_extraction_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest manifest lines and report extraction progress per run and state."""
    catalog = open_catalog(spark, output_dir)
    manifest_lines = stream_table(spark, data_dir, "manifest_lines")
    monitors.ingest_manifests(manifest_lines, catalog).awaitTermination()
    return monitors.get_extraction_progress(catalog)


def stream_load_throughput(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows, batches and rejected names per run and load hour."""
    catalog = open_catalog(spark, output_dir)
    monitors.start_load_counts(
        stream_table(spark, data_dir, "raw_records"), catalog
    ).awaitTermination()
    return monitors.get_load_throughput(catalog)
