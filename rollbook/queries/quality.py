"""Data quality audits, change tracking and approximate aggregates over the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.models import bronze, gold, silver
from rollbook.quality import audits, estimates, history
from rollbook.queries.workspace import build_live_star, read_raw
from rollbook.sources.scratch import checkpoint, write_scratch_table
from rollbook.sources.tables import read_table


def unknown_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state names in requests and records that are not on the allowlist."""
    responses = read_table(spark, data_dir, "api_responses")
    known_states = read_table(spark, data_dir, "known_states")
    return audits.unknown_states(read_raw(spark, data_dir), responses, known_states)


def layer_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's row counts across the raw, bronze, silver and gold layers."""
    raw = read_raw(spark, data_dir)
    enterprises = checkpoint(silver.enterprises_from_raw(raw, gold.FACT_SOURCE_COLUMNS))
    facts = gold.fct_registrations(
        enterprises, write_scratch_table(gold.dim_geography(enterprises))
    )
    return audits.row_funnel(raw, bronze.build_records(raw), enterprises, facts)


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that become null when cast, per run, state and column."""
    return audits.cast_failures(read_raw(spark, data_dir))


def rejected_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records excluded from silver because of an invalid name."""
    return audits.rejected_names(bronze.build_records(read_raw(spark, data_dir)))


def geography_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations with conflicting spellings."""
    return audits.geography_conflicts(build_live_star(spark, data_dir))


def enterprise_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each enterprise back to its batch, source file and ledger entry."""
    return history.trace_lineage(
        read_raw(spark, data_dir), read_table(spark, data_dir, "load_ledger")
    )


def run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enterprises added, removed and changed between successive runs of each state."""
    return history.run_changes(read_raw(spark, data_dir))


def enterprise_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enterprise's address history with validity periods (SCD Type 2)."""
    return history.address_history(read_raw(spark, data_dir))


def approx_enterprise_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct enterprises per state and overall."""
    return estimates.estimate_enterprise_counts(read_raw(spark, data_dir))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder and very common names, which make the name-based key unreliable."""
    return estimates.find_frequent_names(read_raw(spark, data_dir))
