"""Build the warehouse models individually, in a full refresh, or incrementally per delivery."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import is_valid_name
from rollbook.models import bronze, gold, silver
from rollbook.models.star import PublishedStarSchema
from rollbook.operators.places import with_row_locator
from rollbook.operators.tallies import union_all
from rollbook.plans import replay
from rollbook.plans.refresh import (
    ACTIVITIES,
    BRONZE,
    ENTERPRISES,
    Refresh,
    model_sizes,
    read_published_models,
    build_candidate_models,
)
from rollbook.quality import data_tests, history
from rollbook.queries.workspace import build_live_star, open_catalog, read_raw
from rollbook.sources.catalog import Catalog
from rollbook.sources.scratch import checkpoint

# Run IDs at which the incremental queries split the raw table into deliveries.
DELIVERY_BOUNDARIES = ("20260615", "20260701")

_LOG = logging.getLogger(__name__)


def bronze_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every raw record to bronze with typed columns and a row number within its batch."""
    catalog = open_catalog(spark, output_dir)
    Refresh(catalog, full=True).update_bronze(read_raw(spark, data_dir))
    return catalog.read(BRONZE).drop(
        bronze.SOURCE_SPELLING_COLUMN, "bronze_loaded_at", "refresh_no"
    )


def silver_enterprises(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each enterprise to silver."""
    catalog = open_catalog(spark, output_dir)
    latest_versions = silver.get_latest_versions(
        read_raw(spark, data_dir).filter(is_valid_name("enterprise_name"))
    )
    stored = catalog.replace(
        ENTERPRISES, Refresh(catalog).stamped_enterprises(latest_versions)
    )
    return stored.select(*silver.ENTERPRISE_COLUMNS)


def silver_activities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per enterprise and industry code to silver."""
    catalog = open_catalog(spark, output_dir)
    activities = silver.activities(
        build_live_star(spark, data_dir).enterprises("enterprise_key", "activities")
    )
    stored = catalog.replace(
        ACTIVITIES, Refresh(catalog).stamped(activities, "silver_loaded_at")
    )
    return stored.select(*activities.columns)


def dim_enterprise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the enterprise dimension."""
    enterprises = build_live_star(spark, data_dir).enterprises(*gold.ENTERPRISE_COLUMNS)
    return open_catalog(spark, output_dir).replace("dim_enterprise", enterprises)


def dim_geography(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the geography dimension of states, districts and pincodes."""
    geography = build_live_star(spark, data_dir).geography()
    return open_catalog(spark, output_dir).replace("dim_geography", geography)


def dim_nic_code(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the industry dimension."""
    industries = build_live_star(spark, data_dir).industries()
    return open_catalog(spark, output_dir).replace("dim_nic_code", industries)


def fct_registrations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the geography dimension, then the fact table that links each enterprise to it."""
    catalog = open_catalog(spark, output_dir)
    enterprises = checkpoint(
        build_live_star(spark, data_dir).enterprises(*gold.FACT_SOURCE_COLUMNS)
    )
    geography = catalog.replace("dim_geography", gold.dim_geography(enterprises))
    return catalog.replace(
        "fct_registrations", gold.fct_registrations(enterprises, geography)
    )


def bridge_enterprise_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the bridge table between enterprises and industry codes."""
    bridge = gold.bridge_enterprise_activity(
        build_live_star(spark, data_dir).activities("enterprise_key")
    )
    return open_catalog(spark, output_dir).replace("bridge_enterprise_activity", bridge)


def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    full_refresh: bool = True,
) -> DataFrame:
    """Rebuild all eight models and count their rows and keys."""
    catalog = open_catalog(spark, output_dir)
    Refresh(catalog, full_refresh).run(read_raw(spark, data_dir))
    return model_sizes(read_published_models(catalog), count_keys=True)


def data_tests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data tests on the models and log a warning if any error-severity test fails."""
    report = checkpoint(
        data_tests.run_tests(build_candidate_models(read_raw(spark, data_dir)))
    )
    if data_tests.has_failed(report):
        _LOG.warning("data tests of severity error have failed")
    return report


def warehouse_incremental_refresh(
    spark: SparkSession, data_dir: str, boundaries: Sequence[str] = DELIVERY_BOUNDARIES
) -> DataFrame:
    """Incrementally refresh a new warehouse and return its model row counts after each delivery."""
    catalog = open_catalog(spark, None)
    delivery_counts = []
    for raw_snapshot in replay.iter_delivery_snapshots(
        read_raw(spark, data_dir), boundaries
    ):
        refresh = Refresh(catalog)
        refresh.run(raw_snapshot)
        counts = model_sizes(read_published_models(catalog))
        delivery_counts.append(
            counts.select(F.lit(refresh.number).alias("delivery"), "*")
        )
    return union_all(delivery_counts)


def refresh_with_lookback(
    spark: SparkSession, data_dir: str, boundaries: Sequence[str] = DELIVERY_BOUNDARIES
) -> DataFrame:
    """Snapshot enterprises per delivery, merging late-arriving rows and deleting stale codes.

    In this mode the warehouse always matches a full rebuild. ``dropped_codes`` counts the industry
    codes removed from an enterprise since the previous delivery.
    """
    catalog = open_catalog(spark, None)
    snapshots = []
    previous_activity_lists = None
    for raw_snapshot in replay.iter_delivery_snapshots(
        read_raw(spark, data_dir), boundaries
    ):
        refresh = Refresh(catalog, exact=True)
        refresh.run(raw_snapshot)
        activity_lists = (
            PublishedStarSchema(catalog).profiles("enterprise_key").hint("merge")
        )
        snapshot = _build_enterprise_snapshot(catalog, refresh.number, activity_lists)
        snapshots.append(_with_dropped_codes(snapshot, previous_activity_lists))
        previous_activity_lists = activity_lists
    return union_all(snapshots)


def bronze_incremental(
    spark: SparkSession, data_dir: str, boundaries: Sequence[str] = DELIVERY_BOUNDARIES
) -> DataFrame:
    """Build bronze incrementally and return each row with the delivery that wrote it."""
    records = _replay_deliveries(spark, data_dir, boundaries, through=BRONZE).read(
        BRONZE
    )
    records = records.withColumnRenamed("refresh_no", "delivery")
    return records.drop(bronze.SOURCE_SPELLING_COLUMN, "bronze_loaded_at")


def silver_incremental(
    spark: SparkSession, data_dir: str, boundaries: Sequence[str] = DELIVERY_BOUNDARIES
) -> DataFrame:
    """Upsert enterprises incrementally, reporting the first and last delivery that wrote each."""
    catalog = _replay_deliveries(spark, data_dir, boundaries, through=ENTERPRISES)
    return catalog.read(ENTERPRISES).selectExpr(
        "enterprise_key",
        "enterprise_name",
        "state_code",
        "state_name",
        "district_code",
        "district_name",
        "pincode",
        "registration_date",
        "communication_address",
        *history.VERSION_COLUMNS,
        "first_refresh_no AS first_delivery",
        "refresh_no AS last_delivery",
    )


def activities_incremental(
    spark: SparkSession, data_dir: str, boundaries: Sequence[str] = DELIVERY_BOUNDARIES
) -> DataFrame:
    """Upsert activities incrementally and flag as stale those the enterprise no longer lists."""
    catalog = _replay_deliveries(spark, data_dir, boundaries, through=ACTIVITIES)
    latest_refreshes = catalog.read(ENTERPRISES).selectExpr(
        "enterprise_key", "refresh_no AS latest"
    )
    return (
        catalog.read(ACTIVITIES)
        .join(latest_refreshes.hint("merge"), "enterprise_key")
        .selectExpr(
            "activity_key",
            "enterprise_key",
            "nic_code",
            "nic_description",
            "refresh_no AS last_delivery",
            "refresh_no < latest AS is_stale",
        )
    )


def late_row_audit(
    spark: SparkSession, data_dir: str, boundaries: Sequence[str] = DELIVERY_BOUNDARIES
) -> DataFrame:
    """Find the batches that incremental refreshes miss because they arrive behind the watermark."""
    return replay.find_late_batches(read_raw(spark, data_dir), boundaries)


def incremental_drift(
    spark: SparkSession, data_dir: str, boundaries: Sequence[str] = DELIVERY_BOUNDARIES
) -> DataFrame:
    """Report where the incrementally maintained silver tables differ from a full rebuild."""
    catalog = _replay_deliveries(spark, data_dir, boundaries, through=ACTIVITIES)
    raw = with_row_locator(read_raw(spark, data_dir))
    return history.detect_drift(
        raw, catalog.read(ENTERPRISES), catalog.read(ACTIVITIES)
    )


def _build_enterprise_snapshot(
    catalog: Catalog, delivery: int, activity_lists: DataFrame
) -> DataFrame:
    occurrence_counts = (
        silver.named_records(catalog.read(BRONZE)).groupBy("enterprise_key").count()
    )
    enterprise_columns = (
        "enterprise_key",
        "enterprise_name",
        "pincode",
        "communication_address",
    )
    return (
        catalog.read(ENTERPRISES)
        .withColumn("delivery", F.lit(delivery))
        .join(
            occurrence_counts.withColumnRenamed("count", "sightings"), "enterprise_key"
        )
        .join(
            activity_lists.withColumnRenamed("activities", "activity_list"),
            "enterprise_key",
        )
        .select(
            "delivery",
            *enterprise_columns,
            *history.VERSION_COLUMNS,
            "sightings",
            "activity_list",
        )
    )


def _with_dropped_codes(
    snapshot: DataFrame, previous_activity_lists: DataFrame | None
) -> DataFrame:
    """Add ``dropped_codes``. The inputs are co-partitioned by key, so the join adds no shuffle."""
    if previous_activity_lists is None:
        return snapshot.withColumn("dropped_codes", F.lit(0).cast("bigint"))
    dropped_count = F.array_size(
        F.array_except("activities.nic_code", "activity_list.nic_code")
    )
    return snapshot.join(previous_activity_lists, "enterprise_key", "left").select(
        *snapshot.columns,
        F.zeroifnull(dropped_count).cast("bigint").alias("dropped_codes"),
    )


def _replay_deliveries(
    spark: SparkSession, data_dir: str, boundaries: Sequence[str], through: str
) -> Catalog:
    catalog = open_catalog(spark, None)
    for raw_snapshot in replay.iter_delivery_snapshots(
        read_raw(spark, data_dir), boundaries
    ):
        Refresh(catalog).run(raw_snapshot, through)
    return catalog
