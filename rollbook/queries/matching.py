"""Supplier entity resolution, near-duplicate names and industry prediction over the raw table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rollbook.matching import fuzzy, industry, suppliers
from rollbook.queries.workspace import build_live_star, open_catalog, read_raw

_LOG = logging.getLogger(__name__)


def supplier_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each enterprise to a supplier based on shared names and addresses."""
    entities = suppliers.supplier_entities(build_live_star(spark, data_dir))
    return entities.select(
        "enterprise_key", "supplier_key", "registrations", "first_registered"
    )


def unique_supplier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct suppliers and their registrations per state."""
    return suppliers.supplier_counts(
        suppliers.supplier_entities(build_live_star(spark, data_dir))
    )


def similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names within the same pincode that differ by a single typo."""
    return suppliers.similar_names(build_live_star(spark, data_dir))


def fuzzy_supplier_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match registrations to suppliers across name variants, scripts and address changes."""
    return fuzzy.match_suppliers(read_raw(spark, data_dir))


def industry_from_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each enterprise's division from its name; store predictions and held-out accuracy."""
    catalog = open_catalog(spark, output_dir)
    star = build_live_star(spark, data_dir)
    predictions = catalog.replace(
        "predicted_divisions", industry.predict_divisions(star)
    )
    report = catalog.replace(
        "prediction_accuracy", industry.held_out_accuracy(predictions)
    )
    _LOG.info("accuracy on %d held-out names: %s", *report.first())
    return predictions
