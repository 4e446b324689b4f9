"""Input tables and output locations for the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.models.star import LiveStarSchema
from rollbook.plans.load import RAW_TABLE, bootstrap_catalog
from rollbook.sources.catalog import Catalog
from rollbook.sources.landing import LandingZone
from rollbook.sources.scratch import new_folder_path
from rollbook.sources.tables import read_table


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table from ``data_dir``."""
    return read_table(spark, data_dir, RAW_TABLE)


def build_live_star(spark: SparkSession, data_dir: str) -> LiveStarSchema:
    """Build the star schema directly on the raw table."""
    return LiveStarSchema(read_raw(spark, data_dir))


def open_zone(spark: SparkSession, output_dir: str | None) -> LandingZone:
    """Open the landing zone in ``output_dir``, or in a new scratch folder if none is given."""
    return LandingZone(spark, _resolve_subfolder(spark, output_dir, "landing"))


def open_catalog(spark: SparkSession, output_dir: str | None) -> Catalog:
    """Open the catalog in ``output_dir``, or in a new scratch folder if none is given."""
    return Catalog(spark, _resolve_subfolder(spark, output_dir, "catalog"))


def open_loaded_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Catalog:
    """Open a catalog and bootstrap its raw table and load ledger from ``data_dir``."""
    catalog = open_catalog(spark, output_dir)
    bootstrap_catalog(catalog, data_dir)
    return catalog


def _resolve_subfolder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{output_dir}/{name}" if output_dir else new_folder_path(spark, name)
