"""Gold: the star schema that search and analytics read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.keys import hash_key

GEOGRAPHY_KEY_COLUMNS = ("state_code", "district_code", "pincode")
GEOGRAPHY_COLUMNS = (
    "country",
    "state_code",
    "state_name",
    "district_code",
    "district_name",
    "pincode",
)
ENTERPRISE_COLUMNS = (
    "enterprise_key",
    "country",
    "sme_flag",
    "enterprise_name",
    "communication_address",
    "registration_date",
    "state_code",
    "state_name",
    "district_code",
    "district_name",
    "pincode",
)
FACT_COLUMNS = (
    "country",
    "sme_flag",
    "registration_date",
    "run_id",
    "batch_id",
    "ingested_at",
)
# The silver columns that the geography dimension and fact table are built from.
FACT_SOURCE_COLUMNS = tuple(
    dict.fromkeys(("enterprise_key", *GEOGRAPHY_COLUMNS, *FACT_COLUMNS))
)


def dim_enterprise(enterprises: DataFrame) -> DataFrame:
    """Build the enterprise dimension from silver, dropping activities and lineage columns."""
    return enterprises.select(*ENTERPRISE_COLUMNS)


def dim_geography(enterprises: DataFrame) -> DataFrame:
    """Build the geography dimension, with one row per location and spelling variant.

    The key covers only the codes, so a location with two spellings produces a duplicate key,
    which the data tests report.
    """
    locations = enterprises.select(*GEOGRAPHY_COLUMNS).distinct()
    return locations.select(hash_key(*GEOGRAPHY_KEY_COLUMNS).alias("geo_key"), "*")


def dim_nic_code(activities: DataFrame, recency_column: str | None = None) -> DataFrame:
    """Build the industry dimension, keeping each code's minimum non-null description, if any.

    If a numeric ``recency_column`` is given, only each code's rows with the highest value in
    that column are considered.
    """
    if recency_column:
        latest_sql = (
            f"min(struct(-{recency_column}, nic_description IS NULL, nic_description))"
        )
        description = F.expr(f"{latest_sql}.nic_description")
    else:
        description = F.min("nic_description")
    codes = activities.groupBy("nic_code").agg(description.alias("nic_description"))
    return codes.select(hash_key("nic_code").alias("nic_key"), "*")


def fct_registrations(
    enterprises: DataFrame,
    geography: DataFrame,
    one_row_per_enterprise: bool = False,
    match_nulls: bool = False,
) -> DataFrame:
    """Build the registration fact table by looking up each enterprise's ``geo_key``.

    A location with several spellings duplicates its enterprises unless ``one_row_per_enterprise``
    is set. A null in any join key gives a null ``geo_key`` unless ``match_nulls`` is set.
    """
    geo_lookup = geography.select(
        *(F.col(column).alias(f"geo_{column}") for column in GEOGRAPHY_KEY_COLUMNS),
        "geo_key",
    )
    if one_row_per_enterprise:
        geo_lookup = geo_lookup.distinct()
    equality_op = "<=>" if match_nulls else "="
    join_condition = " AND ".join(
        f"{column} {equality_op} geo_{column}" for column in GEOGRAPHY_KEY_COLUMNS
    )
    return enterprises.join(geo_lookup, F.expr(join_condition), "left").selectExpr(
        "enterprise_key AS registration_key", "enterprise_key", "geo_key", *FACT_COLUMNS
    )


def bridge_enterprise_activity(activities: DataFrame) -> DataFrame:
    """Build the enterprise-to-industry bridge table, keeping each enterprise's own descriptions.

    The dimension key is a hash of the industry code, so no lookup join is needed.
    """
    nic_key = hash_key("nic_code").alias("nic_key")
    return activities.select("enterprise_key", nic_key, "nic_code", "nic_description")
