"""Entity resolution that groups enterprise registrations into suppliers.

The source has no stable id, and one business may register several times, so record counts
overstate how many suppliers there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import normalize_alphanumeric
from rollbook.models.star import StarSchema
from rollbook.operators.components import connected_components, edges_by_shared_token
from rollbook.operators.crowds import SkewedKeys
from rollbook.operators.near_texts import one_edit_pairs
from rollbook.sources.scratch import checkpoint, write_scratch_table

# Shorter normalized values are usually placeholders such as "NA" or "SAME".
MIN_NAME_LENGTH = 8
MIN_ADDRESS_LENGTH = 15


def supplier_entities(star: StarSchema) -> DataFrame:
    """Resolve each enterprise to a supplier. See ``with_suppliers`` for the added columns.

    Enterprises in the same pincode are linked if they share a normalized name or address. Each
    connected component of the resulting graph is one supplier.
    """
    base_columns = ("enterprise_key", "state_code", "registration_date", "pincode")
    enterprises = write_scratch_table(
        star.enterprises(
            *base_columns, "enterprise_name", "communication_address"
        ).select(
            *base_columns,
            normalize_alphanumeric("enterprise_name").alias("name"),
            normalize_alphanumeric("communication_address").alias("address"),
        )
    )
    token_sql = f"""
        explode(array(
            if(length(name) >= {MIN_NAME_LENGTH}, 'name ' || name, NULL),
            if(length(address) >= {MIN_ADDRESS_LENGTH}, 'address ' || address, NULL)))
    """
    tokens = enterprises.selectExpr(
        "pincode AS scope", "enterprise_key AS node", f"{token_sql} AS token"
    )
    edges = checkpoint(edges_by_shared_token(tokens.dropna()).drop("token"))
    return with_suppliers(enterprises.select(*base_columns), edges)


def with_suppliers(enterprises: DataFrame, edges: DataFrame) -> DataFrame:
    """Group enterprises into the connected components of ``edges`` and add supplier columns.

    ``supplier_key`` is the component's smallest enterprise key, ``registrations`` its size and
    ``first_registered`` its earliest date. Most enterprises have no edges and skip the graph
    computation.
    """
    components = connected_components(edges).withColumnRenamed("node", "enterprise_key")
    dates = enterprises.select("enterprise_key", "registration_date")
    members = checkpoint(components.join(dates, "enterprise_key"))
    component_stats = checkpoint(
        members.groupBy("component").agg(
            F.min("enterprise_key").alias("smallest_key"),
            F.count("*").alias("size"),
            F.min("registration_date").alias("earliest"),
        )
    )
    skewed_keys = SkewedKeys(component_stats, ["component"], "size")
    members_with_stats = skewed_keys.join(
        members.drop("registration_date"), component_stats
    )
    return enterprises.join(members_with_stats, "enterprise_key", "left").selectExpr(
        *enterprises.columns,
        "coalesce(smallest_key, enterprise_key) AS supplier_key",
        "coalesce(size, 1) AS registrations",
        "coalesce(earliest, registration_date) AS first_registered",
    )


def supplier_counts(entities: DataFrame) -> DataFrame:
    """Count suppliers by state, using the state of the enterprise whose key is the supplier key."""
    return (
        entities.filter("enterprise_key = supplier_key")
        .groupBy("state_code")
        .agg(
            F.count("*").alias("suppliers"),
            F.sum("registrations").alias("registrations"),
            F.expr("count_if(registrations > 1) AS repeat_suppliers"),
            F.max("registrations").alias("largest_supplier"),
        )
    )


def similar_names(star: StarSchema) -> DataFrame:
    """Find all pairs of normalized names in the same pincode with an edit distance of 1."""
    name_counts = (
        star.enterprises("pincode", "enterprise_name")
        .groupBy("pincode", normalize_alphanumeric("enterprise_name").alias("name"))
        .count()
        .filter(f"pincode IS NOT NULL AND length(name) >= {MIN_NAME_LENGTH}")
    )
    return one_edit_pairs(checkpoint(name_counts), ["pincode"], "name").selectExpr(
        "a.pincode",
        "a.name AS name_a",
        "b.name AS name_b",
        "a.count AS enterprises_a",
        "b.count AS enterprises_b",
    )
