"""Helpers for adding columns to a DataFrame without temporary column name collisions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.rules import unique_column_name
from rollbook.operators.crowds import SkewedKeys

ColumnDeriver = Callable[[Column], Mapping[str, Column]]


def with_derived_columns(
    df: DataFrame, value: Column, derive_columns: ColumnDeriver
) -> DataFrame:
    """Add the columns that ``derive_columns`` builds from ``value``, evaluated once per row."""
    temp_col = unique_column_name(df, "_value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def with_lookup_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    derive_columns: ColumnDeriver,
    n_rows: str | None = None,
) -> DataFrame:
    """Left join a lookup table with unique keys and add columns derived from the matching row.

    ``join_keys`` maps each key column of ``lookup_df`` to an expression on ``df``.
    ``derive_columns`` receives the matching row as a struct, or null if there is no match. For
    skewed joins, ``n_rows`` names the lookup column holding the row count per key, which is used
    to spread hot keys across tasks.
    """
    match_col = unique_column_name(df, "_match")
    key_aliases = {key: unique_column_name(df, f"_key_{key}") for key in join_keys}
    keyed_df = df.withColumns(
        {key_aliases[key]: value for key, value in join_keys.items()}
    )
    lookup_keys = (F.col(key).alias(key_aliases[key]) for key in join_keys)
    matches_df = lookup_df.select(*lookup_keys, F.struct("*").alias(match_col))
    key_cols = list(key_aliases.values())
    if n_rows:
        joined_df = SkewedKeys(matches_df, key_cols, f"{match_col}.{n_rows}").join(
            keyed_df, matches_df, "left"
        )
    else:
        joined_df = keyed_df.join(matches_df, key_cols, "left")
    return joined_df.withColumns(dict(derive_columns(F.col(match_col)))).drop(
        match_col, *key_cols
    )


def document_key() -> dict[str, Column]:
    """Return a non-null composite key that identifies and orders documents.

    Documents sort by ``doc_id``, nulls last, with ties broken by a hash of the text.
    Rows with the same ID and text are treated as the same document.
    """
    return {
        "doc": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)),
        "variant": F.xxhash64("text"),
    }
