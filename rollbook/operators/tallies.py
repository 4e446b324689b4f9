"""Combine counts from multiple DataFrames by union and aggregation instead of joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def sum_by_key(keys: Sequence[str], *tallies: DataFrame) -> DataFrame:
    """Sum each non-key column by key across the DataFrames, using 0 where there are no values."""
    combined_df = union_all(tallies)
    value_cols = [column for column in combined_df.columns if column not in keys]
    return combined_df.groupBy(*keys).agg(
        *(F.expr(f"coalesce(sum({column}), 0) AS {column}") for column in value_cols)
    )
