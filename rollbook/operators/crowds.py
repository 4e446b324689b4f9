"""Salted joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.rules import unique_column_name
from rollbook.session import get_max_group_rows
from rollbook.sources.scratch import write_scratch_table

# Maximum number of skewed keys to broadcast. Any other key holds less than 0.01% of the rows.
_MAX_SKEWED_KEYS = 10_000


class SkewedKeys:
    """Detects keys with too many rows for one task and salts them in joins.

    ``key_counts`` is a materialized table with one row per key, and ``size`` names its row count
    column. The counts affect only the query plan, never the result.
    """

    def __init__(self, key_counts: DataFrame, keys: Sequence[str], size: str):
        self._keys = list(keys)
        max_group_rows = get_max_group_rows(key_counts.sparkSession)
        skewed_keys = key_counts.filter(F.col(size) > max_group_rows)
        num_salts = F.ceil(F.col(size) / max_group_rows).alias(
            unique_column_name(key_counts, "n_copies")
        )
        salt_counts = (
            skewed_keys.orderBy(F.desc(size))
            .limit(_MAX_SKEWED_KEYS)
            .select(*keys, num_salts)
        )
        self._crowded = (
            None if skewed_keys.isEmpty() else write_scratch_table(salt_counts)
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner, left, semi or anti join ``df`` to a materialized lookup with one row per key.

        Lookup rows for skewed keys are replicated once per salt, and ``df`` is salted by partition
        id. This spreads even identical rows, and a retried task gets the same salt.
        """
        if self._crowded is None:
            return df.join(lookup_df, self._keys, how)
        salt_column = unique_column_name(df.join(lookup_df, self._keys), "_salt")
        salt_counts = F.broadcast(self._crowded.toDF(*self._keys, salt_column))
        replicas = lookup_df.join(salt_counts, self._keys).withColumn(
            salt_column, F.explode(F.sequence(F.lit(1), F.col(salt_column) - 1))
        )
        # Materialize the replicas so Spark knows their size and can still broadcast a small lookup.
        salted_lookup = lookup_df.withColumn(salt_column, F.lit(0)).unionByName(
            write_scratch_table(replicas)
        )
        salted_df = df.join(salt_counts, self._keys, "left").withColumn(
            salt_column, F.zeroifnull(F.spark_partition_id() % F.col(salt_column))
        )
        return salted_df.join(salted_lookup, [*self._keys, salt_column], how).drop(
            salt_column
        )
