"""Skew-tolerant window functions.

A window sorts each group in a single task, which fails on heavily skewed data. This module counts
the groups first and uses a standard window for those of normal size. Larger groups are
range-partitioned into ordered slices; each slice is processed independently, using one aggregate
value for all preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.functions.rules import ColumnOrName
from rollbook.session import get_max_group_rows
from rollbook.sources.scratch import checkpoint, write_scratch_table

Order = Sequence[ColumnOrName]
Transform = Callable[[DataFrame], DataFrame]


class OrderedGroups:
    """Window operations partitioned by ``keys`` that handle groups too large for one task.

    Null keys compare equal, and with no keys all rows form one group. The methods accept any
    DataFrame whose groups are no larger than those counted at construction. An ``order`` must
    break ties between all distinct rows of a group.

    Pass ``at_most``, a known upper bound on group size, to skip the count when that bound is
    within the configured limit.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], at_most: int | None = None):
        self.keys = list(keys)
        self._group = F.struct(*(self.keys or [F.lit(0).alias("all")])).alias("_group")
        self._large: DataFrame | None = None
        max_group_rows = get_max_group_rows(df.sparkSession)
        if at_most is None or at_most > max_group_rows:
            large = (
                df.groupBy(*keys)
                .count()
                .filter(f"count > {max_group_rows}")
                .select(self._group)
            )
            self._large = None if large.isEmpty() else write_scratch_table(large)

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if ``split`` would read it more than once."""
        return df if self._large is None else write_scratch_table(df)

    def split(self, df: DataFrame, ordinary: Transform, large: Transform) -> DataFrame:
        """Apply ``ordinary`` to normal groups and ``large`` to skewed ones, then union them."""
        if self._large is None:
            return ordinary(df)
        keyed_df = df.select("*", self._group)
        normal_df, skewed_df = (
            keyed_df.join(self._large, "_group", how).drop("_group")
            for how in ("anti", "semi")
        )
        return ordinary(normal_df).unionByName(large(skewed_df))

    def number(self, df: DataFrame, order: Order, output_col: str) -> DataFrame:
        """Add a 1-based bigint row number within each group."""

        def number_normal_groups(subset_df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*self.keys).orderBy(*order)
            return subset_df.withColumn(
                output_col, F.row_number().over(window).cast("bigint")
            )

        def number_skewed_groups(subset_df: DataFrame) -> DataFrame:
            sliced_df = self._sliced(subset_df, order).select("*", self._group)
            slice_stats = sliced_df.groupBy("_group", "_slice").agg(
                F.count("*").alias("_rows"), F.min("_position").alias("_first")
            )
            preceding_count = F.zeroifnull(
                F.sum("_rows").over(_preceding_rows_window(["_group"], ["_slice"]))
            )
            slice_offsets = slice_stats.withColumn(
                "_shift", preceding_count - F.col("_first") + 1
            )
            joined_df = sliced_df.join(
                write_scratch_table(slice_offsets), ["_group", "_slice"]
            )
            return joined_df.select(
                *subset_df.columns, F.expr("_position + _shift").alias(output_col)
            )

        return self.split(df, number_normal_groups, number_skewed_groups)

    def sum_before(
        self, df: DataFrame, order: Order, value: Column, output_col: str
    ) -> DataFrame:
        """Add the sum of ``value`` over the group's preceding rows, or 0 if there are none."""
        summed_df = self._before(df, order, value, output_col, F.sum, F.sum("_value"))
        return summed_df.withColumn(output_col, F.zeroifnull(output_col))

    def max_before(
        self, df: DataFrame, order: Order, value: Column, output_col: str
    ) -> DataFrame:
        """Add the maximum ``value`` over the group's preceding rows."""
        return self._before(df, order, value, output_col, F.max, F.max("_value"))

    def last_before(
        self, df: DataFrame, order: Order, value: Column, output_col: str
    ) -> DataFrame:
        """Add the last non-null ``value`` from the group's preceding rows."""
        last_non_null = partial(F.last, ignorenulls=True)
        last_in_slice = F.expr(
            "max_by(_value, _position) FILTER (WHERE _value IS NOT NULL)"
        )
        return self._before(df, order, value, output_col, last_non_null, last_in_slice)

    def _before(
        self,
        df: DataFrame,
        order: Order,
        value: Column,
        output_col: str,
        agg_func: Callable[[ColumnOrName], Column],
        slice_agg: Column,
    ) -> DataFrame:
        def aggregate_normal_groups(subset_df: DataFrame) -> DataFrame:
            return subset_df.withColumn(
                output_col,
                agg_func(value).over(_preceding_rows_window(self.keys, order)),
            )

        def aggregate_skewed_groups(subset_df: DataFrame) -> DataFrame:
            sliced_df = self._sliced(subset_df.withColumn("_value", value), order)
            slice_keys = [*self.keys, "_slice"]
            # Prepend a seed row to each slice with the aggregate of all preceding slices.
            seed_rows = (
                sliced_df.groupBy(*slice_keys)
                .agg(slice_agg.alias("_value"))
                .withColumn(
                    "_value",
                    agg_func("_value").over(
                        _preceding_rows_window(self.keys, ["_slice"])
                    ),
                )
            )
            slice_window = _preceding_rows_window(
                slice_keys, [F.asc_nulls_first("_position")]
            )
            return (
                sliced_df.unionByName(seed_rows, allowMissingColumns=True)
                .withColumn(output_col, agg_func("_value").over(slice_window))
                .filter("_position IS NOT NULL")
                .select(*subset_df.columns, output_col)
            )

        return self.split(df, aggregate_normal_groups, aggregate_skewed_groups)

    def _sliced(self, df: DataFrame, order: Order) -> DataFrame:
        """Range-partition and sort the rows, adding ``_slice`` and an increasing ``_position``.

        Duplicate rows are distributed by source partition ID, which is stable across task retries.
        Range boundaries are sampled, so the result is materialized before it is read twice.
        """
        return write_scratch_table(
            df.withColumn("_slice", F.spark_partition_id())
            .repartitionByRange(*self.keys, *order, "_slice")
            .sortWithinPartitions(*self.keys, *order)
            .withColumns(
                {
                    "_slice": F.spark_partition_id(),
                    "_position": F.monotonically_increasing_id(),
                }
            )
        )


def with_increasing_id(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add a unique, non-consecutive bigint increasing in ``order``, checkpointed for stability."""
    return checkpoint(
        df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )


def _preceding_rows_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
