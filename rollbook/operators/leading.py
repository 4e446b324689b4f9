"""Top-N row selection and deduplication by group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.rules import ColumnOrName
from rollbook.operators.ordering import OrderedGroups
from rollbook.sources.scratch import checkpoint

# The largest rank limit that Spark pushes below a shuffle by default.
MAX_TOP_COUNT = 1_000


def top_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_no``.

    Up to ``MAX_TOP_COUNT``, Spark applies the limit in every task before the shuffle, so a group
    of any size shuffles at most ``limit`` rows per task. With no keys, all rows form one group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {limit}")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row of each group. Null keys compare equal.

    Spark sorts on an eight-byte prefix of the first key before comparing whole rows. Names and ids
    often share that prefix, so a hash of the keys is used as the first key.
    """
    return top_per_group(df, [F.xxhash64(*keys), *keys], order_by, 1).drop("rank_no")


def top_n_rows(
    df: DataFrame, order_by: Sequence[str], limit: int, total: int
) -> DataFrame:
    """Return the first ``limit`` of ``total`` rows, numbered in ``rank_no``.

    For a small limit, the top rows of each task are merged. A large limit would overload a single
    partition, so rows are numbered across tasks instead. The ``order_by`` columns must be non-null,
    and ``df`` is read more than once.
    """
    if limit <= MAX_TOP_COUNT:
        top_df = top_per_group(df, [], order_by, limit)
        return top_df.withColumn("rank_no", F.col("rank_no").cast("bigint"))
    if total > 4 * limit:
        candidates = checkpoint(_prefilter_top_rows(df, order_by, 2 * limit))
        if (num_candidates := candidates.count()) >= limit:
            df, total = candidates, num_candidates
    numbered_df = OrderedGroups(df, [], at_most=total).number(df, order_by, "rank_no")
    return numbered_df.filter(f"rank_no <= {limit}")


def _prefilter_top_rows(
    df: DataFrame, order_by: Sequence[str], target_count: int
) -> DataFrame:
    """Keep roughly the first ``target_count`` rows, using a cutoff estimated from a sample."""
    sample_df = df.select(*order_by).sample(MAX_TOP_COUNT / target_count, seed=0)
    top_sample_rows = sample_df.orderBy(*order_by).take(MAX_TOP_COUNT)
    if not top_sample_rows:
        return df
    cutoff = F.struct(
        *(F.lit(top_sample_rows[-1][column]).alias(column) for column in order_by)
    )
    return df.filter(F.struct(*order_by) <= cutoff)
