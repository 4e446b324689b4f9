"""Approximate statistics on the raw table, using sketches to avoid shuffling individual rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.errors import InvalidRequest
from rollbook.functions.text import ascii_upper
from rollbook.models import silver
from rollbook.operators.tallies import union_all

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# Pre-aggregate name sketches into this many groups so no task receives one per input split.
_MERGE_GROUPS = 256


def estimate_enterprise_counts(raw_df: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct enterprises, per requested state and overall."""
    # xxhash64 skips nulls, so add a null flag to distinguish which of the two codes is missing.
    key_hash = F.xxhash64(*silver.NATURAL_KEY, F.isnull("state_code"))
    state_sketches_df = (
        silver.sightings(raw_df, ["source_state", *silver.NATURAL_KEY])
        .groupBy("source_state")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(key_hash, _HLL_PRECISION).alias("sketch"),
        )
    )
    scopes_expr = "stack(2, 'state', source_state, 'all', '') AS (scope, source_state)"
    zero_total_df = raw_df.sparkSession.sql(
        "SELECT 'all' AS scope, '' AS source_state, 0L AS rows"
    )
    return (
        union_all(
            [state_sketches_df.selectExpr(scopes_expr, "rows", "sketch"), zero_total_df]
        )
        .groupBy("scope", "source_state")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "approx_enterprises"
            ),
        )
    )


def find_frequent_names(raw_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the uppercased names that make up at least ``min_share`` of rows with a name.

    Names down to half that threshold may also be returned. A frequent-items sketch with
    20 / min_share counters has an error below a fifth of the threshold, so filtering at 75% of
    the threshold is safe.
    """
    if not 0.0001 <= min_share <= 1:
        raise InvalidRequest("the share must be between 0.0001 and 1")
    num_counters = round(20 / min_share)
    top_k = round(2 / min_share)
    names_df = raw_df.filter("enterprise_name IS NOT NULL").select(
        ascii_upper(F.trim("enterprise_name")).alias("name"),
        F.expr(f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"),
    )
    sketches_df = names_df.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(name, {num_counters}) AS sketch"),
        F.count("*").alias("rows"),
    )
    # Group by a constant so empty input returns no rows; combining zero sketches would fail.
    merged_df = sketches_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    estimates_expr = f"inline(approx_top_k_estimate(sketch, {top_k}))"
    return merged_df.selectExpr(
        f"{estimates_expr} AS (enterprise_name, approx_rows)", "total_rows"
    ).filter(f"approx_rows >= {0.75 * min_share}D * total_rows")
