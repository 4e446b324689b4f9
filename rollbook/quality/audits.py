"""Data quality audits for raw data that is dropped, nulled, rejected or duplicated downstream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.keys import hash_key
from rollbook.functions.text import is_valid_name, invalid_name_reason
from rollbook.models import bronze, gold
from rollbook.models.star import StarSchema
from rollbook.operators.ordering import OrderedGroups
from rollbook.operators.tallies import sum_by_key
from rollbook.sources.scratch import checkpoint

# Bronze columns whose casts can fail.
_CAST_COLUMNS = (
    "state_code",
    "district_code",
    "pincode",
    "registration_date",
    "activities",
)


def row_funnel(
    raw_df: DataFrame,
    bronze_df: DataFrame,
    enterprises_df: DataFrame,
    facts_df: DataFrame,
) -> DataFrame:
    """Count each run's rows in every layer, along with its rejected and superseded rows."""
    is_rejected = (~is_valid_name("enterprise_name")).cast("int")
    return sum_by_key(
        ["run_id"],
        raw_df.selectExpr("run_id", "1 AS raw_rows"),
        bronze_df.select(
            "run_id", F.lit(1).alias("bronze_rows"), is_rejected.alias("rejected_rows")
        ),
        enterprises_df.selectExpr("run_id", "1 AS silver_rows"),
        facts_df.selectExpr("run_id", "1 AS fact_rows"),
    ).selectExpr(
        "run_id",
        "raw_rows",
        "bronze_rows",
        "rejected_rows",
        "bronze_rows - rejected_rows - silver_rows AS superseded_rows",
        "silver_rows",
        "fact_rows",
    )


def cast_failures(raw_df: DataFrame) -> DataFrame:
    """Count the values silently cast to null, per run, state and raw column."""
    group_keys = ("run_id", "source_state", "column_name")

    def check_cast(column: str) -> Column:
        raw_column = bronze.get_raw_column_name(column)
        return F.struct(
            F.lit(raw_column).alias("column_name"),
            F.isnull(raw_column).alias("is_null"),
            F.when(F.isnull(bronze.cast_column(column)), F.col(raw_column)).alias(
                "failed_text"
            ),
        )

    cast_results_df = raw_df.select(
        *group_keys[:2], F.inline(F.array(*map(check_cast, _CAST_COLUMNS)))
    )
    return (
        cast_results_df.groupBy(*cast_results_df.columns)
        .count()
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(is_null, count, 0)) AS null_rows"),
            F.expr("sum(if(failed_text IS NULL, 0, count)) AS failed_rows"),
            F.expr("count(failed_text) AS failed_values"),
            F.expr("min(failed_text) AS example"),
        )
    )


def rejected_names(bronze_df: DataFrame) -> DataFrame:
    """Return the bronze records excluded from silver for an invalid name, with the reason."""
    reason = invalid_name_reason("enterprise_name").alias("reason")
    annotated_df = bronze_df.select(
        *bronze.KEY, "source_file", "state_name", "enterprise_name", reason
    )
    return annotated_df.filter("reason IS NOT NULL")


def geography_conflicts(star: StarSchema) -> DataFrame:
    """Return the conflicting spellings for each geography key, ranked most frequent first."""
    name_columns = ("state_name", "district_name")
    spellings_df = checkpoint(
        star.enterprises(*gold.GEOGRAPHY_KEY_COLUMNS, *name_columns)
        .groupBy(*gold.GEOGRAPHY_KEY_COLUMNS, *name_columns)
        .agg(F.count("*").alias("enterprises"))
        .withColumn("geo_key", hash_key(*gold.GEOGRAPHY_KEY_COLUMNS))
    )
    spelling_counts_df = spellings_df.groupBy("geo_key").agg(
        F.count("*").alias("spellings")
    )
    conflicts_df = spellings_df.join(
        spelling_counts_df.filter("spellings > 1"), "geo_key"
    )
    frequency_order = [F.desc("enterprises"), *map(F.asc_nulls_last, name_columns)]
    ranked_df = OrderedGroups(spellings_df, ["geo_key"]).number(
        conflicts_df, frequency_order, "rank_no"
    )
    return ranked_df.selectExpr(
        "geo_key",
        "int(rank_no) AS rank_no",
        *gold.GEOGRAPHY_KEY_COLUMNS,
        *name_columns,
        "spellings",
        "enterprises",
    )


def unknown_states(
    raw_df: DataFrame, responses_df: DataFrame, known_states: DataFrame
) -> DataFrame:
    """Return requested, loaded or record-level state names missing from ``known_states``."""
    unpivot_expr = "stack(2, 'loaded', source_state, 'record', trim(state_name)) AS (origin, state_name)"
    names_df = raw_df.selectExpr(unpivot_expr).union(
        responses_df.selectExpr("'requested'", "source_state")
    )
    counts_df = (
        names_df.dropna()
        .groupBy("origin", "state_name")
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.join(known_states, "state_name", "anti").select(*counts_df.columns)
