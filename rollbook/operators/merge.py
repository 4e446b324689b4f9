"""Incremental load operators: watermarks, upserts and schema evolution."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.rules import first_match
from rollbook.functions.times import timestamp_literal
from rollbook.operators.places import ROW_LOCATOR, build_row_bitmaps, filter_by_bitmaps
from rollbook.operators.tallies import union_all


def high_watermark(df: DataFrame, column: str) -> Any:
    """Return the maximum value of a column, or None if it has no non-null values."""
    return df.agg(F.max(column)).first()[0]


def filter_after_watermark(df: DataFrame, column: str, watermark: Any) -> DataFrame:
    """Return the rows strictly after the watermark, or all rows if there is no watermark yet.

    The watermark enters the plan as a literal, so Parquet statistics skip older row groups.
    """
    if watermark is None:
        return df
    watermark_lit = (
        timestamp_literal(watermark)
        if isinstance(watermark, datetime)
        else F.lit(watermark)
    )
    return df.filter(F.col(column) > watermark_lit)


def filter_to_range(df: DataFrame, column: str, reference_df: DataFrame) -> DataFrame:
    """Return the rows where ``column`` lies between its minimum and maximum in ``reference_df``.

    The bounds enter the plan as literals, so a scan skips the files of other runs.
    """
    min_value, max_value = reference_df.agg(F.min(column), F.max(column)).first()
    return df.filter(F.col(column).between(min_value, max_value))


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to ``schema``, filling missing columns with nulls and dropping extra ones."""
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    return df.withColumns(missing_columns).to(schema.toNullable())


def merge_rows(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
    precedence_key: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Upsert ``updates`` into ``target`` on ``keys`` and return the merged rows.

    Keys must be unique and non-null on both sides. The result has the columns of ``updates``. A
    matched row takes all new values, including nulls, except in the ``keep`` columns. If given,
    ``precedence_key`` maps a row's values to a sort key, and a row is only replaced by an update
    with a greater one.
    """
    value_columns = [column for column in updates.columns if column not in keys]
    old_df = align_to_schema(target, updates.schema).select(
        *keys, F.struct(*value_columns).alias("old")
    )
    new_df = updates.select(*keys, F.struct(*value_columns).alias("new"))

    def build_merge_expr(column: str) -> str:
        preferred, fallback = ("old", "new") if column in keep else ("new", "old")
        return f"if({preferred} IS NULL, {fallback}.`{column}`, {preferred}.`{column}`) AS `{column}`"

    joined_df = old_df.join(new_df, list(keys), "full")
    if precedence_key:
        should_upsert = F.isnull("old") | (
            precedence_key(F.col("new")) > precedence_key(F.col("old"))
        )
        joined_df = joined_df.withColumn("new", F.when(should_upsert, F.col("new")))
    return joined_df.selectExpr(
        *(name if name in keys else build_merge_expr(name) for name in updates.columns)
    )


def merge_rows_by_locator(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str],
    precedence_key: Callable[[Column], Column],
    lead: Callable[[Column], Column],
) -> DataFrame:
    """Upsert like ``merge_rows``, for inputs from different files that have a ``ROW_LOCATOR``.

    ``lead`` returns a short, non-null prefix of ``precedence_key``. Rows are compared on that
    prefix, and only ties are shuffled in full. The ``keep`` columns should have low cardinality.
    """
    columns = updates.drop(ROW_LOCATOR).columns
    input_dfs = align_to_schema(target, updates.schema), updates
    row_summary = F.struct(ROW_LOCATOR, *keep, lead(F.struct(*columns)).alias("_lead"))
    old_df, new_df = (
        df.select(*keys, row_summary.alias(name))
        for df, name in zip(input_dfs, ("old", "new"), strict=True)
    )
    retained_locators_sql = f"""
        array(if(old._lead < new._lead, NULL, old.{ROW_LOCATOR}),
              if(new._lead < old._lead, NULL, new.{ROW_LOCATOR}))
    """
    retained_locators = old_df.join(new_df, list(keys), "full").selectExpr(
        f"explode({retained_locators_sql}) AS {ROW_LOCATOR}",
        "old._lead <=> new._lead AS _is_tied",
        *(
            f"if(old IS NULL, new.`{column}`, old.`{column}`) AS `{column}`"
            for column in keep
        ),
    )
    bitmaps = build_row_bitmaps(
        retained_locators.filter(F.isnotnull(ROW_LOCATOR)), "_is_tied", *keep
    )
    resolved_dfs, tied_dfs = (
        [
            filter_by_bitmaps(df.drop(*keep), bitmaps.filter(condition)).select(
                *columns
            )
            for df in input_dfs
        ]
        for condition in ("NOT _is_tied", "_is_tied")
    )
    return union_all([*resolved_dfs, merge_rows(*tied_dfs, keys, keep, precedence_key)])


def anti_join_by_locator(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti join on the columns of ``keys_df``, shuffling only the join keys and ``ROW_LOCATOR``."""
    unmatched_df = df.join(keys_df.hint("merge"), keys_df.columns, "anti")
    return filter_by_bitmaps(df, build_row_bitmaps(unmatched_df)).drop(ROW_LOCATOR)


def with_merge_action(
    merged_df: DataFrame, target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``merge_action``: whether the upsert into ``target`` INSERTED, UPDATED or KEPT a row."""
    action_conditions = {"KEPT": "_written IS NULL", "INSERTED": "_stored IS NULL"}
    return (
        merged_df.join(target.selectExpr(*keys, "true AS _stored"), list(keys), "left")
        .join(updates.selectExpr(*keys, "true AS _written"), list(keys), "left")
        .select(
            *merged_df.columns,
            first_match(action_conditions, "UPDATED").alias("merge_action"),
        )
    )
