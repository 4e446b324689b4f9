"""Bronze: every raw record, with typed columns and a deterministic row number within its batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.casts import (
    try_parse_dmy_date,
    try_parse_int,
    try_parse_pincode,
)
from rollbook.functions.json_text import valid_json
from rollbook.operators.ordering import OrderedGroups
from rollbook.schemas import RECORD_COLUMNS

BATCH_KEY = ("run_id", "batch_id", "source_offset")
KEY = (*BATCH_KEY, "source_row_number")

# Maps each bronze column to its raw source column and cast function.
COLUMN_CASTS: dict[str, tuple[str, Callable[[str], Column]]] = {
    "state_code": ("lg_st_code", try_parse_int),
    "state_name": ("state_name", F.trim),
    "district_code": ("lg_dt_code", try_parse_int),
    "district_name": ("district_name", F.trim),
    "pincode": ("pincode", try_parse_pincode),
    "registration_date": ("registration_date", try_parse_dmy_date),
    "enterprise_name": ("enterprise_name", F.trim),
    "communication_address": ("communication_address", F.trim),
    "activities": ("activities", valid_json),
}
# Records have no id, so rows in a batch are numbered by their raw columns: ascending, nulls last.
ROW_ORDER = (*RECORD_COLUMNS, "ingested_at", "source_file")
# A struct of the raw strings that casting changed, kept so the raw sort order can be recovered.
SOURCE_SPELLING_COLUMN = "source_spelling"


def cast_column(column: str) -> Column:
    """Return the expression that derives a bronze column from the raw table."""
    if column not in COLUMN_CASTS:
        return F.col(column)
    raw_column, cast_fn = COLUMN_CASTS[column]
    return cast_fn(raw_column)


def cast_columns(columns: Iterable[str]) -> list[Column]:
    """Apply ``cast_column`` to each column and alias the result to its bronze name."""
    return [cast_column(column).alias(column) for column in columns]


def get_raw_column_name(column: str) -> str:
    """Return the name of the raw column that a bronze column is derived from."""
    return COLUMN_CASTS[column][0] if column in COLUMN_CASTS else column


def cast_rows(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast raw rows, passing through ``extra_columns`` and adding ``SOURCE_SPELLING_COLUMN``."""
    typed_df = raw_df.select(
        *cast_columns(COLUMN_CASTS),
        *extra_columns,
        F.struct(*RECORD_COLUMNS).alias("raw"),
    )
    original_values = (
        F.expr(f"nullif(raw.{raw_column}, string({column})) AS {column}")
        for column, (raw_column, _) in COLUMN_CASTS.items()
    )
    return typed_df.withColumn(SOURCE_SPELLING_COLUMN, F.struct(*original_values)).drop(
        "raw"
    )


def restore_raw_columns(row: Column) -> list[Column]:
    """Reconstruct the nine raw source columns from a struct of ``cast_rows`` columns."""
    return [
        F.coalesce(row[SOURCE_SPELLING_COLUMN][column], row[column].cast("string"))
        for column in COLUMN_CASTS
    ]


def build_records(raw_df: DataFrame, max_batch_rows: int | None = None) -> DataFrame:
    """Build one bronze row per raw row. Duplicates are kept and get distinct row numbers.

    Pass ``max_batch_rows``, the size of the largest batch, to skip the pass that counts rows.
    """
    order_by = [F.asc_nulls_last(column) for column in ROW_ORDER]
    numbered_df = OrderedGroups(raw_df, BATCH_KEY, max_batch_rows).number(
        raw_df, order_by, "source_row_number"
    )
    return cast_rows(
        numbered_df.withColumn(
            "source_row_number", F.col("source_row_number").cast("int")
        ),
        *(
            "run_id",
            "batch_id",
            "source_file",
            "source_offset",
            "source_row_number",
            "ingested_at",
        ),
    )
