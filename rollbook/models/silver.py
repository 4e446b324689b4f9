"""Silver: the latest version of each enterprise, and its industry codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.json_text import parse_json_items
from rollbook.functions.keys import hash_key
from rollbook.functions.rules import with_columns_evaluated_once
from rollbook.functions.text import is_valid_name
from rollbook.models import bronze
from rollbook.operators.leading import keep_first, top_per_group
from rollbook.operators.places import ROW_LOCATOR, build_row_bitmaps, filter_by_bitmaps

COUNTRY = "IND"

# The source has no id, so these four columns identify an enterprise.
NATURAL_KEY = ("enterprise_name", "state_code", "district_code", "registration_date")
# The latest record sorts highest on these columns; the row number breaks ties.
RECENCY_COLUMNS = ("ingested_at", "batch_id", "source_offset", "run_id")

ENTERPRISE_COLUMNS = (
    "enterprise_key",
    "country",
    "state_code",
    "state_name",
    "district_code",
    "district_name",
    "pincode",
    "sme_flag",
    "registration_date",
    "enterprise_name",
    "communication_address",
    "activities",
    "run_id",
    "batch_id",
    "source_file",
    "source_offset",
    "ingested_at",
)
_ADDED_COLUMNS = ("enterprise_key", "country", "sme_flag")

# The fields of each item in the activities JSON: industry code and description.
_ACTIVITY_FIELDS = ("NIC5DigitId", "Description")
_SORT_ACTIVITIES_SQL = """
    sort_array(transform(
        filter(_items, item -> item.NIC5DigitId IS NOT NULL),
        item -> named_struct(
            'code', item.NIC5DigitId,
            'is_undescribed', item.Description IS NULL,
            'description', item.Description)))
"""
_DEDUPLICATE_ACTIVITIES_SQL = """
    coalesce(
        transform(
            filter(_sorted, (item, i) -> item.code IS DISTINCT FROM get(_sorted, i - 1).code),
            item -> named_struct('nic_code', item.code, 'nic_description', item.description)),
        array())
"""


def enterprises(records: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return the latest bronze record and source spelling for each enterprise with a valid name.

    Records that have a ``ROW_LOCATOR`` are ranked on key and lineage columns only, and the latest
    are then read back from their files, so no task has to sort addresses and activities.
    """
    order_by = [F.desc(column) for column in (*RECENCY_COLUMNS, "source_row_number")]
    latest_df = top_per_group(named_records(records), ["enterprise_key"], order_by, 1)
    if ROW_LOCATOR in records.columns:
        latest_df = _with_key_and_constants(
            filter_by_bitmaps(records, build_row_bitmaps(latest_df))
        )
    return latest_df.select(
        *ENTERPRISE_COLUMNS, bronze.SOURCE_SPELLING_COLUMN, *extra_columns
    )


def named_records(records: DataFrame) -> DataFrame:
    """Filter to bronze records with a valid name and add the enterprise key and constants."""
    return _with_key_and_constants(records.filter(is_valid_name("enterprise_name")))


def recency_key(row: Column) -> Column:
    """Return the prefix of ``precedence_key`` that orders versions from different batches."""
    return _nulls_last_key([row[column] for column in RECENCY_COLUMNS])


def precedence_key(row: Column) -> Column:
    """Return a sort key that is greater for the later version, however each was loaded."""
    sort_columns = [
        *(row[column] for column in RECENCY_COLUMNS),
        *bronze.restore_raw_columns(row),
        row["source_file"],
    ]
    return _nulls_last_key(sort_columns)


def sightings(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given enterprise or lineage columns for every raw row with a valid name."""
    valid_df = raw_df.filter(is_valid_name("enterprise_name"))
    typed_df = valid_df.select(
        *bronze.cast_columns([*NATURAL_KEY, *_non_key_columns(columns)])
    )
    return _with_key_and_constants(typed_df).select(*columns)


def enterprises_from_raw(
    raw_df: DataFrame,
    columns: Sequence[str] = ENTERPRISE_COLUMNS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute ``columns`` of ``enterprises(bronze.build_records(raw_df))`` in one shuffle, not two.

    Ties go to the highest row number, which is the last row in ``bronze.ROW_ORDER``, so rows need
    not be numbered. The sort order is truncated after the last requested column, since rows that
    tie up to there give the same result: a count by state never reads addresses or activities.

    With ``per``, rows are deduplicated separately for each value of those lineage columns. If rows
    have a ``ROW_LOCATOR``, only each enterprise's latest rows are shuffled with their text columns.
    """
    value_columns = _non_key_columns(
        [column for column in columns if column not in per]
    )
    if not value_columns:
        return _with_key_and_constants(
            sightings(raw_df, [*NATURAL_KEY, *per]).distinct()
        ).select(*columns)
    raw_columns = {
        bronze.get_raw_column_name(column) for column in value_columns
    } - set(RECENCY_COLUMNS)
    prefix_length = max(
        (bronze.ROW_ORDER.index(raw_column) + 1 for raw_column in raw_columns),
        default=0,
    )
    latest_df = _deduplicate_raw_rows(
        raw_df.filter(is_valid_name("enterprise_name")),
        bronze.ROW_ORDER[:prefix_length],
        per,
    )
    key_exprs = [F.expr(f"_{column} AS {column}") for column in NATURAL_KEY]
    typed_df = latest_df.select(*key_exprs, *per, *bronze.cast_columns(value_columns))
    return _with_key_and_constants(typed_df).select(*columns)


def get_latest_versions(raw_df: DataFrame) -> DataFrame:
    """Return the latest row per natural key in the ``enterprises`` schema, keeping invalid names."""
    latest_df = _deduplicate_raw_rows(raw_df, bronze.ROW_ORDER, per=())
    typed_df = bronze.cast_rows(latest_df, *RECENCY_COLUMNS, "source_file")
    return _with_key_and_constants(typed_df).select(
        *ENTERPRISE_COLUMNS, bronze.SOURCE_SPELLING_COLUMN
    )


def with_activity_list(df: DataFrame) -> DataFrame:
    """Parse the ``activities`` JSON into an array of (``nic_code``, ``nic_description``) structs.

    The array is sorted by code and never null. Duplicate codes keep the minimum description.
    All of this happens within the row, so it needs no shuffle.
    """
    parsed_df = df.withColumn(
        "_items", parse_json_items("activities", _ACTIVITY_FIELDS)
    )
    sorted_df = with_columns_evaluated_once(
        parsed_df, _sorted=F.expr(_SORT_ACTIVITIES_SQL)
    )
    return sorted_df.withColumn(
        "activities", F.expr(_DEDUPLICATE_ACTIVITIES_SQL)
    ).select(*df.columns)


def flatten_activities(df: DataFrame) -> DataFrame:
    """Explode the ``activities`` JSON into one row per ``nic_code``, with ``nic_description``."""
    exploded_df = with_activity_list(df).select("*", F.inline_outer("activities"))
    return exploded_df.filter("nic_code IS NOT NULL").drop("activities")


def activities(
    enterprises_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per enterprise and industry code, passing through ``extra_columns``."""
    exploded_df = flatten_activities(
        enterprises_df.select("enterprise_key", "activities", *extra_columns)
    )
    activity_key = hash_key("enterprise_key", "nic_code").alias("activity_key")
    return exploded_df.select(
        activity_key, "enterprise_key", "nic_code", "nic_description", *extra_columns
    )


def _nulls_last_key(sort_columns: Sequence[Column]) -> Column:
    fields = (field for column in sort_columns for field in (column.isNull(), column))
    return F.struct(*(field.alias(f"part_{i}") for i, field in enumerate(fields)))


def _non_key_columns(columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` that can differ between records of the same enterprise."""
    return [
        column for column in columns if column not in (*NATURAL_KEY, *_ADDED_COLUMNS)
    ]


def _deduplicate_raw_rows(
    raw_df: DataFrame, tiebreakers: Sequence[str], per: Sequence[str]
) -> DataFrame:
    """Keep the latest raw row per natural key and ``per`` value.

    The typed natural key is added as underscore-prefixed columns. Partitioning by those rather
    than by the surrogate key lets Catalyst push filters on name, codes, date or key below the
    shuffle.
    """
    key_exprs = {f"_{column}": bronze.cast_column(column) for column in NATURAL_KEY}
    order_by = [
        F.desc_nulls_first(column)
        for column in dict.fromkeys([*RECENCY_COLUMNS, *tiebreakers])
    ]
    df = raw_df.withColumns(key_exprs)
    keys = [*key_exprs, *per]
    if ROW_LOCATOR in df.columns:
        recency_window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(
            *order_by[: len(RECENCY_COLUMNS)]
        )
        latest_df = df.withColumn("_rank", F.rank().over(recency_window)).filter(
            "_rank = 1"
        )
        df = filter_by_bitmaps(df, build_row_bitmaps(latest_df))
    return keep_first(df, keys, order_by)


def _with_key_and_constants(df: DataFrame) -> DataFrame:
    """Add the surrogate key and constant columns to rows that have a typed natural key."""
    new_columns = {
        "enterprise_key": hash_key(*NATURAL_KEY),
        "country": F.lit(COUNTRY),
        "sme_flag": F.lit(1),
    }
    return df.withColumns(new_columns)
