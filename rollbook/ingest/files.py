"""Checksum, classify and parse stored CSV files, represented as one row per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.csv_text import (
    parse_csv_fields,
    extract_csv_header,
    split_csv_records,
    with_parsed_fields,
)
from rollbook.functions.rules import first_match, with_columns_evaluated_once
from rollbook.operators.merge import filter_to_range
from rollbook.schemas import LINEAGE_FIELDS, RECORD_COLUMNS, SOURCE_FIELDS
from rollbook.sources.layout import extract_partition_value
from rollbook.sources.scratch import write_scratch_table

_FILE_KIND_RULES = {
    "BATCH": f"headings = array{SOURCE_FIELDS}",
    "COMPACTED": f"headings = array{SOURCE_FIELDS + LINEAGE_FIELDS}",
    "EMPTY": "header = ''",
}
_LINEAGE = r"""
    named_struct(
        'batch_id', nullif(__BATCH_ID, 'NULL'),
        'source_file', nullif(__SOURCE_FILE, 'NULL'),
        'source_offset', if(__SOURCE_OFFSET RLIKE r'\A\d{1,18}\z', bigint(__SOURCE_OFFSET), NULL))
"""


def filter_by_manifest(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Keep only files listed as a ``batch_file`` in the manifest, to avoid hashing the rest."""
    uris = write_scratch_table(manifest.selectExpr("batch_file AS file_uri"))
    return filter_to_range(files, "file_uri", uris).join(uris, "file_uri", "semi")


def with_file_kind(files: DataFrame) -> DataFrame:
    """Add ``file_kind`` based on the header: BATCH, COMPACTED, EMPTY (no CSV records) or OTHER."""
    with_header = with_columns_evaluated_once(
        files, header=extract_csv_header("file_text")
    )
    parsed = with_header.withColumn("headings", parse_csv_fields("header"))
    return parsed.select(
        *files.columns, first_match(_FILE_KIND_RULES, "OTHER").alias("file_kind")
    )


def compute_checksums(files: DataFrame) -> DataFrame:
    """Compute each file's size and SHA-256. Joining on these avoids shuffling file contents."""
    return files.select("file_uri", _size_bytes(), _sha256())


def build_inventory(files: DataFrame) -> DataFrame:
    """List each file with its run, state, size, checksum, kind and data row count."""
    row_count = F.greatest(F.array_size(split_csv_records("file_text")) - 1, F.lit(0))
    return with_file_kind(files).select(
        "file_uri",
        *_partition_columns(),
        _size_bytes(),
        _sha256(),
        "file_kind",
        row_count.cast("bigint").alias("row_count"),
    )


def find_invalid_headers(files: DataFrame) -> DataFrame:
    """Return files that match neither the batch nor the compacted schema, with their headers."""
    invalid_files = with_file_kind(files).filter("file_kind IN ('EMPTY', 'OTHER')")
    return invalid_files.select(
        "file_uri", "file_kind", extract_csv_header("file_text").alias("header")
    )


def parse_records(files: DataFrame) -> DataFrame:
    """Replace ``file_text`` with one row per CSV record, skipping the header.

    Each row has the nine source columns and a ``lineage`` struct, populated for compacted rows.
    Fields are mapped by position; missing, empty and ``NULL`` fields become null.
    """
    passthrough_columns = [column for column in files.columns if column != "file_text"]
    exploded = files.select(
        *passthrough_columns,
        F.posexplode(split_csv_records("file_text")).alias("_no", "record"),
    )
    field_names = (*RECORD_COLUMNS, *LINEAGE_FIELDS)
    rows = with_parsed_fields(
        exploded.filter("_no > 0"),
        "record",
        field_names,
        (len(SOURCE_FIELDS), len(field_names)),
    )
    value_exprs = (f"nullif({column}, 'NULL') AS {column}" for column in RECORD_COLUMNS)
    return rows.selectExpr(*passthrough_columns, *value_exprs, f"{_LINEAGE} AS lineage")


def parse_batch_records(files: DataFrame) -> DataFrame:
    """Parse records from files whose header exactly matches the batch schema."""
    return parse_records(_filter_by_kind(files, "BATCH")).drop("lineage")


def parse_compacted_records(
    files: DataFrame, batch_ids: DataFrame | Sequence[str] | None = None
) -> DataFrame:
    """Parse records and lineage from compacted files, optionally filtered by ``batch_ids``."""
    rows = (
        parse_records(_filter_by_kind(files, "COMPACTED"))
        .select("*", "lineage.*")
        .drop("lineage")
    )
    if batch_ids is None:
        return rows
    if isinstance(batch_ids, DataFrame):
        return rows.join(batch_ids.select("batch_id"), "batch_id", "semi").select(
            *rows.columns
        )
    return rows.filter(F.col("batch_id").isin(list(batch_ids)))


def find_orphan_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Report files not listed as a ``batch_file`` in ``manifest``; never modify or delete them."""
    file_metadata = files.select(
        "file_uri", *_partition_columns(), _size_bytes(), "modified_at"
    )
    orphans = file_metadata.join(
        manifest.selectExpr("batch_file AS file_uri"), "file_uri", "anti"
    )
    return orphans.withColumn("reason", F.lit("ORPHAN_BATCH_ARTIFACT"))


def _filter_by_kind(files: DataFrame, kind: str) -> DataFrame:
    return (
        with_file_kind(files)
        .filter(f"file_kind = '{kind}'")
        .select("file_uri", "file_text")
    )


def _partition_columns() -> list[Column]:
    return [
        extract_partition_value("file_uri", "run_id").alias("run_id"),
        extract_partition_value("file_uri", "state").alias("source_state"),
    ]


def _size_bytes() -> Column:
    return F.expr("CAST(octet_length(file_text) AS bigint) AS size_bytes")


def _sha256() -> Column:
    return F.sha2("file_text", 256).alias("sha256")
