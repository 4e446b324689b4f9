"""Extraction manifests: the append-only record of which batches a run has persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.errors import IntegrityError
from rollbook.functions.json_text import (
    variant_to_integer,
    parse_json_object,
    variant_to_string,
)
from rollbook.functions.keys import batch_id
from rollbook.functions.rules import any_empty, first_match, with_columns_evaluated_once
from rollbook.functions.text import matches
from rollbook.functions.times import try_parse_iso_timestamp
from rollbook.ingest.files import compute_checksums
from rollbook.sources.layout import BUCKET_LAYOUT, StoreLayout

BATCH_KEY = ("run_id", "batch_id")

# Output column -> (JSON field, converter).
_MANIFEST_FIELDS = {
    "batch_id": ("batch_id", variant_to_string),
    "entry_run_id": ("run_id", variant_to_string),
    "source_state": ("state", variant_to_string),
    "source_offset": ("offset", variant_to_integer),
    "record_count": ("record_count", variant_to_integer),
    "batch_file": ("batch_file", variant_to_string),
    "checksum": ("checksum", variant_to_string),
    "status": ("status", variant_to_string),
    "persisted_at": ("persisted_at", variant_to_string),
}
_IS_SUCCESS = r"(status RLIKE r'(?i)\ASUCCESS\z') IS TRUE"
# URI scheme -> store label used in file verification reason codes.
_STORE_LABELS = {"s3": "S3", "s3a": "S3", "gs": "GCS"}


def entries(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each non-blank manifest line into a typed entry.

    A line that is not a JSON object has ``is_readable`` set to false, or raises ``IntegrityError``
    in strict mode. A field with the wrong type nulls only its own column.
    """
    field_types = {field: "variant" for field, _ in _MANIFEST_FIELDS.values()}
    non_blank_lines = lines.filter(matches("line_text", r"\S"))
    parsed = with_columns_evaluated_once(
        non_blank_lines, line=parse_json_object("line_text", field_types)
    ).select(
        "line_id",
        "run_id",
        F.isnotnull("line").alias("is_readable"),
        *(
            convert(f"line.{field}").alias(column)
            for column, (field, convert) in _MANIFEST_FIELDS.items()
        ),
    )
    if strict and (
        malformed := parsed.filter("NOT is_readable").orderBy("line_id").first()
    ):
        raise IntegrityError(
            f"line {malformed.line_id} in the manifest of {malformed.run_id} is broken"
        )
    return parsed.withColumn("persisted_at", try_parse_iso_timestamp("persisted_at"))


def filter_successful(manifest: DataFrame) -> DataFrame:
    """Return the entries whose status is SUCCESS (case-insensitive)."""
    return manifest.filter(_IS_SUCCESS)


def validate_manifest(
    manifest: DataFrame, layout: StoreLayout = BUCKET_LAYOUT
) -> DataFrame:
    """Add ``verdict`` (first validation error, or OK) and, for valid entries, ``source_path``."""
    has_missing_field = any_empty(
        "batch_id", "entry_run_id", "source_state", "batch_file", "checksum"
    )
    validation_rules = {
        "MALFORMED": "NOT is_readable",
        "NOT_SUCCESS": f"NOT {_IS_SUCCESS}",
        "INCOMPLETE": f"{has_missing_field} OR source_offset IS NULL OR record_count IS NULL",
        "WRONG_RUN": "entry_run_id <> run_id",
        "BAD_ID": "source_offset < 0 OR batch_id <> expected_id",
        "BAD_COUNT": "record_count < 1",
        "BAD_PATH": "path IS NULL",
    }
    derived_columns = {
        "expected_id": batch_id("run_id", "source_state", "source_offset"),
        "path": layout.source_path("batch_file"),
    }
    return (
        manifest.withColumns(derived_columns)
        .withColumn("verdict", first_match(validation_rules, "OK"))
        .withColumn("source_path", F.expr("if(verdict = 'OK', path, NULL)"))
        .drop(*derived_columns)
    )


def batches(lines: DataFrame, layout: StoreLayout = BUCKET_LAYOUT) -> DataFrame:
    """Return the latest successful entry and the number of successful entries for each batch.

    The verdict is CONFLICT if the entries differ in checksum or file; otherwise it is taken from
    the latest entry.
    """
    validated = validate_manifest(filter_successful(entries(lines)), layout).filter(
        "batch_id <> ''"
    )
    detail_columns = (
        "source_state",
        "source_offset",
        "record_count",
        "batch_file",
        "checksum",
    )
    artifact_key = "struct(checksum, batch_file)"
    aggregated = validated.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("entry_count"),
        F.max(F.struct("line_id", *detail_columns, "verdict", "source_path")).alias(
            "last"
        ),
        F.expr(f"min({artifact_key}) <> max({artifact_key}) AS is_conflict"),
    )
    return aggregated.selectExpr(
        *BATCH_KEY,
        "last.line_id",
        "entry_count",
        *(f"last.{column}" for column in detail_columns),
        "if(is_conflict, 'CONFLICT', last.verdict) AS verdict",
        "last.source_path",
    )


def verify_artifacts(
    manifest: DataFrame, files: DataFrame, store_uri: str
) -> DataFrame:
    """Add a ``verdict`` on whether each entry's file exists, is non-empty and matches its checksum.

    ``store_uri`` is the root URI that all files must be under, such as ``s3://bucket``.
    """
    scheme, _, location = store_uri.partition(":")
    label = _STORE_LABELS.get(scheme, "Store")
    scheme_prefix = f"{scheme}://" if location.startswith("//") else f"{scheme}:"
    validation_rules = {
        "MissingBatchFile": any_empty("batch_file"),
        "MissingChecksum": any_empty("checksum"),
        f"Invalid{label}Uri": ~F.startswith("batch_file", F.lit(scheme_prefix)),
        f"Unexpected{label}Bucket": ~F.startswith(
            F.expr("batch_file || '/'"), F.lit(f"{store_uri}/")
        ),
        f"Missing{label}Object": ~matches(
            F.substr("batch_file", F.lit(len(store_uri) + 1)), "[^/]"
        ),
        f"{label}ObjectNotFound": "sha256 IS NULL",
        f"{label}ObjectEmpty": "size_bytes = 0",
        "ChecksumMismatch": "sha256 <> checksum",
    }
    checksums = compute_checksums(files).withColumnRenamed("file_uri", "batch_file")
    joined = manifest.join(checksums, "batch_file", "left")
    return joined.select(
        *manifest.columns, first_match(validation_rules, "OK").alias("verdict")
    )
