"""Plan loads by reconciling manifests, the load ledger and the raw table.

A *unit* is one batch file or compacted file, loaded atomically. A *claim* is one batch of a unit
together with its load ``decision``: PENDING, SKIPPED or a rejection reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.rules import first_match
from rollbook.ingest.manifests import BATCH_KEY
from rollbook.operators.merge import filter_to_range

UNIT_KEY = ("run_id", "unit")

_CLAIM_COLUMNS = (
    *UNIT_KEY,
    "entry_id",
    "batch_file",
    "batch_id",
    "source_state",
    "source_offset",
    "source_file",
    "source_uri",
    "record_count",
    "checksum",
    "decision",
)
_LEDGER_MATCHES = """
    (ledger.checksum = checksum
        AND ledger.expected_rows = record_count AND ledger.loaded_rows = record_count) IS TRUE
"""
_LINEAGE_MATCHES = """
    (found.source_file = source_file AND found.source_offset = source_offset) IS TRUE
"""
ROWS_RECONCILE = f"(found.row_count = record_count) IS TRUE AND {_LINEAGE_MATCHES}"
# In order of precedence: the first rule that matches any batch rejects the whole file.
_FILE_REJECTION_RULES = {
    "LEDGER_MISMATCH": f"ledger.load_status = 'LOADED' AND NOT {_LEDGER_MATCHES}",
    "RAW_MISSING": "ledger.load_status IN ('LOADED', 'LOADING') AND found IS NULL",
    "RAW_MISMATCH": f"found IS NOT NULL AND NOT ({ROWS_RECONCILE})",
}


def audit_batches(raw: DataFrame) -> DataFrame:
    """Count the raw rows, distinct source files and distinct source offsets in each batch."""
    lineage_counts = raw.groupBy(*BATCH_KEY, "source_file", "source_offset").count()
    return lineage_counts.groupBy(*BATCH_KEY).agg(
        F.sum("count").alias("row_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.min("source_file").alias("source_file"),
        F.count_distinct("source_offset").alias("offset_count"),
        F.min("source_offset").alias("source_offset"),
    )


def summarize_batch_rows(rows: DataFrame, keys: Sequence[str] = BATCH_KEY) -> DataFrame:
    """Aggregate each batch into a ``found`` struct of row count, source file and source offset.

    File and offset are both null if either varies within the batch. Pre-aggregating with a count
    uses hash aggregation, which avoids sorting all input rows for ``min`` on a string column.
    """
    lineage_counts = rows.groupBy(*keys, "source_file", "source_offset").count()
    summary_struct = """
        named_struct(
            'row_count', sum(count),
            'source_file', if(count(*) = 1, min(source_file), NULL),
            'source_offset', if(count(*) = 1, min(source_offset), NULL))
    """
    return lineage_counts.groupBy(*keys).agg(F.expr(summary_struct).alias("found"))


def plan_batch_claims(batches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Plan claims for single batch files using only the ledger, rejecting ambiguous cases."""
    decision_rules = {
        "INVALID": "verdict <> 'OK'",
        "SKIPPED": f"ledger.load_status = 'LOADED' AND {_LEDGER_MATCHES}",
        "LEDGER_MISMATCH": "ledger.load_status = 'LOADED'",
        "STILL_LOADING": "ledger.load_status = 'LOADING'",
    }
    claims = batches.join(
        _select_ledger_entries(ledger), "batch_id", "left"
    ).selectExpr(
        "*",
        "concat('batch ', batch_id) AS unit",
        "CAST(NULL AS bigint) AS entry_id",
        "source_path AS source_file",
        "batch_file AS source_uri",
    )
    return claims.withColumn("decision", first_match(decision_rules, "PENDING")).select(
        *_CLAIM_COLUMNS
    )


def plan_compacted_claims(
    entries: DataFrame,
    ledger: DataFrame,
    raw: DataFrame,
    selected_batches: DataFrame | None = None,
) -> DataFrame:
    """Plan claims for validated compaction entries using the ledger and the raw table.

    A batch whose raw rows reconcile is skipped even if the ledger is stale, which recovers a load
    interrupted between the two writes. An invalid entry produces one claim with no batch. If
    ``selected_batches`` is given, the other batches in a file are neither claimed nor checked.
    """
    manifest_batches = entries.selectExpr(
        "run_id",
        "concat('file ', entry_id) AS unit",
        "entry_id",
        "batch_file",
        "source_state",
        "verdict",
        "inline_outer(if(verdict = 'OK', batches, NULL))",
    ).withColumnRenamed("batch_offset", "source_offset")
    if selected_batches is not None:
        manifest_batches = manifest_batches.join(
            selected_batches, list(BATCH_KEY), "semi"
        )
    joined = manifest_batches.join(
        _select_ledger_entries(ledger), "batch_id", "left"
    ).join(
        summarize_batch_rows(filter_to_range(raw, "run_id", entries)),
        list(BATCH_KEY),
        "left",
    )
    file_window = Window.partitionBy(*UNIT_KEY)
    rejection_rules = {
        name: F.bool_or(F.expr(rule)).over(file_window)
        for name, rule in _FILE_REJECTION_RULES.items()
    }
    decision_rules = {
        "INVALID": "verdict <> 'OK'",
        **rejection_rules,
        "SKIPPED": "found IS NOT NULL",
    }
    claims = joined.withColumn("decision", first_match(decision_rules, "PENDING"))
    return claims.select(*_CLAIM_COLUMNS)


def reconcile_batches(
    batches: DataFrame, ledger: DataFrame, raw: DataFrame
) -> DataFrame:
    """Reconcile the manifest, ledger and raw table for every batch present in any of them."""
    manifest_batches = batches.withColumnRenamed("source_path", "source_file")
    ledger_entries = _select_ledger_entries(ledger.fillna({"run_id": ""}), BATCH_KEY)
    join_keys = list(BATCH_KEY)
    joined = manifest_batches.join(ledger_entries, join_keys, "full").join(
        summarize_batch_rows(raw), join_keys, "full"
    )
    verdict_rules = {
        "NOT_IN_MANIFEST": "verdict IS NULL",
        "BAD_MANIFEST": "verdict <> 'OK'",
        "RAW_MISSING": _FILE_REJECTION_RULES["RAW_MISSING"],
        "PENDING": "found IS NULL",
        "COUNT_MISMATCH": "found.row_count <> record_count",
        "LINEAGE_MISMATCH": f"NOT {_LINEAGE_MATCHES}",
        "LEDGER_BEHIND": "ledger.load_status IS DISTINCT FROM 'LOADED'",
        "LEDGER_MISMATCH": f"NOT {_LEDGER_MATCHES}",
    }
    return joined.withColumn("verdict", first_match(verdict_rules, "OK")).selectExpr(
        *BATCH_KEY,
        "record_count AS manifest_rows",
        "ledger.loaded_rows AS ledger_rows",
        "zeroifnull(found.row_count) AS raw_rows",
        "ledger.load_status",
        "verdict",
    )


def find_unclaimed_batches(
    batches: DataFrame, ledger: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return batches that have no raw rows and are neither LOADED nor LOADING in the ledger."""
    ledger_batch_ids = ledger.filter("load_status IN ('LOADED', 'LOADING')").select(
        "batch_id"
    )
    claimed_ids = filter_to_range(
        ledger_batch_ids.union(raw.select("batch_id")), "batch_id", batches
    )
    return batches.join(claimed_ids.distinct(), "batch_id", "anti")


def _select_ledger_entries(
    ledger: DataFrame, keys: Sequence[str] = ("batch_id",)
) -> DataFrame:
    entry_struct = F.struct("load_status", "expected_rows", "loaded_rows", "checksum")
    return ledger.select(*keys, entry_struct.alias("ledger"))
