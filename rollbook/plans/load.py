"""Load batch and compacted files into the raw table exactly once, tracked by a load ledger.

Rows are staged, reconciled against the manifest counts, and then published atomically with their
ledger rows. An interrupted load leaves no partial batches, and a restart creates no duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.errors import InvalidRequest
from rollbook.functions.rules import first_match
from rollbook.functions.times import timestamp_literal, utc_now
from rollbook.ingest import compaction, ledger, manifests
from rollbook.ingest.files import parse_records, with_file_kind
from rollbook.ingest.ledger import UNIT_KEY
from rollbook.operators.fan_out import join_documents
from rollbook.operators.leading import keep_first
from rollbook.operators.tallies import sum_by_key, union_all
from rollbook.schemas import RAW_COLUMNS, RECORD_COLUMNS, TABLE_SCHEMAS
from rollbook.session import run_concurrently
from rollbook.sources.catalog import Catalog, Table
from rollbook.sources.filesystem import Folder
from rollbook.sources.landing import BATCH_FILE_GLOB, COMPACTED_FILE_GLOB, LandingZone
from rollbook.sources.scratch import checkpoint, write_scratch_table
from rollbook.sources.tables import create_empty_table, filter_by_run, table_path

RAW_TABLE = "raw_records"
LEDGER_TABLE = "load_ledger"
MAX_ERROR_MESSAGE_LENGTH = 5_000

_CLAIM_KEY = (*UNIT_KEY, "batch_id")


@dataclass(frozen=True)
class LoadResult:
    """A load's claims, each with its load unit's ``outcome``, and the rows it wrote."""

    claims: DataFrame
    new_rows: DataFrame
    new_ledger_rows: DataFrame

    def units(self) -> DataFrame:
        """Return the outcome and row counts of each load unit (a batch or compacted file)."""

        def build_row_count_sql(condition: str) -> str:
            return f"zeroifnull(sum(record_count) FILTER (WHERE {condition}))"

        return self.claims.groupBy(*UNIT_KEY, "entry_id", "outcome").agg(
            F.expr("min(batch_id) FILTER (WHERE entry_id IS NULL) AS batch_id"),
            F.expr(
                build_row_count_sql("decision = 'PENDING' AND outcome = 'LOADED'")
            ).alias("loaded_rows"),
            F.expr(
                build_row_count_sql("decision = 'SKIPPED' AND outcome <> 'FAILED'")
            ).alias("skipped_rows"),
        )

    def runs(self, run_ids: DataFrame, raw_df: DataFrame) -> DataFrame:
        """Summarize the runs in ``run_ids``: COMPLETED if they have units and none was rejected."""
        unit_counts = self.units().selectExpr(
            "run_id",
            "int(entry_id IS NOT NULL) AS compacted_units",
            "1 AS unit_count",
            "int(outcome NOT IN ('LOADED', 'SKIPPED')) AS refused_units",
            "loaded_rows",
            "skipped_rows",
        )
        requested_runs = run_ids.selectExpr("run_id", "1 AS mentions")
        totals = sum_by_key(
            ["run_id"],
            unit_counts,
            requested_runs,
            raw_df.selectExpr("run_id", "1 AS raw_rows"),
        )
        return totals.filter("mentions + unit_count > 0").selectExpr(
            "run_id",
            "if(compacted_units > 0, 'COMPACTED', 'BATCH') AS manifest_kind",
            "unit_count",
            "refused_units",
            "loaded_rows",
            "skipped_rows",
            "raw_rows",
            "if(unit_count > 0 AND refused_units = 0, 'COMPLETED', 'FAILED') AS run_status",
        )


def read_or_empty(catalog: Catalog, table_name: str) -> DataFrame:
    """Read the raw table or the ledger, returning an empty DataFrame before the first load."""
    return (
        catalog.read(table_name)
        if table_name in catalog
        else create_empty_table(catalog.spark, table_name)
    )


def bootstrap_catalog(catalog: Catalog, input_dir: str) -> None:
    """Register any raw table or ledger in ``input_dir`` that is missing from the catalog."""
    folder = Folder(catalog.spark, input_dir)
    for table_name in (RAW_TABLE, LEDGER_TABLE):
        if table_name not in catalog and folder.exists(f"{table_name}.parquet"):
            catalog.adopt(
                table_name, table_path(input_dir, table_name), TABLE_SCHEMAS[table_name]
            )


def load_run(
    zone: LandingZone, catalog: Catalog, run_id: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Load one run from its compaction manifest, falling back to its extraction manifest.

    ``run_id`` is required because defaulting to the latest run could load one that is still being
    written. Returns the run's summary row.
    """
    if not run_id:
        raise InvalidRequest("a load needs an explicit run id")
    load_files = partial(load, catalog, loaded_at=loaded_at)
    if not (manifest := zone.compaction_entries(run_id)).isEmpty():
        entries = compaction.validate_entries(manifest, zone.layout)
        result = load_files(
            zone.stored_files(run_id, COMPACTED_FILE_GLOB), entries=entries
        )
    elif not (manifest := zone.manifest_lines(run_id)).isEmpty():
        batches = manifests.batches(manifest, zone.layout)
        result = load_files(zone.stored_files(run_id, BATCH_FILE_GLOB), batches=batches)
    else:
        raise InvalidRequest(f"run {run_id!r} has no manifest in {zone.folder.uri}")
    return result.runs(manifest, filter_by_run(catalog.read(RAW_TABLE), run_id))


def find_uncompacted_batches(batches: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the batches of runs with no compaction manifest, which must be loaded individually."""
    return batches.join(entries.select("run_id").distinct(), "run_id", "anti")


def load(
    catalog: Catalog,
    files: DataFrame,
    *,
    batches: DataFrame | None = None,
    entries: DataFrame | None = None,
    only: DataFrame | None = None,
    loaded_at: datetime | None = None,
) -> LoadResult:
    """Load manifest ``batches`` and validated compaction ``entries`` from ``files``.

    ``only`` restricts which batches are loaded from compacted files; the default is all.
    """
    spark, loaded_at = catalog.spark, loaded_at or utc_now()
    ledger_df = read_or_empty(catalog, LEDGER_TABLE)
    claim_dfs = []
    if batches is not None:
        claim_dfs.append(ledger.plan_batch_claims(batches, ledger_df))
    if entries is not None:
        claim_dfs.append(
            ledger.plan_compacted_claims(
                entries, ledger_df, read_or_empty(catalog, RAW_TABLE), only
            )
        )
    claims = write_scratch_table(union_all(claim_dfs))

    staging_table = catalog.stage(
        RAW_TABLE, _read_candidate_rows(claims, files, loaded_at)
    )
    resolved_claims = checkpoint(
        _resolve_claim_outcomes(claims, staging_table.read(spark))
    )
    claims = resolved_claims.filter("decision IS NOT NULL")

    def stage_ledger() -> tuple[Table, Table]:
        ledger_updates = catalog.stage(
            LEDGER_TABLE, build_ledger_rows(_select_ledger_batches(claims), loaded_at)
        )
        return ledger_updates, catalog.upserted(
            LEDGER_TABLE, ledger_updates, ["batch_id"]
        )

    new_rows, (ledger_updates, new_ledger) = run_concurrently(
        spark,
        lambda: _drop_rejected_rows(catalog, staging_table, resolved_claims),
        stage_ledger,
    )
    catalog.publish(
        {RAW_TABLE: catalog.appended(RAW_TABLE, new_rows), LEDGER_TABLE: new_ledger}
    )
    return LoadResult(claims, new_rows.read(spark), ledger_updates.read(spark))


def build_ledger_rows(batches: DataFrame, loaded_at: datetime) -> DataFrame:
    """Build ledger rows for batches whose ``outcome`` is LOADED, or FAILED with a message."""
    return keep_first(batches, ["batch_id"], [F.desc("run_id")]).select(
        "batch_id",
        "run_id",
        "source_state",
        F.coalesce("source_uri", "source_file").alias("source_file"),
        "source_offset",
        F.expr("record_count AS expected_rows"),
        F.expr("if(outcome = 'LOADED', record_count, 0) AS loaded_rows"),
        "checksum",
        F.expr("outcome AS load_status"),
        timestamp_literal(loaded_at).alias("loaded_at"),
        "error_message",
    )


def _read_candidate_rows(
    claims: DataFrame, files: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Read all records from files with a pending batch as raw rows tagged with their ``unit``."""
    pending_files = (
        claims.filter("decision = 'PENDING'")
        .selectExpr(
            *UNIT_KEY,
            "source_state",
            "batch_file AS file_uri",
            "if(entry_id IS NULL, 'BATCH', 'COMPACTED') AS wanted_kind",
            "if(entry_id IS NULL, struct(batch_id, source_file, source_offset), NULL) AS listed",
        )
        .distinct()
    )
    readable_files = with_file_kind(
        join_documents(files, pending_files, "file_uri")
    ).filter("file_kind = wanted_kind")
    records = parse_records(
        readable_files.select(*UNIT_KEY, "source_state", "listed", "file_text")
    )
    return records.withColumn("lineage", F.coalesce("listed", "lineage")).select(
        *RECORD_COLUMNS,
        "run_id",
        "source_state",
        "lineage.*",
        timestamp_literal(loaded_at).alias("ingested_at"),
        "unit",
    )


def _resolve_claim_outcomes(claims: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Add the load unit's outcome to each claim. Unmatched staged batches have a null decision."""
    joined_df = claims.join(
        ledger.summarize_batch_rows(staged_df, _CLAIM_KEY), list(_CLAIM_KEY), "full"
    )
    fails_reconciliation = F.expr(
        f"decision = 'PENDING' AND NOT ({ledger.ROWS_RECONCILE})"
    )
    outcome_rules = {
        "FAILED": F.bool_or(fails_reconciliation).over(Window.partitionBy(*UNIT_KEY)),
        "LOADED": "decision = 'PENDING' OR decision = 'SKIPPED' AND entry_id IS NOT NULL",
    }
    return joined_df.withColumn(
        "outcome", first_match(outcome_rules, F.col("decision"))
    )


def _drop_rejected_rows(
    catalog: Catalog, staging_table: Table, resolved_claims: DataFrame
) -> Table:
    """Keep the staged rows of loaded batches, rewriting the table only if rows were rejected."""
    staged_df = staging_table.read(catalog.spark)
    claim_key = F.struct(*_CLAIM_KEY).alias("claim")
    is_loaded = "decision = 'PENDING' AND outcome = 'LOADED'"
    rejected_keys = resolved_claims.filter(
        f"found IS NOT NULL AND ({is_loaded}) IS NOT TRUE"
    ).select(claim_key)
    if rejected_keys.isEmpty():
        return replace(staging_table, schema=staged_df.select(*RAW_COLUMNS).schema)
    accepted_df = staged_df.select("*", claim_key).join(rejected_keys, "claim", "anti")
    return catalog.stage(RAW_TABLE, accepted_df.select(*RAW_COLUMNS))


def _select_ledger_batches(claims: DataFrame) -> DataFrame:
    """Select all batches of loaded units and the pending batches of failed units."""
    ledger_batches = claims.filter(
        "outcome = 'LOADED' OR outcome = 'FAILED' AND decision = 'PENDING'"
    )
    message = F.format_string(
        "%s does not reconcile with its manifest: it holds %d rows of this batch, %d are listed",
        "batch_file",
        F.zeroifnull("found.row_count"),
        "record_count",
    )
    error = F.when(
        F.expr("outcome = 'FAILED'"), F.substring(message, 1, MAX_ERROR_MESSAGE_LENGTH)
    )
    return ledger_batches.withColumn("error_message", error)
