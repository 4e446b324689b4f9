"""Enterprise lineage, change history and drift detection across loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.rules import first_match
from rollbook.models import silver
from rollbook.operators.ordering import OrderedGroups
from rollbook.operators.tallies import sum_by_key

_LINEAGE_COLUMNS = ("run_id", "batch_id", "source_file", "source_offset", "ingested_at")
_ADDRESS_COLUMNS = ("pincode", "communication_address")
VERSION_COLUMNS = ("run_id", "batch_id", "ingested_at")


def trace_lineage(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each enterprise's lineage, ledger entry, occurrence counts and first load time."""
    occurrence_stats = (
        silver.sightings(raw, ["enterprise_key", "run_id", "ingested_at"])
        .groupBy("enterprise_key")
        .agg(
            F.count("*").alias("sightings"),
            F.count_distinct("run_id").alias("run_count"),
            F.min("ingested_at").alias("first_ingested_at"),
        )
    )
    ledger_entries = ledger.select("batch_id", "load_status", "checksum")
    return (
        silver.enterprises_from_raw(raw, ["enterprise_key", *_LINEAGE_COLUMNS])
        .join(occurrence_stats, "enterprise_key")
        .join(ledger_entries, "batch_id", "left")
        .select(
            "enterprise_key",
            *_LINEAGE_COLUMNS,
            *ledger_entries.columns[1:],
            *occurrence_stats.columns[1:],
        )
    )


def run_changes(raw: DataFrame) -> DataFrame:
    """Count the enterprises added, removed and changed between successive runs of each state.

    In both windows, each partition holds at most one row per run.
    """
    snapshot_keys = ("source_state", "run_id")
    content_columns = (*_ADDRESS_COLUMNS, "activities")
    snapshots = silver.enterprises_from_raw(
        raw, ["enterprise_key", *snapshot_keys, *content_columns], snapshot_keys
    )
    digest = F.unhex(F.sha2(F.to_json(F.array(*content_columns)), 256))
    enterprise_window = Window.partitionBy("source_state", "enterprise_key").orderBy(
        "run_id"
    )
    change_flags = snapshots.select(
        "enterprise_key", *snapshot_keys, digest.alias("digest")
    ).select(
        *snapshot_keys,
        F.lag("run_id").over(enterprise_window).alias("last_seen_in"),
        F.lit(1).alias("listed"),
        (F.lag("digest").over(enterprise_window) != F.col("digest"))
        .cast("int")
        .alias("changed"),
    )
    # Enterprises carried over from the previous run are the group with the latest last_seen_in.
    run_counts = (
        sum_by_key(
            [*snapshot_keys, "last_seen_in"], change_flags, raw.select(*snapshot_keys)
        )
        .groupBy(*snapshot_keys)
        .agg(
            F.sum("listed").alias("size"),
            F.max(F.struct("last_seen_in", "listed", "changed")).alias("recent"),
        )
    )
    state_window = Window.partitionBy("source_state").orderBy("run_id")
    return (
        run_counts.withColumn(
            "previous", F.lag(F.struct("run_id", "size")).over(state_window)
        )
        .filter("previous IS NOT NULL")
        .withColumn(
            "kept", F.expr("if(recent.last_seen_in = previous.run_id, recent, NULL)")
        )
        .selectExpr(
            *snapshot_keys,
            "previous.run_id AS previous_run_id",
            "size - zeroifnull(kept.listed) AS added",
            "previous.size - zeroifnull(kept.listed) AS removed",
            "zeroifnull(kept.changed) AS changed",
            "zeroifnull(kept.listed - kept.changed) AS unchanged",
        )
    )


def address_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each enterprise's pincode and address."""
    load_count = raw.select("ingested_at").distinct().count()
    keys = silver.sightings(raw, ["enterprise_key"])
    groups = OrderedGroups(keys, ["enterprise_key"], at_most=load_count)
    columns = ["enterprise_key", "ingested_at", *_ADDRESS_COLUMNS]
    snapshots = groups.reusable(
        silver.enterprises_from_raw(raw, columns, per=["ingested_at"])
    )
    address = F.struct(*_ADDRESS_COLUMNS)
    ingested_at = F.col("ingested_at")
    with_previous = groups.last_before(snapshots, [ingested_at], address, "earlier")
    changes = groups.reusable(
        with_previous.filter(~address.eqNullSafe(F.col("earlier"))).drop("earlier")
    )
    numbered = groups.reusable(groups.number(changes, [ingested_at], "no"))
    versions = groups.last_before(
        numbered, [ingested_at.desc()], ingested_at, "valid_to"
    )
    return versions.selectExpr(
        "enterprise_key",
        "int(no) AS version_no",
        *_ADDRESS_COLUMNS,
        "ingested_at AS valid_from",
        "valid_to",
    )


def detect_drift(
    raw: DataFrame, stored_enterprises: DataFrame, stored_activities: DataFrame
) -> DataFrame:
    """Return the enterprises whose incrementally maintained silver rows differ from a full rebuild.

    Late-arriving loads leave rows MISSING or OUTDATED, and merges never delete a dropped code.
    """
    version = F.struct(*VERSION_COLUMNS)
    rebuilt = silver.with_activity_list(
        silver.enterprises_from_raw(
            raw, ["enterprise_key", *VERSION_COLUMNS, "activities"]
        )
    ).select(
        "enterprise_key",
        version.alias("version"),
        F.expr("activities.nic_code AS codes"),
    )
    stored_versions = stored_enterprises.select(
        "enterprise_key", version.alias("kept_version")
    )
    # Repartition first: running collect_list before the shuffle would force a sort in every task.
    stored_code_lists = (
        stored_activities.repartition("enterprise_key")
        .groupBy("enterprise_key")
        .agg(F.collect_list("nic_code").alias("kept_codes"))
    )
    stored_codes = F.coalesce("kept_codes", F.array())
    drift_rules = {
        "MISSING": "kept_version IS NULL",
        "OUTDATED": "kept_version <> version",
    }
    return (
        rebuilt.join(stored_versions.hint("merge"), "enterprise_key", "left")
        .join(stored_code_lists.hint("merge"), "enterprise_key", "left")
        .select(
            "enterprise_key",
            first_match(drift_rules, "CURRENT").alias("row_state"),
            F.array_size(F.array_except(stored_codes, "codes"))
            .cast("bigint")
            .alias("extra_codes"),
            F.array_size(F.array_except("codes", stored_codes))
            .cast("bigint")
            .alias("missing_codes"),
        )
        .filter("row_state <> 'CURRENT' OR extra_codes + missing_codes > 0")
    )
