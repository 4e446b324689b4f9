"""Parse and build extraction checkpoints, and reconcile record counts by state and run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.json_text import (
    variant_to_integer,
    parse_json_object,
    variant_to_string,
)
from rollbook.functions.rules import first_match, with_columns_evaluated_once
from rollbook.functions.times import (
    format_iso_timestamp,
    run_started_at,
    timestamp_literal,
    utc_now,
)
from rollbook.ingest.pages import PAGE_KEY, STATE_KEY
from rollbook.operators.leading import keep_first
from rollbook.operators.tallies import union_all

# Checkpoint field name -> (data type, default value).
_CHECKPOINT_FIELDS = {
    "status": ("string", "NOT_STARTED"),
    "total_records": ("bigint", None),
    "records_written": ("bigint", 0),
    "last_completed_offset": ("bigint", 0),
    "failure_reason": ("string", None),
    "failure_stage": ("string", None),
    "failure_detail": ("string", None),
    "retry_count": ("int", None),
    "http_status": ("int", None),
    "failed_at": ("string", None),
}
_FAILURE_FIELDS = (
    "failure_reason",
    "failure_stage",
    "failure_detail",
    "retry_count",
    "http_status",
    "failed_at",
)
_RUN_COUNTS = (
    "requested_states",
    "completed_states",
    "failed_states",
    "expected_records",
    "actual_records",
)
_STATE_AGGREGATES = (
    "min_by(source_total, page_offset) FILTER (WHERE source_total IS NOT NULL) AS total_records",
    "zeroifnull(sum(stored_records)) AS stored_records",
    "count(fault) AS faults",
    "bool_or(page_offset = 0 AND stored_records > 0) AS has_first_page",
    "min(page_offset) FILTER (WHERE follows_a_batch AND stored_records IS NULL) AS first_gap",
    "zeroifnull(max(page_offset) FILTER (WHERE follows_a_batch)) AS last_end",
    """
    min(named_struct(
        'page_offset', page_offset,
        'reason', coalesce(fault, last_try.outcome),
        'stage', if(fault IS NULL, 'API_FETCH', 'ARTIFACT_PERSISTENCE'),
        'retry_count', last_try.attempt - 1,
        'http_status', last_try.http_status))
    FILTER (WHERE fault IS NOT NULL OR last_try IS NOT NULL AND source_total IS NULL) AS trouble
    """,
)
MAX_FAILURE_DETAIL = 2_000


def get_latest_checkpoints(checkpoint_history: DataFrame) -> DataFrame:
    """Return the latest checkpoint per run and state, using defaults for unparseable fields."""
    latest = keep_first(checkpoint_history, STATE_KEY, [F.desc("save_id")])
    body = parse_json_object("body_text", dict.fromkeys(_CHECKPOINT_FIELDS, "variant"))

    def parse_field(name: str, data_type: str, default: object) -> Column:
        source = f"body.{name}"
        value = (
            variant_to_string(source)
            if data_type == "string"
            else variant_to_integer(source, data_type)
        )
        return F.coalesce(value, F.lit(default)).alias(name)

    return with_columns_evaluated_once(latest, body=body).select(
        *STATE_KEY,
        F.isnotnull("body").alias("is_readable"),
        *(
            parse_field(name, *field_spec)
            for name, field_spec in _CHECKPOINT_FIELDS.items()
        ),
    )


def build_checkpoints(outcomes: DataFrame, batches: DataFrame) -> DataFrame:
    """Build checkpoints from response outcomes and the resulting batches.

    A state is COMPLETED when all its batches are valid and contain at least the total reported by
    its first page. Otherwise it is FAILED, with the reason taken from the first page without a
    valid batch, and its counters stop at the first gap so that extraction resumes there.
    """
    states = (
        _page_results(outcomes, batches)
        .groupBy(*STATE_KEY)
        .agg(*map(F.expr, _STATE_AGGREGATES))
    )
    status = F.expr(
        "if(faults = 0 AND stored_records >= total_records, 'COMPLETED', 'FAILED')"
    )
    detail = """
        concat_ws('; ', stored_records || ' of ' || total_records || ' records stored',
            'no batch at offset ' || trouble.page_offset)
    """
    has_failed = F.expr("status = 'FAILED'")
    first_gap = F.expr("if(has_first_page, first_gap, 0)")
    failure_columns = {
        "failure_reason": F.expr("coalesce(trouble.reason, 'RECONCILIATION_FAILED')"),
        "failure_stage": F.expr("coalesce(trouble.stage, 'RECONCILIATION')"),
        "failure_detail": F.expr(detail),
        "retry_count": F.expr("trouble.retry_count"),
        "http_status": F.expr("trouble.http_status"),
        "failed_at": format_iso_timestamp(timestamp_literal(utc_now())),
    }
    return states.withColumn("status", status).select(
        *STATE_KEY,
        "status",
        "total_records",
        F.coalesce(F.when(has_failed, first_gap), "stored_records").alias(
            "records_written"
        ),
        F.coalesce(F.when(has_failed, first_gap), "last_end").alias(
            "last_completed_offset"
        ),
        *(
            F.when(has_failed, value).alias(name)
            for name, value in failure_columns.items()
        ),
    )


def checkpoint_to_json(updated_at: datetime) -> Column:
    """Serialize a checkpoint row to the JSON format read by ``get_latest_checkpoints``."""
    detail = F.substring("failure_detail", 1, MAX_FAILURE_DETAIL).alias(
        "failure_detail"
    )
    document = F.struct(
        "run_id",
        F.expr("source_state AS state"),
        *(detail if name == "failure_detail" else name for name in _CHECKPOINT_FIELDS),
        format_iso_timestamp(timestamp_literal(updated_at)).alias("updated_at"),
    )
    return F.to_json(document, {"ignoreNullFields": "false"})


def reconcile_states(checkpoints: DataFrame) -> DataFrame:
    """Compare the number of records written with the total reported by the source.

    A higher count passes because the source register can grow during extraction.
    """
    verdict_rules = {
        "MISSING_API_TOTAL": "expected_records IS NULL",
        "FAILED": "actual_records < expected_records",
        "PASSED_WITH_GROWTH": "actual_records > expected_records",
    }
    return checkpoints.selectExpr(
        *STATE_KEY,
        "total_records AS expected_records",
        "records_written AS actual_records",
        "try_subtract(records_written, total_records) AS difference",
    ).withColumn("verdict", first_match(verdict_rules, "PASSED"))


def summarize_runs(checkpoints: DataFrame) -> DataFrame:
    """Reconcile each run across its states and list the states that failed."""
    failure_struct = f"struct(source_state, {', '.join(_FAILURE_FIELDS)})"
    runs = checkpoints.groupBy("run_id").agg(
        F.expr("count(*) AS requested_states"),
        F.expr("count_if(status = 'COMPLETED') AS completed_states"),
        F.expr("count_if(status = 'FAILED') AS failed_states"),
        F.expr("count(total_records) AS known_totals"),
        F.expr("try_sum(coalesce(total_records, 0)) AS expected_records"),
        F.expr("try_sum(records_written) AS actual_records"),
        F.expr(
            f"sort_array(collect_list(if(status = 'FAILED', {failure_struct}, NULL))) AS failures"
        ),
    )
    reason_rules = {
        "StateFailure": "completed_states < requested_states",
        "MissingAPITotal": "known_totals < requested_states",
        "RecordCountMismatch": "actual_records < expected_records",
        "Growth": "actual_records > expected_records",
    }
    has_failed = "reason <> 'Growth'"
    derived_columns = {
        "started_at": run_started_at("run_id"),
        "reason": first_match(reason_rules),
    }
    return runs.withColumns(derived_columns).selectExpr(
        "run_id",
        "started_at",
        *_RUN_COUNTS,
        "reason",
        f"if({has_failed}, 'FAILED', 'PASSED') AS reconciliation_status",
        f"if({has_failed}, 'FAILED', 'COMPLETED') AS run_status",
        "failures",
    )


def summary_to_json(completed_at: datetime) -> Column:
    """Serialize a ``summarize_runs`` row to JSON, omitting null fields."""
    failure_fields = ", ".join(f"'{name}', failure.{name}" for name in _FAILURE_FIELDS)
    failure_struct = f"named_struct('state', failure.source_state, {failure_fields})"
    document = F.struct(
        "run_id",
        format_iso_timestamp(F.col("started_at")).alias("started_at"),
        format_iso_timestamp(timestamp_literal(completed_at)).alias("completed_at"),
        *_RUN_COUNTS,
        "reconciliation_status",
        "run_status",
        F.expr(f"transform(failures, failure -> {failure_struct}) AS failures"),
    )
    return F.to_json(document, {"ignoreNullFields": "true"})


def _page_results(outcomes: DataFrame, batches: DataFrame) -> DataFrame:
    """Aggregate fetch and write results for each requested offset and valid batch end offset."""
    fetch_results = outcomes.selectExpr(
        *PAGE_KEY,
        "if(outcome = 'ACCEPTED', source_total, NULL) AS source_total",
        "struct(response_id, outcome, attempt, http_status) AS last_try",
    )
    write_results = batches.selectExpr(
        *STATE_KEY,
        "source_offset AS page_offset",
        "if(fault IS NULL, record_count, NULL) AS stored_records",
        "fault",
    )
    end_offsets = batches.filter("fault IS NULL").selectExpr(
        *STATE_KEY,
        "try_add(source_offset, record_count) AS page_offset",
        "true AS follows_a_batch",
    )
    combined = union_all([fetch_results, write_results, end_offsets])
    aggregates = [
        F.max(column).alias(column)
        for column in combined.columns
        if column not in PAGE_KEY
    ]
    return combined.groupBy(*PAGE_KEY).agg(*aggregates)
