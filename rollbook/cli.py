"""Command-line interface with one subcommand per job and query type.

Results are printed as JSON lines, or written as Parquet with ``--output``. The exit status is 0
on success, 1 if a run or a data test failed, and 2 if the request was invalid.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import InvalidRequest, RollbookError
from rollbook.functions.times import utc_now
from rollbook.ingest.compaction import DEFAULT_MAX_ROWS
from rollbook.matching import fuzzy, industry, suppliers
from rollbook.models.star import PublishedStarSchema
from rollbook.operators.tallies import sum_by_key
from rollbook.plans import compact, extract, load
from rollbook.plans.leftovers import RunArtifacts
from rollbook.plans.refresh import Refresh, model_sizes, read_published_models
from rollbook.plans.registry import DATA_TESTS, RegistryUpdate
from rollbook.plans.repair import IS_UNREPAIRED, repair
from rollbook.plans.retry import HAS_FAILED, retry
from rollbook.quality.data_tests import run_tests
from rollbook.serving import dashboard, growth
from rollbook.serving.export import export_search
from rollbook.serving.search import (
    DEFAULT_PAGE_SIZE,
    SearchFilters,
    get_enterprise_details,
    get_search_page,
)
from rollbook.session import build_session
from rollbook.sources.catalog import Catalog
from rollbook.sources.landing import LandingZone
from rollbook.sources.scratch import checkpoint
from rollbook.sources.tables import read_table, stream_table
from rollbook.streaming import enterprises, monitors, pages

_REPORTS = {
    "summary": dashboard.get_summary_tiles,
    "freshness": dashboard.get_data_freshness,
    "lists": dashboard.get_lookup_lists,
    "top-states": dashboard.get_top_states,
    "top-industries": dashboard.get_top_industries,
    "state-industries": dashboard.get_top_industries_by_state,
    "years": growth.compute_yearly_growth,
    "industry-years": growth.compute_yearly_growth_by_state_industry,
    "suppliers": suppliers.supplier_entities,
    "similar-names": suppliers.similar_names,
    "predicted-industries": industry.predict_divisions,
}
_TREND_REPORTS = {
    "months": growth.compute_monthly_growth,
    "forecast": growth.forecast_monthly,
    "districts": growth.forecast_by_district,
    "backtest": growth.backtest,
}
# Maps each streaming job to its start function, streaming source table and any static tables.
_STREAMS = {
    "pages": (pages.ingest_pages, "api_responses"),
    "batch-files": (enterprises.load_batch_files, "stored_files", "manifest_lines"),
    "enterprises": (enterprises.upsert_enterprises, "raw_records"),
    "registrations": (monitors.start_registration_counts, "raw_records"),
    "loads": (monitors.start_load_counts, "raw_records"),
    "manifests": (monitors.ingest_manifests, "manifest_lines"),
}

Option = tuple[str, dict]
Handler = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_TABLES_OPTION = "--tables", {"required": True, "help": "folder of the input tables"}
_LANDING_OPTION = "--landing", {
    "required": True,
    "help": "folder of batch files and manifests",
}
_CATALOG_OPTION = "--catalog", {
    "required": True,
    "help": "folder of the raw table, ledger and models",
}
_RUN_ID_OPTION = "--run-id", {"required": True}
_OPTIONAL_RUN_ID_OPTION = "--run-id", {"help": "default: every run"}
_MAX_ROWS_OPTION = "--max-rows", {
    "type": int,
    "default": DEFAULT_MAX_ROWS,
    "help": "per compacted file",
}
_FULL_REFRESH_OPTION = "--full-refresh", {
    "action": "store_true",
    "help": "rebuild instead of merging",
}
_PRIOR_TABLES_OPTION = "--tables", {
    "help": "folder of the tables that earlier jobs have left"
}
_PRIOR_ARTIFACT_OPTIONS = _PRIOR_TABLES_OPTION, (
    "--store",
    {"help": "the bucket that those tables describe"},
)
_FILTER_OPTIONS = [
    (flag, {}) for flag in ("--name", "--state", "--district", "--nic-code")
]


@dataclass(frozen=True)
class _Command:
    handler: Handler
    options: Sequence[Option]
    fails_if: str | None


_COMMANDS: dict[str, _Command] = {}


def _command(name: str, *options: Option, fails_if: str | None = None):
    """Register a subcommand that fails if any result row matches the SQL predicate ``fails_if``."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = _Command(handler, options, fails_if)
        return handler

    return register


@_command(
    "extract",
    _TABLES_OPTION,
    _LANDING_OPTION,
    _RUN_ID_OPTION,
    ("--state", {}),
    fails_if="run_status = 'FAILED'",
)
def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert a run's landed API pages into batch files, a manifest, checkpoints and a summary."""
    zone = LandingZone(spark, args.landing)
    return extract.extract(
        *_read_landing_tables(spark, args), zone, args.run_id, args.state
    ).runs


@_command(
    "resume",
    _LANDING_OPTION,
    _OPTIONAL_RUN_ID_OPTION,
    fails_if="outcome LIKE '%INVALID%'",
)
def _resume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Advance checkpoints past verified batches and report where fetching should resume."""
    return extract.resume_run(LandingZone(spark, args.landing), args.run_id)


@_command(
    "compact",
    _LANDING_OPTION,
    _RUN_ID_OPTION,
    _MAX_ROWS_OPTION,
    fails_if="run_status = 'FAILED'",
)
def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Verify a run's batch files and compact them into files with a bounded row count."""
    return compact.compact_run(
        LandingZone(spark, args.landing), args.run_id, args.max_rows
    ).runs


@_command(
    "load",
    _LANDING_OPTION,
    _CATALOG_OPTION,
    _RUN_ID_OPTION,
    _PRIOR_TABLES_OPTION,
    fails_if="run_status = 'FAILED'",
)
def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a run into the raw table exactly once."""
    zone = LandingZone(spark, args.landing)
    catalog = _open_loaded_catalog(spark, args)
    return load.load_run(zone, catalog, args.run_id)


@_command(
    "refresh",
    *(_CATALOG_OPTION, _FULL_REFRESH_OPTION),
    (
        "--tables",
        {"help": "read the raw table from this folder instead of the catalog"},
    ),
    (
        "--exact",
        {"action": "store_true", "help": "take late loads and drop stale codes"},
    ),
)
def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the bronze, silver and gold layers from the raw table."""
    catalog = Catalog(spark, args.catalog)
    raw_df = (
        read_table(spark, args.tables, load.RAW_TABLE)
        if args.tables
        else catalog.read(load.RAW_TABLE)
    )
    Refresh(catalog, args.full_refresh, exact=args.exact).run(raw_df)
    return model_sizes(read_published_models(catalog))


@_command(
    "update",
    *(
        _TABLES_OPTION,
        _LANDING_OPTION,
        _CATALOG_OPTION,
        _OPTIONAL_RUN_ID_OPTION,
        _MAX_ROWS_OPTION,
        _FULL_REFRESH_OPTION,
    ),
    (
        "--require-complete",
        {"action": "store_true", "help": "stop if a state lacks pages"},
    ),
    fails_if="failed_states > 0",
)
def _update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract, compact, load, refresh and test; a restart resumes the unfinished run."""
    zone = LandingZone(spark, args.landing)
    catalog = _open_loaded_catalog(spark, args)
    update = RegistryUpdate(zone, catalog, args.run_id)
    merged_df = update.run(
        *_read_landing_tables(spark, args),
        full_refresh=args.full_refresh,
        max_rows=args.max_rows,
        require_complete=args.require_complete,
    )
    merge_actions = ("inserted", "updated", "kept")
    return sum_by_key(
        [],
        merged_df.selectExpr(
            *(
                f"int(lower(merge_action) = '{action}') AS {action}"
                for action in merge_actions
            )
        ),
        catalog.read(DATA_TESTS).selectExpr("int(status = 'fail') AS failed_tests"),
    ).selectExpr("*", f"{update.failed_states} AS failed_states")


@_command(
    "retry",
    _LANDING_OPTION,
    _CATALOG_OPTION,
    _RUN_ID_OPTION,
    *_PRIOR_ARTIFACT_OPTIONS,
    fails_if=HAS_FAILED,
)
def _retry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Complete an interrupted run from its checkpoints and files, without its API pages."""
    return retry(_read_prior_artifacts(spark, args), _open_loaded_catalog(spark, args))


@_command(
    "repair",
    _LANDING_OPTION,
    _CATALOG_OPTION,
    _OPTIONAL_RUN_ID_OPTION,
    *_PRIOR_ARTIFACT_OPTIONS,
    fails_if=IS_UNREPAIRED,
)
def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reload missing, partial or duplicated batches in the raw table from verified files."""
    return repair(_read_prior_artifacts(spark, args), _open_loaded_catalog(spark, args))


@_command("abandon", _LANDING_OPTION, _CATALOG_OPTION, _RUN_ID_OPTION)
def _abandon(spark: SparkSession, args: argparse.Namespace) -> None:
    """Abandon an unfinished update so that another run can start."""
    zone = LandingZone(spark, args.landing)
    catalog = Catalog(spark, args.catalog)
    RegistryUpdate(zone, catalog, args.run_id).close()


@_command(
    "stream",
    *(("job", {"choices": _STREAMS}), _TABLES_OPTION, _CATALOG_OPTION),
    ("--interval", {"help": "keep running, for example every '5 minutes'"}),
    (
        "--files-per-trigger",
        {"type": int, "help": "take a backlog in steps of this many files"},
    ),
)
def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates catalog tables as files arrive in an input table."""
    start_query, source_table, *static_tables = _STREAMS[args.job]
    input_dfs = [stream_table(spark, args.tables, source_table, args.files_per_trigger)]
    input_dfs += [read_table(spark, args.tables, name) for name in static_tables]
    start_query(
        *input_dfs, Catalog(spark, args.catalog), interval=args.interval
    ).awaitTermination()


@_command("test", _CATALOG_OPTION, fails_if="status = 'fail'")
def _test(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the declared data tests on the published models."""
    return run_tests(read_published_models(Catalog(spark, args.catalog)))


@_command(
    "search",
    *(_CATALOG_OPTION, *_FILTER_OPTIONS),
    ("--page", {"type": int, "default": 1}),
    ("--page-size", {"type": int, "default": DEFAULT_PAGE_SIZE}),
)
def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show one page of the enterprises that match the filters."""
    page_df = get_search_page(
        _open_star_schema(spark, args),
        _build_search_filters(args),
        args.page,
        args.page_size,
    )
    return page_df.orderBy("result_no")


@_command("export", ("file", {}), _CATALOG_OPTION, *_FILTER_OPTIONS)
def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the enterprises that match the filters to a single CSV file."""
    exported_df = export_search(
        _open_star_schema(spark, args), _build_search_filters(args), args.file
    )
    return exported_df.selectExpr("count(*) AS exported_rows")


@_command("enterprise", ("key", {}), _CATALOG_OPTION)
def _enterprise(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show one enterprise with its activities."""
    return get_enterprise_details(_open_star_schema(spark, args), args.key)


@_command("report", ("report", {"choices": _REPORTS}), _CATALOG_OPTION)
def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a report over the published star schema."""
    return _REPORTS[args.report](_open_star_schema(spark, args))


@_command("match", _CATALOG_OPTION)
def _match(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Group loaded registrations by business, fuzzy matching across names, scripts and addresses."""
    return fuzzy.match_suppliers(Catalog(spark, args.catalog).read(load.RAW_TABLE))


@_command(
    "trend",
    *(("trend", {"choices": _TREND_REPORTS}), _CATALOG_OPTION),
    ("--as-of", {"type": date.fromisoformat, "help": "default: today"}),
    ("--months-back", {"type": int, "default": 24}),
)
def _trend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show monthly registrations, their forecast, or a backtest of the forecast."""
    as_of = args.as_of or utc_now().date()
    return _TREND_REPORTS[args.trend](
        _open_star_schema(spark, args), as_of, args.months_back
    ).orderBy("period")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    command = _COMMANDS[args.command]
    try:
        result_df = command.handler(spark or build_session(), args)
    except RollbookError as error:
        print(f"rollbook: {error}", file=sys.stderr)
        return 2 if isinstance(error, InvalidRequest) else 1
    if result_df is None:
        return 0
    if command.fails_if:
        result_df = checkpoint(result_df)
    _write_result(result_df, args.output)
    return int(
        bool(command.fails_if) and not result_df.filter(command.fails_if).isEmpty()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, command in _COMMANDS.items():
        help_text = command.handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for flag, settings in command.options:
            subparser.add_argument(flag, **settings)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
    return parser


def _write_result(result_df: DataFrame, output_path: str | None) -> None:
    if output_path:
        result_df.write.parquet(output_path)
        return
    json_expr = "to_json(struct(*), map('ignoreNullFields', 'false'))"
    for (line,) in result_df.selectExpr(json_expr).toLocalIterator():
        print(line)


def _read_landing_tables(
    spark: SparkSession, args: argparse.Namespace
) -> list[DataFrame]:
    return [
        read_table(spark, args.tables, name)
        for name in ("api_responses", "known_states")
    ]


def _open_loaded_catalog(spark: SparkSession, args: argparse.Namespace) -> Catalog:
    catalog = Catalog(spark, args.catalog)
    if args.tables:
        load.bootstrap_catalog(catalog, args.tables)
    return catalog


def _read_prior_artifacts(
    spark: SparkSession, args: argparse.Namespace
) -> RunArtifacts:
    zone = LandingZone(spark, args.landing)
    if not args.store:
        return RunArtifacts.in_zone(zone, args.run_id)
    if not args.tables:
        raise InvalidRequest("--store needs the --tables that describe it")
    return RunArtifacts.in_tables(args.tables, args.store, zone, args.run_id)


def _open_star_schema(
    spark: SparkSession, args: argparse.Namespace
) -> PublishedStarSchema:
    return PublishedStarSchema(Catalog(spark, args.catalog))


def _build_search_filters(args: argparse.Namespace) -> SearchFilters:
    return SearchFilters(args.name, args.state, args.district, args.nic_code)
