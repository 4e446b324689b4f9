"""Tests that streaming results are independent of input order, batching and restarts."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollbook.models import silver
from rollbook.plans.refresh import ENTERPRISES, Refresh
from rollbook.queries import streams
from rollbook.queries.expected import expected_sql
from rollbook.queries.workspace import open_catalog
from rollbook.sources.catalog import Catalog
from rollbook.streaming import enterprises, pages
from tests.support import (
    NOON,
    RUN_ID,
    STORE_URI,
    SimulatedCrash,
    make_arrow_table,
    to_multiset,
    batch_uri,
    connect_duckdb,
    query_expected_rows,
    make_df,
    manifest_line,
    make_raw_row,
    record,
    make_stored_file,
)


@pytest.fixture
def in_pieces(spark, tables, tmp_path, monkeypatch):
    """Return a runner that streams a shuffled table as three files, restarting for each file.

    The second run crashes right after publishing, so Spark replays that micro-batch.
    """
    original_publish = Catalog.publish

    def publish_then_crash(catalog, tables=None, **properties):
        original_publish(catalog, tables, **properties)
        if any(name.startswith("stream") for name in properties):
            raise SimulatedCrash

    def run_with_restarts(query, table_name):
        query_args = spark, str(tmp_path), str(tmp_path / "output")
        source_table = pq.read_table(f"{tables}/{table_name}.parquet")
        shuffled_indices = random.Random(1).sample(
            range(len(source_table)), len(source_table)
        )
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()
        assert query(*query_args).isEmpty()
        pq.write_table(
            source_table.take(shuffled_indices[0::3]), input_dir / "0.parquet"
        )
        query(*query_args)
        pq.write_table(
            source_table.take(shuffled_indices[1::3]), input_dir / "1.parquet"
        )
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Catalog, "publish", publish_then_crash)
            query(*query_args)
        pq.write_table(
            source_table.take(shuffled_indices[2::3]), input_dir / "2.parquet"
        )
        return query(*query_args), open_catalog(spark, query_args[-1])

    return run_with_restarts


def test_streamed_enterprises_match_full_rebuild_and_support_gold_refresh(
    in_pieces, tables
):
    actual_df, catalog = in_pieces(streams.stream_silver_upsert, "raw_records")
    assert to_multiset(actual_df) == query_expected_rows(
        connect_duckdb(tables), "stream_silver_upsert"
    )
    refresh = Refresh(catalog)
    refresh.update_activities()
    refresh.rebuild_gold()
    bridge_table = "bridge_enterprise_activity"
    assert to_multiset(catalog.read(bridge_table)) == query_expected_rows(
        connect_duckdb(tables), bridge_table
    )


def test_page_ingest_keeps_first_valid_response_per_page(in_pieces, tables):
    actual_df, catalog = in_pieces(streams.stream_page_ingest, "api_responses")
    assert to_multiset(actual_df) == query_expected_rows(
        connect_duckdb(tables), "stream_page_ingest"
    )
    assert to_multiset(pages.get_page_records(catalog)) == query_expected_rows(
        connect_duckdb(tables), "api_page_records"
    )


def test_batch_refresh_and_both_streams_upsert_into_same_enterprise_table(
    spark, tmp_path
):
    query_args = spark, str(tmp_path), str(tmp_path / "output")

    def write_input_file(table_name, rows):
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )

    def make_run_metadata(hours):
        return {"ingested_at": NOON + timedelta(hours=hours), "run_id": f"run {hours}"}

    # Ties between duplicates in a batch are broken by raw text, where "99.0" sorts after "100.0".
    initial_rows = [
        make_raw_row("TIE KEPT", pincode="99.0"),
        make_raw_row("TIE LOST", pincode="100.0"),
    ]
    streamed_rows = [
        make_raw_row("TIE KEPT", pincode="100.0"),
        make_raw_row("TIE LOST", pincode="99.0"),
    ]
    streamed_rows += [make_raw_row("AHEAD", pincode="5", **make_run_metadata(5))]
    incremental_rows = [
        make_raw_row("AHEAD", pincode="1", **make_run_metadata(1)),
        make_raw_row("BEHIND THE STREAM", **make_run_metadata(1)),
    ]
    batch_file = make_stored_file(
        batch_uri(2), [record("FILE KEPT", pincode="2"), record("FILE LOST")]
    )
    lineage = {"batch_id": f"{RUN_ID}_NORTH_2", "source_offset": 2}
    lineage["source_file"] = batch_uri(2).removeprefix(f"{STORE_URI}/")
    file_rows = [
        make_raw_row("FILE KEPT", pincode="2", **lineage),
        make_raw_row("FILE LOST", **lineage),
    ]
    conflicting_rows = [
        file_rows[0] | {"pincode": "10"},
        file_rows[1] | {"pincode": None},
    ]

    Refresh(open_catalog(spark, query_args[-1])).run(
        make_df(spark, "raw_records", initial_rows), ENTERPRISES
    )
    write_input_file("raw_records", streamed_rows)
    streams.stream_silver_upsert(*query_args)
    refresh_input_df = make_df(spark, "raw_records", initial_rows + incremental_rows)
    Refresh(open_catalog(spark, query_args[-1])).run(refresh_input_df, ENTERPRISES)
    write_input_file("manifest_lines", [manifest_line(1, 2, 2, batch_file)])
    write_input_file("stored_files", [batch_file])
    streams.stream_batch_file_load(*query_args)
    write_input_file("raw_records", conflicting_rows)
    actual_df = streams.stream_silver_upsert(*query_args)

    all_raw_df = make_df(
        spark,
        "raw_records",
        initial_rows + streamed_rows + incremental_rows + file_rows + conflicting_rows,
    )
    assert to_multiset(actual_df) == to_multiset(
        silver.enterprises_from_raw(all_raw_df, actual_df.columns)
    )
    pincodes = {row.pincode for row in actual_df.collect()}
    assert pincodes == {"000099", "000005", "403001", "000002", None}
