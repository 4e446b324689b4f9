"""Tests for the catalog, the named-file sink and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rollbook.errors import InvalidRequest, PublishConflict, RollbookError
from rollbook.sources import scratch
from rollbook.sources.catalog import Catalog
from rollbook.sources.landing import read_files
from rollbook.sources.named_files import CHECKSUM_PLACEHOLDER, write_files
from tests.support import (
    to_multiset,
    read_files_recursively,
    make_df,
    to_local_path,
    collect_as_dict,
    get_physical_plan,
    sha256,
)

PAIRS_SCHEMA = "id int, value string"
FILE_CHUNKS_SCHEMA = "path string, text string"


def reopen_catalog(catalog):
    return Catalog(catalog.spark, catalog.folder.uri)


def test_failed_replace_preserves_previous_version(spark, catalog):
    catalog.replace("t", make_df(spark, PAIRS_SCHEMA, [(1, "a")]))
    failing_df = spark.range(9).select(
        F.when(F.col("id") == 8, F.raise_error("no")).otherwise(1)
    )
    with pytest.raises(PySparkException):
        catalog.replace("t", failing_df.toDF("id"))
    assert to_multiset(reopen_catalog(catalog).read("t")) == to_multiset([(1, "a")])


def test_publish_is_atomic_and_readers_keep_their_snapshot(spark, catalog):
    snapshot_df = catalog.replace("a", make_df(spark, PAIRS_SCHEMA, [(1, "old")]))
    staged = {
        name: catalog.stage(name, make_df(spark, PAIRS_SCHEMA, [(2, name)]))
        for name in "ab"
    }
    with pytest.raises(InvalidRequest):
        reopen_catalog(catalog).read("b")
    catalog.publish({"a": catalog.appended("a", staged["a"]), "b": staged["b"]}, note=7)

    reopened_catalog = reopen_catalog(catalog)
    assert to_multiset(reopened_catalog.read("a")) == to_multiset(
        [(1, "old"), (2, "a")]
    )
    assert to_multiset(reopened_catalog.read("b")) == to_multiset([(2, "b")])
    assert reopened_catalog.properties == {"note": 7}
    assert to_multiset(snapshot_df) == to_multiset([(1, "old")])


def test_concurrent_writer_raises_publish_conflict(catalog):
    stale_catalog = reopen_catalog(catalog)
    catalog.publish(by="first")
    with pytest.raises(PublishConflict):
        stale_catalog.publish(by="second")


def test_upsert_rewrites_only_parts_with_matching_keys(spark, catalog):
    untouched_files = catalog.upsert(
        "t", make_df(spark, PAIRS_SCHEMA, [(1, "a")]), ["id"]
    ).inputFiles()
    catalog.upsert("t", make_df(spark, PAIRS_SCHEMA, [(2, "b"), (3, "c")]), ["id"])
    assert catalog.unused_parts() == []
    stored_df = catalog.upsert(
        "t", make_df(spark, PAIRS_SCHEMA, [(3, None), (4, "d")]), ["id"]
    )
    assert collect_as_dict(stored_df, "id", "value") == {
        1: "a",
        2: "b",
        3: None,
        4: "d",
    }
    assert set(untouched_files) < set(stored_df.inputFiles())
    assert len(catalog.unused_parts()) == 1


def count_rows_written(catalog):
    files = to_local_path(catalog.folder.uri).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_small_upserts_limit_write_amplification_and_directory_count(spark, catalog):
    def upsert_rows(ids, salt):
        expected.update(
            updates := {row_id: sha256(f"{salt}{row_id}") for row_id in ids}
        )
        return reopen_catalog(catalog).upsert(
            "t", make_df(spark, PAIRS_SCHEMA, updates.items()), ["id"]
        )

    expected = {row_id: sha256(str(row_id)) for row_id in range(20_000)}
    catalog.replace("t", make_df(spark, PAIRS_SCHEMA, expected.items()))
    upsert_rows([7], "one row")
    upsert_rows(range(0, 20_000, 100), "one percent")
    assert count_rows_written(catalog) == 20_000 + 1 + 200

    for step in range(50):
        stored_df = upsert_rows([step % 20, 30_000 + step], f"step {step}")
        assert len({Path(file).parent for file in stored_df.inputFiles()}) <= 10
    assert collect_as_dict(stored_df, "id", "value") == expected
    assert count_rows_written(catalog) < 21_500

    stored_df = upsert_rows(range(5, 20_000, 2), "half of the table")
    assert to_multiset(stored_df) == to_multiset(expected.items())


def test_large_patches_are_compacted_into_base_table(spark, catalog):
    def make_pairs_df(ids, salt):
        return make_df(
            spark, PAIRS_SCHEMA, [(row_id, sha256(f"{salt}{row_id}")) for row_id in ids]
        )

    catalog.replace("t", make_pairs_df(range(2_000), "old"))
    assert "LeftAnti" in get_physical_plan(
        catalog.upsert("t", make_pairs_df([0, 1], "patch"), ["id"])
    )
    stored_df = catalog.upsert("t", make_pairs_df(range(1, 1_000), "new"), ["id"])
    assert "LeftAnti" not in get_physical_plan(stored_df)
    expected_df = make_pairs_df([0], "patch").union(
        make_pairs_df(range(1, 1_000), "new")
    )
    expected_df = expected_df.union(make_pairs_df(range(1_000, 2_000), "old"))
    assert to_multiset(stored_df) == to_multiset(expected_df)


def test_large_insert_only_upsert_is_appended(spark, catalog, monkeypatch):
    monkeypatch.setattr("rollbook.sources.catalog._SMALL_PART_BYTES", 1)
    catalog.replace(
        "t",
        make_df(
            spark,
            PAIRS_SCHEMA,
            [(row_id, sha256(str(row_id))) for row_id in range(2_000)],
        ),
    )
    stored_df = catalog.upsert("t", make_df(spark, PAIRS_SCHEMA, [(-1, "new")]), ["id"])
    assert "LeftAnti" not in get_physical_plan(stored_df)
    assert stored_df.count() == count_rows_written(catalog) == 2_001


def test_many_small_appends_are_compacted(spark, catalog):
    for row_id in range(15):
        staged = catalog.stage("t", make_df(spark, PAIRS_SCHEMA, [(row_id, "")]))
        catalog.publish({"t": catalog.appended("t", staged)})
    assert to_multiset(catalog.read("t"), "id") == to_multiset(zip(range(15)))
    assert len({Path(file).parent for file in catalog.read("t").inputFiles()}) <= 6


def test_upsert_evolves_schema_without_restoring_dropped_values(spark, catalog):
    catalog.replace("t", make_df(spark, PAIRS_SCHEMA, [(1, "a")]))
    stored_df = catalog.upsert(
        "t", make_df(spark, "id int, size int", [(2, 20)]), ["id"]
    )
    assert (stored_df.columns, to_multiset(stored_df)) == (
        ["id", "size"],
        to_multiset([(1, None), (2, 20)]),
    )
    stored_df = catalog.upsert("t", make_df(spark, PAIRS_SCHEMA, [(3, "c")]), ["id"])
    assert to_multiset(stored_df) == to_multiset([(1, None), (2, None), (3, "c")])


def test_write_files_sets_file_name_header_and_checksum(spark, tmp_path):
    rows = [
        ("a b/x.csv", "b"),
        ("a b/x.csv", "c"),
        (f"y_{CHECKSUM_PLACEHOLDER}.gz", "é\r\n"),
    ]
    written_df = write_files(
        make_df(spark, FILE_CHUNKS_SCHEMA, rows).coalesce(1), str(tmp_path), header="a"
    )
    csv_checksum = "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    gzip_checksum = sha256("aé\r\n")
    uris = [f"file:{tmp_path}/a b/x.csv", f"file:{tmp_path}/y_{gzip_checksum}.gz"]
    assert collect_as_dict(written_df, "file_uri", "checksum") == dict(
        zip(uris, [csv_checksum, gzip_checksum], strict=True)
    )
    text_by_uri = collect_as_dict(
        read_files(spark, [str(tmp_path)]), "file_uri", "file_text"
    )
    assert text_by_uri == dict(zip(uris, ["abc", "aé\r\n"], strict=True))


def test_write_files_without_overwrite_compares_and_preserves_existing_files(
    spark, tmp_path
):
    (tmp_path / "same").write_text("new")
    (tmp_path / "other").write_text("old")
    chunks_df = make_df(
        spark,
        FILE_CHUNKS_SCHEMA,
        [(name, "new") for name in ("same", "other", "absent")],
    )
    written_df = write_files(chunks_df, str(tmp_path), overwrite=False)
    assert collect_as_dict(written_df, "path", "is_stored") == {
        "same": True,
        "other": False,
        "absent": True,
    }
    contents = {
        path.name: content
        for path, content in read_files_recursively(str(tmp_path)).items()
    }
    assert contents == {"same": b"new", "other": b"old", "absent": b"new"}


def test_write_files_is_idempotent_on_task_retry(spark, tmp_path):
    def fail_first_attempt(batches):
        write_results = list(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")
        yield from write_results

    chunks_df = spark.range(20).selectExpr(
        "string(id) AS path", "'text ' || id AS text"
    )
    written_df = write_files(chunks_df, str(tmp_path), overwrite=False)
    assert to_multiset(
        written_df.mapInArrow(fail_first_attempt, written_df.schema), "is_stored"
    ) == {(True,): 20}
    assert len(read_files_recursively(str(tmp_path))) == 20


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="leaves the folder"):
        write_files(
            make_df(spark, FILE_CHUNKS_SCHEMA, [("../x", "")]), str(tmp_path / "inner")
        ).count()


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_folder = to_local_path(scratch.get_shared_folder(spark))
    for uri in scratch.write_scratch_table(spark.range(3)).inputFiles():
        assert to_local_path(uri.replace("///", "/")).is_relative_to(shared_folder)


def test_scoped_scratch_tables_are_deleted_on_exit(spark):
    with scratch.scoped_scratch_tables(spark) as materialize:
        scoped_df = materialize(spark.range(3))
        scoped_files = scoped_df.inputFiles()
        result_df = scratch.write_scratch_table(scoped_df)
    assert not any(to_local_path(uri).exists() for uri in scoped_files)
    assert result_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RollbookError, match=scratch.CHECKPOINT_DIR_CONF):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
