"""The landing zone: read extraction and compaction output files as tables.

::

    <root>/<prefix>run_id=<run>/state=<state>/batches/batch_<offset>.csv
                                                      compacted_<number>_<sha256>.csv
    <root>/runs/run_id=<run>/manifest/<generation>-<part>.jsonl
                             compaction/<generation>/<part>.jsonl
                             checkpoints/state=<state>.json
                             refused_responses/state=<state>-<block>.jsonl
                             run_summary.json, compaction_summary.json
    <root>/runs/finished_compactions/<generation>

Each manifest is a folder of part files so that tasks can write and read it in parallel.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.rules import ColumnOrName
from rollbook.functions.times import to_utc, utc_now
from rollbook.operators.ordering import with_increasing_id
from rollbook.schemas import LISTED_BATCHES_TYPE
from rollbook.session import force_evaluation
from rollbook.sources.filesystem import Folder, escape_glob
from rollbook.sources.layout import (
    DEFAULT_PREFIX,
    StoreLayout,
    extract_partition_value,
    encode_path_segment,
    encode_path_segment_str,
)
from rollbook.sources.named_files import write_files
from rollbook.sources.scratch import write_scratch_table
from rollbook.sources.tables import create_empty_table

PAGE_LIMIT = 10_000
BATCH_FILE_GLOB = "batch_*.csv"
COMPACTED_FILE_GLOB = "compacted_*.csv"
RUN_SUMMARY_FILE = "run_summary.json"
COMPACTION_SUMMARY_FILE = "compaction_summary.json"

# Schema of one compaction manifest line.
_COMPACTION_LINE_SCHEMA = (
    "record_type string, run_id string, state string, batch_file string, checksum string,"
    " record_count bigint, batches array<struct<batch_id: string, offset: bigint,"
    " record_count: bigint, checksum: string, source_file: string, source_uri: string>>"
)
_RUN_SUMMARY_SCHEMA = (
    "run_id string, started_at string, completed_at string, requested_states bigint,"
    " completed_states bigint, failed_states bigint, expected_records bigint,"
    " actual_records bigint, reconciliation_status string, run_status string,"
    " failures array<map<string, string>>"
)
_REJECTIONS_PER_FILE = 100_000


def read_files(
    spark: SparkSession, folders: Sequence[str], file_glob: str = "*"
) -> DataFrame:
    """Recursively read the files matching ``file_glob``, using the ``stored_files`` schema."""
    if not folders:
        return create_empty_table(spark, "stored_files")
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=file_glob
    )
    return reader.load([escape_glob(folder) for folder in folders]).select(
        F.col("path").alias("file_uri"),
        to_utc("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("file_text"),
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines from files under ``run_id=`` folders, using the ``manifest_lines`` schema.

    Line IDs increase by file path, then by position within the file.
    """
    if not paths:
        return create_empty_table(spark, "manifest_lines")
    lines = spark.read.text(
        [escape_glob(path) for path in paths], recursiveFileLookup=True
    )
    lines_with_position = lines.selectExpr(
        "value AS line_text",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS read_order",
    )
    lines_with_id = with_increasing_id(
        lines_with_position, ["file_path", "file_block_start", "read_order"], "line_id"
    )
    file_uri = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    run_id = F.url_decode(extract_partition_value(file_uri, "run_id"))
    return lines_with_id.select("line_id", run_id.alias("run_id"), "line_text")


def read_page_files(
    spark: SparkSession, folder: str, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Read response bodies from ``<folder>/run_id=<run>/state=<state>/offset=<n>/*.json``.

    The result has the ``api_responses`` schema, with IDs ordered by file modification time.
    """
    files = read_files(spark, [folder], "*.json")
    file_metadata = files.select("file_uri", "modified_at")
    response_ids = with_increasing_id(
        file_metadata, ["modified_at", "file_uri"], "response_id"
    )
    return files.join(
        write_scratch_table(response_ids.drop("modified_at")), "file_uri"
    ).select(
        "response_id",
        extract_partition_value("file_uri", "run_id").alias("run_id"),
        extract_partition_value("file_uri", "state").alias("source_state"),
        extract_partition_value("file_uri", "offset")
        .cast("bigint")
        .alias("page_offset"),
        F.lit(page_limit).alias("page_limit"),
        F.lit(1).alias("attempt"),
        F.lit(200).alias("http_status"),
        F.col("modified_at").alias("fetched_at"),
        F.col("file_text").alias("body_text"),
    )


class LandingZone:
    """A landing zone on any shared file system. Readers load all runs unless given a ``run_id``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.layout = StoreLayout(prefix, self.folder.uri)

    def stored_files(
        self, run_id: str | None = None, file_glob: str = "*"
    ) -> DataFrame:
        """Read the batch and compacted files."""
        return read_files(
            self.spark, self._find(self.layout.prefix + _run_glob(run_id)), file_glob
        )

    def manifest_lines(self, run_id: str | None = None) -> DataFrame:
        """Read the extraction manifests."""
        return read_lines(self.spark, self._find(f"runs/{_run_glob(run_id)}/manifest"))

    def compaction_entries(self, run_id: str | None = None) -> DataFrame:
        """Read the latest fully written compaction manifest for each run."""
        committed_generations = {
            path.rpartition("/")[2]
            for path in self._find("runs/finished_compactions/*")
        }
        latest_by_run = {}
        for path in self._find(f"runs/{_run_glob(run_id)}/compaction/*"):
            run_folder, _, generation = path.rpartition("/")
            if generation in committed_generations:
                latest_by_run[run_folder] = path
        lines = read_lines(self.spark, list(latest_by_run.values()))
        entries = lines.select(
            "*", F.from_json("line_text", _COMPACTION_LINE_SCHEMA).alias("entry")
        )
        return entries.selectExpr(
            "line_id AS entry_id",
            "run_id",
            "entry.record_type",
            "entry.state AS source_state",
            "entry.batch_file",
            "entry.checksum",
            "entry.record_count",
            f"CAST(entry.batches AS {LISTED_BATCHES_TYPE}) AS batches",
        )

    def checkpoint_saves(self, run_id: str | None = None) -> DataFrame:
        """Read the current checkpoint files, using the ``checkpoint_saves`` schema."""
        files = read_files(
            self.spark, self._find(f"runs/{_run_glob(run_id)}/checkpoints")
        )
        state = F.regexp_extract("file_uri", r"/state=([^/]*)\.json\z", 1)
        return files.select(
            F.lit(1).cast("bigint").alias("save_id"),
            F.url_decode(extract_partition_value("file_uri", "run_id")).alias("run_id"),
            F.url_decode(state).alias("source_state"),
            F.col("file_text").alias("body_text"),
        )

    def run_summaries(self, run_id: str | None = None) -> DataFrame:
        """Read the extraction run summaries."""
        paths = self._find(f"runs/{_run_glob(run_id)}/{RUN_SUMMARY_FILE}")
        return self.spark.read.schema(_RUN_SUMMARY_SCHEMA).json(
            [escape_glob(path) for path in paths]
        )

    def append_manifest(
        self, rows: DataFrame, line: Column, order_by: Sequence[str]
    ) -> None:
        """Append one JSON ``line`` per row to the manifest for its ``run_id``."""
        name = F.format_string(
            f"manifest/{_new_generation_id()}-%06d.jsonl", F.spark_partition_id()
        )
        self._write(rows, name, line, order_by)

    def replace_compaction_manifest(self, entries: DataFrame) -> None:
        """Replace each run's compaction manifest with its given ``compaction_entries`` rows."""
        entry_struct = F.struct(
            *("record_type", "run_id", "source_state", "batch_file"),
            *("checksum", "record_count", "batches"),
        )
        line = F.to_json(entry_struct.cast(StructType.fromDDL(_COMPACTION_LINE_SCHEMA)))
        generation = _new_generation_id()
        name = F.format_string(
            f"compaction/{generation}/%06d.jsonl", F.spark_partition_id()
        )
        self._write(entries, name, line, ["source_state", "batch_file"])
        self.folder.create_text(f"runs/finished_compactions/{generation}", "")

    def save_checkpoints(self, rows: DataFrame, body: Column) -> None:
        """Overwrite the checkpoint for each row's ``run_id`` and ``source_state``."""
        name = F.format_string(
            "checkpoints/state=%s.json", encode_path_segment("source_state")
        )
        self._write(rows, name, body)

    def save_summaries(self, rows: DataFrame, name: str, body: Column) -> None:
        """Overwrite the summary file ``name`` for each row's ``run_id``."""
        self._write(rows, F.lit(name), body)

    def save_refusals(self, responses: DataFrame) -> None:
        """Write rejected responses as JSON lines; paths depend only on run, state and ``response_id``."""
        block = F.expr(f"response_id div {_REJECTIONS_PER_FILE}")
        state = encode_path_segment("source_state")
        name = F.format_string("refused_responses/state=%s-%06d.jsonl", state, block)
        line = F.to_json(F.struct(*responses.columns))
        self._write(responses.repartition("run_id", name), name, line, ["response_id"])

    def _find(self, pattern: str) -> list[str]:
        return [f"{self.folder.uri}/{path}" for path in self.folder.glob(pattern)]

    def _write(
        self,
        rows: DataFrame,
        name: Column,
        line: Column,
        order_by: Sequence[ColumnOrName] = (),
    ) -> None:
        path = F.concat(
            F.lit("runs/run_id="), encode_path_segment("run_id"), F.lit("/"), name
        )
        chunks = rows.withColumns({"path": path, "text": F.concat(line, F.lit("\n"))})
        force_evaluation(
            write_files(chunks.sortWithinPartitions("path", *order_by), self.folder.uri)
        )


def _run_glob(run_id: str | None) -> str:
    return "run_id=" + (
        "*" if run_id is None else escape_glob(encode_path_segment_str(run_id))
    )


def _new_generation_id() -> str:
    """Return a unique ID for a write that sorts after the IDs of earlier writes."""
    return f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
