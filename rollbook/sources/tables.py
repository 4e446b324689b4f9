"""Batch and streaming readers for the input tables, stored as ``<name>.parquet`` in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook import schemas
from rollbook.sources.filesystem import Folder, escape_glob

# Unique key column for each table that stores one whole document per row.
_DOCUMENT_KEYS = {
    "api_responses": "response_id",
    "manifest_lines": "line_id",
    "stored_files": "file_uri",
}
# Minimum size of the file split that Spark assigns to a task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        escape_glob(table_path(folder, name))
    )


def read_documents(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of pages, lines or files, repartitioning it for parallel parsing if needed."""
    return repartition_if_small(
        read_table(spark, folder, name), folder, name, _DOCUMENT_KEYS[name]
    )


def repartition_if_small(
    table: DataFrame, folder: str, name: str, key: str
) -> DataFrame:
    """Repartition a table by ``key`` if it is too small to produce one input split per core.

    Documents compress well and are slow to parse. Larger tables are never shuffled.
    """
    spark = table.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if Folder(spark, folder).size(f"{name}.parquet") < parallelism * _MIN_SPLIT_BYTES:
        return table.repartition(parallelism, key)
    return table


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up rows from each new Parquet file."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The file stream source accepts a single file only when its path is a glob pattern.
    return reader.parquet(f"{escape_glob(str(folder))}/{{{name}.parquet}}")


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty DataFrame with the table's declared schema."""
    return create_empty_df(spark, StructType.fromDDL(schemas.TABLE_SCHEMAS[name]))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so it can prune downstream operators."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def filter_by_run(rows: DataFrame, run_id: str | None) -> DataFrame:
    """Filter rows by ``run_id``, or return all rows if it is ``None``."""
    return rows if run_id is None else rows.filter(F.col("run_id") == run_id)
