"""Materialize intermediate results in the cluster's shared folder to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import RollbookError
from rollbook.session import temporary_settings
from rollbook.sources.filesystem import Folder, escape_glob

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]

# Maps each shared folder used so far to this application's scratch folder inside it.
_scratch_folders: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``.

    The setting is optional only for local sessions, which fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RollbookError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/rollbook/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame that will be read in full more than once."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet files that are kept until the application ends.

    This costs more than ``checkpoint``, but later reads benefit from column pruning, and Spark
    has accurate size statistics when choosing between a broadcast and a shuffle join.
    """
    return _store(_get_scratch_folder(rows.sparkSession), rows)


@contextmanager
def scoped_scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``write_scratch_table`` whose tables are deleted on context exit.

    Shuffle files are cleaned up after each step, so a multi-step job needs disk space only for
    its largest step rather than for all steps combined.
    """
    scratch = Folder(spark, _get_scratch_folder(spark))
    with scratch.temporary("work") as folder, temporary_settings(
        spark, _SHUFFLE_CLEANUP_SETTINGS
    ):
        yield partial(_store, folder)


def _store(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def _get_scratch_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _scratch_folders:
        _scratch_folders[shared_folder] = Folder(
            spark, f"{shared_folder}/rollbook"
        ).create_temporary("scratch")
    return _scratch_folders[shared_folder]
