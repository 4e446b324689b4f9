"""SparkSession setup, configuration and execution helpers."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_GROUP_ROWS_CONF = "spark.rollbook.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 200_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Performance and housekeeping settings only; none of them affect results.
_RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    _ARROW_BATCH_BYTES_CONF: "8m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("rollbook")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**_RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Set the recommended Arrow batch size on an externally created session, unless already set.

    Several copies of each batch are held outside the JVM heap, and batches of long strings reach
    Spark's default limit of 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(
            _ARROW_BATCH_BYTES_CONF, _RECOMMENDED_SETTINGS[_ARROW_BATCH_BYTES_CONF]
        )


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark settings for actions run inside the block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group assigned to a single task; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, str(_DEFAULT_MAX_GROUP_ROWS)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Overlapping the actions keeps executors from idling while one action's last tasks finish.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def force_evaluation(df: DataFrame) -> None:
    """Fully evaluate a DataFrame with a ``noop`` write, discarding the output."""
    df.write.format("noop").mode("append").save()


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
