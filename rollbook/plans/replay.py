"""Replay the raw table as a sequence of deliveries to simulate incremental refreshes.

``boundaries`` are ascending run ids: delivery 1 contains the runs below the first boundary,
delivery 2 the remaining runs below the second, and the last delivery contains the rest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.sources.scratch import checkpoint


def iter_delivery_snapshots(
    raw_df: DataFrame, boundaries: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield a cumulative snapshot of the raw table after each delivery."""
    for boundary in boundaries:
        yield raw_df.filter(F.col("run_id") < boundary)
    yield raw_df


def find_late_batches(raw_df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Find batches with rows at or below the watermark set by earlier deliveries.

    An incremental refresh skips these late-arriving rows; only a full refresh picks them up.
    """
    boundary_flags = [
        (F.col("run_id") >= boundary).cast("int") for boundary in boundaries
    ]
    loads_df = checkpoint(
        raw_df.groupBy("run_id", "batch_id", "ingested_at")
        .count()
        .withColumn("delivery", sum(boundary_flags, F.lit(1)))
    )
    preceding_window = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks_df = (
        loads_df.groupBy("delivery")
        .agg(F.max("ingested_at").alias("latest"))
        .select("delivery", F.max("latest").over(preceding_window).alias("watermark"))
    )
    late_filter = "FILTER (WHERE ingested_at <= watermark)"
    return (
        loads_df.join(F.broadcast(watermarks_df), "delivery")
        .groupBy("run_id", "batch_id", "delivery", "watermark")
        .agg(
            F.expr(f"sum(count) {late_filter} AS late_rows"),
            F.expr("sum(count) AS batch_rows"),
            F.expr(f"min(ingested_at) {late_filter} AS earliest_ingested_at"),
        )
        .filter("late_rows > 0")
    )
