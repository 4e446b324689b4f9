"""An exactly-once streaming sink for catalog tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.session import force_evaluation
from rollbook.sources.catalog import Catalog, Table

UpdateFn = Callable[[DataFrame], Mapping[str, Table]]


def start(
    stream: DataFrame,
    catalog: Catalog,
    name: str,
    update_fn: UpdateFn,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes the table versions ``update_fn`` stages for each micro-batch.

    The batch ID is published with the tables, so batches replayed after a restart are skipped.
    The checkpoint is stored in the catalog's folder under ``name``. The query processes available
    data and stops, or keeps running if given a trigger ``interval`` such as ``"5 minutes"``.
    """
    last_batch_property = f"stream {name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > catalog.properties.get(last_batch_property, -1):
            catalog.publish(update_fn(batch), **{last_batch_property: batch_id})
        else:
            # Stateful operators only commit their state once the batch has been read.
            force_evaluation(batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{catalog.folder.uri}/streams/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def start_upserts(
    changes: DataFrame,
    catalog: Catalog,
    table: str,
    keys: Sequence[str],
    interval: str | None,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation by upserting changed rows."""

    def stage_updates(batch: DataFrame) -> dict[str, Table]:
        return {table: catalog.upserted(table, catalog.stage(table, batch), keys)}

    catalog.declare(table, changes.schema)
    return start(changes, catalog, table, stage_updates, interval)


def stage_merge(
    catalog: Catalog,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> Table:
    """Merge ``rows``, which are unique on ``keys``, with matching stored rows and stage the result."""
    staged = catalog.stage(table, rows)
    if catalog.is_new(table):
        return staged
    incoming = staged.read(catalog.spark)
    existing = catalog.read(table).join(incoming.select(*keys), list(keys), "semi")
    return catalog.stage(table, merge_fn(existing, incoming).select(*rows.columns))
