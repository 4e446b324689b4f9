"""Streaming ingestion of API pages that tolerates out-of-order and duplicate responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.ingest import pages
from rollbook.ingest.pages import PAGE_KEY
from rollbook.session import run_concurrently
from rollbook.sources.catalog import Catalog, Table
from rollbook.streaming.sink import stage_merge, start

PAGE_TALLIES = "page_tallies"
ACCEPTED_PAGES = "accepted_pages"


def ingest_pages(
    responses: DataFrame, catalog: Catalog, interval: str | None = None
) -> StreamingQuery:
    """Maintain each page's response counts and the records from its accepted response.

    If a valid response with a lower ID arrives later, its records replace the stored ones.
    """

    def upsert_accepted_pages(batch: DataFrame, page_counts: DataFrame) -> Table:
        accepted = batch.join(page_counts.select("first_good.*"), "response_id")
        staged = catalog.stage(ACCEPTED_PAGES, _to_storage_schema(accepted))
        return catalog.upserted(ACCEPTED_PAGES, staged, PAGE_KEY)

    def stage_updates(batch: DataFrame) -> dict[str, Table]:
        batch_counts = pages.summarize_pages(pages.validate_responses(batch))
        merged_counts = stage_merge(
            catalog, PAGE_TALLIES, batch_counts, PAGE_KEY, _merge_page_counts
        )
        counts_table, accepted_table = run_concurrently(
            catalog.spark,
            lambda: catalog.upserted(PAGE_TALLIES, merged_counts, PAGE_KEY),
            lambda: upsert_accepted_pages(batch, merged_counts.read(catalog.spark)),
        )
        return {PAGE_TALLIES: counts_table, ACCEPTED_PAGES: accepted_table}

    validated = pages.validate_responses(responses)
    catalog.declare(PAGE_TALLIES, pages.summarize_pages(validated).schema)
    catalog.declare(ACCEPTED_PAGES, _to_storage_schema(validated).schema)
    return start(responses, catalog, ACCEPTED_PAGES, stage_updates, interval)


def get_page_status(catalog: Catalog) -> DataFrame:
    """Return each page's response counts, with the accepted response's ID and record count."""
    return catalog.read(PAGE_TALLIES).select(
        *PAGE_KEY,
        "responses",
        "refused_responses",
        "first_good.response_id",
        "first_good.record_count",
        "last_fetched_at",
    )


def get_page_records(catalog: Catalog) -> DataFrame:
    """Return the records from all pages accepted so far."""
    return pages.explode_records(catalog.read(ACCEPTED_PAGES))


def _to_storage_schema(accepted: DataFrame) -> DataFrame:
    return pages.with_records(accepted).select(*PAGE_KEY, "response_id", "records")


def _merge_page_counts(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    page_counts = stored.unionByName(arrived)
    return page_counts.groupBy(*PAGE_KEY).agg(
        F.sum("responses").alias("responses"),
        F.sum("refused_responses").alias("refused_responses"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.min("first_good").alias("first_good"),
    )
