"""Run artifacts written by previous jobs: checkpoints, manifests and data files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.ingest import compaction, manifests
from rollbook.sources.landing import BATCH_FILE_GLOB, COMPACTED_FILE_GLOB, LandingZone
from rollbook.sources.layout import BUCKET_LAYOUT, StoreLayout
from rollbook.sources.tables import (
    create_empty_table,
    filter_by_run,
    read_documents,
    read_table,
)


@dataclass(frozen=True)
class RunArtifacts:
    """Artifacts of one run or all runs. A compaction in ``zone`` supersedes ``given_entries``."""

    zone: LandingZone
    run_id: str | None
    saves: DataFrame
    lines: DataFrame
    batch_files: DataFrame
    given_entries: DataFrame
    given_compacted_files: DataFrame
    store: str
    layout: StoreLayout

    @classmethod
    def in_tables(
        cls, input_dir: str, store_uri: str, zone: LandingZone, run_id: str | None
    ) -> RunArtifacts:
        """Read artifacts from input tables that describe the bucket at ``store_uri``."""
        spark = zone.spark
        checkpoint_saves = filter_by_run(
            read_table(spark, input_dir, "checkpoint_saves"), run_id
        )
        manifest_lines = filter_by_run(
            read_documents(spark, input_dir, "manifest_lines"), run_id
        )
        files = read_documents(spark, input_dir, "stored_files")
        entries = filter_by_run(
            read_table(spark, input_dir, "compaction_entries"), run_id
        )
        return cls(
            zone,
            run_id,
            checkpoint_saves,
            manifest_lines,
            files,
            entries,
            files,
            store_uri,
            BUCKET_LAYOUT,
        )

    @classmethod
    def in_zone(cls, zone: LandingZone, run_id: str | None) -> RunArtifacts:
        """Read artifacts from the landing zone only."""
        checkpoint_saves = zone.checkpoint_saves(run_id)
        manifest_lines = zone.manifest_lines(run_id)
        files = zone.stored_files(run_id, BATCH_FILE_GLOB)
        empty_tables = (
            create_empty_table(zone.spark, name)
            for name in ("compaction_entries", "stored_files")
        )
        return cls(
            zone,
            run_id,
            checkpoint_saves,
            manifest_lines,
            files,
            *empty_tables,
            zone.folder.uri,
            zone.layout,
        )

    def batches(self) -> DataFrame:
        """Return the batches listed in the extraction manifests."""
        return manifests.batches(self.lines, self.layout)

    def compacted_files(self) -> DataFrame:
        """Return the input files and current landing zone files that ``entries`` may reference."""
        zone_files = self.zone.stored_files(self.run_id, COMPACTED_FILE_GLOB)
        return self.given_compacted_files.unionByName(zone_files)

    def entries(self) -> DataFrame:
        """Return each run's current compaction entries with their validation results."""
        zone_entries = self.zone.compaction_entries(self.run_id)
        # Use negative IDs for landing zone entries to avoid collisions with the input entries.
        zone_entries = zone_entries.withColumn("entry_id", -1 - F.col("entry_id"))
        input_entries = self.given_entries.join(
            zone_entries.select("run_id").distinct(), "run_id", "anti"
        )
        return compaction.validate_entries(input_entries, self.layout).unionByName(
            compaction.validate_entries(
                zone_entries, self.zone.layout, sources=self.layout
            )
        )
