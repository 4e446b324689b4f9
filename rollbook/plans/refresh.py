"""Warehouse refresh: merge raw rows into bronze and silver, then rebuild gold.

Each model reads its watermark from its own table and is published independently, so the next
refresh picks up any work that an interrupted refresh left unfinished.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.times import timestamp_literal, utc_now
from rollbook.models import bronze, gold, silver
from rollbook.operators.merge import (
    high_watermark,
    merge_rows_by_locator,
    merge_rows,
    filter_after_watermark,
    align_to_schema,
    filter_to_range,
    anti_join_by_locator,
)
from rollbook.operators.places import ROW_LOCATOR
from rollbook.operators.tallies import sum_by_key, union_all
from rollbook.session import run_concurrently
from rollbook.sources.catalog import Catalog, Table
from rollbook.sources.scratch import checkpoint, write_scratch_table

BRONZE = "bronze_records"
ENTERPRISES = "silver_enterprises"
ACTIVITIES = "silver_activities"
# Catalog property set when raw rows are deleted, which an incremental merge cannot propagate.
NEEDS_REBUILD = "needs_rebuild"

# Models in dependency order, mapped to their expected unique key columns.
MODEL_KEYS = {
    BRONZE: bronze.KEY,
    ENTERPRISES: ("enterprise_key",),
    ACTIVITIES: ("activity_key",),
    "dim_enterprise": ("enterprise_key",),
    "dim_geography": ("geo_key",),
    "dim_nic_code": ("nic_key",),
    "fct_registrations": ("registration_key",),
    "bridge_enterprise_activity": ("enterprise_key", "nic_code"),
}


def last_refresh_no(catalog: Catalog) -> int:
    """Return the number of the most recently started refresh, or 0 if there is none."""
    return catalog.properties.get("refresh_no", 0)


class Refresh:
    """A single refresh of a catalog's models; ``full`` rebuilds them from scratch.

    Bronze and silver rows get two audit columns: the load time and ``refresh_no``, a per-catalog
    sequence number that, unlike a timestamp, is strictly increasing. Creating an instance
    reserves the next number.

    The default incremental merge drifts from a full rebuild: it misses late-arriving rows behind
    the watermark and retains industry codes that an enterprise no longer lists. ``exact`` mode
    avoids both.
    """

    def __init__(
        self,
        catalog: Catalog,
        full: bool = False,
        *,
        loaded_at: datetime | None = None,
        exact: bool = False,
    ):
        self.catalog = catalog
        self.full = full or catalog.properties.get(NEEDS_REBUILD, False)
        self.loaded_at = loaded_at or utc_now()
        self.exact = exact
        self.number = last_refresh_no(catalog) + 1
        catalog.publish(refresh_no=self.number)

    def run(self, raw_df: DataFrame, through: str | None = None) -> None:
        """Refresh all models from raw, or stop after the bronze or silver model ``through``."""
        steps = {
            BRONZE: lambda: self.update_bronze(raw_df),
            ENTERPRISES: self.update_enterprises,
            ACTIVITIES: self.update_activities,
        }
        for model, update in steps.items():
            update()
            if model == through:
                return
        self.rebuild_gold()
        if self.catalog.properties.get(NEEDS_REBUILD):
            self.catalog.publish(**{NEEDS_REBUILD: False})

    def update_bronze(self, raw_df: DataFrame) -> None:
        """Upsert raw rows after the bronze watermark, or all changed batches in exact mode."""
        watermark = self._watermark(BRONZE, "ingested_at")
        source_df = filter_after_watermark(raw_df, "ingested_at", watermark)
        merge_keys = bronze.KEY
        if self.exact and watermark is not None:
            source_df = self._changed_batches(raw_df, watermark)
            merge_keys = bronze.BATCH_KEY
        table = self.catalog.stage(
            BRONZE, self.stamped(bronze.build_records(source_df), "bronze_loaded_at")
        )
        if self._extends(BRONZE):
            staged_df = table.read(self.catalog.spark)
            if (
                staged_df.columns == self.catalog.read(BRONZE).columns
                and staged_df.isEmpty()
            ):
                return
            table = self.catalog.upserted(BRONZE, table, merge_keys)
        self.catalog.publish({BRONZE: table})

    def update_enterprises(self) -> None:
        """Merge the latest version of each enterprise from the new bronze rows into silver.

        The watermark is the bronze row's refresh number, which streaming writes never advance.
        Every run is a full snapshot of the register, so the table is rewritten with the merge
        result.
        """
        bronze_df = self.catalog.read(BRONZE, placed=True)
        bronze_df = bronze_df.withColumnRenamed("refresh_no", "bronze_refresh_no")
        watermark = self._watermark(ENTERPRISES, "bronze_refresh_no")
        bronze_df = filter_after_watermark(bronze_df, "bronze_refresh_no", watermark)
        if self._extends(ENTERPRISES) and bronze_df.isEmpty():
            return
        enterprises_df = self.stamped_enterprises(
            silver.enterprises(bronze_df, ["bronze_refresh_no", ROW_LOCATOR])
        )
        if self._extends(ENTERPRISES):
            enterprises_df = merge_enterprises(
                self.catalog.read(ENTERPRISES, placed=True), enterprises_df
            )
        self.catalog.replace(ENTERPRISES, enterprises_df.drop(ROW_LOCATOR))

    def update_activities(self) -> None:
        """Upsert the activity codes of enterprises written since the last activities update."""
        watermark = self._watermark(ACTIVITIES, "refresh_no")
        changed_df = filter_after_watermark(
            self.catalog.read(ENTERPRISES), "refresh_no", watermark
        )
        activities_df = silver.activities(
            changed_df, ["silver_loaded_at", "refresh_no"]
        )
        if self._extends(ACTIVITIES) and changed_df.isEmpty():
            return
        table = self.catalog.stage(ACTIVITIES, activities_df)
        if self._extends(ACTIVITIES):
            if self.exact:
                replaced_keys_df = changed_df.select("enterprise_key")
            else:
                replaced_keys_df = table.read(self.catalog.spark).select(
                    *MODEL_KEYS[ACTIVITIES]
                )
            unchanged_df = anti_join_by_locator(
                self.catalog.read(ACTIVITIES, placed=True), replaced_keys_df
            )
            unchanged_table = self.catalog.stage(
                ACTIVITIES, align_to_schema(unchanged_df, table.schema)
            )
            table = Table(table.schema, unchanged_table.parts + table.parts)
        self.catalog.publish({ACTIVITIES: table})

    def rebuild_gold(self) -> None:
        """Replace the five gold tables atomically so readers see a consistent star schema."""
        spark = self.catalog.spark
        stage = self.catalog.stage
        enterprises_df = self.catalog.read(ENTERPRISES)
        activities_df = self.catalog.read(ACTIVITIES)

        def stage_geography_and_facts() -> dict[str, Table]:
            geography_table = stage("dim_geography", gold.dim_geography(enterprises_df))
            facts_df = gold.fct_registrations(
                enterprises_df, geography_table.read(spark)
            )
            return {
                "dim_geography": geography_table,
                **stage_model("fct_registrations", facts_df),
            }

        def stage_model(name: str, df: DataFrame) -> dict[str, Table]:
            return {name: stage(name, df)}

        # Sorted files let filters on location or code skip most pages, and need no shuffle.
        sorted_enterprises_df = enterprises_df.sortWithinPartitions(
            "state_name", "district_name"
        )
        sorted_activities_df = activities_df.sortWithinPartitions("nic_code")
        independent_models = {
            "dim_enterprise": gold.dim_enterprise(sorted_enterprises_df),
            "dim_nic_code": gold.dim_nic_code(
                activities_df, None if self.exact else "refresh_no"
            ),
            "bridge_enterprise_activity": gold.bridge_enterprise_activity(
                sorted_activities_df
            ),
        }
        steps = [partial(stage_model, *model) for model in independent_models.items()]
        staged_tables = run_concurrently(spark, stage_geography_and_facts, *steps)
        self.catalog.publish(ChainMap(*staged_tables))

    def stamped(self, df: DataFrame, timestamp_column: str) -> DataFrame:
        """Add audit columns with this refresh's load time and number."""
        audit_columns = {
            timestamp_column: timestamp_literal(self.loaded_at),
            "refresh_no": F.lit(self.number),
        }
        return df.withColumns(audit_columns)

    def stamped_enterprises(self, df: DataFrame) -> DataFrame:
        """Add the audit columns shared by all enterprise writers, treating every row as new."""
        bronze_refresh_no = (
            F.col("bronze_refresh_no") if "bronze_refresh_no" in df.columns else None
        )
        df = df.withColumn("bronze_refresh_no", F.lit(bronze_refresh_no).cast("int"))
        with_audit_df = self.stamped(df, "silver_loaded_at")
        return with_audit_df.withColumn("first_refresh_no", F.lit(self.number))

    def _extends(self, model: str) -> bool:
        return not self.full and model in self.catalog

    def _watermark(self, model: str, column: str) -> Any:
        if (
            not self._extends(model)
            or column not in (stored := self.catalog.read(model)).columns
        ):
            return None
        return high_watermark(stored, column)

    def _changed_batches(self, raw_df: DataFrame, watermark: datetime) -> DataFrame:
        """Return all rows of batches that have rows after the watermark or late-arriving rows.

        Late rows are detected from per-batch row counts, which only requires lineage columns.
        """
        is_new = (F.col("ingested_at") > timestamp_literal(watermark)).cast("int")
        batch_counts_df = sum_by_key(
            bronze.BATCH_KEY,
            raw_df.select(
                *bronze.BATCH_KEY, is_new.alias("new"), (1 - is_new).alias("older")
            ),
            self.catalog.read(BRONZE).selectExpr(*bronze.BATCH_KEY, "1 AS merged"),
        )
        changed_df = write_scratch_table(
            batch_counts_df.filter("new > 0 OR older <> merged")
        )
        return filter_to_range(raw_df, "run_id", changed_df).join(
            changed_df, list(bronze.BATCH_KEY), "semi"
        )


def merge_enterprises(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return the latest version of each enterprise, preserving the stored ``first_refresh_no``.

    If both inputs have a ``ROW_LOCATOR`` column, it is used to select the rows from their files.
    """
    merge_args = MODEL_KEYS[ENTERPRISES], ["first_refresh_no"], silver.precedence_key
    if ROW_LOCATOR in stored.columns and ROW_LOCATOR in arrived.columns:
        return merge_rows_by_locator(
            stored, arrived, *merge_args, lead=silver.recency_key
        )
    return merge_rows(stored, arrived, *merge_args)


def read_published_models(catalog: Catalog) -> dict[str, DataFrame]:
    """Read the currently published version of all eight models."""
    return {model: catalog.read(model) for model in MODEL_KEYS}


def build_candidate_models(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Build the eight models as a full refresh would, so they can be tested before publishing."""
    now = timestamp_literal(utc_now())
    bronze_df, enterprises_df = run_concurrently(
        raw_df.sparkSession,
        lambda: bronze.build_records(raw_df).withColumn("bronze_loaded_at", now),
        lambda: checkpoint(
            silver.enterprises_from_raw(raw_df).withColumn("silver_loaded_at", now)
        ),
    )
    activities_df = checkpoint(silver.activities(enterprises_df, ["silver_loaded_at"]))
    geography_df = gold.dim_geography(enterprises_df)
    return {
        BRONZE: bronze_df,
        ENTERPRISES: enterprises_df,
        ACTIVITIES: activities_df,
        "dim_enterprise": gold.dim_enterprise(enterprises_df),
        "dim_geography": geography_df,
        "dim_nic_code": gold.dim_nic_code(activities_df),
        "fct_registrations": gold.fct_registrations(enterprises_df, geography_df),
        "bridge_enterprise_activity": gold.bridge_enterprise_activity(activities_df),
    }


def model_sizes(models: Mapping[str, DataFrame], count_keys: bool = False) -> DataFrame:
    """Return each model's ``row_count`` and, optionally, its distinct key count."""

    def count_model_rows(model: str, df: DataFrame) -> DataFrame:
        count_exprs = ["count(*) AS row_count"]
        if count_keys:
            # Keys are nearly unique, so partial aggregation before the shuffle only wastes memory.
            keys = MODEL_KEYS[model]
            df = df.repartition(*keys).groupBy(*keys).count()
            count_exprs = [
                "zeroifnull(sum(count)) AS row_count",
                "count(*) AS key_count",
            ]
        return df.selectExpr(f"'{model}' AS model", *count_exprs)

    return union_all(count_model_rows(model, df) for model, df in models.items())
