"""Read interface to the star schema, backed by stored gold tables or computed from raw rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.models import gold, silver
from rollbook.sources.catalog import Catalog
from rollbook.sources.scratch import checkpoint


class EnterpriseCounts(NamedTuple):
    """Enterprise counts per group, in total and by industry, plus the industry dimension."""

    totals: DataFrame
    by_industry: DataFrame
    industries: DataFrame


class StarSchema(Protocol):
    """Read interface for search and analytics. Callers specify the enterprise columns they need."""

    def enterprises(self, *columns: str) -> DataFrame:
        """Return one row per enterprise."""

    def activities(self, *columns: str) -> DataFrame:
        """Return one row per enterprise and industry, with ``nic_code`` and ``nic_description``."""

    def profiles(self, *columns: str) -> DataFrame:
        """Return one row per enterprise, with its industries in the sorted array ``activities``."""

    def geography(self) -> DataFrame:
        """Return the geography dimension."""

    def industries(self) -> DataFrame:
        """Return the industry dimension."""

    def industry_sizes(self, *columns: str) -> DataFrame:
        """Count ``enterprises`` by ``columns`` and industry, including the industry description."""

    def census(self, *columns: str) -> EnterpriseCounts:
        """Return total and per-industry counts by ``columns``, for queries that need both."""

    def load_times(self) -> DataFrame:
        """Return the ``ingested_at`` column of the registration facts."""

    def reusable(self, df: DataFrame) -> DataFrame:
        """Return a DataFrame selected from this schema in a form that is cheap to reread."""


class PublishedStarSchema:
    """Star schema backed by a catalog's gold tables, suited to many queries after one refresh."""

    def __init__(self, catalog: Catalog):
        self._catalog = catalog

    def enterprises(self, *columns: str) -> DataFrame:
        return self._catalog.read("dim_enterprise").select(*columns)

    def activities(self, *columns: str) -> DataFrame:
        activities_df = self._catalog.read("bridge_enterprise_activity")
        if set(columns) - {"enterprise_key"}:
            activities_df = activities_df.join(
                self._catalog.read("dim_enterprise"), "enterprise_key"
            )
        return activities_df.select(*columns, "nic_code", "nic_description")

    def profiles(self, *columns: str) -> DataFrame:
        sorted_activities = F.sort_array(
            F.collect_list(F.struct("nic_code", "nic_description"))
        )
        activities_df = self.activities("enterprise_key")
        activity_lists = activities_df.groupBy("enterprise_key").agg(
            sorted_activities.alias("list")
        )
        joined_df = self._catalog.read("dim_enterprise").join(
            activity_lists, "enterprise_key", "left"
        )
        return joined_df.select(
            *columns, F.coalesce("list", F.array()).alias("activities")
        )

    def geography(self) -> DataFrame:
        return self._catalog.read("dim_geography")

    def industries(self) -> DataFrame:
        return self._catalog.read("dim_nic_code")

    def industry_sizes(self, *columns: str) -> DataFrame:
        return _with_industry_descriptions(
            _count_by_industry(self.activities(*columns), columns), self.industries()
        )

    def census(self, *columns: str) -> EnterpriseCounts:
        totals = (
            self.enterprises(*columns)
            .groupBy(*columns)
            .agg(F.count("*").alias("enterprises"))
        )
        return EnterpriseCounts(
            totals, self.industry_sizes(*columns), self.industries()
        )

    def load_times(self) -> DataFrame:
        return self._catalog.read("fct_registrations").select("ingested_at")

    def reusable(self, df: DataFrame) -> DataFrame:
        return df


class LiveStarSchema:
    """Star schema computed on demand from raw rows, matching what a full refresh would publish."""

    def __init__(self, raw_df: DataFrame):
        self._raw = raw_df

    def enterprises(self, *columns: str) -> DataFrame:
        return silver.enterprises_from_raw(self._raw, columns)

    def activities(self, *columns: str) -> DataFrame:
        return silver.flatten_activities(self.enterprises(*columns, "activities"))

    def profiles(self, *columns: str) -> DataFrame:
        return silver.with_activity_list(self.enterprises(*columns, "activities"))

    def geography(self) -> DataFrame:
        return gold.dim_geography(self.enterprises(*gold.GEOGRAPHY_COLUMNS))

    def industries(self) -> DataFrame:
        return gold.dim_nic_code(self.activities())

    def industry_sizes(self, *columns: str) -> DataFrame:
        if columns:
            return self.census(*columns).by_industry
        return _count_by_industry(self.activities(), columns)

    def census(self, *columns: str) -> EnterpriseCounts:
        # Append a null activity to every enterprise so the same aggregation also yields the totals.
        explode_expr = F.expr("inline(array_append(activities, NULL))")
        exploded_df = self.profiles(*columns).select(*columns, explode_expr)
        counts = checkpoint(_count_by_industry(exploded_df, columns))
        industry_counts = counts.filter("nic_code IS NOT NULL")
        totals = counts.filter("nic_code IS NULL").select(*columns, "enterprises")
        industries = gold.dim_nic_code(industry_counts)
        return EnterpriseCounts(
            totals, _with_industry_descriptions(industry_counts, industries), industries
        )

    def load_times(self) -> DataFrame:
        return self.enterprises("ingested_at")

    def reusable(self, df: DataFrame) -> DataFrame:
        return checkpoint(df)


def _count_by_industry(activities: DataFrame, columns: Sequence[str]) -> DataFrame:
    return activities.groupBy("nic_code", *columns).agg(
        F.count("*").alias("enterprises"),
        F.min("nic_description").alias("nic_description"),
    )


def _with_industry_descriptions(counts: DataFrame, industries: DataFrame) -> DataFrame:
    return counts.drop("nic_description").join(industries.drop("nic_key"), "nic_code")
