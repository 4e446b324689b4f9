"""Traversal of forward pointer chains, where each step depends on the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.ordering import OrderedGroups
from rollbook.sources.scratch import write_scratch_table

# Appending to an array copies it, so the path is built in chunks of this many links.
_FOLD_CHUNK_SIZE = 500
_EMPTY_PATH_SQL = "CAST(array() AS array<bigint>)"
_FOLD_SQL = f"""
    aggregate(
        sequence(1, size(links), {_FOLD_CHUNK_SIZE}),
        named_struct('target', links[0].position, 'path', {_EMPTY_PATH_SQL}),
        (walk, start) -> aggregate(
            slice(links, start, {_FOLD_CHUNK_SIZE}),
            named_struct('target', walk.target, 'path', {_EMPTY_PATH_SQL}),
            (leg, link) -> if(
                link.position >= leg.target,
                named_struct('target', link.target, 'path', array_append(leg.path, link.position)),
                leg),
            leg -> named_struct('target', leg.target, 'path', concat(walk.path, leg.path))),
        walk -> walk.path)
"""


def follow_chains(links: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Traverse each group's chain and return the keys and ``position`` of the visited links.

    A link has non-null keys, a bigint ``position`` that is unique in its group, and a greater
    ``target``. The chain starts at the group's first link and goes from each link to the first
    one at or after its target. It ends at a null target or when no such link is left.
    """
    return groups.split(
        links.select(*groups.keys, "position", "target"),
        ordinary=lambda df: _follow_by_folding(df, groups.keys),
        large=lambda df: _follow_by_pointer_jumping(df, groups),
    )


def _follow_by_folding(links: DataFrame, keys: list[str]) -> DataFrame:
    sorted_links = F.sort_array(F.collect_list(F.struct("position", "target")))
    grouped_df = links.groupBy(*keys).agg(sorted_links.alias("links"))
    return grouped_df.select(*keys, F.explode(F.expr(_FOLD_SQL)).alias("position"))


def _follow_by_pointer_jumping(links: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Traverse chains by pointer jumping, doubling the visited prefix and jump length each pass."""
    keys = groups.keys
    link_keys = [*keys, "position"]
    visited = write_scratch_table(
        links.groupBy(*keys).agg(F.min("position").alias("position"))
    )
    jumps = write_scratch_table(_find_successors(links, groups))
    while True:
        newly_visited = write_scratch_table(
            visited.join(jumps, link_keys).selectExpr(*keys, "landing AS position")
        )
        if newly_visited.isEmpty():
            return visited
        visited = visited.union(newly_visited)
        next_jumps = jumps.selectExpr(*keys, "position AS landing", "landing AS beyond")
        doubled_jumps = jumps.join(next_jumps, [*keys, "landing"])
        jumps = write_scratch_table(
            doubled_jumps.selectExpr(*link_keys, "beyond AS landing")
        )


def _find_successors(links: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Return each link that has a successor, with the successor's position as ``landing``."""
    keys = groups.keys
    positions = links.selectExpr(
        *keys, "position AS point", "CAST(NULL AS bigint) AS position"
    )
    targets = links.filter("target IS NOT NULL").selectExpr(
        *keys, "target AS point", "position"
    )
    order_by = [F.desc("point"), F.asc_nulls_first("position")]
    candidate_position = F.expr("if(position IS NULL, point, NULL)")
    return (
        groups.last_before(
            positions.union(targets), order_by, candidate_position, "landing"
        )
        .filter("position IS NOT NULL AND landing IS NOT NULL")
        .select(*keys, "position", "landing")
    )
