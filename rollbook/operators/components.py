"""Connected components of a graph of any size and diameter.

Edges are rows of ``scope``, ``a`` and ``b``. A scope is a graph partition that no edge leaves,
such as a postal code. A scope that fits in one task is solved locally with union-find. Larger
ones are first reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020), which needs a logarithmic number of passes even on a long chain.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator
from itertools import chain, count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.crowds import SkewedKeys
from rollbook.operators.ordering import OrderedGroups
from rollbook.session import pickle_module_by_value
from rollbook.sources.scratch import write_scratch_table

_NODES_PER_BATCH = 10_000


def edges_by_shared_token(tokens: DataFrame) -> DataFrame:
    """Build edges between ``node`` values that share a ``token`` within a non-null ``scope``.

    Each node is linked to the smallest one, so a token shared by n nodes gives n - 1 edges, not n².
    """
    token_stats = tokens.groupBy("scope", "token").agg(
        F.min("node").alias("b"), F.count("*").alias("n")
    )
    shared_tokens = write_scratch_table(token_stats.filter("n > 1"))
    skewed_keys = SkewedKeys(shared_tokens, ["scope", "token"], "n")
    return skewed_keys.join(
        tokens.withColumnRenamed("node", "a"), shared_tokens.drop("n")
    ).filter("a <> b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each string ``node`` with its ``component``, identified by one of its member nodes.

    ``edges`` is read more than once.
    """
    return _components(edges.select("scope", "a", "b"), seeds=count())


def _components(edges: DataFrame, seeds: Iterator[int]) -> DataFrame:
    def label_by_contraction(large_scope_edges: DataFrame) -> DataFrame:
        leaders = write_scratch_table(_choose_leaders(large_scope_edges, next(seeds)))
        leader_components = _components(
            write_scratch_table(_contract_edges(large_scope_edges, leaders)), seeds
        )
        resolved_df = leaders.join(
            leader_components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        return write_scratch_table(
            resolved_df.selectExpr("node", "coalesce(component, leader) AS component")
        )

    return OrderedGroups(edges, ["scope"]).split(
        edges, _find_local_components, label_by_contraction
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader: whichever of it and its neighbours has the lowest seeded hash."""
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"least(struct(xxhash64({seed}, a), a AS leader), struct(xxhash64({seed}, b), b AS leader))"
        " AS first_end",
    )
    return endpoints.groupBy("node").agg(F.expr("min(first_end).leader AS leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .filter("leader_a <> leader_b")
        .selectExpr(
            "scope",
            "least(leader_a, leader_b) AS a",
            "greatest(leader_a, leader_b) AS b",
        )
        .distinct()
    )


def _find_local_components(edges: DataFrame) -> DataFrame:
    partitioned_edges = edges.repartition("scope").sortWithinPartitions("scope")
    return partitioned_edges.mapInArrow(
        _label_partition, "node string, component string"
    )


def _label_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = chain.from_iterable(
        zip(*(batch[name].to_pylist() for name in ("scope", "a", "b")), strict=True)
        for batch in batches
    )
    labels = chain.from_iterable(
        _union_find(scope_edges) for _, scope_edges in groupby(edges, itemgetter(0))
    )
    while chunk := list(islice(labels, _NODES_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk, strict=True))), ["node", "component"]
        )


def _union_find(edges: Iterable[tuple[Hashable, str, str]]) -> list[tuple[str, str]]:
    parents: dict[str, str] = {}

    def find_root(node: str) -> str:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for _, a, b in edges:
        parents[find_root(a)] = find_root(b)
    return [(node, find_root(node)) for node in parents]


pickle_module_by_value(__name__)
