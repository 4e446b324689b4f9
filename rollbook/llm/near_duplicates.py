"""Near-duplicate document clustering using MinHash LSH and odd sketches.

Documents with identical shingle sets collapse into one *node*. Nodes that share a band key form
candidate pairs, which are filtered by their odd sketches and then verified against the full texts.

A cluster of n near-duplicates has up to n^2 edges, but only n - 1 are needed to connect it, so the
search is iterative. In each pass, a node proposes only its nearest few neighbors outside its own
component. Nodes with no further candidates are finished; the rest retry with a larger quota until
no bucket has unfinished nodes in multiple components. Candidates over the quota are deferred,
never discarded.

To handle skew, sets, buckets and components are counted before being joined back, and hot keys are
split.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.errors import require_range
from rollbook.llm.arrays import to_list_array
from rollbook.llm.frames import document_key
from rollbook.llm.sketch_tiles import (
    CANDIDATE_PAIR_SCHEMA,
    TILE_KEY,
    generate_candidate_pairs,
)
from rollbook.llm.sketches import SKETCH_SCHEMA, Similarity
from rollbook.llm.texts import map_text_blocks
from rollbook.operators.components import connected_components
from rollbook.operators.crowds import SkewedKeys
from rollbook.operators.fan_out import join_documents
from rollbook.sources.scratch import (
    Materializer,
    write_scratch_table,
    scoped_scratch_tables,
)

_SHINGLE_SET_KEY = ["set_high", "set_low"]
_QUOTA_GROWTH = 16


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_nodes: int = 512,
) -> DataFrame:
    """Assign each input row to a near-duplicate group, using ``Similarity`` to define edges.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component), ``kept`` (true for the document with that id) and ``variant`` (a hash of the text).
    Ties on id are broken by the smallest ``variant``. Null ids sort last, and duplicate rows get
    identical results. Texts that are null or contain no words never match other documents.

    Buckets with more than ``block_nodes`` nodes are split into blocks and compared across tasks.
    """
    require_range("shingle_words", shingle_words, 1, 100)
    require_range("percent", percent, 50, 100)
    similarity = Similarity(shingle_words, percent)
    texts = documents.select("doc_id", F.xxhash64("text").alias("variant"), "text")
    with scoped_scratch_tables(documents.sparkSession) as store:
        sketches = store(
            texts.select(
                "doc_id",
                "variant",
                map_text_blocks(similarity.sketch, SKETCH_SCHEMA).alias("sketch"),
            )
            .select("doc_id", "variant", "sketch.*")
            .withColumn("row_no", F.monotonically_increasing_id())
        )
        shingle_sets = store(
            sketches.filter("n_shingles > 0")
            .groupBy(*_SHINGLE_SET_KEY)
            .agg(
                F.min("row_no").alias("node"),
                F.min(_representative_sort_key()).alias("senior"),
                F.count("*").alias("n_rows"),
            )
        )
        nodes = sketches.withColumnRenamed("row_no", "node").join(
            shingle_sets, "node", "semi"
        )
        components = _LinkSearch(
            nodes, texts, similarity, block_nodes, store
        ).components()
        return write_scratch_table(
            _assign_group_ids(sketches, shingle_sets, components, store)
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate documents, keeping one unmodified row per ``group_near_duplicates`` group.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    keys = document_key()
    groups = group_near_duplicates(documents, shingle_words, percent)
    kept_keys = groups.filter("kept").select(keys["doc"].alias("doc"), "variant")
    keyed_df = documents.select(
        F.struct("*").alias("row"), *(keys[key].alias(key) for key in keys)
    )
    return (
        keyed_df.join(kept_keys, list(keys), "semi")
        .dropDuplicates(list(keys))
        .select("row.*")
    )


class _LinkSearch:
    """Finds edges between nodes that share an LSH bucket, using their sketches and texts."""

    def __init__(
        self,
        nodes: DataFrame,
        texts: DataFrame,
        similarity: Similarity,
        block_nodes: int,
        store: Materializer,
    ):
        self._rule = similarity
        self._block_nodes = block_nodes
        self._store = store
        entries = nodes.select("node", F.explode("bands").alias("band"))
        shared_buckets = store(entries.groupBy("band").count().filter("count > 1"))
        self._entries = store(
            SkewedKeys(shared_buckets, ["band"], "count").join(entries, shared_buckets)
        )
        candidates = nodes.join(self._entries.select("node").distinct(), "node", "semi")
        join_condition = [
            candidates[key].eqNullSafe(texts[key]) for key in ("doc_id", "variant")
        ]
        self._nodes = store(
            candidates.join(texts, join_condition)
            .select(
                "node",
                "n_shingles",
                "odd_sketch",
                "set_parity",
                texts.text.cast("binary"),
            )
            .dropDuplicates(["node"])
        )

    def components(self) -> DataFrame:
        """Return the ``component`` of each ``node`` that has at least one edge."""
        members = self._entries.selectExpr(
            *("band", "node", "node AS component", "false AS is_major"),
            *("count AS n_minor", "0 AS n_major"),
        )
        quota = 1
        pairs, unfinished = self._propose(members, quota, across_blocks=False)
        edges = self._store(self._confirm(pairs))
        components = self._store(_find_connected_components(edges))
        unfinished = self._with_enough_shared(unfinished)
        while not (
            members := self._store(self._still_apart(unfinished, components))
        ).isEmpty():
            quota *= _QUOTA_GROWTH
            pairs, unfinished = self._propose(members, quota, across_blocks=True)
            if not (new_edges := self._store(self._confirm(pairs))).isEmpty():
                edges = edges.union(new_edges)
                components = self._store(_find_connected_components(edges))
        return components

    def _propose(
        self, members: DataFrame, quota: int, across_blocks: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Return the candidate pairs to verify and the nodes that may have more candidates.

        A bucket's largest component gets dedicated blocks, which are not compared with each other.
        The first pass only compares within blocks, avoiding an all-pairs comparison for any large
        cluster that it connects.
        """
        block_size = self._block_nodes
        with_blocks = members.selectExpr(
            "*",
            f"(n_minor + {block_size - 1}) DIV {block_size} AS minor_blocks",
            f"n_major DIV {block_size} AS major_blocks",
        ).selectExpr(
            "*",
            "if(is_major AND major_blocks > 0,"
            " minor_blocks + pmod(xxhash64(band, node), major_blocks),"
            " pmod(xxhash64(band, node), minor_blocks)) AS block",
        )
        other_blocks_sql = (
            "sequence(0, minor_blocks + if(block < minor_blocks, major_blocks, 0) - 1)"
        )
        tiled = (
            with_blocks.join(self._nodes.drop("text"), "node")
            .withColumn(
                "other",
                F.expr(f"explode({other_blocks_sql})" if across_blocks else "block"),
            )
            .selectExpr(
                "band",
                "least(block, other) AS low_block",
                "greatest(block, other) AS high_block",
                *(
                    "block",
                    "node",
                    "component",
                    "n_shingles",
                    "odd_sketch",
                    "set_parity",
                ),
            )
        )
        distance_window = Window.partitionBy("node", F.expr("partner > node")).orderBy(
            "distance", "partner"
        )
        # A total ordering keeps the candidate pairs deterministic across task retries.
        ranked = self._store(
            tiled.repartitionByRange(*TILE_KEY)
            .sortWithinPartitions(*TILE_KEY, "block", "node")
            .mapInArrow(
                partial(generate_candidate_pairs, self._rule, quota),
                CANDIDATE_PAIR_SCHEMA,
            )
            .groupBy("node", "partner", "distance")
            .agg(F.bool_or("has_more").alias("has_more"))
            .withColumn("choice", F.row_number().over(distance_window))
            .filter(F.col("choice") <= quota + 1)
        )
        unfinished = ranked.filter(f"has_more OR choice > {quota}").select("node")
        if not across_blocks:
            unfinished = unfinished.union(
                with_blocks.filter("minor_blocks > 1").select("node")
            )
        pairs = ranked.filter(F.col("choice") <= quota).selectExpr(
            "least(node, partner) AS a", "greatest(node, partner) AS b"
        )
        return pairs.distinct(), unfinished

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        is_similar = self._rule.holds

        @F.arrow_udf("boolean")
        def is_near_duplicate(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for left, right in batches:
                texts = zip(left, right, strict=True)
                yield pa.array(
                    [is_similar(a.as_py(), b.as_py()) for a, b in texts], pa.bool_()
                )

        texts = self._nodes.select("node", "text")
        with_text_a = join_documents(texts.toDF("a", "text_a"), self._store(pairs), "a")
        text_pairs = with_text_a.join(texts.toDF("b", "text_b"), "b")
        return text_pairs.filter(is_near_duplicate("text_a", "text_b")).select("a", "b")

    def _with_enough_shared(self, nodes: DataFrame) -> DataFrame:
        """Keep nodes that share enough shingles with all the others combined to form an edge.

        This prunes buckets that are large only due to boilerplate, without pairwise comparisons.
        """
        similarity = self._rule
        texts = self._nodes.join(nodes.distinct(), "node", "semi")
        shingles = map_text_blocks(
            lambda block: to_list_array(*similarity.shingle_hashes(block)),
            "array<bigint>",
        )
        unique_counts = (
            texts.select("node", F.explode(shingles).alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("node")
            .count()
        )
        can_match = f"100 * (n_shingles - zeroifnull(count)) >= {similarity.percent} * n_shingles"
        return self._store(
            texts.join(unique_counts, "node", "left").filter(can_match).select("node")
        )

    def _still_apart(self, unfinished: DataFrame, components: DataFrame) -> DataFrame:
        """Return each bucket's unfinished members if they span multiple components."""
        members = self._entries.join(
            _with_component(unfinished.distinct(), components), "node"
        )
        buckets = self._store(
            members.groupBy("band", "component")
            .count()
            .groupBy("band")
            .agg(
                F.max(F.struct("count", "component")).alias("major"),
                F.sum("count").alias("n"),
            )
            .filter("n > major.count")
        )
        unmerged = SkewedKeys(buckets, ["band"], "n").join(members, buckets)
        return unmerged.selectExpr(
            *("band", "node", "component", "component = major.component AS is_major"),
            *("n - major.count AS n_minor", "major.count AS n_major"),
        )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    components = connected_components(
        edges.selectExpr("0 AS scope", "string(a) AS a", "string(b) AS b")
    )
    return components.selectExpr(
        "bigint(node) AS node", "bigint(component) AS component"
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _representative_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "variant")


def _assign_group_ids(
    sketches: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    store: Materializer,
) -> DataFrame:
    """Assign each document the id of its component's representative."""
    members = _with_component(shingle_sets, components)
    representatives = store(
        members.groupBy("component").agg(
            F.min("senior").alias("senior"), F.count("*").alias("n")
        )
    )
    assigned_sets = SkewedKeys(representatives, ["component"], "n").join(
        members.drop("senior"), representatives
    )
    assigned_docs = SkewedKeys(shingle_sets, _SHINGLE_SET_KEY, "n_rows").join(
        sketches, store(assigned_sets.select(*_SHINGLE_SET_KEY, "senior")), "left"
    )
    representative = F.coalesce("senior", _representative_sort_key())
    return assigned_docs.select(
        "doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative == _representative_sort_key()).alias("kept"),
        "variant",
    )
