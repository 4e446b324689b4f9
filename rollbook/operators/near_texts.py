"""Fuzzy matching of strings at edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def one_edit_pairs(
    df: DataFrame, blocking_keys: Sequence[str], text_column: str
) -> DataFrame:
    """Find row pairs in a block whose ASCII ``text_column`` is one insertion or substitution apart.

    Strings must be non-empty and distinct within a block; ``df`` is read more than once.
    Each pair is returned once, as the structs ``a`` and ``b`` with the smaller string in ``a``.

    Every single-character deletion of each string is hashed. Two strings differ by a substitution
    if they match after deleting the same position, and by an insertion if a deletion from one
    equals the other. The number of strings that can match at one position is bounded by the
    alphabet size, so the cost scales with the output however large a block is. Candidate
    generation shuffles only hashes, and a final Levenshtein check rules out hash collisions.
    """

    def build_hash_sql(value_sql: str) -> str:
        return f"xxhash64({', '.join([*blocking_keys, value_sql])})"

    records = df.selectExpr(
        "*", f"CAST({text_column} AS binary) AS _bytes", "struct(*) AS _row"
    )
    records = records.selectExpr("*", f"{build_hash_sql('_bytes')} AS _id")
    deletion_hash = build_hash_sql(
        "concat(substring(_bytes, 1, _at - 1), substring(_bytes, _at + 1))"
    )
    deletions = records.selectExpr(
        "*", "explode(sequence(1, length(_bytes), 1)) AS _at"
    ).selectExpr("_id", "_at", f"{deletion_hash} AS rest")
    # Combining the deletion hash and position into one bigint lets the join use a radix sort.
    deletion_keys = _disable_broadcast(deletions.selectExpr("rest ^ _at AS gap", "_id"))
    substitution_pairs = (
        deletion_keys.toDF("gap", "one")
        .join(deletion_keys.toDF("gap", "other"), "gap")
        .filter("one < other")
    )
    candidates = _disable_broadcast(
        substitution_pairs.drop("gap").union(deletions.select("_id", "rest"))
    )

    is_same_block = " AND ".join(
        f"x.{column} <=> y.{column}" for column in blocking_keys
    )
    is_ordered = f"x.{text_column} < y.{text_column}"
    return (
        candidates.join(records.selectExpr("_id AS other", "_row AS y"), "other")
        .join(records.selectExpr("_id AS one", "_row AS x"), "one")
        .filter(
            f"{is_same_block} AND levenshtein(x.{text_column}, y.{text_column}, 1) = 1"
        )
        .selectExpr(f"if({is_ordered}, x, y) AS a", f"if({is_ordered}, y, x) AS b")
        .distinct()
    )


def _disable_broadcast(exploded_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast.

    Spark estimates exploded rows at the size of their source, which is far too low here.
    """
    return exploded_df.hint("merge")
