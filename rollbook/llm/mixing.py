"""Weighted source mixing with exact word budgets, implemented in pure Spark SQL.

Each source fills its budget with full epochs plus one partial epoch. For the partial epoch,
documents are assigned hash-based sampling keys and selected in key order until the budget is
exhausted. Keys are uniform, so a source with n documents splits into sqrt(n) equal-width key ranges
of about sqrt(n) documents each, at any scale. Prefix sums over the range totals locate the range
containing the cutoff, and sorting that range locates the document. The result is a single cutoff
per source, so the texts themselves are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.errors import InvalidRequest, require_range
from rollbook.functions.rules import unique_column_name
from rollbook.llm.frames import with_lookup_columns, with_derived_columns
from rollbook.operators.crowds import SkewedKeys
from rollbook.operators.ordering import OrderedGroups
from rollbook.sources.scratch import (
    Materializer,
    write_scratch_table,
    scoped_scratch_tables,
)

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_MAX_SAMPLING_KEY = 2**62 - 1


def cyclic_weights(documents: DataFrame, cycle: Sequence[int]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = write_scratch_table(documents.select("source").distinct())
    numbered = OrderedGroups(sources, []).number(
        sources, [F.asc_nulls_last("source")], "no"
    )
    cycle_index = ((F.col("no") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(cycle)), cycle_index).alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add word counts: ``size``, ``source_size``, the source's ``target`` and ``taken`` (sampled).

    ``weights`` holds a ``weight`` per ``source``, with null treated as a regular source. The total
    budget, ``total_share`` times the corpus word count, is allocated by weight. Each source is
    capped at ``max_epochs`` times its size, and the excess is redistributed to the other sources.
    Sources without a positive weight contribute nothing, nor do null or empty texts.

    The number of words sampled from a source equals its rounded target. Rows with the same id and
    text contribute equally, so a cutoff on n such duplicates may fall up to n - 1 words short.
    """
    cutoffs = _compute_cutoffs(documents, weights, total_share, max_epochs, seed)
    return with_lookup_columns(
        documents.withColumn("size", _size()),
        cutoffs,
        {"group": _group()},
        lambda cutoff: {
            "source_size": cutoff["source_size"],
            "target": cutoff["target"],
            "taken": _sampled_word_count(cutoff, F.col("size"), seed),
        },
        n_rows="n_rows",
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Sample documents according to ``plan_mix``, preserving the input columns.

    A row appears once per epoch in which it is sampled. If the budget runs out partway through a
    document, that copy's text is truncated after the last sampled word.
    """
    size_col = unique_column_name(documents, "_size")
    taken_col = unique_column_name(documents, "_taken")
    planned = with_lookup_columns(
        documents.withColumn(size_col, _size()),
        _compute_cutoffs(documents, weights, total_share, max_epochs, seed),
        {"group": _group()},
        lambda cutoff: {taken_col: _sampled_word_count(cutoff, F.col(size_col), seed)},
        n_rows="n_rows",
    )
    remaining_words = F.expr(
        f"explode(if({taken_col} > 0, sequence({taken_col}, 1, -{size_col}), NULL))"
    )

    def truncate_text(remaining: Column) -> dict[str, Column]:
        n_words = remaining.cast("int")
        words = F.slice(F.split("text", _WORD_END, n_words + 1), 1, n_words)
        truncated = F.when(remaining < F.col(size_col), F.array_join(words, ""))
        return {"text": F.coalesce(truncated, "text")}

    return with_derived_columns(planned, remaining_words, truncate_text).drop(
        size_col, taken_col
    )


def _group() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct("source")


def _size() -> Column:
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD)).cast("bigint")


def _sampling_key(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 2)


def _sampled_word_count(cutoff: Column, size: Column, seed: int) -> Column:
    partial_words = F.when(_sampling_key(seed) < cutoff["key"], size).when(
        _sampling_key(seed) == cutoff["key"], cutoff["words"]
    )
    return cutoff["epochs"] * size + F.zeroifnull(partial_words)


def _compute_cutoffs(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Compute each source's full ``epochs``, the cutoff ``key`` of its partial epoch, and the
    number of ``words`` that each row with that key contributes to the partial epoch."""
    require_range("max_epochs", max_epochs, 1, 1_000)
    if not total_share >= 0:
        raise InvalidRequest(f"total_share must not be negative, not {total_share}")
    source_key = _group().alias("group")
    with scoped_scratch_tables(documents.sparkSession) as store:
        doc_sizes = store(
            documents.select(
                source_key, _sampling_key(seed).alias("key"), _size().alias("size")
            )
        )
        source_weights = weights.groupBy(source_key).agg(
            F.max("weight").cast("double").alias("weight")
        )
        budgets = store(
            _compute_budgets(doc_sizes, source_weights, total_share, max_epochs, store)
        )
        with_budgets = SkewedKeys(budgets, ["group"], "n_rows").join(doc_sizes, budgets)
        bucketed = with_budgets.withColumn("range", F.expr("key DIV range_width"))
        cutoff_range = store(
            _find_budget_cutoff(bucketed, "range").select("group", "range", "rest")
        )
        cutoff_key = _find_budget_cutoff(
            bucketed.drop("rest").join(cutoff_range, ["group", "range"]), "key"
        )
        cutoffs = cutoff_key.selectExpr("group", "key", "rest DIV n AS words")
        return write_scratch_table(
            budgets.drop("rest", "range_width").join(cutoffs, "group", "left")
        )


def _compute_budgets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_epochs: int,
    store: Materializer,
) -> DataFrame:
    """Compute each source's ``target``, full ``epochs``, remainder ``rest`` and key range width."""
    sources = store(
        doc_sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
        .join(weights, "group", "left")
        .withColumn("weight", F.expr("greatest(nanvl(weight, 0), 0)"))
        .withColumn("cap", F.col("source_size") * max_epochs)
    )
    (total_words,) = sources.agg(F.zeroifnull(F.sum("source_size"))).first()
    words, weight = _uncapped_share(
        sources.filter("weight > 0"), total_share * total_words
    )
    return (
        sources.withColumn("target", F.least("cap", F.col("weight") * words / weight))
        .withColumn("budget", F.round("target").cast("bigint"))
        .selectExpr(
            *("group", "n_rows", "source_size", "target"),
            "budget DIV greatest(source_size, 1) AS epochs",
            "budget % greatest(source_size, 1) AS rest",
            f"{_MAX_SAMPLING_KEY} DIV ceil(sqrt(n_rows)) + 1 AS range_width",
        )
    )


def _uncapped_share(sources: DataFrame, total_budget: float) -> tuple[float, float]:
    """Return the combined word budget and weight of the sources that stay below their caps.

    Sources reach their caps in ascending order of ``cap / weight``. Capping a saturated source
    raises the words-per-weight ratio for the rest, while capping an unsaturated one lowers it, so
    the maximum ratio identifies the correct split.
    """
    groups = OrderedGroups(sources, [])
    order = [F.expr("cap / weight"), "group"]
    cumulative = groups.sum_before(sources, order, F.col("cap"), "capped_words")
    reverse_order = [F.desc(column) for column in order]
    cumulative = groups.sum_before(
        cumulative, reverse_order, F.col("weight"), "later_weight"
    )
    remaining = cumulative.select(
        (total_budget - F.col("capped_words")).alias("words"),
        F.expr("weight + later_weight AS weight"),
    )
    return tuple(
        remaining.orderBy(F.expr("words / weight").desc(), "weight").first()
        or (0.0, 1.0)
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find each source's cutoff value of ``order_col`` and the budget ``rest`` left before it."""
    totals = df.groupBy("group", "rest", order_col).agg(
        F.sum("size").alias("words"), F.count("*").alias("n")
    )
    words_before = F.sum("words").over(
        Window.partitionBy("group").orderBy(order_col)
    ) - F.col("words")
    return totals.withColumn("rest", F.col("rest") - words_before).filter(
        "rest BETWEEN 1 AND words"
    )
