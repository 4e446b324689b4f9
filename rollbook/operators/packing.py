"""Next-fit bin packing of ordered items into size-limited chunks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.chains import follow_chains
from rollbook.operators.ordering import OrderedGroups


def pack_in_order(
    df: DataFrame, keys: Sequence[str], order_col: str, size_col: str, capacity_col: str
) -> DataFrame:
    """Pack each group's items into chunks in order, starting a new one when an item does not fit.

    Within a group, ``order_col`` must be unique, ``capacity_col`` must be constant, and
    ``size_col`` must be between 1 and the capacity. Adds ``chunk_no`` (0-based per group) and
    ``chunk_size``. ``df`` is read more than once.

    The next chunk starts at the first item whose cumulative size exceeds the current chunk's start
    offset plus the capacity. Each chunk start therefore points to the next, forming a chain.
    """
    groups = OrderedGroups(df, keys)
    offsets_df = groups.sum_before(
        df, [order_col], F.col(size_col), "_before"
    ).withColumns(
        {
            "position": F.expr(f"_before + {size_col}"),
            "target": F.expr(f"_before + {capacity_col} + 1"),
        }
    )
    chunk_starts = follow_chains(offsets_df, groups).withColumn("_opens", F.lit(1))
    flagged_df = offsets_df.join(chunk_starts, [*keys, "position"], "left").fillna(
        {"_opens": 0}
    )
    counted_df = groups.sum_before(flagged_df, [order_col], F.col("_opens"), "_opened")
    chunk_no = F.expr("CAST(_opened + _opens - 1 AS int)").alias("chunk_no")
    chunk_size = F.sum(size_col).over(Window.partitionBy(*keys, "chunk_no"))
    return counted_df.select(*df.columns, chunk_no).withColumn("chunk_size", chunk_size)
