"""Bitmap filtering of Parquet rows to avoid shuffling full records.

Row selection often depends on only a few columns. Only those are shuffled, along with a *row
locator* identifying each row's Parquet file and index. The selected locators are encoded as bitmaps
with one bit per row, which filter a second scan. The files must not change between the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.sources.scratch import write_scratch_table

ROW_LOCATOR = "_place"
ROW_LOCATOR_TYPE = "struct<file_high: bigint, file_low: bigint, row_no: bigint>"

# Number of 64-bit words in each block's bitmap.
_WORDS_PER_BLOCK = 8
# About 100 MB as a hash table. Above this many bitmap rows, use a shuffle join.
_MOST_BROADCAST_MARKS = 500_000

_BLOCK_KEY_EXPRS = {
    "_file_high": f"{ROW_LOCATOR}.file_high",
    "_file_low": f"{ROW_LOCATOR}.file_low",
    "_block_no": f"{ROW_LOCATOR}.row_no div {64 * _WORDS_PER_BLOCK}",
}
_WORD_INDEX_SQL = f"int({ROW_LOCATOR}.row_no div 64 % {_WORDS_PER_BLOCK})"
_BIT_MASK_SQL = f"shiftleft(1L, int({ROW_LOCATOR}.row_no % 64))"


def with_row_locator(df: DataFrame) -> DataFrame:
    """Add ``ROW_LOCATOR`` to a Parquet scan: a 128-bit file path hash plus the row index."""
    locator = F.struct(
        F.expr("xxhash64(0, _metadata.file_path) AS file_high"),
        F.expr("xxhash64(1, _metadata.file_path) AS file_low"),
        F.expr("_metadata.row_index AS row_no"),
    )
    return df.withColumn(ROW_LOCATOR, locator)


def build_row_bitmaps(selected_df: DataFrame, *label_cols: str) -> DataFrame:
    """Materialize bitmaps of the selected rows, by block and low-cardinality ``label_cols``."""
    block_keys = (F.expr(expr).alias(name) for name, expr in _BLOCK_KEY_EXPRS.items())
    words = F.array(
        *(
            F.expr(f"bit_or(if({_WORD_INDEX_SQL} = {i}, {_BIT_MASK_SQL}, 0L))")
            for i in range(_WORDS_PER_BLOCK)
        )
    )
    bitmaps = write_scratch_table(
        selected_df.groupBy(*block_keys, *label_cols).agg(words.alias("_words"))
    )
    return bitmaps.hint(
        "broadcast" if bitmaps.count() <= _MOST_BROADCAST_MARKS else "shuffle_hash"
    )


def filter_by_bitmaps(df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the rows whose bit is set in ``bitmaps``, with the matching label columns."""
    same_block = " AND ".join(
        f"{expr} = {name}" for name, expr in _BLOCK_KEY_EXPRS.items()
    )
    is_selected = F.expr(
        f"{same_block} AND _words[{_WORD_INDEX_SQL}] & {_BIT_MASK_SQL} <> 0"
    )
    return df.join(bitmaps, is_selected).drop(*_BLOCK_KEY_EXPRS, "_words")
