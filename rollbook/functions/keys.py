"""Batch identifiers and warehouse hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.rules import ColumnOrName
from rollbook.functions.text import as_text


def hash_key(*columns: ColumnOrName) -> Column:
    """Return the hex MD5 of the columns joined by ``|``, treating nulls as empty strings."""
    return F.md5(F.concat_ws("|", *map(as_text, columns)))


def batch_id(run_id: ColumnOrName, state: ColumnOrName, offset: ColumnOrName) -> Column:
    """Build a batch id from the run id, state and page offset."""
    return F.concat_ws("_", run_id, state, offset)
