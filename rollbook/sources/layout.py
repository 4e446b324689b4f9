"""Storage layout for batch files: ``<prefix>run_id=<run>/state=<state>/batches/``."""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.rules import ColumnOrName

DEFAULT_PREFIX = "registry/raw/"
_ANY_BUCKET = r"(?:s3|gs)://[^/]+"


@dataclass(frozen=True)
class StoreLayout:
    """The paths that a manifest is allowed to reference.

    Without ``root``, paths must be under the prefix in any ``s3://`` or ``gs://`` bucket, where
    fetchers upload files. With ``root``, they must be under the prefix in that folder, where this
    library generates the paths and therefore encodes their segments.
    """

    prefix: str = DEFAULT_PREFIX
    root: str | None = None

    def source_path(self, uri: ColumnOrName) -> Column:
        """Return a file's undecoded bucket-relative path, or null if it is outside the prefix."""
        root_pattern = re.escape(self.root) if self.root else _ANY_BUCKET
        path = F.regexp_extract(
            uri, rf"(?s)\A{root_pattern}/({re.escape(self.prefix)}.+)", 1
        )
        return F.nullif(path, F.lit(""))

    def batch_folder(self, run_id: ColumnOrName, state: ColumnOrName) -> Column:
        """Return the bucket-relative folder for a run and state, with a trailing slash."""
        if self.root:
            run_id = encode_path_segment(run_id)
            state = encode_path_segment(state)
        run_prefix = F.lit(f"{self.prefix}run_id=")
        return F.concat(run_prefix, run_id, F.lit("/state="), state, F.lit("/batches/"))


BUCKET_LAYOUT = StoreLayout()


def extract_partition_value(uri: ColumnOrName, name: str) -> Column:
    """Extract the undecoded value of the first ``<name>=`` partition folder, or null if absent."""
    segment = F.regexp_substr(uri, F.lit(rf"(?<![^/]){name}=[^/]*+(?=/)"))
    return F.substr(segment, F.lit(len(name) + 2))


def encode_path_segment(value: ColumnOrName) -> Column:
    """Percent-encode a value as one path segment, keeping letters, digits, spaces and ``.-_*``."""
    return F.replace(F.url_encode(value), F.lit("+"), F.lit(" "))


def encode_path_segment_str(value: str) -> str:
    """Encode a Python string the same way as ``encode_path_segment``."""
    return quote(value, safe=" *").replace("~", "%7E")
