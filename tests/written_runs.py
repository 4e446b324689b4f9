"""Test data builder for the input table rows written by an ingestion run. All data is synthetic."""

import json
from collections import defaultdict

from rollbook.schemas import LINEAGE_FIELDS, SOURCE_FIELDS
from tests.support import (
    NOON,
    STORE_URI,
    manifest_line,
    make_raw_row,
    record,
    sha256,
    make_stored_file,
)

_ID_COLUMNS = {
    "manifest_lines": "line_id",
    "checkpoint_saves": "save_id",
    "compaction_entries": "entry_id",
}


class RunBuilder:
    """Build a run's rows for one source state, using two-record batches identified by offset."""

    def __init__(self, run_id):
        self.run_id = run_id
        self.tables = defaultdict(list)

    def add(self, table, **row):
        self.tables[table].append(row)

    def listing(self, offset):
        path = f"registry/raw/run_id={self.run_id}/state=NORTH/batches/{offset}.csv"
        return {
            "batch_id": f"{self.run_id}_NORTH_{offset}",
            "batch_offset": offset,
            "record_count": 2,
            "checksum": sha256(
                make_stored_file("", self._records(offset))["file_text"]
            ),
            "source_file": path,
            "source_uri": f"{STORE_URI}/{path}",
        }

    def batch(self, offset, **overrides):
        """Add a batch file and its manifest entry."""
        batch_metadata = self.listing(offset)
        batch_file = make_stored_file(
            batch_metadata["source_uri"], self._records(offset)
        )
        entry = json.loads(manifest_line(0, offset, 2, batch_file)["line_text"])
        entry |= {
            "run_id": self.run_id,
            "batch_id": batch_metadata["batch_id"],
            **overrides,
        }
        self.add("stored_files", **batch_file)
        self.add("manifest_lines", run_id=self.run_id, line_text=json.dumps(entry))

    def compact(self, *offsets, **overrides):
        """Add a compacted file and its compaction manifest entry."""
        rows = [
            row | self._lineage(offset)
            for offset in offsets
            for row in self._records(offset)
        ]
        uri = self.listing(f"compacted_{offsets[0]}")["source_uri"]
        compacted_file = make_stored_file(uri, rows, SOURCE_FIELDS + LINEAGE_FIELDS)
        entry = {
            "run_id": self.run_id,
            "source_state": "NORTH",
            "batch_file": uri,
            "checksum": sha256(compacted_file["file_text"]),
            "record_count": len(rows),
            "batches": [self.listing(offset) for offset in offsets],
        }
        self.add("stored_files", **compacted_file)
        self.add("compaction_entries", **entry | overrides)

    def load(self, offset, **overrides):
        """Append a batch to the raw table."""
        for row in self._records(offset):
            raw_row = make_raw_row(
                row["enterprise_name"], run_id=self.run_id, **self._lineage(offset)
            )
            self.add("raw_records", **raw_row | overrides)

    def book(self, offset, **overrides):
        """Record a batch in the load ledger."""
        defaults = {
            "expected_rows": 2,
            "loaded_rows": 2,
            "load_status": "LOADED",
            "loaded_at": NOON,
        }
        self.add(
            "load_ledger",
            run_id=self.run_id,
            **self.listing(offset) | defaults | overrides,
        )

    def _records(self, offset):
        return [record(f"{self.run_id} {offset} {suffix}") for suffix in "AB"]

    def _lineage(self, offset):
        batch_metadata = self.listing(offset)
        lineage = {
            field: batch_metadata[field] for field in ("batch_id", "source_file")
        }
        return lineage | {"source_offset": offset}


def build_run_tables(*runs):
    """Combine the runs' rows by table, assigning sequential IDs where a table has an ID column."""
    tables = defaultdict(list)
    for run in runs:
        for name, rows in run.tables.items():
            for row in rows:
                tables[name].append(
                    row
                    | (
                        {_ID_COLUMNS[name]: len(tables[name])}
                        if name in _ID_COLUMNS
                        else {}
                    )
                )
    return tables
