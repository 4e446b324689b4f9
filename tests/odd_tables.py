"""A small synthetic registry dataset covering most edge cases and data quality issues.

Only the invariants the jobs rely on are guaranteed: lineage columns are never null and IDs are unique.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import count

from rollbook.schemas import LINEAGE_FIELDS, SOURCE_FIELDS
from tests.support import STORE_URI, activities, make_response, sha256, make_stored_file

_RUN_IDS = (
    "20260601T000000Z_a",
    "20260615T000000Z_b",
    "20260701T000000Z_c",
    "20261399T000000Z_d",
)
_COMPACTED_RUN_IDS = _RUN_IDS[1:3]
_STATES = ("NORTH", "UPPER 100%_HILLS")
_START_TIME = datetime(2026, 6, 1)

# Candidate values for each source column, in decreasing order of sampling probability.
_COLUMN_VALUES = {
    "lg_st_code": ["1", "1.0", " 2 ", "1.5", None, "NA", ""],
    "state_name": [
        "MARVESHA",
        " MARVESHA ",
        "Marvesha",
        None,
        "",
        "\U0001f600",
        "\uffee",
    ],
    "lg_dt_code": ["10", "1e1", "11", None, "99999999999"],
    "district_name": ["TOLIMBAR CITY", "Tolimbar", None, "  "],
    "pincode": ["112001.0", "112001", "7", None, "NaN", "1120019", "-5"],
    "registration_date": [
        "01/02/2026",
        "1/5/2026",
        "31/08/2024",
        None,
        "31/02/2025",
        "09/09/2021",
    ],
    "enterprise_name": [
        *[
            "ALPHA TRADERS",
            " ALPHA TRADERS",
            "alpha-traders",
            "ALPHA TRADER",
            "ALPHO TRADERS",
        ],
        *[
            'Á "100%" a\\b|c',
            "NA",
            None,
            " ",
            "123",
            "A\nB",
            "दुकान",
            "BETA DAIRY\u00a0",
        ],
    ],
    "communication_address": [
        "12, LONG MARKET ROAD",
        '"x",\r\ny\\',
        None,
        "-",
        " 12 long market road",
    ],
    "activities": [
        activities("52417"),
        activities("52417", "01111", "52417"),
        '[{"NIC5DigitId": 1111, "Description": ""}, 7, {"Description": "x"}, {"NIC5DigitId": ""}]',
        '{"k": {"NIC5DigitId": "52417", "Description": null}, "j": [1]}',
        *[
            None,
            "[]",
            "null",
            '[{"NIC5DigitId": "5',
            '{"NIC5DigitId": "52417"}',
            "[] x",
        ],
    ],
}


def make_edge_case_tables(seed=1):
    """Generate rows for every input table, keyed by table name."""
    return _EdgeCaseGenerator(random.Random(seed)).tables


class _EdgeCaseGenerator:
    def __init__(self, rng):
        self.chance = rng
        self.ids = count(-10_000)
        self.tables = {
            "known_states": [(state,) for state in _STATES],
            "search_requests": [self.search_request() for _ in range(60)],
        }
        for run_index, run_id in enumerate(_RUN_IDS):
            for state in _STATES:
                batches = [
                    self.batch(run_id, run_index, state, offset)
                    for offset in range(0, 48, 2)
                ]
                if run_id in _COMPACTED_RUN_IDS:
                    for start in range(0, len(batches), 2):
                        self.compacted_file(
                            run_id, state, batches[start : start + self.rarely(2, 0, 3)]
                        )
                self.checkpoints(run_id, state)
        for run_id in (_RUN_IDS[-1], "trial: a/b"):
            for state in (*_STATES, "North"):
                self.pages(run_id, state)

    def add(self, table_name, row):
        self.tables.setdefault(table_name, []).append(row)

    def rarely(self, default, *alternatives, share=0.05):
        return (
            self.chance.choice(alternatives)
            if self.chance.random() < share
            else default
        )

    def record(self):
        return {
            column: self.chance.choices(
                values, [1 / (i + 1) for i in range(len(values))]
            )[0]
            for column, values in _COLUMN_VALUES.items()
        }

    def batch(self, run_id, run_index, state, offset):
        maybe_replace = self.rarely
        batch_id = f"{run_id}_{state}_{offset}"
        path = f"registry/raw/run_id={run_id}/state={state}/batches/{offset}.csv"
        rows = [self.record(), self.record()]
        header = maybe_replace(SOURCE_FIELDS, SOURCE_FIELDS[::-1])
        file = make_stored_file(
            f"{STORE_URI}/{path}",
            rows,
            header,
            _START_TIME + timedelta(days=offset % 3),
        )
        text = file["file_text"]
        file["file_text"] = maybe_replace(
            text, "", text[1:], text + "1,2\n", text + '\n\n"open', share=0.1
        )
        checksum = sha256(file["file_text"])
        if maybe_replace(True, False):
            self.add("stored_files", file)
        batch_metadata = {
            "batch_id": batch_id,
            "batch_offset": offset,
            "record_count": 2,
            "checksum": checksum,
            "source_file": path,
            "source_uri": file["file_uri"],
        }
        for _ in range(maybe_replace(1, 0, 2, share=0.15)):
            self.manifest_line(run_id, state, batch_metadata)
        is_loaded = self.chance.random() < 0.6
        if maybe_replace(is_loaded, not is_loaded, share=0.15):
            self.ledger_row(run_id, state, batch_metadata)
        if is_loaded:
            loaded_at = _START_TIME + timedelta(
                minutes=run_index * 80 + offset // 8 * 20
            )
            for row in maybe_replace(rows, rows * 2, rows[:1], share=0.1):
                lineage = (
                    run_id,
                    state,
                    batch_id,
                    maybe_replace(path, "x"),
                    maybe_replace(offset, 1),
                    loaded_at,
                )
                self.add("raw_records", (*row.values(), *lineage))
        return batch_metadata, rows

    def manifest_line(self, run_id, state, batch_metadata):
        uri = batch_metadata["source_uri"]
        field_variants = {
            "batch_id": (batch_metadata["batch_id"], "", None, 5, "x"),
            "run_id": (run_id, "other", None),
            "state": (state, "", None),
            "offset": (batch_metadata["batch_offset"], -2, "0", 2.0),
            "record_count": (2, 0, 4, 150, None, 2**64),
            "batch_file": (
                uri,
                None,
                "gs" + uri[2:],
                STORE_URI + "//",
                "s3://b/x",
                STORE_URI + "x/y",
            ),
            "checksum": (batch_metadata["checksum"], "", "f" * 64, None),
            "status": ("SUCCESS", "success", "FAILED", None),
            "persisted_at": (
                "2026-06-01T10:00:00.5+05:30",
                "2026-06-01T10:00:00",
                None,
            ),
        }
        line = json.dumps(
            {
                name: self.rarely(*values, share=0.03)
                for name, values in field_variants.items()
            }
        )
        line = self.rarely(line, line[:40], " \t", f"[{line}]", line + line)
        self.add("manifest_lines", (next(self.ids), run_id, line))

    def ledger_row(self, run_id, state, batch_metadata):
        maybe_replace = self.rarely
        lineage = (
            maybe_replace(run_id, None),
            state,
            batch_metadata["source_uri"],
            batch_metadata["batch_offset"],
        )
        audit_fields = (
            maybe_replace(2, None, 3),
            maybe_replace(2, None, 0),
            maybe_replace(batch_metadata["checksum"], None, "x"),
        )
        status = maybe_replace("LOADED", "LOADING", "FAILED", None, "loaded", share=0.3)
        self.add(
            "load_ledger",
            (
                batch_metadata["batch_id"],
                *lineage,
                *audit_fields,
                status,
                None,
                "earlier",
            ),
        )

    def compacted_file(self, run_id, state, batches):
        maybe_replace = self.rarely
        entry_id = next(self.ids)
        rows = [
            {
                **row,
                "id": maybe_replace(batch["batch_id"], "", "x"),
                "file": batch["source_file"],
                "at": batch["batch_offset"],
            }
            for batch, records in batches
            for row in records
        ]
        rows += maybe_replace(
            [], [{**self.record(), "id": "unlisted", "file": "", "at": "+1"}], share=0.2
        )
        uri = f"{STORE_URI}/registry/raw/run_id={run_id}/state={state}/batches/c{entry_id}.csv"
        file = make_stored_file(uri, rows, SOURCE_FIELDS + LINEAGE_FIELDS)
        self.add("stored_files", file)
        invalid_overrides = [
            {"checksum": None},
            {"checksum": ""},
            {"source_file": "x"},
            {"source_uri": None},
        ]
        source_batches = [
            maybe_replace(
                batch,
                None,
                *({**batch, **override} for override in invalid_overrides),
                share=0.1,
            )
            for batch, _ in batches
        ]
        file_fields = (
            maybe_replace(uri, None, STORE_URI + "/c.csv"),
            maybe_replace(sha256(file["file_text"]), "", "x"),
        )
        content_fields = (
            maybe_replace(2 * len(source_batches), None, 1),
            maybe_replace(source_batches, None),
        )
        self.add(
            "compaction_entries",
            (
                entry_id,
                run_id,
                None,
                maybe_replace(state, None),
                *file_fields,
                *content_fields,
            ),
        )

    def checkpoints(self, run_id, state):
        choice = self.chance.choice
        for _ in range(2):
            records_written = choice([0, 4, 40, 44])
            body = {
                "status": choice(
                    ["IN_PROGRESS", "IN_PROGRESS", "FAILED", "COMPLETED", 1]
                ),
                "total_records": choice([48, 44, 8, None, "48"]),
                "records_written": records_written,
                "last_completed_offset": self.rarely(records_written, 1.5),
                "failure_reason": choice(["RETRY_EXHAUSTED", None]),
                "http_status": choice([429, 2**40]),
            }
            text = json.dumps(body, indent=2)
            self.add(
                "checkpoint_saves",
                (
                    next(self.ids),
                    run_id,
                    state,
                    self.rarely(text, text[:9], share=0.15),
                ),
            )

    def pages(self, run_id, state):
        for offset in self.chance.choices([0, 0, 2, 3, 4, 6, 8, 50], k=12):
            records = [self.record() for _ in range(self.rarely(2, 0, 1, share=0.2))]
            total = self.rarely(8, "8", None, 8.0, -1, "-1", 60, share=0.4)
            response = make_response(
                next(self.ids),
                offset,
                records,
                total,
                run_id=run_id,
                source_state=state,
            )
            body = response["body_text"]
            malformed_bodies = [
                None,
                body[:-3],
                '{"status": "OK"}',
                '{"status": "ok", "records": {"a": {}}}',
            ]
            malformed_bodies += [
                body.replace("[{", '[7, {"Pincode": 1.5}, {', 1),
                body + "}",
            ]
            response["body_text"] = self.rarely(body, *malformed_bodies, share=0.25)
            response["http_status"] = self.rarely(
                200, None, 429, 503, 501, 404, 302, share=0.2
            )
            self.add("api_responses", response)

    def search_request(self):
        maybe_replace = self.rarely
        return (
            next(self.ids),
            maybe_replace(
                None,
                "TRADE",
                "a%r",
                "%%",
                "_l",
                'á "',
                "a\\b",
                "a",
                "",
                "x" * 201,
                share=0.6,
            ),
            maybe_replace(None, "MARVESHA", "", "\U0001f600", share=0.3),
            maybe_replace(None, "TOLIMBAR CITY", "", "x" * 101, share=0.2),
            maybe_replace(None, "52417", "1111", "", "x" * 11, share=0.3),
            maybe_replace(None, 0, 2, 2**31 - 1, share=0.4),
            maybe_replace(None, 10, 10, 100, 0, share=0.5),
        )
