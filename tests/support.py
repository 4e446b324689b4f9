"""Helpers for building small tables and comparing results. All data is synthetic."""

import csv
import hashlib
import io
import json
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook import schemas
from rollbook.queries.expected import expected_sql
from rollbook.session import temporary_settings

RUN_ID = "20260801T000000Z_0000abcd"
NOON = datetime(2026, 8, 2, 12)
STORE_URI = "s3://landing.invalid"
FULL_PLAN_SETTINGS = {"spark.sql.maxMetadataStringLength": "5000"}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schemas.TABLE_SCHEMAS.get(schema, schema))
    )
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts or tuples; ``schema`` is DDL or the name of an input table."""
    ddl = schemas.TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def write_tables(folder, on_top_of=None, **tables):
    """Write all input tables as Parquet, including the rows in folder ``on_top_of`` if given."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLE_SCHEMAS:
        rows = list(tables.get(name, []))
        if on_top_of:
            rows += pq.read_table(f"{on_top_of}/{name}.parquet").to_pylist()
        pq.write_table(make_arrow_table(name, rows), f"{folder}/{name}.parquet")
    return str(folder)


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, f"no int, value {data_type}", enumerate(values))
    return [
        result for _, result in sorted(df.select("no", function("value")).collect())
    ]


def to_tuples(value):
    if isinstance(value, float):
        return round(value, 7)
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(to_tuples, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows, *columns):
    """Convert rows to a multiset of plain tuples for order-independent comparison."""
    if hasattr(rows, "collect"):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(to_tuples, rows))


def collect_as_dict(rows, key, value):
    return dict(rows.select(key, value).collect())


def get_physical_plan(rows):
    """Return the physical plan as text, without truncating pushed filters."""
    buffer = io.StringIO()
    with redirect_stdout(buffer), temporary_settings(
        rows.sparkSession, FULL_PLAN_SETTINGS
    ):
        rows.explain()
    return buffer.getvalue()


def connect_duckdb(folder):
    """Return a DuckDB connection with the input tables loaded from ``folder``."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        connection.sql(
            f"CREATE TABLE {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def query_expected_rows(connection, name, *columns):
    select_list = ", ".join(columns) or "*"
    return to_multiset(
        connection.sql(f"SELECT {select_list} FROM ({expected_sql(name)})").fetchall()
    )


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def read_files_recursively(uri):
    return {
        path: path.read_bytes()
        for path in to_local_path(uri).rglob("*")
        if path.is_file()
    }


def read_csv(text):
    return [
        row
        for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if row
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def activities(*codes):
    return json.dumps(
        [{"NIC5DigitId": code, "Description": f"trade {code}"} for code in codes]
    )


def record(name, **changes):
    """Build a record with realistic defaults for the nine source columns."""
    defaults = (
        "1",
        "NORTH",
        "10",
        "HILL",
        "403001.0",
        "01/02/2025",
        name,
        "1 MAIN ROAD",
        "[]",
    )
    return {**dict(zip(schemas.RECORD_COLUMNS, defaults, strict=True)), **changes}


def make_raw_row(name, **changes):
    lineage = {
        "run_id": RUN_ID,
        "source_state": "NORTH",
        "batch_id": f"{changes.get('run_id', RUN_ID)}_NORTH_0",
        "source_file": "a.csv",
        "source_offset": 0,
        "ingested_at": NOON,
    }
    return {**record(name), **lineage, **changes}


def make_response(response_id, offset, records, total, **changes):
    """Build an API response row with a default page size of two."""
    api_records = [
        dict(zip(schemas.SOURCE_FIELDS, row.values(), strict=True)) for row in records
    ]
    return {
        "response_id": response_id,
        "run_id": RUN_ID,
        "source_state": "NORTH",
        "page_offset": offset,
        "page_limit": 2,
        "attempt": 1,
        "http_status": 200,
        "fetched_at": NOON,
        "body_text": json.dumps(
            {"status": "ok", "total": total, "records": api_records}
        ),
        **changes,
    }


def batch_uri(offset, state="NORTH"):
    return (
        f"{STORE_URI}/registry/raw/run_id={RUN_ID}/state={state}/batches/{offset}.csv"
    )


def make_stored_file(uri, rows, header=schemas.SOURCE_FIELDS, modified_at=NOON):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *(row.values() for row in rows)])
    return {
        "file_uri": uri,
        "modified_at": modified_at,
        "file_text": "\ufeff" + buffer.getvalue(),
    }


def manifest_line(line_id, offset, count, file=None, state="NORTH", **changes):
    """Build a SUCCESS manifest line, using the URI and checksum of ``file`` if given."""
    entry = {
        "batch_id": f"{RUN_ID}_{state}_{offset}",
        "run_id": RUN_ID,
        "state": state,
        "offset": offset,
        "record_count": count,
        "batch_file": file["file_uri"] if file else batch_uri(offset, state),
        "checksum": sha256(file["file_text"]) if file else "0" * 64,
        "status": "SUCCESS",
        "persisted_at": "2026-08-01T10:00:00+00:00",
        **changes,
    }
    return {"line_id": line_id, "run_id": RUN_ID, "line_text": json.dumps(entry)}
