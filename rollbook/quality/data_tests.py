"""Declarative data tests for the warehouse models, evaluated in a single aggregation."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.rules import first_match
from rollbook.operators.tallies import sum_by_key


@dataclass(frozen=True)
class ColumnConstraint:
    """A not-null constraint, optionally also ``unique`` or a foreign key to a ``parent`` model."""

    column: str
    unique: bool = False
    parent: str | None = None
    severity: str = "error"

    def tests(self) -> Iterator[str]:
        """Yield the names of the tests that check this constraint."""
        yield "not_null"
        if self.unique:
            yield "unique"
        if self.parent:
            yield "relationships"


def _not_null_constraints(*columns: str) -> list[ColumnConstraint]:
    return [ColumnConstraint(column) for column in columns]


# Column constraints for each model.
SUITE: Mapping[str, Sequence[ColumnConstraint]] = {
    "bronze_records": [
        *_not_null_constraints("state_code", "state_name"),
        # The source is known to deliver a few records without a name; silver filters them out.
        ColumnConstraint("enterprise_name", severity="warn"),
        *_not_null_constraints(
            "run_id", "batch_id", "source_row_number", "ingested_at", "bronze_loaded_at"
        ),
    ],
    "silver_enterprises": [
        ColumnConstraint("enterprise_key", unique=True),
        *_not_null_constraints(
            "country", "sme_flag", "state_code", "state_name", "enterprise_name"
        ),
        *_not_null_constraints("ingested_at", "silver_loaded_at"),
    ],
    "silver_activities": [
        ColumnConstraint("activity_key", unique=True),
        ColumnConstraint("enterprise_key", parent="silver_enterprises"),
        *_not_null_constraints("nic_code", "silver_loaded_at"),
    ],
    "dim_enterprise": [
        ColumnConstraint("enterprise_key", unique=True),
        *_not_null_constraints("country", "sme_flag", "enterprise_name"),
    ],
    "dim_geography": [
        ColumnConstraint("geo_key", unique=True),
        *_not_null_constraints("country", "state_code", "state_name"),
    ],
    "dim_nic_code": [
        ColumnConstraint("nic_key", unique=True),
        ColumnConstraint("nic_code", unique=True),
    ],
    "fct_registrations": [
        ColumnConstraint("registration_key", unique=True),
        ColumnConstraint("enterprise_key", parent="dim_enterprise"),
        ColumnConstraint("geo_key", parent="dim_geography"),
        *_not_null_constraints("country", "sme_flag", "ingested_at"),
    ],
    "bridge_enterprise_activity": [
        ColumnConstraint("enterprise_key", parent="dim_enterprise"),
        ColumnConstraint("nic_key", parent="dim_nic_code"),
        ColumnConstraint("nic_code"),
    ],
}

# Failure count expression for each test, evaluated per distinct column value.
_FAILURE_COUNT_EXPRS = {
    "not_null": "if(value IS NULL, uses, 0)",
    "unique": "int(value IS NOT NULL AND uses > 1)",
    "relationships": "if(value IS NOT NULL AND uses_in_parent = 0, uses, 0)",
}


def run_tests(
    models: Mapping[str, DataFrame],
    suite: Mapping[str, Sequence[ColumnConstraint]] = SUITE,
) -> DataFrame:
    """Return one row per test with its ``failures`` count and status (pass, warn or fail).

    Values from all tested columns are aggregated together in a single shuffle, and a failing
    test never prevents the others from running.
    """
    constraints = [
        (model, constraint)
        for model, model_constraints in suite.items()
        for constraint in model_constraints
    ]
    test_definitions = [
        {
            "rule_no": rule_no,
            "model": model,
            "column_name": constraint.column,
            "test": test,
            "severity": constraint.severity,
        }
        for rule_no, (model, constraint) in enumerate(constraints)
        for test in constraint.tests()
    ]
    model_names = dict.fromkeys(
        [
            *suite,
            *(constraint.parent for _, constraint in constraints if constraint.parent),
        ]
    )
    value_dfs = (
        df
        for name in model_names
        for df in _extract_test_values(name, models[name], constraints)
    )
    value_counts_df = sum_by_key(["rule_no", "value"], *value_dfs)
    failures_df = (
        value_counts_df.groupBy("rule_no")
        .agg(
            *(
                F.expr(f"sum({failure_expr}) AS `{test}`")
                for test, failure_expr in _FAILURE_COUNT_EXPRS.items()
            )
        )
        .unpivot("rule_no", list(_FAILURE_COUNT_EXPRS), "test", "failures")
    )
    status_rules = {"pass": "failures = 0", "warn": "severity = 'warn'"}
    return (
        value_counts_df.sparkSession.createDataFrame(
            pa.Table.from_pylist(test_definitions)
        )
        .join(failures_df, ["rule_no", "test"], "left")
        .selectExpr(
            "model",
            "column_name",
            "test",
            "severity",
            "zeroifnull(failures) AS failures",
        )
        .withColumn("status", first_match(status_rules, "fail"))
    )


def has_failed(report_df: DataFrame) -> bool:
    """Return whether any error-severity test failed; warnings are ignored."""
    return not report_df.filter("status = 'fail'").isEmpty()


def _extract_test_values(
    model_name: str, df: DataFrame, constraints: Sequence[tuple[str, ColumnConstraint]]
) -> Iterator[DataFrame]:
    """Yield a model's key values, the parent keys other models reference, and its null counts.

    Only key columns are unpivoted to one row per value. Nulls in other columns are counted
    during the scan.
    """
    key_entries, null_conditions = [], {}
    for rule_no, (model, constraint) in enumerate(constraints):
        if model == model_name and (constraint.unique or constraint.parent):
            key_entries.append(f"{rule_no}, string({constraint.column}), 1, 0")
        elif model == model_name:
            # Skip evaluating non-nullable columns, such as row numbers.
            null_conditions[rule_no] = (
                f"{constraint.column} IS NULL"
                if df.schema[constraint.column].nullable
                else "false"
            )
        if constraint.parent == model_name:
            key_entries.append(f"{rule_no}, string({constraint.column}), 0, 1")
    if key_entries:
        yield _unpivot(df, key_entries)
    if null_conditions:
        null_counts_df = df.selectExpr(
            *(
                f"count_if({condition}) AS nulls_{rule_no}"
                for rule_no, condition in null_conditions.items()
            )
        )
        yield _unpivot(
            null_counts_df,
            [
                f"{rule_no}, string(NULL), nulls_{rule_no}, 0"
                for rule_no in null_conditions
            ],
        )


def _unpivot(df: DataFrame, entries: Sequence[str]) -> DataFrame:
    stack_expr = f"stack({len(entries)}, {', '.join(entries)})"
    return df.selectExpr(f"{stack_expr} AS (rule_no, value, uses, uses_in_parent)")
