"""Expression helpers for first-match rules and for avoiding repeated evaluation."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def first_match(
    rules: Mapping[str, Column | str], otherwise: Column | str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``otherwise`` if none match.

    Each condition is a Column or a SQL string. A null condition is treated as false.
    """
    case_expr = None
    for label, rule in rules.items():
        condition = F.expr(rule) if isinstance(rule, str) else rule
        case_expr = (
            F.when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return case_expr.otherwise(otherwise)


def any_empty(*columns: str) -> str:
    """Return a SQL predicate that is true if any of the string columns is null or empty."""
    return " OR ".join(f"coalesce({column}, '') = ''" for column in columns)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly."""
    return F.get(F.transform(F.array(value), func), 0)


def with_columns_evaluated_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Catalyst inlines a regular column's expression into each pushed-down filter, which would parse
    a document several times. Wrapping the expressions in a generator prevents this inlining.
    """
    aliased_exprs = (expr.alias(name) for name, expr in exprs.items())
    return df.select("*", F.inline(F.array(F.struct(*aliased_exprs))))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Append underscores to ``base_name`` until it differs from every lowercased column name."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
