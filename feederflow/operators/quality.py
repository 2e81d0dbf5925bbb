"""Fail-fast data-quality rules.

``expect_all_or_fail`` attaches named boolean rules to a DataFrame.  Any row
for which a rule is false *or null* raises an error naming the rule, at the
moment the rows are computed, so the write that consumes the DataFrame fails
and commits nothing.  The check is a ``raise_error`` inside a filter: it is
evaluated on executors with the rest of the stage, costs no extra scan, and
column pruning cannot remove it because the filter references the checked
columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_ERROR_PREFIX = "expectation failed"


def expect_all_or_fail(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Return ``df`` guarded by ``rules`` (name -> condition that must hold)."""
    guard = F.lit(True)
    # Rules are checked in the order given; the first broken one is reported.
    for name, condition in reversed(list(rules.items())):
        broken = ~F.coalesce(condition, F.lit(False))
        guard = F.when(
            broken, F.raise_error(F.lit(f"{RULE_ERROR_PREFIX}: {name}"))
        ).otherwise(guard)
    return df.filter(guard.cast("boolean"))


def not_null_rules(columns: dict[str, str]) -> dict[str, Column]:
    """Rules ``{rule_name: column is not null}`` from ``{rule_name: column}``."""
    return {rule: F.col(col).isNotNull() for rule, col in columns.items()}


def checked_int(col: str) -> Column:
    """Cast a bigint column to int, failing on values outside the int range."""
    c = F.col(col)
    out_of_range = (c < F.lit(-(2**31))) | (c > F.lit(2**31 - 1))
    return F.when(
        out_of_range, F.raise_error(F.lit(f"{RULE_ERROR_PREFIX}: {col} outside int range"))
    ).otherwise(c.cast("int"))
