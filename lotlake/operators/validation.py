"""Validate a table against data quality rules, or reconcile it with the expected rows."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.operators.groups import survivor_key
from lotlake.operators.schemas import union_with_label

logger = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Rule:
    """A named data quality rule for a column. `violations` is an aggregate that counts failures."""

    column: str
    name: str
    violations: Column


def not_null(column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule(column, "not_null", F.count_if(F.isnull(column)))


def in_range(
    column: str, low: float | None, high: float | None, value: Column | None = None
) -> Rule:
    """Require non-null values to be within inclusive bounds. Pass `value` to parse a string column."""
    value = F.col(column) if value is None else value
    in_bounds = value.between(
        value if low is None else low, value if high is None else high
    )
    return Rule(
        column, "range", F.count_if(F.isnotnull(column) & ~in_bounds.eqNullSafe(True))
    )


def allowed(
    column: str, values: Collection[str], normalized: Column | None = None
) -> Rule:
    """Require the column, or its `normalized` form, to be non-null and one of `values`."""
    is_allowed = (F.col(column) if normalized is None else normalized).isin(*values)
    return Rule(column, "allowed", F.count_if(~is_allowed.eqNullSafe(True)))


def unique(column: str) -> Rule:
    """Require unique values. Each duplicate counts as one violation; nulls are ignored."""
    return Rule(column, "unique", F.count(column) - F.count_distinct(column))


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its violation count, computed in a single scan.

    A rule that can't be resolved against the table, e.g. because its column is missing, fails with
    a null count. The remaining rules are still checked.
    """
    results = (
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule"),
            F.count("*").alias("checked_rows"),
            _resolve_violation_count(df, rule).cast("bigint").alias("violations"),
        )
        for rule in rules
    )
    return (
        df.agg(F.array(*results).alias("findings"))
        .select(F.inline("findings"))
        .withColumn("passed", F.col("violations").eqNullSafe(0))
    )


def compare_tables(expected: DataFrame, stored: DataFrame, group_by: str) -> DataFrame:
    """Return both row counts per group and whether the rows match, including duplicates.

    Each side is aggregated map-side to a count and a sum of row hashes to avoid shuffling rows.
    """
    row_hash = (
        F.xxhash64(survivor_key(expected.columns)).cast("decimal(28)").alias("hash")
    )
    sides = {
        "expected": expected.select(group_by, row_hash),
        "stored": stored.select(group_by, row_hash),
    }
    is_stored = F.col("side") == "stored"
    checksum_diff = F.sum(F.when(is_stored, F.col("hash")).otherwise(-F.col("hash")))
    return (
        union_with_label("side", sides)
        .groupBy(group_by)
        .agg(
            F.count_if(~is_stored).alias("expected_rows"),
            F.count_if(is_stored).alias("stored_rows"),
            (checksum_diff == 0).alias("identical"),
        )
    )


def _resolve_violation_count(df: DataFrame, rule: Rule) -> Column:
    try:
        df.agg(rule.violations)
    except AnalysisException as error:
        logger.warning(
            "can't check %s on %s: %s", rule.name, rule.column, error.getMessage()
        )
        return F.lit(None)
    return rule.violations
