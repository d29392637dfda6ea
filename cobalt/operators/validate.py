"""Rule-based validation: name the rules a row breaks, count failures, and split valid from rejected rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Array of the names of the rules whose ``passes`` condition is not true (NULL counts as failing)."""
    flags = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return F.filter(F.array(*flags), lambda name: name.isNotNull())


def rule_report(df: DataFrame, rules: Mapping[str, Column], valid_name: str = "valid") -> DataFrame:
    """One row per rule with the number of rows failing it, plus one for rows failing none.

    A row failing several rules counts under each. All counts come from one pass with per-partition
    partial counts; the report always has one row per rule, zero counts included.
    """
    passes = {name: F.coalesce(cond, F.lit(False)) for name, cond in rules.items()}
    all_pass = F.lit(True)
    for cond in passes.values():
        all_pass = all_pass & cond
    counts = df.agg(
        *[F.count_if(~cond).alias(name) for name, cond in passes.items()],
        F.count_if(all_pass).alias(valid_name),
    )
    names = [*rules.keys(), valid_name]
    return counts.unpivot([], names, "rule", "row_count").select(
        F.col("rule"), F.col("row_count").cast("bigint")
    )
