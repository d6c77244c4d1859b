"""Quality rules that report and keep rows.

A rule set maps a rule name to a boolean Column.  A NULL outcome counts as a
failure.  The report is one aggregate pass; the failure list is one pass that
explodes the names of the rules a row fails.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _fails(pred: Column) -> Column:
    return ~F.coalesce(pred, F.lit(False))


def rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> list[Column]:
    """Aggregate expressions: total rows and failures per rule (for ``agg`` or ``observe``)."""
    exprs = [F.count(F.lit(1)).alias("_rows")]
    exprs += [F.count_if(_fails(pred)).alias(name) for name, pred in rules.items()]
    return exprs


def rule_report(df: DataFrame, table_name: str, rules: Mapping[str, Column]) -> DataFrame:
    """Rows of (table_name, rule, passed, failed) from one aggregate over ``df``."""
    counts = df.agg(*rule_counts(df, rules))
    per_rule = [
        F.struct(F.lit(name).alias("rule"), F.col(name).alias("failed")) for name in rules
    ]
    return (
        counts.select(F.col("_rows"), F.explode(F.array(*per_rule)).alias("r"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("r.rule").alias("rule"),
            (F.col("_rows") - F.col("r.failed")).alias("passed"),
            F.col("r.failed").alias("failed"),
        )
    )


def rule_failures(df: DataFrame, table_name: str, rules: Mapping[str, Column], key: str) -> DataFrame:
    """One row of (table_name, rule, record_key) per row and rule it fails."""
    names = F.array(*[F.when(_fails(pred), F.lit(name)) for name, pred in rules.items()])
    per_rule = df.select(
        F.lit(table_name).alias("table_name"),
        F.explode(names).alias("rule"),
        F.col(key).alias("record_key"),
    )
    return per_rule.filter(F.col("rule").isNotNull())
