"""Data-quality checks as reports: one row ``(check, violations, passed)``.

Checks on the same table are fused into one aggregation, so a suite of
checks costs one scan per table.  Only the small report ever reaches the
driver, when a gate needs to decide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REPORT_DDL = "check string, violations bigint, passed boolean"


class GateFailed(RuntimeError):
    """A gate refused publication; ``check`` names the first failed check."""

    def __init__(self, check: str, violations: int):
        super().__init__(f"check {check} failed with {violations} violations")
        self.check = check
        self.violations = violations


def count_where(predicate: Column) -> Column:
    """Rows where ``predicate`` is true; NULL does not count."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def report(source: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """Evaluate aggregate ``checks`` over ``source`` in one pass.

    Each check is ``(name, aggregate expression giving the violation count)``.
    """
    aggs = [F.coalesce(expr.cast("long"), F.lit(0)).alias(f"v{i}") for i, (_, expr) in enumerate(checks)]
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("check"), F.col(f"v{i}").alias("violations"))
            for i, (name, _) in enumerate(checks)
        ]
    )
    return (
        source.agg(*aggs)
        .select(F.inline(rows))
        .select("check", "violations", (F.col("violations") == 0).alias("passed"))
    )


def report_of_values(spark: SparkSession, values: Sequence[tuple[str, int]]) -> DataFrame:
    """A report from violation counts already known on the driver."""
    return spark.createDataFrame(
        [(name, int(v), int(v) == 0) for name, v in values], REPORT_DDL
    )


def report_of_columns(one_row: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """A report from scalar expressions over a one-row DataFrame."""
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("check"), F.coalesce(expr.cast("long"), F.lit(0)).alias("violations"))
            for name, expr in checks
        ]
    )
    return one_row.select(F.inline(rows)).select(
        "check", "violations", (F.col("violations") == 0).alias("passed")
    )


def combine(reports: Sequence[DataFrame]) -> DataFrame:
    """Reports in the given order as one report."""
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def kept(report_df: DataFrame) -> DataFrame:
    """The report computed now, so that it outlives the tables it was made from."""
    return report_df.sparkSession.createDataFrame(report_df.collect(), REPORT_DDL)


def enforce(report_df: DataFrame) -> list[tuple[str, int]]:
    """Raise ``GateFailed`` for the first failed check in report order."""
    rows = [(r["check"], r["violations"]) for r in report_df.collect()]
    for name, violations in rows:
        if violations != 0:
            raise GateFailed(name, violations)
    return rows


def schema_signature(schema: StructType) -> str:
    """``name:type`` of every column in order, joined by commas."""
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema.fields)


def schema_mismatch(actual: StructType, expected: StructType) -> int:
    """1 when names, types or order differ, else 0 (nullability ignored)."""
    return int(schema_signature(actual) != schema_signature(expected))


def not_null_violations(columns: Sequence[str]) -> Column:
    """Rows with a NULL in any of ``columns``."""
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    return count_where(any_null)


def duplicate_violations(key: str, ignore_nulls: bool = False) -> Column:
    """Rows minus distinct keys; a NULL key counts as a row unless ignored."""
    rows = F.count(key) if ignore_nulls else F.count(F.lit(1))
    return rows - F.count_distinct(key)
