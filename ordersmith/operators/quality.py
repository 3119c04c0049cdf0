"""Data checks: each returns the offending rows (empty means pass), and a
suite runner grades many checks at once.

The suite computes the not-null and custom checks of one table in a single
aggregate pass. Each check of a key or of accepted values reads one column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any of ``columns`` is null, all columns kept."""
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))


def unique(df: DataFrame, col: str, count_name: str = "occurrences") -> DataFrame:
    """Non-null values of ``col`` held by two or more rows, with the count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def accepted(df: DataFrame, col: str, values: Sequence[str], count_name: str = "n_records") -> DataFrame:
    """Non-null values of ``col`` outside ``values`` (case-sensitive), with
    how many rows hold each."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def references(df: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Rows whose non-null ``col`` has no ``key`` in ``parent``. The parent
    keys are made distinct first, so a repeated parent key cannot multiply
    rows."""
    keys = parent.select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return df.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti"
    )


def none_where(df: DataFrame, predicate: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows meeting ``predicate``, which must not exist."""
    out = df.where(predicate)
    return out.select(*columns) if columns else out


def broken_references(
    facts: DataFrame, links: Sequence[tuple[str, DataFrame, str]], id_col: str = "order_id"
) -> DataFrame:
    """One row per fact row and foreign-key column whose value has no parent:
    ``id_col``, ``column_name``, ``value``."""
    parts = [
        references(facts, col, parent, key).select(
            F.col(id_col).alias(id_col),
            F.lit(col).alias("column_name"),
            F.col(col).alias("value"),
        )
        for col, parent, key in links
    ]
    return reduce(DataFrame.unionByName, parts)


@dataclass
class TableChecks:
    """The checks declared on one model."""

    model: str
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted: dict[str, Sequence[str]] = field(default_factory=dict)
    relationships: dict[str, tuple[str, str]] = field(default_factory=dict)
    # name -> (column, SQL predicate that marks a failing row)
    custom: dict[str, tuple[str | None, str]] = field(default_factory=dict)


REPORT_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("check_name", StringType()),
        StructField("column_name", StringType()),
        StructField("failures", LongType()),
        StructField("status", StringType()),
    ]
)


def _grade(df: DataFrame) -> DataFrame:
    return df.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("error"))


def _row_checks(df: DataFrame, checks: TableChecks) -> DataFrame | None:
    """Not-null and custom checks of one table in one aggregate pass,
    unpivoted to one row per check."""
    aggs = []
    names = []
    for c in checks.not_null:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"c{len(aggs)}"))
        names.append(("not_null", c))
    for name, (column, predicate) in checks.custom.items():
        aggs.append(F.count_if(F.expr(predicate)).alias(f"c{len(aggs)}"))
        names.append((name, column))
    if not aggs:
        return None
    wide = df.agg(*aggs)
    stack = F.expr(
        "stack({n}, {items}) as (check_name, column_name, failures)".format(
            n=len(names),
            items=", ".join(
                f"'{check}', {('cast(null as string)' if column is None else repr(column))}, "
                f"cast(c{i} as bigint)"
                for i, (check, column) in enumerate(names)
            ),
        )
    )
    return wide.select(F.lit(checks.model).alias("model"), stack)


def _column_check(model: str, check: str, col: str, offending: DataFrame, failures: Column) -> DataFrame:
    return offending.agg(failures.cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"),
        F.lit(check).alias("check_name"),
        F.lit(col).alias("column_name"),
        "failures",
    )


def _relationship_check(df: DataFrame, model: str, col: str, parent: DataFrame, key: str) -> DataFrame:
    # Rows are counted per value first, so the join sees each value once.
    values = df.groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
    failures = F.coalesce(F.sum("_rows"), F.lit(0))
    return _column_check(model, "relationships", col, references(values, col, parent, key), failures)


def run_checks(tables: dict[str, DataFrame], suite: Sequence[TableChecks]) -> DataFrame:
    """Grade every declared check: ``model, check_name, column_name,
    failures, status``. ``failures`` counts offending rows, except unique and
    accepted-values checks, which count offending distinct values."""
    parts = []
    for checks in suite:
        df = tables[checks.model]
        rows = _row_checks(df, checks)
        if rows is not None:
            parts.append(rows)
        rows = F.count(F.lit(1))
        for c, values in checks.accepted.items():
            parts.append(_column_check(checks.model, "accepted_values", c, accepted(df, c, values), rows))
        for c in checks.unique:
            parts.append(_column_check(checks.model, "unique", c, unique(df, c), rows))
        for c, (parent, key) in checks.relationships.items():
            parts.append(_relationship_check(df, checks.model, c, tables[parent], key))
    return _grade(reduce(DataFrame.unionByName, parts))


class ChecksFailed(RuntimeError):
    """Raised when a graded check report holds an error."""


def raise_on_errors(report: DataFrame) -> DataFrame:
    """Return ``report`` unchanged, or raise ``ChecksFailed`` listing the
    failing checks, so a scheduler sees a failing exit status."""
    failing = report.where(F.col("status") == "error").select("model", "check_name", "column_name")
    bad = failing.collect()
    if bad:
        listed = ", ".join(f"{r.model}.{r.column_name}:{r.check_name}" for r in bad)
        raise ChecksFailed(f"data checks failed: {listed}")
    return report


def freshness(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    loaded_at: str,
    as_of: datetime,
    warn_hours: float = 24.0,
    error_hours: float = 48.0,
) -> DataFrame:
    """Grade each source by the age of its newest load: pass up to
    ``warn_hours``, warn up to ``error_hours``, error beyond or when the
    source is empty. ``as_of`` is an aware or UTC datetime."""
    parts = []
    for name, df in sources.items():
        parts.append(
            df.agg(F.max(loaded_at).alias("max_loaded_at")).select(
                F.lit(name).alias("table_name"), "max_loaded_at"
            )
        )
    newest = reduce(DataFrame.unionByName, parts)
    age = (F.lit(as_of).cast("double") - F.col("max_loaded_at").cast("double")) / 3600.0
    return newest.select(
        "table_name",
        "max_loaded_at",
        age.alias("age_hours"),
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(age <= warn_hours, "pass")
        .when(age <= error_hours, "warn")
        .otherwise("error")
        .alias("status"),
    )
