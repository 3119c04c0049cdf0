"""Relational building blocks: first row per key, repeats, winners per group,
top-k, optional filters and keyed upserts.

The per-key operators are written as aggregates rather than windows where
they can be. An aggregate combines map-side, so a key holding a large share
of all rows reaches the shuffle as one row per map task instead of landing
whole in one sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the least by ``order_by`` ascending with nulls
    first, then by every remaining column in table order (nulls first), so
    the pick is the same under any partitioning.

    Implemented as ``min`` over a struct: struct ordering is field by field,
    ascending, nulls first. The aggregate runs partially before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ordered = list(order_by) + rest
    picked = df.groupBy(*keys).agg(F.min(F.struct(*ordered)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in ordered]).select(
        *df.columns
    )


def first_seen(df: DataFrame, key: Column, arrival: str) -> DataFrame:
    """Add ``_first_arrival``: the least ``arrival`` of the row's key (null
    for a null key). A row is a repeat when its own arrival is later.

    The first arrival per key is an aggregate (map-side combined); the join
    back is a plain equi-join that AQE may split when one key is hot.
    """
    keyed = df.withColumn("_key", key)
    firsts = (
        keyed.where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.min(arrival).alias("_first_arrival"))
    )
    return keyed.join(firsts, "_key", "left").drop("_key")


def top_per_group(
    df: DataFrame,
    part: Sequence[str],
    item: str,
    measure: Column,
    measure_name: str,
) -> DataFrame:
    """For each ``part`` group, the ``item`` with the largest summed
    ``measure``; ties go to the least item, nulls first. Null parts form
    their own group.

    The window runs after the aggregate, over one row per (part, item).
    """
    sums = df.groupBy(*part, item).agg(F.sum(measure).alias(measure_name))
    w = Window.partitionBy(*part).orderBy(
        F.col(measure_name).desc_nulls_last(), F.col(item).asc_nulls_first()
    )
    return sums.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k
    followed by one small merge (TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def filter_by(df: DataFrame, **conditions) -> DataFrame:
    """Apply only the filters that are given.

    Each keyword is ``column__op=value`` with op ``eq``, ``gt``, ``ge``,
    ``lt`` or ``le``; a value of ``None`` applies no filter, while 0 and the
    empty string are real values. Values are bound as literals, never pasted
    into SQL text, so quotes in them match literally. A null cell never
    passes a given filter.
    """
    ops = {
        "eq": lambda c, v: c == F.lit(v),
        "gt": lambda c, v: c > F.lit(v),
        "ge": lambda c, v: c >= F.lit(v),
        "lt": lambda c, v: c < F.lit(v),
        "le": lambda c, v: c <= F.lit(v),
    }
    preds = []
    for name, value in conditions.items():
        if value is None:
            continue
        column, _, op = name.rpartition("__")
        if not column or op not in ops:
            raise ValueError(f"filter {name!r} is not column__op")
        preds.append(ops[op](F.col(column), value))
    if not preds:
        return df
    return df.where(reduce(lambda a, b: a & b, preds))


def with_tax(df: DataFrame, col: str = "price", factor: float = 1.19, out: str = "total_price") -> DataFrame:
    """Add ``out`` = ``col`` times ``factor`` as a double."""
    return df.withColumn(out, F.col(col).cast("double") * F.lit(factor))


def enrich(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Left equi-join ``fact`` to each dimension on its key column; facts
    without a match keep null attributes, null keys match nothing. Spark
    picks the join strategy from the sizes it sees (AQE broadcasts a small
    dimension at run time, otherwise sort-merge)."""
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "left")
    return out


def upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``delta``, plus all of
    ``delta``: matching keys are replaced, new keys inserted."""
    kept = target.join(delta.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def newer_than(df: DataFrame, mark, col: str) -> DataFrame:
    """Rows strictly later than ``mark`` in ``col``; a null mark keeps
    every non-null row (a first load), null values never pass."""
    if mark is None:
        return df.where(F.col(col).isNotNull())
    return df.where(F.col(col) > F.lit(mark))
