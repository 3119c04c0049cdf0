"""Joining each row to the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def _moment(df: DataFrame, at: str) -> Column:
    return F.unix_micros(df[at].cast("timestamp"))


def latest_before(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_at: str,
    right_at: str,
    take: Sequence[str],
    ties: Sequence[str] = (),
    slot: int = 31 * DAY,
) -> DataFrame:
    """``left`` with the columns ``take`` of the ``right`` row that has the same
    ``keys`` and the latest ``right_at`` not after the row's ``left_at``; among
    equal times that with the greatest ``ties``. They are null if there is no such
    row or the left row lacks a key or a time. A right row without a time comes
    before all others. Every left row stays, once.

    Time is cut into slots of ``slot`` seconds. Rows are compared inside a slot of
    a key, so a key with very many rows spreads over many tasks; what earlier
    slots leave comes from one row per key and slot.
    """
    keys, value, order = list(keys), F.struct(*take), F.struct("_at", *[f"_tie{i}" for i in range(len(ties))])
    usable = left[left_at].isNotNull()
    for key in keys:
        usable &= left[key].isNotNull()
    ready = left.where(usable).select(*keys, _moment(left, left_at).alias("_at"), F.struct(*left.columns).alias("_row"))
    lowest = F.lit(-(1 << 63)).cast("long")
    facts = right.dropna(subset=keys).select(
        *keys,
        F.coalesce(_moment(right, right_at), lowest).alias("_at"),
        *[right[c].alias(f"_tie{i}") for i, c in enumerate(ties)],
        value.alias("_value"),
    )
    events = ready.unionByName(facts, allowMissingColumns=True).withColumn("_slot", F.floor(F.col("_at") / (slot * 1_000_000)))
    is_fact = F.col("_row").isNull()

    # The last fact of each slot, handed on to the slots after it.
    slots = events.groupBy(*keys, "_slot").agg(F.max_by("_value", F.when(is_fact, order)).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(*keys, "_slot", F.last("_last", ignorenulls=True).over(before).alias("_carried"))

    so_far = (
        Window.partitionBy(*keys, "_slot")
        .orderBy("_at", (~is_fact).cast("int"), *[f"_tie{i}" for i in range(len(ties))])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    found = events.withColumn("_found", F.last("_value", ignorenulls=True).over(so_far)).where(~is_fact)
    matched = found.join(slots, [*keys, "_slot"]).withColumn("_found", F.coalesce("_found", "_carried"))
    matched = matched.select("_row.*", *[F.col(f"_found.{c}").alias(c) for c in take])
    return matched.unionByName(left.where(~usable), allowMissingColumns=True)
