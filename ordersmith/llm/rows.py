"""Finding and removing rows by key without moving the texts of the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.columns import row_key
from ordersmith.session import materialize

#: Bits of the filter made by :func:`split_by_keys`, 64 to a row. A table of them
#: has at most a million rows, so it can be broadcast whatever the number of keys.
KEY_BITS = 1 << 26


def split_by_keys(df: DataFrame, value: Column, keys: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``value`` may be in column ``name`` of
    ``keys``, and rows where it certainly isn't, nulls included.

    No row is shuffled. Of the rows without a key, 1 in 14 gets into the first
    part at 5 million keys and half of them at 45 million, so the first part still
    has to be joined.
    """

    def slot(of: Column) -> Column:
        return F.when(of.isNotNull(), F.pmod(F.xxhash64(of.cast("string")), F.lit(KEY_BITS)))

    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    table = (
        keys.select(slot(keys[name]).alias("slot"))
        .where("slot is not null")
        .groupBy(F.expr("slot div 64").alias("at"))
        .agg(F.bit_or(bit).alias("bits"))
    )
    table = F.broadcast(materialize(table, "key-filter"))
    at = slot(value)
    listed = (table["at"] == F.floor(at / 64)) & (F.getbit(table["bits"], F.pmod(at, F.lit(64))) == 1)
    return df.join(table, listed, "left_semi"), df.join(table, listed, "left_anti")


def drop_rows(docs: DataFrame, keys: DataFrame, *names: str) -> DataFrame:
    """``docs`` without the rows whose :func:`row_key` over ``names`` is in
    column ``key`` of ``keys``. Only rows that a filter takes for possible hits are
    shuffled to be joined; the others stay where they are."""
    keys = keys.select("key").distinct()
    hits, others = split_by_keys(docs, row_key(docs, *names), keys, "key")
    return others.union(hits.join(keys, row_key(hits, *names) == keys["key"], "left_anti"))


def keep_one(docs: DataFrame, keys: DataFrame, *names: str) -> DataFrame:
    """``docs`` with only one of the rows for each key listed in ``keys``."""
    hits, others = split_by_keys(docs, row_key(docs, *names), keys, "key")
    return others.union(hits.dropDuplicates(list(names)))
