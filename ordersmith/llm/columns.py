"""Column expressions shared by the corpus operators.

Everything here is built from Spark's own functions, so it runs inside the
JVM next to the scan.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the membership filter made by :func:`bit_filter`: 128 KB, whatever
#: the number of keys.
FILTER_BITS = 1 << 20

ASCII_SPACES = "\t\n\x0b\x0c\r "


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row however often the
    body uses it."""
    return F.transform(F.array(value), body)[0]


def whole_text(text: Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(text, F.lit(""))


def spaced_words(text: Column) -> Column:
    """Words between ASCII white space, as an array without empty entries."""
    for space in ASCII_SPACES[:-1]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.filter(F.split(text, " "), lambda w: w != "")


def count_characters(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    rest = text
    for c in characters:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return F.length(text) - F.length(rest)


def row_key(df: DataFrame, *names: str) -> Column:
    """A 64-bit key of a row's identity and content. Rows with equal values in
    ``names`` share it, nulls included."""
    return F.xxhash64(*[df[n] for n in names])


def constant_array(values: list[int], kind: str = "bigint") -> Column:
    """A constant array column, parsed once when the query is planned."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")


def bit_filter(keys: DataFrame, name: str) -> Callable[[Column], Column]:
    """A membership test of fixed size for the strings in column ``name``.

    The test never misses a key; it may let others pass (a tenth of them at
    100,000 keys), so what passes still has to be joined. Only its
    ``FILTER_BITS`` bits reach the driver and the tasks, never the keys.
    """

    def slot(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(FILTER_BITS)).cast("int")

    bit = F.expr("shiftleft(1L, slot % 64)")
    rows = (
        keys.where(F.col(name).isNotNull())
        .select(slot(F.col(name)).alias("slot"))
        .groupBy(F.expr("slot div 64").alias("at"))
        .agg(F.bit_or(bit).alias("bits"))
        .collect()
    )
    bits = [0] * (FILTER_BITS // 64)
    for row in rows:
        bits[row["at"]] = row["bits"]
    table = constant_array(bits)

    def contains(value: Column) -> Column:
        return bind(
            slot(value),
            lambda s: F.getbit(F.get(table, F.shiftright(s, 6)), F.pmod(s, F.lit(64))) == 1,
        )

    return contains
