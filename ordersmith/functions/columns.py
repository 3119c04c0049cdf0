"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation on the executors; there is no Python
UDF on any row path.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Outer whitespace as Python's str.strip() sees it: the Unicode White_Space
# characters plus the four ASCII separator controls U+001C..U+001F.
WHITESPACE_CLASS = (
    r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
# The same characters spelled out, for Spark's character-set trim.
WHITESPACE_CHARS = (
    "\t\n\x0b\f\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, ASCII digits with an optional
# fraction, optional exponent; or nan / inf / infinity in any case.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL = r"(?i)^[+-]?(nan|inf|infinity)$"
_WHOLE = r"^[+-]?[0-9]+$"
# Year-month-day with one separator kind, '-' or '/'.
YMD_DASH = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
YMD_SLASH = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"

HUNDRED = Decimal("100")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove all outer whitespace (Unicode aware), keeping inner text.
    A character-set trim: a scan from both ends, no regular expression."""
    return F.trim(col(c), F.lit(WHITESPACE_CHARS))


def non_blank(c: str | Column) -> Column:
    """True when the value is present and not only whitespace."""
    return F.coalesce(strip(c), F.lit("")) != ""


def to_date_any(c: str | Column) -> Column:
    """Parse stripped ``y-m-d`` or ``y/m/d`` text (one or two digit month and
    day, four digit year from 1); null when it is not a real calendar day."""
    s = strip(c)
    parts = F.split(F.translate(s, "/", "-"), "-")
    iso = F.concat_ws(
        "-", parts.getItem(0), F.lpad(parts.getItem(1), 2, "0"), F.lpad(parts.getItem(2), 2, "0")
    )
    return F.when(
        (s.rlike(YMD_DASH) | s.rlike(YMD_SLASH)) & (parts.getItem(0).cast("int") >= 1),
        F.try_to_date(iso, "yyyy-MM-dd"),
    )


def to_price(c: str | Column) -> Column:
    """Read a price: strip, delete every '$', strip again, then accept only a
    plain decimal number or nan/inf; null otherwise."""
    s = strip(F.translate(strip(c), "$", ""))
    special = F.lower(F.regexp_replace(s, r"^[+]", ""))
    return (
        F.when(s.rlike(_NUMBER), s.try_cast("double"))
        .when(s.rlike(_SPECIAL) & special.contains("nan"), F.lit(float("nan")))
        .when(s.rlike(_SPECIAL) & special.startswith("-"), F.lit(float("-inf")))
        .when(s.rlike(_SPECIAL), F.lit(float("inf")))
    )


def to_whole(c: str | Column) -> Column:
    """Read a signed whole number of ASCII digits that fits in 64 bits."""
    s = strip(c)
    return F.when(s.rlike(_WHOLE), s.try_cast("bigint"))


def from_cents(c: str | Column, precision: int = 14) -> Column:
    """Integer cents to currency units, rounded half-up to 2 decimals."""
    return F.round(col(c).cast("decimal(20,0)") / F.lit(HUNDRED), 2).cast(
        DecimalType(precision, 2)
    )


def title_words(c: str | Column) -> Column:
    """Trim outer spaces, then upper-case the first letter of each
    space-separated word and lower-case the rest (``USA`` -> ``Usa``)."""
    return F.initcap(F.trim(col(c)))


def full_name(first: str | Column, last: str | Column) -> Column:
    """Trimmed first name, one space, trimmed last name; null if either is."""
    return F.concat(F.trim(col(first)), F.lit(" "), F.trim(col(last)))


def rate_pct(predicate: Column, base: str | Column, scale: int = 1, precision: int = 38) -> Column:
    """Share of rows meeting ``predicate`` among non-null ``base`` values, in
    percent, rounded half-up exactly (an aggregate)."""
    return half_up_ratio(F.count_if(predicate) * F.lit(100), F.count(col(base)), scale, precision)


def per_distinct(value: str | Column, key: str | Column, precision: int = 38) -> Column:
    """Sum of ``value`` divided by the distinct count of ``key``, rounded
    half-up to 2 decimals exactly; null when there is no key (an
    aggregate)."""
    return half_up_ratio(F.sum(col(value)), F.count_distinct(col(key)), 2, precision)


def bucket(c: str | Column, bands: list[tuple[int, int, str]], default: str) -> Column:
    """Label a number by inclusive ``(low, high, label)`` bands."""
    value = col(c)
    expr = None
    for low, high, label in bands:
        cond = value.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def register_sql_functions(spark: SparkSession) -> None:
    """Name the shared money rule once so every SQL statement of the session
    can call it: ``cents_to_currency(cents)`` gives currency units, half-up to
    2 decimals."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION cents_to_currency(cents INT) "
        "RETURNS DECIMAL(14,2) "
        "RETURN CAST(ROUND(CAST(cents AS DECIMAL(20,0)) / 100, 2) AS DECIMAL(14,2))"
    )


def half_up_ratio(numer: Column, denom: Column, scale: int, precision: int = 38) -> Column:
    """``numer / denom`` rounded half-up (away from zero) to ``scale``
    decimals, exactly: the quotient is formed in whole units of
    ``10**-scale`` with integer division, so large groups never suffer a
    second rounding. ``numer`` must hold at most ``scale`` decimals; a zero or
    null ``denom`` gives null."""
    units = (numer * F.lit(10**scale)).cast("decimal(38,0)")
    d = denom.cast("decimal(38,0)")
    mag = F.call_function("div", F.abs(units) * 2 + d, d * 2)
    q = F.when(units < 0, -mag).otherwise(mag)
    return F.when(d > 0, (q.cast("decimal(38,0)") / F.lit(10**scale)).cast(DecimalType(precision, scale)))


def mean_half_up(c: str | Column, scale: int = 2, precision: int = 38) -> Column:
    """Mean of the non-null values, rounded half-up to ``scale`` decimals
    exactly (an aggregate)."""
    value = col(c)
    return half_up_ratio(F.sum(value), F.count(value), scale, precision)
