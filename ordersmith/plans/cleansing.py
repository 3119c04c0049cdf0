"""Point-of-sale cleansing: validate, deduplicate and type raw sale lines.

Every line gets the first rule it fails, in this order: missing id,
duplicate id, date, price, quantity, product. A line whose stripped id was
already seen on an earlier line is a duplicate whatever that earlier line's
own outcome; blank ids are never duplicates. There is no range check, so
zero and negative amounts pass.

The rules are column expressions; the only shuffle is the one that finds
each id's first arrival (an aggregate, then a join back on the id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import strip, to_date_any, to_price, to_whole
from ..operators.relational import first_seen, with_tax

REASONS = ("missing_id", "duplicate", "date", "price", "quantity", "product")
CLEAN_COLUMNS = ["transaction_id", "date", "product_id", "quantity", "price"]
AUDIT_COLUMNS = {
    "missing_id": "rejected_missing_txn",
    "duplicate": "rejected_duplicates",
    "date": "rejected_date",
    "price": "rejected_price",
    "quantity": "rejected_qty",
    "product": "rejected_product",
}


def classify_sales(raw: DataFrame, arrival: str = "arrival_seq") -> DataFrame:
    """Add the parsed fields and ``reject_reason`` (null for a clean line)
    to every raw line. ``arrival`` orders the lines as they arrived.

    Fields are parsed once, before the shuffle that finds each id's first
    arrival, so the rule chain after it only reads computed columns."""
    parsed = raw.select(
        "*",
        strip("transaction_id").alias("_id"),
        to_date_any("date").alias("_date"),
        to_price("price").alias("_price"),
        to_whole("quantity").alias("_quantity"),
        strip("product_id").alias("_product"),
    )
    has_id = F.coalesce(F.col("_id"), F.lit("")) != ""
    seen = first_seen(parsed, F.when(has_id, F.col("_id")), arrival)
    reason = (
        F.when(~has_id, "missing_id")
        .when(F.col(arrival) > F.col("_first_arrival"), "duplicate")
        .when(F.col("_date").isNull(), "date")
        .when(F.col("_price").isNull(), "price")
        .when(F.col("_quantity").isNull(), "quantity")
        .when(F.coalesce(F.col("_product"), F.lit("")) == "", "product")
    )
    return seen.withColumn("reject_reason", reason).drop("_first_arrival")


def clean_rows(classified: DataFrame) -> DataFrame:
    """The lines that pass every rule, typed."""
    return classified.where(F.col("reject_reason").isNull()).select(
        F.col("_id").alias("transaction_id"),
        F.col("_date").alias("date"),
        F.col("_product").alias("product_id"),
        F.col("_quantity").alias("quantity"),
        F.col("_price").alias("price"),
    )


def reject_rows(classified: DataFrame, arrival: str = "arrival_seq") -> DataFrame:
    """The failing lines with their raw id and the first rule they fail."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        arrival, "source_file", "transaction_id", "reject_reason"
    )


def audit(classified: DataFrame) -> DataFrame:
    """One row: lines read, lines exported and rejects per reason, zeros
    included."""
    reason = F.col("reject_reason")
    return classified.agg(
        F.count(F.lit(1)).alias("total_processed"),
        F.count_if(reason.isNull()).alias("exported"),
        *[F.count_if(reason == r).alias(name) for r, name in AUDIT_COLUMNS.items()],
    )


def outcomes_by_file(classified: DataFrame) -> DataFrame:
    """Lines per daily file and outcome (exported or the reject reason)."""
    return classified.groupBy(
        "source_file", F.coalesce("reject_reason", F.lit("exported")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("lines"))


def daily_sales(clean: DataFrame) -> DataFrame:
    """Per date and product: lines, units and revenue (quantity times price
    as a double; NaN and infinite prices propagate)."""
    return clean.groupBy("date", "product_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity").cast("double") * F.col("price")).alias("revenue"),
    )


def taxed_sales(clean: DataFrame, rate_factor: float = 1.19) -> DataFrame:
    """Clean sales with the tax-inclusive ``total_price``."""
    return with_tax(clean, "price", rate_factor, "total_price").select(
        "transaction_id", "price", "total_price"
    )
