"""Reports over the marts.

Sorted reports end in ``orderBy``; the ranked top-ten reports become a
per-partition top-k with one small merge, never a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.columns import bucket, mean_half_up
from ..operators.relational import top_k
from .marts import revenue_orders

SEGMENTS = [(1, 1, "One-Time Customers"), (2, 3, "Returning Customers")]
LOYAL_SEGMENT = "Loyal Customers (4+ orders)"


def month_label(c: str = "month") -> F.Column:
    """``Jan 2024`` style label of a month timestamp; null stays null."""
    return F.date_format(F.col(c), "MMM yyyy")


def revenue_trend(monthly: DataFrame) -> DataFrame:
    """One line per month in date order (an undated month first)."""
    return monthly.orderBy(F.col("month").asc_nulls_first()).select(
        month_label().alias("month_label"),
        "total_revenue",
        "order_count",
        "avg_order_value",
        "unique_customers",
    )


def top_category_by_month(monthly: DataFrame) -> DataFrame:
    """Each month's winning category and its revenue, in date order."""
    return monthly.orderBy(F.col("month").asc_nulls_first()).select(
        month_label().alias("month_label"), "top_category", "top_category_revenue"
    )


def _revenue_by(facts: DataFrame, key: str, name: str, aggs: list) -> DataFrame:
    grouped = revenue_orders(facts).groupBy(F.col(key).alias(name)).agg(*aggs)
    return grouped


def payment_methods(facts: DataFrame) -> DataFrame:
    """Revenue orders per payment method, largest revenue first."""
    out = _revenue_by(
        facts,
        "payment_method",
        "payment_method",
        [
            F.count_distinct("order_id").alias("total_orders"),
            F.round(F.sum("total_amount"), 2).cast(DecimalType(36, 2)).alias("total_revenue"),
        ],
    )
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("payment_method").asc_nulls_first())


def kpis(facts: DataFrame) -> DataFrame:
    """One row of totals over revenue orders, even when there are none."""
    return revenue_orders(facts).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.round(F.sum("total_amount"), 2).cast(DecimalType(36, 2)).alias("total_revenue"),
        mean_half_up("total_amount", 2, 26).alias("avg_order_value"),
    )


def category_revenue(facts: DataFrame) -> DataFrame:
    """Revenue orders per product category, largest revenue first."""
    out = _revenue_by(
        facts,
        "product_category",
        "category",
        [
            F.round(F.sum("total_amount"), 2).cast(DecimalType(36, 2)).alias("category_revenue"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
        ],
    )
    return out.orderBy(F.col("category_revenue").desc_nulls_last(), F.col("category").asc_nulls_first())


def countries(facts: DataFrame) -> DataFrame:
    """Revenue orders per customer country as staged, largest revenue first."""
    out = _revenue_by(
        facts,
        "customer_country",
        "country",
        [
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.round(F.sum("total_amount"), 2).cast(DecimalType(36, 2)).alias("total_revenue"),
        ],
    )
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("country").asc_nulls_first())


def _product_order() -> list:
    return [
        F.col("total_revenue").desc_nulls_last(),
        F.col("product_id").asc_nulls_first(),
        F.col("product_name").asc_nulls_first(),
    ]


def top_products(products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` catalogue rows with the most revenue over every status."""
    return top_k(products, _product_order(), k).select(
        "product_name",
        "category",
        "brand",
        "total_units_sold",
        "confirmed_units_sold",
        "total_revenue",
    )


def product_ranking(products: DataFrame) -> DataFrame:
    """Every catalogue row ranked by revenue, no limit."""
    return products.orderBy(*_product_order()).select(
        "product_name", "category", "total_revenue", "total_units_sold"
    )


def _customer_order() -> list:
    return [F.col("lifetime_value").desc_nulls_last(), F.col("customer_id").asc_nulls_first()]


def top_customers(customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest lifetime value."""
    buyers = customers.where(F.col("lifetime_value").isNotNull())
    return top_k(buyers, _customer_order(), k).select(
        "full_name",
        "country",
        "total_orders",
        "completed_orders",
        "lifetime_value",
        "avg_order_value",
        "return_rate_pct",
    )


def customer_ranking(customers: DataFrame) -> DataFrame:
    """Every buying customer ranked by lifetime value, no limit."""
    buyers = customers.where(F.col("lifetime_value").isNotNull())
    return buyers.orderBy(*_customer_order()).select(
        "full_name", "country", "total_orders", "lifetime_value"
    )


def customer_segments(customers: DataFrame) -> DataFrame:
    """Buyers counted as one-time, returning or loyal by order count."""
    buyers = customers.where(F.col("total_orders").isNotNull())
    return buyers.groupBy(
        bucket("total_orders", SEGMENTS, LOYAL_SEGMENT).alias("customer_segment")
    ).agg(F.count("customer_id").alias("customer_count"))
