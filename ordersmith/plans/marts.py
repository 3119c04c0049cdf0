"""Gold layer: the order fact and the customer, product and monthly marts.

Revenue has two definitions here. The customer and product dimensions sum
every status, cancelled and returned included; the monthly mart and the
revenue reports count only revenue orders (delivered or shipped).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.columns import mean_half_up, per_distinct, rate_pct
from ..operators.relational import enrich, top_per_group

REVENUE_STATUSES = ("DELIVERED", "SHIPPED")
COMPLETED_STATUS = "DELIVERED"
RETURNED_STATUS = "RETURNED"

FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "unit_price",
    "total_amount",
    "status",
    "payment_method",
    "customer_name",
    "customer_country",
    "product_name",
    "product_category",
    "brand",
]


def revenue_orders(facts: DataFrame, statuses: Sequence[str] = REVENUE_STATUSES) -> DataFrame:
    """Fact rows whose status counts as revenue."""
    return facts.where(F.col("status").isin(*statuses))


def order_facts(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One fact row per staged order and matching staged product (a product
    id listed k times yields k rows), with the order amount and the
    customer's and product's attributes; orphans keep null attributes."""
    cust = customers.select(
        "customer_id",
        F.col("full_name").alias("customer_name"),
        F.col("country").alias("customer_country"),
    )
    return with_products(enrich(orders, [(cust, "customer_id")]), products).select(*FACT_COLUMNS)


def with_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with their amount and the attributes of each matching product."""
    prod = products.select(
        "product_id",
        "product_name",
        F.col("category").alias("product_category"),
        "brand",
    )
    return enrich(orders, [(prod, "product_id")]).withColumn(
        "total_amount",
        (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast(DecimalType(25, 2)),
    )


def with_orders(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``orders``: 1 on one fact row of each order and 0 on its others, so
    that a sum counts orders.

    Staged order ids are unique, so only orders of a product listed several
    times have several rows. Just these are grouped by order; counting distinct
    ids would shuffle the whole fact by order id for every mart."""
    repeated = (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_listed"))
        .where(F.col("_listed") > 1)
    )
    single = facts.join(repeated, "product_id", "left_anti").withColumn("orders", F.lit(1))
    line = F.row_number().over(Window.partitionBy("order_id").orderBy("product_id"))
    several = facts.join(repeated, "product_id", "left_semi").withColumn("orders", F.when(line == 1, 1).otherwise(0))
    return single.unionByName(several)


def customer_dim(customers: DataFrame, facts: DataFrame, products: DataFrame) -> DataFrame:
    """Per staged customer: first and last order date, order count,
    delivered rows, lifetime value (every status), mean order and return
    rate. Customers without orders keep null metrics. The fact is
    aggregated before the join, one row per customer."""
    metrics = with_orders(facts, products).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("orders").alias("total_orders"),
        F.count_if(F.col("status") == COMPLETED_STATUS).alias("completed_orders"),
        F.sum("total_amount").cast(DecimalType(35, 2)).alias("lifetime_value"),
        mean_half_up("total_amount", 2, 26).alias("avg_order_value"),
        rate_pct(F.col("status") == RETURNED_STATUS, F.lit(1), 1, 26).alias("return_rate_pct"),
    )
    dim = customers.select("customer_id", "full_name", "email", "country", "signup_date")
    # Null ids never match, so the null-id customer keeps null metrics.
    return dim.join(metrics, "customer_id", "left")


def product_dim(products: DataFrame, facts: DataFrame) -> DataFrame:
    """Per staged product row: distinct orders, units, delivered units,
    revenue over every status and the mean unit price per fact row (not
    weighted by quantity). Unsold products keep null metrics."""
    metrics = with_orders(facts, products).groupBy("product_id").agg(
        F.sum("orders").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum(F.when(F.col("status") == COMPLETED_STATUS, F.col("quantity")).otherwise(0))
        .cast("bigint")
        .alias("confirmed_units_sold"),
        F.round(F.sum("total_amount"), 2).cast(DecimalType(36, 2)).alias("total_revenue"),
        mean_half_up("unit_price", 2, 15).alias("avg_selling_price"),
    )
    dim = products.select("product_id", "product_name", "category", "brand")
    return dim.join(metrics, "product_id", "left")


def month_start(c: str) -> F.Column:
    """First instant of the date's month, as a timestamp (session zone)."""
    return F.date_trunc("month", F.col(c).cast("timestamp"))


def monthly_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Per month of revenue orders: distinct orders and customers, units,
    revenue, mean order, revenue per customer and the winning category.

    Undated revenue orders form a row with a null month; the winner is
    joined on the month with null-safe equality so that row gets one too.
    """
    rev = revenue_orders(facts).withColumn("month", month_start("order_date"))
    totals = with_orders(rev, products).groupBy("month").agg(
        F.sum("orders").alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.round(F.sum("total_amount"), 2).cast(DecimalType(36, 2)).alias("total_revenue"),
        mean_half_up("total_amount", 2, 26).alias("avg_order_value"),
        per_distinct("total_amount", "customer_id", 35).alias("revenue_per_customer"),
    )
    winners = top_per_group(
        rev, ["month"], "product_category", F.col("total_amount"), "top_category_revenue"
    ).select(
        F.col("month").alias("_wmonth"),
        F.col("product_category").alias("top_category"),
        F.round("top_category_revenue", 2).cast(DecimalType(36, 2)).alias("top_category_revenue"),
    )
    joined = totals.join(winners, totals["month"].eqNullSafe(winners["_wmonth"]), "left")
    return joined.select(
        "month",
        "order_count",
        "unique_customers",
        "total_units_sold",
        "total_revenue",
        "avg_order_value",
        "revenue_per_customer",
        "top_category",
        "top_category_revenue",
    )


def delivered_value(facts: DataFrame) -> DataFrame:
    """Sum of delivered amounts per customer (null ids form one row)."""
    return (
        facts.where(F.col("status") == COMPLETED_STATUS)
        .groupBy("customer_id")
        .agg(F.sum("total_amount").cast(DecimalType(35, 2)).alias("delivered_value"))
    )


def revenue_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Revenue orders and revenue per month in two versions of the orders table,
    and the change. Orders without a date have a row of their own."""
    amount = (F.col("quantity") * F.col("unit_price")).cast("decimal(25,2)")
    month = F.trunc("order_date", "month").alias("month")

    def version(orders: DataFrame, name: str) -> DataFrame:
        sold = orders.where(F.col("status").isin(*REVENUE_STATUSES))
        return sold.select(month, F.lit(name).alias("version"), amount.alias("amount"))

    is_new = F.col("version") == "after"
    totals = version(before, "before").union(version(after, "after")).groupBy("month").agg(
        F.count_if(~is_new).alias("orders_before"),
        F.count_if(is_new).alias("orders_after"),
        *[
            F.coalesce(F.sum(F.when(F.col("version") == v, F.col("amount"))), F.lit(0)).cast("decimal(35,2)").alias(f"revenue_{v}")
            for v in ("before", "after")
        ],
    )
    change = (F.col("revenue_after") - F.col("revenue_before")).cast("decimal(36,2)")
    return totals.withColumn("revenue_change", change)
