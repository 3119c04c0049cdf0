"""Warehouse jobs: each takes a session and the folder holding the raw shop
tables and returns the requested model, report or check as a DataFrame."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..operators import quality
from ..operators.relational import filter_by
from ..plans import incremental, reports, staging
from ..plans.marts import REVENUE_STATUSES, delivered_value
from ..plans.warehouse import MODELS, ORDER_STATUSES, Warehouse, check_report
from ..session import materialize, run_dir, use_utc
from ..sources.catalog import publish_table
from ..sources.tables import ORDER_UPDATES, RAW_ORDERS, read_table


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.from_folder(spark, folder)


def staged_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).stg_orders


def staged_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).stg_customers


def staged_products(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).stg_products


def order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order fact and store it partitioned by order month below
    the shared folder; returns the stored table."""
    path = f"{run_dir(spark, 'fct-orders')}/fct_orders"
    incremental.write_full(_wh(spark, folder).fct_orders, path)
    return incremental.read_stored(spark, path)


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_customers


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_products


def monthly_revenue_mart(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).monthly_revenue


def delivered_value_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return delivered_value(_wh(spark, folder).fct_orders)


def revenue_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_trend(_wh(spark, folder).monthly_revenue)


def payment_methods_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_methods(_wh(spark, folder).fct_orders)


def kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpis(_wh(spark, folder).fct_orders)


def top_products_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(_wh(spark, folder).dim_products)


def category_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_revenue(_wh(spark, folder).fct_orders)


def top_category_by_month_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_category_by_month(_wh(spark, folder).monthly_revenue)


def top_customers_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(_wh(spark, folder).dim_customers)


def countries_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.countries(_wh(spark, folder).fct_orders)


def customer_segments_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_segments(_wh(spark, folder).dim_customers)


def product_ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_ranking(_wh(spark, folder).dim_products)


def customer_ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_ranking(_wh(spark, folder).dim_customers)


def orders_in_country_above(
    spark: SparkSession, folder: str, country: str | None = "India", min_amount=0
) -> DataFrame:
    """Fact rows of one customer country above a strict minimum amount;
    either filter is skipped when its parameter is None."""
    facts = _wh(spark, folder).fct_orders
    kept = filter_by(facts, customer_country__eq=country, total_amount__gt=min_amount)
    return kept.select("order_id", "customer_country", "total_amount")


# Checks


def null_order_fields(spark: SparkSession, folder: str) -> DataFrame:
    return quality.not_null(_wh(spark, folder).stg_orders, staging.ORDER_COLUMNS)


def repeated_customer_emails(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unique(_wh(spark, folder).stg_customers, "email", "occurrences")


def unexpected_order_statuses(spark: SparkSession, folder: str) -> DataFrame:
    return quality.accepted(_wh(spark, folder).stg_orders, "status", ORDER_STATUSES, "n_records")


def orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.broken_references(
        wh.fct_orders,
        [
            ("customer_id", wh.stg_customers, "customer_id"),
            ("product_id", wh.stg_products, "product_id"),
        ],
    )


def non_positive_quantities(spark: SparkSession, folder: str) -> DataFrame:
    return quality.none_where(
        _wh(spark, folder).stg_orders, F.col("quantity") <= 0, ["order_id", "quantity"]
    )


def warehouse_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """Grade the fifty declared checks. Every model is built once, from the
    stored ones it reads, and stored below the shared folder; the checks then
    scan stored rows."""
    wh = _wh(spark, folder)
    for name in MODELS:
        wh.pin(name, materialize(wh.model(name), f"checked-{name}"))
    report = materialize(check_report(wh.models()), "check-report")
    publish_table(report, "check_results", AUDIT_SCHEMA)
    return report


AUDIT_SCHEMA = "audit"
FRESHNESS_AS_OF = datetime(2025, 3, 1, tzinfo=timezone.utc)


def order_source_freshness(spark: SparkSession, folder: str, as_of: datetime = FRESHNESS_AS_OF) -> DataFrame:
    use_utc(spark)
    sources = {
        RAW_ORDERS: read_table(spark, folder, RAW_ORDERS),
        ORDER_UPDATES: read_table(spark, folder, ORDER_UPDATES),
    }
    return quality.freshness(spark, sources, "loaded_at", as_of)


def dropped_staging_rows(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return staging.dropped_order_rows(read_table(spark, folder, RAW_ORDERS))


def raw_duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids on two or more raw rows, with rows and distinct versions
    (all columns but the load time, nulls equal)."""
    raw = read_table(spark, folder, RAW_ORDERS)
    content = [c for c in raw.columns if c != "loaded_at"]
    return (
        raw.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            # A struct is never null, so rows with null fields still count.
            F.count_distinct(F.struct(*content)).alias("versions"),
        )
        .where(F.col("copies") > 1)
    )


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """One row reconciling revenue across the fact and the marts."""
    wh = _wh(spark, folder)
    facts = wh.fct_orders
    known = wh.stg_customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    unmatched = facts.join(known, "customer_id", "left_anti")
    money = DecimalType(38, 2)

    def total(df: DataFrame, name: str, value) -> DataFrame:
        return df.agg(F.sum(value).cast(money).alias("v")).select(F.lit(name).alias("k"), "v")

    parts = [
        total(facts, "fact_all_statuses", F.col("total_amount")),
        total(
            facts,
            "fact_revenue_orders",
            F.when(F.col("status").isin(*REVENUE_STATUSES), F.col("total_amount")),
        ),
        total(wh.dim_customers, "customers_lifetime", F.col("lifetime_value")),
        total(wh.dim_products, "products_revenue", F.col("total_revenue")),
        total(wh.monthly_revenue, "months_revenue", F.col("total_revenue")),
        total(unmatched, "unmatched_customer_amount", F.col("total_amount")),
    ]
    types = {
        "fact_all_statuses": DecimalType(35, 2),
        "fact_revenue_orders": DecimalType(35, 2),
        "customers_lifetime": money,
        "products_revenue": money,
        "months_revenue": money,
        "unmatched_customer_amount": DecimalType(35, 2),
    }
    # Six one-row totals folded into one row by a tiny aggregate.
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.agg(
        *[F.max(F.when(F.col("k") == name, F.col("v"))).cast(t).alias(name) for name, t in types.items()]
    )
