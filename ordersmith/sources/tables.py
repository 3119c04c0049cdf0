"""Reading the shop's tables.

Each table is one Parquet dataset named after the table inside a source
folder. Reads are lazy: filters and column selections of the jobs reach the
Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_ORDERS = "raw_orders"
ORDER_UPDATES = "order_updates"
RAW_CUSTOMERS = "raw_customers"
RAW_PRODUCTS = "raw_products"
RAW_SALES = "raw_sales"
RETAIL_MESSAGES = "retail_messages"
LEGACY_ORDERS = "legacy_orders"
CUSTOMER_CHANGES = "customer_changes"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
