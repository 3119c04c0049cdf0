"""Customer jobs: history, facts with the attributes of their time, identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import history
from ..plans.identity import identity_groups
from ..plans.warehouse import Warehouse
from ..session import run_dir
from ..sources.tables import CUSTOMER_CHANGES, RAW_CUSTOMERS, read_table


def _stored_history(spark: SparkSession, folder: str) -> tuple[Warehouse, DataFrame]:
    wh = Warehouse.from_folder(spark, folder)
    path = f"{run_dir(spark, 'customer-history')}/customers"
    history.start_history(wh.stg_customers, path)
    history.apply_changes(spark, path, read_table(spark, folder, CUSTOMER_CHANGES))
    return wh, history.read_history(spark, path)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every email and country a customer has had, with the dates they were
    valid, from the staged customers and the changes reported since."""
    return _stored_history(spark, folder)[1]


def facts_with_past_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact with each customer's email and country as they were on
    the order date, joined from the stored history."""
    wh, versions = _stored_history(spark, folder)
    return history.past_order_facts(wh.stg_orders, wh.stg_customers, wh.stg_products, versions)


def customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids that belong together through emails they have shared at any
    time."""
    contacts = read_table(spark, folder, RAW_CUSTOMERS).select("customer_id", "email")
    changes = read_table(spark, folder, CUSTOMER_CHANGES).select("customer_id", "email")
    return identity_groups(contacts.unionByName(changes))
