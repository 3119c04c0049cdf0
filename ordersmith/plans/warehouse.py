"""The layered warehouse over the raw shop tables, and its declared checks.

``Warehouse`` wires bronze (raw tables) to silver (staged models) to gold
(the fact and marts) as lazy DataFrames; nothing runs until a model is
written or read. Each model is defined once and shared by the reports and
checks that read it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import TableChecks, run_checks
from ..session import use_utc
from ..sources.tables import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS, read_table
from . import marts, staging

ORDER_STATUSES = ("DELIVERED", "SHIPPED", "CANCELLED", "RETURNED")
PAYMENT_METHODS = ("credit_card", "debit_card", "paypal")
PRODUCT_CATEGORIES = ("Electronics", "Accessories")

MODELS = (
    "stg_orders",
    "stg_customers",
    "stg_products",
    "fct_orders",
    "dim_customers",
    "dim_products",
    "monthly_revenue",
)


class Warehouse:
    """Lazy models of the warehouse built from three raw DataFrames."""

    def __init__(self, raw_orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame):
        self.raw_orders = raw_orders
        self.raw_customers = raw_customers
        self.raw_products = raw_products

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Warehouse":
        use_utc(spark)
        return cls(
            read_table(spark, folder, RAW_ORDERS),
            read_table(spark, folder, RAW_CUSTOMERS),
            read_table(spark, folder, RAW_PRODUCTS),
        )

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw_orders)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw_customers)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stage_products(self.raw_products)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.order_facts(self.stg_orders, self.stg_customers, self.stg_products)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.customer_dim(self.stg_customers, self.fct_orders, self.stg_products)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.product_dim(self.stg_products, self.fct_orders)

    @cached_property
    def monthly_revenue(self) -> DataFrame:
        return marts.monthly_revenue(self.fct_orders, self.stg_products)

    def pin(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (a published or stored copy) as model ``name`` from now
        on, so models built later read it instead of recomputing it."""
        if name not in MODELS:
            raise KeyError(name)
        self.__dict__[name] = df

    def model(self, name: str) -> DataFrame:
        if name not in MODELS:
            raise KeyError(name)
        return getattr(self, name)

    def models(self) -> dict[str, DataFrame]:
        return {name: self.model(name) for name in MODELS}


def declared_checks() -> list[TableChecks]:
    """The warehouse's fifty declared checks, by model."""
    return [
        TableChecks(
            "stg_orders",
            not_null=staging.ORDER_COLUMNS,
            unique=["order_id"],
            accepted={"status": ORDER_STATUSES, "payment_method": PAYMENT_METHODS},
            custom={"custom": ("quantity", "quantity <= 0")},
        ),
        TableChecks(
            "stg_customers",
            not_null=staging.CUSTOMER_COLUMNS,
            unique=["customer_id", "email"],
        ),
        TableChecks(
            "stg_products",
            not_null=staging.PRODUCT_COLUMNS,
            unique=["product_id"],
            accepted={"category": PRODUCT_CATEGORIES},
        ),
        TableChecks(
            "fct_orders",
            not_null=marts.FACT_COLUMNS[: marts.FACT_COLUMNS.index("status") + 1],
            unique=["order_id"],
            accepted={"status": ORDER_STATUSES},
            relationships={
                "customer_id": ("stg_customers", "customer_id"),
                "product_id": ("stg_products", "product_id"),
            },
        ),
        TableChecks("dim_customers", not_null=["customer_id", "full_name"], unique=["customer_id"]),
        TableChecks(
            "dim_products",
            not_null=["product_id", "product_name", "category"],
            unique=["product_id"],
        ),
        TableChecks(
            "monthly_revenue",
            not_null=["month", "order_count", "total_revenue"],
            unique=["month"],
        ),
    ]


def check_report(models: dict[str, DataFrame]) -> DataFrame:
    """Run the declared checks over built models."""
    return run_checks(models, declared_checks())
