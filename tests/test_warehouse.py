import pytest

from ordersmith.jobs import warehouse as jobs
from ordersmith.jobs import warehouse_sql as sql
from ordersmith.plans import marts
from ordersmith.plans.warehouse import Warehouse, check_report

from .compare import assert_same, duck

CASES = [
    (jobs.staged_orders, sql.STAGED_ORDERS_SQL, False),
    (jobs.staged_customers, sql.STAGED_CUSTOMERS_SQL, False),
    (jobs.staged_products, sql.STAGED_PRODUCTS_SQL, False),
    (jobs.order_fact, sql.ORDER_FACT_SQL, False),
    (jobs.customer_dimension, sql.CUSTOMER_DIMENSION_SQL, False),
    (jobs.product_dimension, sql.PRODUCT_DIMENSION_SQL, False),
    (jobs.monthly_revenue_mart, sql.MONTHLY_REVENUE_SQL, False),
    (jobs.delivered_value_per_customer, sql.DELIVERED_VALUE_SQL, False),
    (jobs.revenue_trend_report, sql.REVENUE_TREND_SQL, True),
    (jobs.top_category_by_month_report, sql.TOP_CATEGORY_BY_MONTH_SQL, True),
    (jobs.payment_methods_report, sql.PAYMENT_METHODS_SQL, True),
    (jobs.kpi_report, sql.KPIS_SQL, True),
    (jobs.category_revenue_report, sql.CATEGORY_REVENUE_SQL, True),
    (jobs.countries_report, sql.COUNTRIES_SQL, True),
    (jobs.top_products_report, sql.TOP_PRODUCTS_SQL, True),
    (jobs.product_ranking_report, sql.PRODUCT_RANKING_SQL, True),
    (jobs.top_customers_report, sql.TOP_CUSTOMERS_SQL, True),
    (jobs.customer_ranking_report, sql.CUSTOMER_RANKING_SQL, True),
    (jobs.customer_segments_report, sql.CUSTOMER_SEGMENTS_SQL, False),
    (jobs.orders_in_country_above, sql.ORDERS_IN_COUNTRY_ABOVE_SQL, False),
    (jobs.null_order_fields, sql.NULL_ORDER_FIELDS_SQL, False),
    (jobs.repeated_customer_emails, sql.REPEATED_CUSTOMER_EMAILS_SQL, False),
    (jobs.unexpected_order_statuses, sql.UNEXPECTED_ORDER_STATUSES_SQL, False),
    (jobs.orphan_fact_keys, sql.ORPHAN_FACT_KEYS_SQL, False),
    (jobs.non_positive_quantities, sql.NON_POSITIVE_QUANTITIES_SQL, False),
    (jobs.warehouse_check_report, sql.CHECK_SUITE_SQL, False),
    (jobs.order_source_freshness, sql.ORDER_SOURCE_FRESHNESS_SQL, False),
    (jobs.dropped_staging_rows, sql.DROPPED_STAGING_ROWS_SQL, False),
    (jobs.raw_duplicate_orders, sql.RAW_DUPLICATE_ORDERS_SQL, False),
    (jobs.revenue_reconciliation, sql.REVENUE_RECONCILIATION_SQL, False),
]


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, query, ordered):
    assert_same(job(spark, folder), duck(folder), query, ordered)


def test_orders_with_several_rows_count_once(spark):
    schema = "order_id string, customer_id string, product_id string"
    facts = spark.createDataFrame(
        [("A", "C1", "P1"), ("A", "C1", "P1"), ("B", "C1", "P1"), ("B", "C1", "P1"), ("C", "C1", "P2"), ("D", None, None)],
        schema,
    )
    products = spark.createDataFrame([("P1",), ("P1",), ("P2",), (None,), (None,)], "product_id string")
    counted = marts.with_orders(facts, products)
    assert counted.count() == 6
    assert {r[0]: r[1] for r in counted.groupBy("customer_id").sum("orders").collect()} == {"C1": 3, None: 1}


def test_marts_and_checks_do_not_multiply_rows(spark, folder):
    wh = Warehouse.from_folder(spark, folder)
    for df in (wh.monthly_revenue, check_report(wh.models())):
        assert "Expand" not in df._jdf.queryExecution().executedPlan().toString()
