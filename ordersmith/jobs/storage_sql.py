"""Reference SQL (DuckDB dialect) stating what the storage jobs return,
over the raw tables registered as views under their own names."""

from __future__ import annotations

from .warehouse_sql import CHECK_SUITE_SQL, WAREHOUSE_CTES, warehouse_ctes

BOTH_LOADS = "(SELECT * FROM raw_orders UNION ALL SELECT * FROM order_updates)"

SEED_COUNTS_SQL = """
SELECT 'raw_orders' AS table_name, count(*) AS row_count FROM raw_orders
UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers
UNION ALL SELECT 'raw_products', count(*) FROM raw_products"""

STAGED_ORDERS_VIEW_SQL = warehouse_ctes(BOTH_LOADS) + "SELECT * FROM stg_orders"

MONTHLY_REVENUE_TABLE_SQL = WAREHOUSE_CTES + "SELECT * FROM monthly_revenue"

UPSERTED_ORDERS_SQL = (
    warehouse_ctes("raw_orders")
    + ", "
    + warehouse_ctes("order_updates", prefix="d_")[len("WITH"):]
    + """
SELECT * FROM stg_orders WHERE order_id NOT IN (SELECT order_id FROM d_stg_orders)
UNION ALL SELECT * FROM d_stg_orders"""
)

RESTATED_REVENUE_SQL = f"""
WITH both_versions AS (
  SELECT order_date, status, quantity * unit_price AS amount, false AS is_new
  FROM ({WAREHOUSE_CTES} SELECT * FROM stg_orders)
  UNION ALL
  SELECT order_date, status, quantity * unit_price, true FROM ({UPSERTED_ORDERS_SQL})
),
months AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         count(*) FILTER (NOT is_new) AS orders_before, count(*) FILTER (is_new) AS orders_after,
         CAST(coalesce(sum(amount) FILTER (NOT is_new), 0) AS DECIMAL(35,2)) AS revenue_before,
         CAST(coalesce(sum(amount) FILTER (is_new), 0) AS DECIMAL(35,2)) AS revenue_after
  FROM both_versions WHERE status IN ('DELIVERED', 'SHIPPED') GROUP BY 1
)
SELECT *, CAST(revenue_after - revenue_before AS DECIMAL(36,2)) AS revenue_change FROM months"""

INCREMENTAL_FACTS_SQL = (
    warehouse_ctes("raw_orders")
    + ", "
    + warehouse_ctes(BOTH_LOADS, prefix="n_")[len("WITH"):]
    + """,
delta AS (
  SELECT * FROM n_fct_orders
  WHERE order_date > (SELECT max(order_date) FROM fct_orders)
     OR ((SELECT max(order_date) FROM fct_orders) IS NULL AND order_date IS NOT NULL)
)
SELECT * FROM fct_orders WHERE order_id NOT IN (SELECT order_id FROM delta)
UNION ALL SELECT * FROM delta"""
)

ARCHIVE_SQL = "SELECT * FROM legacy_orders"

CURRENCY_FROM_CENTS_SQL = """
SELECT DISTINCT unit_price_cents,
       CAST(CAST(unit_price_cents AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(14,2)) AS dollars
FROM raw_orders"""

GROSS_PRICES_SQL = WAREHOUSE_CTES + """
SELECT 'stg_orders' AS source_table, order_id AS record_id, unit_price AS net,
       CAST(round(unit_price * CAST(1.19 AS DECIMAL(3,2)), 2) AS DECIMAL(18,2)) AS gross
FROM stg_orders
UNION ALL
SELECT 'legacy_orders', order_id, unit_price,
       CAST(round(unit_price * CAST(1.19 AS DECIMAL(3,2)), 2) AS DECIMAL(18,2))
FROM legacy_orders"""

BACKFILLED_FACTS_SQL = WAREHOUSE_CTES + """
SELECT * FROM fct_orders
UNION ALL
SELECT l.order_id, l.customer_id, l.product_id, l.order_date, l.quantity, l.unit_price,
       CAST(l.quantity * l.unit_price AS DECIMAL(25,2)) AS total_amount, l.status, l.payment_method,
       c.full_name, c.country, p.product_name, p.category, p.brand
FROM legacy_orders l
LEFT JOIN stg_customers c ON l.customer_id = c.customer_id
LEFT JOIN stg_products p ON l.product_id = p.product_id"""

_MODEL_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{m}' AS model, count(*) AS row_count FROM {m}"
    for m in (
        "stg_orders", "stg_customers", "stg_products", "fct_orders", "dim_customers",
        "dim_products", "monthly_revenue",
    )
)

WAREHOUSE_BUILD_SQL = f"""
WITH checks AS ({CHECK_SUITE_SQL}),
counts AS ({WAREHOUSE_CTES} {_MODEL_COUNTS})
SELECT c.model, c.row_count,
       (SELECT count(*) FROM checks k WHERE k.model = c.model AND k.failures > 0) AS failed_checks
FROM counts c"""
