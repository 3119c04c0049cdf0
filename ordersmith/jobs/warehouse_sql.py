"""Reference SQL (DuckDB dialect) stating what each warehouse job returns.

Each constant is a complete query over the raw tables registered as views
under their own names. Tests run them in DuckDB and compare the results
with the Spark jobs. Money stays decimal; means and rates are rounded
half-up in exact integer arithmetic.
"""

from __future__ import annotations


def _half_up(units: str, n: str, scale: int, precision: int) -> str:
    """``units / n`` rounded half-up to whole units, shown with ``scale``
    decimals; ``units`` is already in units of 10**-scale."""
    step = f"CAST(0.{'0' * (scale - 1)}1 AS DECIMAL({scale},{scale}))"
    q = f"(sign({units}) * ((2 * abs({units}) + ({n})) // (2 * ({n}))))"
    return f"CASE WHEN ({n}) > 0 THEN CAST(CAST({q} AS HUGEINT) * {step} AS DECIMAL({precision},{scale})) END"


def _mean_money(col: str, precision: int) -> str:
    return _half_up(f"CAST(sum({col}) * 100 AS HUGEINT)", f"count({col})", 2, precision)


def title_case(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NOT NULL THEN array_to_string(list_transform("
        f"string_split(lower(trim({col})), ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') END"
    )


STAGED_ORDERS_CTE = """
stg_orders AS (
  SELECT order_id, customer_id, product_id,
         CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date,
         quantity,
         CAST(CAST(unit_price_cents AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(14,2)) AS unit_price,
         upper(trim(status)) AS status,
         lower(trim(payment_method)) AS payment_method
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY order_date NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST,
               quantity NULLS FIRST, unit_price_cents NULLS FIRST, status NULLS FIRST,
               payment_method NULLS FIRST, loaded_at NULLS FIRST) AS rn
    FROM raw_orders WHERE order_id IS NOT NULL
  ) WHERE rn = 1 AND quantity > 0
)"""

WAREHOUSE_CTES = (
    "WITH"
    + STAGED_ORDERS_CTE
    + f""",
stg_customers AS (
  SELECT customer_id, trim(first_name) AS first_name, trim(last_name) AS last_name,
         trim(first_name) || ' ' || trim(last_name) AS full_name,
         lower(trim(email)) AS email,
         CAST(strptime(signup_date, '%Y-%m-%d') AS DATE) AS signup_date,
         {title_case('country')} AS country
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY signup_date NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
               email NULLS FIRST, country NULLS FIRST) AS rn
    FROM raw_customers
  ) WHERE rn = 1
),
stg_products AS (
  SELECT product_id, trim(product_name) AS product_name, {title_case('category')} AS category,
         trim(brand) AS brand
  FROM raw_products
),
fct_orders AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.quantity, o.unit_price,
         CAST(o.quantity * o.unit_price AS DECIMAL(25,2)) AS total_amount,
         o.status, o.payment_method,
         c.full_name AS customer_name, c.country AS customer_country,
         p.product_name, p.category AS product_category, p.brand
  FROM stg_orders o
  LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
  LEFT JOIN stg_products p ON o.product_id = p.product_id
),
dim_customers AS (
  SELECT c.customer_id, c.full_name, c.email, c.country, c.signup_date,
         m.first_order_date, m.last_order_date, m.total_orders, m.completed_orders,
         m.lifetime_value, m.avg_order_value, m.return_rate_pct
  FROM stg_customers c LEFT JOIN (
    SELECT customer_id,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           count(DISTINCT order_id) AS total_orders,
           count(*) FILTER (WHERE status = 'DELIVERED') AS completed_orders,
           CAST(sum(total_amount) AS DECIMAL(35,2)) AS lifetime_value,
           {_mean_money('total_amount', 26)} AS avg_order_value,
           {_half_up("1000 * count(*) FILTER (WHERE status = 'RETURNED')", 'count(*)', 1, 26)} AS return_rate_pct
    FROM fct_orders GROUP BY customer_id
  ) m ON c.customer_id = m.customer_id
),
dim_products AS (
  SELECT p.product_id, p.product_name, p.category, p.brand,
         m.total_orders, m.total_units_sold, m.confirmed_units_sold, m.total_revenue,
         m.avg_selling_price
  FROM stg_products p LEFT JOIN (
    SELECT product_id,
           count(DISTINCT order_id) AS total_orders,
           CAST(sum(quantity) AS BIGINT) AS total_units_sold,
           CAST(sum(CASE WHEN status = 'DELIVERED' THEN quantity ELSE 0 END) AS BIGINT) AS confirmed_units_sold,
           CAST(sum(total_amount) AS DECIMAL(36,2)) AS total_revenue,
           {_mean_money('unit_price', 15)} AS avg_selling_price
    FROM fct_orders GROUP BY product_id
  ) m ON p.product_id = m.product_id
),
revenue_orders AS (
  SELECT *, CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month
  FROM fct_orders WHERE status IN ('DELIVERED', 'SHIPPED')
),
month_totals AS (
  SELECT month,
         count(DISTINCT order_id) AS order_count,
         count(DISTINCT customer_id) AS unique_customers,
         CAST(sum(quantity) AS BIGINT) AS total_units_sold,
         CAST(sum(total_amount) AS DECIMAL(36,2)) AS total_revenue,
         {_mean_money('total_amount', 26)} AS avg_order_value,
         {_half_up('CAST(sum(total_amount) * 100 AS HUGEINT)', 'count(DISTINCT customer_id)', 2, 35)} AS revenue_per_customer
  FROM revenue_orders GROUP BY month
),
month_winners AS (
  SELECT month, product_category, rev FROM (
    SELECT month, product_category, sum(total_amount) AS rev,
           row_number() OVER (PARTITION BY month ORDER BY sum(total_amount) DESC,
                              product_category ASC NULLS FIRST) AS rn
    FROM revenue_orders GROUP BY month, product_category
  ) WHERE rn = 1
),
monthly_revenue AS (
  SELECT t.month, t.order_count, t.unique_customers, t.total_units_sold, t.total_revenue,
         t.avg_order_value, t.revenue_per_customer,
         w.product_category AS top_category,
         CAST(w.rev AS DECIMAL(36,2)) AS top_category_revenue
  FROM month_totals t LEFT JOIN month_winners w ON t.month IS NOT DISTINCT FROM w.month
)
"""
)

STAGED_ORDERS_SQL = WAREHOUSE_CTES + "SELECT * FROM stg_orders"
STAGED_CUSTOMERS_SQL = WAREHOUSE_CTES + "SELECT * FROM stg_customers"
STAGED_PRODUCTS_SQL = WAREHOUSE_CTES + "SELECT * FROM stg_products"
ORDER_FACT_SQL = WAREHOUSE_CTES + "SELECT * FROM fct_orders"
CUSTOMER_DIMENSION_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_customers"
PRODUCT_DIMENSION_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_products"
MONTHLY_REVENUE_SQL = WAREHOUSE_CTES + "SELECT * FROM monthly_revenue"

DELIVERED_VALUE_SQL = WAREHOUSE_CTES + """
SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(35,2)) AS delivered_value
FROM fct_orders WHERE status = 'DELIVERED' GROUP BY customer_id"""

REVENUE_TREND_SQL = WAREHOUSE_CTES + """
SELECT strftime(month, '%b %Y') AS month_label, total_revenue, order_count, avg_order_value,
       unique_customers
FROM monthly_revenue ORDER BY month NULLS FIRST"""

TOP_CATEGORY_BY_MONTH_SQL = WAREHOUSE_CTES + """
SELECT strftime(month, '%b %Y') AS month_label, top_category, top_category_revenue
FROM monthly_revenue ORDER BY month NULLS FIRST"""

PAYMENT_METHODS_SQL = WAREHOUSE_CTES + """
SELECT payment_method, count(DISTINCT order_id) AS total_orders,
       CAST(sum(total_amount) AS DECIMAL(36,2)) AS total_revenue
FROM revenue_orders GROUP BY payment_method
ORDER BY total_revenue DESC NULLS LAST, payment_method ASC NULLS FIRST"""

KPIS_SQL = WAREHOUSE_CTES + f"""
SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
       CAST(sum(total_amount) AS DECIMAL(36,2)) AS total_revenue,
       {_mean_money('total_amount', 26)} AS avg_order_value
FROM revenue_orders"""

CATEGORY_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT product_category AS category, CAST(sum(total_amount) AS DECIMAL(36,2)) AS category_revenue,
       count(DISTINCT order_id) AS order_count, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM revenue_orders GROUP BY product_category
ORDER BY category_revenue DESC NULLS LAST, category ASC NULLS FIRST"""

COUNTRIES_SQL = WAREHOUSE_CTES + """
SELECT customer_country AS country, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(total_amount) AS DECIMAL(36,2)) AS total_revenue
FROM revenue_orders GROUP BY customer_country
ORDER BY total_revenue DESC NULLS LAST, country ASC NULLS FIRST"""

TOP_PRODUCTS_SQL = WAREHOUSE_CTES + """
SELECT product_name, category, brand, total_units_sold, confirmed_units_sold, total_revenue
FROM dim_products
ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST
LIMIT 10"""

PRODUCT_RANKING_SQL = WAREHOUSE_CTES + """
SELECT product_name, category, total_revenue, total_units_sold
FROM dim_products
ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST"""

TOP_CUSTOMERS_SQL = WAREHOUSE_CTES + """
SELECT full_name, country, total_orders, completed_orders, lifetime_value, avg_order_value,
       return_rate_pct
FROM dim_customers WHERE lifetime_value IS NOT NULL
ORDER BY lifetime_value DESC, customer_id ASC NULLS FIRST LIMIT 10"""

CUSTOMER_RANKING_SQL = WAREHOUSE_CTES + """
SELECT full_name, country, total_orders, lifetime_value
FROM dim_customers WHERE lifetime_value IS NOT NULL
ORDER BY lifetime_value DESC, customer_id ASC NULLS FIRST"""

CUSTOMER_SEGMENTS_SQL = WAREHOUSE_CTES + """
SELECT CASE WHEN total_orders = 1 THEN 'One-Time Customers'
            WHEN total_orders BETWEEN 2 AND 3 THEN 'Returning Customers'
            ELSE 'Loyal Customers (4+ orders)' END AS customer_segment,
       count(customer_id) AS customer_count
FROM dim_customers WHERE total_orders IS NOT NULL GROUP BY 1"""

ORDERS_IN_COUNTRY_ABOVE_SQL = WAREHOUSE_CTES + """
SELECT order_id, customer_country, total_amount FROM fct_orders
WHERE customer_country = 'India' AND total_amount > 0"""

NULL_ORDER_FIELDS_SQL = WAREHOUSE_CTES + """
SELECT * FROM stg_orders
WHERE order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR order_date IS NULL
   OR quantity IS NULL OR unit_price IS NULL OR status IS NULL OR payment_method IS NULL"""

REPEATED_CUSTOMER_EMAILS_SQL = WAREHOUSE_CTES + """
SELECT email, count(*) AS occurrences FROM stg_customers
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1"""

UNEXPECTED_ORDER_STATUSES_SQL = WAREHOUSE_CTES + """
SELECT status, count(*) AS n_records FROM stg_orders
WHERE status IS NOT NULL AND status NOT IN ('DELIVERED', 'SHIPPED', 'CANCELLED', 'RETURNED')
GROUP BY status"""

ORPHAN_FACT_KEYS_SQL = WAREHOUSE_CTES + """
SELECT order_id, 'customer_id' AS column_name, customer_id AS value FROM fct_orders f
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = f.customer_id)
UNION ALL
SELECT order_id, 'product_id' AS column_name, product_id AS value FROM fct_orders f
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = f.product_id)"""

NON_POSITIVE_QUANTITIES_SQL = WAREHOUSE_CTES + """
SELECT order_id, quantity FROM stg_orders WHERE quantity <= 0"""


def _suite_sql() -> str:
    from ..plans.warehouse import declared_checks

    parts = []
    for checks in declared_checks():
        m = checks.model
        for c in checks.not_null:
            parts.append(
                f"SELECT '{m}' AS model, 'not_null' AS check_name, '{c}' AS column_name, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {m}"
            )
        for c in checks.unique:
            parts.append(
                f"SELECT '{m}', 'unique', '{c}', (SELECT count(*) FROM (SELECT {c} FROM {m} "
                f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"
            )
        for c, values in checks.accepted.items():
            listed = ", ".join(f"'{v}'" for v in values)
            parts.append(
                f"SELECT '{m}', 'accepted_values', '{c}', count(DISTINCT {c}) FILTER "
                f"(WHERE {c} NOT IN ({listed})) FROM {m}"
            )
        for c, (parent, key) in checks.relationships.items():
            parts.append(
                f"SELECT '{m}', 'relationships', '{c}', count(*) FROM {m} x WHERE {c} IS NOT NULL "
                f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = x.{c})"
            )
        for name, (column, predicate) in checks.custom.items():
            parts.append(
                f"SELECT '{m}', '{name}', '{column}', count(*) FILTER (WHERE {predicate}) FROM {m}"
            )
    body = "\nUNION ALL\n".join(parts)
    return (
        WAREHOUSE_CTES
        + f", results AS ({body})\nSELECT model, check_name, column_name, CAST(failures AS BIGINT) AS failures, "
        "CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status FROM results"
    )


CHECK_SUITE_SQL = _suite_sql()

ORDER_SOURCE_FRESHNESS_SQL = """
WITH newest AS (
  SELECT 'raw_orders' AS table_name, max(loaded_at) AS m FROM raw_orders
  UNION ALL
  SELECT 'order_updates', max(loaded_at) FROM order_updates
)
SELECT table_name, timezone('UTC', m) AS max_loaded_at,
       epoch(TIMESTAMPTZ '2025-03-01 00:00:00+00') / 3600.0 - epoch(m) / 3600.0 AS age_hours,
       CASE WHEN m IS NULL THEN 'error'
            WHEN epoch(TIMESTAMPTZ '2025-03-01 00:00:00+00') - epoch(m) <= 24 * 3600 THEN 'pass'
            WHEN epoch(TIMESTAMPTZ '2025-03-01 00:00:00+00') - epoch(m) <= 48 * 3600 THEN 'warn'
            ELSE 'error' END AS status
FROM newest"""

DROPPED_STAGING_ROWS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY order_date NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST,
               quantity NULLS FIRST, unit_price_cents NULLS FIRST, status NULLS FIRST,
               payment_method NULLS FIRST, loaded_at NULLS FIRST) AS rn,
         first_value(quantity) OVER (
      PARTITION BY order_id
      ORDER BY order_date NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST,
               quantity NULLS FIRST, unit_price_cents NULLS FIRST, status NULLS FIRST,
               payment_method NULLS FIRST, loaded_at NULLS FIRST) AS kept_qty
  FROM raw_orders WHERE order_id IS NOT NULL
)
SELECT order_id, order_date, quantity, loaded_at, 'null_id' AS reason FROM raw_orders WHERE order_id IS NULL
UNION ALL
SELECT order_id, order_date, quantity, loaded_at,
       CASE WHEN rn > 1 THEN 'superseded' ELSE 'bad_quantity' END
FROM ranked WHERE rn > 1 OR kept_qty IS NULL OR kept_qty <= 0"""

RAW_DUPLICATE_ORDERS_SQL = """
WITH versions AS (
  SELECT order_id, customer_id, product_id, order_date, quantity, unit_price_cents, status,
         payment_method, count(*) AS n
  FROM raw_orders WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM versions GROUP BY order_id HAVING sum(n) > 1"""

REVENUE_RECONCILIATION_SQL = WAREHOUSE_CTES + """
SELECT
  (SELECT CAST(sum(total_amount) AS DECIMAL(35,2)) FROM fct_orders) AS fact_all_statuses,
  (SELECT CAST(sum(total_amount) AS DECIMAL(35,2)) FROM fct_orders
     WHERE status IN ('DELIVERED', 'SHIPPED')) AS fact_revenue_orders,
  (SELECT CAST(sum(lifetime_value) AS DECIMAL(38,2)) FROM dim_customers) AS customers_lifetime,
  (SELECT CAST(sum(total_revenue) AS DECIMAL(38,2)) FROM dim_products) AS products_revenue,
  (SELECT CAST(sum(total_revenue) AS DECIMAL(38,2)) FROM monthly_revenue) AS months_revenue,
  (SELECT CAST(sum(total_amount) AS DECIMAL(35,2)) FROM fct_orders f
     WHERE customer_id IS NULL
        OR NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = f.customer_id))
    AS unmatched_customer_amount"""


def warehouse_ctes(orders_source: str = "raw_orders", prefix: str = "") -> str:
    """The warehouse CTEs with staged orders read from ``orders_source`` (a
    table name or a parenthesised query) and every CTE name prefixed."""
    sql = WAREHOUSE_CTES.replace(
        "FROM raw_orders WHERE order_id IS NOT NULL",
        f"FROM {orders_source} AS src WHERE order_id IS NOT NULL",
    )
    if prefix:
        for name in (
            "stg_orders", "stg_customers", "stg_products", "fct_orders", "dim_customers",
            "dim_products", "revenue_orders", "month_totals", "month_winners", "monthly_revenue",
        ):
            sql = sql.replace(f"{name} AS (", f"{prefix}{name} AS (")
            for ref in (f"FROM {name}", f"JOIN {name}"):
                sql = sql.replace(f"{ref} ", f"{ref.split()[0]} {prefix}{name} ").replace(
                    f"{ref}\n", f"{ref.split()[0]} {prefix}{name}\n"
                )
    return sql
