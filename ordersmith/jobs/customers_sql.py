"""Reference SQL (DuckDB dialect) stating what the customer jobs return."""

from __future__ import annotations

from .warehouse_sql import WAREHOUSE_CTES, title_case

HISTORY_CTES = (
    WAREHOUSE_CTES
    + f""",
states AS (
  SELECT customer_id, email, country, CAST(NULL AS DATE) AS day FROM stg_customers
  UNION ALL
  SELECT customer_id, lower(trim(email)), {title_case('country')}, CAST(changed_at AS DATE)
  FROM customer_changes
  WHERE customer_id IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL)
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, CAST(changed_at AS DATE) ORDER BY changed_at DESC, change_id DESC) = 1
),
versions AS (
  SELECT customer_id, email, country, day AS valid_from
  FROM (
    SELECT *, lag(email) OVER w AS old_email, lag(country) OVER w AS old_country
    FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY day NULLS FIRST)
  )
  WHERE day IS NULL OR email IS DISTINCT FROM old_email OR country IS DISTINCT FROM old_country
),
customer_history AS (
  SELECT *, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
  FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
"""
)

CUSTOMER_HISTORY_SQL = HISTORY_CTES + "SELECT * FROM customer_history"

FACTS_WITH_PAST_CUSTOMERS_SQL = (
    HISTORY_CTES
    + """
SELECT f.* EXCLUDE (customer_name, customer_country, product_name, product_category, brand),
       f.customer_name, h.email AS customer_email, h.country AS customer_country,
       f.product_name, f.product_category, f.brand
FROM fct_orders f LEFT JOIN customer_history h
  ON f.customer_id = h.customer_id AND f.order_date IS NOT NULL
 AND (h.valid_from IS NULL OR h.valid_from <= f.order_date)
 AND (h.valid_to IS NULL OR h.valid_to > f.order_date)"""
)
