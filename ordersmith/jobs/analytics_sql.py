"""Reference SQL (DuckDB dialect) stating what the exact analytics jobs
return, over the raw tables registered as views under their own names."""

from __future__ import annotations

from ..functions.columns import WHITESPACE_CLASS
from .warehouse_sql import WAREHOUSE_CTES, _half_up

BUYING = """,
buying AS (
  SELECT * FROM fct_orders
  WHERE status IN ('DELIVERED', 'SHIPPED') AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
cm AS (
  SELECT b.customer_id, b.month, f.cohort_month FROM (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM buying
  ) b JOIN (
    SELECT customer_id, min(CAST(date_trunc('month', order_date) AS DATE)) AS cohort_month
    FROM buying GROUP BY customer_id
  ) f ON b.customer_id = f.customer_id
)
"""

COHORT_RETENTION_SQL = WAREHOUSE_CTES + BUYING + f"""
SELECT a.cohort_month, a.months_since, s.cohort_size, a.active_customers,
       {_half_up('1000 * a.active_customers', 's.cohort_size', 1, 5)} AS retention_pct
FROM (
  SELECT cohort_month,
         CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER)
           AS months_since,
         count(*) AS active_customers
  FROM cm GROUP BY 1, 2
) a JOIN (
  SELECT cohort_month, count(*) AS cohort_size FROM cm WHERE month = cohort_month GROUP BY 1
) s ON a.cohort_month = s.cohort_month"""

REPEAT_PURCHASE_RATE_SQL = WAREHOUSE_CTES + BUYING + f"""
SELECT month, buyers, repeat_buyers,
       {_half_up('1000 * repeat_buyers', 'buyers', 1, 5)} AS repeat_rate_pct
FROM (
  SELECT month, count(*) AS buyers, count(*) FILTER (WHERE month > cohort_month) AS repeat_buyers
  FROM cm GROUP BY month
)"""

RFM_SCORES_SQL = WAREHOUSE_CTES + BUYING + """,
m AS (
  SELECT customer_id,
         CAST(date_diff('day', max(order_date), DATE '2025-01-01') AS INTEGER) AS recency_days,
         count(DISTINCT order_id) AS frequency,
         CAST(sum(total_amount) AS DECIMAL(35,2)) AS monetary
  FROM buying GROUP BY customer_id
),
r AS (
  SELECT *,
    row_number() OVER (ORDER BY recency_days DESC NULLS LAST, customer_id) AS rr,
    row_number() OVER (ORDER BY frequency ASC NULLS FIRST, customer_id) AS fr,
    row_number() OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) AS mr,
    count(*) OVER () AS n
  FROM m
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score
FROM r"""

ORDER_GAPS_SQL = WAREHOUSE_CTES + BUYING + """,
d AS (SELECT DISTINCT customer_id, order_date FROM buying),
g AS (
  SELECT customer_id,
         date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
  FROM d
)
SELECT customer_id, count(*) AS order_days, avg(gap) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2"""

STATUS_TRANSITIONS_SQL = WAREHOUSE_CTES + """,
latest AS (
  SELECT order_id, upper(trim(status)) AS to_status FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, status ASC NULLS FIRST) AS rn
    FROM order_updates WHERE order_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT o.status AS from_status, l.to_status, count(*) AS orders
FROM stg_orders o JOIN latest l ON o.order_id = l.order_id
WHERE l.to_status IS NOT NULL
GROUP BY 1, 2"""

SKIPPED_LATE_ORDERS_SQL = WAREHOUSE_CTES + """
SELECT u.order_id, min(CAST(try_strptime(u.order_date, '%Y-%m-%d') AS DATE)) AS order_date,
       CASE WHEN u.order_id IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
            THEN 'known' ELSE 'late' END AS kind
FROM order_updates u
WHERE u.order_id IS NOT NULL
  AND CAST(try_strptime(u.order_date, '%Y-%m-%d') AS DATE) <= (SELECT max(order_date) FROM stg_orders)
GROUP BY u.order_id"""

# Columns of the raw shop tables and whether they hold text.
RAW_COLUMNS = {
    "raw_orders": [
        ("order_id", True), ("customer_id", True), ("product_id", True), ("order_date", True),
        ("quantity", False), ("unit_price_cents", False), ("status", True),
        ("payment_method", True), ("loaded_at", False),
    ],
    "raw_customers": [
        ("customer_id", True), ("first_name", True), ("last_name", True), ("email", True),
        ("signup_date", True), ("country", True),
    ],
    "raw_products": [
        ("product_id", True), ("product_name", True), ("category", True), ("brand", True),
    ],
}


def _profile_sql() -> str:
    parts = []
    for table, columns in RAW_COLUMNS.items():
        for name, text in columns:
            blank = (
                f"count(*) FILTER (WHERE regexp_full_match({name}, '{WHITESPACE_CLASS}*'))"
                if text
                else "0"
            )
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {name} IS NULL) AS null_count, "
                f"CAST({blank} AS BIGINT) AS blank_count, count(DISTINCT {name}) AS distinct_count "
                f"FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()
