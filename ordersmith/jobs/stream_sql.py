"""Reference SQL (DuckDB dialect) for the stream jobs whose result SQL can
state without decoding JSON payloads."""

from __future__ import annotations

_ORDER_COLUMNS = (
    "order_id, customer_id, product_id, order_date, quantity, unit_price_cents, status, "
    "payment_method, timezone('UTC', loaded_at) AS loaded_at"
)

ORDER_FILES_TO_BRONZE_SQL = f"""
SELECT {_ORDER_COLUMNS} FROM raw_orders
UNION ALL
SELECT {_ORDER_COLUMNS} FROM order_updates"""
