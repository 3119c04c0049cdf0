"""Reference SQL (DuckDB dialect) stating what each point-of-sale job
returns, over ``raw_sales`` registered as a view."""

from __future__ import annotations

from ..functions.columns import WHITESPACE_CLASS, YMD_DASH, YMD_SLASH


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

CLASSIFIED_CTE = f"""
WITH s AS (
  SELECT *,
         {_strip('transaction_id')} AS sid,
         {_strip('date')} AS sdate,
         {_strip(f"replace({_strip('price')}, '$', '')")} AS sprice,
         {_strip('quantity')} AS sqty,
         {_strip('product_id')} AS sproduct
  FROM raw_sales
),
firsts AS (
  SELECT sid, min(arrival_seq) AS first_arrival FROM s WHERE coalesce(sid, '') <> '' GROUP BY sid
),
parsed AS (
  SELECT s.*, f.first_arrival,
         CASE WHEN (regexp_full_match(sdate, '{YMD_DASH[1:-1]}') OR regexp_full_match(sdate, '{YMD_SLASH[1:-1]}'))
                   AND CAST(split_part(replace(sdate, '/', '-'), '-', 1) AS INTEGER) >= 1
              THEN CAST(try_strptime(
                     split_part(replace(sdate, '/', '-'), '-', 1) || '-' ||
                     lpad(split_part(replace(sdate, '/', '-'), '-', 2), 2, '0') || '-' ||
                     lpad(split_part(replace(sdate, '/', '-'), '-', 3), 2, '0'), '%Y-%m-%d') AS DATE)
         END AS pdate,
         CASE WHEN regexp_full_match(sprice, '{_NUMBER}') THEN TRY_CAST(sprice AS DOUBLE)
              WHEN regexp_full_match(lower(sprice), '[+-]?(nan|inf|infinity)') THEN
                CASE WHEN lower(sprice) LIKE '%nan%' THEN CAST('nan' AS DOUBLE)
                     WHEN sprice LIKE '-%' THEN CAST('-inf' AS DOUBLE)
                     ELSE CAST('inf' AS DOUBLE) END
         END AS pprice,
         CASE WHEN regexp_full_match(sqty, '[+-]?[0-9]+') THEN TRY_CAST(sqty AS BIGINT) END AS pqty
  FROM s LEFT JOIN firsts f ON s.sid = f.sid
),
classified AS (
  SELECT *,
         CASE WHEN coalesce(sid, '') = '' THEN 'missing_id'
              WHEN arrival_seq > first_arrival THEN 'duplicate'
              WHEN pdate IS NULL THEN 'date'
              WHEN pprice IS NULL THEN 'price'
              WHEN pqty IS NULL THEN 'quantity'
              WHEN coalesce(sproduct, '') = '' THEN 'product'
         END AS reject_reason
  FROM parsed
),
clean AS (
  SELECT sid AS transaction_id, pdate AS date, sproduct AS product_id, pqty AS quantity,
         pprice AS price
  FROM classified WHERE reject_reason IS NULL
)
"""

CLEAN_SALES_SQL = CLASSIFIED_CTE + "SELECT * FROM clean"

REJECTED_SALES_SQL = CLASSIFIED_CTE + """
SELECT arrival_seq, source_file, transaction_id, reject_reason
FROM classified WHERE reject_reason IS NOT NULL"""

SALES_AUDIT_SQL = CLASSIFIED_CTE + """
SELECT count(*) AS total_processed,
       count(*) FILTER (WHERE reject_reason IS NULL) AS exported,
       count(*) FILTER (WHERE reject_reason = 'missing_id') AS rejected_missing_txn,
       count(*) FILTER (WHERE reject_reason = 'duplicate') AS rejected_duplicates,
       count(*) FILTER (WHERE reject_reason = 'date') AS rejected_date,
       count(*) FILTER (WHERE reject_reason = 'price') AS rejected_price,
       count(*) FILTER (WHERE reject_reason = 'quantity') AS rejected_qty,
       count(*) FILTER (WHERE reject_reason = 'product') AS rejected_product
FROM classified"""

SALES_OUTCOMES_BY_FILE_SQL = CLASSIFIED_CTE + """
SELECT source_file, coalesce(reject_reason, 'exported') AS outcome, count(*) AS lines
FROM classified GROUP BY 1, 2"""

DAILY_PRODUCT_SALES_SQL = CLASSIFIED_CTE + """
SELECT date, product_id, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units,
       sum(CAST(quantity AS DOUBLE) * price) AS revenue
FROM clean GROUP BY date, product_id"""

TAXED_CLEAN_SALES_SQL = CLASSIFIED_CTE + """
SELECT transaction_id, price, price * 1.19 AS total_price FROM clean"""

CLEAN_SALES_WRITTEN_SQL = CLASSIFIED_CTE + "SELECT count(*) AS rows_written FROM clean"

SALES_FILES_ROUND_TRIP_SQL = """
SELECT source_file,
       row_number() OVER (PARTITION BY source_file ORDER BY arrival_seq) AS line_no,
       nullif(transaction_id, '') AS transaction_id, nullif(date, '') AS date,
       nullif(product_id, '') AS product_id, nullif(quantity, '') AS quantity,
       nullif(price, '') AS price
FROM raw_sales"""
