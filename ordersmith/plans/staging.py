"""Silver layer: staged orders, customers and products.

Staging keeps one row per order id and per customer id, types the text
columns and normalises codes. It does not clean free text; rows that cannot
be typed stop the job, because dirty text belongs to the cleansing job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import from_cents, full_name, title_words
from ..operators.relational import keep_first

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "unit_price",
    "status",
    "payment_method",
]
CUSTOMER_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "full_name",
    "email",
    "signup_date",
    "country",
]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "brand"]


def strict_iso_date(c: str, what: str) -> Column:
    """``yyyy-MM-dd`` text to a date; any other non-null text fails the job."""
    # coalesce parses each text once.
    return F.coalesce(
        F.try_to_date(F.col(c), "yyyy-MM-dd"),
        F.when(F.col(c).isNotNull(), F.raise_error(F.concat(F.lit(f"invalid {what}: "), F.col(c)))),
    )


def earliest_order_rows(raw: DataFrame) -> DataFrame:
    """Each non-null order id's earliest raw row: least ``order_date`` text
    (nulls first), ties by the remaining columns in table order. Keys are
    compared exactly, untrimmed."""
    return keep_first(raw.where(F.col("order_id").isNotNull()), ["order_id"], ["order_date"])


def type_orders(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type and normalise order rows: ISO date, price from cents, status
    upper-cased and payment method lower-cased after trimming. ``keep``
    columns are carried through unchanged."""
    return rows.select(
        "order_id",
        "customer_id",
        "product_id",
        strict_iso_date("order_date", "order_date").alias("order_date"),
        F.col("quantity").cast("int").alias("quantity"),
        from_cents("unit_price_cents").alias("unit_price"),
        F.upper(F.trim("status")).alias("status"),
        F.lower(F.trim("payment_method")).alias("payment_method"),
        *(keep or []),
    )


def stage_orders(raw: DataFrame) -> DataFrame:
    """Staged orders: drop null ids, keep each id's earliest row, type it,
    then keep ``quantity > 0``. Deduplication comes first, so an order whose
    earliest row has a bad quantity disappears even if a later copy is
    valid."""
    typed = type_orders(earliest_order_rows(raw))
    return typed.where(F.col("quantity") > 0)


def stage_customers(raw: DataFrame) -> DataFrame:
    """Staged customers: per id (null ids form one group) the row with the
    least signup text, names trimmed, full name built, email lower-cased,
    country title-cased."""
    first = keep_first(raw, ["customer_id"], ["signup_date"])
    return first.select(
        "customer_id",
        F.trim("first_name").alias("first_name"),
        F.trim("last_name").alias("last_name"),
        full_name("first_name", "last_name").alias("full_name"),
        F.lower(F.trim("email")).alias("email"),
        strict_iso_date("signup_date", "signup_date").alias("signup_date"),
        title_words("country").alias("country"),
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """Staged products: name and brand trimmed, category title-cased; every
    raw row stays, repeats included."""
    return raw.select(
        "product_id",
        F.trim("product_name").alias("product_name"),
        title_words("category").alias("category"),
        F.trim("brand").alias("brand"),
    )


def dropped_order_rows(raw: DataFrame) -> DataFrame:
    """Every raw order row that staging does not keep, with the reason:
    ``null_id``, ``superseded`` (another row of its id was kept; of identical
    rows all but one) or ``bad_quantity`` (the kept row's quantity is null,
    zero or negative).

    Each row gets an identity so identical copies can be told apart; the kept
    identity per id comes from the same min-over-struct aggregate staging
    uses, and the join back is a plain equi-join on the id.
    """
    rows = raw.withColumn("_rid", F.monotonically_increasing_id())
    nulls = rows.where(F.col("order_id").isNull()).select(
        "order_id", "order_date", "quantity", "loaded_at", F.lit("null_id").alias("reason")
    )
    keyed = rows.where(F.col("order_id").isNotNull())
    order_by = ["order_date"] + [c for c in raw.columns if c not in ("order_id", "order_date")] + ["_rid"]
    kept = keyed.groupBy("order_id").agg(F.min(F.struct(*order_by)).alias("_k")).select(
        "order_id",
        F.col("_k._rid").alias("_kept_rid"),
        F.col("_k.quantity").alias("_kept_qty"),
    )
    judged = keyed.join(kept, "order_id").select(
        "order_id",
        "order_date",
        "quantity",
        "loaded_at",
        F.when(F.col("_rid") != F.col("_kept_rid"), "superseded")
        .when(F.coalesce(F.col("_kept_qty") <= 0, F.lit(True)), "bad_quantity")
        .alias("reason"),
    )
    return nulls.unionByName(judged.where(F.col("reason").isNotNull()))


# The same three staging models as Spark SQL over a bronze schema, for
# publishing as catalog views that recompute from the bronze tables on every
# read. ``{bronze}`` is the schema holding the raw tables.
STAGED_ORDERS_VIEW_SQL = """
SELECT order_id, customer_id, product_id,
       coalesce(try_to_date(order_date, 'yyyy-MM-dd'),
                CASE WHEN order_date IS NOT NULL
                     THEN raise_error(concat('invalid order_date: ', order_date)) END) AS order_date,
       CAST(quantity AS INT) AS quantity,
       CAST(round(CAST(unit_price_cents AS DECIMAL(20,0)) / 100, 2) AS DECIMAL(14,2)) AS unit_price,
       upper(trim(status)) AS status,
       lower(trim(payment_method)) AS payment_method
FROM (
  SELECT order_id, k.* FROM (
    SELECT order_id,
           min(struct(order_date, customer_id, product_id, quantity, unit_price_cents, status,
                      payment_method)) AS k
    FROM {bronze}.raw_orders WHERE order_id IS NOT NULL GROUP BY order_id
  )
)
WHERE quantity > 0
"""

STAGED_CUSTOMERS_VIEW_SQL = """
SELECT customer_id, trim(first_name) AS first_name, trim(last_name) AS last_name,
       concat(trim(first_name), ' ', trim(last_name)) AS full_name,
       lower(trim(email)) AS email,
       coalesce(try_to_date(signup_date, 'yyyy-MM-dd'),
                CASE WHEN signup_date IS NOT NULL
                     THEN raise_error(concat('invalid signup_date: ', signup_date)) END) AS signup_date,
       initcap(trim(country)) AS country
FROM (
  SELECT customer_id, k.* FROM (
    SELECT customer_id, min(struct(signup_date, first_name, last_name, email, country)) AS k
    FROM {bronze}.raw_customers GROUP BY customer_id
  )
)
"""

STAGED_PRODUCTS_VIEW_SQL = """
SELECT product_id, trim(product_name) AS product_name, initcap(trim(category)) AS category,
       trim(brand) AS brand
FROM {bronze}.raw_products
"""
