"""Operators and column rules on small hand-made rows (made up for the test)."""

import datetime as dt
from decimal import Decimal
from pyspark.sql import functions as F

from ordersmith.functions.columns import (
    half_up_ratio,
    mean_half_up,
    register_sql_functions,
    strip,
    title_words,
    to_date_any,
    to_price,
    to_whole,
)
from ordersmith.operators.quality import freshness
from ordersmith.operators.relational import filter_by, first_seen, keep_first, upsert
from ordersmith.plans.cleansing import audit, classify_sales, clean_rows
from ordersmith.plans.staging import dropped_order_rows, stage_orders
from ordersmith.sources.catalog import schema_name


def test_strip_removes_unicode_outer_whitespace(spark):
    df = spark.createDataFrame([("　 a b\t\x1c",), ("\xa0",), (None,)], "s string")
    assert [r[0] for r in df.select(strip("s")).collect()] == ["a b", "", None]


def test_price_parser(spark):
    cases = {
        "$12.50": 12.5, " $ 3 ": 3.0, "1e3": 1000.0, "+3": 3.0, "-3.00": -3.0, ".5": 0.5,
        "1,000": None, "1d": None, "1f": None, "0x1p3": None, "1_000": None, "N/A": None,
        "$$4.10": 4.1, "": None, "12.5d": None, "free": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [("nan",), ("-inf",), ("Infinity",)], "p string")
    got = {r.p: r.v for r in df.select("p", to_price("p").alias("v")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got["nan"] != got["nan"]
    assert got["-inf"] == float("-inf") and got["Infinity"] == float("inf")


def test_whole_number_parser(spark):
    cases = {"2": 2, " -7 ": -7, "+5": 5, "2.0": None, "two": None, "٣": None,
             "99999999999999999999": None, "1_000": None}
    df = spark.createDataFrame([(k,) for k in cases], "q string")
    got = {r.q: r.v for r in df.select("q", to_whole("q").alias("v")).collect()}
    assert got == cases


def test_date_parser(spark):
    cases = {
        "2021-03-04": dt.date(2021, 3, 4), "2021/3/4": dt.date(2021, 3, 4), " 2021-3-4 ": dt.date(2021, 3, 4),
        "2021-02-30": None, "2021": None, "2021-03-04 10:00": None, "0000-01-01": None,
        "2021-03- 4": None, "2021-03/04": None, "yesterday": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.v for r in df.select("d", to_date_any("d").alias("v")).collect()}
    assert got == cases


def test_title_words(spark):
    df = spark.createDataFrame([("  USA ",), ("uNITED kingdom",), ("\tindia",)], "c string")
    assert [r[0] for r in df.select(title_words("c")).collect()] == ["Usa", "United Kingdom", "\tindia"]


def test_half_up_is_exact_for_large_groups(spark):
    # Means and ratios round half-up (away from zero) in exact arithmetic.
    df = spark.createDataFrame([(Decimal("1.00"),), (Decimal("1.01"),)], "v decimal(10,2)")
    assert df.agg(mean_half_up("v", 2)).first()[0] == Decimal("1.01")
    df = spark.createDataFrame([(24290, 400)], "s long, n long")
    assert df.select(half_up_ratio(F.col("s") / 100, F.col("n"), 2)).first()[0] == Decimal("0.61")
    df = spark.createDataFrame([(-5, 2)], "s long, n long")
    assert df.select(half_up_ratio(F.col("s"), F.col("n"), 0)).first()[0] == Decimal("-3")


def test_keep_first_is_deterministic(spark):
    rows = [("k", "2024-01-02", "b"), ("k", None, "z"), ("k", None, "a"), ("j", "2024-01-01", "x")]
    df = spark.createDataFrame(rows, "key string, d string, other string")
    for n in (1, 3):
        got = sorted(keep_first(df.repartition(n), ["key"], ["d"]).collect())
        assert [tuple(r) for r in got] == [("j", "2024-01-01", "x"), ("k", None, "a")]


def test_first_seen_handles_null_keys(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None)], "seq long, k string")
    got = {r.seq: r._first_arrival for r in first_seen(df, F.col("k"), "seq").collect()}
    assert got == {1: 1, 2: 1, 3: None, 4: None}


def test_filter_by_applies_only_given_filters(spark):
    df = spark.createDataFrame([("O'Hara", 0.0), ("India", 5.0), ("India", 0.0), (None, 9.0)], "c string, a double")
    assert filter_by(df, c__eq=None, a__gt=None).count() == 4
    assert filter_by(df, a__gt=0).count() == 2
    assert filter_by(df, c__eq="O'Hara").count() == 1
    assert filter_by(df, c__eq="India", a__gt=0).count() == 1


def test_upsert_replaces_and_inserts(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    delta = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    once = upsert(target, delta, ["k"])
    twice = upsert(once, delta, ["k"])
    want = [("a", 1), ("b", 20), ("c", 30)]
    assert sorted(map(tuple, once.collect())) == want
    assert sorted(map(tuple, twice.collect())) == want


# Made-up order rows for the staging rules.
ORDER_SCHEMA = (
    "order_id string, customer_id string, product_id string, order_date string, quantity int, "
    "unit_price_cents int, status string, payment_method string, loaded_at timestamp"
)
T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
ORDERS = [
    ("A", "C1", "P1", "2024-01-02", 0, 100, " shipped ", "PayPal ", T),  # earliest row, bad quantity
    ("A", "C1", "P1", "2024-01-03", 2, 100, "SHIPPED", "paypal", T),
    ("B", "C1", "P1", None, 1, 105, "delivered", "paypal", T),  # undated row wins
    ("B", "C1", "P1", "2024-01-01", 1, 105, "DELIVERED", "paypal", T),
    ("C", "C2", "P2", "2024-01-05", 3, 999, "returned", "debit_card", T),
    ("C", "C2", "P2", "2024-01-05", 3, 999, "returned", "debit_card", T),  # identical copy
    (None, "C3", "P3", "2024-01-06", 1, 1, "SHIPPED", "paypal", T),
]


def test_stage_orders_rules(spark):
    raw = spark.createDataFrame(ORDERS, ORDER_SCHEMA)
    got = {r.order_id: r for r in stage_orders(raw).collect()}
    assert set(got) == {"B", "C"}
    assert got["B"].order_date is None and got["B"].status == "DELIVERED"
    assert got["C"].unit_price == Decimal("9.99") and got["C"].payment_method == "debit_card"


def test_dropped_rows_account_for_every_raw_row(spark):
    raw = spark.createDataFrame(ORDERS, ORDER_SCHEMA)
    dropped = dropped_order_rows(raw).collect()
    reasons = sorted((r.order_id or "", r.reason) for r in dropped)
    assert reasons == [("", "null_id"), ("A", "bad_quantity"), ("A", "superseded"), ("B", "superseded"), ("C", "superseded")]
    assert len(dropped) + stage_orders(raw).count() == raw.count()


SALES_SCHEMA = "transaction_id string, date string, product_id string, quantity string, price string, source_file string, arrival_seq long"
# Made-up sale lines covering the rule order and the duplicate rules.
SALES = [
    ("T1", "2024-13-01", "P", "1", "x", "f1", 1),  # bad date and price: counted as date
    ("T1", "2024-01-01", "P", "1", "1.00", "f1", 2),  # valid, but its id was seen
    (" ", "2024-01-01", "P", "1", "1.00", "f1", 3),
    (None, "2024-01-01", "P", "1", "1.00", "f1", 4),
    (" T2", "2024-01-01", "P", "-2", "$0", "f1", 5),  # no range check
    ("T2", "2024-01-01", "P", "1", "1.00", "f2", 6),
    ("T3", "2024/1/2", " ", "1", "1.00", "f2", 7),
    ("T4", "2024-01-02", "P", "2.0", "1.00", "f2", 8),
]


def test_sales_rules(spark):
    classified = classify_sales(spark.createDataFrame(SALES, SALES_SCHEMA))
    got = {r.arrival_seq: r.reject_reason for r in classified.collect()}
    assert got == {1: "date", 2: "duplicate", 3: "missing_id", 4: "missing_id", 5: None,
                   6: "duplicate", 7: "product", 8: "quantity"}
    clean = clean_rows(classified).collect()
    assert [(r.transaction_id, r.quantity, r.price) for r in clean] == [("T2", -2, 0.0)]
    a = audit(classified).first()
    assert a.total_processed == 8 and a.exported == 1 and a.rejected_missing_txn == 2


def test_freshness_grades(spark):
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    sources = {
        f"s{h}": spark.createDataFrame([(base - dt.timedelta(hours=h),)], "loaded_at timestamp")
        for h in (24, 25, 48, 49)
    }
    sources["empty"] = spark.createDataFrame([], "loaded_at timestamp")
    got = {r.table_name: r.status for r in freshness(spark, sources, "loaded_at", base).collect()}
    assert got == {"s24": "pass", "s25": "warn", "s48": "warn", "s49": "error", "empty": "error"}


def test_sql_function_and_schema_name(spark):
    register_sql_functions(spark)
    assert spark.sql("SELECT cents_to_currency(12345)").first()[0] == Decimal("123.45")
    assert spark.sql("SELECT cents_to_currency(NULL)").first()[0] is None
    assert schema_name("  gold_v2 ", "gold") == "gold_v2"
    assert schema_name(None, "gold") == "gold"
