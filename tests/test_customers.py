"""Customer history, joins to the version of a date, and identity groups."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordersmith.jobs import customers as jobs
from ordersmith.jobs import customers_sql as sql
from ordersmith.operators.asof import latest_before
from ordersmith.plans import history
from ordersmith.plans.marts import order_facts
from ordersmith.session import run_dir

from .compare import assert_same, duck

CASES = [
    (jobs.customer_history, sql.CUSTOMER_HISTORY_SQL),
    (jobs.facts_with_past_customers, sql.FACTS_WITH_PAST_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, query):
    assert_same(job(spark, folder), duck(folder), query)


# Made-up customers and changes to them.
CHANGE = "change_id long, customer_id string, changed_at timestamp, email string, country string"
D = [dt.date(2024, 1, day) for day in range(1, 10)]


def _change(number, customer, day, hour, email, country="france"):
    return number, customer, dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc), email, country


CHANGES = [
    _change(1, "A", 2, 9, " Old@x.test "),
    _change(2, "A", 2, 10, "new@x.test"),  # the day's last counts
    _change(3, "A", 2, 10, "newer@x.test"),  # and among equal times the last reported
    _change(4, "A", 5, 1, "NEWER@x.test", " France"),  # says nothing new
    _change(5, "A", 7, 1, None, None),
    _change(6, "A", 8, 1, None, None),
    _change(7, "Z", 1, 1, "nobody@x.test"),
    _change(8, None, 1, 1, "nobody@x.test"),
]
LATE = _change(9, "A", 4, 1, "between@x.test")  # makes the change of the 5th a version


def _built(spark, *batches):
    customers = spark.createDataFrame([("A", "a@x.test", "France"), ("B", None, None)], "customer_id string, email string, country string")
    path = f"{run_dir(spark, 'history-check')}/customers"
    history.start_history(customers, path)
    for batch in batches:
        history.apply_changes(spark, path, spark.createDataFrame(batch, CHANGE))
    found = history.read_history(spark, path)
    return found, sorted([tuple(r) for r in found.collect()], key=lambda r: (r[0], r[3] or dt.date.min))


def test_history_of_hand_written_changes(spark):
    want = [
        ("A", "a@x.test", "France", None, D[1], False),
        ("A", "newer@x.test", "France", D[1], D[6], False),
        ("A", None, None, D[6], None, True),
        ("B", None, None, None, None, True),
    ]
    assert _built(spark, CHANGES)[1] == want
    assert _built(spark)[1] == [("A", "a@x.test", "France", None, None, True), want[-1]]


def test_changes_in_any_order_and_twice_give_the_same_history(spark):
    whole, want = _built(spark, [*CHANGES, LATE])
    assert ("A", "between@x.test", "France", D[3], D[4], False) in want and len(want) == 6
    shuffled = random.Random(1).sample(CHANGES, len(CHANGES))
    assert _built(spark, shuffled[:4], shuffled[4:], [], [LATE], shuffled[:6])[1] == want

    orders = [("A", D[0]), ("A", D[1]), ("A", D[3]), ("A", D[8]), ("A", None), ("B", D[0]), ("C", D[0]), (None, D[0]), ("A", D[0])]
    facts = spark.createDataFrame([(c, d, "n", "now") for c, d in orders], "customer_id string, order_date date, customer_name string, customer_country string")
    got = [(r.customer_id, r.order_date, r.customer_email) for r in history.facts_as_of(facts, whole).collect()]
    emails = ["a@x.test", "newer@x.test", "between@x.test", None, None, None, None, None, "a@x.test"]
    key = lambda r: tuple(map(str, r))
    assert sorted(got, key=key) == sorted([(c, d, e) for (c, d), e in zip(orders, emails)], key=key)


def test_past_facts_join_the_customer_once(spark):
    days = [*D, None]
    draw = random.Random(4)
    orders = spark.createDataFrame(
        [(f"o{i}", draw.choice(["A", "B", "C", None]), draw.choice(["p", "q", "r", None]), draw.choice(days), 2, Decimal("1.50"), "SHIPPED", None) for i in range(60)],
        "order_id string, customer_id string, product_id string, order_date date, quantity int, unit_price decimal(14,2), status string, payment_method string",
    )
    customers = spark.createDataFrame([("A", "Ann A"), ("B", None)], "customer_id string, full_name string").withColumn("country", F.lit("now"))
    # A product that is listed twice gives two rows.
    products = spark.createDataFrame([("p", "P", "x", "y"), ("q", "Q1", "x", "y"), ("q", "Q2", "x", "y")], "product_id string, product_name string, category string, brand string")
    whole = _built(spark, CHANGES)[0]
    want = history.facts_as_of(order_facts(orders, customers, products), whole)
    got = history.past_order_facts(orders, customers, products, whole)
    assert got.schema == want.schema and got.count() > 60
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_latest_before_matches_brute_force(spark):
    r = random.Random(2)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def rows(n):
        moments = [None, *[start + dt.timedelta(hours=h) for h in range(60)]]
        return [(i, r.choice(["a", "b", None]), r.choice(moments)) for i in range(n)]

    left, right = rows(300), rows(80)
    got = latest_before(
        spark.createDataFrame(left, "id int, k string, at timestamp"),
        spark.createDataFrame(right, "v int, k string, since timestamp"),
        ["k"], "at", "since", ["v"], ties=["v"], slot=7 * 3600,
    )
    found = {x.id: x.v for x in got.collect()}
    assert got.count() == len(left)
    early = start - dt.timedelta(days=1)
    for i, k, at in left:
        fits = [(since or early, v) for v, key, since in right if k and at and key == k and (since or early) <= at]
        assert found[i] == (max(fits)[1] if fits else None)
