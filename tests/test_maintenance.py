"""Gated loads, merged files, compared copies, identity groups and forecasts on
made-up rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordersmith.jobs import customers, storage
from ordersmith.jobs.storage_sql import RESTATED_REVENUE_SQL
from ordersmith.plans import forecast, identity, maintenance
from ordersmith.plans.marts import revenue_restatement
from ordersmith.session import run_dir
from ordersmith.sources.catalog import view_name
from ordersmith.sources.tables import CUSTOMER_CHANGES, RAW_CUSTOMERS, read_table

from .compare import assert_same, duck

ROW = "id int, qty int"


def _land(spark, landing, day, rows, schema=ROW):
    spark.createDataFrame(rows, schema).write.parquet(f"{landing}/day={day}")


def test_drifted_batches_are_refused_whole_and_a_stopped_load_goes_on(spark, monkeypatch):
    run = run_dir(spark, "gate-check")
    path, landing = f"{run}/orders", f"{run}/landing"
    maintenance.store_table(spark.createDataFrame([(1, 1)], ROW), path)
    _land(spark, landing, 1, [(2, 2), (2, 2)])
    _land(spark, landing, 2, [(3, "3")], "id int, qty string")
    _land(spark, landing, 3, [(4,)], "id int")
    _land(spark, landing, 4, [(5, 5)], "id int, QTY int")
    _land(spark, landing, 5, [(6, None)])

    publish, calls = maintenance.view_files, []

    def stop_at_fifth(*args):
        calls.append(args)
        if len(calls) == 5:
            raise RuntimeError("stopped")
        publish(*args)

    with monkeypatch.context() as m:
        m.setattr(maintenance, "view_files", stop_at_fifth)
        with pytest.raises(RuntimeError):
            maintenance.load_batches(spark, path, landing)
    assert sorted(r.id for r in spark.table(view_name(path)).collect()) == [1, 2, 2]
    for _ in range(2):  # the second time there is nothing left to load
        log = maintenance.load_batches(spark, path, landing).orderBy("batch").collect()
        assert [tuple(r) for r in log] == [
            ("day=1", 2, True, 3), ("day=2", 1, False, 3), ("day=3", 1, False, 3), ("day=4", 1, False, 3), ("day=5", 1, True, 4),
        ]
        assert sorted(r.id for r in spark.table(view_name(path)).collect()) == [1, 2, 2, 6]


def test_merged_files_hold_the_same_rows(spark):
    path = f"{run_dir(spark, 'merge-check')}/orders"
    rows = [(i, None if i % 7 == 0 else f"t{i}") for i in range(400)]
    df = spark.createDataFrame(rows, "id int, note string")
    month = F.when(F.col("id") < 390, "2024-01").otherwise("2024-02").alias(maintenance.MONTH)
    df.select("*", month).repartition(6).write.partitionBy(maintenance.MONTH).parquet(f"{path}/landed")
    folders = maintenance.folders_of(spark.read.schema(df.schema).parquet(f"{path}/landed"))
    maintenance.show_months(spark, path, folders, df.schema)

    def merged(size):
        found = {r.month: (r.files_before, r.files_after) for r in maintenance.merge_small_files(spark, path, size).collect()}
        assert sorted(tuple(r) for r in spark.table(view_name(path)).collect()) == rows
        return found

    first = merged(6000)
    assert 1 < first["2024-01"][1] < first["2024-01"][0] == 6 and first["2024-02"][1] == 1
    assert merged(1 << 20)["2024-01"] == (first["2024-01"][1], 1)
    assert merged(1 << 20) == {"2024-01": (1, 1), "2024-02": (1, 1)}


def test_copies_are_compared_row_by_row(spark):
    schema = "id long, a string, b string, n double"
    source = spark.createDataFrame([(1, None, "x", 1.0), (2, "", "x", 1.0), (3, "x", None, 1.0), (4, "s", "t", 1.0), (5, "s", "t", 1.0), (6, "s", "t", 1.0)], schema)
    copy = spark.createDataFrame([(1, None, "x", 1.0), (2, None, "X", 1.0), (3, None, "x", 1.0), (4, "s", "t", 1.0), (4, "s", "t", 1.0), (5, "s", "t", 2.0), (7, None, None, None)], schema)
    want = [(2, 1, 1, "a,b"), (3, 1, 1, "a,b"), (4, 1, 2, ""), (5, 1, 1, "n"), (6, 1, 0, ""), (7, 0, 1, "")]
    assert sorted(tuple(r) for r in maintenance.differing_rows(source, copy, "id").collect()) == want
    swapped = maintenance.differing_rows(copy, source, "id").collect()
    assert sorted((i, b, a, c) for i, a, b, c in swapped) == want
    assert maintenance.differing_rows(source, source, "id").isEmpty()


def _groups(pairs):
    """Union-find over (customer, email)."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for who, email in pairs:
        if who is not None:
            find(("c", who))
            email = (email or "").strip(" ").lower()
            if email:
                parent[find(("c", who))] = find(("e", email))
    groups = {}
    for who in {w for w, _ in pairs if w is not None}:
        groups.setdefault(find(("c", who)), []).append(who)
    return {(who, min(g), len(g)) for g in groups.values() for who in g}


def test_identity_groups_match_union_find(spark, folder):
    r = random.Random(6)
    made = [(f"C{r.randrange(60)}", r.choice([f"{r.randrange(70)}@x", f" {r.randrange(70)}@X ", "", None])) for _ in range(90)]
    made += [(f"L{i}", f"{i + k}@chain") for i in range(50) for k in (0, 1)] + [(None, "1@x"), (None, None), ("L3", "0@x")]
    got = identity.identity_groups(spark.createDataFrame(made, "customer_id string, email string"))
    assert {tuple(x) for x in got.collect()} == _groups(made)
    stored = [tuple(x) for t in (RAW_CUSTOMERS, CUSTOMER_CHANGES) for x in read_table(spark, folder, t).select("customer_id", "email").collect()]
    assert {tuple(x) for x in customers.customer_groups(spark, folder).collect()} == _groups(stored)


def test_restated_revenue(spark, folder):
    assert_same(storage.restated_revenue(spark, folder), duck(folder), RESTATED_REVENUE_SQL)
    orders = "order_id string, order_date date, quantity int, unit_price decimal(14,2), status string"
    jan, feb = dt.date(2024, 1, 31), dt.date(2024, 2, 1)
    before = spark.createDataFrame([("A", jan, 2, Decimal(5), "SHIPPED"), ("B", jan, 1, Decimal(1), "CANCELLED"), ("C", None, 1, None, "SHIPPED")], orders)
    after = spark.createDataFrame([("A", feb, 2, Decimal(5), "SHIPPED"), ("B", jan, 1, Decimal(1), "DELIVERED"), ("C", None, 1, None, "SHIPPED")], orders)
    got = {r.month: tuple(r)[1:] for r in revenue_restatement(before, after).collect()}
    assert got == {jan.replace(day=1): (1, 1, 10, 1, -9), feb: (0, 1, 0, 10, 10), None: (1, 1, 0, 0, 0)}


def test_forecast_of_hand_written_months(spark):
    months = [dt.date(2024, m, 1) for m in (1, 2, 3, 4)]
    units = [("steady", m, 10) for m in months] + [("gone", months[0], 8), ("new", months[3], 4), ("growing", months[0], 1), ("growing", months[1], 5), ("growing", months[2], 9)]
    df = spark.createDataFrame(units, "product_id string, month date, units long")
    got = {r.product_id: r.forecast_units for r in forecast.forecast_month(df, F.lit(months[3])).collect()}
    assert got["steady"] == 10 and got["growing"] == 9 and 0 <= got["gone"] < 1 and "new" not in got
    # What is sold in the month itself changes nothing.
    again = forecast.forecast_month(df.where(F.col("month") < F.lit(months[3])), F.lit(months[3]))
    assert {r.product_id: r.forecast_units for r in again.collect()} == got
