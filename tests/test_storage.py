import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordersmith.jobs import storage as jobs
from ordersmith.jobs import storage_sql as sql
from ordersmith.plans import incremental
from ordersmith.plans.warehouse import Warehouse
from ordersmith.session import run_dir
from ordersmith.sources.tables import RAW_CUSTOMERS, RAW_PRODUCTS, read_table

from .compare import assert_same, duck, rows_of

CASES = [
    (jobs.seed_tables, sql.SEED_COUNTS_SQL),
    (jobs.staged_orders_view, sql.STAGED_ORDERS_VIEW_SQL),
    (jobs.monthly_revenue_table, sql.MONTHLY_REVENUE_TABLE_SQL),
    (jobs.upserted_orders, sql.UPSERTED_ORDERS_SQL),
    (jobs.incremental_facts, sql.INCREMENTAL_FACTS_SQL),
    (jobs.exported_archive, sql.ARCHIVE_SQL),
    (jobs.appended_archive, sql.ARCHIVE_SQL),
    (jobs.currency_from_cents_sql, sql.CURRENCY_FROM_CENTS_SQL),
    (jobs.gross_prices, sql.GROSS_PRICES_SQL),
    (jobs.backfilled_facts, sql.BACKFILLED_FACTS_SQL),
    (jobs.build_warehouse, sql.WAREHOUSE_BUILD_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ + str(i) for i, c in enumerate(CASES)])
def test_matches_reference_sql(spark, folder, job, query):
    assert_same(job(spark, folder), duck(folder), query)


def test_schema_differences(spark, folder):
    got = {r.column_name: (r.batch_type, r.target_type, r.issue) for r in jobs.append_updates_checked(spark, folder).collect()}
    assert got == {
        "order_date": ("string", "date", "type_mismatch"),
        "unit_price": (None, "decimal(14,2)", "missing_in_batch"),
        "unit_price_cents": ("int", None, "extra_in_batch"),
        "loaded_at": ("timestamp", None, "extra_in_batch"),
    }


# Made-up stored orders and changes to them.
FACTS = "order_id string, order_date date, status string"
JAN, FEB = dt.date(2024, 1, 5), dt.date(2024, 2, 6)


def _stored(spark, path):
    return sorted(tuple(r) for r in incremental.read_stored(spark, path).collect())


def test_upsert_moves_a_months_only_order_and_can_be_repeated(spark):
    path = f"{run_dir(spark, 'upsert-check')}/orders"
    incremental.write_full(spark.createDataFrame([("A", JAN, "SHIPPED"), ("B", FEB, "SHIPPED")], FACTS), path)
    delta = spark.createDataFrame([("A", FEB, "DELIVERED")], FACTS)
    want = [("A", FEB, "DELIVERED"), ("B", FEB, "SHIPPED")]
    for _ in range(2):
        incremental.upsert_partitions(spark, path, delta, ["order_id"])
        assert _stored(spark, path) == want
    incremental.upsert_partitions(spark, path, delta.limit(0), ["order_id"])
    assert _stored(spark, path) == want


def test_a_stopped_upsert_leaves_the_old_table(spark, monkeypatch):
    path = f"{run_dir(spark, 'upsert-stop')}/orders"
    incremental.write_full(spark.createDataFrame([("A", JAN, "SHIPPED")], FACTS), path)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(incremental, "_publish", stop)
        with pytest.raises(RuntimeError):
            incremental.upsert_partitions(spark, path, spark.createDataFrame([("A", FEB, "X")], FACTS), ["order_id"])
    assert _stored(spark, path) == [("A", JAN, "SHIPPED")]


def test_refresh_after_a_first_run_without_rows(spark):
    path = f"{run_dir(spark, 'refresh-empty')}/orders"
    facts = spark.createDataFrame([("A", JAN, "SHIPPED"), ("B", None, "SHIPPED")], FACTS)
    incremental.refresh_facts(spark, path, facts.limit(0))
    assert _stored(spark, path) == []
    incremental.refresh_facts(spark, path, facts)
    assert len(_stored(spark, path)) == 2


def test_stopped_replay_job_resumes(spark, folder, monkeypatch):
    want = sorted(map(repr, rows_of(jobs.replayed_facts(spark, folder))))
    seen = []
    publish = incremental._publish

    def stop_at_second(spark, path, *args):
        seen.append(path)
        if len(seen) == 2:
            raise RuntimeError("stopped")
        publish(spark, path, *args)

    with monkeypatch.context() as m:
        m.setattr(incremental, "_publish", stop_at_second)
        with pytest.raises(RuntimeError):
            jobs.replayed_facts(spark, folder)
    assert incremental.resumable_path(spark, "daily-replay", folder)[0] == seen[0]
    assert sorted(map(repr, rows_of(jobs.replayed_facts(spark, folder)))) == want
    assert incremental.resumable_path(spark, "daily-replay", folder)[0] != seen[0]


def test_export_keeps_null_empty_and_padded_text_apart(spark):
    from ordersmith.sources.files import export_delimited, read_delimited

    notes = [(1, None), (2, ""), (3, " pad "), (4, 'a|b "c"'), (5, "two\nlines"), (6, "plain"), (7, "x\r\ny")]
    df = spark.createDataFrame(notes, "id int, note string")
    path = f"{run_dir(spark, 'export-check')}/notes"
    export_delimited(df, path)
    assert sorted(map(tuple, read_delimited(spark, path, df.schema).collect())) == notes
    lines = {r.value for r in spark.read.text(path).collect()}
    assert {"id|note", "1|", '2|""', '3|" pad "', "6|plain"} <= lines


def test_files_of_different_width_are_read_in_full(spark, tmp_path):
    from ordersmith.sources.files import read_csv_by_header

    (tmp_path / "a.csv").write_text("id,price\n1,5\n" + "2,6\n" * 50)
    (tmp_path / "b.csv").write_text("store,till,id,price\nx,1,3,7\n")
    got = read_csv_by_header(spark, str(tmp_path), ["id", "price"]).where("id = 3").collect()
    assert [(r.id, r.price) for r in got] == [("3", "7")]


ORDER_SCHEMA = (
    "order_id string, customer_id string, product_id string, order_date string, quantity int, "
    "unit_price_cents int, status string, payment_method string, loaded_at timestamp"
)


def _ts(day, hour=1):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


# Made-up order loads over five days: late rows, same-day rows, restated
# statuses, an earlier-dated copy and a row with a bad quantity.
LOADS = [
    ("O1", "C1", "P1", "2024-01-01", 2, 1000, "SHIPPED", "paypal", _ts(1)),
    ("O2", "C1", "P2", "2024-01-01", 1, 500, "SHIPPED", "paypal", _ts(1)),
    ("O3", "C2", "P1", "2024-01-02", 1, 700, "SHIPPED", "paypal", _ts(2)),
    ("O1", "C1", "P1", "2024-01-01", 2, 1000, "DELIVERED", "paypal", _ts(2)),
    ("O4", "C2", "P2", "2024-01-02", 3, 700, "SHIPPED", "paypal", _ts(3)),
    ("O5", "C3", "P1", "2023-12-30", 1, 900, "SHIPPED", "paypal", _ts(3)),
    ("O6", "C3", "P1", "2024-01-04", 1, 900, "SHIPPED", "paypal", _ts(4)),
    ("O6", "C3", "P1", "2024-01-03", 0, 900, "SHIPPED", "paypal", _ts(5)),
    ("O7", "C3", "P2", "2024-01-05", 4, 100, "SHIPPED", "paypal", _ts(5)),
    ("O3", "C2", "P1", "2024-01-06", 1, 700, "RETURNED", "paypal", _ts(5)),
    ("O8", None, "P9", None, 1, 100, "SHIPPED", "paypal", _ts(1)),
]


def test_replay_equals_day_by_day_refresh(spark, folder):
    bronze = spark.createDataFrame(LOADS, ORDER_SCHEMA)
    customers = read_table(spark, folder, RAW_CUSTOMERS)
    products = read_table(spark, folder, RAW_PRODUCTS)
    wh = Warehouse(bronze, customers, products)
    run = run_dir(spark, "replay-check")
    path = f"{run}/fct"
    for day in range(1, 6):
        loaded = bronze.where(F.to_date("loaded_at") <= F.lit(dt.date(2024, 1, day)))
        facts = Warehouse(loaded, customers, products).fct_orders
        incremental.refresh_facts(spark, path, facts)
    looped = incremental.read_stored(spark, path)
    replayed = incremental.replay_daily_loads(bronze, wh.stg_customers, wh.stg_products)
    assert sorted(map(repr, rows_of(looped))) == sorted(map(repr, rows_of(replayed)))


def test_chunked_replay_resumes_to_the_same_fact(spark, folder):
    bronze = spark.createDataFrame(LOADS, ORDER_SCHEMA)
    wh = Warehouse(bronze, read_table(spark, folder, RAW_CUSTOMERS), read_table(spark, folder, RAW_PRODUCTS))
    one_pass = sorted(map(repr, rows_of(incremental.replay_daily_loads(bronze, wh.stg_customers, wh.stg_products))))
    run = run_dir(spark, "replay-chunks")
    path = f"{run}/fct"
    args = (spark, bronze, wh.stg_customers, wh.stg_products, path)
    incremental.replay_daily_loads_stored(*args, chunk_days=2, max_chunks=1)
    incremental.replay_daily_loads_stored(*args, chunk_days=2)
    assert sorted(map(repr, rows_of(incremental.read_stored(spark, path)))) == one_pass
    incremental.replay_daily_loads_stored(*args, chunk_days=2)
    assert sorted(map(repr, rows_of(incremental.read_stored(spark, path)))) == one_pass


def test_checked_append_refuses_a_different_schema(spark):
    from ordersmith.sources import catalog

    target = catalog.publish_table(
        spark.createDataFrame([("A", 1)], "order_id string, quantity int"), "checked_target", "staging_checks"
    )
    wrong = spark.createDataFrame([("B", "2")], "order_id string, quantity string")
    diff = catalog.append_checked(wrong, target)
    assert [(r.column_name, r.issue) for r in diff.collect()] == [("quantity", "type_mismatch")]
    assert spark.table(target).count() == 1
    right = spark.createDataFrame([("C", 3)], "order_id string, quantity int")
    assert catalog.append_checked(right, target).isEmpty()
    assert sorted(r.order_id for r in spark.table(target).collect()) == ["A", "C"]
