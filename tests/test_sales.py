import pytest

from ordersmith.jobs import sales as jobs
from ordersmith.jobs import sales_sql as sql
from ordersmith.sources.tables import LEGACY_ORDERS, read_table

from .compare import assert_same, duck

CASES = [
    (jobs.clean_sales, sql.CLEAN_SALES_SQL),
    (jobs.rejected_sales, sql.REJECTED_SALES_SQL),
    (jobs.sales_audit, sql.SALES_AUDIT_SQL),
    (jobs.sales_outcomes_by_file, sql.SALES_OUTCOMES_BY_FILE_SQL),
    (jobs.daily_product_sales, sql.DAILY_PRODUCT_SALES_SQL),
    (jobs.taxed_clean_sales, sql.TAXED_CLEAN_SALES_SQL),
    (jobs.write_clean_sales_csv, sql.CLEAN_SALES_WRITTEN_SQL),
    (jobs.sales_files_round_trip, sql.SALES_FILES_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, query):
    assert_same(job(spark, folder), duck(folder), query)


def test_audit_adds_up(spark, folder):
    row = jobs.sales_audit(spark, folder).first()
    rejected = sum(row[c] for c in row.asDict() if c.startswith("rejected_"))
    assert row.total_processed == row.exported + rejected


def test_inferred_types_and_values(spark, folder):
    got = jobs.legacy_orders_inferred(spark, folder)
    types = dict(got.dtypes)
    assert types["row_id"] in ("int", "bigint") and types["quantity"] == "int" and types["order_date"] == "date"
    assert types["unit_price"] == types["total_amount"] == "double"
    assert types["order_id"] == types["status"] == "string"
    columns = ["row_id", "order_id", "order_date", "quantity", "unit_price", "total_amount", "status", "payment_method"]
    want = read_table(spark, folder, LEGACY_ORDERS).select(*columns)
    want = want.withColumns({c: want[c].cast(types[c]) for c in columns})
    assert sorted(map(tuple, got.select(*columns).collect())) == sorted(map(tuple, want.collect()))
