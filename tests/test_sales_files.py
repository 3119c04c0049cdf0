"""The whole sales ingest over CSV files (made-up sale lines for the test)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from ordersmith.jobs.sales import SALES_FIELDS, ingest_sales_files, read_clean_sales
from ordersmith.sources.files import read_csv_by_header

DAY1 = (
    "transaction_id,date,product_id,quantity,price\n"
    'T1,2024-01-01,PROD_A,2,"$1,250.00"\n'
    'T2,2024/01/01,PROD_B,1, $3.50 \n'
    " ,2024-01-01,PROD_A,1,1.00\n"
    "T3,2024-02-30,PROD_A,1,1.00\n"
)
# The second day lists its columns in another order.
DAY2 = (
    "price,quantity,product_id,date,transaction_id\n"
    "2.00,1,PROD_C,2024-01-02,T2\n"
    '4.00,3,"PROD_\"\"Q\"\"",2024-01-02,T4\n'
    "nan,two,PROD_D,2024-01-02,T5\n"
)


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_ingest_files(spark):
    root = tempfile.mkdtemp(prefix="sales-files-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    _write(landing, "sales_20240101.csv", DAY1)
    _write(landing, "sales_20240102.csv", DAY2)
    clean_path, quarantine = os.path.join(root, "clean"), os.path.join(root, "quarantine")
    audit = ingest_sales_files(spark, landing, clean_path, quarantine).first()
    assert (audit.total_processed, audit.exported) == (7, 2)
    assert (audit.rejected_missing_txn, audit.rejected_duplicates, audit.rejected_date) == (1, 1, 1)
    assert (audit.rejected_price, audit.rejected_qty) == (1, 1)
    clean = spark.read.options(header="true", escape='"').csv(clean_path)
    assert clean.columns == SALES_FIELDS
    got = sorted((r.transaction_id, r.product_id, r.quantity, r.price) for r in clean.collect())
    assert got == [("T2", "PROD_B", "1", "3.5"), ("T4", 'PROD_"Q"', "3", "4.0")]
    typed = sorted(tuple(r) for r in read_clean_sales(spark, clean_path).collect())
    assert typed[0] == ("T2", dt.date(2024, 1, 1), "PROD_B", 1, 3.5)
    rejects = spark.read.parquet(quarantine)
    assert rejects.count() == 5


def test_line_numbers_survive_file_splits(spark):
    root = tempfile.mkdtemp(prefix="sales-split-")
    lines = ["transaction_id,date,product_id,quantity,price"]
    lines += [f"T{i:06d},2024-01-01,P,1,1.00" for i in range(20000)]
    _write(root, "big.csv", "\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        back = read_csv_by_header(spark, root, SALES_FIELDS)
        rows = back.select("line_no", "transaction_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(r.line_no for r in rows) == list(range(1, 20001))
    assert all(r.transaction_id == f"T{r.line_no - 1:06d}" for r in rows)


def test_missing_input_fails(spark):
    with pytest.raises(AnalysisException):
        read_csv_by_header(spark, "/nonexistent/sales-landing", SALES_FIELDS).collect()
