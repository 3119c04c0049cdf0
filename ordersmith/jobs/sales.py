"""Point-of-sale jobs: cleanse the daily sales lines, audit the run, and
move sales through CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import cleansing
from ..session import run_dir, use_utc
from ..sources.files import read_csv_by_header, read_delimited, write_csv, write_files_per_key
from ..sources.tables import LEGACY_ORDERS, RAW_SALES, read_table

SALES_FIELDS = ["transaction_id", "date", "product_id", "quantity", "price"]
CLEAN_SCHEMA = "transaction_id string, date date, product_id string, quantity bigint, price double"


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return cleansing.classify_sales(read_table(spark, folder, RAW_SALES), "arrival_seq")


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.clean_rows(_classified(spark, folder))


def rejected_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.reject_rows(_classified(spark, folder), "arrival_seq")


def sales_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.audit(_classified(spark, folder))


def sales_outcomes_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.outcomes_by_file(_classified(spark, folder))


def daily_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.daily_sales(clean_sales(spark, folder))


def taxed_clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.taxed_sales(clean_sales(spark, folder))


def write_clean_sales_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the clean sales as headed CSV (fixed column order) and report
    the rows written."""
    target = target or f"{run_dir(spark, 'clean-sales')}/csv"
    n = write_csv(clean_sales(spark, folder), target, SALES_FIELDS)
    return spark.range(1).select(F.lit(n).cast("bigint").alias("rows_written"))


def sales_files_round_trip(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the sales lines as headed CSV per source file in arrival order
    (a folder per source file, split into ordered parts when a file is
    large), then read them back by header with line numbers per source."""
    target = target or f"{run_dir(spark, 'sales-files')}/landing"
    raw = read_table(spark, folder, RAW_SALES)
    write_files_per_key(raw, target, "source_file", "arrival_seq", SALES_FIELDS)
    back = read_csv_by_header(spark, target, SALES_FIELDS, number_by_folder=True)
    return back.select("source_file", "line_no", *SALES_FIELDS)


def ingest_sales_files(
    spark: SparkSession, input_path: str, clean_path: str, quarantine_path: str
) -> DataFrame:
    """The whole cleansing run over daily CSV files.

    Lines are read by header and ordered by file path, then line number, so
    daily files named by date arrive in date order. Classified lines are
    written once below the shared folder; clean rows go to ``clean_path``
    as headed CSV, rejected lines with their reason to ``quarantine_path``,
    and the audit row is returned. A missing input path raises.
    """
    use_utc(spark)
    lines = read_csv_by_header(spark, input_path, SALES_FIELDS).withColumn(
        "source_file", F.element_at(F.split("_file", "/"), -1)
    )
    lines = lines.withColumn("_arrival", F.struct("_file", "line_no"))
    classified = cleansing.classify_sales(lines, "_arrival")
    stage = f"{run_dir(spark, 'sales-ingest')}/classified"
    classified.drop("_arrival").write.parquet(stage)
    stored = spark.read.parquet(stage)
    write_csv(cleansing.clean_rows(stored), clean_path, SALES_FIELDS)
    (
        stored.where(F.col("reject_reason").isNotNull())
        .select("source_file", "line_no", *SALES_FIELDS, "reject_reason")
        .write.mode("overwrite")
        .parquet(quarantine_path)
    )
    return cleansing.audit(stored)


def read_clean_sales(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean rows that ``ingest_sales_files`` wrote, typed."""
    return read_delimited(spark, clean_path, CLEAN_SCHEMA, sep=",")


def legacy_orders_inferred(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the order archive as headed CSV and read it back letting the
    reader infer each column's type (one extra pass over the files)."""
    target = target or f"{run_dir(spark, 'legacy-csv')}/csv"
    legacy = read_table(spark, folder, LEGACY_ORDERS)
    write_csv(legacy, target, legacy.columns)
    return (
        spark.read.options(header="true", inferSchema="true", multiLine="true", quote='"', escape='"')
        .csv(target)
    )
