"""Storage jobs: loading bronze tables, publishing views and tables,
incremental loads, bulk moves and schema-checked appends."""

from __future__ import annotations

from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.columns import register_sql_functions
from ..plans import incremental, staging
from ..plans.marts import order_facts, revenue_restatement
from ..plans.warehouse import MODELS, Warehouse, check_report
from ..session import at_once, materialize, run_dir, use_utc
from ..sources import catalog
from ..sources.files import export_delimited, read_delimited
from ..sources.tables import (
    LEGACY_ORDERS,
    ORDER_UPDATES,
    RAW_CUSTOMERS,
    RAW_ORDERS,
    RAW_PRODUCTS,
    read_table,
)

BRONZE, SILVER, GOLD, AUDIT = "bronze", "silver", "gold", "audit"
RAW_TABLES = (RAW_ORDERS, RAW_CUSTOMERS, RAW_PRODUCTS)
ARCHIVE_SPLIT = "2018-01-01"


def load_bronze(spark: SparkSession, folder: str, schema: str = BRONZE) -> dict[str, str]:
    """Copy the three raw shop tables unchanged into ``schema``."""
    use_utc(spark)
    catalog.ensure_schema(spark, schema)
    return at_once(
        {t: partial(catalog.publish_table, read_table(spark, folder, t), t, schema) for t in RAW_TABLES}
    )


def seed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bronze tables and report the rows each holds."""
    names = load_bronze(spark, folder)
    counts = [(t, spark.table(name).count()) for t, name in names.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def staged_orders_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish staged orders as a catalog view over bronze, append the later
    order load to bronze, and read the view: it reflects the append."""
    use_utc(spark)
    raw = catalog.publish_table(read_table(spark, folder, RAW_ORDERS), RAW_ORDERS, BRONZE)
    view = catalog.publish_view(
        spark, staging.STAGED_ORDERS_VIEW_SQL.format(bronze=f"`{BRONZE}`"), "stg_orders", SILVER
    )
    catalog.append_table(read_table(spark, folder, ORDER_UPDATES), raw)
    snapshot = f"{run_dir(spark, 'view-read')}/stg_orders"
    spark.table(view).write.parquet(snapshot)
    return spark.read.parquet(snapshot)


def monthly_revenue_table(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Publish the monthly mart as a table in its layer schema (a given
    schema name is trimmed and replaces the default) and read it back."""
    target = catalog.schema_name(schema, GOLD)
    wh = Warehouse.from_folder(spark, folder)
    name = catalog.publish_table(wh.monthly_revenue, "monthly_revenue", target)
    # A snapshot of the read-back, so a later overwrite of the shared table
    # cannot change what this run returns.
    return materialize(spark.table(name), "published-monthly")


def upserted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders from the first load, stored by month, with the staged
    later load upserted by order id."""
    use_utc(spark)
    run = run_dir(spark, "keyed-upsert")
    path = f"{run}/stg_orders"
    incremental.write_full(staging.stage_orders(read_table(spark, folder, RAW_ORDERS)), path)
    delta = staging.stage_orders(read_table(spark, folder, ORDER_UPDATES))
    incremental.upsert_partitions(spark, path, delta, ["order_id"])
    return incremental.read_stored(spark, path)


def restated_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """How the later load restates each month's revenue: the stored orders before
    and after its upsert. The earlier version stays readable as a view."""
    use_utc(spark)
    path = f"{run_dir(spark, 'restatement')}/stg_orders"
    incremental.write_full(staging.stage_orders(read_table(spark, folder, RAW_ORDERS)), path)
    earlier = incremental.keep_version(spark, path, "before_updates")
    incremental.upsert_partitions(
        spark, path, staging.stage_orders(read_table(spark, folder, ORDER_UPDATES)), ["order_id"]
    )
    return revenue_restatement(spark.table(earlier), incremental.read_stored(spark, path))


def _both_loads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RAW_ORDERS).unionByName(read_table(spark, folder, ORDER_UPDATES))


def incremental_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incremental fact refresh twice: a full first build from the
    first load, then a refresh over both loads."""
    use_utc(spark)
    run = run_dir(spark, "fact-refresh")
    path = f"{run}/fct_orders"
    customers = read_table(spark, folder, RAW_CUSTOMERS)
    products = read_table(spark, folder, RAW_PRODUCTS)
    first = Warehouse(read_table(spark, folder, RAW_ORDERS), customers, products)
    incremental.refresh_facts(spark, path, first.fct_orders)
    both = Warehouse(_both_loads(spark, folder), customers, products)
    incremental.refresh_facts(spark, path, both.fct_orders)
    return incremental.read_stored(spark, path)


def replayed_facts(spark: SparkSession, folder: str, chunk_days: int = 600) -> DataFrame:
    """The stored fact after replaying both loads one load day at a time.
    Load days are processed in chunks of ``chunk_days``; the fact and the last
    completed day are stored after every chunk. A call that follows one that
    was stopped goes on after its last completed chunk; once a replay has
    finished, the next call starts a new one."""
    use_utc(spark)
    wh = Warehouse.from_folder(spark, folder)
    path, log = incremental.resumable_path(spark, "daily-replay", folder)
    incremental.replay_daily_loads_stored(
        spark, _both_loads(spark, folder), wh.stg_customers, wh.stg_products, path, chunk_days=chunk_days
    )
    incremental.finish(spark, path, log)
    return incremental.read_stored(spark, path)


def exported_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Export the order archive as pipe-delimited files and read them back
    with the archive's schema."""
    legacy = read_table(spark, folder, LEGACY_ORDERS)
    path = f"{run_dir(spark, 'export')}/legacy_orders"
    export_delimited(legacy, path, "|")
    return read_delimited(spark, path, legacy.schema, "|")


def appended_archive(spark: SparkSession, folder: str) -> DataFrame:
    """A table holding the archive before the split date, with the later
    rows appended in one parallel write."""
    use_utc(spark)
    legacy = read_table(spark, folder, LEGACY_ORDERS)
    path = f"{run_dir(spark, 'bulk-append')}/legacy_orders"
    before = F.col("order_date") < F.lit(ARCHIVE_SPLIT).cast("date")
    legacy.where(before).write.parquet(path)
    legacy.where(~before).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def append_updates_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Try to append the later order load as it arrived to the table of staged
    orders. Its columns differ, so the append is refused and the table stays
    as it is; returns the differences."""
    use_utc(spark)
    staged = staging.stage_orders(read_table(spark, folder, RAW_ORDERS))
    target = catalog.publish_table(staged, "stg_orders_checked", SILVER)
    return catalog.append_checked(read_table(spark, folder, ORDER_UPDATES), target)


def currency_from_cents_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct cents value of the orders converted by the shared SQL
    function."""
    register_sql_functions(spark)
    view = f"orders_{run_dir(spark, 'sqlfn').rsplit('-', 1)[-1]}"
    read_table(spark, folder, RAW_ORDERS).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT DISTINCT unit_price_cents, cents_to_currency(unit_price_cents) AS dollars FROM {view}"
    )


def gross_price(df: DataFrame, net: str = "unit_price", rate: Decimal = Decimal("0.19")) -> DataFrame:
    """Add ``gross`` = net times (1 + rate), rounded half-up to 2 decimals."""
    factor = F.lit(Decimal(1) + rate)
    return df.withColumn("gross", F.round(F.col(net) * factor, 2).cast(DecimalType(18, 2)))


def gross_prices(spark: SparkSession, folder: str) -> DataFrame:
    """One gross-price rule applied to staged orders and to the archive."""
    use_utc(spark)
    staged = staging.stage_orders(read_table(spark, folder, RAW_ORDERS))
    legacy = read_table(spark, folder, LEGACY_ORDERS)
    parts = []
    for name, df in (("stg_orders", staged), ("legacy_orders", legacy)):
        parts.append(
            df.transform(gross_price, net="unit_price").select(
                F.lit(name).alias("source_table"),
                F.col("order_id").alias("record_id"),
                F.col("unit_price").cast(DecimalType(14, 2)).alias("net"),
                "gross",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def backfilled_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact stored by month with the archive appended in one
    write, both enriched from the staged customers and products."""
    use_utc(spark)
    wh = Warehouse.from_folder(spark, folder)
    path = f"{run_dir(spark, 'backfill')}/fct_orders"
    incremental.write_full(wh.fct_orders, path)
    legacy = read_table(spark, folder, LEGACY_ORDERS).select(*staging.ORDER_COLUMNS)
    archived = order_facts(legacy, wh.stg_customers, wh.stg_products)
    incremental.append_rows(archived, path)
    return incremental.read_stored(spark, path)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Full layered build: bronze tables, staging views, fact and marts as
    gold tables, then the declared checks over what was built, written as
    a report table. Returns rows and failed checks per model."""
    load_bronze(spark, folder)
    bronze = f"`{BRONZE}`"
    views = {
        "stg_orders": staging.STAGED_ORDERS_VIEW_SQL,
        "stg_customers": staging.STAGED_CUSTOMERS_VIEW_SQL,
        "stg_products": staging.STAGED_PRODUCTS_VIEW_SQL,
    }
    # The views stay for their readers; this build reads each once.
    published = {
        name: catalog.publish_view(spark, sql.format(bronze=bronze), name, SILVER) for name, sql in views.items()
    }
    built = at_once(
        {name: partial(materialize, spark.table(view), f"built-{name}") for name, view in published.items()}
    )
    wh = Warehouse(spark.table(f"{bronze}.raw_orders"), spark.table(f"{bronze}.raw_customers"),
                   spark.table(f"{bronze}.raw_products"))
    for name, df in built.items():
        wh.pin(name, df)
    fact = catalog.publish_table(wh.fct_orders, "fct_orders", GOLD)
    wh.pin("fct_orders", spark.table(fact))
    marts = at_once(
        {
            name: partial(catalog.publish_table, wh.model(name), name, GOLD)
            for name in ("dim_customers", "dim_products", "monthly_revenue")
        }
    )
    built |= {name: spark.table(table) for name, table in marts.items()}
    built["fct_orders"] = spark.table(fact)
    report = spark.table(catalog.publish_table(check_report(built), "check_results", AUDIT))
    counts = reduce(
        DataFrame.unionByName,
        [built[m].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(m).alias("model"), "row_count")
         for m in MODELS],
    )
    failed = report.groupBy("model").agg(F.count_if(F.col("failures") > 0).alias("failed_checks"))
    summary = counts.join(failed, "model", "left").select(
        "model", "row_count", F.coalesce("failed_checks", F.lit(0)).cast("bigint").alias("failed_checks")
    )
    return materialize(summary, "build-summary")
