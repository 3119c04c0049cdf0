"""Customer history: every email and country with the dates they were valid.

The history is stored in buckets of customers. Besides the versions it keeps the
days on which a change left both values as they were, since a late change of an
earlier day can turn such a day into a version of its own. So changes may be
applied in any order and more than once, with the result of a full build.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import title_words
from ..operators.asof import latest_before
from ..sources.catalog import folders_of, view_files, view_name
from .marts import FACT_COLUMNS, with_products

BUCKETS = 64
HISTORY_COLUMNS = ["customer_id", "email", "country", "valid_from", "valid_to", "is_current"]
PAST_COLUMNS = ["customer_email", "customer_country"]
LAST_DAY = dt.date(9999, 12, 31)


def daily_states(changes: DataFrame) -> DataFrame:
    """Each customer's email and country at the end of every day with a change:
    the latest one of the UTC day, ties to the greatest change id."""
    latest = F.max(F.struct("changed_at", "change_id", "email", "country")).alias("_last")
    day = F.to_date("changed_at").alias("valid_from")
    return (
        changes.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", day)
        .agg(latest)
        .select(
            "customer_id",
            F.lower(F.trim("_last.email")).alias("email"),
            title_words("_last.country").alias("country"),
            "valid_from",
            F.col("_last.changed_at").alias("changed_at"),
            F.col("_last.change_id").alias("change_id"),
        )
    )


def _versions(states: DataFrame) -> DataFrame:
    """Mark the days that start a version and date its end. A customer has at
    most one row per day, however many changes."""
    days = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    later = days.rowsBetween(1, Window.unboundedFollowing)
    values = F.struct("email", "country")
    starts = F.col("valid_from").isNull() | ~values.eqNullSafe(F.lag(values).over(days))
    marked = states.withColumn("starts_version", starts)
    return marked.withColumn("valid_to", F.min(F.when(F.col("starts_version"), F.col("valid_from"))).over(later))


def _store(states: DataFrame, path: str) -> list[str]:
    folder = f"{path}/data-{uuid.uuid4().hex[:12]}"
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS))
    # A bucket is split over several tasks and files when it grows.
    rows = _versions(states).withColumn("bucket", bucket)
    rows.repartitionByRange("bucket", "customer_id").write.partitionBy("bucket").parquet(folder)
    return [f for f in folders_of(states.sparkSession.read.parquet(folder)) if "/bucket=" in f]


def start_history(customers: DataFrame, path: str) -> None:
    """Store the first version of every staged customer at ``path``."""
    first = customers.select(
        "customer_id",
        "email",
        "country",
        F.lit(None).cast("date").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"),
    )
    view_files(customers.sparkSession, view_name(path), _store(first, path), _versions(first).schema)


def apply_changes(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Apply ``changes`` to the history at ``path``. Changes of customers it
    doesn't hold are ignored. Only the buckets with a changed customer are
    rewritten; readers see the old history or the new one."""
    stored = spark.table(view_name(path))
    states = daily_states(changes)
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS))
    touched = {f"bucket={r[0]}" for r in states.select(bucket).distinct().collect()}
    folders = folders_of(stored)
    old = [f for f in folders if f.rsplit("/", 1)[1] in touched]
    if not old:
        return
    held = spark.read.schema(stored.schema).parquet(*old).select(*states.columns)
    known = held.where("valid_from is null").select("customer_id")
    rest = [c for c in states.columns if c not in ("customer_id", "valid_from")]
    latest = F.max_by(F.struct(*rest), F.struct(F.coalesce("changed_at", F.timestamp_seconds(F.lit(0))), "change_id"))
    merged = (
        held.unionByName(states.join(known, "customer_id", "left_semi"))
        .groupBy("customer_id", "valid_from")
        .agg(latest.alias("_last"))
        .select("customer_id", "valid_from", "_last.*")
        .select(*states.columns)
    )
    view_files(spark, view_name(path), [f for f in folders if f not in old] + _store(merged, path), stored.schema)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per version; the last one is current."""
    versions = spark.table(view_name(path)).where("starts_version")
    return versions.withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)


def _as_of(rows: DataFrame, history: DataFrame, at: str, also: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``also`` and the email and country of the version valid at ``at``."""
    versions = history.select(
        "customer_id",
        "valid_from",
        *also,
        F.col("email").alias("customer_email"),
        F.col("country").alias("customer_country"),
    )
    return latest_before(rows, versions, ["customer_id"], at, "valid_from", [*also, *PAST_COLUMNS])


def _with_past_columns(columns: Sequence[str]) -> list[str]:
    columns = [c for c in columns if c not in PAST_COLUMNS]
    at = columns.index("customer_name") + 1
    return [*columns[:at], *PAST_COLUMNS, *columns[at:]]


def facts_as_of(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Order facts with the customer email and country that were valid on the
    order date; null without a date or a known customer."""
    return _as_of(facts.drop(*PAST_COLUMNS), history, "order_date").select(*_with_past_columns(facts.columns))


def past_order_facts(orders: DataFrame, customers: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """What :func:`facts_as_of` makes of the facts of staged ``orders``, for a
    history that starts with ``customers``. One join brings all that is known of
    the customer, before the orders get wider by their products."""
    names = customers.select("customer_id", F.col("full_name").alias("customer_name"))
    # Orders without a date get the name from the last version, and nothing else.
    dated = orders.withColumn("_day", F.coalesce("order_date", F.lit(LAST_DAY)))
    found = _as_of(dated, history.join(names, "customer_id"), "_day", ["customer_name"])
    for name in PAST_COLUMNS:
        found = found.withColumn(name, F.when(F.col("order_date").isNotNull(), F.col(name)))
    return with_products(found, products).select(*_with_past_columns(FACT_COLUMNS))
