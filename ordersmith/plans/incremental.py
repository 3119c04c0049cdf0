"""Incremental maintenance of stored tables on plain Parquet.

A table is a catalog view over folders of Parquet files, one per month. A keyed
upsert rewrites only the months that hold a changed key, into new files, and
then replaces the view: readers see the old table or the new one, never a
mixture, and a run that stops midway changes nothing. Upserts are idempotent:
applying the same batch again gives the same rows.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.relational import newer_than
from ..session import materialize, path_exists, shared_dir
from ..sources.catalog import folders_of, properties_of, view_files, view_name
from .marts import order_facts
from .staging import type_orders

MONTH = "order_month"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
#: The last load day that a replay has applied, kept with its table.
LAST_DAY = "last_day"


def with_month(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    return df.withColumn(MONTH, F.date_format(F.col(date_col), "yyyy-MM"))


def is_stored(spark: SparkSession, path: str) -> bool:
    return spark.catalog.tableExists(view_name(path))


def _store(df: DataFrame, path: str, date_col: str, spread: str) -> list[str]:
    """Write ``df`` to new month folders and return them.

    Rows are range-partitioned on (month, ``spread``) first, so each task
    writes one or two month folders (few files per month rather than one per
    task and month) while a busy month is still split over many tasks."""
    folder = f"{path}/data-{uuid.uuid4().hex[:12]}"
    with_month(df, date_col).repartitionByRange(MONTH, spread).write.partitionBy(MONTH).parquet(folder)
    return [f for f in folders_of(df.sparkSession.read.schema(df.schema).parquet(folder)) if f"/{MONTH}=" in f]


def _publish(spark: SparkSession, path: str, folders: list[str], schema: StructType, notes: dict | None = None) -> None:
    """Make ``folders`` the table's current content, with ``notes`` on it."""
    view_files(spark, view_name(path), folders, schema, notes)


def write_full(df: DataFrame, path: str, date_col: str = "order_date", spread: str = "order_id", notes: dict | None = None) -> None:
    """Store ``df`` as the table at ``path``, replacing what it held."""
    _publish(df.sparkSession, path, _store(df, path, date_col, spread), df.schema, notes)


def append_rows(df: DataFrame, path: str, date_col: str = "order_date", spread: str = "order_id") -> None:
    """Add ``df`` to the table at ``path`` in one write."""
    stored = read_stored(df.sparkSession, path)
    new = _store(df.select(*stored.columns), path, date_col, spread)
    _publish(df.sparkSession, path, folders_of(stored) + new, stored.schema)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The table's current rows; later changes don't reach this read."""
    return spark.table(view_name(path))


def keep_version(spark: SparkSession, path: str, name: str) -> str:
    """Keep the table's current rows readable after later changes, as a view of
    their own, and return the view's name."""
    stored = read_stored(spark, path)
    view = view_name(f"{path}_{name}")
    view_files(spark, view, folders_of(stored), stored.schema)
    return view


def stored_max(spark: SparkSession, path: str, date_col: str = "order_date"):
    """Largest stored date (None for an empty or missing table)."""
    return read_stored(spark, path).agg(F.max(date_col)).first()[0] if is_stored(spark, path) else None


def upsert_partitions(
    spark: SparkSession,
    path: str,
    delta: DataFrame,
    keys: Sequence[str],
    date_col: str = "order_date",
    notes: dict | None = None,
) -> None:
    """Replace stored rows whose key is in ``delta`` and insert the rest,
    rewriting only the month partitions that hold a changed key (old or new
    month of that key). A month left without rows is dropped from the table."""
    if not is_stored(spark, path):
        write_full(delta, path, date_col, notes=notes)
        return
    stored = read_stored(spark, path)
    folders = folders_of(stored)
    # Stored once: it is read for its keys, its months and its rows.
    delta = materialize(delta, "upsert-batch")
    if delta.isEmpty():
        _publish(spark, path, folders, stored.schema, notes)
        return
    changed = delta.select(*keys).distinct()
    held = with_month(stored, date_col).select(*keys, MONTH).join(changed, list(keys), "left_semi").select(MONTH)
    months = {r[0] or NO_MONTH for r in held.union(with_month(delta, date_col).select(MONTH)).distinct().collect()}
    rewritten = [f for f in folders if f.rsplit("=", 1)[1] in months]
    rows = delta.select(*stored.columns)
    if rewritten:
        old = spark.read.schema(stored.schema).parquet(*rewritten)
        rows = old.join(changed, list(keys), "left_anti").select(*stored.columns).unionByName(rows)
    kept = [f for f in folders if f not in rewritten]
    _publish(spark, path, kept + _store(rows, path, date_col, keys[0]), stored.schema, notes)


def refresh_facts(
    spark: SparkSession,
    path: str,
    facts: DataFrame,
    date_col: str = "order_date",
    key: str = "order_id",
) -> None:
    """Keep the stored fact current: the first run stores ``facts`` in
    full; later runs upsert by ``key`` only the rows dated strictly after
    the stored maximum date. Late orders, more orders on the stored maximum
    day and status changes of stored orders are therefore not applied."""
    if not is_stored(spark, path) or read_stored(spark, path).isEmpty():
        # Nothing stored yet, by no run or by one that had no rows.
        write_full(facts, path, date_col)
        return
    upsert_partitions(spark, path, newer_than(facts, stored_max(spark, path, date_col), date_col), [key], date_col)


def _order_versions(
    bronze: DataFrame, loaded_at: str, upto=None, since=None
) -> DataFrame:
    """Staged versions of orders per UTC load day: on each day a row of an
    order arrives, the earliest of its rows loaded so far, typed; only
    versions that staging keeps (quantity > 0). ``upto`` limits the rows to
    those loaded on or before that day, ``since`` keeps only versions of
    later days (their orders' earlier rows still count)."""
    day = F.to_date(F.col(loaded_at))
    rows = bronze.where(F.col("order_id").isNotNull()).withColumn("_day", day)
    if upto is not None:
        rows = rows.where(F.col("_day") <= F.lit(upto))
    if since is not None:
        touched = rows.where(F.col("_day") > F.lit(since)).select("order_id").distinct()
        rows = rows.join(touched, "order_id", "left_semi")
    order_by = ["order_date"] + [c for c in bronze.columns if c not in ("order_id", "order_date")]
    per_day = rows.groupBy("order_id", "_day").agg(F.min(F.struct(*order_by)).alias("_first"))
    so_far = Window.partitionBy("order_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    versions = per_day.withColumn("_v", F.min("_first").over(so_far)).select(
        "order_id", "_day", *[F.col(f"_v.{c}").alias(c) for c in order_by]
    )
    if since is not None:
        versions = versions.where(F.col("_day") > F.lit(since))
    return type_orders(versions, keep=["_day"]).where(F.col("quantity") > 0)


def _last_applied(present: DataFrame, prior_mark, fresh: bool) -> DataFrame:
    """Per order, the last version the daily refresh applies. The mark
    before a day is the larger of ``prior_mark`` (the stored maximum) and
    the largest date of the versions of earlier days; a version is applied
    when its date is above that mark, or on the first day of a fresh
    table."""
    days = present.groupBy("_day").agg(F.max("order_date").alias("_day_max"))
    # One row per load day: a window over the whole day list is small.
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.max("_day_max").over(before)
    mark = earlier if prior_mark is None else F.greatest(F.lit(prior_mark), earlier)
    first_day = (F.row_number().over(Window.orderBy("_day")) == 1) & F.lit(fresh)
    marks = days.select("_day", mark.alias("_mark"), first_day.alias("_first_day"))
    dated = F.col("order_date").isNotNull()
    applied = present.join(F.broadcast(marks), "_day").where(
        F.col("_first_day")
        | (F.col("_mark").isNull() & dated)
        | (F.col("order_date") > F.col("_mark"))
    )
    cols = [c for c in applied.columns if c not in ("_day", "_mark", "_first_day", "order_id")]
    return applied.groupBy("order_id").agg(F.max_by(F.struct(*cols), F.col("_day")).alias("_a")).select(
        "order_id", *[F.col(f"_a.{c}").alias(c) for c in cols]
    )


def replay_daily_loads(
    bronze: DataFrame, customers: DataFrame, products: DataFrame, loaded_at: str = "loaded_at"
) -> DataFrame:
    """The fact a day-by-day incremental refresh ends with, computed in one
    distributed pass instead of one job per load day.

    For every order id and every UTC load day on which one of its rows
    arrives, its staged version as of that day is the earliest of its rows
    loaded so far (a running minimum over the per-day minima). The mark
    before day d is the largest staged date of any version that arrived
    before d, because the refresh only ever stores rows above the current
    mark. A version is applied when it arrives on the first load day or its
    date is after the mark before its day; each order keeps its last applied
    version. Shuffles: one aggregate per (order, day), one window per order
    over its few load days, and a window over the load days themselves (one
    row per day).
    """
    present = _order_versions(bronze, loaded_at)
    return order_facts(_last_applied(present, None, True), customers, products)


def replay_daily_loads_stored(
    spark: SparkSession,
    bronze: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    path: str,
    chunk_days: int | None = 366,
    loaded_at: str = "loaded_at",
    max_chunks: int | None = None,
) -> None:
    """Replay the load history into the stored fact at ``path``, a chunk
    of ``chunk_days`` load days at a time, with the same result as one
    refresh per day. After each chunk the fact is stored (month partitions
    upserted) together with the last completed load day, so a run that stops
    resumes after the last completed chunk. ``chunk_days=None`` takes all remaining days
    as one chunk (fastest; resumable only between runs). ``max_chunks``
    stops after that many chunks.
    """
    done = None
    if is_stored(spark, path):
        done = date.fromisoformat(properties_of(spark, view_name(path))[LAST_DAY])
    days = [
        r[0]
        for r in bronze.select(F.to_date(F.col(loaded_at)).alias("d")).distinct().orderBy("d").collect()
        if done is None or r[0] > done
    ]
    size = chunk_days or max(1, len(days))
    chunks = [days[i : i + size] for i in range(0, len(days), size)]
    for n, chunk in enumerate(chunks):
        if max_chunks is not None and n >= max_chunks:
            return
        upto = chunk[-1]
        present = _order_versions(bronze, loaded_at, upto=upto, since=done)
        fresh = not is_stored(spark, path)
        prior = None if fresh else stored_max(spark, path)
        facts = order_facts(_last_applied(present, prior, fresh), customers, products)
        upsert_partitions(spark, path, facts, ["order_id"], notes={LAST_DAY: upto.isoformat()})
        done = upto


def resumable_path(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """(path, log) for a run of ``job`` over ``source``: the path of the last
    run that didn't finish, or else a new one. Pass both to :func:`finish`
    when the run has stored its result."""
    log = f"{shared_dir(spark)}/ordersmith/{job}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
    runs = [] if not path_exists(spark, f"{log}/runs") else spark.read.schema("path string, finished boolean").json(
        f"{log}/runs"
    ).groupBy("path").agg(F.max("finished").alias("finished")).where("not finished").collect()
    if runs:
        return runs[0]["path"], log
    path = f"{log}/{uuid.uuid4().hex[:12]}"
    _note(spark, log, path, False)
    return path, log


def finish(spark: SparkSession, path: str, log: str) -> None:
    _note(spark, log, path, True)


def _note(spark: SparkSession, log: str, path: str, finished: bool) -> None:
    spark.createDataFrame([(path, finished)], "path string, finished boolean").coalesce(1).write.mode("append").json(
        f"{log}/runs"
    )
