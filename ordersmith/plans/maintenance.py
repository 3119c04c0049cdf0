"""Care of stored tables: gated loads, merging small files, comparing copies."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.catalog import differences, folders_of, properties_of, view_files, view_name

MONTH = "load_month"
FILE_BYTES = 128 << 20

BATCH_LOG = "batch string, row_count long, appended boolean, target_rows long"


def store_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as the table at ``path``, shown by its catalog view."""
    folder = f"{path}/data-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    stored = df.sparkSession.read.schema(df.schema).parquet(folder)
    view_files(df.sparkSession, view_name(path), folders_of(stored), df.schema, {"rows": str(stored.count())})


def load_batches(spark: SparkSession, path: str, landing: str) -> DataFrame:
    """Append the batches below ``landing``, one folder each, to the table at
    ``path``, in the order of their names, and return the log: (batch, row_count,
    appended, target_rows).

    A batch whose column names or types differ from the table's is refused whole.
    The table's view is replaced once per batch and notes the last one, so readers
    see whole batches only, and a load that was stopped goes on with the batch
    after it.
    """
    view = view_name(path)
    table = spark.table(view)
    folders, schema = folders_of(table), table.schema
    notes = properties_of(spark, view)
    total, done = int(notes["rows"]), notes.get("last_batch", "")
    # Only names are listed here; each batch is then read with its own schema.
    for folder in folders_of(spark.read.schema("_ string").parquet(landing)):
        name = folder.rsplit("/", 1)[1]
        if name <= done:
            continue
        batch = spark.read.parquet(folder)
        fits = not differences(batch.schema, schema)
        if fits:
            stored = f"{path}/{name}"
            batch.select(*schema.names).write.mode("overwrite").parquet(stored)
            batch = spark.read.schema(schema).parquet(stored)
            folders += folders_of(batch)
        rows = batch.count()
        total += rows if fits else 0
        entry = spark.range(1, numPartitions=1).select(
            F.lit(name).alias("batch"),
            F.lit(rows).cast("long").alias("row_count"),
            F.lit(fits).alias("appended"),
            F.lit(total).cast("long").alias("target_rows"),
        )
        entry.write.mode("overwrite").parquet(f"{path}_log/{name}")
        view_files(spark, view, folders, schema, {"rows": str(total), "last_batch": name})
        done = name
    logged = spark.read.schema(BATCH_LOG).option("recursiveFileLookup", "true").parquet(f"{path}_log")
    return logged.where(F.col("batch") <= done)


def _files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """(month, files, bytes) of month folders; contents aren't read."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders)
    month = F.regexp_extract("path", f"/{MONTH}=([^/]*)/", 1).alias("month")
    return listed.where(F.col("path").endswith(".parquet")).groupBy(month).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def show_months(spark: SparkSession, path: str, folders: list[str], schema: StructType) -> None:
    """Let the table at ``path`` consist of these ``load_month=`` folders."""
    view_files(spark, view_name(path), folders, schema)


def merge_small_files(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge each month's files of the table at ``path`` into as few as possible of
    about ``file_bytes``, and return (month, files_before, files_after).

    Months that have no more files than they need are left alone. All others are
    rewritten in one job and shown by one change of the table's view, so readers
    see the old files or the new ones.
    """
    table = spark.table(view_name(path))
    folders = folders_of(table)
    before = {r["month"]: r for r in _files(spark, folders).collect()}
    needed = {m: max(1, -(-r["bytes"] // file_bytes)) for m, r in before.items()}
    wasteful = sorted(m for m, r in before.items() if r["files"] > needed[m])
    after = {m: r["files"] for m, r in before.items()}
    if wasteful:
        old = [f for f in folders if f.rsplit("=", 1)[1] in wasteful]
        kept = [f for f in folders if f not in old]
        # Every new file gets a task of its own: the month's first one, plus a number
        # that spreads its rows evenly.
        first, tasks = {}, 0
        for month in wasteful:
            first[month], tasks = tasks, tasks + needed[month]
        places = F.from_json(F.lit(str({m: [first[m], needed[m]] for m in wasteful}).replace("'", '"')), "map<string,array<int>>")
        rows = spark.read.schema(table.schema).parquet(*old)
        rows = rows.withColumn(MONTH, F.regexp_extract(F.input_file_name(), f"/{MONTH}=([^/]*)/", 1))
        place = F.element_at(places, F.col(MONTH))
        task = place[0] + F.pmod(F.xxhash64(*table.columns), place[1]).cast("int")
        folder = f"{path}/data-{uuid.uuid4().hex[:12]}"
        rows.repartitionById(tasks, task).write.partitionBy(MONTH).parquet(folder)
        new = [f for f in folders_of(spark.read.schema(table.schema).parquet(folder)) if f"/{MONTH}=" in f]
        after |= {r["month"]: r["files"] for r in _files(spark, new).collect()}
        show_months(spark, path, kept + new, table.schema)
    counts = [(m, r["files"], after[m]) for m, r in before.items()]
    return spark.createDataFrame(counts, "month string, files_before long, files_after long")


def differing_rows(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """(key, source_rows, copy_rows, changed_columns) for every key whose rows
    differ between two tables with equal columns; equal tables give no row. Rows
    without a key aren't compared.

    Null equals only null. ``changed_columns`` names the columns whose values
    differ, in table order; it is empty if only the number of rows differs or one
    side has none. Two 64-bit digests per row find the keys that differ, so long
    texts are only moved for those.
    """
    others = [c for c in source.columns if c != key]

    def digest(salt: int):
        # Which columns are null goes in too: a null alone leaves a digest as it is.
        return F.xxhash64(F.lit(salt), *[x for c in others for x in (F.col(c).isNull(), F.col(c))]).cast("decimal(38,0)")

    both = source.withColumn("_copy", F.lit(0)).unionByName(copy.withColumn("_copy", F.lit(1)))
    sign = 1 - 2 * F.col("_copy")
    summed = both.groupBy(key).agg(
        F.count_if(F.col("_copy") == 0).alias("source_rows"),
        F.count_if(F.col("_copy") == 1).alias("copy_rows"),
        F.sum(digest(1) * sign).alias("_one"),
        F.sum(digest(2) * sign).alias("_two"),
    )
    changed = summed.where("source_rows <> copy_rows or _one <> 0 or _two <> 0").drop("_one", "_two")
    sides = both.join(changed.select(key), key, "left_semi").groupBy(key)
    values = sides.agg(*[
        F.array_sort(F.collect_set(F.when(F.col("_copy") == side, F.struct(c)))).alias(f"_{side}_{c}")
        for c in others for side in (0, 1)
    ])
    names = F.concat_ws(",", *[F.when(~F.col(f"_0_{c}").eqNullSafe(F.col(f"_1_{c}")), F.lit(c)) for c in others])
    present = (F.col("source_rows") > 0) & (F.col("copy_rows") > 0)
    named = changed.join(values, key).withColumn("changed_columns", F.when(present, names).otherwise(""))
    return named.select(key, "source_rows", "copy_rows", "changed_columns")
