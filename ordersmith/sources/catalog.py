"""Publishing to the catalog: schemas, tables, views, appends and schema
checks before an append."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import shared_dir


def schema_name(name: str | None, default: str) -> str:
    """A given schema name with outer spaces removed replaces the default."""
    if name is None:
        return default
    trimmed = name.strip()
    return trimmed or default


def ensure_schema(spark: SparkSession, schema: str) -> None:
    """Create ``schema`` if the catalog lacks it. A new schema is placed
    below the shared folder in a location of this application's own, so
    files another application left behind under a default location can
    never collide with its tables. A schema the catalog already knows (a
    persistent metastore) is used as it is."""
    if spark.catalog.databaseExists(schema):
        return
    app = spark.sparkContext.applicationId
    location = f"{shared_dir(spark)}/ordersmith/catalog-{app}/{schema}.db"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{location}'")


def publish_table(df: DataFrame, table: str, schema: str, partition_by: list[str] | None = None) -> str:
    """Create ``schema`` if absent and replace ``schema.table`` with ``df``."""
    spark = df.sparkSession
    ensure_schema(spark, schema)
    name = f"`{schema}`.`{table}`"
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return name


def publish_view(spark: SparkSession, sql: str, view: str, schema: str) -> str:
    """Create or replace a catalog view from SQL text; nothing is copied,
    every read recomputes it from the tables it names."""
    ensure_schema(spark, schema)
    name = f"`{schema}`.`{view}`"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return name


#: The schema of the views that :func:`view_name` names.
STORED = "stored"


def view_name(path: str) -> str:
    """The catalog view of the table stored at ``path``, named after the last
    two parts of the path."""
    return f"`{STORED}`.`{re.sub(r'[^0-9A-Za-z]+', '_', '_'.join(path.rstrip('/').split('/')[-2:])).lower()}`"


def folders_of(df: DataFrame) -> list[str]:
    """The folders of the files that ``df`` reads."""
    return sorted({name.rsplit("/", 1)[0] for name in df.inputFiles()})


def view_files(
    spark: SparkSession, view: str, folders: list[str], schema: StructType, properties: dict[str, str] | None = None
) -> None:
    """Let ``view`` show the Parquet files in ``folders``, replacing what it
    showed. The catalog changes a view in one step, so readers see the old files
    or the new ones. ``folders`` are named as :func:`folders_of` names them;
    ``properties`` are kept with the view."""
    ensure_schema(spark, view.split(".")[0].strip("`"))
    columns = ", ".join(f"`{f.name}`" for f in schema)
    if folders:
        # One scan over all folders: what their paths have in common, then the rest.
        common = os.path.commonprefix([f"{f}/" for f in folders]).rsplit("/", 2 if len(folders) == 1 else 1)[0]
        rest = ",".join(f[len(common) + 1 :] for f in folders)
        query = f"SELECT {columns} FROM parquet.`{common}/{{{rest}}}`"
    else:
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
        query = f"SELECT {columns} FROM (SELECT {nulls}) WHERE false"
    notes = ", ".join(f"'{k}' = '{v}'" for k, v in (properties or {}).items())
    spark.sql(f"CREATE OR REPLACE VIEW {view} {f'TBLPROPERTIES ({notes})' if notes else ''} AS {query}")


def properties_of(spark: SparkSession, view: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {view}").collect()}


def append_table(df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing table in one parallel write; columns
    are matched by name. Append does not deduplicate."""
    target = df.sparkSession.table(table)
    df.select(*target.columns).write.mode("append").insertInto(table)


def differences(batch: StructType, target: StructType) -> list[tuple]:
    """(column_name, batch_type, target_type, issue) for every column that
    differs. Names are compared exactly."""
    b = {f.name: f.dataType.simpleString() for f in batch.fields}
    t = {f.name: f.dataType.simpleString() for f in target.fields}
    rows = []
    for name, ttype in t.items():
        if name not in b:
            rows.append((name, None, ttype, "missing_in_batch"))
        elif b[name] != ttype:
            rows.append((name, b[name], ttype, "type_mismatch"))
    rows += [(name, btype, None, "extra_in_batch") for name, btype in b.items() if name not in t]
    return rows


def schema_diff(batch: StructType, target: StructType, spark: SparkSession) -> DataFrame:
    """One row per column that differs between ``batch`` and ``target``:
    ``column_name, batch_type, target_type, issue`` with issue
    ``missing_in_batch``, ``extra_in_batch`` or ``type_mismatch``."""
    return spark.createDataFrame(
        differences(batch, target), "column_name string, batch_type string, target_type string, issue string"
    )


def append_checked(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to ``table`` only when its columns and types equal the
    table's; returns the differences (empty when the batch was appended)."""
    spark = df.sparkSession
    diff = schema_diff(df.schema, spark.table(table).schema, spark)
    if diff.isEmpty():
        append_table(df, table)
    return diff
