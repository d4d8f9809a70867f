"""Sources and sinks: raw CSV files, Parquet table folders and catalog tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turfline.operators.tables import conform
from turfline.session import run_folder


# --- reading ---------------------------------------------------------------

def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Reads table ``name`` from a folder holding one Parquet dataset per table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def snake_case(header: str) -> str:
    """``'Height (inches)'`` -> ``'height__inches'``: lower case, each
    non-alphanumeric character to ``_``, trailing ``_`` dropped."""
    return re.sub(r"[^0-9a-z]", "_", header.lower()).rstrip("_")


def header_name(header: str, renames: Mapping[str, str] | None = None,
                normalize: bool = True) -> str:
    """A file header's column name: an explicit rename, else its snake-case
    form (or the header itself when not normalising)."""
    if renames and header in renames:
        return renames[header]
    return snake_case(header) if normalize else header


def normalize_headers(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Renames every column to its snake-case form (or an explicit rename)."""
    return df.toDF(*[header_name(c, renames) for c in df.columns])


def load_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             renames: Mapping[str, str] | None = None, normalize: bool = True) -> DataFrame:
    """Loads a CSV file with one header row into a staging DataFrame.

    With ``schema`` (recommended at scale, as it saves an inference pass) the
    file's header, after normalisation, must name exactly the schema's columns
    in order, and every row must have that width; otherwise the load fails.
    Without it the types are inferred. Empty unquoted fields are NULL; a
    quoted empty string stays an empty string. With ``normalize=False`` the
    headers are kept as written.
    """
    # Spark reads a quoted empty field as its empty value and an unquoted one
    # as its null value; an empty value that cannot occur in text keeps the
    # two apart, and it is turned back into '' below.
    options = dict(header="true", escape='"', mode="FAILFAST", nullValue="",
                   emptyValue=QUOTED_EMPTY, enforceSchema="false")
    if schema is None:
        df = spark.read.options(inferSchema="true", **options).csv(path)
        return _restore_empty(df.toDF(*[header_name(c, renames, normalize) for c in df.columns]))
    header = spark.read.options(header="true", escape='"', inferSchema="false").csv(path).columns
    names = [header_name(c, renames, normalize) for c in header]
    if names != schema.fieldNames():
        raise ValueError(f"{path}: header {names} does not match {schema.fieldNames()}")
    # Read with the file's own header names, then rename to the schema's.
    file_schema = StructType([f.__class__(h, f.dataType, True)
                              for h, f in zip(header, schema.fields)])
    df = spark.read.options(**options).schema(file_schema).csv(path)
    return _restore_empty(df.toDF(*schema.fieldNames()))


QUOTED_EMPTY = "\u0000"


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(*[
        F.when(F.col(c) == QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)).alias(c)
        if t == "string" else F.col(c) for c, t in df.dtypes])


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once to a new folder below the shared checkpoint folder and reads it back.

    This cuts the lineage: what follows recomputes from the saved files when an executor is
    lost, and a table used several times is computed once.
    """
    spark = df.sparkSession
    folder = run_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


# --- catalog tables --------------------------------------------------------

def qualified(namespace: str, name: str) -> str:
    """Back-quotes each part of ``namespace.name``."""
    return f"`{namespace}`.`{name}`"


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")


def create_table_as(df: DataFrame, namespace: str, name: str) -> DataFrame:
    """Creates ``namespace.name`` from ``df``; fails, leaving it untouched, if it exists."""
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    df.write.mode("errorifexists").format("parquet").saveAsTable(qualified(namespace, name))
    return spark.table(qualified(namespace, name))


def table_location(spark: SparkSession, namespace: str, name: str) -> str:
    """The folder of ``namespace.name``: a sub-folder of the namespace's location."""
    return f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}/{name}"


def replace_table(df: DataFrame, namespace: str, name: str) -> DataFrame:
    """Creates or replaces ``namespace.name`` with ``df``; rerunnable.

    Every run writes to a new folder below the namespace's location, and the catalog entry points
    there only once the write has succeeded. A run that fails leaves the table as it was, and
    ``df`` may read the table that it replaces. Folders of earlier runs are left for readers still
    at work; a retention rule of the storage can expire them.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    target = qualified(namespace, name)
    folder = new_folder(spark, namespace, name)
    df.write.parquet(folder)
    if spark.catalog.tableExists(f"{namespace}.{name}") and spark.table(target).dtypes == df.dtypes \
            and not _partition_columns(spark, target):
        spark.sql(f"ALTER TABLE {target} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(target)
    else:
        _replace_entry(spark, namespace, name, lambda entry: spark.catalog.createTable(
            entry, path=folder, source="parquet", schema=df.schema))
    return spark.table(target)


def new_folder(spark: SparkSession, namespace: str, name: str) -> str:
    """A folder of its own for one write to ``namespace.name``."""
    return f"{table_location(spark, namespace, name)}__{uuid.uuid4().hex}"


def _partition_columns(spark: SparkSession, target: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(target) if c.isPartition]


def _replace_entry(spark: SparkSession, namespace: str, name: str,
                   create: Callable[[str], object]) -> None:
    """Replaces a catalog entry, whatever its columns, by one that ``create`` makes under the name
    it is given.

    The new entry is complete before the old one gives up its name, and the old one is dropped
    last. If a step fails, the old entry keeps or gets back its name; if the process dies between
    the two renamings, the next replacement finds the old entry and goes on from it.
    """
    target, fresh, old = (qualified(namespace, n) for n in (name, f"{name}__new", f"{name}__old"))
    if not spark.catalog.tableExists(target) and spark.catalog.tableExists(old):
        spark.sql(f"ALTER TABLE {old} RENAME TO {target}")
    _retire(spark, old)
    _retire(spark, fresh)
    create(fresh)
    if not spark.catalog.tableExists(target):
        spark.sql(f"ALTER TABLE {fresh} RENAME TO {target}")
        return
    spark.sql(f"ALTER TABLE {target} RENAME TO {old}")
    try:
        spark.sql(f"ALTER TABLE {fresh} RENAME TO {target}")
    except Exception:
        spark.sql(f"ALTER TABLE {old} RENAME TO {target}")
        raise
    _retire(spark, old)


def _retire(spark: SparkSession, target: str) -> None:
    """Drops an entry if it is there. One that owns its files is renamed instead, so they stay."""
    if not spark.catalog.tableExists(target):
        return
    if spark.catalog.getTable(target).tableType == "MANAGED":
        spark.sql(f"ALTER TABLE {target} RENAME TO {target[:-1]}_{uuid.uuid4().hex[:12]}`")
    else:
        spark.sql(f"DROP TABLE {target}")


# --- tables stored by one column ---------------------------------------------------

def store_partitioned(df: DataFrame, namespace: str, name: str, column: str) -> DataFrame:
    """Creates or replaces ``namespace.name`` with a folder per value of ``column``.

    Rows are dealt out by ``column`` first, and Spark splits values that hold much of the table, so
    each value has few, well-filled files. Rows without a value are refused.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    folder = new_folder(spark, namespace, name)
    value = F.when(F.col(column).isNull(), F.raise_error(F.lit(f"{column} is NULL"))).otherwise(F.col(column))
    df.withColumn(column, value).hint("rebalance", column).write.partitionBy(column).parquet(folder)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)

    def create(entry: str) -> None:
        spark.sql(f"CREATE TABLE {entry} ({columns}) USING parquet "
                  f"PARTITIONED BY (`{column}`) LOCATION '{folder}'")
        spark.catalog.recoverPartitions(entry)

    _replace_entry(spark, namespace, name, create)
    return read_partitioned(spark, namespace, name, df.columns)


def read_partitioned(spark: SparkSession, namespace: str, name: str, columns: list[str]) -> DataFrame:
    """A partitioned table with its columns in the given order; it stores the partition's last."""
    return spark.table(qualified(namespace, name)).select(*columns)


def replace_partition(df: DataFrame, namespace: str, name: str, value: int) -> None:
    """Replaces the rows of one partition by ``df``, which holds only such rows.

    The new files go to a folder of their own, to which the partition points once they are
    complete. Until then, and if the run fails, readers find the old rows; no other partition is read or
    written.
    """
    spark, target = df.sparkSession, qualified(namespace, name)
    column, = _partition_columns(spark, target)
    stray = F.when(F.col(column).eqNullSafe(F.lit(value)), F.lit(True)) \
             .otherwise(F.raise_error(F.lit(f"a row of another {column} than {value}")))
    folder = new_folder(spark, namespace, name)
    df.where(stray).drop(column).write.parquet(folder)
    spark.sql(f"ALTER TABLE {target} ADD IF NOT EXISTS PARTITION (`{column}`={value}) LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {target} PARTITION (`{column}`={value}) SET LOCATION '{folder}'")
    spark.catalog.refreshTable(target)


def write_typed(df: DataFrame, namespace: str, name: str, schema: StructType) -> DataFrame:
    """Replaces ``namespace.name`` with ``df`` cast to the declared ``schema``."""
    return replace_table(conform(df, schema), namespace, name)


def rewrite_table(spark: SparkSession, namespace: str, name: str, transform) -> DataFrame:
    """Replaces a table with ``transform`` of itself; it stays as it was if that fails."""
    return replace_table(transform(spark.table(qualified(namespace, name))), namespace, name)


def create_view(spark: SparkSession, namespace: str, name: str, query: str) -> DataFrame:
    """Creates or replaces a stored view; it is evaluated when read."""
    ensure_namespace(spark, namespace)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(namespace, name)} AS {query}")
    return spark.table(qualified(namespace, name))


def write_snapshot(df: DataFrame, folder: str, stage: str) -> None:
    """Dumps a stage's rows as JSON lines under ``folder/stage``, NULLs written as null.

    The stage folder must not exist yet: a dump never replaces earlier files.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", "false") \
        .json(f"{folder}/{stage}")

