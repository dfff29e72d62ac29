"""Writing results: catalog tables, partitioned folders and a shared work area.

Tables are replaced whole (rows and schema) with ``mode("overwrite")``, so
rerunning a job after it stopped part-way gives the same tables as one
clean run. Folders that the jobs write for themselves live under the
session's ``spark.checkpoint.dir``, the shared location every executor of a
cluster can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Where that is not set, a folder in the warehouse, which is shared too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work").rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run's output."""
    return f"{shared_root(spark)}/salesprep/{name}/{uuid.uuid4().hex}"


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create database ``name`` (at ``location`` if given) unless it exists.

    The name may start with that of a catalog: ``catalog.schema``.
    """
    if spark.catalog.databaseExists(name):
        return
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    place = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted}{place}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a table; nothing happens when it does not exist."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})


def write_table(df: DataFrame, name: str, format: str = "parquet", path: str | None = None) -> None:
    """Replace a catalog table's rows and schema with ``df``.

    ``format`` may be any table format the session supports. With ``path``
    the table is external and its files live there.
    """
    writer = df.write.format(format).mode("overwrite")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def publish_outputs(
    outputs: Mapping[str, DataFrame | Callable[[], DataFrame]],
    format: str = "parquet",
    locations: Mapping[str, str] | None = None,
) -> None:
    """Replace several tables, one after the other.

    An output may be a function: it is called once the tables before it are
    written, so it can read them instead of computing their rows again.

    ``locations`` may give a table its own folder: the table is then
    external, and a rerun after a write stopped part-way overwrites whatever
    that write left in the folder.
    """
    for name, output in outputs.items():
        df = output() if callable(output) else output
        write_table(df, name, format, path=(locations or {}).get(name))


def table_locations(spark: SparkSession, names: Iterable[str]) -> dict[str, str]:
    """A stable folder per table inside its database's location.

    Tables of a database without a location are left to their catalog.
    """
    out = {}
    for name in names:
        database, _, table = name.rpartition(".")
        root = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
        if root:
            out[name] = f"{root.rstrip('/')}/{table}"
    return out


def write_partitioned(
    df: DataFrame, path: str, cols: Iterable[str], format: str = "parquet", gathered: bool = False
) -> None:
    """Write ``df`` as a folder partitioned by ``cols``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite).

    A rebalance on the partition columns lets each task write few files
    while adaptive execution splits a hot partition over several tasks. Rows
    read from a folder with the same partitions are ``gathered`` already and
    need no such shuffle.
    NULL values become Spark's default partition.
    """
    cols = list(cols)
    (
        (df if gathered else df.hint("rebalance", *cols))
        .write.format(format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .save(path)
    )
