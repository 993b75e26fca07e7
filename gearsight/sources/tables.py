"""Stored tables: reading, catalog registration, properties and safe rewrites.

Parquet folders cannot be changed in place, so every rewrite (overwrite,
compaction, deletion) writes a complete new folder first and only then
points the catalog name at it. Readers of the old folder are never cut off
mid-read, and a failed rewrite leaves the old version intact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearsight.sources.files import data_size, lies_below, same_location, write_in_place


def read_table_by_path(spark: SparkSession, path: str) -> DataFrame:
    """Every row stored in a Parquet table folder."""
    return spark.read.parquet(path)


def read_table_by_name(spark: SparkSession, name: str) -> DataFrame:
    """Every row of a catalog table, including files appended since the name was last read."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def register_external_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Point a catalog name at an existing Parquet folder, replacing any earlier entry.

    Dropping an external table removes only the catalog entry, never the data.
    The schema is read from the data.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    escaped = location.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} USING parquet LOCATION '{escaped}'")
    return spark.table(name)


def set_table_properties(spark: SparkSession, name: str, properties: dict[str, str]) -> DataFrame:
    """Record properties on a table and list back exactly the ones set."""
    assignments = ", ".join(
        "'{}' = '{}'".format(k.replace("'", "\\'"), str(v).replace("'", "\\'")) for k, v in properties.items()
    )
    spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ({assignments})")
    listed = spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}")
    return listed.filter(F.col("key").isin(list(properties))).select("key", "value")


def overwrite_table(spark: SparkSession, df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a table folder, in place of its whole contents if ``replace`` is set.

    Without ``replace`` an existing folder is refused. With it, the old version
    is given up only once the new one is complete, and kept aside under another
    name (see ``write_in_place``). Refused in any case when the data being
    written is read from the target or a folder inside it.
    """
    if lies_below(spark, df.inputFiles(), path):
        raise ValueError(f"refusing to overwrite {path}: the data being written is read from it")
    write_in_place(spark, path, lambda new: df.write.parquet(new), replace)


def write_sized(df: DataFrame, path: str, max_rows: int = 500_000, mode: str = "errorifexists") -> None:
    """Write without tiny files: rebalance partitions to a useful size, and cap rows per file.

    Each writing task emits full files of ``max_rows`` rows and at most one
    smaller remainder.
    """
    (
        df.hint("rebalance")
        .write.mode(mode)
        .option("maxRecordsPerFile", int(max_rows))
        .parquet(path)
    )


def compact_table(
    spark: SparkSession,
    source: str,
    target: str,
    rows_per_file: int = 1_000_000,
    name: str | None = None,
) -> DataFrame:
    """Rewrite a table made of many small files into few larger ones, keeping every row.

    Each task reads as many files as hold about ``rows_per_file`` rows, judged by
    their size, and writes them as one, so no row is shuffled. The source folder
    is left unchanged; when ``name`` is given the catalog entry moves to the new folder.
    """
    if same_location(spark, source, target):
        raise ValueError("compaction must write to a new folder")
    rows = spark.read.parquet(source).count()  # from the files' footers
    share = min(1.0, int(rows_per_file) / max(rows, 1))
    packing = spark.newSession()  # its settings touch no other job
    packing.conf.set("spark.sql.files.maxPartitionBytes", str(max(1, math.ceil(data_size(spark, source) * share))))
    packing.conf.set("spark.sql.files.openCostInBytes", "0")
    packing.conf.set("spark.sql.files.minPartitionNum", "1")
    (
        packing.read.parquet(source)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", int(rows_per_file))
        .parquet(target)
    )
    if name:
        register_external_table(spark, name, target)
    return spark.read.parquet(target)


def keep_unless(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is false or unknown: the rows a SQL DELETE would keep."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def delete_where(
    spark: SparkSession, source: str, target: str, predicate: Column, name: str | None = None
) -> DataFrame:
    """Write a new version of a table without the rows where the predicate is true.

    The old folder stays readable until the new one is complete; then the
    catalog name, if given, points at the new version.
    """
    if same_location(spark, source, target):
        raise ValueError("a deletion writes a new table version; source and target must differ")
    keep_unless(spark.read.parquet(source), predicate).write.mode("errorifexists").parquet(target)
    if name:
        register_external_table(spark, name, target)
    return spark.read.parquet(target)


def sql_over_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Expose a DataFrame under a temporary name and run a SQL statement over it."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)
