"""Parquet table sinks: named tables, partition replacement and backups.

Tables are read back with their declared schema, never with inferred
partition types (which would turn '001' into 1 and a period into a date).
Overwriting a path from a frame that reads it would delete the data before
reading it, so a master is first written to a staging folder of the same
run, then backed up, then published from the staging copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class EmptyBatchError(ValueError):
    """Raised when a load would replace partitions with no rows."""


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def _delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a staging copy)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(jpath, True)


def read_table(spark: SparkSession, path: str, schema: StructType | str, periods=None,
               partition_filter=None) -> DataFrame:
    """Read a table with its declared schema and column order (partition columns
    would otherwise come last); ``periods`` prunes period partitions."""
    if not _path_exists(spark, path):
        return spark.createDataFrame([], schema)
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = (spark.read.schema(declared).option("basePath", path).parquet(path)
          .select(*[f"`{n}`" for n in declared.fieldNames()]))
    if periods is not None:
        df = df.where(F.col("period").isin(list(periods)))
    if partition_filter is not None:
        df = df.where(partition_filter)
    return df


def write_table(df: DataFrame, path: str, num_files: int | None = None, partition_by=None,
                mode: str = "overwrite") -> None:
    """Write a table, optionally as exactly ``num_files`` files (unpartitioned)."""
    out = df
    if num_files is not None:
        out = out.repartition(num_files)
    elif partition_by:
        out = out.hint("rebalance", *partition_by)
    w = out.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by, allow_empty: bool = False) -> None:
    """Replace exactly the partitions present in ``df``; others are kept.

    An empty batch is refused: it would silently leave the old partition.
    Rows are gathered by partition, and a large partition is split over several
    tasks and files.
    """
    if not allow_empty and df.limit(1).count() == 0:
        raise EmptyBatchError(f"refusing to replace partitions of {path} with no rows")
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Register a Parquet folder as an external table named ``name``.

    A new name gets a table over the folder; an existing external table is
    pointed at the folder (catalog metadata only, no data is touched).  A
    managed table of that name is never replaced, since that would delete
    its data.
    """
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE `{name}` USING parquet LOCATION '{path}'")
        return
    table = spark.catalog.getTable(name)
    if (table.tableType or "").upper() != "EXTERNAL":
        raise ValueError(f"table {name} exists and is not an external table; not replacing it")
    spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE `{name}`")


def publish_master(new: DataFrame, path: str, schema, backup_root: str | None = None,
                   run_id: str | None = None, num_files: int | None = None) -> None:
    """Replace a master table, backing up the previous contents under ``run_id``.

    Order: stage the new contents, back up the current table, publish from
    the stage.  If anything fails before publishing, the table is unchanged; if
    publishing fails, the new contents are still in the staging folder.
    """
    spark = new.sparkSession
    staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:8]}"
    new.write.mode("overwrite").parquet(staging)
    if backup_root is not None:
        current = read_table(spark, path, schema)
        backup = current.withColumn("run_id", F.lit(run_id))
        (backup.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(backup_root))
    staged = spark.read.schema(schema).parquet(staging)
    write_table(staged, path, num_files=num_files)
    _delete_own(spark, staging)


def count_files(spark: SparkSession, path: str) -> int:
    """Number of Parquet data files directly in a table folder."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(1 for st in fs.listStatus(jpath) if st.getPath().getName().endswith(".parquet"))
