"""Monthly tables that outlive a job and are brought up to date by later ones.

A load writes its months into a folder of its own and then one small record of
the whole table: for each source file the delivery that is loaded, and for each
month the load that holds its rows.  The newest complete record decides what
readers see, so a load that breaks off at any point leaves the table as it was,
and a month without rows is simply one that no folder holds.  Months that a load
does not touch stay as they were written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sinks.parquet import _path_exists, read_table

#: A month's rows stand in the folder of load ``loaded_by``.
RECORD = "file_path string, delivery_id bigint, period string, loaded_by int"


def numbered_parts(spark: SparkSession, folder: str) -> dict[int, bool]:
    """The numbers of a folder's parts (named such as ``load=3``) and whether each was written to its end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    parts = [entry.getPath() for entry in files.listStatus(path)]
    return {int(p.getName().split("=")[1]): _path_exists(spark, f"{p}/_SUCCESS") for p in parts if "=" in p.getName()}


class LastingTable:
    """A table with a string column ``period``; ``columns`` is its schema as DDL.  One writer at a time."""

    def __init__(self, spark: SparkSession, location: str, columns: str):
        self.spark, self.location, self.columns = spark, location.rstrip("/"), columns

    def last_load(self) -> int:
        """Number of the newest complete load; 0 before the first."""
        return max((n for n, done in numbered_parts(self.spark, f"{self.location}/record").items() if done), default=0)

    def record(self, load: int | None = None) -> DataFrame:
        """The source files that the table holds (RECORD), as of its newest load or an earlier one."""
        load = self.last_load() if load is None else load
        return read_table(self.spark, f"{self.location}/record/load={load}", RECORD)

    def changed_files(self, files: DataFrame) -> DataFrame:
        """Those of ``files`` (file_path, delivery_id, period, ...) of which the table holds no or another delivery."""
        return files.join(self.record().select("file_path", "delivery_id"), ["file_path", "delivery_id"], "left_anti")

    def read(self, periods: list[str] | None = None, load: int | None = None) -> DataFrame:
        """The table's rows, of ``periods`` only if given; as of an earlier load if asked for."""
        held = self.record(load).select("period", "loaded_by").distinct().collect()  # a row for each calendar month
        months: dict[int, list[str]] = {}
        for row in held:
            if periods is None or row.period in periods:
                months.setdefault(row.loaded_by, []).append(row.period)
        parts = [read_table(self.spark, f"{self.location}/data/load={by}", self.columns, periods=own) for by, own in months.items()]
        return reduce(DataFrame.unionAll, parts) if parts else self.spark.createDataFrame([], self.columns)

    def publish(self, rows: DataFrame, periods: list[str], files: DataFrame) -> None:
        """Replace ``periods`` by their ``rows``; ``files`` are all source files of the table from now on.

        A load that broke off may have left a folder without a record; its number is used again.
        """
        last = self.last_load()
        load = last + 1
        (rows.filter(F.col("period").isin(periods)).hint("rebalance", "period").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("period").parquet(f"{self.location}/data/load={load}"))
        before = self.record(last).select("period", F.col("loaded_by").alias("before")).distinct()
        by = F.when(F.col("period").isin(periods), F.lit(load)).otherwise(F.coalesce("before", F.lit(load)))
        (files.select("file_path", "delivery_id", "period").join(F.broadcast(before), "period", "left")
         .select("file_path", "delivery_id", "period", by.cast("int").alias("loaded_by")).coalesce(1)
         .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{self.location}/record/load={load}"))


def periods_of(files: DataFrame, condition: Column | None = None) -> list[str]:
    """The months of some files, in order; bounded by the calendar."""
    rows = files if condition is None else files.filter(condition)
    return sorted(r.period for r in rows.select("period").distinct().collect())
