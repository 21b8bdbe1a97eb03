"""Structured Streaming jobs over the landing zone.

``LedgerIngest`` keeps the ledger current while deliveries and their lines
arrive (lines may arrive before or after their delivery row).  Every
micro-batch is first stored under its batch id (re-running a batch after a
failure overwrites, never duplicates), then the ledger partitions of the
statement paths the batch touched are rebuilt from the stored inputs with
the same parsing as the batch ledger.  A ledger partition is one statement
path (period, institution, origin), so a re-delivery replaces exactly its
own rows; readers keep the rows of each path's current delivery.  Progress
lives in the checkpoint folder, so a restarted query resumes where it
stopped.

``DeliveryMonitor`` counts distinct statement paths per period and family
with streaming de-duplication and aggregation whose state is kept in the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.landing import STATEMENT_FAMILIES, Landing, classify_paths, current_files
from ledgerlake.sources.statements import union_statements

DELIVERY_SCHEMA = "delivery_id bigint, file_path string, received_at timestamp"
LINE_SCHEMA = "line_id bigint, delivery_id bigint, line_no int, line string"
STORE_SCHEMA = ("kind string, delivery_id bigint, file_path string, received_at timestamp, "
                "line_id bigint, line_no int, line string, batch_id bigint")
LEDGER_SCHEMA = ("delivery_id bigint, line_no int, account_id string, amount decimal(26,2), "
                 "period string, institution_id string, origin string")
LEDGER_PARTITIONS = ("period", "institution_id", "origin")


def stream_path(table_path: str) -> str:
    """A file-stream source path for a table stored as one file or one folder."""
    head, _, name = table_path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


class LedgerIngest:
    def __init__(self, spark: SparkSession, deliveries_path: str, lines_path: str, workspace: str,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.deliveries_path = deliveries_path
        self.lines_path = lines_path
        self.workspace = workspace.rstrip("/")
        self.store = f"{self.workspace}/store"
        self.ledger_path = f"{self.workspace}/ledger"
        self.checkpoint = f"{self.workspace}/checkpoint"
        self.max_files = max_files_per_trigger

    def _source(self, path: str, schema: str) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(stream_path(path))

    def input_stream(self) -> DataFrame:
        d = self._source(self.deliveries_path, DELIVERY_SCHEMA).select(
            F.lit("delivery").alias("kind"), "delivery_id", "file_path", "received_at",
            F.lit(None).cast("bigint").alias("line_id"), F.lit(None).cast("int").alias("line_no"),
            F.lit(None).cast("string").alias("line"))
        ln = self._source(self.lines_path, LINE_SCHEMA).select(
            F.lit("line").alias("kind"), "delivery_id", F.lit(None).cast("string").alias("file_path"),
            F.lit(None).cast("timestamp").alias("received_at"), "line_id", "line_no", "line")
        return d.unionByName(ln)

    def stored(self) -> DataFrame:
        if not _exists(self.spark, self.store):
            return self.spark.createDataFrame([], STORE_SCHEMA)
        return self.spark.read.schema(STORE_SCHEMA).option("basePath", self.store).parquet(self.store)

    def stored_landing(self) -> Landing:
        s = self.stored()
        empty = self.spark.createDataFrame([], LINE_SCHEMA)
        deliveries = s.where(F.col("kind") == "delivery").select("delivery_id", "file_path", "received_at")
        lines = s.where(F.col("kind") == "line").select("line_id", "delivery_id", "line_no", "line")
        return Landing(deliveries, lines, empty, empty, empty)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.store))
        landing = self.stored_landing()
        # Statement paths touched by this batch: new deliveries, or lines of known deliveries.
        new_ids = batch.select("delivery_id").distinct()
        touched = (classify_paths(landing.file_delivery)
                   .join(new_ids, "delivery_id", "left_semi")
                   .where(F.col("kind").isin(list(STATEMENT_FAMILIES)))
                   .select("file_path").distinct())
        files = current_files(landing.file_delivery).join(touched, "file_path", "left_semi")
        rows = union_statements(landing, files=files)
        out = rows.select("delivery_id", "line_no", "account_id", "amount", *LEDGER_PARTITIONS)
        if out.limit(1).count():
            (out.repartition(*LEDGER_PARTITIONS).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*LEDGER_PARTITIONS).parquet(self.ledger_path))

    def run(self, available_now: bool = True):
        q = (self.input_stream().writeStream.foreachBatch(self.process_batch)
             .option("checkpointLocation", self.checkpoint))
        q = q.trigger(availableNow=True) if available_now else q
        return q.start()

    def ledger(self) -> DataFrame:
        """The ingested ledger: rows of each statement path's current delivery."""
        if not _exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA).select(
                "delivery_id", "line_no", "period", "institution_id", "account_id", "origin", "amount")
        led = self.spark.read.schema(LEDGER_SCHEMA).option("basePath", self.ledger_path).parquet(self.ledger_path)
        cur = current_files(self.stored_landing().file_delivery).select("delivery_id")
        return (led.join(cur, "delivery_id", "left_semi")
                .select("delivery_id", "line_no", "period", "institution_id", "account_id", "origin", "amount"))


class DeliveryMonitor:
    """Distinct statement paths per period and family as deliveries stream in."""

    def __init__(self, spark: SparkSession, deliveries_path: str, workspace: str):
        self.spark = spark
        self.deliveries_path = deliveries_path
        self.workspace = workspace.rstrip("/")
        self.counts_path = f"{self.workspace}/counts"
        self.paths_path = f"{self.workspace}/paths"
        self.checkpoint = f"{self.workspace}/checkpoint"

    def counts_stream(self) -> DataFrame:
        d = self.spark.readStream.schema(DELIVERY_SCHEMA).parquet(stream_path(self.deliveries_path))
        paths = (classify_paths(d).where(F.col("kind").isin(list(STATEMENT_FAMILIES)))
                 .select("file_path", "period", "institution_id", F.col("kind").alias("family"))
                 .dropDuplicates(["file_path"]))
        return paths

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.paths_path))

    def run(self):
        return (self.counts_stream().writeStream.foreachBatch(self._write)
                .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())

    def paths(self) -> DataFrame:
        schema = "file_path string, period string, institution_id string, family string, batch_id bigint"
        if not _exists(self.spark, self.paths_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.paths_path).parquet(self.paths_path)
