"""Streaming jobs: they consume the landing tables as streams until no input is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans import reports
from ledgerlake.session import new_workspace
from ledgerlake.sources.landing import Landing
from ledgerlake.streaming.ingest import DeliveryMonitor, LedgerIngest


def stream_ledger_ingest(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """The ledger kept current from streamed deliveries and lines; restartable."""
    folder = folder.rstrip("/")
    ws = workspace or new_workspace(spark, "stream_ledger_ingest")
    job = LedgerIngest(spark, f"{folder}/file_delivery.parquet", f"{folder}/statement_line.parquet", ws)
    job.run().awaitTermination()
    return job.ledger()


def stream_delivery_monitor(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Distinct arriving statement files per period and family, and roster files still missing."""
    folder = folder.rstrip("/")
    ws = workspace or new_workspace(spark, "stream_delivery_monitor")
    job = DeliveryMonitor(spark, f"{folder}/file_delivery.parquet", ws)
    job.run().awaitTermination()
    files = job.paths().groupBy("period", "family").agg(F.count(F.lit(1)).alias("files"))
    land = Landing.read(spark, folder)
    missing = (reports.missing_statement_files(land).where(F.col("status") == "missing")
               .groupBy("period", "family").agg(F.count(F.lit(1)).alias("missing")))
    out = files.join(missing, ["period", "family"], "full_outer")
    return out.select("period", "family", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                      F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"))
