"""A lasting register of what was delivered as statement files.

Each call adds the deliveries that are not registered yet, as a part of its own,
and reads no lines of the others.  A call that breaks off leaves a part that
readers ignore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.session import shared_root
from ledgerlake.sinks.lasting import numbered_parts
from ledgerlake.sinks.parquet import read_table
from ledgerlake.sources.landing import BROADCAST_FILE_LIMIT, STATEMENT_FAMILIES, Landing, delivery_range
from ledgerlake.sources.layouts import HEADER_LAYOUT
from ledgerlake.sources.statements import first_lines

#: ``content`` is a digest of the data lines in their order, null without any.
REGISTERED = ("delivery_id bigint, file_path string, received_at timestamp, header_code string, header_name string, "
              "lines bigint, data_lines bigint, copy_of bigint, content string, added_in int")


def _contents(landing: Landing, new: DataFrame) -> DataFrame:
    """(delivery_id, first_line, lines, data_lines, content) of those ``new`` deliveries that have lines."""
    # Delivery numbers grow with arrival, so the new ones lie together.
    among = delivery_range(new) or (1, 0)
    heads = first_lines(landing, among).groupBy("delivery_id").agg(F.min("first_line").alias("first_line"))
    wanted = new.select("delivery_id").join(heads, "delivery_id")
    wanted = F.broadcast(wanted) if new.count() <= BROADCAST_FILE_LIMIT else wanted
    is_data = F.coalesce((F.col("line") != F.col("first_line")) & (F.col("line") != ""), F.lit(False))
    lines = landing.raw_lines("statement_line", among).join(wanted, "delivery_id").select(
        "delivery_id", "line_no", is_data.alias("data"), F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))
    # Only hashes of lines are moved; each counts with its place among the data lines.
    upto = W.partitionBy("delivery_id").orderBy("line_no", "a").rowsBetween(W.unboundedPreceding, 0)
    placed = lines.withColumn("place", F.count(F.when(F.col("data"), 1)).over(upto))
    digest = lambda h: F.hex(F.bit_xor(F.when(F.col("data"), F.xxhash64("place", h))))
    counted = placed.groupBy("delivery_id").agg(F.count("*").alias("lines"), F.count(F.when(F.col("data"), 1)).alias("data_lines"),
                                                F.concat_ws("-", digest("a"), digest("b")).alias("content"))
    return counted.withColumn("content", F.when(F.col("data_lines") > 0, F.col("content"))).join(heads, "delivery_id")


class DeliveryRegister:
    """One row for each delivery of a statement file, current or replaced (REGISTERED).  One writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def read(self) -> DataFrame:
        complete = [n for n, done in numbered_parts(self.spark, self.location).items() if done]
        return read_table(self.spark, self.location, REGISTERED).filter(F.col("added_in").isin(complete))

    def extend(self, landing: Landing) -> None:
        """Add the deliveries that are not registered; rows that are stay as they were written.

        ``copy_of`` is the earliest delivery with the same data lines, if that is another one.
        """
        shared_root(self.spark)
        known = self.read()
        own = (landing.deliveries.filter(F.col("kind").isin(*STATEMENT_FAMILIES)).groupBy("delivery_id")
               .agg(F.min(F.struct("received_at", "file_path")).alias("d")).select("delivery_id", "d.file_path", "d.received_at"))
        new = own.join(known.select("delivery_id"), "delivery_id", "left_anti").checkpoint()
        rows = new.join(_contents(landing, new), "delivery_id", "left").checkpoint()
        # A delivery that came nobody knows when counts as the last.
        arrival = F.struct(F.col("received_at").isNull().alias("late"), "received_at", "delivery_id")
        content = [F.col("content"), arrival.alias("arrival")]
        first = (known.select(*content).unionAll(rows.select(*content)).filter("content IS NOT NULL")
                 .groupBy("content").agg(F.min("arrival").getField("delivery_id").alias("first")))
        header = HEADER_LAYOUT.columns(F.col("first_line"))
        count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
        part = max(numbered_parts(self.spark, self.location), default=0) + 1
        (rows.join(first, "content", "left").select(
            "delivery_id", "file_path", "received_at", header["header_code"].alias("header_code"),
            header["header_name"].alias("header_name"), count("lines"), count("data_lines"),
            F.when(F.col("first") != F.col("delivery_id"), F.col("first")).alias("copy_of"), "content")
         .write.parquet(f"{self.location}/added_in={part}"))
