"""The landing zone: delivered files, their path templates and their lines.

Every delivered file is stored as one row per text line.  A path is a *file*
only when it matches one of the landing zone's path templates exactly; the
*current* delivery of a file (latest arrival, then greatest delivery number)
is the one whose lines count, so a corrected re-delivery replaces the earlier
one and partial uploads (``.tmp``) or mis-cased names are ignored.

``file_delivery`` grows only with institutions and months (thousands of rows),
so every frame keyed by file stays small.  The large line tables are joined
to such frames by broadcast, behind a run-time count of the current files
(``BROADCAST_FILE_LIMIT``); above the limit the joins shuffle instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.periods import month_text_to_period

LINE_TABLES = ("statement_line", "chart_line", "classification_line", "catalog_line")
# Declared schemas of the landing tables (read without inference).
DELIVERY_SCHEMA = "delivery_id bigint, file_path string, received_at timestamp"
LINE_SCHEMA = "line_id bigint, delivery_id bigint, line_no int, line string"
# Frames with one row per file (about 100 bytes a row, so at most about 50 MB)
# are broadcast to the line scans only while the number of current files is at
# most this (checked at run time); above it the joins fall back to shuffles.
BROADCAST_FILE_LIMIT = 500_000
STATEMENT_FAMILIES = ("b1", "r1", "c1", "c2")

# Path templates of the landing folder (exact case).  yyyymm is a month,
# iii a three-digit institution code and nnn a classification version.
STATEMENT_PATTERN = r"^statements/([0-9]{6})/(b1|r1|c1|c2)([0-9]{6})([0-9]{3})\.txt$"
CHART_PATTERN = r"^statements/([0-9]{6})/CHART-ACCOUNTS\.TXT$"
ROSTER_PATTERN = r"^statements/([0-9]{6})/instructions/ROSTER\.TXT$"
BUSINESS_LINE_PATTERN = r"^catalog/BUSINESS_LINE_([0-9]{6})\.txt$"
PRODUCT_PATTERN = r"^catalog/PRODUCT_([0-9]{6})\.txt$"
CLASSIFICATION_PATTERN = r"^catalog/ACCOUNT_CLASS_([0-9]{3})\.txt$"

# Which line table holds the lines of each kind of file.
LINE_TABLE_OF_KIND = {
    "b1": "statement_line", "r1": "statement_line", "c1": "statement_line", "c2": "statement_line",
    "chart": "chart_line",
    "classification": "classification_line",
    "roster": "catalog_line", "business_line": "catalog_line", "product": "catalog_line",
}


def _valid_month(yyyymm: Column) -> Column:
    return yyyymm.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$")


def classify_paths(deliveries: DataFrame) -> DataFrame:
    """Add kind, period, institution_id and version derived from ``file_path``.

    Paths that match no template get a null kind.  A statement file's month in
    its name must equal its folder's month.
    """
    p = F.col("file_path")
    st_folder = F.regexp_extract(p, STATEMENT_PATTERN, 1)
    st_family = F.regexp_extract(p, STATEMENT_PATTERN, 2)
    st_month = F.regexp_extract(p, STATEMENT_PATTERN, 3)
    st_inst = F.regexp_extract(p, STATEMENT_PATTERN, 4)
    is_statement = p.rlike(STATEMENT_PATTERN) & (st_folder == st_month) & _valid_month(st_folder)

    def monthly(pattern: str) -> tuple[Column, Column]:
        ym = F.regexp_extract(p, pattern, 1)
        return p.rlike(pattern) & _valid_month(ym), ym

    is_chart, chart_ym = monthly(CHART_PATTERN)
    is_roster, roster_ym = monthly(ROSTER_PATTERN)
    is_bl, bl_ym = monthly(BUSINESS_LINE_PATTERN)
    is_prod, prod_ym = monthly(PRODUCT_PATTERN)
    is_class = p.rlike(CLASSIFICATION_PATTERN)

    kind = (F.when(is_statement, st_family)
            .when(is_chart, F.lit("chart"))
            .when(is_roster, F.lit("roster"))
            .when(is_bl, F.lit("business_line"))
            .when(is_prod, F.lit("product"))
            .when(is_class, F.lit("classification")))
    yyyymm = (F.when(is_statement, st_folder)
              .when(is_chart, chart_ym)
              .when(is_roster, roster_ym)
              .when(is_bl, bl_ym)
              .when(is_prod, prod_ym))
    return deliveries.select(
        "*",
        kind.alias("kind"),
        month_text_to_period(yyyymm).alias("period"),
        F.when(is_statement, st_inst).alias("institution_id"),
        F.when(is_class, F.regexp_extract(p, CLASSIFICATION_PATTERN, 1).cast("int")).alias("version"),
    )


def current_files(deliveries: DataFrame) -> DataFrame:
    """One row per file with its current delivery and the number of deliveries."""
    latest = F.max(F.struct("received_at", "delivery_id"))
    return (classify_paths(deliveries)
            .where(F.col("kind").isNotNull())
            .groupBy("file_path", "kind", "period", "institution_id", "version")
            .agg(latest.alias("_cur"), F.count(F.lit(1)).alias("deliveries"))
            .select("file_path",
                    F.col("_cur.delivery_id").alias("delivery_id"),
                    F.col("_cur.received_at").alias("received_at"),
                    "kind", "period", "institution_id", "version", "deliveries"))


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


# Scans smaller than this are never worth spreading over more tasks.
SPREAD_MIN_BYTES = 4 * 1024 * 1024


def delivery_range(files: DataFrame):
    """(lowest, highest) delivery_id of a small frame of files, or None if empty."""
    row = files.agg(F.min("delivery_id").alias("lo"), F.max("delivery_id").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under a path (a file or a folder), from the file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(jpath).getLength())


def spread(df: DataFrame, size_bytes: int) -> DataFrame:
    """Spread a narrow scan over the session's cores.

    A line table stored as a few large row groups would be parsed by a few
    tasks only.  When the table is larger than ``SPREAD_MIN_BYTES`` but its
    scan has fewer partitions than the default parallelism, rows are
    redistributed round-robin; a table of many files (the normal case at
    scale) and a small table are left as they are, with no shuffle.  Both
    tests use file sizes and splits only, never a job.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if size_bytes >= SPREAD_MIN_BYTES and df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


@dataclass
class Landing:
    """The five landing tables, and the frames every job derives from them."""

    file_delivery: DataFrame
    statement_line: DataFrame
    chart_line: DataFrame
    classification_line: DataFrame
    catalog_line: DataFrame
    line_bytes: int = 0  # stored size of the line tables
    _extra: dict = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Landing":
        folder = folder.rstrip("/")
        frames = {"file_delivery": spark.read.schema(DELIVERY_SCHEMA).parquet(f"{folder}/file_delivery.parquet")}
        total = 0
        for name in LINE_TABLES:
            path = f"{folder}/{name}.parquet"
            size = stored_bytes(spark, path)
            total += size
            frames[name] = spread(spark.read.schema(LINE_SCHEMA).parquet(path), size)
        return cls(**frames, line_bytes=total)

    @property
    def spark(self) -> SparkSession:
        return self.file_delivery.sparkSession

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def deliveries(self) -> DataFrame:
        """Every delivery with the attributes of its path (kind null if no template)."""
        return classify_paths(self.file_delivery)

    @cached_property
    def current(self) -> DataFrame:
        """Current files, computed once and checkpointed to the shared folder.

        The frame is small (one row per file) and read by almost every job,
        so its lineage (path parsing and the latest-delivery aggregation) is
        cut instead of being recomputed in every branch of every plan.
        """
        from ledgerlake.session import shared_root
        shared_root(self.spark)
        return current_files(self.file_delivery).checkpoint(eager=True)

    def current_of(self, kinds) -> DataFrame:
        kinds = [kinds] if isinstance(kinds, str) else list(kinds)
        return self.current.where(F.col("kind").isin(kinds))

    def lines_of(self, kinds, files: DataFrame | None = None, delivery_range=None) -> DataFrame:
        """Lines of the current files of the given kinds (or of ``files``), without a
        trailing CR.

        ``delivery_range`` (lowest, highest delivery_id) is pushed into the
        line scan, where Parquet row-group statistics skip the row groups of
        other deliveries.  Columns: delivery_id, line_no, line, file_path,
        kind, period, institution_id, version.
        """
        kinds = [kinds] if isinstance(kinds, str) else list(kinds)
        tables = {LINE_TABLE_OF_KIND[k] for k in kinds}
        if len(tables) != 1:
            raise ValueError(f"kinds {kinds} live in different line tables")
        files = self.current_of(kinds) if files is None else files
        lines = self.raw_lines(tables.pop(), delivery_range)
        return lines.join(
            self.per_file(files.select("delivery_id", "file_path", "kind", "period", "institution_id", "version")),
            "delivery_id")

    def raw_lines(self, table: str, delivery_range=None) -> DataFrame:
        """delivery_id, line_no and CR-stripped line of a line table, optionally
        limited to a range of deliveries."""
        lines = self.table(table)
        if delivery_range is not None:
            lo, hi = delivery_range
            lines = lines.where(F.col("delivery_id").between(lo, hi))
        return lines.select("delivery_id", "line_no", strip_carriage_return(F.col("line")).alias("line"))

    @cached_property
    def file_count(self) -> int:
        """Number of current files (a small, bounded count of the delivery table)."""
        return self.current.count()

    def per_file(self, df: DataFrame) -> DataFrame:
        """Broadcast a frame keyed by file when the checked file count allows it."""
        return F.broadcast(df) if self.file_count <= BROADCAST_FILE_LIMIT else df

    @cached_property
    def months(self) -> list[str]:
        """Calendar months of the data, first to last, as 'yyyy-MM-dd'.

        Only the two boundary months reach the driver; the list is bounded by
        the calendar, not by the data volume.
        """
        from ledgerlake.functions.periods import month_range
        row = (self.current.where(F.col("period").isNotNull())
               .agg(F.min("period").alias("lo"), F.max("period").alias("hi")).first())
        if row is None or row["lo"] is None:
            return []
        return month_range(row["lo"], row["hi"])
