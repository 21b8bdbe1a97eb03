"""Jobs that load and track the master tables and their monthly snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.periods import add_months
from ledgerlake.jobs.common import landing, last_month
from ledgerlake.operators import merge as merges
from ledgerlake.operators.mapping import map_columns as map_to_contract
from ledgerlake.operators.profiling import profile_table as profile_frame
from ledgerlake.plans import contracts, declared
from ledgerlake.plans.classification import Classification
from ledgerlake.plans.declared import CLASSIFICATION_HISTORY, Declaration
from ledgerlake.plans.masters import SPECS, MasterReplay, replay
from ledgerlake.plans.snapshots import SnapshotLoad
from ledgerlake.session import new_workspace
from ledgerlake.sinks.parquet import (count_files, read_table, register_table, replace_partitions,
                                      write_table, EmptyBatchError)
from ledgerlake.sources import catalogs

CONTRACT_OF = {"business_line": contracts.BUSINESS_LINE, "product": contracts.PRODUCT,
               "institution": contracts.INSTITUTION, "account": contracts.ACCOUNT}
PROCESS_OF = {"business_line": "load_business_lines", "product": "load_products",
              "institution": "load_institutions", "account": "load_accounts"}


def write_master_history(rep: MasterReplay, workspace: str) -> DataFrame:
    """Write every load's backup (the master before it) and the final master.

    Backups go to ``backup/run_id=<month>`` in one partitioned write, then the
    master table is written; the returned frame is the table read back with
    its declared schema.  Month outcomes and excluded rows go to side tables.
    A master whose feed has an upper bound fits one file.
    """
    spark = rep.landing.spark
    contract = CONTRACT_OF[rep.spec.name]
    table = f"{workspace}/{rep.spec.name}"
    backups = rep.backups()
    if rep.ok_months:
        cols = [c for c in contract.names if c in backups.columns]
        (backups.select("run_id", *cols).hint("rebalance", "run_id").write.mode("overwrite")
         .partitionBy("run_id").parquet(f"{workspace}/backup/{rep.spec.name}"))
    rep.status().write.parquet(f"{workspace}/month_status/{rep.spec.name}")
    if rep.spec.excluding_rules():
        rep.excluded().write.parquet(f"{workspace}/excluded_rows/{rep.spec.name}")
    write_table(rep.final().select(*contract.names), table, num_files=1 if rep.spec.max_rows else None)
    return read_table(spark, table, contract.schema)


def _load_master(spark: SparkSession, folder: str, name: str) -> DataFrame:
    land = landing(spark, folder)
    rep = replay(land, name, process=PROCESS_OF[name])
    return write_master_history(rep, new_workspace(spark, PROCESS_OF[name]))


def load_business_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Business-line master after every month's file, name changes tracked, with backups."""
    land = landing(spark, folder)
    rep = replay(land, "business_line", process="load_business_lines")
    ws = new_workspace(spark, "load_business_lines")
    feed = rep.feed.where(F.col("period").isin(rep.ok_months))
    profile_frame(feed.select("period", "business_line_id", "name"), group_cols=("period",)) \
        .write.mode("overwrite").parquet(f"{ws}/profile")
    return write_master_history(rep, ws)


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product master after every month's fixed-width file, keeping each name's previous value."""
    return _load_master(spark, folder, "product")


def load_institutions(spark: SparkSession, folder: str) -> DataFrame:
    """Institution master after every month's roster, with backups."""
    return _load_master(spark, folder, "institution")


def _account_replay(land, min_rows: int | None, max_rows: int | None, strict: bool) -> MasterReplay:
    spec = SPECS["account"].with_bounds(min_rows, max_rows)
    return MasterReplay(land, spec.strict() if strict else spec)


def load_accounts(spark: SparkSession, folder: str, min_rows: int | None = 1, max_rows: int | None = None,
                  strict: bool = False) -> DataFrame:
    """Account master after every month's chart; names tracked, classification untouched.

    A month's chart needs ``min_rows`` to ``max_rows`` lines (None: no bound).  Rows with bad or
    repeated codes or bad names are left out and saved; with ``strict`` they fail their month.
    """
    rep = _account_replay(landing(spark, folder), min_rows, max_rows, strict)
    return write_master_history(rep, new_workspace(spark, "load_accounts"))


def _write_snapshot(job: SnapshotLoad) -> DataFrame:
    spark = job.landing.spark
    contract = contracts.INSTITUTION_MONTH if job.kind == "institution" else contracts.ACCOUNT_MONTH
    ws = new_workspace(spark, contract.name)
    path = f"{ws}/{contract.name}"
    if job.spec.excluding_rules():
        job.excluded().write.parquet(f"{ws}/excluded_rows")
    if job.ok_months:
        replace_partitions(job.snapshot().select(*contract.names), path, list(contract.partition_by))
    return read_table(spark, path, contract.schema)


def load_institutions_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly institution snapshots of every month with a roster, checked against the master."""
    return _write_snapshot(SnapshotLoad(landing(spark, folder), "institution"))


def load_accounts_month(spark: SparkSession, folder: str, months: list[str] | None = None,
                        min_rows: int | None = 1, max_rows: int | None = None, strict: bool = False) -> DataFrame:
    """De-duplicated monthly chart snapshots checked against the account master.

    ``months`` defaults to every month with a chart; the other settings are those of ``load_accounts``.
    """
    land = landing(spark, folder)
    return _write_snapshot(SnapshotLoad(land, "account", months, _account_replay(land, min_rows, max_rows, strict)))


def classify_accounts(spark: SparkSession, folder: str, versions=None, min_lines: int | None = 1,
                      max_lines: int | None = None) -> DataFrame:
    """Account master after every month and every classification version (or only ``versions``).

    A version needs ``min_lines`` to ``max_lines`` lines (None: no bound).
    """
    land = landing(spark, folder)
    c = Classification(land, versions, min_lines=min_lines, max_lines=max_lines)
    ws = new_workspace(spark, "classify_accounts")
    c.excluded().select("version", "delivery_id", "line_no", "account_id", "business_line_id", "rules") \
        .write.mode("overwrite").parquet(f"{ws}/excluded_rows")
    c.missing_accounts().select("version", "delivery_id", "line_no", "account_id") \
        .write.mode("overwrite").parquet(f"{ws}/unknown_accounts")
    master = c.master()
    write_table(master, f"{ws}/account")
    out = spark.read.parquet(f"{ws}/account")
    return out.select("account_id", "business_line_id", "product_id", "concept", "concept_old",
                      "concept_changed_at")


def backfill_masters(spark: SparkSession, folder: str, first: str | None = None,
                     count: int | None = None) -> DataFrame:
    """Every master replayed month by month; the tracked name of each key after
    the master's last successful month."""
    land = landing(spark, folder)
    months = land.months
    if first is not None:
        months = [add_months(first, i) for i in range(count if count is not None else len(months))]
    elif count is not None:
        months = months[:count]
    out = None
    ws = new_workspace(spark, "backfill_masters")
    for name in ("business_line", "product", "institution", "account"):
        rep = MasterReplay(land, SPECS[name], months, process="backfill")
        if rep.ok_months:
            rep.backups().write.mode("overwrite").parquet(f"{ws}/backup/{name}")
        fin = rep.final()
        cols = fin.columns
        part = fin.select(
            F.lit(name).alias("master"), F.col(rep.spec.key).alias("key_value"), "name",
            (F.col("name_old") if "name_old" in cols else F.lit(None).cast("string")).alias("name_old"),
            (F.col("name_changed_at") if "name_changed_at" in cols else F.lit(None).cast("timestamp"))
            .alias("name_changed_at"),
            F.lit(rep.last_ok).cast("string").alias("last_month"))
        out = part if out is None else out.unionByName(part)
    return out


def apply_defaults(spark: SparkSession, folder: str, defaults: dict | None = None) -> DataFrame:
    """First month's chart feed as new accounts, unmapped columns taking their defaults."""
    land = landing(spark, folder)
    first = land.months[:1]
    feed = catalogs.chart_feed(land).where(F.col("period").isin(first))
    accounts = feed.groupBy("account_id").agg(F.max("name").alias("name"))
    contract = contracts.ACCOUNT
    if defaults:
        from dataclasses import replace
        contract = replace(contract, defaults=dict(defaults))
    out = map_to_contract(accounts, contract)
    return out.select("account_id", "name", "business_line_id", "product_id", "concept")


def _merge_inputs(spark: SparkSession, folder: str, period: str | None):
    land = landing(spark, folder)
    period = period or last_month(land)
    before = [m for m in land.months if m < period]
    rep = MasterReplay(land, SPECS["business_line"], before)
    target = rep.final().select("business_line_id", "name")
    feed = rep.feed.where(F.col("period") == period).select("business_line_id", "name")
    return target, feed


def merge_full(spark: SparkSession, folder: str, period: str | None = None,
               on_missing: str = "keep") -> DataFrame:
    """The month's business-line feed merged onto the master left by earlier months."""
    target, feed = _merge_inputs(spark, folder, period)
    return merges.merge_full(target, feed, "business_line_id", ["name"], on_missing).select(
        "business_line_id", "name", "action")


def merge_insert_only(spark: SparkSession, folder: str, period: str | None = None) -> DataFrame:
    """Only the feed's new business lines are added."""
    target, feed = _merge_inputs(spark, folder, period)
    return merges.merge_insert_only(target, feed, "business_line_id", ["name"])


def merge_update_only(spark: SparkSession, folder: str, period: str | None = None) -> DataFrame:
    """Only existing business lines are updated from the feed."""
    target, feed = _merge_inputs(spark, folder, period)
    return merges.merge_update_only(target, feed, "business_line_id", ["name"])


def merge_selective_update(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """Product, business line and concept patched onto existing accounts from one version."""
    land = landing(spark, folder)
    c = Classification(land)
    if version is None:
        ok = c.ok_versions
        version = ok[-1] if ok else (c.version_rows[-1]["version"] if c.version_rows else None)
    target = c.accounts.final().select("account_id", "name", "business_line_id", "product_id", "concept")
    patch = c.accepted().where(F.col("version") == F.lit(version))
    merges.unknown_patch_keys(target, patch, "account_id").select("version", "delivery_id", "line_no", "account_id") \
        .write.parquet(f"{new_workspace(spark, 'merge_selective_update')}/unknown_accounts")
    out = merges.merge_selective_update(target, patch.select("account_id", "product_id", "business_line_id",
                                                              "concept"),
                                        "account_id", ["product_id", "business_line_id", "concept"])
    return out.select("account_id", "name", "product_id", "business_line_id", "concept", "patched")


def track_old_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's name and previous name after every successful monthly load."""
    land = landing(spark, folder)
    rep = replay(land, "product", process="load_products")
    return rep.states().select("period", "product_id", "name", "name_old")


def track_change_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """When and by which process each account name last changed."""
    land = landing(spark, folder)
    rep = replay(land, "account", process="load_accounts")
    return rep.final().select("account_id", "name", "name_changed_at", "name_changed_by")


def track_change_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of every tracked master column, one row per key, column and load."""
    land = landing(spark, folder)
    parts = []
    reps = {}
    for name in ("institution", "business_line", "product", "account"):
        rep = MasterReplay(land, SPECS[name], process="backfill")
        reps[name] = rep
        parts.append(rep.changes(["name"]).withColumn("master", F.lit(name)))
    c = Classification(land, products=reps["product"], business_lines=reps["business_line"],
                       accounts=reps["account"])
    parts.append(c.changes().withColumn("master", F.lit("account")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select("master", "key_value", "column_name", F.col("period").alias("load"), "old_value", "new_value")
    ws = new_workspace(spark, "change_trace")
    out.write.mode("append").parquet(f"{ws}/trace")
    return spark.read.parquet(f"{ws}/trace")


def sink_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Backups of the institution master taken before each successful monthly load."""
    land = landing(spark, folder)
    rep = replay(land, "institution", process="load_institutions")
    ws = new_workspace(spark, "sink_backup")
    write_master_history(rep, ws)
    path = f"{ws}/backup/institution"
    out = read_table(spark, path, "institution_id string, name string, run_id string")
    return out.select("run_id", "institution_id", "name")


def sink_parquet_table(spark: SparkSession, folder: str, table_name: str = "institution",
                       num_files: int = 1) -> DataFrame:
    """The institution master written as a named table of ``num_files`` files and read back."""
    land = landing(spark, folder)
    rep = replay(land, "institution", process="load_institutions")
    path = f"{new_workspace(spark, 'sink_parquet_table')}/{table_name}"
    write_table(rep.final().select(*contracts.INSTITUTION.names), path, num_files=num_files)
    if count_files(spark, path) != num_files:
        raise RuntimeError(f"{path} does not hold {num_files} files")
    register_table(spark, table_name, path)
    return spark.read.schema(contracts.INSTITUTION.schema).parquet(path)


def sink_replace_period(spark: SparkSession, folder: str, period: str | None = None) -> DataFrame:
    """The chart snapshot table after loading every month and then month P again."""
    land = landing(spark, folder)
    job = SnapshotLoad(land, "account")
    contract = contracts.ACCOUNT_MONTH
    path = f"{new_workspace(spark, 'sink_replace_period')}/{contract.name}"
    if job.ok_months:
        replace_partitions(job.snapshot().select(*contract.names), path, ["period"])
    period = period or last_month(land)
    again = job.snapshot([period]).select(*contract.names)
    try:
        replace_partitions(again, path, ["period"])
    except EmptyBatchError:
        pass
    return read_table(spark, path, contract.schema)


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of each month's business-line feed."""
    land = landing(spark, folder)
    feed = catalogs.business_line_feed(land).select("period", "business_line_id", "name")
    return profile_frame(feed, ["business_line_id", "name"], group_cols=("period",))


def load_declared_table(spark: SparkSession, folder: str, table: Declaration = CLASSIFICATION_HISTORY) -> DataFrame:
    """A table loaded from its declaration, by default the history of account classifications.

    Parent tables are the masters after every month's load.
    """
    land = landing(spark, folder)
    parents = {p.table: replay(land, p.table).final() for p in table.parents}
    return declared.load_declared_table(land, table, parents, new_workspace(spark, table.name))
