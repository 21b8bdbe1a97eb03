"""Shared defaults of the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerlake.sources.landing import Landing


def landing(spark: SparkSession, folder: str) -> Landing:
    return Landing.read(spark, folder)


def last_month(land: Landing) -> str | None:
    """The default month of single-month jobs: the data's last month."""
    months = land.months
    return months[-1] if months else None
