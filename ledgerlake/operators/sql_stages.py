"""Named SQL steps chained over frames.

Each step is Spark SQL text that may read the source frames and every earlier
step by name in braces (``SELECT * FROM {rows}``); parameter markers
(``:period``) take values from ``args``.  Steps are plain ``spark.sql`` calls
with DataFrame arguments, so the whole chain is one logical plan that
Catalyst optimizes end to end.  A source can pass straight through as a step
by naming it alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class SqlStage:
    name: str
    sql: str

    def __post_init__(self):
        if not self.name.isidentifier():
            raise ValueError(f"stage name {self.name!r} is not an identifier")


def run_sql_stages(spark: SparkSession, stages, sources: dict, args: dict | None = None) -> dict:
    """Run the steps in order; returns every source and step frame by name."""
    frames = dict(sources)
    for stage in stages:
        if stage.name in frames:
            raise ValueError(f"stage {stage.name} repeats a name")
        text = stage.sql.strip()
        if text in frames:
            frames[stage.name] = frames[text]
            continue
        used = {k: v for k, v in frames.items() if "{" + k + "}" in text}
        frames[stage.name] = spark.sql(text, args=args, **used)
    return frames


def last_stage(spark: SparkSession, stages, sources: dict, args: dict | None = None) -> DataFrame:
    return run_sql_stages(spark, stages, sources, args)[stages[-1].name]
