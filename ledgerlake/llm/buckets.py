"""Comparing the members of buckets with each other, however full a bucket is.

Candidate searches put rows into buckets and compare the rows that meet.  A
full bucket is cut into blocks, and each pair of blocks is a unit of work of
its own, so no task receives a whole hot bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most members of a bucket that are compared in one unit on each side.
BLOCK_ROWS = 2000


def units(members: DataFrame, bucket: str, member: str, block_rows: int = BLOCK_ROWS,
          keep_single: bool = False) -> DataFrame:
    """Rows of ``members`` dealt to units, with columns ``unit`` and ``own``.

    Buckets with one member go unless ``keep_single``.  A unit holds one block of a bucket, to be
    compared with itself (all rows ``own``), or two blocks to be compared with
    each other (``own`` marks the first), so each pair of members meets in
    exactly one unit.  The result is partitioned by unit and sorted, own rows
    first.
    """
    sizes = members.groupBy(bucket).agg(F.count("*").alias("_n")).filter(F.col("_n") > (0 if keep_single else 1))
    # Block x meets itself in unit (x, x), and each later block y in unit (x, y).
    blocks = F.ceil(F.col("_n") / block_rows).cast("int")
    units_of = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda x: F.struct(
        F.least(x, F.col("_block")).alias("low"), F.greatest(x, F.col("_block")).alias("high")))
    rows = (members.join(sizes, bucket)
            .withColumn("_blocks", blocks)
            .withColumn("_block", F.pmod(F.xxhash64(F.lit(11), member), F.col("_blocks")).cast("int"))
            .withColumn("_pair", F.explode(units_of))
            .withColumn("own", F.col("_block") == F.col("_pair.low")))
    return (rows.withColumn("unit", F.xxhash64(bucket, "_pair"))
            .drop("_n", "_blocks", "_block", "_pair")
            .repartition("unit").sortWithinPartitions("unit", F.desc("own"), member))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str = "unit",
                 rows: int = 100_000) -> Iterator[pa.Table]:
    """Sorted batches put together into tables of about ``rows`` rows that hold whole groups of ``key``."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys == keys[-1], True))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).combine_chunks().to_batches()
        count = table.num_rows - cut
    if count:
        yield pa.Table.from_batches(held)


def join_labels(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put a[i] and b[i] into one set each; ``root`` names each member's set and is changed in place."""
    while True:
        x, y = root[a], root[b]
        low, high = np.minimum(x, y), np.maximum(x, y)
        apart = low < high
        if not apart.any():
            return
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]
