"""Near-duplicate vectors by iterative quantisation and exhaustive Hamming search.

A rotation is learned that turns vectors into balanced binary codes.  Every two
codes are compared, block by block, and vectors whose codes are near are
compared by their original components.  With 64 bits of which 20 may differ,
tables of code segments that miss no pair lead to most pairs anyway.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.buckets import join_labels, whole_groups
from ledgerlake.llm.components import components
from ledgerlake.session import shared_root

#: The rotation is learned from at most so many vectors, those with the smallest hash.
TRAINING_ROWS = 10_000
#: Vectors are dealt to at least so many blocks, and each two blocks are compared on their own.
LEAST_BLOCKS = 16
#: Most components of all vectors in a block.
BLOCK_COMPONENTS = 1 << 21
#: Codes and vectors that are compared at once.
_CODE_PAIRS = 1 << 22
_PAIRS = 1 << 17


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection of unit vectors whose signs lose as little as possible."""
    mean = sample.mean(axis=0)
    _, axes = np.linalg.eigh(np.cov(sample.T).reshape(sample.shape[1], -1))
    axes = axes[:, ::-1][:, :bits]
    projected = (sample - mean) @ axes
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return mean, axes @ rotation


def near_codes(unit: np.ndarray, own: np.ndarray, codes: np.ndarray, blocks: int,
               max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows to be compared whose codes are near, in several parts.

    Rows are sorted by unit, own rows first.  Unit x * blocks + y compares block
    x, whose rows are own, with block y, which may be the same.
    """
    edges = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1], [True]]))
    for first, end in zip(edges, edges[1:]):
        owned = first + int(own[first:end].sum())
        same = unit[first] // blocks == unit[first] % blocks
        other = first if same else owned
        rows = _CODE_PAIRS // max(end - other, 1) + 1
        for i in range(first, owned, rows):
            part = codes[i:min(i + rows, owned), None]
            a, b = np.nonzero(np.bitwise_count(part ^ codes[None, other:end]) <= max_bits)
            a, b = a + i, b + other
            if same:
                a, b = a[a < b], b[a < b]
            for k in range(0, len(a), _PAIRS):
                yield a[k:k + _PAIRS], b[k:k + _PAIRS]


def _as_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _unit_length(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 least_cosine: float = 0.9, max_bits: int = 20) -> DataFrame:
    """(id, n_links, component_id) for every row.

    ``n_links`` counts the other rows found with a cosine of ``least_cosine``
    or more, ``component_id`` is the smallest id that links lead to.  Vectors
    that are null, empty or zero, hold null or non-finite components, or are
    not as long as most, link with nothing.  Equal vectors are compared once.
    All pairs are found whose codes differ in at most ``max_bits`` bits.  Work
    grows with the square of the number of distinct vectors.
    """
    spark = table.sparkSession
    shared_root(spark)
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
                                               ) & F.exists("vector", lambda x: x != 0)
    length = rows.filter(usable).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = lambda some: some.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if length is None:
        return alone(rows)
    usable = F.coalesce(usable & (F.size("vector") == length.n), F.lit(False))
    distinct = (rows.filter(usable).groupBy("vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
                .checkpoint())
    bits = min(64, length.n)
    sample = distinct.orderBy(F.xxhash64("vector"), "rep").limit(TRAINING_ROWS).select("vector").toArrow()
    shared = spark.sparkContext.broadcast(learn_rotation(_unit_length(_as_matrix(sample["vector"])), bits))
    @F.arrow_udf("long")
    def code(vectors: pa.Array) -> pa.Array:
        mean, projection = shared.value
        signs = (_unit_length(_as_matrix(vectors)) - mean) @ projection > 0
        padded = np.pad(signs, ((0, 0), (0, 64 - bits)))
        return pa.array(np.packbits(padded, axis=1, bitorder="little").view("<i8").ravel())

    # Block x meets itself in unit (x, x), and each other block y in one unit with it.
    blocks = max(LEAST_BLOCKS, -(-distinct.count() * length.n // BLOCK_COMPONENTS))
    dealt = (distinct.select("rep", "copies", "vector", code("vector").alias("code"),
                             F.pmod(F.xxhash64(F.lit(11), "rep"), F.lit(blocks)).alias("block"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select((F.least("block", "with") * blocks + F.greatest("block", "with")).alias("unit"),
                     (F.col("block") <= F.col("with")).alias("own"), "rep", "copies", "code", "vector")
             .repartition("unit").sortWithinPartitions("unit", F.desc("own"), "rep"))

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, rows=20_000):
            codes, ids = part["code"].to_numpy().view(np.uint64), part["rep"].to_numpy()
            copies = part["copies"].to_numpy()
            x = _unit_length(_as_matrix(part["vector"]))
            links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for a, b in near_codes(part["unit"].to_numpy(), part["own"].to_numpy(), codes, blocks, max_bits):
                linked = np.einsum("ij,ij->i", x[a], x[b]) >= least_cosine
                a, b = a[linked], b[linked]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                join_labels(root, a, b)
            found = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links[found]), pa.array(ids[root[found]])],
                                             ["rep", "links", "other"])

    found = dealt.mapInArrow(rerank, "rep long, links long, other long").checkpoint()
    tied = components(found.select(F.col("rep").alias("a"), F.col("other").alias("b")))
    counted = found.groupBy("rep").agg(F.sum("links").alias("links"))
    of_reps = (distinct.join(counted, "rep", "left").join(tied.withColumnRenamed("id", "rep"), "rep", "left")
               .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    return (rows.filter(usable).join(of_reps, "vector").select("id", "n_links", "component_id")
            .unionAll(alone(rows.filter(~usable))))
