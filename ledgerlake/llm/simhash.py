"""Near-duplicate texts by SimHash fingerprints and BK-trees.

A fingerprint has a bit for each bit of the 64-bit hashes of a text's word
shingles: it is set if more than half of the hashes have it.  Texts whose
fingerprints differ in few bits are near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.buckets import join_labels, units, whole_groups
from ledgerlake.llm.components import components
from ledgerlake.llm.words import Words, pieces, split_words
from ledgerlake.session import shared_root

#: Shingles whose hash bits are counted at once (64 bytes each).
_COUNTED = 1 << 16


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of each shingle and the number of shingles of each text.

    A text of fewer words than ``size`` has one shingle, the whole sequence.
    """
    lengths = words.end - words.start
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    kept = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    data = words.data.copy()
    kept[words.end] = True
    data[words.end] = 0x20
    joined = data[kept].tobytes()
    begin = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1].astype(np.int64)
    stop = begin + lengths
    last = np.repeat(words.first[1:], words.counts) - 1  # the last word of each word's text
    at = np.arange(len(begin))
    starts = (at + size - 1 <= last) | (at == np.repeat(words.first[:-1], words.counts))
    ends = stop[np.minimum(at + size - 1, last)][starts]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(begin[starts].tolist(), ends.tolist())),
                         np.uint64, int(starts.sum()))
    return hashes, np.bincount(words.text_of()[starts], minlength=len(words.first) - 1)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text the number whose bits are set in over half of its hashes."""
    totals = np.zeros((len(counts), 64), np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    for i in range(0, len(hashes), _COUNTED):
        part, own = hashes[i:i + _COUNTED], owner[i:i + _COUNTED]
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first = np.flatnonzero(np.diff(own, prepend=-1))
        totals[own[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int32)
    return np.packbits(totals * 2 > counts[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """(id, fingerprint) of each row; a null text or one without words has fingerprint 0."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            hashes, counts = shingle_hashes(split_words(piece.column("text")), shingle)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(majority_bits(hashes, counts).view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(of_batches, "id long, fingerprint long")


class BKForest:
    """BK-trees of several groups: a node's children are keyed by their distance to it."""

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        """``groups`` is sorted; the first value of each group is its root."""
        self.values = values
        first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        self.roots, self.root_groups = first, groups[first]
        at = np.repeat(first, np.diff([*first, len(groups)]))
        left = np.flatnonzero(at != np.arange(len(values)))
        at, keys, nodes = at[left], [], []
        while len(left):
            edge = at * 65 + np.bitwise_count(values[left] ^ values[at])
            order = np.argsort(edge, kind="stable")
            left, edge = left[order], edge[order]
            new = np.concatenate([[True], edge[1:] != edge[:-1]])
            keys.append(edge[new])
            nodes.append(left[new])
            at = left[np.maximum.accumulate(np.where(new, np.arange(len(left)), 0))][~new]
            left = left[~new]
        keys = np.concatenate([*keys, np.zeros(0, np.int64)])
        order = np.argsort(keys)
        self.keys, self.nodes = keys[order], np.concatenate([*nodes, np.zeros(0, np.int64)])[order]

    def within(self, values: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (position in ``values``, node) at most ``radius`` bits apart, in several parts.

        Only edges whose distance lies within the radius of the distance to
        their parent are followed.
        """
        for i in range(0, len(values), 2000):
            query = np.arange(i, min(i + 2000, len(values)))
            node = self.roots[np.searchsorted(self.root_groups, groups[query])]
            while len(query):
                apart = np.bitwise_count(values[query] ^ self.values[node]).astype(np.int64)
                near = apart <= radius
                yield query[near], node[near]
                low = np.searchsorted(self.keys, node * 65 + np.maximum(apart - radius, 0))
                high = np.searchsorted(self.keys, node * 65 + np.minimum(apart + radius, 64), "right")
                count = high - low
                query = np.repeat(query, count)
                node = self.nodes[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` apart.

    The 64 bits are cut into ``max_bits + 2`` segments.  Two fingerprints that
    are near agree in two segments at least, so trees are built for each pair
    of segments and value, and a fingerprint searches only those that it
    belongs to.  Of each tree's links come as many as keep its near
    fingerprints connected, not all pairs.
    """
    cuts = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [sum(1 << b for b in range(a, z)) for a, z in zip(cuts, cuts[1:])]
    masks = [(x | y) - (1 << 64) * ((x | y) >> 63) for x, y in combinations(masks, 2)]
    members = prints.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])).alias("bucket"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            unit, own = table["unit"].to_numpy(), table["own"].to_numpy()
            value = table["fingerprint"].to_numpy().view(np.uint64)
            tree = np.flatnonzero(own)
            root = np.arange(len(value))
            for query, node in BKForest(value[tree], unit[tree]).within(value, unit, max_bits):
                join_labels(root, query, tree[node])
            tied = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(value[tied].view(np.int64)),
                                              pa.array(value[root[tied]].view(np.int64))], ["a", "b"])

    return units(members, "bucket", "fingerprint").select("unit", "own", "fingerprint").mapInArrow(
        search, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                   max_bits: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) for every row.

    ``component_id`` is the smallest id that can be reached over fingerprints
    at most ``max_bits`` apart.  Rows without words have fingerprint 0 and are
    linked like any other; repeated ids give repeated rows.  Fingerprints are
    written to the shared checkpoint folder once, and texts are not moved.
    """
    shared_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("rep"))
    reps = distinct.checkpoint()
    links = near_links(reps, max_bits).distinct()
    tied = components(links)  # over fingerprints; their smallest id follows
    named = reps.join(tied.withColumnRenamed("id", "fingerprint"), "fingerprint")
    smallest = named.groupBy("component").agg(F.min("rep").alias("component_id"))
    moved = named.join(smallest, "component").select("fingerprint", "component_id")
    component = reps.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "rep").alias("component_id"))
    return prints.join(component, "fingerprint").select("id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                           max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group of near-duplicates."""
    kept = simhash_groups(docs, id_col, text_col, shingle, max_bits).filter("id = component_id")
    return docs.join(kept.select(F.col("id").alias(id_col)).distinct(), id_col, "left_semi")
