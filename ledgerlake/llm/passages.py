"""Long passages that several texts share, by sparse suffix arrays.

Only suffixes at positions chosen by their content are kept: where the hash of
the next few words is the smallest for some way around.  A passage that two
texts share has such a position at the same place in both.  Suffixes that begin
alike are sorted, neighbours are compared, and matches are extended to the left
and right.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.buckets import units, whole_groups
from ledgerlake.llm.words import Words, mixed, pieces, split_words
from ledgerlake.session import shared_root

#: Words whose joint hash decides whether a suffix is kept.
GRAM_WORDS = 8
#: Of so many neighbouring positions at least one is kept.
WINDOW = 32
#: Beginnings of more than this share of all kept suffixes are joined apart from the others.
HOT_SHARE = 1e-4


def kept_positions(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Words at which a suffix is kept, and the hash of the words that it begins with."""
    grams = np.zeros(max(len(words.start) - GRAM_WORDS + 1, 0), np.uint64)
    hashes = words.hashes()
    for i in range(GRAM_WORDS if len(grams) else 0):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(grams)]
    grams = mixed(grams)
    text = words.text_of()
    inside = text[:len(grams)] == text[GRAM_WORDS - 1:GRAM_WORDS - 1 + len(grams)]
    grams[~inside] = np.uint64(2 ** 64 - 1)
    padded = np.pad(grams, (0, WINDOW - 1), constant_values=np.uint64(2 ** 64 - 1))
    if not len(grams):
        return np.zeros(0, np.int64), grams
    smallest = []
    for a in range(0, len(grams), 1 << 16):
        around = np.lib.stride_tricks.sliding_window_view(padded[a:a + (1 << 16) + WINDOW - 1], WINDOW)
        smallest.append(around.argmin(axis=1) + np.arange(a, a + len(around)))
    chosen = np.unique(np.concatenate(smallest))
    chosen = chosen[chosen < len(grams)]
    chosen = chosen[inside[chosen]]
    return chosen, grams[chosen]


def surroundings(words: Words, at: np.ndarray, reach: int) -> np.ndarray:
    """16-bit hashes of ``reach`` words to the left (nearest first) and right of each
    position, with 0 beyond the text."""
    small = (words.hashes() >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
    first, last = words.first[:-1][words.text_of()[at]], words.first[1:][words.text_of()[at]]
    place = np.concatenate([at[:, None] - 1 - np.arange(reach), at[:, None] + np.arange(reach)], axis=1)
    there = (place >= first[:, None]) & (place < last[:, None])
    return np.where(there, small[np.clip(place, 0, len(small) - 1)], 0)


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words rows have in common from their first on."""
    differs = (a != b) | (a == 0)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def widest_matches(group: np.ndarray, around: np.ndarray, low: np.ndarray, high: np.ndarray, reach: int,
                   least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words that rows share to the left and right with neighbours from other texts: (row, left, right).

    A row has each match of ``least`` words or more that does not lie within another of its matches.

    Rows of a group are sorted by what follows and once more by what precedes,
    and each is compared with the nearest rows before and after that come from
    another text.  ``low`` and ``high`` are the smallest and largest id of the
    texts in which the row stands; a row of several texts matches itself.
    """
    left, right = around[:, :reach], around[:, reach:]
    many = low != high
    lefts, rights = [np.where(many, (left > 0).sum(axis=1), 0)], [np.where(many, (right > 0).sum(axis=1), 0)]
    as_bytes = lambda x: np.ascontiguousarray(x.astype(">u2")).view(f"S{2 * reach}").ravel()
    # Rows of one text only hide each other from rows of other texts.
    text = np.where(many, -1 - np.arange(len(low)), low)
    for side in (right, left):
        order = np.lexsort((text, np.unique(as_bytes(side), return_inverse=True)[1].ravel(), group))
        g, t = group[order], text[order]
        new = np.concatenate([[True], t[1:] != t[:-1]])
        run = np.cumsum(new) - 1
        starts = np.append(np.flatnonzero(new), len(t))
        for other in (starts[run] - 1, starts[run + 1]):
            valid = (other >= 0) & (other < len(t))
            valid[valid] = g[other[valid]] == g[valid]
            a, b = order[valid], order[other[valid]]
            for found, side_of in ((lefts, left), (rights, right)):
                found.append(np.zeros(len(low), np.int64))
                found[-1][a] = _alike(side_of[a], side_of[b])
    l, r = np.stack(lefts), np.stack(rights)
    widest = l + r >= least
    for i, j in permutations(range(len(l)), 2):
        # Of equal matches the first stays.
        widest[i] &= ~((l[j] >= l[i]) & (r[j] >= r[i]) & ((l[j] > l[i]) | (r[j] > r[i]) | (j < i)))
    match, row = np.nonzero(widest)
    return row, l[match, row], r[match, row]


def merged(spans: Column) -> Column:
    """Spans (begin, end) of an array with those put together that touch or overlap."""
    kind = "array<struct<begin: int, end: int>>"
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["begin"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
                          F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.array().cast(kind), add)


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """(id, n_repeated, spans) for each text that shares a passage of ``min_words`` words or more with another.

    ``spans`` lists the shared passages by word numbers (from 0, end excluded)
    and ``n_repeated`` counts their words.  Words are what stands between
    whitespace, A-Z in lower case.  Passages that only repeat within one text
    are not reported, nor are null texts.  Passages shorter than
    WINDOW + GRAM_WORDS words may be missed, so ``min_words`` may not be less.
    """
    if min_words < WINDOW + GRAM_WORDS:
        raise ValueError(f"min_words must be {WINDOW + GRAM_WORDS} or more")
    shared_root(docs.sparkSession)
    reach = min_words
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).filter(
        "id IS NOT NULL AND text IS NOT NULL")

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split_words(piece.column("text"))
            at, grams = kept_positions(words)
            text = words.text_of()[at]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").take(pa.array(text)), pa.array((at - words.first[text]).astype(np.int32)),
                 pa.array(grams.view(np.int64))], ["id", "pos", "gram"])

    suffixes = rows.mapInArrow(starts, "id long, pos int, gram long").checkpoint()
    repeated = suffixes.groupBy("gram").agg(F.min("id").alias("a"), F.max("id").alias("b"),
                                            F.count("*").alias("n")).filter("a < b")
    # At most 1 / HOT_SHARE beginnings are hot, whatever the size of the corpus: they are broadcast, so the
    # rows of a very common phrase stay where they are instead of meeting in one task.
    hot = F.col("n") > HOT_SHARE * suffixes.count()
    common = F.broadcast(repeated.filter(hot).select("gram"))
    shared = suffixes.join(common, "gram", "left_semi").unionByName(
        suffixes.join(common, "gram", "left_anti").join(repeated.filter(~hot), "gram", "left_semi"))
    wanted = (shared.groupBy("id")
              .agg(F.collect_list(F.struct("pos", "gram")).alias("at")))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split_words(piece.column("text"))
            lists = piece.column("at")
            text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            flat = lists.flatten()
            pos = flat.field("pos")
            around = surroundings(words, words.first[text] + pos.to_numpy(), reach)
            data = pa.py_buffer(np.ascontiguousarray(around.astype("<u2")))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").take(pa.array(text)), pos, flat.field("gram"),
                 pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * reach), len(pos), [None, data]).cast(pa.binary())],
                ["id", "pos", "gram", "around"])

    found = (rows.join(wanted, "id").mapInArrow(contexts, "id long, pos int, gram long, around binary")
             .withColumn("kind", F.xxhash64("gram", "around")).checkpoint())
    # What several texts have around a suffix is compared once.
    kinds = found.groupBy("kind").agg(F.first("gram").alias("gram"), F.first("around").alias("around"),
                                      F.min("id").alias("low"), F.max("id").alias("high"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, rows=20_000):
            around = np.frombuffer(b"".join(part["around"].to_pylist()), "<u2").reshape(-1, 2 * reach)
            row, left, right = widest_matches(part["unit"].to_numpy(), around, part["low"].to_numpy(),
                                              part["high"].to_numpy(), reach, min_words)
            yield pa.RecordBatch.from_arrays(
                [part["kind"].combine_chunks().take(pa.array(row)), pa.array(left.astype(np.int32)),
                 pa.array(right.astype(np.int32))], ["kind", "left", "right"])

    columns = ["unit", "own", "gram", "kind", "around", "low", "high"]
    compared = units(kinds, "gram", "kind", keep_single=True).select(*columns).mapInArrow(
        compare, "kind long, left int, right int")
    # Each kind has few different matches, at most one for each number of words to the left once those within others go.
    within = lambda x, y: (y["left"] >= x["left"]) & (y["right"] >= x["right"]) & (x != y)
    matches = (compared.groupBy("kind").agg(F.collect_set(F.struct("left", "right")).alias("all"))
               .select("kind", F.filter("all", lambda x: ~F.exists("all", lambda y: within(x, y))).alias("matches")))
    spans = (found.select("id", "pos", "kind").join(matches, "kind")
             .select("id", F.transform("matches", lambda m: F.struct((F.col("pos") - m["left"]).alias("begin"),
                                                                     (F.col("pos") + m["right"]).alias("end"))).alias("spans"))
             .groupBy("id").agg(F.flatten(F.collect_set("spans")).alias("spans"))
             .withColumn("spans", merged(F.col("spans"))))
    return spans.select("id", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
                        .alias("n_repeated"), "spans")
