"""Which tokens of two tokenizers stand for the same bytes of a text.

Places where tokens of both end cut a text into groups.  A long text is dealt
out in ranges of its bytes.  Each range gives a fragment: groups that are
closed on both sides, and the tokens before the first and after the last of
them, which are still open.  Neighbouring fragments can be put together in any
order, so a very long text is reduced as a tree by many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.llm.tokens import BytePairTokenizer, Lists, PieceTokenizer, Remembered, Tokenizer, marked_words, ranges, read_file, sums
from ledgerlake.llm.words import pieces
from ledgerlake.session import new_workspace

#: Longer texts are dealt out in ranges of about so many characters.
RANGE_CHARS = 50_000
#: Bytes of text that a task aligns at once.
PIECE_BYTES = 2_500_000
#: Texts that go to a Python worker at once.
TEXT_ROWS = 500
#: Rows of token lists that go to a Python worker at once.
LIST_ROWS = 200
#: Fragments that are put together at once.
BRANCHES = 8
#: Most pairs of ids whose counts are broadcast (17 bytes each); the others are joined.
TABLE_PAIRS = 1 << 20
#: Pairs of tokens that are looked at at once.
_LINKS = 1 << 19

# Both tokenizers can be cut before a space behind a visible character, the first one also before such marks.
_CUT_B = re.compile(r"(?<=[!-~])(?= )")
_CUT_A = re.compile(r"(?<=[!-~])(?= )|(?<=[^\W_])(?=[,.;:!?。，、])")

ALIGNED = "a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>"
_FRAGMENT = "key long, no int, right boolean, a array<int>, a_ends array<long>, b array<int>, b_ends array<long>, cuts array<long>"


def _lists(values: np.ndarray, count: np.ndarray, kind: pa.DataType = pa.int32()) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)).astype(np.int32)), pa.array(values, kind))


def aligned_words(words: pa.Array, a: Tokenizer, b: Tokenizer) -> list[Lists]:
    """Each word's ids of both tokenizers, its groups' sizes in them, and whether both spell it; if not, it has no ids."""
    found = [t.spelled(words) for t in (a, b)]
    right = found[0][1][0] & found[1][1][0]
    found = [(ids[np.repeat(right, count)], np.where(right, count, 0)) for (ids, count), _ in found]
    ends = [np.cumsum(t.byte_table[2][ids]) for t, (ids, _) in zip((a, b), found)]
    shared = []
    for own, other in (ends, ends[::-1]):
        ending = np.zeros(int(other[-1]) + 1 if len(other) else 1, bool)
        ending[other] = True
        shared.append(ending[own])
    sizes = np.stack([np.diff(np.flatnonzero(cut), prepend=-1).astype(np.int32) for cut in shared], axis=1)
    return [*found, (sizes, sums(shared[0], found[0][1])), (right, np.ones(len(words), np.int64))]


def aligned_batch(texts: pa.Array, known: Remembered, splits: bool) -> list[pa.Array]:
    """The columns of ALIGNED for whole texts, of which ``known`` has the aligned words.

    A text that its ids don't spell has no tokens.
    """
    words, per_text = marked_words(texts, splits=splits)
    table = words.dictionary_encode()
    *lists, (right, at, _) = known.look_up(table.dictionary)
    which = table.indices.to_numpy()
    there = pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0).to_numpy(zero_copy_only=False)
    there = there & (sums(~right[at][which], per_text) == 0)
    which, per_text = which[np.repeat(there, per_text)], np.where(there, per_text, 0)
    (a, n_a), (b, n_b), (sizes, groups) = [
        (values[ranges(begin[which], count[which])], sums(count[which], per_text)) for values, begin, count in lists]
    return [_lists(a, n_a), _lists(b, n_b), _lists(sizes[:, 0], groups), _lists(sizes[:, 1], groups)]


def borders(text: str, cut: re.Pattern, size: int) -> list[int]:
    """Where a text can be cut at or after each multiple of ``size``, with its begin and end."""
    at, found = 0, [0]
    for least in range(size, len(text), size):
        if at < least:
            place = cut.search(text, least)
            at = place.start() if place else len(text)
        found.append(at)
    return [*found, len(text)]


def put_together(fragments: list[dict]) -> dict:
    """One fragment of neighbouring ones.  Only tokens that are open on one side can get new cuts."""
    def open_ends(side: str) -> np.ndarray:
        return np.concatenate([f[side][(f[side] < f["cuts"][0]) | (f[side] > f["cuts"][-1])] if len(f["cuts"]) else f[side]
                               for f in fragments])
    new = np.intersect1d(open_ends("a_ends"), open_ends("b_ends"))
    whole = {name: np.concatenate([f[name] for f in fragments]) for name in ("a", "a_ends", "b", "b_ends", "cuts")}
    return whole | {"cuts": np.union1d(whole["cuts"], new), "right": all(f["right"] for f in fragments)}


def _long_texts(rows: DataFrame, a: Tokenizer, b: Tokenizer, longest: int, range_chars: int) -> DataFrame:
    """(key and the columns of ALIGNED) for each text of ``rows`` (key, text)."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                text = " " + text
                cuts = [borders(text, cut, range_chars) for cut in (_CUT_A, _CUT_B)]
                at = [0, 0]
                for no in range(len(cuts[0]) - 1):
                    parts = [text[c[no]:c[no + 1]] for c in cuts]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key]), pa.array([no], pa.int32()), pa.array([at[0]]), pa.array([parts[0]]), pa.array([at[1]]),
                         pa.array([parts[1]])], ["key", "no", "a_from", "a_text", "b_from", "b_text"])
                    at = [x + len(part.encode()) for x, part in zip(at, parts)]

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with a.remembering(), b.remembering():
            for piece in pieces(batches, "a_text", PIECE_BYTES):
                right, columns, ends = np.ones(piece.num_rows, bool), {}, []
                for side, t in (("a", a), ("b", b)):
                    texts = piece.column(f"{side}_text").cast(pa.large_string())
                    ids, count, exact = t.encode_exactly(texts)
                    right &= exact
                    size = t.byte_table[2][ids]
                    begin = np.cumsum(sums(size, count)) - sums(size, count)
                    end = np.cumsum(size) + np.repeat(piece.column(f"{side}_from").to_numpy() - begin, count)
                    columns |= {side: _lists(ids, count), f"{side}_ends": _lists(end, count, pa.int64())}
                    ends.append(np.split(end, np.cumsum(count)[:-1]))
                cuts = [np.intersect1d(x, y) for x, y in zip(*ends)]
                columns["cuts"] = pa.array(cuts, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([piece.column("key"), piece.column("no"), pa.array(right), *columns.values()],
                                                 ["key", "no", "right", *columns])

    def joined(table: pa.Table) -> dict:
        rows_ = table.sort_by("no")
        return put_together([{name: rows_[name][i].as_py() if name == "right" else rows_[name][i].values.to_numpy()
                              for name in ("right", "a", "a_ends", "b", "b_ends", "cuts")} for i in range(len(rows_))])

    def branch(table: pa.Table) -> pa.Table:
        whole = joined(table)
        names = ("a", "a_ends", "b", "b_ends", "cuts")
        return pa.table({"key": table["key"][:1], "no": pa.array([table["no"][0].as_py() // BRANCHES], pa.int32()),
                         "right": [whole["right"]]} | {name: pa.array([whole[name]]) for name in names})

    def finish(table: pa.Table) -> pa.Table:
        whole = joined(table)
        n = slice(None) if whole["right"] else slice(0)
        sizes = [np.diff(np.searchsorted(whole[side], whole["cuts"], "right"), prepend=0)[n].astype(np.int32)
                 for side in ("a_ends", "b_ends")]
        return pa.table({"key": table["key"][:1], "a": pa.array([whole["a"][n]]), "b": pa.array([whole["b"][n]]),
                         "a_sizes": pa.array([sizes[0]]), "b_sizes": pa.array([sizes[1]])})

    found = (rows.mapInArrow(deal, "key long, no int, a_from long, a_text string, b_from long, b_text string")
             .repartition("key", "no").mapInArrow(fragments, _FRAGMENT))
    left = longest // range_chars + 1
    while left > BRANCHES:
        found = found.groupBy("key", F.floor(F.col("no") / BRANCHES)).applyInArrow(branch, _FRAGMENT)
        left = -(-left // BRANCHES)
    return found.groupBy("key").applyInArrow(finish, f"key long, {ALIGNED}")


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside send so many rows at once to their Python functions."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def aligned_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
                   range_chars: int = RANGE_CHARS) -> DataFrame:
    """(key, id, a, b, a_sizes, b_sizes) for every row, written to the shared folder once.

    ``a`` are the text's ids by the byte-level definition ``byte_file``, ``b``
    those by the sentencepiece model ``piece_file``, both with a space before
    the text.  Group i has the next a_sizes[i] of ``a`` and the next b_sizes[i]
    of ``b``, which stand for the same bytes.  Texts that are null, empty, or
    not what their ids spell have no tokens.  ``key`` tells rows with equal ids
    apart.
    """
    spark = docs.sparkSession
    a, b = BytePairTokenizer(read_file(spark, byte_file)), PieceTokenizer(read_file(spark, piece_file))
    folder = new_workspace(spark, "aligned")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    long_ = F.coalesce(F.length("text") > range_chars, F.lit(False))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(lambda words: aligned_words(words, a, b))
        for piece in pieces(batches, piece_bytes=PIECE_BYTES):
            yield pa.RecordBatch.from_arrays([piece.column("id"), *aligned_batch(piece.column("text"), known, a.splits and b.splits)],
                                             ["id", "a", "b", "a_sizes", "b_sizes"])
        del known
        pa.default_memory_pool().release_unused()  # the worker stays for later tasks

    with rows_at_once(spark, TEXT_ROWS):
        rows.filter(~long_).mapInArrow(whole, f"id long, {ALIGNED}").write.parquet(f"{folder}/short")
    parts = [spark.read.parquet(f"{folder}/short")]
    longest = rows.filter(long_).agg(F.max(F.length("text"))).first()[0]
    if longest:
        keyed = rows.filter(long_).withColumn("key", F.monotonically_increasing_id()).checkpoint()
        (_long_texts(keyed.select("key", "text"), a, b, longest, range_chars).join(keyed.select("key", "id"), "key")
         .drop("key").write.parquet(f"{folder}/long"))
        parts.append(spark.read.parquet(f"{folder}/long"))
    result = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return result.select(F.monotonically_increasing_id().alias("key"), "*")


def _links(table: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All (row, a, b) of which the tokens share a group, in parts; no part ends within a row unless it is very long."""
    a, b, a_sizes, b_sizes = (table.column(name) for name in ("a", "b", "a_sizes", "b_sizes"))
    flat = lambda x: x.flatten().to_numpy()
    na, nb = flat(a_sizes).astype(np.int64), flat(b_sizes).astype(np.int64)
    row = np.repeat(np.arange(table.num_rows), pc.list_value_length(a_sizes).to_numpy())
    start_a, start_b, n = np.cumsum(na) - na, np.cumsum(nb) - nb, na * nb
    upto = np.cumsum(n)
    a, b = flat(a), flat(b)
    for first in range(0, int(upto[-1]) if len(upto) else 0, _LINKS):
        link = np.arange(first, min(first + _LINKS, upto[-1]))
        low, high = np.searchsorted(upto, [first, link[-1]], "right")
        inside = np.minimum(upto[low:high + 1], link[-1] + 1) - np.maximum(upto[low:high + 1] - n[low:high + 1], first)
        group = np.repeat(np.arange(low, high + 1), inside)
        k = link - (upto - n)[group]
        yield row[group], a[start_a[group] + k // nb[group]], b[start_b[group] + k % nb[group]]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in parts of about _LINKS / 2 tokens."""
    for batch in batches:
        part = np.cumsum(pc.list_value_length(batch.column("a")).to_numpy().astype(np.int64)) // (_LINKS // 2)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(x, y - x) for x, y in zip(cuts, cuts[1:]) if y > x)


def _counted(table: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each (row, pair of ids) that is linked, and how often; a pair is a * 2^32 + b."""
    found = [np.zeros((3, 0), np.int64)]
    for row, a, b in _links(table):
        low = int(b.max()).bit_length()
        high = low + int(a.max()).bit_length()
        if high + int(row[-1]).bit_length() < 64:  # one number for all three sorts much faster; always so for one row
            link = np.sort((row << high) | (a.astype(np.int64) << low) | b)
            first = np.flatnonzero(np.append(True, link[1:] != link[:-1]))
            n, link = np.diff(np.append(first, len(link))), link[first]
            pair = ((link >> low) & ((1 << (high - low)) - 1)) << 32 | link & ((1 << low) - 1)
            found.append(np.stack([link >> high, pair, n]))
            continue
        pair = (a.astype(np.int64) << 32) | b
        order = np.lexsort((pair, row))
        row, pair = row[order], pair[order]
        first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (pair[1:] != pair[:-1])]))
        found.append(np.stack([row[first], pair[first], np.diff(np.append(first, len(row)))]))
    row, pair, n = np.concatenate(found, axis=1)
    if len(found) > 2:  # a row may stand in two parts
        order = np.lexsort((pair, row))
        row, pair, n = row[order], pair[order], n[order]
        first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (pair[1:] != pair[:-1])]))
        row, pair, n = row[first], pair[first], np.add.reduceat(n, first)
    return row, pair, n


def written_in_short_batches(frame: DataFrame) -> DataFrame:
    """``frame`` checkpointed, with LIST_ROWS rows a batch for its Python functions: rows with many tokens are long."""
    with rows_at_once(frame.sparkSession, LIST_ROWS):
        return frame.checkpoint()


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best) for each pair of ids that is linked anywhere.

    ``n`` counts the rows that link it, ``best`` tells whether no other partner
    of its first id is linked by more.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            pair, n = np.unique(_counted(batch)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    counts = written_in_short_batches(
        aligned.select("a", "b", "a_sizes", "b_sizes").mapInArrow(count, "pair long, n long")
        .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.shiftright("pair", 32)))
    # One row for each id of a vocabulary.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("n").alias("highest")))
    return counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def link_scores(aligned: DataFrame, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """(key, n_links, n_best, count_sum) for each row of ``aligned`` that has tokens.

    A link is a token of each side in one group.  ``count_sum`` adds up in how
    many rows the ids of each link are linked, ``n_best`` counts links to the
    most frequent partner of the first id.  Counts of the most frequent pairs
    are broadcast, at most ``table_pairs`` of them, those of others are joined.
    """
    spark = aligned.sparkSession
    counts = pair_counts(aligned).checkpoint()
    # Counts by size class: the least one from which on all fit the table.
    least, left = 1 << 62, table_pairs
    sizes = counts.groupBy(F.floor(F.log2("n") * 4).alias("size")).agg(F.count("*").alias("pairs"), F.min("n").alias("n"))
    for size in sizes.orderBy(F.desc("size")).collect():
        left -= size.pairs
        if left < 0:
            break
        least = size.n
    frequent = counts.filter(F.col("n") >= least).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast(tuple(frequent[name].to_numpy() for name in ("pair", "n", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the sums over each row's frequent pairs, and one for each other pair."""
        pairs, numbers, best = shared.value
        for batch in _parts(batches):
            row, pair, n = _counted(batch)
            at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            there = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
            add = lambda values: np.bincount(row[there], values, batch.num_rows).astype(np.int64)
            rest = ~there
            key = np.concatenate([np.arange(batch.num_rows), row[rest]])
            none = np.zeros(int(rest.sum()), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(key)), pa.concat_arrays([pa.nulls(batch.num_rows, pa.int64()), pa.array(pair[rest])]),
                 pa.array(np.append(add(n[there]), n[rest])), pa.array(np.append(add((n * best[at])[there] if len(pairs) else n[there]), none)),
                 pa.array(np.append(add((n * numbers[at])[there] if len(pairs) else n[there]), none))],
                ["key", "pair", "n_links", "n_best", "count_sum"])

    kind = "key long, pair long, n_links long, n_best long, count_sum long"
    found = written_in_short_batches(aligned.select("key", "a", "b", "a_sizes", "b_sizes").mapInArrow(look_up, kind))
    others = found.filter("pair IS NOT NULL").join(counts.filter(F.col("n") < least), "pair").select(
        "key", "n_links", F.when(F.col("best"), F.col("n_links")).otherwise(0).alias("n_best"),
        (F.col("n_links") * F.col("n")).alias("count_sum"))
    every = found.filter("pair IS NULL").drop("pair").unionByName(others)
    return every.groupBy("key").agg(*[F.sum(name).alias(name) for name in ("n_links", "n_best", "count_sum")])


@cache
def _numbers(size: int, last: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers below ``size`` as text, with a comma and with ``last`` behind."""
    number = [str(i) for i in range(size)]
    return np.array([x + "," for x in number], object), np.array([x + last for x in number], object)


@F.arrow_udf(StringType())
def groups_text(a: pa.Array, b: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array) -> pa.Array:
    """Each row's groups as text: ``a1,a2|b1;a3|b2,b3``."""
    flat = lambda x: x.flatten().to_numpy()
    na, nb, groups = flat(a_sizes), flat(b_sizes), pc.list_value_length(a_sizes).to_numpy()
    # A number with the sign behind it takes one place; the tokens of a group follow one another.
    ends = np.cumsum(na + nb)
    place_a = ranges(ends - na - nb, na)
    place_b = ranges(ends - nb, nb)
    written = np.empty(len(place_a) + len(place_b), object)
    for ids, place, size, last in ((flat(a), place_a, na, "|"), (flat(b), place_b, nb, ";")):
        inner, outer = _numbers(1 << int(ids.max() if len(ids) else 0).bit_length(), last)
        written[place] = inner[ids]
        written[place[np.cumsum(size) - 1]] = outer[ids[np.cumsum(size) - 1]]
    at = np.append(0, ends)[np.append(0, np.cumsum(groups))]
    return pa.array(["".join(written[x:y])[:-1] for x, y in zip(at, at[1:])], pa.string())
