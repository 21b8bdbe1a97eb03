"""Finding and removing benchmark passages in training texts.

Each shard of the texts gets an FM-index of its own, in which all windows of
the benchmark are looked up at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.fm_index import FMIndex
from ledgerlake.llm.words import LETTERED, Words, pieces, split_words

#: Consecutive words of an item that count as a leak.
WINDOW_WORDS = 10
#: The benchmark is sent to every task, so it may not be larger than this.
MAX_BENCHMARK_BYTES = 64_000_000


@dataclass
class Phrases:
    """Windows of all items: ``windows`` holds symbols, filled from the left
    with 0, ``vocabulary`` the sorted word hashes behind symbols 1, 2 and so on,
    and (``window``, ``item``) which items each window belongs to."""

    windows: np.ndarray
    vocabulary: np.ndarray
    window: np.ndarray
    item: np.ndarray
    ids: list


def read_phrases(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 window: int = WINDOW_WORDS) -> Phrases:
    """The benchmark's windows; an item with fewer words is one window, one without words none."""
    size = benchmark.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; give at most {MAX_BENCHMARK_BYTES} at a time")
    rows = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).toArrow()
    words = split_words(rows.column("text"), LETTERED)
    vocabulary, symbols = np.unique(words.hashes(), return_inverse=True)
    found, owners = [], []
    for item, (a, b) in enumerate(zip(words.first, words.first[1:])):
        for i in range(a, max(b - window, a) + 1 if b > a else a):
            part = symbols[i:min(i + window, b)] + 1
            found.append(np.concatenate([np.zeros(window - len(part), np.int64), part]))
            owners.append(item)
    windows, which = np.unique(np.array(found, np.int64).reshape(-1, window), axis=0, return_inverse=True)
    return Phrases(windows, vocabulary, which.ravel(), np.array(owners, np.int64), rows.column("id").to_pylist())


def find_phrases(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each word lies in an occurrence of a window, and the (text, item) pairs that occur."""
    hit = np.zeros(len(words.start), bool)
    none = np.zeros(0, np.int64)
    if not len(words.start) or not len(phrases.windows):
        return hit, none, none
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    symbol = np.where(phrases.vocabulary[at] == hashes, at + 1, 0)
    # Windows lie within runs of the benchmark's words in one text; only runs
    # that are long enough for one are indexed, with a 0 before each.
    text = words.text_of()
    begins = np.flatnonzero((symbol > 0) & (np.concatenate([[True], (symbol[:-1] == 0) | (text[1:] != text[:-1])])))
    ends = np.flatnonzero((symbol > 0) & (np.concatenate([(symbol[1:] == 0) | (text[1:] != text[:-1]), [True]]))) + 1
    lengths = (phrases.windows > 0).sum(axis=1)
    long_enough = ends - begins >= lengths.min()
    begins, ends = begins[long_enough], ends[long_enough]
    if not len(begins):
        return hit, none, none
    size = ends - begins + 1
    word = np.repeat(begins - 1 - np.cumsum(size) + size, size) + np.arange(size.sum())
    indexed = symbol[word]
    indexed[np.cumsum(size) - size] = 0
    phrase, position = FMIndex(indexed).find(phrases.windows)
    covered = np.zeros(len(hit) + 1, np.int64)
    np.add.at(covered, word[position], 1)
    np.add.at(covered, word[position] + lengths[phrase], -1)
    hit = np.cumsum(covered[:-1]) > 0
    # Each window's items.
    order = np.argsort(phrases.window, kind="stable")
    low = np.searchsorted(phrases.window[order], phrase)
    count = np.searchsorted(phrases.window[order], phrase, "right") - low
    item = phrases.item[order][np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
    pairs = np.unique(np.stack([np.repeat(text[word[position]], count), item]), axis=1)
    return hit, pairs[0], pairs[1]


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  window: int = WINDOW_WORDS) -> DataFrame:
    """(id, n_words, n_hit, items) for every row.

    ``n_hit`` counts the words inside any occurrence of a benchmark window and
    ``items`` lists the ids of the items with occurring windows, sorted as
    strings.  A null text has no words; items with a null id count as hits but
    are not listed.
    """
    phrases = docs.sparkSession.sparkContext.broadcast(read_phrases(benchmark, window=window))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split_words(piece.column("text"), LETTERED)
            hit, text, item = find_phrases(words, phrases.value)
            items: list[set] = [set() for _ in range(piece.num_rows)]
            for t, i in zip(text.tolist(), item.tolist()):
                items[t].add(phrases.value.ids[i])
            hits = np.bincount(words.text_of()[hit], minlength=piece.num_rows)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(words.counts.astype(np.int64)), pa.array(hits.astype(np.int64)),
                 pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))],
                ["id", "n_words", "n_hit", "items"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(of_batches, "id long, n_words long, n_hit long, items array<string>")


def without_spans(text: bytes, words: Words, t: int, hit: np.ndarray) -> str:
    """Text t without what stands from the first to the last word of each run of hit words."""
    begin, stop = words.first[t], words.first[t + 1]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[begin:stop].astype(np.int8), [0]])))
    kept, at = [], 0
    for a, b in zip(edges[0::2], edges[1::2]):
        kept.append(text[at:words.start[begin + a] - words.at[t]])
        at = words.end[begin + b - 1] - words.at[t]
    return b"".join([*kept, text[at:]]).decode()


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                    window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with every occurrence of a benchmark window cut out of the texts.

    Occurrences that touch or overlap are cut as one span.  All rows stay, and
    texts without occurrences stay as they are.
    """
    phrases = docs.sparkSession.sparkContext.broadcast(read_phrases(benchmark, window=window))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_col):
            at = piece.schema.get_field_index(text_col)
            words = split_words(piece.column(at), LETTERED)
            hit, _, _ = find_phrases(words, phrases.value)
            if hit.any():
                texts = piece.column(at).to_pylist()
                for t in np.unique(words.text_of()[hit]).tolist():
                    texts[t] = without_spans(texts[t].encode(), words, t, hit)
                piece = piece.set_column(at, piece.schema.field(at), pa.array(texts, piece.schema.field(at).type))
            yield piece

    return docs.mapInArrow(of_batches, docs.schema)

