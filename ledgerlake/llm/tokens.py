"""Token ids of whole columns of texts by the vocabulary files of public tokenizers.

No token of these vocabularies reaches across the space before a word.  So
texts are cut into marked words, a word with the space before it, each distinct
marked word of a few megabytes of text is segmented once, and its ids are put
back wherever it stands.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, cached_property
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.words import pieces

#: How sentencepiece writes a space.
MARK = "▁"
#: Texts whose distinct words are looked up in one table have about so many bytes.
TABLE_BYTES = 4_000_000
#: About so many words are remembered, each of at most so many bytes.
KNOWN_WORDS, KNOWN_BYTES = 300_000, 40
#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space and Latin letters, digits and signs, the last of them visible.
LATIN = re.compile("(?= )[\\x20-\\x7e\\n\\u00a1-\\u024f]+(?<![ \\n])").fullmatch


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... (count[0] numbers), start[1], ... put together."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(int(count.sum()))


def sums(values: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The sum of the first count[0] values, of the next count[1], and so on."""
    upto, at = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(count))
    return upto[at[1:]] - upto[at[:-1]]


def joined_words(words: pa.Array) -> pa.Scalar:
    """All words as one text."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.string())), "")[0]


def flat(lists: list[list[int]]) -> Lists:
    """The numbers of all lists one after another, and how many each has."""
    count = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int32, int(count.sum())), count


def marked_words(texts: pa.Array, before: str = " ", splits: bool = True) -> tuple[pa.Array, np.ndarray]:
    """Each text with ``before`` in front, cut before spaces if it ``splits``; and how many words each text has.

    A cut stands before a space that follows a visible character, so a run of
    spaces stays with the word behind it.  Behind characters whose first byte
    they share with other blanks (and with MARK) there is no cut, which gives
    longer words and no other tokens.
    """
    marked = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), pc.fill_null(texts.cast(pa.large_string()), ""),
                                         pa.scalar(before, pa.large_string()))
    _, offsets, buffer = marked.buffers()
    at = np.frombuffer(offsets, np.int64)[marked.offset:marked.offset + len(marked) + 1]
    data = np.frombuffer(buffer, np.uint8) if len(marked) else np.zeros(0, np.uint8)
    space = np.flatnonzero(data[at[0]:at[-1]] == 0x20) + at[0]
    back = lambda k: data[np.maximum(space - k, 0)]
    one, two, three = back(1), back(2), back(3)
    continued = lambda byte: (byte & 0xC0) == 0x80
    visible = np.where(one < 0x80, one > 0x20, np.where(~continued(two), two > 0xC2, continued(three) | (three > 0xE3)))
    cut = np.zeros(at[-1] + 1, bool)
    cut[space[visible]] = splits
    cut[at[:-1]] = True
    starts = np.flatnonzero(cut[:-1])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, at[-1])), buffer)
    return words, np.diff(np.searchsorted(starts, at))


#: Values for each of some words one after another, and how many each word has.
Lists = tuple[np.ndarray, np.ndarray]


class Remembered:
    """What ``make`` finds for words, which is kept for the texts that follow."""

    def __init__(self, make: Callable[[pa.Array], list[Lists]]):
        self.make = make
        self.words = pa.array([], pa.large_string())
        self.lists = None

    def look_up(self, words: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Values, and for each of the distinct ``words`` where its own begin and how many they are."""
        place = pc.index_in(words, value_set=self.words)
        new = words.filter(place.is_null())
        place = place.fill_null(-1).to_numpy().copy()
        place[place < 0] = len(self.words) + np.arange(len(new))
        lists = self.make(new)
        if self.lists:
            lists = [tuple(map(np.concatenate, zip(old, more))) for old, more in zip(self.lists, lists)]
        known = pa.concat_arrays([self.words, new])
        keep = pc.less_equal(pc.binary_length(known), KNOWN_BYTES).to_numpy(zero_copy_only=False)
        if keep.sum() > KNOWN_WORDS:  # those of these texts are the likeliest to come again
            keep = keep & (np.bincount(place, minlength=len(keep)) > 0)
        if keep.all():
            self.words, self.lists = known, lists
        else:
            self.words = known.filter(pa.array(keep))
            self.lists = [(values[np.repeat(keep, count)], count[keep]) for values, count in lists]
        return [(values, (np.cumsum(count) - count)[place], count[place]) for values, count in lists]


@cache
def _loaded(kind: type[Tokenizer], contents: bytes) -> Tokenizer:
    """A task's tokenizer, made once for all tasks that its Python worker runs."""
    return kind(contents)


class Tokenizer:
    """Encodes texts by a vocabulary file, whose contents go along to the tasks."""

    #: Whether no token reaches from a visible character across a space.
    splits = True

    def __init__(self, contents: bytes):
        self.contents = contents
        self.known = None

    def __reduce__(self):
        return _loaded, (type(self), self.contents)

    @contextmanager
    def remembering(self) -> Iterator[None]:
        """Within, words that stood in earlier texts are not segmented again."""
        self.known = Remembered(self.spelled)
        try:
            yield
        finally:
            self.known = None

    def segment(self, words: list[str]) -> Lists:
        """Ids of each word; words begin with a space."""
        raise NotImplementedError

    def spelled(self, words: pa.Array) -> list[Lists]:
        """Ids of each word, and whether they stand for exactly its bytes."""
        ids, count = self.segment(words.to_pylist())
        return [(ids, count), (self.spell(words, ids, count), np.ones(len(words), np.int64))]

    def encode(self, texts: pa.Array, before: str = " ") -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with ``before`` in front, one after another; and how many each text has."""
        return self.encode_exactly(texts, before, check=False)[:2]

    def encode_exactly(self, texts: pa.Array, before: str = "", check: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``encode``, and whether the ids of each text stand for exactly its bytes."""
        words, per_text = marked_words(texts, before, self.splits)
        table = words.dictionary_encode()
        ids, begin, length, exact = self.looked_up(table.dictionary, check)
        which = table.indices.to_numpy()
        count = length[which]
        return ids[ranges(begin[which], count)], sums(count, per_text), sums((~exact)[which].astype(np.int64), per_text) == 0

    def looked_up(self, words: pa.Array, check: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and for each of the distinct ``words`` where its own begin, how many they are, and whether they spell it.

        Words that are remembered are not segmented again; without ``check`` all count as spelt.
        """
        if check and self.known:
            (ids, begin, length), (exact, at, _) = self.known.look_up(words)
            return ids, begin, length, exact[at]
        ids, length = self.segment(words.to_pylist())
        return ids, np.cumsum(length) - length, length, self.spell(words, ids, length) if check else np.ones(len(words), bool)

    @cached_property
    def token_bytes(self) -> list[bytes]:
        """What each id stands for."""
        raise NotImplementedError

    @cached_property
    def byte_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all ids one after another, where those of each id begin, and how many they are."""
        length = np.fromiter(map(len, self.token_bytes), np.int64, len(self.token_bytes))
        return np.frombuffer(b"".join(self.token_bytes), np.uint8), np.cumsum(length) - length, length

    def spell(self, words: pa.Array, ids: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ids of each word stand for exactly its bytes."""
        data, start, size = self.byte_table
        given = pc.binary_length(words).to_numpy(zero_copy_only=False)
        right = sums(size[ids], length) == given
        ids = ids[np.repeat(right, length)]
        joined = joined_words(words.filter(pa.array(right))).as_buffer()
        differs = np.flatnonzero(data[ranges(start[ids], size[ids])] != np.frombuffer(joined, np.uint8))
        right[np.flatnonzero(right)[np.searchsorted(np.cumsum(given[right]), differs, "right")]] = False
        return right


class PieceTokenizer(Tokenizer):
    """A sentencepiece model, which puts a space before each text itself."""

    @cached_property
    def model(self):
        import sentencepiece
        return sentencepiece.SentencePieceProcessor(model_proto=self.contents)

    @cached_property
    def splits(self) -> bool:
        pieces_ = map(self.model.id_to_piece, range(self.model.vocab_size()))
        return (not any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces_)
                and "".join(self.model.encode(" a  b ", out_type=str)) == " a  b ".replace(" ", MARK).join([MARK, ""]))

    def segment(self, words: list[str]) -> Lists:
        # Nothing comes back for a text without characters, but a space that ends a longer text is a word like any other.
        alone = [self.model.piece_to_id(MARK)]
        return flat([ids or alone for ids in self.model.encode([word[1:] for word in words], num_threads=1)])

    def encode(self, texts: pa.Array, before: str = " ") -> tuple[np.ndarray, np.ndarray]:
        ids, count = super().encode(texts, before)
        empty = pc.equal(pc.fill_null(pc.binary_length(texts), 0), 0).to_numpy(zero_copy_only=False)
        ids = np.delete(ids, (np.cumsum(count) - count)[empty])
        return ids, np.where(empty, 0, count)

    @cached_property
    def token_bytes(self) -> list[bytes]:
        m = self.model
        return [bytes([int(piece[3:5], 16)]) if m.is_byte(i) else piece.replace(MARK, " ").encode()
                for i, piece in enumerate(map(m.id_to_piece, range(m.vocab_size())))]


class BytePairTokenizer(Tokenizer):
    """A byte-level tokenizer definition (JSON).  The strings of special tokens are plain text."""

    @cached_property
    def model(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives each task its core
        from tokenizers import Tokenizer as Definition
        model = Definition.from_str(self.contents.decode())
        model.encode_special_tokens = True
        return model

    @cached_property
    def ranked(self):
        """The same vocabulary by ranks, which is faster; None if its merges don't stand in the order of their ids."""
        import tiktoken
        definition = json.loads(self.contents)
        vocabulary = definition["model"]["vocab"]
        made = [vocabulary["".join(merge.split(" ") if isinstance(merge, str) else merge)] for merge in definition["model"]["merges"]]
        if made != sorted(made) or definition["normalizer"] or not definition["pre_tokenizer"].get("use_regex"):
            return None
        special = {token["id"] for token in definition["added_tokens"]}
        return tiktoken.Encoding("ranked", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            name: i for i, name in enumerate(self.token_bytes) if i not in special})

    def segment(self, words: list[str]) -> Lists:
        # The libraries may know different versions of Unicode, which agree on Latin letters.
        latin = np.fromiter((self.ranked is not None and LATIN(w) is not None for w in words), bool, len(words))
        # Such words can follow one another as one text: no token reaches across the space between them.
        some = list(compress(words, latin))
        ids = self.ranked.encode_to_numpy("".join(some)).astype(np.int32) if some else np.zeros(0, np.int32)
        ends = np.cumsum(pc.binary_length(pa.array(some, pa.large_string())).to_numpy())
        count = np.zeros(len(words), np.int64)
        count[latin] = np.diff(np.searchsorted(np.cumsum(self.byte_table[2][ids]), ends, "right"), prepend=0)
        rest = list(compress(words, ~latin))
        if not rest:
            return ids, count
        others, count[~latin] = flat([encoding.ids for part in range(0, len(rest), 10_000) for encoding in
                                      self.model.encode_batch(rest[part:part + 10_000], add_special_tokens=False)])
        found = np.empty(len(ids) + len(others), np.int32)
        of_latin = np.repeat(latin, count)
        found[of_latin], found[~of_latin] = ids, others
        return found, count

    @cached_property
    def token_bytes(self) -> list[bytes]:
        # Visible Latin-1 characters stand for their own bytes, characters from U+0100 on for the others.
        own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}
        names = map(self.model.id_to_token, range(self.model.get_vocab_size()))
        return [bytes(byte.get(c, 0x3F) for c in name) for name in names]


def read_file(spark: SparkSession, path: str) -> bytes:
    """Contents of a small file: of this machine, or else of a store that Spark reads."""
    if os.path.isfile(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def encoded(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the ids of each whole text, begin and end included, in ``ids_col`` (array of int).

    ``model_file`` is a sentencepiece model.  A null text is an empty one.  A
    column named ``ids_col`` is replaced.
    """
    tokenizer = PieceTokenizer(read_file(docs.sparkSession, model_file))

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        begin, end = tokenizer.model.bos_id(), tokenizer.model.eos_id()
        found = []
        for piece in pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", TABLE_BYTES):
            ids, count = tokenizer.encode(piece.column("text"))
            at = np.append(0, np.cumsum(count))
            ids = np.insert(ids, np.stack([at[:-1], at[1:]], axis=1).ravel(), np.tile([begin, end], len(count)).astype(np.int32))
            found.append(pa.ListArray.from_arrays(pa.array((at + 2 * np.arange(len(at))).astype(np.int32)), pa.array(ids)))
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    # Spark repeats a deterministic function for every use of its column.
    return docs.withColumn(ids_col, ids_of.asNondeterministic()(F.col(text_col).cast("string")))


def decoded(table: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``table`` with the text that each row's ids stand for in ``text_col``; null ids give null."""
    tokenizer = PieceTokenizer(read_file(table.sparkSession, model_file))

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        found = []
        for i in range(0, len(ids), 500):
            rows = ids.slice(i, 500).to_pylist()
            texts = tokenizer.model.decode([row or [] for row in rows], num_threads=1)
            found.append(pa.array([None if row is None else text for row, text in zip(rows, texts)], pa.string()))
        return pa.concat_arrays(found) if found else pa.array([], pa.string())

    return table.withColumn(text_col, text_of(ids_col))
