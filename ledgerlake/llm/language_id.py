"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors over hashed n-grams of one to three characters.  A
multinomial model is trained on them with the follow-the-regularised-leader
rule, whose elastic-net penalty leaves most weights at zero, and a temperature
fitted on held-back rows makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import pieces

#: Hashed n-grams that are told apart.
DIMENSIONS = 1 << 14
#: The classifier is fitted on at most so many labelled rows, those with the
#: smallest hash of their id; document frequencies are counted over all.
TRAINING_ROWS = 4000
#: The name for texts in no language: null, or without a letter.
UNDETERMINED = "und"
#: A text is in none of the languages if it is so many times stranger than 99 of 100 held-back rows.
STRANGER = 7.0


@cache
def _folded() -> np.ndarray:
    """Lower-case form of each character, a space for those that are no letters."""
    table = np.full(0x110000, 32, np.uint32)
    for i in range(0x30000):
        if (c := chr(i)).isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def ngram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its n-grams (ascending hashed numbers) and how often each occurs."""
    texts = pc.fill_null(texts, "")
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = "".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass")
    c = _folded()[np.frombuffer(joined, np.uint32)]
    shift = np.uint32(32 - DIMENSIONS.bit_length() + 1)
    one = c * np.uint32(0x9E3779B1)
    two, three = one.copy(), one.copy()
    two[1:] += c[:-1] * np.uint32(0x85EBCA6B)
    three[2:] += c[1:-1] * np.uint32(0xC2B2AE35) + c[:-2] * np.uint32(0x27D4EB2F)
    grams = [(x ^ (x >> np.uint32(15))) * np.uint32(k) >> shift
             for x, k in ((one, 0x2C1B3C6D), (two, 0x297A2D39), (three, 0x1B56C4E9))]
    at = 0
    for n in lengths.tolist():
        counts = sum(np.bincount(g[at + k:at + n], minlength=DIMENSIONS) for k, g in enumerate(grams))
        at += n
        seen = np.flatnonzero(counts)
        yield seen, counts[seen]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # a row for each n-gram and one for the bias
    temperature: float = 1.0
    typical: np.ndarray | None = None  # logarithm of each n-gram's share of its language
    strangest: float = 0.0

    def vector(self, seen: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = np.log1p(counts) * self.idf[seen]
        return np.append(seen, DIMENSIONS), np.append(x / max(np.sqrt(x @ x), 1e-12), 1.0)

    def logits(self, seen: np.ndarray, counts: np.ndarray) -> np.ndarray:
        at, x = self.vector(seen, counts)
        return x @ self.weights[at]

    @cached_property
    def spread(self) -> tuple[np.ndarray, np.ndarray]:
        """Mean and variance of ``typical`` over each language's own n-grams."""
        share = np.exp(self.typical)
        mean = (share * self.typical).sum(axis=0)
        return mean, (share * self.typical ** 2).sum(axis=0) - mean ** 2

    def strangeness(self, seen: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How much rarer a text's n-grams are in each language than those of its own texts.

        It is counted in what texts of the same length vary by; neighbouring
        n-grams share letters, so a text tells as much as a ninth of them.
        """
        mean, variance = self.spread
        n = counts.sum()
        return (mean - counts @ self.typical[seen] / n) / np.sqrt(9 * variance / n + 0.01)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray, str]], idf: np.ndarray, epochs: int = 3, alpha: float = 0.5,
          beta: float = 1.0, l1: float = 0.02, l2: float = 0.001) -> LanguageModel:
    """Fit on (n-grams, counts, language) rows; every fifth row is held back for the temperature."""
    languages = sorted({label for _, _, label in rows})
    model = LanguageModel(languages, idf, np.zeros((DIMENSIONS + 1, len(languages))))
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    fitted = [r for i, r in enumerate(rows) if i % 5] or rows
    for _ in range(epochs):
        for seen, counts, label in fitted:
            at, x = model.vector(seen, counts)
            zi, ni = z[at], n[at]
            w = np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))
            error = softmax(x @ w)
            error[languages.index(label)] -= 1
            g = np.outer(x, error)
            z[at] += g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[at] += g * g
    model.weights = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    held = rows[::5]
    logits = np.array([model.logits(seen, counts) for seen, counts, _ in held])
    right = np.array([languages.index(label) for _, _, label in held])
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(held)), right] + 1e-12).mean()
    total = np.full((DIMENSIONS, len(languages)), 0.5)
    for seen, counts, label in fitted:
        total[seen, languages.index(label)] += counts
    model.typical = np.log(total / total.sum(axis=0))
    own = [model.strangeness(seen, counts)[languages.index(label)] for seen, counts, label in held if len(seen)]
    model.strangest = STRANGER * max(float(np.quantile(own, 0.99)) if own else 0.0, 1.5)
    model.temperature = min(np.geomspace(0.05, 20, 121).tolist(), key=loss)
    return model


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       training_rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Learn from the rows of ``docs`` that have a text and a language; None if there are none."""
    order = F.xxhash64(F.lit(3), F.col(id_col))
    rows = docs.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        order.alias("order"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    bound = rows.select("order").orderBy("order").limit(training_rows).agg(F.max("order"), F.count("*")).first()
    if not bound[1]:
        return None

    def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS, np.int64)
        rows = 0
        for piece in pieces(batches):
            for seen, _ in ngram_counts(piece.column("text")):
                total[seen] += 1
            rows += piece.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS, dtype=np.int32)), pa.array(np.append(rows, total))],
                                         ["gram", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            grams = list(ngram_counts(piece.column("text")))
            yield pa.RecordBatch.from_arrays(
                [piece.column("order"), piece.column("lang"), pa.array([g.astype(np.int32) for g, _ in grams], pa.list_(pa.int32())),
                 pa.array([c.astype(np.int32) for _, c in grams], pa.list_(pa.int32()))], ["order", "lang", "grams", "counts"])

    frequency = np.zeros(DIMENSIONS + 1)
    for r in rows.select("text").mapInArrow(document_frequencies, "gram int, n long").groupBy("gram").agg(
            F.sum("n").alias("n")).collect():
        frequency[r.gram] = r.n
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    sample = (rows.filter(F.col("order") <= bound[0])
              .mapInArrow(counted, "order long, lang string, grams array<int>, counts array<int>").toArrow())
    sample = sample.sort_by("order").slice(0, training_rows)
    examples = [(g.values.to_numpy(), c.values.to_numpy(), label) for g, c, label in
                zip(sample["grams"], sample["counts"], sample["lang"].to_pylist())]
    return train(examples, idf)


def predicted(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``language``: the text's language ``name`` and its probability ``score``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if there was nothing to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<name: string, score: double>")
    def language(texts: pa.Array) -> pa.Array:
        m = shared.value
        if m is None:
            return pa.StructArray.from_arrays([pa.array([UNDETERMINED] * len(texts), pa.string()),
                                               pa.array(np.zeros(len(texts)))], ["name", "score"])
        logits = []
        for piece in pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
            logits += [m.logits(seen, counts) for seen, counts in ngram_counts(piece.column("text"))]
        chances = softmax(np.array(logits).reshape(-1, len(m.languages)) / m.temperature)
        names = pa.array(m.languages).take(pa.array(chances.argmax(axis=1)))
        return pa.StructArray.from_arrays([names, pa.array(chances.max(axis=1))], ["name", "score"])

    none = F.struct(F.lit(UNDETERMINED).alias("name"), F.lit(0.0).alias("score"))
    return docs.withColumn("language", F.when(has_letter(F.col(text_col)), language(F.col(text_col).cast("string")))
                           .otherwise(none))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def in_a_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  languages: Collection[str] | None = None) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that the labelled rows have.

    If ``languages`` are given, rows whose text is most likely in another one go as well.
    Rows go if their text is null, has no letter, or has n-grams that are far
    rarer in every language than those of held-back rows are in their own.
    Without labelled rows all go.
    """
    model = fit_language_model(docs, id_col, text_col, lang_col)
    if model is None:
        return docs.filter(F.lit(False))
    wanted = None if languages is None else [name in languages for name in model.languages]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def fits(texts: pa.Array) -> pa.Array:
        m, found = shared.value, []
        for piece in pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
            found += [bool(len(seen)) and bool(m.strangeness(seen, counts).min() <= m.strangest)
                      and (wanted is None or bool(wanted[m.logits(seen, counts).argmax()]))
                      for seen, counts in ngram_counts(piece.column("text"))]
        return pa.array(found, pa.bool_())

    return docs.filter(has_letter(F.col(text_col)) & fits(F.col(text_col).cast("string")))
