"""Token ids and token alignment against the tokenizers' own results.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import alignment, tokens


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def libraries(files):
    import sentencepiece
    from tokenizers import Tokenizer
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=files[1])


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    parts = ["Word", "é", "à", " ", " ", "  ", "\n", " \n", "\t", " ", "　", "'s", "'", "12", "!", "漢字", "、", "😀", " ",
             "”", "<s>", "<|endoftext|>", "\x00", "\x85", ",", "_"]
    odd = ["".join(r.choice(parts) for _ in range(r.randrange(30))) for _ in range(300)]
    return [*odd, None, "", " ", "   ", "a ▁ b", "▁", "漢字、" * 900, "abc" * 2000, "Many words, of which some repeat. " * 300, odd[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i // 2, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, a string").repartition(3)


def test_ids_are_those_of_the_library(docs, files, libraries, texts):
    table = tokens.decoded(tokens.encoded(docs, files[1]), files[1])
    assert table.columns == ["doc_id", "text", "a", "ids", "decoded"]
    model = libraries[1]
    for row in table.collect():
        ids = model.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.ids == ids and row.decoded == model.decode(ids)
    assert table.count() == len(texts) and tokens.encoded(docs.limit(0), files[1]).count() == 0


def test_words_of_earlier_texts_are_not_segmented_again(files, monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 3)
    for kind, file in zip((tokens.BytePairTokenizer, tokens.PieceTokenizer), files):
        tokenizer, segmented = kind(open(file, "rb").read()), []
        texts = [pa.array([text]) for text in (" one two one", " two three two", " four", " four one")]
        alone = [[x.tolist() for x in tokenizer.encode_exactly(text)] for text in texts]
        own = tokenizer.segment
        tokenizer.segment = lambda words: segmented.append(words) or own(words)
        with tokenizer.remembering():
            assert [[x.tolist() for x in tokenizer.encode_exactly(text)] for text in texts] == alone
        assert segmented == [[" one", " two"], [" three"], [" four"], [" one"]], "after four words only the last text's are known"


def test_a_word_is_aligned_once_for_both_tokenizers(files):
    a, b = (kind(open(file, "rb").read()) for kind, file in zip((tokens.BytePairTokenizer, tokens.PieceTokenizer), files))
    aligned = []
    known = tokens.Remembered(lambda words: aligned.append(words.to_pylist()) or alignment.aligned_words(words, a, b))
    for texts in (["one two one", None], ["two, three", "two"], ["one ▁", "three"]):
        found = [column.to_pylist() for column in alignment.aligned_batch(pa.array(texts), known, True)]
        for text, *ids in zip(texts, *found[:2]):
            spelt = text is not None and "▁" not in text
            assert ids == ([t.encode(pa.array([text]))[0].tolist() for t in (a, b)] if spelt else [[], []])
    assert aligned == [[" one", " two", " "], [" two,", " three"], [" ▁"]]


def brute_groups(text, libraries, names):
    """Groups of ids between the bytes at which tokens of both end."""
    if not text or "▁" in text:
        return []
    first, model = libraries
    a, b, at = first.encode(" " + text, add_special_tokens=False).ids, model.encode(text), 0
    a_ends, b_ends = [], []
    for i in a:
        at += len(names[i])
        a_ends.append(at)
    assert at == len((" " + text).encode())
    at = 0
    for i in b:
        at += 1 if model.is_byte(i) else len(model.id_to_piece(i).replace("▁", " ").encode())
        b_ends.append(at)
    groups, last = [], 0
    for cut in sorted(set(a_ends) & set(b_ends)):
        groups.append(([i for i, e in zip(a, a_ends) if last < e <= cut], [i for i, e in zip(b, b_ends) if last < e <= cut]))
        last = cut
    return groups


@pytest.mark.parametrize(("range_chars", "table_pairs"), [(50_000, 1 << 20), (40, 30), (1000, 0)])
def test_alignment_equals_brute_force(docs, files, libraries, range_chars, table_pairs):
    aligned = alignment.aligned_tokens(docs, *files, range_chars=range_chars)
    written = aligned.withColumn("text", alignment.groups_text("a", "b", "a_sizes", "b_sizes"))
    scores = {r.key: r for r in alignment.link_scores(aligned, table_pairs).collect()}
    with open(files[0], "rb") as file:
        names = tokens.BytePairTokenizer(file.read()).token_bytes
    groups = [(r.doc_id, brute_groups(r.text, libraries, names)) for r in docs.collect()]
    pairs = Counter(p for _, g in groups for p in {(x, y) for a, b in g for x in a for y in b})
    highest = Counter()
    for (x, _), n in pairs.items():
        highest[x] = max(highest[x], n)
    want, got = [], []
    for i, g in groups:
        links = [pairs[x, y] for a, b in g for x in a for y in b]
        best = sum(pairs[x, y] == highest[x] for a, b in g for x in a for y in b)
        want.append((i, ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g), len(links), best, sum(links)))
    for r in written.collect():
        s = scores.get(r.key)
        got.append((r.id, r.text, s.n_links, s.n_best, s.count_sum))
    assert sorted(got) == sorted(want)


def test_alignment_of_nothing(docs, files):
    aligned = alignment.aligned_tokens(docs.limit(0), *files)
    assert aligned.count() == 0 and alignment.link_scores(aligned).count() == 0
    alone = alignment.aligned_tokens(docs.filter(F.col("text").isNull()), *files)
    assert [r.n_links for r in alignment.link_scores(alone).collect()] == [0]
