"""Jobs over a folder of tables: ``documents``, ``embeddings``, ``pages`` and ``benchmark``.

Each job is ``job(spark, folder) -> DataFrame`` and runs one operator of this
package over its whole table.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.llm import alignment, decontamination, language_id, lines, mixing, passages, simhash, text_model, tokens, url_rules, vectors, warc
from ledgerlake.session import new_workspace

#: Hosts with path beginnings that pages may or may not come from: (host, path, allowed).
PAGE_RULES = [("org", "/", True), ("example.org", "/es/", False), ("example.org", "/en/1", False),
              ("com", "/fr/", True), ("com", "/de/", False)]


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint over four-word shingles, and its group within four bits."""
    groups = simhash.simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle=4, max_bits=4)
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight 5, 2, 1 takes."""
    return mixing.mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document line that repeats an earlier line, at most one word changed, and where that stands."""
    return lines.repeated_lines(spark.read.parquet(f"{folder}/documents.parquet")).select(
        F.col("id").alias("doc_id"), "line_no", F.col("first_id").alias("first_doc_id"), "first_line_no")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat ten consecutive words of a benchmark item, and of which items."""
    found = decontamination.contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_language_model(docs.filter(~held_out))
    return language_id.predicted(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"),
        F.col("language.score").alias("score"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to a content-addressed WARC archive and read back from it."""
    archive = new_workspace(spark, "warc")
    warc.write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return warc.read_archive(spark, archive).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the rules for pages allow or block each page's address."""
    return url_rules.judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), PAGE_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's links to vectors with cosine 0.9 or more, and its group."""
    groups = vectors.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), least_cosine=0.9)
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                         (F.col("id") == F.col("component_id")).alias("kept"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that each document shares with other documents."""
    return passages.shared_passages(spark.read.parquet(f"{folder}/documents.parquet"), min_words=50).withColumnRenamed(
        "id", "doc_id")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each document's text under a model of six sevenths of the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scores = text_model.score_texts(docs, ~F.expr("crc32(string(doc_id)) % 7 = 2"))
    return scores.select(F.col("id").alias("doc_id"), F.expr("crc32(string(id)) % 7 = 2").alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


@F.arrow_udf(StringType())
def _ids_sha256(ids: pa.Array) -> pa.Array:
    """Digest of each row's ids as little-endian unsigned 32-bit integers."""
    values, at = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
    return pa.array([hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(at, at[1:])], pa.string())


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's token ids by a sentencepiece model, as a digest, and the digest of what they decode to.

    ``tokenizers`` is the folder of vocabulary files, by default that of TOKENIZER_DIR.
    """
    model = f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    ids = tokens.encoded(docs, model).drop("text")
    return tokens.decoded(ids, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), _ids_sha256("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a sentencepiece model match in each document.

    ``tokenizers`` is the folder of vocabulary files, by default that of TOKENIZER_DIR.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = alignment.aligned_tokens(spark.read.parquet(f"{folder}/documents.parquet"), f"{files}/byte_bpe_50k.json",
                                       f"{files}/piece_bpe_32k.model")
    text = alignment.groups_text("a", "b", "a_sizes", "b_sizes")
    size = lambda name: F.size(name).cast("long")
    rows = alignment.written_in_short_batches(aligned.select(
        "key", F.col("id").alias("doc_id"), size("a").alias("n_a"), size("b").alias("n_b"), size("a_sizes").alias("n_groups"),
        text.alias("text")).withColumn("groups_sha256", F.when(F.col("text") == "", "").otherwise(F.sha2("text", 256))).drop("text"))
    scores = alignment.link_scores(aligned)
    return rows.join(scores, "key", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")],
        "groups_sha256")
