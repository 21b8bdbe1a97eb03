"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is laid out in blocks of equally many words.  Sources get their blocks
by highest quotients, shards of a source get whole numbers of them in
proportion to their size, and each shard takes its blocks from a seeded place
in its seeded order of documents.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.session import shared_root

#: Words in a block, the unit in which words are given out.
BLOCK_WORDS = 8
#: A source has a shard for about so many of its words.
SHARD_WORDS = 10_000
#: The sources and their targets are sent to every task up to this size.
BROADCAST_BYTES = 64 << 20


def word_count(text: Column) -> Column:
    """Words between spaces, tabs, line feeds and the like; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """Add ``target`` to (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  No source gets more than ``most_repeats`` times
    its size; what it would get beyond that is shared by weight among the
    others, until none is above.
    """
    everything = W.partitionBy()
    turn = F.pmod(F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weighed = (sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int") + 1))
               .withColumn("_most", F.col("source_size") * F.lit(float(most_repeats)))
               .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
               .withColumn("_level", F.col("_most") / F.col("_weight")))
    # Sources are full from the lowest level up.  One is full if all sources
    # together get no more than the total when the level is its own.
    upto = W.orderBy("_level").rangeBetween(W.unboundedPreceding, 0)
    full = F.col("_upto") + F.col("_level") * (F.sum("_weight").over(everything) - F.col("_weight_upto")) <= F.col("_total")
    filled = (weighed.withColumn("_upto", F.sum("_most").over(upto)).withColumn("_weight_upto", F.sum("_weight").over(upto))
              .withColumn("_full", full))
    rest = F.col("_total") - F.sum(F.when(F.col("_full"), F.col("_most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(everything)
    return (filled.withColumn("target", F.when(F.col("_full"), F.col("_most"))
                              .otherwise(rest * F.col("_weight") / open_weight))
            .select(*sources.columns, "target"))


def source_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add ``blocks``, each source's part of all blocks by highest quotients target / (2k + 1).

    A source's blocks differ from its target over ``block_words`` by little, so
    only quotients around that number are ranked; the sure ones are counted.
    """
    everything = W.partitionBy()
    asked = F.col("target") / block_words
    share = F.coalesce(F.try_divide(F.col("target"), F.sum("target").over(everything)), F.lit(0.0))
    counted = (targets.withColumn("_all", F.round(F.sum("target").over(everything) / block_words).cast("long"))
               .withColumn("_around", F.ceil(share * F.count("*").over(everything) * 1.5).cast("long") + 2)
               .withColumn("_near", F.round(asked).cast("long"))
               .withColumn("_sure", F.greatest(F.col("_near") - F.col("_around"), F.lit(0).cast("long")))
               .withColumn("_open", F.col("_all") - F.sum("_sure").over(everything)))
    ranked = (counted.select("source", "target", "_open",
                             F.explode(F.sequence(F.col("_sure"), F.col("_near") + F.col("_around"))).alias("_k"))
              .withColumn("_rank", F.row_number().over(W.orderBy(
                  F.desc(F.col("target") / (2 * F.col("_k") + 1)), F.col("source").asc_nulls_last(), "_k"))))
    won = ranked.filter("_rank <= _open AND target > 0").groupBy("source").agg(F.count("*").alias("_won"))
    return (counted.join(won.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("blocks", F.col("_sure") + F.coalesce("_won", F.lit(0)))
            .select(*targets.columns, "blocks"))


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, *more: Column) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                       word_count(F.col(text_col)).alias("size"), *more)


def _shares(sizes: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float, block_words: int) -> DataFrame:
    """(source, source_size, target, blocks) of the sources in (source, size)."""
    return source_blocks(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share,
                                        most_repeats), block_words)


def _dealt(sizes: DataFrame, sources: DataFrame, most_repeats: float, block_words: int, shard_words: int, seed: int,
           *ties: str) -> DataFrame:
    """Add each row's ``taken`` words and where they lie: ``uses``, an array of (first, words).

    ``sizes`` has id, source and size; ``ties`` are columns that order rows with equal ids.
    """
    dealt = (sizes.join(sources.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed), "id"),
                                          F.ceil(F.col("source_size") / shard_words).cast("long") + 1)))
    shard = W.partitionBy("source", "_shard")
    before = shard.orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id", "size", *ties).rowsBetween(W.unboundedPreceding, -1)
    length, at, size = F.col("_length"), F.col("_at"), F.col("size")
    # A shard's documents stand in a ring; its words are taken from a seeded
    # place on, once around or more if it has to give more than it has.
    laid = (dealt.withColumn("_length", F.sum("size").over(shard))
            .withColumn("_at", F.coalesce(F.sum("size").over(before), F.lit(0).cast("long")))
            .withColumn("_quota", F.least(
                F.round(F.col("blocks") * F.try_divide(length, F.col("source_size"))) * block_words,
                F.floor(length * F.lit(float(most_repeats)))).cast("long"))
            .withColumn("_begin", F.coalesce(F.try_mod(F.pmod(F.xxhash64(F.lit(seed + 2), "source", "_shard"),
                                                              F.lit(1 << 40)) * block_words, length), F.lit(0)))
            .withColumn("_rounds", F.coalesce(F.floor(F.try_divide(F.col("_quota"), length)), F.lit(0)).cast("long"))
            .withColumn("_end", F.col("_begin") + F.coalesce(F.try_mod("_quota", length), F.lit(0))))
    overlap = lambda a, z: F.greatest(F.lit(0).cast("long"), F.least(at + size, z) - F.greatest(at, a))
    ranges = [(F.col("_begin"), F.least(F.col("_end"), length)), (F.lit(0).cast("long"), F.col("_end") - length)]
    use = lambda first, words: F.struct(first.cast("long").alias("first"), words.cast("long").alias("words"))
    uses = F.concat(F.array_repeat(use(F.lit(0), size), F.col("_rounds").cast("int")),
                    F.array(*[use(F.greatest(F.lit(0), a - at), overlap(a, z)) for a, z in ranges]))
    taken = F.col("_rounds") * size + overlap(*ranges[0]) + overlap(*ranges[1])
    return laid.withColumn("taken", taken.cast("long")).withColumn("uses", F.filter(uses, lambda u: u["words"] > 0))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_repeats: float = 2.0,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 17) -> DataFrame:
    """(id, source, size, source_size, target, taken) for every row.

    ``taken`` is how many of the row's words the mix takes, repeats counted,
    never more than ``most_repeats`` times its size.  The same rows and seed
    give the same mix.  A null text has no words; an empty table gives none.
    """
    shared_root(docs.sparkSession)
    sizes = _sized(docs, id_col, text_col, source_col).checkpoint()
    sources = _shares(sizes, weights, share, most_repeats, block_words)
    return _dealt(sizes, sources, most_repeats, block_words, shard_words, seed).select(
        "id", "source", "size", "source_size", "target", "taken")


def words_from(text: Column, first: Column, words: Column) -> Column:
    """``words`` words of a text from the one numbered ``first`` (from 0) on, with what stands between them."""
    spaces = F.lit(" \t\n\x0b\f\r")
    split = F.split(F.btrim(text, spaces), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    return F.btrim(F.array_join(F.slice(split, first.cast("int") + 1, words.cast("int")), ""), spaces)


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_repeats: float = 2.0,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 17) -> DataFrame:
    """The mix itself: a row of ``docs`` for each time the mix uses it, with the words that it uses as text.

    The words are those that ``mix_sources`` counts.  A row used whole keeps its
    text as it is, one used in part keeps the words of that part, and one that
    the mix doesn't use, such as one without words, leaves no row.  All other
    columns stay as they are, whatever their names.
    """
    shared_root(docs.sparkSession)
    sizes = _sized(docs, id_col, text_col, source_col, F.xxhash64(text_col).alias("tie"), F.struct("*").alias("row"))
    sources = _shares(sizes, weights, share, most_repeats, block_words).checkpoint()
    # A join by source would put all texts of a large one into one place.
    held = sources.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 64)).first()[0] or 0
    dealt = _dealt(sizes, F.broadcast(sources) if held <= BROADCAST_BYTES else sources, most_repeats, block_words,
                   shard_words, seed, "tie")
    used = dealt.select("row", "size", F.explode("uses").alias("use"))
    text, use = F.col("row")[text_col], F.col("use")
    part = F.when(use["words"] == F.col("size"), text).otherwise(words_from(text, use["first"], use["words"]))
    return used.select(*[(part if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
