"""Removing repeated lines, also those with one word changed, by deletion neighbourhoods.

Two lines are one word apart if taking one word out of one or both leaves the
same words in the same places.  So each line's variants with one word missing
are hashed, and lines that share a variant meet by an equi-join.  Everything is
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.session import new_workspace

#: Shorter lines are compared for equality only.
EDIT_WORDS = 5


#: What a line that shares a half with another text has to look for: a partner
#: of the same length, one word shorter or one word longer, and in which half.
CHANGED_LATE, CHANGED_EARLY, MISSING_LATE, MISSING_EARLY, ITSELF = 1, 2, 4, 8, 16


def _halves(words: Column, n: Column, edit_words: int) -> Column:
    """Hashes of both halves of a line, with what to look for where they are shared.

    If one word differs, one half is untouched.  For a pair of unequal lengths
    the halves are those of the shorter line, so each line has the halves for
    its own length and for one word less.  The two lowest bits of a hash tell
    which half it is and whether the line is the longer one.
    """
    halves = []
    for longer, m in ((False, n), (True, n - 1)):
        half = F.floor(m / 2).cast("int")
        for late, part in ((True, F.slice(words, F.lit(1), half)), (False, F.slice(words, n - (m - half) + 1, m - half))):
            halves.append(F.when(m >= edit_words, F.xxhash64(m, F.lit(late), part).bitwiseAND(F.lit(-4)).bitwiseOR(
                F.lit(2 * late + longer))))
    return F.array_compact(F.array(*halves))


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether two arrays of words are equal but for one word changed, added or missing."""
    long_, short = F.when(F.size(a) >= F.size(b), a).otherwise(b), F.when(F.size(a) >= F.size(b), b).otherwise(a)
    at = F.array_position(F.zip_with(long_, short, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    rest = lambda words, start: F.slice(words, start, F.size(a) + F.size(b))
    same_rest = rest(long_, at + 1) == F.when(F.size(a) == F.size(b), rest(short, at + 1)).otherwise(rest(short, at))
    return F.when(at == 0, True).otherwise((F.size(long_) - F.size(short) <= 1) & same_rest)


def _written(frame: DataFrame) -> DataFrame:
    """``frame``, written to the shared folder in columns, which take half the room of a checkpoint's rows."""
    folder = new_workspace(frame.sparkSession, "lines")
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def _of_kept(pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (first, other) whose other line stays.

    A line goes if the earlier line that it resembles stays, so counted from a
    line that resembles no earlier one every second line of a chain goes.  Each
    turn doubles the way that is looked back.
    """
    way = pairs.select("first", "other", F.col("other").alias("back"), F.lit(True).alias("odd")).checkpoint()
    while True:
        step = way.select(F.col("first").alias("back"), F.col("back").alias("further"), F.col("odd").alias("more"))
        longer = way.join(step, "back", "left").select(
            "first", "other", F.coalesce("further", "back").alias("back"),
            F.when(F.col("more"), ~F.col("odd")).otherwise(F.col("odd")).alias("odd"), F.col("further").isNotNull().alias("moved")).checkpoint()
        way = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            return way.filter("odd").select("first", "other")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   edit_words: int = EDIT_WORDS) -> DataFrame:
    """(id, row, line_no, first_id, first_line_no) for each line that repeats an earlier one.

    Lines are compared by their words, which stand between single spaces, and
    blanks around a line don't count; lines without words never repeat.  A
    line repeats an earlier one (by id, then line number, from 0) if it is
    equal or, where both have ``edit_words`` words or more, differs in one word
    that was changed, added or left out.  ``first_id`` and ``first_line_no``
    say where the earliest such line stands, which never repeats one itself: of
    a chain of small changes every second line stays.  Rows with a null id or
    text have no lines here.  ``row`` tells rows with equal ids and different
    texts apart; rows that are equal in both are one.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).filter(
        "id IS NOT NULL").withColumn("row", F.xxhash64("text"))
    words_of = lambda line: F.split(F.btrim(line, F.lit(" \t\r")), " ")
    at = ["id", "row", "line_no"]
    place = F.struct(*at)
    n = F.size("words")
    lines = _written(rows.select("id", "row", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .select(*at, words_of(F.col("line")).alias("words")).filter("words[0] != ''")
             .select(*at, F.xxhash64("words").alias("h"), F.xxhash64(F.lit(1), "words").alias("g"),
                     _halves(F.col("words"), n, edit_words).alias("halves")))
    # A text's halves come along with its first place, so that no line is shuffled again for them.
    texts = _written(lines.groupBy("h", "g").agg(F.min(F.struct(*at, "halves")).alias("one"), F.count("*").alias("copies"))
             .select("h", "g", F.struct(*[F.col(f"one.{name}") for name in at]).alias("first"), "one.halves", "copies"))

    # Only lines that share a half with another text can be one word apart.
    halves = (texts.select("first.*", F.explode("halves").alias("half"))
              .select(*at, F.col("half").bitwiseAND(F.lit(-4)).alias("part"), (F.col("half").bitwiseAND(F.lit(1)) > 0).alias("longer"),
                      (F.col("half").bitwiseAND(F.lit(2)) > 0).alias("late")))
    shared = (halves.groupBy("part").agg(F.count(F.when(~F.col("longer"), 1)).alias("own"),
                                         F.count(F.when(F.col("longer"), 1)).alias("longer_ones"))
              .filter("own > 1 OR own = 1 AND longer_ones > 0"))
    look = (F.when(F.col("longer"), F.when(F.col("late"), MISSING_LATE).otherwise(MISSING_EARLY))
            .otherwise(F.when(F.col("own") > 1, F.when(F.col("late"), CHANGED_LATE).otherwise(CHANGED_EARLY)).otherwise(0)
                       .bitwiseOR(F.when(F.col("longer_ones") > 0, ITSELF).otherwise(0))))
    maybe = (halves.join(shared, "part").withColumn("look", look).groupBy(*at)
             .agg(F.bit_or("look").alias("look")))
    wanted = maybe.groupBy("id", "row").agg(F.collect_list(F.struct("line_no", "look")).alias("wanted"))
    picked = F.transform(F.array(F.split("text", "\n")), lambda split: F.transform("wanted", lambda w: F.struct(
        w["line_no"].alias("line_no"), w["look"].alias("look"), words_of(F.get(split, w["line_no"])).alias("words"))))
    near = _written(rows.join(wanted, ["id", "row"]).select("id", "row", F.inline(picked[0])).dropDuplicates(at)
            .withColumn("n", n))

    # Hash each word with its place, and with the place before it for what
    # follows a missing word: combining them by exclusive or gives the hash of
    # any variant from sums up to its word.
    line = W.partitionBy(*at)
    upto = line.orderBy("pos").rowsBetween(W.unboundedPreceding, 0)
    hashed = (near.repartition(*at).select(*at, "n", "look", F.posexplode("words").alias("pos", "word"))
              .withColumn("here", F.xxhash64("word", "pos")).withColumn("moved", F.xxhash64("word", F.col("pos") - 1))
              .withColumn("whole", F.expr("bit_xor(here)").over(line))
              .withColumn("rest", F.expr("bit_xor(moved)").over(line).bitwiseXOR(F.expr("bit_xor(moved)").over(upto)))
              .withColumn("begin", F.expr("bit_xor(here)").over(upto).bitwiseXOR(F.col("here"))))
    changed = F.struct(F.xxhash64(F.lit("changed"), "n", "pos", F.col("whole").bitwiseXOR(F.col("here"))).alias("variant"),
                       F.lit(0).alias("side"))
    missing = F.struct(F.xxhash64(F.lit("missing"), F.col("n") - 1, F.col("begin").bitwiseXOR(F.col("rest"))).alias("variant"),
                       F.lit(1).alias("side"))
    itself = F.struct(F.xxhash64(F.lit("missing"), "n", "whole").alias("variant"), F.lit(2).alias("side"))
    looks = lambda what: F.col("look").bitwiseAND(F.lit(what)) > 0
    middle, middle_less = F.floor(F.col("n") / 2), F.floor((F.col("n") - 1) / 2)
    emitted = F.array(
        F.when(F.when(F.col("pos") >= middle, looks(CHANGED_LATE)).otherwise(looks(CHANGED_EARLY)), changed),
        F.when((F.col("pos") >= middle_less) & looks(MISSING_LATE) | (F.col("pos") <= middle_less) & looks(MISSING_EARLY), missing),
        F.when((F.col("pos") == 0) & looks(ITSELF), itself))
    variants = hashed.select(*at, F.inline(F.array_compact(emitted)))
    # Lines that share a changed word's place are all one word apart, so the
    # earliest stands for them all; a line with a word missing meets the line
    # that lacks it.
    earliest = (variants.groupBy("variant").agg(
        F.count("*").alias("n"), F.min(F.when(F.col("side") == 0, place)).alias("e0"),
        F.min(F.when(F.col("side") == 1, place)).alias("e1"), F.min(F.when(F.col("side") == 2, place)).alias("e2"))
        .filter("n > 1"))
    other = F.when(F.col("side") == 0, F.col("e0")).when(F.col("side") == 1, F.col("e2")).otherwise(F.col("e1"))
    pairs = (variants.join(earliest, "variant").withColumn("other", other).filter(F.col("other") < place)
             .groupBy(*at).agg(F.min("other").alias("other")))
    checked = (pairs.join(near.select(*at, "words"), at)
               .join(near.select(place.alias("other"), F.col("words").alias("other_words")), "other")
               .filter(_one_word_apart(F.col("words"), F.col("other_words")))
               .select(place.alias("first"), "other"))
    checked = _of_kept(checked)
    kept = (texts.drop("halves").join(checked, "first", "left").filter("copies > 1 OR other IS NOT NULL")
            .select("h", "g", F.coalesce("other", "first").alias("kept")))
    return (lines.select(*at, "h", "g").join(kept, ["h", "g"]).filter(place != F.col("kept"))
            .select(*at, F.col("kept.id").alias("first_id"), F.col("kept.line_no").alias("first_line_no")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        edit_words: int = EDIT_WORDS) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one.

    A text that loses all its lines with words leaves no row: everything in it
    stands in earlier rows.  Rows whose text has no words stay as they are.
    """
    gone = (repeated_lines(docs, id_col, text_col, edit_words).groupBy(F.col("id").alias("_id"), F.col("row").alias("_row"))
            .agg(F.collect_set("line_no").alias("_gone")))
    text = F.col(text_col)
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(F.col("_gone"), i)), "\n")
    cut = docs.join(gone, (F.col(id_col) == F.col("_id")) & (F.xxhash64(text.cast("string")) == F.col("_row")), "left").withColumn(
        text_col, F.when(F.col("_gone").isNull(), text).otherwise(left))
    return cut.filter(F.col("_gone").isNull() | F.col(text_col).rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)
