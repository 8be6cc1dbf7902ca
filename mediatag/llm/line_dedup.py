"""Removal of repeated lines, and of lines one word away from an earlier one.

Two lines within one edit (a word put in, left out or replaced) share a
variant: what is left of them without the word concerned. All variants of a
line, one for each of its words, are hashed as keys; lines with equal keys are
matched, the edit distance of each match is verified on the words, and the
earliest line stays. A line goes only where one that stays is near it.

A line has as many variants as words, so only lines that can have a partner
emit them: one edit leaves the first or the last part of a line as it was, and
a line whose two parts nobody else has needs no variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shorter lines are compared as they are: one word is more than a fifth of them.
MIN_EDIT_WORDS = 5
STEP = 4


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents told apart by id and text, so that repeated rows fare alike."""
    text = F.col("text").cast("string")
    return docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))


def _lines(texts: DataFrame, *more: str) -> DataFrame:
    """Every line that holds a word, with its place and a 128-bit key of its text."""
    lines = texts.select("doc_id", "text_hash", *more,
                         F.posexplode(F.split("text", "\n")).alias("line_no", "raw"))
    line = F.btrim("raw", F.lit(" \t\r\x0b\f"))
    return lines.select(
        F.struct("doc_id", "text_hash", "line_no").alias("place"), *more, line.alias("line"),
        F.xxhash64(line).alias("k1"), F.xxhash64(F.lit(1), line).alias("k2")).where("line <> ''")


def _part_length(size: Column) -> Column:
    """Words in the first and in the last part of a line: about half, growing in steps."""
    return F.greatest(F.floor(size / (2 * STEP)).cast("int") * STEP, F.lit(STEP // 2))


def _parts(line: Column) -> Column:
    """Keys of the first (even places) and last words (odd places) of a line.

    Lines of n and n + 1 words must agree on the length of a part, so a line at
    a step has the keys of both lengths.
    """
    size = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1

    def keys(length: Column) -> Column:
        return F.array(*(F.xxhash64(F.lit(side), length, F.call_function(
            "substring_index", line, F.lit(" "), length * side)) for side in (1, -1)))

    here, shorter = _part_length(size), _part_length(size - 1)
    return F.when(size < MIN_EDIT_WORDS, F.array().cast("array<long>")).when(
        here == shorter, keys(here)).otherwise(F.concat(keys(here), keys(shorter)))


def _chain(words: Column) -> Column:
    """Hashes of the first 0, 1, 2... words."""
    start = F.struct(F.lit(0).cast("long").alias("last"),
                     F.array().cast("array<long>").alias("all"))
    return F.aggregate(words, start, lambda so_far, word: F.struct(
        F.xxhash64(so_far["last"], word).alias("last"),
        F.array_append(so_far["all"], so_far["last"]).alias("all")),
        lambda end: F.array_append(end["all"], end["last"]))


def _variants(lines: DataFrame) -> DataFrame:
    """A key for each word left out of a line, and one for the line with a gap at each place.

    Lines of equal length that differ in word i agree without it; a line with
    one word more agrees, without that word, with the shorter line as it is.
    Places inside a part that the line shares are left out, unless it shares
    both parts.
    """
    size = F.size("words")
    part = _part_length(size - 1)
    low = F.when(F.array_contains("sides", 1), 0).otherwise(part)
    high = F.when(F.array_contains("sides", 0), size).otherwise(size - part)
    chained = lines.select("k1", size.alias("size"), low.alias("low"), high.alias("high"),
                           _chain(F.col("words")).alias("before"),
                           _chain(F.reverse("words")).alias("after"))

    def keys(left: Column, last: Column) -> Column:
        return F.transform(F.sequence("low", last), lambda i: F.xxhash64(
            left, i, F.get("before", i), F.get("after", left - i)))

    size, high = F.col("size"), F.col("high")
    return chained.select("k1", F.explode(F.concat(
        keys(size - 1, F.least(high, size - 1)), keys(size, high))).alias("variant"))


def _within_one_edit(a: Column, b: Column) -> Column:
    """Whether two word lists are at most one edit apart."""
    longer, shorter = F.greatest(F.size(a), F.size(b)), F.least(F.size(a), F.size(b))

    def same(x: Column, y: Column) -> Column:
        """Number of leading words that agree."""
        unlike = F.array_position(F.zip_with(F.slice(x, 1, shorter), F.slice(y, 1, shorter),
                                             lambda p, q: p == q), False)
        return F.when(unlike == 0, shorter).otherwise(unlike - 1)

    return (longer - shorter <= 1) & (
        same(a, b) + same(F.reverse(a), F.reverse(b)) >= longer - 1)


def _edited(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """``k1, k2`` of the lines one edit away from an earlier line that stays."""
    parts = distinct.select("k1", "first", F.posexplode("parts").alias("at", "part"))
    shared = (parts.groupBy("part").agg(F.min("k1").alias("low"), F.max("k1").alias("high"))
              .where("low <> high").select("part"))
    wanted = parts.join(shared, "part", "left_semi").groupBy(
        F.col("first.doc_id").alias("wanted_id"), F.col("first.text_hash").alias("wanted_hash")
    ).agg(F.collect_set(F.struct("first.line_no", (F.col("at") % 2).alias("side"))).alias("wanted"))
    found = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id"))
                       & (F.col("text_hash") == F.col("wanted_hash")))
    sides = F.transform(F.filter("wanted", lambda w: w["line_no"] == F.col("place.line_no")),
                        lambda w: w["side"])
    near = (_lines(found, "wanted").withColumn("sides", sides).where(F.size("sides") > 0)
            .select("place", "k1", "k2", "sides", F.split("line", " ").alias("words"))
            .dropDuplicates(["k1", "k2"]).checkpoint())
    variants = _variants(near)
    common = (variants.groupBy("variant").agg(F.min("k1").alias("low"), F.max("k1").alias("high"))
              .where("low <> high").select("variant"))
    members = variants.join(common, "variant", "left_semi").join(near, "k1").select(
        "variant", "k1", "k2", "place", "words").checkpoint()
    return _covered(members)


def _covered(members: DataFrame) -> DataFrame:
    """``k1, k2`` of the lines within one edit of an earlier line that stays.

    A line that goes covers none after it, so each round decides what it can:
    the first line left under all of its variants stays, and those near it go.
    """
    left, gone = members, None
    while True:
        first = left.groupBy("variant").agg(F.min("place").alias("first"))
        headed = left.join(first, "variant")
        stay = headed.groupBy("place").agg(F.bool_and(F.col("place") == F.col("first")).alias("stays")).where(
            "stays").select(F.col("place").alias("first"))
        heads = left.select(F.col("place").alias("first"), F.col("words").alias("first_words")).distinct()
        near = (headed.where("first < place").join(stay, "first").join(heads, "first")
                .where(_within_one_edit(F.col("words"), F.col("first_words"))).select("place", "k1", "k2").distinct())
        near = near.checkpoint()
        gone = near if gone is None else gone.union(near)
        decided = near.select("place").union(stay.select("first")).distinct()
        left = left.join(decided, "place", "left_anti").checkpoint()
        if left.isEmpty():
            return gone.select("k1", "k2")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, line_nos``: the lines (from 0) that each document repeats.

    A line repeats another if it stands later (by ``doc_id``, then line) and has
    the same text apart from white space around it, or, from ``MIN_EDIT_WORDS``
    words on, lies within one edit of it and the other stays. Blank lines never repeat anything.
    Only documents that repeat a line have a row. ``text_hash`` is the XXH64 of
    the text; rows equal in id and text count as one document, and a NULL id
    comes first.
    """
    texts = _keyed(docs)
    distinct = (_lines(texts).withColumn("parts", _parts(F.col("line")))
                .groupBy("k1", "k2").agg(F.min("place").alias("first"), F.max("place").alias("last"),
                                         F.first("parts").alias("parts"))).checkpoint()
    edited = _edited(texts, distinct.select("k1", "first", "parts")).withColumn("edited", F.lit(True))
    gone = (distinct.where("first < last").select("k1", "k2", "first")
            .join(edited, ["k1", "k2"], "full")
            .select("k1", "k2", F.when(F.col("edited").isNull(), F.col("first")).alias("stays")))
    places = _lines(texts).select("place", "k1", "k2").join(gone, ["k1", "k2"])
    return (places.where("stays is null or place <> stays")
            .groupBy("place.doc_id", "place.text_hash")
            .agg(F.collect_set("place.line_no").alias("line_nos")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without its repeated lines: same rows and columns, shorter ``text``.

    A document that only repeats others keeps its row with an empty text; NULL
    and empty texts stay as they are.
    """
    repeated = repeated_lines(docs).toDF("repeat_id", "repeat_hash", "line_nos")
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col("row.text").cast("string")
    lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("line_nos"))
    shorter = F.array_join(F.transform(left, lambda at: F.get(lines, at)), "\n")
    joined = rows.join(repeated, F.col("row.doc_id").eqNullSafe(F.col("repeat_id"))
                       & (F.xxhash64(text) == F.col("repeat_hash")), "left")
    new_text = F.when(F.col("line_nos").isNull(), text).otherwise(shorter)
    return joined.select(*(new_text.alias(name) if name == "text" else F.col(f"row.`{name}`")
                           for name in docs.columns))
