"""Removing lines that an earlier document already has, up to one edited word.

Two lines match when they are equal, or when both have enough words and one turns into
the other by replacing, adding or removing a word. Such lines share a variant: one leaves
out the edited word, the other leaves it out too or never had it. All variants become
hashed keys, equal keys are joined, and the edit distance is verified. In a group with one
key only the earliest lines count, so no group is compared pair by pair.

An edit leaves one half of a line as it was. Lines that share no half with another line
therefore have no match and emit no variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import kept

LEAST_WORDS = 8


def _words(line: Column) -> Column:
    # Splitting at one character needs no pattern search; few lines have other white space.
    other = line.contains("\t") | line.contains("\x0b") | line.contains("\x0c") | line.contains("\r")
    return F.array_remove(F.when(other, F.split(line, r"[\x20\x09-\x0D]+")).otherwise(F.split(line, " ")), "")


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that has words, as ``at`` (document and line number, from 0) and ``words``."""
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    worded = lines.where(F.col("content").rlike(r"[^\x20\x09-\x0D]"))
    return worded.select(F.struct("doc_id", "line").alias("at"), _words(F.col("content")).alias("words"))


def _halves(words: Column) -> Column:
    """Keys of which two lines within one edit share one: a front or back half for each length the shorter may have."""
    size = F.size(words)
    keys = []
    for shorter in (size, size - 1):
        front = F.floor(shorter / 2).cast("int")
        keys.append(F.xxhash64(F.lit("front"), shorter, F.slice(words, F.lit(1), front)))
        keys.append(F.xxhash64(F.lit("back"), shorter, F.slice(words, size - (shorter - front) + 1, shorter - front)))
    return F.array(*keys)


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Lines of ``docs`` (``doc_id``, ``text``) that match an earlier line.

    Earlier means a smaller ``doc_id``, then a smaller line number. Lines under
    ``least_words`` words match only if their words are equal; those without words never
    do. Returns ``doc_id``, ``line``, ``keep_doc_id`` and ``keep_line`` (the earliest line
    found to match) and ``edits`` (0 or 1). Null texts and rows with a null ``doc_id`` have
    no lines; repeated rows count once.
    """
    lines = _lines(docs)
    # 128 bits stand for the words of a line.
    exact = [F.xxhash64("words").alias("a"), F.xxhash64(F.lit(1), "words").alias("b")]
    every = lines.select("at", *exact)
    different = kept(
        lines.select("at", *exact, F.when(F.size("words") >= least_words, _halves(F.col("words"))).alias("halves"))
        .groupBy("a", "b").agg(F.min("at").alias("first"), F.min("halves").alias("halves"))
    )
    half = different.where("halves is not null").select("first", F.explode("halves").alias("half"))
    shared = half.groupBy("half").agg(F.min("first").alias("x"), F.max("first").alias("y")).where("x <> y").select("half")
    close = half.join(shared, "half").select("first").distinct()

    # Only the lines in question are fetched again, document by document.
    wanted = close.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_set("first.line").alias("wanted"))
    fetched = docs.select("doc_id", "text").join(wanted, "doc_id").dropDuplicates(["doc_id"]).select(
        "doc_id", F.explode(F.transform("wanted", lambda line: F.struct(line.alias("line"), F.element_at(F.split("text", "\n"), line + 1).alias("content")))).alias("l")
    )
    texts = kept(fetched.select(F.struct("doc_id", "l.line").alias("at"), _words(F.col("l.content")).alias("words")))

    # Leaving out a word: order-dependent hashes of the words before and after it, which windows add up.
    word = texts.select("at", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    before = Window.partitionBy("at").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("at").orderBy("place").rowsBetween(1, Window.unboundedFollowing)
    own, moved = F.xxhash64("word", "place"), F.xxhash64("word", F.col("place") - 1)
    hashed = word.withColumns({"own": own, "moved": moved})
    zero = F.lit(0).cast("long")
    one_less = hashed.select(
        "at", (F.col("size") - 1).alias("size"), "place",
        F.coalesce(F.bit_xor("own").over(before), zero).bitwiseXOR(F.coalesce(F.bit_xor("moved").over(after), zero)).alias("key"),
    )
    whole = hashed.groupBy("at", "size").agg(F.bit_xor("own").alias("key")).select("at", "size", F.lit(-1).alias("place"), "key")
    variants = kept(one_less.unionByName(whole))
    # The same place left out: one word differs. The whole line against one with a word left out: one more word.
    groups = variants.groupBy("key", "size", "place").agg(F.min("at").alias("first"))
    fewer = groups.where("place >= 0").groupBy("key", "size").agg(F.min("first").alias("first"))
    replaced = variants.where("place >= 0").join(groups, ["key", "size", "place"])
    added = variants.where("place >= 0").join(groups.where("place < 0").drop("place"), ["key", "size"])
    removed = variants.where("place < 0").join(fewer, ["key", "size"])
    pairs = replaced.select("at", "first").union(added.select("at", "first")).union(removed.select("at", "first")).where("first < at").distinct()

    left, right = F.col("words"), F.col("other")
    shorter = F.least(F.size(left), F.size(right))
    same = lambda x, y: F.coalesce(F.array_position(F.zip_with(F.slice(x, F.lit(1), shorter), F.slice(y, F.lit(1), shorter), lambda p, q: p == q), False), zero)
    front = F.when(same(left, right) == 0, shorter).otherwise(same(left, right) - 1)
    back = F.when(same(F.reverse(left), F.reverse(right)) == 0, shorter).otherwise(same(F.reverse(left), F.reverse(right)) - 1)
    verified = (
        pairs.join(texts, "at").join(texts.select(F.col("at").alias("first"), F.col("words").alias("other")), "first")
        .where((front + back >= F.greatest(F.size(left), F.size(right)) - 1) & (F.abs(F.size(left) - F.size(right)) <= 1))
        .groupBy("at").agg(F.min("first").alias("near"))
    )
    keeps = different.select("a", "b", "first").join(verified.withColumnRenamed("at", "first"), "first", "left")
    keep = F.coalesce("near", "first")
    return (
        every.join(keeps, ["a", "b"]).where(keep < F.col("at")).distinct()
        .select("at.doc_id", "at.line", keep["doc_id"].alias("keep_doc_id"), keep["line"].alias("keep_line"), F.when(F.col("near").isNull(), 0).otherwise(1).alias("edits"))
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` left without the lines that match an earlier one."""
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line").alias("_gone"))
    left = F.filter(F.split("text", "\n"), lambda content, at: ~F.array_contains("_gone", at))
    return docs.join(gone, "doc_id", "left").withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))).select(*docs.columns)


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All repeated lines of ``documents`` and the lines they repeat."""
    return repeated_lines(read_table(spark, data_dir, "documents"))
