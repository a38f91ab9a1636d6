"""Mixing the documents of several sources to target weights.

Targets are shares of all words, limited to a number of repeats of each source. A
document first gets the whole copies that its source's target surely needs. One more
copy goes to a Pareto sample: documents are ranked by the odds of a random number
over the odds of being included, and taken from the front until the source has its
words. The cut is found by counting words per range of ranks, narrowing the range
twice, so that no task ranks a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import kept

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 1024


def _size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], repeats: int) -> DataFrame:
    """Target words of each source, given ``source`` and ``source_size``.

    ``weights`` go to the sources in code-point order, null last, and repeat. A source
    stops at ``repeats`` times its size; the others share the excess by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1))
    limits = sizes.withColumn("weight", weight.cast("double")).withColumn("most", F.lit(float(repeats)) * F.col("source_size"))
    # With the sources that fill up first in front, the common level is the highest one found.
    fullest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    rest = F.sum("source_size").over(every) - F.sum("most").over(fullest) + F.col("most")
    level = rest / (F.sum("weight").over(every) - F.sum("weight").over(fullest) + F.col("weight"))
    return limits.withColumn("level", level).select(
        "source", "source_size", F.least("most", F.max("level").over(every) * F.col("weight")).alias("target")
    )


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3, seed: int = 17) -> DataFrame:
    """How many copies of each document a mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; size is the number of words
    (0 for null). Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``copies`` and ``taken`` (``size`` times ``copies``). A source's taken words differ
    from its target by half of one document at most. Documents without words are never
    needed and get the whole copies only. Repeated rows count as documents of their own.
    The same rows and ``seed`` give the same mix.
    """
    sized = kept(docs.select("doc_id", "source", _size(F.col("text")).alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = kept(
        targets.withColumn("whole", F.floor(share)).withColumn("chance", share - F.col("whole"))
        .withColumn("need", F.col("chance") * F.col("source_size"))
    ).withColumnRenamed("source", "of")
    random = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = random / (1 - random) / (F.col("chance") / (1 - F.col("chance")))
    place = F.floor(odds / (1 + odds) * RANGES * RANGES).cast("long")
    ranked = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("odds", F.when(F.col("chance") > 0, odds))
        .withColumn("place", F.when(F.col("chance") > 0, F.least(place, F.lit(RANGES * RANGES - 1))))
    )

    cuts = targets.where("chance > 0").select("of", "need", F.lit(0).cast("long").alias("start"))
    for width in (RANGES, 1):
        # The range of places, of this width, in which each source reaches the words it needs.
        words = ranked.where("chance > 0").groupBy(F.col("source"), F.floor(F.col("place") / width).alias("range")).agg(F.sum("size").alias("words"))
        inside = words.join(cuts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") * width >= F.col("start")) & (F.col("range") * width < F.col("start") + width * RANGES))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("range"))
        cuts = kept(
            inside.withColumn("before", upto - F.col("words")).where("before < need and before + words >= need")
            .select("of", (F.col("need") - F.col("before")).alias("need"), (F.col("range") * width).alias("start"))
        )
    cut = cuts.select(F.col("of").alias("cut_of"), F.col("need").alias("cut_need"), "start")
    placed = ranked.join(cut, F.col("source").eqNullSafe(F.col("cut_of")), "left")
    before = F.sum("size").over(Window.partitionBy("source").orderBy("odds", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1))
    columns = ["doc_id", "source", "size", "source_size", "target", "whole", "extra"]
    last = placed.where("place = start").withColumn("extra", F.coalesce(before, F.lit(0)) + F.col("size") / 2 < F.col("cut_need"))
    others = placed.where("place is null or start is null or place <> start").withColumn(
        "extra", F.coalesce(F.col("place") < F.col("start"), F.lit(False))
    )
    return (
        others.select(*columns).unionByName(last.select(*columns))
        .withColumn("copies", F.col("whole") + F.col("extra").cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; rows without words go.

    Rows with a null ``doc_id`` are told apart by source and size; of those that agree in
    both, as many are taken, and as often, as the mix says.
    """
    taken = mix(docs)
    copies = taken.where("taken > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    known = docs.join(copies, "doc_id").select(*docs.columns, "_copies")
    alike = Window.partitionBy("_source", "_size")
    nameless = docs.where("doc_id is null").withColumn("_source", F.col("source")).withColumn("_size", _size(F.col("text")))
    nameless = nameless.withColumn("_place", F.row_number().over(alike.orderBy(F.xxhash64("text"))))
    own = taken.where("doc_id is null").select(F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("copies").alias("_copies"))
    own = own.withColumn("_place", F.row_number().over(alike.orderBy(F.desc("_copies")))).where("_size > 0 and _copies > 0")
    own = own.select(F.col("_source").alias("_of"), "_size", "_place", "_copies")
    found = nameless.join(own, ["_size", "_place"]).where(F.col("_source").eqNullSafe(F.col("_of"))).select(*docs.columns, "_copies")
    repeated = known.unionByName(found).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies").cast("long"))))
    return repeated.select(*docs.columns)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of every row of ``documents`` in a mix of all its sources."""
    return mix(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
