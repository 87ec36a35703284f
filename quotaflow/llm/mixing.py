"""Mixing of sources to target weights, measured in words."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaflow.llm.texts import read_table
from quotaflow.session import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in their order, over and over.
WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
# The random keys are cut into 2**RANGE_BITS equal ranges, and more for over 4**RANGE_BITS documents.
RANGE_BITS = 12


def word_count(text: Column | str) -> Column:
    """Words of a text, split at white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def with_targets(totals: DataFrame, most_epochs: float) -> DataFrame:
    """``totals`` (source_size, weight) with ``target``: the sum of all sizes, shared out by weight.

    No target exceeds ``most_epochs`` times its source's size; what is cut off
    there goes to the others by weight. So there is one level such that every
    target is level * weight or, where that is too much, the source's limit.
    Each step fixes the sources at their limit and raises the level for the rest.
    """
    limit, share = F.col("source_size") * F.lit(float(most_epochs)), F.col("weight").cast("double")
    total = totals.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = limit <= share * level
        fixed, weight = totals.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, share))).first()
        higher = (total - (fixed or 0.0)) / weight if weight else level
        if higher <= level:
            return totals.withColumn("target", F.least(limit, share * level))
        level = higher


def mix_plan(docs: DataFrame, weights: Sequence[float], most_epochs: float, bits: int = RANGE_BITS) -> DataFrame:
    """Per source: its size, target, number of whole epochs, and where the last, partial one is cut.

    ``docs`` has (source, part, size), where ``part`` is the range of the row's
    random key. The cut falls into range ``cut``, after ``before`` words of
    earlier ranges, and leaves ``rest - before`` words to be taken from it.
    """
    sums = docs.groupBy("source", "part").agg(F.sum("size").alias("n")).checkpoint()
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row for each source
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    totals = sums.groupBy("source").agg(F.sum("n").alias("source_size")).withColumn("weight", weight).checkpoint()
    targets = with_targets(totals, most_epochs).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    targets = targets.withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    # At most 2**bits rows for each source.
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    running = sums.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    cuts = running.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    cuts = cuts.where("before < rest AND rest <= before + n").select("t.source", "part", "before")
    return (
        targets.alias("t")
        .join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
        .select(
            F.col("t.source").alias("of"),
            "source_size",
            "target",
            "epochs",
            F.coalesce("part", F.lit(-1)).alias("cut"),
            (F.col("rest") - F.coalesce("before", F.lit(0))).alias("left_over"),
        )
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = 42
) -> DataFrame:
    """Rows of ``docs`` as struct ``doc``, with size, source_size, target and ``taken`` words.

    Sources (by code point, null last) get ``weights`` in turn. A source's
    documents are ordered by a hash of their ids. As many whole epochs as fit the
    target take all of them; the last epoch takes documents in that order until the
    budget is used up, and of the last one only its leading words. Only the
    documents whose keys share the range of the cut are sorted, no more than about
    the root of all documents, so a source of any size is spread over all tasks. Texts that are null or empty have size 0
    and nothing to take.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    bits = max(RANGE_BITS, math.ceil(math.log2(max(1, docs.count())) / 2))
    part = F.shiftrightunsigned(key, 64 - bits).cast("int")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("key"), part.alias("part"))
    plan = broadcast_if_small(
        mix_plan(docs.select("source", part.alias("part"), word_count("text").alias("size")), weights, most_epochs, bits)
    )
    placed = rows.join(plan, F.col("doc.source").eqNullSafe(F.col("of")))
    whole = F.col("epochs") * F.col("size")
    columns = ["doc", "size", "source_size", "target"]

    outside = placed.where("part != cut").withColumn("size", word_count("doc.text"))
    outside = outside.select(
        *columns, (whole + F.when(F.col("part") < F.col("cut"), F.col("size")).otherwise(0)).cast("long").alias("taken")
    )
    before = Window.partitionBy("of").orderBy("key", "doc.doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.where("part = cut").withColumn("size", word_count("doc.text"))
    free = F.col("left_over") - F.coalesce(F.sum("size").over(before), F.lit(0))
    last = F.greatest(F.lit(0), F.least(free, F.col("size")))
    return outside.union(inside.select(*columns, (whole + last).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken, in the columns of ``docs``.

    Where the budget cuts a document, its last row has only the words that are
    taken; ``n_chars``, where ``docs`` has it, follows the text.
    """
    taken = mix_sources(docs, **options).where("taken > 0")
    copies = taken.select("doc", "size", F.explode(F.sequence(F.col("size"), F.col("taken") + F.col("size") - 1, F.col("size"))).alias("reach"), "taken")
    words = F.least("size", F.col("taken") - F.col("reach") + F.col("size"))
    leading = F.array_join(F.slice(F.regexp_extract_all("doc.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, words.cast("int")), "")
    text = F.when(words < F.col("size"), leading).otherwise(F.col("doc.text"))
    mixed = copies.select("doc", text.alias("text"))
    columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return mixed.select(*[columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes from it."""
    return mix_sources(read_table(spark, sf_dir, "documents")).select(
        "doc.doc_id", "size", "source_size", "target", "taken"
    )
