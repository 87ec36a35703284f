"""Quality of documents, from boosted trees over statistics of their text."""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from quotaflow.llm.boosted_trees import Trees, fit
from quotaflow.llm.texts import read_table, text_function

# Most labelled documents that a model is fitted on, in the order of a hash of their ids.
SAMPLE_ROWS = 20_000
# Documents with a lower score are rejected.
LEAST_SCORE = 0.3

PUNCTUATION = ".,;:?'\"-"
BYTE_CLASSES = [
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    PUNCTUATION.encode(),
    "".join(set(string.punctuation) - set(PUNCTUATION)).encode(),
    bytes(range(128, 256)),
]
IN_CLASS = np.array([[byte in members for members in BYTE_CLASSES] for byte in range(256)], np.float64)
SYMBOLS = np.flatnonzero(IN_CLASS[:, 4:6].any(axis=1))


def statistics(text: str) -> list[float]:
    """Numbers that tell running prose from junk; all finite, also for an empty text."""
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size = max(1, counts.sum())
    words, lines = text.split(), text.split("\n")
    times = Counter(words)
    seen = counts[counts > 0] / size
    n_words = max(1, len(words))
    return [
        np.log1p(size),
        np.log1p(len(words)),
        size / n_words,
        len(times) / n_words,
        max(times.values(), default=0) / n_words,
        len(set(lines)) / len(lines),
        len(lines) / n_words,
        counts[SYMBOLS].max() / n_words,
        -float(seen @ np.log2(seen)),
        sum(map(str.isupper, words)) / n_words,
        sum(map(str.isalpha, words)) / n_words,
        *(counts @ IN_CLASS / size),
    ]


N_STATISTICS = len(statistics(""))


def text_statistics(text: Column | str) -> Column:
    """Array of the statistics of each text; null counts as empty."""
    return text_function(lambda texts: [statistics(t) for t in texts.to_pylist()], ArrayType(DoubleType()))(text)


def bucket(doc_id: Column | str, buckets: int) -> Column:
    """Stable bucket of a document: CRC-32 of its id as text, modulo ``buckets``; 0 without an id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % buckets, F.lit(0))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit on the documents that ``labels`` (doc_id, quality) marks as good (1) or bad (0).

    Only a sample of at most ``sample_rows`` labelled ids, and one row of
    statistics for each of them, reaches the driver. Ids labelled both ways
    and labels other than 0 and 1 are left out. Of rows that share an id, the
    one with the least statistics counts.
    """
    marked = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
        .where("quality = most")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
        .select("doc_id", "quality")
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(marked), "doc_id")  # at most sample_rows small rows
        .select("doc_id", "quality", text_statistics("text").alias("numbers"))
        .groupBy("doc_id", "quality")
        .agg(F.min("numbers").alias("numbers"))
        .orderBy("doc_id")
        .collect()
    )
    numbers = np.array([r.numbers for r in rows], np.float64).reshape(-1, N_STATISTICS)
    return fit(numbers, np.array([r.quality for r in rows], np.float64))


def quality_score(text: Column | str, model: Trees) -> Column:
    """Probability from 0 to 1 that a text is good; null counts as empty."""

    def convert(texts: pa.Array) -> np.ndarray:
        return model.predict(np.array([statistics(t) for t in texts.to_pylist()], np.float64))

    return text_function(convert, DoubleType())(text)


def keep_good(docs: DataFrame, labels: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Rows of ``docs`` whose text scores at least ``least_score``, with their columns as they are."""
    model = fit_quality_model(docs, labels)
    kept = docs.select(F.struct(*docs.columns).alias("doc"), quality_score("text", model).alias("score"))
    return kept.where(F.col("score") >= least_score).select("doc.*")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its quality score and decision; a fifth of the ids is held out from the labels."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(bucket("doc_id", 5) != 0)
    score = quality_score("text", fit_quality_model(docs, labels))
    return docs.select("doc_id", (bucket("doc_id", 5) == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= LEAST_SCORE).cast("int")
    )
