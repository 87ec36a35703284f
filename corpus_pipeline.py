"""Prepares a corpus for training, from raw documents to token ids.

Low-quality documents and near duplicates go, secrets are blacked out, the
sources are mixed to their target weights, and the result is tokenized. Each
stage takes the documents that the one before it has kept and returns them in
the same columns; the last one adds the token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.mixing import mixed_documents
from quotaflow.llm.quality import bucket, keep_good
from quotaflow.llm.secret_scan import redacted_text
from quotaflow.llm.sentencepiece_ids import encode_documents, model_file
from quotaflow.llm.simhash import drop_near_duplicates
from quotaflow.llm.texts import read_table
from quotaflow.session import shared_root


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from four fifths of the labels."""
    labels = read_table(spark, sf_dir, "labels").where(bucket("doc_id", 5) != 0)
    return keep_good(docs, labels)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret replaced by its kind; ``n_chars`` follows the text."""
    clean = docs.withColumn("text", redacted_text("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixed_documents(docs)


def sentencepiece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their packed token ids and the text that these decode to."""
    return encode_documents(docs, model_file()).withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", quality_classifier),
    ("SimHash near-dedup", simhash_near_dedup),
    ("secret scan", secret_scan),
    ("source mixing", source_mixing),
    ("SentencePiece encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``; each result is written to the shared folder and read back.

    Once a stage is written, the result that it has read is deleted, so only the last one stays.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            read = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{number - 1}")
            read.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(read, True)
    return docs
