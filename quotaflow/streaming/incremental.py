"""Stage landed files incrementally with Structured Streaming.

A file stream over a landing folder delivers landed rows in micro-batches.
Each batch is handled by ``foreachBatch``:

1. The first landing of every file in the batch is found; files already
   recorded by earlier batches keep their recorded first landing, so later
   restatements of a path are ignored (a month refresh handles them).
2. The rows of that landing are typed by the feed's transform, which keeps the
   columns identifying a row.
3. For files whose first landing was already recorded by an earlier batch
   (a landing split across batches), rows already staged are dropped by an
   anti join on those columns; other files need no lookup.
4. Staged rows and the file register are written into the batch's own
   ``batch_id`` partition with dynamic partition overwrite, so a replayed
   batch replaces its earlier attempt instead of adding to it.

Progress lives in the stream checkpoint, so a stopped job resumes where it
stopped, and the result does not depend on how landings are batched.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from quotaflow.session import broadcast_if_small

ROWS = "rows"
FILES = "files"
FILE_REGISTER = StructType([StructField("source_file", StringType()), StructField("landed_at", TimestampType())])


@dataclass(frozen=True)
class StreamSpec:
    """What to stage from one landed feed.

    ``transform`` types the rows of the chosen landings and must keep the
    ``row_key`` columns. With ``first_landing`` false (feeds without landing
    times) every row of a file is taken once, whichever batch brings it: a later
    batch that repeats all rows staged so far is the file landing again, so only what
    is new in it counts; any other is the rest of the file, with copies in it kept.
    """

    schema: StructType
    transform: Callable[[DataFrame], DataFrame]
    row_key: tuple[str, ...]
    first_landing: bool = True


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _earlier(spark: SparkSession, path: str, batch_id: int, schema: StructType) -> DataFrame | None:
    """What earlier batches wrote. The schema is declared, as batches without rows leave no files."""
    if not _exists(spark, path):
        return None
    return spark.read.schema(_with_batch(schema)).parquet(path).filter(F.col("batch_id") < batch_id)


def _with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch_id", LongType())])


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def process_batch(batch: DataFrame, batch_id: int, spec: StreamSpec, out_dir: str) -> None:
    """Stage one micro-batch (idempotent per ``batch_id``)."""
    spark = batch.sparkSession
    rows_path, files_path = f"{out_dir}/{ROWS}", f"{out_dir}/{FILES}"
    chosen = batch
    if spec.first_landing:
        firsts = batch.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
        known = _earlier(spark, files_path, batch_id, FILE_REGISTER)
        if known is not None:
            recorded = known.select("source_file", F.col("landed_at").alias("_seen"))
            firsts = firsts.join(recorded, "source_file", "left")
        else:
            firsts = firsts.withColumn("_seen", F.lit(None).cast("timestamp"))
        firsts = broadcast_if_small(firsts)
        pick = firsts.select("source_file", F.coalesce("_seen", "landed_at").alias("landed_at"))
        chosen = batch.join(pick, ["source_file", "landed_at"], "left_semi")
    else:
        firsts = batch.select("source_file", F.lit(None).cast("timestamp").alias("landed_at")).distinct()
        known = _earlier(spark, files_path, batch_id, FILE_REGISTER)
        seen = F.lit(True).alias("_seen")
        if known is not None:
            firsts = firsts.join(known.select("source_file", seen), "source_file", "left")
        else:
            firsts = firsts.withColumn("_seen", F.lit(None).cast("boolean"))
        firsts = broadcast_if_small(firsts)
    new_files = firsts.filter(F.col("_seen").isNull()).select("source_file", "landed_at")
    typed = spec.transform(chosen)
    # Only a file split across batches can have rows staged already; the (small,
    # collected) file table says which files those are, so the common case reads
    # no earlier staged rows at all.
    continued = [r["source_file"] for r in firsts.filter(F.col("_seen").isNotNull()).select("source_file").collect()]
    staged = _earlier(spark, rows_path, batch_id, typed.schema) if continued else None
    if staged is not None:
        prior_keys = staged.filter(F.col("source_file").isin(continued)).select(*spec.row_key)
        if not spec.first_landing:
            again = prior_keys.distinct().join(typed.select(*spec.row_key, F.lit(1).alias("_again")).distinct(), list(spec.row_key), "left")
            whole = again.groupBy("source_file").agg(F.count("_again").alias("n"), F.count("*").alias("all")).where("n = all")
            prior_keys = prior_keys.join(whole, "source_file", "left_semi")
        typed = typed.join(prior_keys, list(spec.row_key), "left_anti").select(*typed.columns)
    _write_batch(typed, rows_path, batch_id)
    _write_batch(new_files, files_path, batch_id)


def run_stream(
    spark: SparkSession,
    landing_dir: str,
    file_pattern: str,
    spec: StreamSpec,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every landed file not yet processed, then stop.

    ``out_dir`` holds the staged rows, the file register and the stream
    checkpoint; running again later picks up only newly landed files.
    """
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The pattern is part of the path, so it also matches folders of part files.
    stream = reader.parquet(f"{landing_dir.rstrip('/')}/{file_pattern}")
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, spec, out_dir))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def staged_rows(spark: SparkSession, out_dir: str, spec: StreamSpec | None = None) -> DataFrame:
    """All rows staged so far, without the batch bookkeeping column.

    With ``spec`` the columns are known, so there may be no rows yet.
    """
    if spec is None:
        return spark.read.parquet(f"{out_dir}/{ROWS}").drop("batch_id")
    schema = spec.transform(spark.createDataFrame([], spec.schema)).schema
    if not _exists(spark, f"{out_dir}/{ROWS}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(_with_batch(schema)).parquet(f"{out_dir}/{ROWS}").drop("batch_id")
