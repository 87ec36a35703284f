"""Totals of each day that close a set time after it; what lands later is kept apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions import exact_sum
from quotaflow.operators.staging import daily_fact
from quotaflow.schemas import LANDED_SCHEMAS
from quotaflow.sources.landed import dedupe_rows
from quotaflow.streaming.incremental import StreamSpec, run_stream, staged_rows

CLOSE_AFTER_DAYS = 45
MEASURES = ("patrimonio_liquido", "captacoes", "resgates")


def totals_stream(delay: int) -> StreamSpec:
    """Dated rows of each file's first landing, with whether they came after their day had closed.

    That follows from when the file landed, not from when the stream gets to it. So
    batches, stops and replays make no difference, and a closed day's on-time rows never change.
    """

    def transform(rows: DataFrame) -> DataFrame:
        dated = daily_fact(dedupe_rows(rows), "landed_at").where("data_cotacao IS NOT NULL")
        closing = F.to_timestamp(F.concat(F.date_add("data_cotacao", delay).cast("string"), F.lit("T00:00:00Z")))
        return dated.withColumn("late", F.col("landed_at") >= closing)

    return StreamSpec(LANDED_SCHEMAS["daily_reports"], transform, ("source_file", "line_no"))


def late_daily_totals(
    spark: SparkSession, landing_dir: str, out_dir: str, delay: int = CLOSE_AFTER_DAYS, files_per_batch: int | None = None
) -> DataFrame:
    """Take in what has landed since the last call and return every day's totals, on time and late.

    Late rows are also saved as a table of their own in ``late_rows`` under ``out_dir``.
    """
    spec = totals_stream(delay)
    run_stream(spark, landing_dir, "daily_reports*.parquet", spec, out_dir, files_per_batch)
    rows = staged_rows(spark, out_dir, spec)
    rows.where("late").write.mode("overwrite").parquet(f"{out_dir}/late_rows")

    def side(late: bool, prefix: str) -> list[F.Column]:
        here = F.col("late") == late
        sums = [F.coalesce(exact_sum(F.when(here, F.col(m))), F.lit(0.0)).alias(prefix + m) for m in MEASURES]
        return [F.count_if(here).alias(prefix + "rows"), *sums]

    return rows.groupBy("data_cotacao").agg(*side(False, ""), *side(True, "late_"))
