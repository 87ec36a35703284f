"""Daily rollups that are kept up to date as files land, from stored partial totals of each file.

The store is a Parquet folder with a partition for each source file. It holds the
file's totals by dimension, day and value, and one row that says which landing they
are from. A restated file replaces its own partition and nothing else; the rollups
are the sums over all partitions. A load that stops halfway is completed by the next
one, as files whose partitions weren't written aren't recorded either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions.numbers import MONEY_SCALE, NAV_SCALE, joined_sum, partial_sums
from quotaflow.operators.curated import ROLLUP_DIMENSIONS
from quotaflow.operators.sinks import path_exists
from quotaflow.operators.staging import daily_fact, fund_dimension
from quotaflow.session import broadcast_if_small
from quotaflow.sources.landed import dedupe_rows

STORE = """landed_at timestamp, dimension string, data_cotacao date, valor string, quotes bigint,
    nav decimal(38,12), nav_rest double, net_assets decimal(38,4), net_assets_rest double, source_file string"""


def stored_totals(spark: SparkSession, store: str) -> DataFrame:
    if path_exists(spark, store):
        return spark.read.schema(STORE).parquet(store)
    return spark.createDataFrame([], STORE)


def file_totals(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Partial totals of each file in ``rows``, for every dimension, day and value.

    A fund that is listed twice counts twice, as in the curated rollups.
    """
    facts = daily_fact(dedupe_rows(rows), "landed_at").where(
        "data_cotacao IS NOT NULL AND valor_cota > 0 AND patrimonio_liquido IS NOT NULL"
    )
    enriched = facts.join(broadcast_if_small(fund_dimension(registry).select("cnpj", *ROLLUP_DIMENSIONS)), "cnpj")
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("valor")) for d in ROLLUP_DIMENSIONS])
    nav, net_assets = partial_sums("valor_cota", NAV_SCALE), partial_sums("patrimonio_liquido", MONEY_SCALE)
    return (
        enriched.select("source_file", "landed_at", "data_cotacao", "valor_cota", "patrimonio_liquido", F.inline(values))
        .groupBy("source_file", "landed_at", "dimension", "data_cotacao", "valor")
        .agg(
            F.count("*").alias("quotes"), nav[0].alias("nav"), nav[1].alias("nav_rest"),
            net_assets[0].alias("net_assets"), net_assets[1].alias("net_assets_rest"),
        )
    )


def take_landings(daily_reports: DataFrame, registry: DataFrame, store: str) -> DataFrame:
    """Bring the store up to date with ``daily_reports``; return the files that were computed.

    Only files that have landed since their stored totals are read. It makes no
    difference how landings are split over calls, or whether one comes again.
    """
    spark = daily_reports.sparkSession
    landed = daily_reports.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    known = stored_totals(spark, store).where("dimension IS NULL").select("source_file", F.col("landed_at").alias("known_at"))
    newer = landed.join(known, "source_file", "left").where("known_at IS NULL OR landed_at > known_at").drop("known_at")
    newer = newer.checkpoint()
    rows = daily_reports.join(broadcast_if_small(newer), ["source_file", "landed_at"])
    totals = file_totals(rows, registry).unionByName(newer, allowMissingColumns=True)
    (
        totals.hint("rebalance", "source_file").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(store)
    )
    return newer


def maintained_rollups(spark: SparkSession, store: str) -> DataFrame:
    """The rollups as of the landings taken so far, with their number of quotes and latest landing."""
    totals = stored_totals(spark, store).where("dimension IS NOT NULL").groupBy("dimension", "data_cotacao", "valor")
    summed = totals.agg(
        F.sum("quotes").alias("quotes"),
        joined_sum(F.sum("nav"), F.sum("nav_rest")).alias("nav"),
        joined_sum(F.sum("net_assets"), F.sum("net_assets_rest")).alias("patrimonio_liquido"),
        F.max("landed_at").alias("refreshed_at"),
    )
    return summed.select(
        "dimension", "data_cotacao", "valor", (F.col("nav") / F.col("quotes")).alias("valor_cota"),
        "patrimonio_liquido", "quotes", "refreshed_at",
    )
