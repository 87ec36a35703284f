"""Load of the regulator's raw files into staging tables, with quarantine and control totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions import exact_sum
from quotaflow.operators import staging
from quotaflow.plans.star_schema import save_table
from quotaflow.sources.raw_files import OK, SUPERSEDED, UNREADABLE, file_kinds, landed_rows, read_lines

# The value that is added up in each staging table.
CONTROL_VALUES = {
    "daily": "patrimonio_liquido",
    "positions": "valor_mercado",
    "net_assets": "patrimonio_liquido",
    "holders": "numero_cotistas",
}


def staged_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """One table for each kind. ``lines`` counts the lines of the file that a row stands for."""
    one = F.lit(1).cast("long").alias("lines")
    held = staging.cda_position_rows(landed_rows(lines, "cda_positions"), staging.POSITION_KEYS)
    summed = held.groupBy(*staging.POSITION_KEYS).agg(exact_sum("valor_mercado").alias("valor_mercado"), F.count("*").alias("lines"))
    net_assets = staging.cda_net_asset_rows(landed_rows(lines, "cda_net_assets"), staging.NET_ASSET_KEYS)
    profiles = staging.profile_holder_rows(landed_rows(lines, "holder_profiles"), keep_ids=True)
    primary = staging.monthly_holders_fact(landed_rows(lines, "monthly_holders"))
    return {
        "daily": staging.daily_fact(landed_rows(lines, "daily_reports")).select("*", one),
        "positions": staging.monthly_positions_fact(landed_rows(lines, "monthly_positions")).select("*", one).unionByName(
            summed.withColumn("fonte", F.lit(staging.SOURCE_CVM)), allowMissingColumns=True
        ),
        "net_assets": net_assets.groupBy(*staging.NET_ASSET_KEYS).agg(
            exact_sum("patrimonio_liquido").alias("patrimonio_liquido"), F.count("*").alias("lines")
        ),
        "holders": primary.select("*", one).unionByName(profiles.select("*", one), allowMissingColumns=True),
    }


def load_raw_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Load ``files`` (file_id, file_name, landed_at, content) and report every file and kind of rows in it.

    Of files with one name the latest landing is loaded, by file_id if several landed at
    once; the others are 'superseded'. The kinds of a file load apart from each other,
    each completely or not at all. Saves the staging tables ``daily``, ``positions``,
    ``net_assets`` and ``holders`` and, with their bytes and the reasons, the
    unreadable files as ``quarantine``, each in its folder under ``out_dir``.

    The control totals are taken from the saved tables: rows (lines of the file that
    count), funds, and the total of their net assets, market values or holders.
    """
    newest = F.max(F.struct("landed_at", "file_id"))
    current = files.groupBy("file_name").agg(newest.alias("newest")).select("newest.file_id")
    known = files.where(file_kinds(F.col("file_name")).isNotNull())
    # Reading takes far longer than moving the bytes, so files are spread over all tasks.
    chosen = known.join(current, "file_id", "left_semi").repartition("file_id")
    read = read_lines(chosen)
    read.write.mode("overwrite").partitionBy("table").parquet(f"{out_dir}/lines")
    lines = files.sparkSession.read.schema(read.schema).parquet(f"{out_dir}/lines")

    status = lines.where("line_no IS NULL").select(F.col("source_file").alias("file_name"), "landed_at", "kind", "status", "reason")
    listed = known.select("file_id", "file_name", "landed_at", F.explode(file_kinds(F.col("file_name"))).alias("kind"))
    listed = listed.join(current.withColumn("current", F.lit(True)), "file_id", "left")
    kinds = listed.join(status, ["file_name", "landed_at", "kind"], "left").withColumn(
        "status", F.when(F.col("current"), F.col("status")).otherwise(SUPERSEDED)
    )
    bad = kinds.where(F.col("status") == UNREADABLE).groupBy("file_id").agg(
        F.sort_array(F.collect_list(F.struct("kind", "reason"))).alias("reasons")
    )
    save_table(files.join(bad, "file_id"), f"{out_dir}/quarantine")

    totals = []
    for kind, table in staged_tables(lines).items():
        saved = save_table(table, f"{out_dir}/{kind}")
        totals.append(
            saved.groupBy(F.col("source_file").alias("file_name")).agg(
                F.lit(kind).alias("kind"),
                F.sum("lines").alias("rows"),
                F.countDistinct(F.when(F.col("cnpj") != "", F.col("cnpj"))).alias("funds"),
                exact_sum(F.col(CONTROL_VALUES[kind]).cast("double")).alias("total"),
            )
        )
    report = kinds.join(reduce(DataFrame.unionByName, totals), ["file_name", "kind"], "left")

    def counted(name: str, zero: object) -> F.Column:
        return F.when(F.col("status") == OK, F.coalesce(name, F.lit(zero))).otherwise(F.lit(zero)).alias(name)

    return report.select(
        "file_id", "kind", "file_name", "status", counted("rows", 0).cast("long").alias("rows"),
        counted("funds", 0).cast("long").alias("funds"), counted("total", 0.0).alias("total"),
    )
