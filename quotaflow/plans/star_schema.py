"""Star schema and staging: three facts and four dimensions for watched funds.

The facts are built lazily as DataFrames; writing them is a separate step
(:func:`write_tables`), so analytics can run either straight from landed rows
or from saved staging tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from quotaflow.functions import file_month, month_start
from quotaflow.operators import staging
from quotaflow.plans.params import FALLBACK_SKIPS, RunParams
from quotaflow.schemas import FATO_CARTEIRA_MENSAL, FATO_COTA_DIARIA, FATO_COTISTAS_MENSAL, STAGING_SCHEMAS
from quotaflow.sources.landed import Feeds, dedupe_rows, drop_truncated, truncated_files

DECISION_SCHEMA = StructType(
    [
        StructField("source", StringType(), True),
        StructField("chosen_skip", IntegerType(), True),
        StructField("first_month", DateType(), True),
        StructField("last_month", DateType(), True),
    ]
)

FACTS = ("fato_cota_diaria", "fato_carteira_mensal", "fato_cotistas_mensal")
DIMENSIONS = ("dim_fundo", "dim_gestora", "dim_categoria_cvm", "dim_classe_anbima")


# ---- ingestion of each feed (current file versions) -------------------------


def ingest_daily(feeds: Feeds) -> DataFrame:
    """Typed daily fact of every file's current version."""
    return staging.daily_fact(dedupe_rows(feeds.latest("daily_reports"), feeds.daily_reports))


def ingest_monthly_positions(feeds: Feeds) -> DataFrame:
    return staging.monthly_positions_fact(dedupe_rows(feeds.latest("monthly_positions")))


def ingest_monthly_holders(feeds: Feeds) -> DataFrame:
    return staging.monthly_holders_fact(dedupe_rows(feeds.latest("monthly_holders")))


def _cda_rows(feeds: Feeds, name: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Latest landing of each untruncated file (copies removed when typing)."""
    return drop_truncated(feeds.latest(name, first, last), truncated_files(feeds.download_log))


def ingest_cda_positions(feeds: Feeds) -> DataFrame:
    """Positive holdings per archive from every current, untruncated holdings filing."""
    return staging.cda_positions_fact(_cda_rows(feeds, "cda_positions"))


def consolidated_net_assets(feeds: Feeds) -> DataFrame:
    """Net assets per archive, fund and month from the holdings filing."""
    return staging.cda_net_assets_fact(_cda_rows(feeds, "cda_net_assets"))


def net_asset_rows(feeds: Feeds) -> DataFrame:
    """Current, untruncated rows of the holdings filing's net-asset member."""
    return _cda_rows(feeds, "cda_net_assets")


def profile_rows(feeds: Feeds) -> DataFrame:
    """Current, untruncated shareholder profile rows."""
    return _cda_rows(feeds, "holder_profiles")


def ingest_holder_profiles(feeds: Feeds, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Holder counts from the shareholder profile with net assets from the holdings filing."""
    profiles = _cda_rows(feeds, "holder_profiles", first, last)
    pl_rows = _cda_rows(feeds, "cda_net_assets", first, last)
    holders = staging.holder_counts(profiles)
    return staging.holders_with_net_assets(holders, staging.cda_net_assets_fact(pl_rows))


def ingest_exchange_quotes(feeds: Feeds) -> DataFrame:
    return staging.exchange_quotes_fact(feeds.exchange_quotes)


# ---- monthly source decision -------------------------------------------------


def _months_with_rows(df: DataFrame) -> DataFrame:
    # Distinct files first (a small partial aggregate), then one parse per file.
    return df.select("source_file").distinct().select(file_month("source_file").alias("ref_month")).distinct()


def _file_months(feeds: Feeds, name: str) -> DataFrame:
    """Months of the files of a landed table, from its (already collected) version table."""
    return feeds.versions(name).select("ref_month")


def monthly_source_decision(feeds: Feeds, params: RunParams) -> DataFrame:
    """One row saying where the monthly facts come from.

    The primary monthly feed is used when either of its tables has a file in
    the window. Otherwise the holdings and profile filings are tried with skips
    3, 4, 5 and 6; the first window holding any surviving row of a registered
    fund is chosen. Only month sets are compared, so the decision costs one
    small aggregate per feed instead of re-reading files per candidate window.
    """
    spark = feeds.spark
    first, last = params.window_bounds()
    primary = _file_months(feeds, "monthly_positions").union(_file_months(feeds, "monthly_holders"))
    has_primary = not primary.filter(F.col("ref_month").between(F.lit(first), F.lit(last))).isEmpty()
    if has_primary:
        row = ("primary", params.skip, first, last)
        return spark.createDataFrame([row], DECISION_SCHEMA)

    ids = feeds.registered_ids()
    cda = staging.watchlist_filter(ingest_cda_positions(feeds), ids)
    prof = staging.watchlist_filter(staging.keyed_rows(profile_rows(feeds)), ids)
    months_with_data = _months_with_rows(cda.select("source_file")).union(_months_with_rows(prof.select("source_file")))
    candidates = spark.createDataFrame(
        [(s, *params.window_bounds(s)) for s in FALLBACK_SKIPS],
        "skip int, first_month date, last_month date",
    )
    hits = candidates.join(
        months_with_data.distinct(),
        F.col("ref_month").between(F.col("first_month"), F.col("last_month")),
        "left_semi",
    )
    chosen = hits.orderBy("skip").select(
        F.lit("fallback").alias("source"), F.col("skip").alias("chosen_skip"), "first_month", "last_month"
    )
    rows = chosen.limit(1).collect()
    if rows:
        return spark.createDataFrame([tuple(rows[0])], DECISION_SCHEMA)
    return spark.createDataFrame([("none", None, None, None)], DECISION_SCHEMA)


# ---- star schema and staging -----------------------------------------------------


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select a schema's columns in order, filling absent ones with typed nulls."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


@dataclass
class StarSchema:
    """Lazily built staged tables of one run, plus the monthly source decision."""

    tables: dict[str, DataFrame]
    decision: DataFrame
    params: RunParams


def build_star_schema(feeds: Feeds, params: RunParams) -> StarSchema:
    """Three facts for watched funds over the window, and four dimensions.

    Facts keep only rows whose id equals a registry id reduced to digits; a
    fund listed twice does not repeat rows and an empty registry keeps
    nothing. Facts stay typed even when empty.
    """
    spark = feeds.spark
    params = params.resolved(feeds.download_log, feeds.log_months())
    first, last = params.window_bounds()
    ids = feeds.registered_ids()

    daily = staging.daily_fact(dedupe_rows(staging.registered_rows(feeds.latest("daily_reports", first, last), ids)))

    decision = monthly_source_decision(feeds, params)
    d = decision.first()
    if d["source"] == "primary":
        pos = staging.monthly_positions_fact(dedupe_rows(staging.registered_rows(feeds.latest("monthly_positions", first, last), ids)))
        hold = staging.monthly_holders_fact(dedupe_rows(staging.registered_rows(feeds.latest("monthly_holders", first, last), ids)))
    elif d["source"] == "fallback":
        f0, f1 = d["first_month"], d["last_month"]
        pos = staging.cda_positions_fact(staging.registered_rows(_cda_rows(feeds, "cda_positions", f0, f1), ids))
        hold = ingest_holder_profiles(feeds, f0, f1)
    else:
        pos = _empty(spark, FATO_CARTEIRA_MENSAL)
        hold = _empty(spark, FATO_COTISTAS_MENSAL)

    registry = feeds.fund_registry
    tables = {
        "fato_cota_diaria": _conform(daily, FATO_COTA_DIARIA),
        "fato_carteira_mensal": _conform(staging.watchlist_filter(pos, ids), FATO_CARTEIRA_MENSAL),
        "fato_cotistas_mensal": _conform(staging.watchlist_filter(hold, ids), FATO_COTISTAS_MENSAL),
        "dim_fundo": staging.fund_dimension(registry),
        "dim_gestora": staging.distinct_values(registry, "gestora"),
        "dim_categoria_cvm": staging.distinct_values(registry, "categoria_cvm"),
        "dim_classe_anbima": staging.distinct_values(registry, "classe_anbima"),
    }
    return StarSchema(tables, decision, params)


def exchange_daily_rows(feeds: Feeds) -> DataFrame:
    """Exchange quotes in the daily fact's columns; ``line_no`` is the sheet row."""
    ex = ingest_exchange_quotes(feeds)
    ex = ex.withColumn("line_no", F.col("sheet_row")).withColumn("ref_month", month_start("data_cotacao"))
    return _conform(ex, FATO_COTA_DIARIA)


def clean_facts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Cleaning before saving: valid quotes, positive positions, dated holder rows."""
    out = dict(tables)
    out["fato_cota_diaria"] = tables["fato_cota_diaria"].filter(
        F.col("data_cotacao").isNotNull() & (F.col("valor_cota") > 0) & F.col("patrimonio_liquido").isNotNull()
    )
    out["fato_carteira_mensal"] = tables["fato_carteira_mensal"].filter(F.col("valor_mercado") > 0)
    out["fato_cotistas_mensal"] = tables["fato_cotistas_mensal"].filter(F.col("data_referencia").isNotNull())
    return out


def build_staging_tables(feeds: Feeds, params: RunParams) -> StarSchema:
    """Star schema plus optional exchange quotes, cleaned.

    Exchange rows are appended after the registry filter, unfiltered and with
    overlaps kept, when ``params.enable_exchange`` is set.
    """
    star = build_star_schema(feeds, params)
    tables = dict(star.tables)
    if star.params.enable_exchange:
        tables["fato_cota_diaria"] = tables["fato_cota_diaria"].unionByName(exchange_daily_rows(feeds))
    return StarSchema(clean_facts(tables), star.decision, star.params)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Save one table as Parquet, replacing earlier contents, and return it read back.

    A table with ``ref_month`` is partitioned by it. The rows of a month are
    brought together first, so that it gets few files; Spark splits large months.
    """
    if "ref_month" in df.columns:
        df.hint("rebalance", "ref_month").write.mode("overwrite").partitionBy("ref_month").parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Save each table as Parquet under ``out_dir/<name>``, replacing earlier contents.

    The daily fact is partitioned by source month so a refresh can replace
    single months. Returns ``table_name, rows`` read back from what was written.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        save_table(df, f"{out_dir.rstrip('/')}/{name}")
        counts.append((name, read_saved(spark, out_dir, name).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def read_saved(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read a saved staging table back with its declared schema."""
    schema = STAGING_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{out_dir.rstrip('/')}/{name}")
    return df.select(*schema.fieldNames())
