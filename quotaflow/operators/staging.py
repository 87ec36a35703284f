"""Typing of landed feed rows into the staged facts and dimensions.

Each function takes landed rows (already reduced to one version per file by
:mod:`quotaflow.sources.landed`) and returns typed rows with the columns of the
corresponding fact. Parsing is expressed with native column functions, so the
whole staging step runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions import (
    comma_decimal,
    dayfirst_or_iso_date,
    digits,
    exact_sum,
    exchange_fund_id,
    file_month,
    first_non_empty,
    iso_date,
    plain_number,
    resolved_id_text,
    truncate_to_long,
)
from quotaflow.functions.numbers import MONEY_SCALE
from quotaflow.schemas import PROFILE_COUNT_COLUMNS
from quotaflow.session import broadcast_if_small
from quotaflow.sources.landed import dedupe, spread

SOURCE_CVM = "CVM"
SOURCE_EXCHANGE = "B3"

# Daily report headers and the daily fact columns they become.
DAILY_MEASURES = [
    ("VL_TOTAL", "valor_total"),
    ("VL_QUOTA", "valor_cota"),
    ("VL_PATRIM_LIQ", "patrimonio_liquido"),
    ("CAPTC_DIA", "captacoes"),
    ("RESG_DIA", "resgates"),
]
# Candidate headers, in order of preference, of the holdings filing.
CDA_TYPE_COLUMNS = ["TP_ATIVO", "TP_APLIC"]
CDA_ISSUER_COLUMNS = ["EMISSOR", "DS_ATIVO", "DS_ATIVO_EXTERIOR", "NM_FUNDO_CLASSE_SUBCLASSE_COTA", "EMISSOR_LIGADO"]
CDA_CODE_COLUMNS = ["CD_ISIN", "CD_ATIVO", "CD_ATIVO_BV_MERC"]


def fund_id(df: DataFrame) -> F.Column:
    """Digits of the row's fund id, resolving the old and new id headers per row."""
    if "CNPJ_FUNDO_CLASSE" in df.columns:
        return digits(resolved_id_text("CNPJ_FUNDO_CLASSE", "CNPJ_FUNDO"))
    return digits("CNPJ_FUNDO")


def _ref_month(rows: DataFrame) -> F.Column:
    return F.col("ref_month") if "ref_month" in rows.columns else file_month("source_file")


def daily_fact(rows: DataFrame, *keep: str) -> DataFrame:
    """Typed daily NAV report rows, one per input row, nothing filtered.

    ``rows`` are one landing per file with copies removed (see
    :func:`quotaflow.sources.landed.dedupe_rows`). Measures are plain dot-decimal numbers (comma decimals, NaN and blanks are
    null); the holder count is truncated and null becomes 0. ``ref_month`` is the
    month of the source file, used to partition the staged table. ``keep`` names
    landed columns to pass through.
    """
    return rows.select(
        *keep,
        fund_id(rows).alias("cnpj"),
        iso_date("DT_COMPTC").alias("data_cotacao"),
        *[plain_number(src).alias(dst) for src, dst in DAILY_MEASURES],
        F.coalesce(truncate_to_long(plain_number("NR_COTST")), F.lit(0).cast("long")).alias("numero_cotistas"),
        F.lit(SOURCE_CVM).alias("fonte"),
        "TP_FUNDO",
        "ID_SUBCLASSE",
        "source_file",
        "line_no",
        _ref_month(rows).alias("ref_month"),
    )


def monthly_positions_fact(rows: DataFrame) -> DataFrame:
    """Typed rows of the primary monthly feed's portfolio member.

    Zero and negative values are kept here; cleaning happens when staging.
    ``rows`` have copies removed already.
    """
    return rows.select(
        digits("CNPJ_FUNDO").alias("cnpj"),
        iso_date("DT_COMPTC").alias("data_referencia"),
        F.when(F.col("TP_ATIVO").isNotNull() & (F.col("TP_ATIVO") != ""), F.col("TP_ATIVO"))
        .otherwise(F.col("TP_APLIC"))
        .alias("tipo_ativo"),
        F.col("EMISSOR").alias("emissor"),
        F.col("COD_ISIN").alias("isin"),
        plain_number("VL_MERC_POS_FINAL").alias("valor_mercado"),
        plain_number("QT_POS_FINAL").alias("quantidade"),
        F.lit(SOURCE_CVM).alias("fonte"),
        "source_file",
        "line_no",
    )


def monthly_holders_fact(rows: DataFrame) -> DataFrame:
    """Typed rows of the primary monthly feed's shareholder member, one per holder class.

    ``rows`` have copies removed already.
    """
    return rows.select(
        digits("CNPJ_FUNDO").alias("cnpj"),
        iso_date("DT_COMPTC").alias("data_referencia"),
        F.coalesce(truncate_to_long(plain_number("QT_COTISTAS")), F.lit(0).cast("long")).alias("numero_cotistas"),
        plain_number("VL_PATRIM_LIQ").alias("patrimonio_liquido"),
        "CLASSE_COTISTAS",
        F.lit(SOURCE_CVM).alias("fonte"),
        "source_file",
        "line_no",
    )


POSITION_KEYS = ["source_file", "cnpj", "data_referencia", "tipo_ativo", "emissor", "isin"]
NET_ASSET_KEYS = ["source_file", "cnpj", "data_referencia"]


def row_id_columns(rows: DataFrame) -> list[str]:
    """Columns that identify a landed row within one landing of a file."""
    return [c for c in ("source_file", "member", "line_no") if c in rows.columns]


def keyed_rows(rows: DataFrame) -> DataFrame:
    """Adds ``cnpj`` and ``data_referencia`` and drops rows missing either."""
    keyed = rows.withColumn("cnpj", fund_id(rows)).withColumn("data_referencia", iso_date("DT_COMPTC"))
    return keyed.filter((F.col("cnpj") != "") & F.col("data_referencia").isNotNull())


def cda_position_rows(rows: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
    """Positive positions of the holdings filing, one per landed row.

    Type, issuer and asset code are the first non-empty of their candidate
    headers; positions with a value <= 0 are dropped. The row-identifying
    columns are kept so copies can be removed and rows staged incrementally.
    """
    ids = row_id_columns(rows)
    keyed = keyed_rows(rows).select(
        *ids,
        "cnpj",
        "data_referencia",
        first_non_empty(*CDA_TYPE_COLUMNS).alias("tipo_ativo"),
        first_non_empty(*CDA_ISSUER_COLUMNS).alias("emissor"),
        first_non_empty(*CDA_CODE_COLUMNS).alias("isin"),
        comma_decimal("VL_MERC_POS_FINAL").alias("valor_mercado"),
    )
    positive = keyed.filter(F.col("valor_mercado") > 0)
    return dedupe(spread(positive, cluster_by or ids, rows))


def consolidate_positions(position_rows: DataFrame) -> DataFrame:
    """Sum positions per archive, fund, date, type, issuer and code.

    Null keys form groups of their own, so positions without an issuer or code
    are kept. The aggregation is partial on the map side, so a fund holding a
    large share of all rows does not concentrate in one task before the
    shuffle.
    """
    return position_rows.groupBy(*POSITION_KEYS).agg(
        exact_sum("valor_mercado", MONEY_SCALE).alias("valor_mercado")
    ).withColumn("fonte", F.lit(SOURCE_CVM))


def cda_positions_fact(rows: DataFrame) -> DataFrame:
    """Positive holdings of the holdings filing, consolidated per archive.

    Rows are shuffled once, by the consolidation keys: that partitioning also
    clusters identical copies, so removing copies and summing run in the same
    stage. The keys include issuer and asset code, so a fund with many
    positions is spread over many tasks.
    """
    return consolidate_positions(cda_position_rows(rows, cluster_by=POSITION_KEYS))


def cda_net_asset_rows(rows: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
    """Rows of the net-asset member with a fund, date and readable value, one per landed row."""
    ids = row_id_columns(rows)
    keyed = keyed_rows(rows).select(*ids, "cnpj", "data_referencia", comma_decimal("VL_PATRIM_LIQ").alias("patrimonio_liquido"))
    return dedupe(spread(keyed.filter(F.col("patrimonio_liquido").isNotNull()), cluster_by or ids, rows))


def cda_net_assets_fact(rows: DataFrame) -> DataFrame:
    """Net assets per archive, fund and month from the holdings filing's net-asset member.

    Unparseable values are dropped; zero and negative ones are kept; a repeated
    fund-month inside one archive adds up.
    """
    # One shuffle by the grouping keys serves both the copy removal and the sum.
    return (
        cda_net_asset_rows(rows, NET_ASSET_KEYS)
        .groupBy(*NET_ASSET_KEYS)
        .agg(exact_sum("patrimonio_liquido", MONEY_SCALE).alias("patrimonio_liquido"))
    )


def profile_holder_rows(rows: DataFrame, keep_ids: bool = False, cluster_by: list[str] | None = None) -> DataFrame:
    """One holder total per profile row: every count column summed, rounded half to even.

    Invalid or empty counts add 0. Columns: ``source_file, cnpj, data_referencia,
    numero_cotistas`` (plus ``line_no`` with ``keep_ids``).
    """
    present = [c for c in PROFILE_COUNT_COLUMNS if c in rows.columns]
    total = F.lit(0.0)
    for c in present:
        total = total + F.coalesce(comma_decimal(c), F.lit(0.0))
    typed = keyed_rows(rows).select(
        *row_id_columns(rows), "cnpj", "data_referencia", truncate_to_long(F.rint(total)).alias("numero_cotistas")
    )
    deduped = dedupe(spread(typed, cluster_by or row_id_columns(rows), rows))
    if keep_ids:
        return deduped
    return deduped.drop(*[c for c in ("member", "line_no") if c in typed.columns])


def holder_counts(rows: DataFrame) -> DataFrame:
    """Holder totals per fund and month, summed across profile files."""
    return (
        profile_holder_rows(rows, cluster_by=["cnpj", "data_referencia"])
        .groupBy("cnpj", "data_referencia")
        .agg(F.sum("numero_cotistas").alias("numero_cotistas"))
    )


def holders_with_net_assets(holders: DataFrame, net_assets: DataFrame) -> DataFrame:
    """Holder counts with net assets attached from the holdings filing.

    Each holder (fund, month) is left-joined to the net assets of every archive
    that reports it: none gives null, two archives give two rows. Net assets
    without a holder row are dropped, except when there are no holder rows at
    all: then the net-asset rows are returned with a count of 0.
    """
    pl = net_assets.select("cnpj", "data_referencia", "patrimonio_liquido")
    if holders.isEmpty():
        return pl.select(
            "cnpj",
            "data_referencia",
            F.lit(0).cast("long").alias("numero_cotistas"),
            "patrimonio_liquido",
            F.lit(SOURCE_CVM).alias("fonte"),
        )
    return holders.join(pl, ["cnpj", "data_referencia"], "left").select(
        "cnpj", "data_referencia", "numero_cotistas", "patrimonio_liquido", F.lit(SOURCE_CVM).alias("fonte")
    )


def exchange_quotes_fact(rows: DataFrame) -> DataFrame:
    """Exchange workbook rows shaped like the daily fact and tagged ``B3``.

    Each workbook uses one of two header pairs, so the id and date come from
    whichever is set. Ids stored as numbers get their leading zeros back; dates
    may be day-first, ISO or spreadsheet day serials; measures use Brazilian
    decimals, with '-' meaning none. One output row per input row: workbook
    rows carry no landing time, so repeated rows are kept as they are.
    """
    return rows.select(
        exchange_fund_id(F.coalesce("cnpj_do_fundo", "cnpj")).alias("cnpj"),
        dayfirst_or_iso_date(F.coalesce("data", "data_de_referencia")).alias("data_cotacao"),
        comma_decimal("valor_da_cota").alias("valor_cota"),
        comma_decimal("patrimonio_liquido").alias("patrimonio_liquido"),
        F.lit(None).cast("double").alias("captacoes"),
        F.lit(None).cast("double").alias("resgates"),
        F.lit(None).cast("long").alias("numero_cotistas"),
        F.lit(SOURCE_EXCHANGE).alias("fonte"),
        "source_file",
        "sheet_row",
    )


def fund_dimension(registry: DataFrame) -> DataFrame:
    """One row per registry entry, ids reduced to digits, other fields unchanged."""
    return registry.select(
        "position",
        digits("cnpj").alias("cnpj"),
        "nome",
        "categoria_cvm",
        "gestora",
        "classe_anbima",
        "grupo_looker",
    )


def distinct_values(registry: DataFrame, column: str) -> DataFrame:
    """Distinct non-empty values of a registry attribute, exactly as stored, sorted.

    Strings sort by their UTF-8 bytes, which is the order of their code points.
    """
    c = F.col(column)
    return registry.filter(c.isNotNull() & (c != "")).select(column).distinct().orderBy(column)


def registered_ids(registry: DataFrame) -> DataFrame:
    """Distinct registry ids reduced to digits, broadcast after a size check."""
    return broadcast_if_small(registry.select(digits("cnpj").alias("cnpj")).distinct())


def watchlist_filter(fact: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep fact rows of registered funds; a fund listed twice does not repeat rows."""
    return fact.join(ids, "cnpj", "left_semi")


def registered_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Landed rows of registered funds, filtered before any shuffle.

    The id is resolved from the raw headers only for the join, so rows of
    unregistered funds never reach the deduplication shuffle.
    """
    keyed = rows.withColumn("_fund", fund_id(rows))
    return keyed.join(ids.withColumnRenamed("cnpj", "_fund"), "_fund", "left_semi").drop("_fund")
