"""Declared schemas of landed feed tables and of the published facts.

Feed cells are text exactly as in the regulator files; only the landing
metadata (``source_file``, ``line_no``, ``landed_at``) is typed. Declaring the
schema keeps ids as text and makes a missing column an error at read time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


_LANDING = [
    StructField("source_file", StringType(), True),
    StructField("line_no", LongType(), True),
    StructField("landed_at", TimestampType(), True),
]
_CDA_LANDING = [
    StructField("source_file", StringType(), True),
    StructField("member", StringType(), True),
    StructField("line_no", LongType(), True),
    StructField("landed_at", TimestampType(), True),
]

# Holder-count columns of the shareholder profile, one per investor kind.
PROFILE_COUNT_COLUMNS = [
    "NR_COTST_PF_PB_PRIVATE",
    "NR_COTST_PF_VAREJO",
    "NR_COTST_PJ_NAO_FINANC_PB_PRIVATE",
    "NR_COTST_PJ_NAO_FINANC_VAREJO",
    "NR_COTST_BANCO",
    "NR_COTST_CORRETORA_DISTRIB",
    "NR_COTST_PJ_FINANC",
    "NR_COTST_INVNR",
    "NR_COTST_EFPC",
    "NR_COTST_RPPS",
    "NR_COTST_FI_CLUBE",
    "NR_COTST_OUTRO",
]

LANDED_SCHEMAS: dict[str, StructType] = {
    "fund_registry": StructType(
        [StructField("position", LongType(), True)]
        + _text("cnpj", "nome", "categoria_cvm", "gestora", "classe_anbima", "grupo_looker")
    ),
    "daily_reports": StructType(
        _LANDING
        + _text(
            "TP_FUNDO",
            "CNPJ_FUNDO",
            "CNPJ_FUNDO_CLASSE",
            "ID_SUBCLASSE",
            "DT_COMPTC",
            "VL_TOTAL",
            "VL_QUOTA",
            "VL_PATRIM_LIQ",
            "CAPTC_DIA",
            "RESG_DIA",
            "NR_COTST",
        )
    ),
    "cda_positions": StructType(
        _CDA_LANDING
        + _text(
            "CNPJ_FUNDO",
            "CNPJ_FUNDO_CLASSE",
            "DENOM_SOCIAL",
            "DT_COMPTC",
            "TP_APLIC",
            "TP_ATIVO",
            "EMISSOR",
            "DS_ATIVO",
            "DS_ATIVO_EXTERIOR",
            "NM_FUNDO_CLASSE_SUBCLASSE_COTA",
            "EMISSOR_LIGADO",
            "CD_ISIN",
            "CD_ATIVO",
            "CD_ATIVO_BV_MERC",
            "VL_MERC_POS_FINAL",
            "QT_POS_FINAL",
        )
    ),
    "cda_net_assets": StructType(
        _CDA_LANDING + _text("CNPJ_FUNDO", "CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "VL_PATRIM_LIQ")
    ),
    "holder_profiles": StructType(
        _LANDING + _text("CNPJ_FUNDO", "CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", *PROFILE_COUNT_COLUMNS)
    ),
    "monthly_positions": StructType(
        _LANDING
        + _text(
            "CNPJ_FUNDO",
            "DT_COMPTC",
            "TP_APLIC",
            "TP_ATIVO",
            "EMISSOR",
            "SETOR",
            "COD_ISIN",
            "VL_MERC_POS_FINAL",
            "QT_POS_FINAL",
        )
    ),
    "monthly_holders": StructType(
        _LANDING + _text("CNPJ_FUNDO", "DT_COMPTC", "CLASSE_COTISTAS", "QT_COTISTAS", "VL_PATRIM_LIQ")
    ),
    "exchange_quotes": StructType(
        [StructField("source_file", StringType(), True), StructField("sheet_row", LongType(), True)]
        + _text("cnpj_do_fundo", "cnpj", "data", "data_de_referencia", "valor_da_cota", "patrimonio_liquido")
    ),
    "download_log": StructType(
        [
            StructField("fetch_id", LongType(), True),
            StructField("url", StringType(), True),
            StructField("file_name", StringType(), True),
            StructField("feed", StringType(), True),
            StructField("ref_month", StringType(), True),
            StructField("fetched_at", TimestampType(), True),
            StructField("http_status", IntegerType(), True),
            StructField("content_length", LongType(), True),
            StructField("bytes_received", LongType(), True),
        ]
    ),
    "landed_files": StructType(
        [
            StructField("file_id", LongType(), True),
            StructField("file_name", StringType(), True),
            StructField("landed_at", TimestampType(), True),
            StructField("content", BinaryType(), True),
        ]
    ),
}


def _fields(spec: str) -> StructType:
    types = {"string": StringType(), "date": DateType(), "double": DoubleType(), "bigint": LongType(), "boolean": BooleanType()}
    out = []
    for part in spec.split(","):
        name, typ = part.split()
        out.append(StructField(name, types[typ], True))
    return StructType(out)


# Staged facts and dimensions, with the columns they are saved with.
FATO_COTA_DIARIA = _fields(
    "cnpj string, data_cotacao date, valor_total double, valor_cota double, patrimonio_liquido double, "
    "captacoes double, resgates double, numero_cotistas bigint, fonte string, TP_FUNDO string, "
    "ID_SUBCLASSE string, source_file string, line_no bigint, ref_month date"
)
FATO_CARTEIRA_MENSAL = _fields(
    "cnpj string, data_referencia date, tipo_ativo string, emissor string, isin string, "
    "valor_mercado double, quantidade double, fonte string, source_file string"
)
FATO_COTISTAS_MENSAL = _fields(
    "cnpj string, data_referencia date, numero_cotistas bigint, patrimonio_liquido double, fonte string"
)
DIM_FUNDO = _fields(
    "position bigint, cnpj string, nome string, categoria_cvm string, gestora string, "
    "classe_anbima string, grupo_looker string"
)
DIM_GESTORA = _fields("gestora string")
DIM_CATEGORIA_CVM = _fields("categoria_cvm string")
DIM_CLASSE_ANBIMA = _fields("classe_anbima string")

STAGING_SCHEMAS: dict[str, StructType] = {
    "fato_cota_diaria": FATO_COTA_DIARIA,
    "fato_carteira_mensal": FATO_CARTEIRA_MENSAL,
    "fato_cotistas_mensal": FATO_COTISTAS_MENSAL,
    "dim_fundo": DIM_FUNDO,
    "dim_gestora": DIM_GESTORA,
    "dim_categoria_cvm": DIM_CATEGORIA_CVM,
    "dim_classe_anbima": DIM_CLASSE_ANBIMA,
}

CURATED_ROLLUP = _fields("data_cotacao date, valor string, valor_cota double, patrimonio_liquido double")
