"""Reference SQL statements, built from shared fragments.

Fragments are written as small functions returning SQL text so that the
parsing rules (ids, numbers, dates) read once and are reused verbatim by every
statement.
"""

from __future__ import annotations

# ---- expression fragments -----------------------------------------------------------

PLAIN_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def digits(x: str) -> str:
    return f"regexp_replace(coalesce({x}, ''), '[^0-9]', '', 'g')"


def resolved_id(new: str = "CNPJ_FUNDO_CLASSE", old: str = "CNPJ_FUNDO") -> str:
    return f"(CASE WHEN {new} IS NOT NULL AND {new} <> '' THEN {new} ELSE {old} END)"


def plain(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '{PLAIN_RE}') THEN try_cast(trim({x}) AS DOUBLE) END)"


def comma(x: str) -> str:
    swapped = f"(CASE WHEN contains(trim({x}), ',') THEN replace(replace(trim({x}), '.', ''), ',', '.') ELSE trim({x}) END)"
    return plain(swapped)


def iso(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({x}, '%Y-%m-%d')::DATE END)"


def file_month(x: str = "source_file") -> str:
    return f"try_strptime(nullif(regexp_extract({x}, '_([0-9]{{6}})\\.', 1), ''), '%Y%m')::DATE"


def to_long(x: str) -> str:
    return f"try_cast(trunc({x}) AS BIGINT)"


def rnd(x: str, n: int) -> str:
    return f"(round_even(({x}) * {10 ** n}.0, 0) / {10 ** n}.0 + 0.0)"


def money_sum(x: str) -> str:
    return f"sum(({x})::DECIMAL(38,4))::DOUBLE"


def nav_sum(x: str) -> str:
    return f"sum(({x})::DECIMAL(38,12))::DOUBLE"


def current(table: str, member: bool = False) -> str:
    key = "source_file, member, line_no, landed_at" if member else "source_file, line_no, landed_at"
    return f"""(SELECT DISTINCT ON ({key}) t.* FROM {table} t
  JOIN (SELECT source_file AS sf, max(landed_at) AS mx FROM {table} GROUP BY source_file) v
    ON t.source_file = v.sf AND t.landed_at = v.mx)"""


TRUNCATED = """(SELECT file_name FROM (
    SELECT file_name, bytes_received, content_length,
           row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, fetch_id) AS n
    FROM download_log WHERE http_status = 200) WHERE n = 1 AND bytes_received < content_length)"""

# ---- shared CTEs -------------------------------------------------------------------

BASE_CTES = f"""
log_window AS (
  SELECT strptime(min(ref_month), '%Y%m')::DATE AS first_month, strptime(max(ref_month), '%Y%m')::DATE AS last_month
  FROM download_log
),
registry_ids AS (SELECT DISTINCT {digits('cnpj')} AS cnpj FROM fund_registry),
dim_fundo AS (
  SELECT position, {digits('cnpj')} AS cnpj, nome, categoria_cvm, gestora, classe_anbima, grupo_looker FROM fund_registry
),
daily_typed AS (
  SELECT {digits(resolved_id())} AS cnpj, {iso('DT_COMPTC')} AS data_cotacao,
         {plain('VL_TOTAL')} AS valor_total, {plain('VL_QUOTA')} AS valor_cota,
         {plain('VL_PATRIM_LIQ')} AS patrimonio_liquido, {plain('CAPTC_DIA')} AS captacoes,
         {plain('RESG_DIA')} AS resgates, coalesce({to_long(plain('NR_COTST'))}, 0) AS numero_cotistas,
         'CVM' AS fonte, TP_FUNDO, ID_SUBCLASSE, source_file, line_no, {file_month()} AS ref_month
  FROM {current('daily_reports')}
),
exchange_typed AS (
  SELECT CASE WHEN regexp_full_match(coalesce(cnpj_do_fundo, cnpj), '[0-9]+') AND length(coalesce(cnpj_do_fundo, cnpj)) < 14
              THEN lpad(coalesce(cnpj_do_fundo, cnpj), 14, '0') ELSE {digits('coalesce(cnpj_do_fundo, cnpj)')} END AS cnpj,
         CASE WHEN regexp_full_match(coalesce(data, data_de_referencia), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                THEN try_strptime(coalesce(data, data_de_referencia), '%d/%m/%Y')::DATE
              WHEN regexp_full_match(coalesce(data, data_de_referencia), '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
                THEN try_strptime(coalesce(data, data_de_referencia), '%d-%m-%Y')::DATE
              WHEN regexp_full_match(coalesce(data, data_de_referencia), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                THEN try_strptime(coalesce(data, data_de_referencia), '%Y-%m-%d')::DATE
              WHEN regexp_full_match(coalesce(data, data_de_referencia), '[0-9]{{1,5}}')
                THEN DATE '1899-12-30' + CAST(coalesce(data, data_de_referencia) AS INTEGER)
         END AS data_cotacao,
         {comma('valor_da_cota')} AS valor_cota, {comma('patrimonio_liquido')} AS patrimonio_liquido,
         CAST(NULL AS DOUBLE) AS captacoes, CAST(NULL AS DOUBLE) AS resgates, CAST(NULL AS BIGINT) AS numero_cotistas,
         'B3' AS fonte, source_file, sheet_row
  FROM exchange_quotes
),
staged_daily AS (
  SELECT * FROM (
    SELECT d.cnpj, d.data_cotacao, d.valor_cota, d.patrimonio_liquido, d.numero_cotistas, d.fonte, d.source_file, d.line_no,
           d.captacoes, d.resgates
    FROM daily_typed d, log_window w
    WHERE d.ref_month BETWEEN w.first_month AND w.last_month AND d.cnpj IN (SELECT cnpj FROM registry_ids)
    UNION ALL
    SELECT cnpj, data_cotacao, valor_cota, patrimonio_liquido, numero_cotistas, fonte, source_file, sheet_row,
           captacoes, resgates FROM exchange_typed
  ) WHERE data_cotacao IS NOT NULL AND valor_cota > 0 AND patrimonio_liquido IS NOT NULL
),
primary_used AS (
  SELECT count(*) > 0 AS yes FROM (
    SELECT source_file FROM monthly_positions UNION ALL SELECT source_file FROM monthly_holders
  ) f, log_window w WHERE {file_month('f.source_file')} BETWEEN w.first_month AND w.last_month
),
mp_typed AS (
  SELECT {digits('CNPJ_FUNDO')} AS cnpj, {iso('DT_COMPTC')} AS data_referencia,
         CASE WHEN TP_ATIVO IS NOT NULL AND TP_ATIVO <> '' THEN TP_ATIVO ELSE TP_APLIC END AS tipo_ativo,
         EMISSOR AS emissor, COD_ISIN AS isin, {plain('VL_MERC_POS_FINAL')} AS valor_mercado,
         {plain('QT_POS_FINAL')} AS quantidade, 'CVM' AS fonte, source_file, line_no
  FROM {current('monthly_positions')}
),
mh_typed AS (
  SELECT {digits('CNPJ_FUNDO')} AS cnpj, {iso('DT_COMPTC')} AS data_referencia,
         coalesce({to_long(plain('QT_COTISTAS'))}, 0) AS numero_cotistas, {plain('VL_PATRIM_LIQ')} AS patrimonio_liquido,
         CLASSE_COTISTAS, 'CVM' AS fonte, source_file, line_no
  FROM {current('monthly_holders')}
),
cda_keyed AS (
  SELECT source_file, {digits(resolved_id())} AS cnpj, {iso('DT_COMPTC')} AS data_referencia,
         coalesce(nullif(TP_ATIVO, ''), nullif(TP_APLIC, '')) AS tipo_ativo,
         coalesce(nullif(EMISSOR, ''), nullif(DS_ATIVO, ''), nullif(DS_ATIVO_EXTERIOR, ''),
                  nullif(NM_FUNDO_CLASSE_SUBCLASSE_COTA, ''), nullif(EMISSOR_LIGADO, '')) AS emissor,
         coalesce(nullif(CD_ISIN, ''), nullif(CD_ATIVO, ''), nullif(CD_ATIVO_BV_MERC, '')) AS isin,
         {comma('VL_MERC_POS_FINAL')} AS valor_mercado
  FROM {current('cda_positions', member=True)}
  WHERE source_file NOT IN {TRUNCATED}
),
cda_consolidated AS (
  SELECT source_file, cnpj, data_referencia, tipo_ativo, emissor, isin, {money_sum('valor_mercado')} AS valor_mercado, 'CVM' AS fonte
  FROM cda_keyed WHERE cnpj <> '' AND data_referencia IS NOT NULL AND valor_mercado > 0
  GROUP BY ALL
),
pl_consolidated AS (
  SELECT source_file, cnpj, data_referencia, {money_sum('v')} AS patrimonio_liquido FROM (
    SELECT source_file, {digits(resolved_id())} AS cnpj, {iso('DT_COMPTC')} AS data_referencia, {comma('VL_PATRIM_LIQ')} AS v
    FROM {current('cda_net_assets', member=True)} WHERE source_file NOT IN {TRUNCATED}
  ) WHERE cnpj <> '' AND data_referencia IS NOT NULL AND v IS NOT NULL
  GROUP BY ALL
),
profile_rows AS (
  SELECT source_file, cnpj, data_referencia, total FROM (
    SELECT source_file, {digits(resolved_id())} AS cnpj, {iso('DT_COMPTC')} AS data_referencia,
           try_cast(round_even(PROFILE_TOTAL, 0) AS BIGINT) AS total
    FROM {current('holder_profiles')} WHERE source_file NOT IN {TRUNCATED}
  ) WHERE cnpj <> '' AND data_referencia IS NOT NULL
),
staged_holdings AS (
  SELECT cnpj, data_referencia, tipo_ativo, emissor, isin, valor_mercado, fonte FROM mp_typed, log_window w
  WHERE (SELECT yes FROM primary_used) AND {file_month()} BETWEEN w.first_month AND w.last_month
    AND cnpj IN (SELECT cnpj FROM registry_ids) AND valor_mercado > 0
),
staged_holders AS (
  SELECT cnpj, data_referencia, numero_cotistas, patrimonio_liquido FROM mh_typed, log_window w
  WHERE (SELECT yes FROM primary_used) AND {file_month()} BETWEEN w.first_month AND w.last_month
    AND cnpj IN (SELECT cnpj FROM registry_ids) AND data_referencia IS NOT NULL
),
returns AS (
  SELECT cnpj, data_cotacao AS data, source_file, line_no, fonte, valor_cota, patrimonio_liquido, numero_cotistas,
         (CASE WHEN fonte = 'B3' THEN 1 ELSE 0 END) AS o1,
         {rnd("coalesce((valor_cota / lag(valor_cota) OVER w - 1) * 100, 0)", 4)} AS retorno_pct
  FROM staged_daily
  WINDOW w AS (PARTITION BY cnpj ORDER BY data_cotacao, CASE WHEN fonte = 'B3' THEN 1 ELSE 0 END, source_file, line_no)
),
daily_series AS (
  SELECT cnpj, data, {rnd('valor_cota', 6)} AS valor_cota, coalesce({rnd('patrimonio_liquido', 2)}, 0.0) AS patrimonio_liquido,
         coalesce(numero_cotistas, 0) AS numero_cotistas, retorno_pct, o1, source_file, line_no
  FROM returns WHERE cnpj IN (SELECT cnpj FROM registry_ids)
),
snapshot AS (
  SELECT cnpj, data, {rnd('valor_cota', 6)} AS valor_cota, {rnd('patrimonio_liquido', 2)} AS patrimonio_liquido,
         numero_cotistas, retorno_pct FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY data DESC, o1 DESC, source_file DESC, line_no DESC) AS n
    FROM returns WHERE cnpj IN (SELECT cnpj FROM registry_ids)) WHERE n = 1
),
holders_series AS (
  SELECT cnpj, data_referencia AS data, coalesce(numero_cotistas, 0) AS numero_cotistas,
         coalesce({rnd('patrimonio_liquido', 2)}, 0.0) AS patrimonio_liquido FROM staged_holders
),
last_holders AS (
  SELECT cnpj, data_referencia AS data, numero_cotistas, {rnd('patrimonio_liquido', 2)} AS patrimonio_liquido FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY data_referencia DESC, numero_cotistas DESC NULLS LAST,
                                  patrimonio_liquido DESC NULLS LAST) AS n FROM staged_holders) WHERE n = 1
),
latest_positions AS (
  SELECT h.* FROM staged_holdings h
  JOIN (SELECT cnpj, max(data_referencia) AS d FROM staged_holdings GROUP BY cnpj) m
    ON h.cnpj = m.cnpj AND h.data_referencia = m.d
),
by_type AS (
  SELECT cnpj, data, tipo_ativo, valor_mercado,
         {rnd("coalesce(valor_mercado / nullif(sum(valor_mercado::DECIMAL(38,2)) OVER (PARTITION BY cnpj, data)::DOUBLE, 0), 0) * 100", 2)} AS percentual
  FROM (
    SELECT cnpj, data_referencia AS data, tipo_ativo, {rnd(money_sum('valor_mercado'), 2)} AS valor_mercado,
           {money_sum('valor_mercado')} AS v
    FROM staged_holdings GROUP BY cnpj, data_referencia, tipo_ativo
  ) WHERE v > 0
),
by_asset AS (
  SELECT h.cnpj, h.data_referencia AS data, tipo_ativo, emissor, isin, {rnd('valor_mercado', 2)} AS valor_mercado,
         {rnd("coalesce(valor_mercado / nullif(t.total, 0), 0) * 100", 4)} AS percentual
  FROM staged_holdings h
  JOIN (SELECT cnpj, data_referencia, {money_sum('valor_mercado')} AS total FROM staged_holdings GROUP BY ALL) t
    ON h.cnpj = t.cnpj AND h.data_referencia = t.data_referencia
  WHERE valor_mercado > 0
)
"""

PROFILE_TOTAL = " + ".join(
    f"coalesce({comma(c)}, 0)"
    for c in [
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
)
BASE_CTES = BASE_CTES.replace("PROFILE_TOTAL", f"(0.0 + {PROFILE_TOTAL})")


def with_base(body: str) -> str:
    return f"WITH {BASE_CTES.strip()}\n{body.strip()}\n"


# ---- statements ----------------------------------------------------------------------

INGEST_DAILY_REPORTS_SQL = with_base(
    """SELECT cnpj, data_cotacao, valor_total, valor_cota, patrimonio_liquido, captacoes, resgates, numero_cotistas,
       fonte, TP_FUNDO, ID_SUBCLASSE, source_file, line_no FROM daily_typed"""
)
INGEST_MONTHLY_POSITIONS_SQL = with_base("SELECT * FROM mp_typed")
INGEST_MONTHLY_HOLDERS_SQL = with_base("SELECT * FROM mh_typed")
INGEST_CDA_POSITIONS_SQL = with_base("SELECT * FROM cda_consolidated")
CONSOLIDATED_NET_ASSETS_SQL = with_base("SELECT * FROM pl_consolidated")
INGEST_HOLDER_PROFILES_SQL = with_base(
    """, holders AS (SELECT cnpj, data_referencia, sum(total) AS numero_cotistas FROM profile_rows GROUP BY ALL)
SELECT h.cnpj, h.data_referencia, h.numero_cotistas::BIGINT AS numero_cotistas, p.patrimonio_liquido, 'CVM' AS fonte
FROM holders h LEFT JOIN pl_consolidated p ON h.cnpj = p.cnpj AND h.data_referencia = p.data_referencia
UNION ALL
SELECT cnpj, data_referencia, 0::BIGINT, patrimonio_liquido, 'CVM' FROM pl_consolidated
WHERE NOT EXISTS (SELECT 1 FROM holders)""".replace(", holders AS", "SELECT * FROM (WITH holders AS", 1)
    + ")"
)
INGEST_EXCHANGE_QUOTES_SQL = with_base("SELECT * FROM exchange_typed")
FUND_DIMENSION_SQL = with_base("SELECT * FROM dim_fundo")


def _distinct_dim(col: str) -> str:
    return f"SELECT DISTINCT {col} FROM fund_registry WHERE {col} IS NOT NULL AND {col} <> ''"


DIM_GESTORA_SQL = _distinct_dim("gestora")
DIM_CATEGORIA_CVM_SQL = _distinct_dim("categoria_cvm")
DIM_CLASSE_ANBIMA_SQL = _distinct_dim("classe_anbima")

MALFORMED_CNPJ_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, raw AS raw_id, count(*)::BIGINT AS rows FROM (SELECT {e} AS raw FROM {t}) "
    f"WHERE raw IS NOT NULL AND length({digits('raw')}) <> 14 GROUP BY raw"
    for t, e in [
        ("daily_reports", resolved_id()),
        ("cda_positions", resolved_id()),
        ("cda_net_assets", resolved_id()),
        ("holder_profiles", resolved_id()),
        ("monthly_positions", "CNPJ_FUNDO"),
        ("monthly_holders", "CNPJ_FUNDO"),
        ("exchange_quotes", "coalesce(cnpj_do_fundo, cnpj)"),
        ("fund_registry", "cnpj"),
    ]
)

ENRICHED_DAILY_QUOTES_SQL = with_base(
    """SELECT d.cnpj, d.data_cotacao, d.valor_cota, d.patrimonio_liquido, d.numero_cotistas, d.fonte,
       f.nome, f.categoria_cvm, f.gestora, f.classe_anbima, f.grupo_looker
FROM staged_daily d LEFT JOIN dim_fundo f ON d.cnpj = f.cnpj"""
)


def _rollup(dim: str) -> str:
    return f"""SELECT d.data_cotacao, f.{dim}, {nav_sum('d.valor_cota')} / count(d.valor_cota) AS valor_cota,
       coalesce({money_sum('d.patrimonio_liquido')}, 0.0) AS patrimonio_liquido
FROM staged_daily d LEFT JOIN dim_fundo f ON d.cnpj = f.cnpj GROUP BY d.data_cotacao, f.{dim}"""


CURATED_COTAS_POR_CATEGORIA_SQL = with_base(_rollup("categoria_cvm"))
CURATED_COTAS_POR_GESTORA_SQL = with_base(_rollup("gestora"))
CURATED_COTAS_POR_GRUPO_LOOKER_SQL = with_base(_rollup("grupo_looker"))
STACKED_ROLLUPS = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, data_cotacao, {d} AS valor, valor_cota, patrimonio_liquido FROM ({_rollup(d)})"
    for d in ("categoria_cvm", "gestora", "grupo_looker")
)
BUILD_CURATED_ROLLUPS_SQL = with_base(STACKED_ROLLUPS)
CURATED_DRILLDOWN_SQL = with_base(
    f"""SELECT data_cotacao, valor, valor_cota, patrimonio_liquido FROM ({STACKED_ROLLUPS})
WHERE dimension = 'categoria_cvm' ORDER BY valor NULLS LAST, data_cotacao"""
)
MONTH_OVER_MONTH_SQL = with_base(
    f""", monthly AS (
  SELECT dimension, valor, date_trunc('month', data_cotacao)::DATE AS month,
         arg_max(valor_cota, data_cotacao) AS valor_cota, arg_max(patrimonio_liquido, data_cotacao) AS patrimonio_liquido
  FROM ({STACKED_ROLLUPS}) GROUP BY ALL
)
SELECT m.dimension, m.valor, m.month, m.valor_cota, m.patrimonio_liquido,
       CASE WHEN p.valor_cota <> 0 THEN (m.valor_cota / p.valor_cota - 1) * 100 END AS nav_change_pct,
       CASE WHEN p.patrimonio_liquido <> 0 THEN (m.patrimonio_liquido / p.patrimonio_liquido - 1) * 100 END AS pl_change_pct
FROM monthly m LEFT JOIN monthly p
  ON m.dimension = p.dimension AND m.valor IS NOT DISTINCT FROM p.valor AND p.month = (m.month - INTERVAL 1 MONTH)::DATE"""
    .replace(", monthly AS (", "SELECT * FROM (WITH monthly AS (", 1)
    + ")"
)

DAILY_RETURNS_SQL = with_base("SELECT cnpj, data, source_file, line_no, valor_cota, retorno_pct FROM returns")
DAILY_SERIES_SQL = with_base(
    "SELECT cnpj, data, valor_cota, patrimonio_liquido, numero_cotistas, retorno_pct FROM daily_series"
)
LATEST_DAILY_SNAPSHOT_SQL = with_base(
    "SELECT cnpj, data, valor_cota, patrimonio_liquido, numero_cotistas FROM snapshot"
)
HOLDERS_SERIES_SQL = with_base("SELECT * FROM holders_series")
LATEST_HOLDERS_SQL = with_base("SELECT * FROM last_holders")
FUND_SUMMARY_SQL = with_base(
    """SELECT f.position, f.cnpj, CASE WHEN f.nome IS NOT NULL AND f.nome <> '' THEN f.nome ELSE f.cnpj END AS display_name,
       f.categoria_cvm, f.gestora, s.data, s.valor_cota, s.patrimonio_liquido,
       coalesce(h.numero_cotistas, s.numero_cotistas) AS numero_cotistas
FROM dim_fundo f LEFT JOIN snapshot s ON f.cnpj = s.cnpj LEFT JOIN last_holders h ON f.cnpj = h.cnpj"""
)
FUND_COVERAGE_SQL = with_base(
    """SELECT r.cnpj, coalesce(d.n, 0)::BIGINT AS daily_records, coalesce(h.n, 0)::BIGINT AS cotistas_records,
       coalesce(t.n, 0)::BIGINT AS carteira_records, coalesce(t.n, 0) > 0 AS has_carteira
FROM registry_ids r
LEFT JOIN (SELECT cnpj, count(*) AS n FROM daily_series GROUP BY cnpj) d ON r.cnpj = d.cnpj
LEFT JOIN (SELECT cnpj, count(*) AS n FROM holders_series GROUP BY cnpj) h ON r.cnpj = h.cnpj
LEFT JOIN (SELECT cnpj, count(*) AS n FROM by_type GROUP BY cnpj) t ON r.cnpj = t.cnpj"""
)
CATEGORY_DAILY_RETURNS_SQL = with_base(
    """SELECT r.data, f.categoria_cvm, sum(r.retorno_pct::DECIMAL(38,4))::DOUBLE / count(*) AS mean_retorno_pct,
       count(*)::BIGINT AS n
FROM returns r LEFT JOIN dim_fundo f ON r.cnpj = f.cnpj GROUP BY r.data, f.categoria_cvm"""
)
MANAGER_LATEST_NET_ASSETS_SQL = with_base(
    """SELECT p.gestora, count(s.data)::BIGINT AS funds_reporting,
       coalesce(sum(s.patrimonio_liquido::DECIMAL(38,2))::DOUBLE, 0.0) AS patrimonio_liquido, max(s.data) AS last_date
FROM (SELECT DISTINCT gestora, cnpj FROM dim_fundo) p LEFT JOIN snapshot s ON p.cnpj = s.cnpj GROUP BY p.gestora"""
)
FUND_HISTORY_SQL = with_base(
    """SELECT cnpj, data, valor_cota, patrimonio_liquido, numero_cotistas, retorno_pct FROM daily_series
WHERE cnpj = (SELECT arg_min(cnpj, position) FROM dim_fundo)"""
)
SEARCH_FUNDS_SQL = with_base(
    """SELECT position, cnpj, nome, categoria_cvm, gestora FROM dim_fundo
WHERE contains(lower(strip_accents(coalesce(nome, ''))), 'acoes') OR contains(cnpj, 'acoes')"""
)

LATEST_POSITIONS_SQL = with_base("SELECT * FROM latest_positions")
LATEST_PORTFOLIO_TOTAL_SQL = with_base(
    f"""SELECT r.cnpj, t.data, coalesce({rnd('t.total', 2)}, 0.0) AS total FROM registry_ids r
LEFT JOIN (SELECT cnpj, max(data_referencia) AS data, {money_sum('valor_mercado')} AS total FROM latest_positions GROUP BY cnpj) t
  ON r.cnpj = t.cnpj"""
)
TOP_HOLDINGS_SQL = with_base(
    f"""SELECT cnpj, data_referencia AS data, rank::INTEGER AS rank, tipo_ativo, emissor, isin,
       {rnd('valor_mercado', 2)} AS valor_mercado,
       {rnd('coalesce(valor_mercado / nullif(total, 0), 0) * 100', 2)} AS percentual
FROM (
  SELECT l.*, t.total, row_number() OVER (PARTITION BY l.cnpj ORDER BY valor_mercado DESC, tipo_ativo ASC NULLS LAST,
                                          emissor ASC NULLS LAST, isin ASC NULLS LAST) AS rank
  FROM latest_positions l JOIN (SELECT cnpj, {money_sum('valor_mercado')} AS total FROM latest_positions GROUP BY cnpj) t
    ON l.cnpj = t.cnpj
) WHERE rank <= 10"""
)
ALLOCATION_BY_TYPE_SQL = with_base("SELECT * FROM by_type")
ALLOCATION_BY_ASSET_SQL = with_base("SELECT * FROM by_asset")
POSITIONS_ON_DATE_SQL = with_base(
    """SELECT a.* FROM by_asset a JOIN (
  SELECT cnpj, coalesce(max(CASE WHEN data = (SELECT min(data) FROM by_asset) THEN data END), max(data)) AS d
  FROM by_asset GROUP BY cnpj) c ON a.cnpj = c.cnpj AND a.data = c.d"""
)
ISSUER_EXPOSURE_SQL = with_base(
    f"""SELECT emissor, {money_sum('valor_mercado')} AS valor_mercado, count(DISTINCT cnpj)::BIGINT AS funds,
       coalesce({money_sum('valor_mercado')} / nullif((SELECT {money_sum('valor_mercado')} FROM latest_positions), 0), 0) * 100
         AS percentual
FROM latest_positions GROUP BY emissor"""
)
ALLOCATION_TIMELINE_SQL = with_base(
    """, labelled AS (
  SELECT cnpj, data, CASE WHEN tipo_ativo IS NOT NULL AND tipo_ativo <> '' THEN tipo_ativo ELSE 'Não classificado' END AS label,
         percentual FROM by_type
)
SELECT g.cnpj, g.data, g.label AS tipo_ativo, coalesce(s.p, 0.0) AS percentual
FROM (SELECT DISTINCT d.cnpj, d.data, l.label FROM labelled d JOIN (SELECT DISTINCT cnpj, label FROM labelled) l ON d.cnpj = l.cnpj) g
LEFT JOIN (SELECT cnpj, data, label, sum(percentual::DECIMAL(38,2))::DOUBLE AS p FROM labelled GROUP BY ALL) s
  ON g.cnpj = s.cnpj AND g.data = s.data AND g.label = s.label""".replace(", labelled AS (", "SELECT * FROM (WITH labelled AS (", 1)
    + ")"
)

REFERENCE_SQL: dict[str, str] = {
    "ingest_daily_reports": INGEST_DAILY_REPORTS_SQL,
    "ingest_monthly_positions": INGEST_MONTHLY_POSITIONS_SQL,
    "ingest_monthly_holders": INGEST_MONTHLY_HOLDERS_SQL,
    "ingest_cda_positions": INGEST_CDA_POSITIONS_SQL,
    "consolidated_net_assets": CONSOLIDATED_NET_ASSETS_SQL,
    "ingest_holder_profiles": INGEST_HOLDER_PROFILES_SQL,
    "ingest_exchange_quotes": INGEST_EXCHANGE_QUOTES_SQL,
    "fund_dimension": FUND_DIMENSION_SQL,
    "dim_gestora": DIM_GESTORA_SQL,
    "dim_categoria_cvm": DIM_CATEGORIA_CVM_SQL,
    "dim_classe_anbima": DIM_CLASSE_ANBIMA_SQL,
    "enriched_daily_quotes": ENRICHED_DAILY_QUOTES_SQL,
    "curated_cotas_por_categoria": CURATED_COTAS_POR_CATEGORIA_SQL,
    "curated_cotas_por_gestora": CURATED_COTAS_POR_GESTORA_SQL,
    "curated_cotas_por_grupo_looker": CURATED_COTAS_POR_GRUPO_LOOKER_SQL,
    "build_curated_rollups": BUILD_CURATED_ROLLUPS_SQL,
    "curated_drilldown": CURATED_DRILLDOWN_SQL,
    "month_over_month": MONTH_OVER_MONTH_SQL,
    "daily_returns": DAILY_RETURNS_SQL,
    "daily_series": DAILY_SERIES_SQL,
    "latest_daily_snapshot": LATEST_DAILY_SNAPSHOT_SQL,
    "holders_series": HOLDERS_SERIES_SQL,
    "latest_holders": LATEST_HOLDERS_SQL,
    "fund_summary": FUND_SUMMARY_SQL,
    "fund_coverage": FUND_COVERAGE_SQL,
    "category_daily_returns": CATEGORY_DAILY_RETURNS_SQL,
    "manager_latest_net_assets": MANAGER_LATEST_NET_ASSETS_SQL,
    "fund_history": FUND_HISTORY_SQL,
    "search_funds": SEARCH_FUNDS_SQL,
    "latest_positions": LATEST_POSITIONS_SQL,
    "latest_portfolio_total": LATEST_PORTFOLIO_TOTAL_SQL,
    "top_holdings": TOP_HOLDINGS_SQL,
    "allocation_by_type": ALLOCATION_BY_TYPE_SQL,
    "allocation_by_asset": ALLOCATION_BY_ASSET_SQL,
    "positions_on_date": POSITIONS_ON_DATE_SQL,
    "issuer_exposure": ISSUER_EXPOSURE_SQL,
    "allocation_timeline": ALLOCATION_TIMELINE_SQL,
}


# ---- first landings (incremental staging) ------------------------------------------------


def first_landing(table: str, member: bool = False) -> str:
    key = "source_file, member, line_no, landed_at" if member else "source_file, line_no, landed_at"
    return f"""(SELECT DISTINCT ON ({key}) t.* FROM {table} t
  JOIN (SELECT source_file AS sf, min(landed_at) AS mn FROM {table} GROUP BY source_file) v
    ON t.source_file = v.sf AND t.landed_at = v.mn)"""


TRUNCATED_FIRST = """(SELECT file_name FROM (
    SELECT file_name, bytes_received, content_length,
           row_number() OVER (PARTITION BY file_name ORDER BY fetched_at, fetch_id) AS n
    FROM download_log WHERE http_status = 200) WHERE n = 1 AND bytes_received < content_length)"""

STREAM_DAILY_REPORTS_SQL = f"""
SELECT {digits(resolved_id())} AS cnpj, {iso('DT_COMPTC')} AS data_cotacao,
       {plain('VL_TOTAL')} AS valor_total, {plain('VL_QUOTA')} AS valor_cota,
       {plain('VL_PATRIM_LIQ')} AS patrimonio_liquido, {plain('CAPTC_DIA')} AS captacoes,
       {plain('RESG_DIA')} AS resgates, coalesce({to_long(plain('NR_COTST'))}, 0) AS numero_cotistas,
       'CVM' AS fonte, TP_FUNDO, ID_SUBCLASSE, source_file, line_no
FROM {first_landing('daily_reports')}
"""

STREAM_CDA_POSITIONS_SQL = f"""
SELECT source_file, cnpj, data_referencia, tipo_ativo, emissor, isin, {money_sum('valor_mercado')} AS valor_mercado, 'CVM' AS fonte
FROM (
  SELECT source_file, {digits(resolved_id())} AS cnpj, {iso('DT_COMPTC')} AS data_referencia,
         coalesce(nullif(TP_ATIVO, ''), nullif(TP_APLIC, '')) AS tipo_ativo,
         coalesce(nullif(EMISSOR, ''), nullif(DS_ATIVO, ''), nullif(DS_ATIVO_EXTERIOR, ''),
                  nullif(NM_FUNDO_CLASSE_SUBCLASSE_COTA, ''), nullif(EMISSOR_LIGADO, '')) AS emissor,
         coalesce(nullif(CD_ISIN, ''), nullif(CD_ATIVO, ''), nullif(CD_ATIVO_BV_MERC, '')) AS isin,
         {comma('VL_MERC_POS_FINAL')} AS valor_mercado
  FROM {first_landing('cda_positions', member=True)}
  WHERE source_file NOT IN {TRUNCATED_FIRST}
) WHERE cnpj <> '' AND data_referencia IS NOT NULL AND valor_mercado > 0
GROUP BY ALL
"""

STREAM_HOLDER_PROFILES_SQL = f"""
SELECT cnpj, data_referencia, sum(total)::BIGINT AS numero_cotistas FROM (
  SELECT {digits(resolved_id())} AS cnpj, {iso('DT_COMPTC')} AS data_referencia,
         try_cast(round_even(PROFILE_TOTAL, 0) AS BIGINT) AS total
  FROM {first_landing('holder_profiles')} WHERE source_file NOT IN {TRUNCATED_FIRST}
) WHERE cnpj <> '' AND data_referencia IS NOT NULL
GROUP BY ALL
""".replace("PROFILE_TOTAL", f"(0.0 + {PROFILE_TOTAL})")

STREAM_EXCHANGE_QUOTES_SQL = INGEST_EXCHANGE_QUOTES_SQL
READ_FUND_DOCUMENTS_SQL = DAILY_SERIES_SQL

# ---- saved tables ---------------------------------------------------------------------------

_DIM_COUNTS = """
SELECT 'dim_fundo', count(*) FROM dim_fundo
UNION ALL SELECT 'dim_gestora', count(DISTINCT gestora) FROM fund_registry WHERE gestora IS NOT NULL AND gestora <> ''
UNION ALL SELECT 'dim_categoria_cvm', count(DISTINCT categoria_cvm) FROM fund_registry
  WHERE categoria_cvm IS NOT NULL AND categoria_cvm <> ''
UNION ALL SELECT 'dim_classe_anbima', count(DISTINCT classe_anbima) FROM fund_registry
  WHERE classe_anbima IS NOT NULL AND classe_anbima <> ''"""

STAGED_COUNTS = f"""SELECT * FROM (
SELECT 'fato_cota_diaria' AS table_name, count(*) AS rows FROM staged_daily
UNION ALL SELECT 'fato_carteira_mensal', count(*) FROM staged_holdings
UNION ALL SELECT 'fato_cotistas_mensal', count(*) FROM staged_holders
UNION ALL {_DIM_COUNTS.strip()}
)"""

BUILD_STAGING_TABLES_SQL = with_base(f"SELECT table_name, rows::BIGINT AS rows FROM ({STAGED_COUNTS})")
SAVE_TABLES_CSV_SQL = BUILD_STAGING_TABLES_SQL

BUILD_STAR_SCHEMA_SQL = with_base(
    f"""SELECT table_name, rows::BIGINT AS rows FROM (
SELECT 'fato_cota_diaria' AS table_name, count(*) AS rows FROM daily_typed d, log_window w
  WHERE d.ref_month BETWEEN w.first_month AND w.last_month AND d.cnpj IN (SELECT cnpj FROM registry_ids)
UNION ALL SELECT 'fato_carteira_mensal', count(*) FROM mp_typed, log_window w
  WHERE (SELECT yes FROM primary_used) AND {file_month()} BETWEEN w.first_month AND w.last_month
    AND cnpj IN (SELECT cnpj FROM registry_ids)
UNION ALL SELECT 'fato_cotistas_mensal', count(*) FROM mh_typed, log_window w
  WHERE (SELECT yes FROM primary_used) AND {file_month()} BETWEEN w.first_month AND w.last_month
    AND cnpj IN (SELECT cnpj FROM registry_ids)
UNION ALL {_DIM_COUNTS.strip()}
)"""
)

PUBLISH_SAVED_TABLES_SQL = with_base(
    f"""SELECT 'staging' AS layer, table_name, rows::BIGINT AS rows FROM ({STAGED_COUNTS})
UNION ALL
SELECT 'curated', 'curated_cotas_por_' || CASE dimension WHEN 'categoria_cvm' THEN 'categoria' ELSE dimension END,
       count(*)::BIGINT FROM ({STACKED_ROLLUPS}) GROUP BY dimension"""
)

EXPORT_FUND_INDEX_SQL = with_base(
    """SELECT f.position, f.cnpj, f.nome, f.categoria_cvm, f.gestora, f.classe_anbima, f.grupo_looker,
       'funds/' || f.cnpj || '.json' AS dataset_path,
       coalesce(d.n, 0)::BIGINT AS daily_records, coalesce(h.n, 0)::BIGINT AS cotistas_records,
       coalesce(t.n, 0) > 0 AS has_carteira
FROM dim_fundo f
LEFT JOIN (SELECT cnpj, count(*) AS n FROM daily_series GROUP BY cnpj) d ON f.cnpj = d.cnpj
LEFT JOIN (SELECT cnpj, count(*) AS n FROM holders_series GROUP BY cnpj) h ON f.cnpj = h.cnpj
LEFT JOIN (SELECT cnpj, count(*) AS n FROM by_type GROUP BY cnpj) t ON f.cnpj = t.cnpj"""
)

# ---- window reports ----------------------------------------------------------------------

FILE_LOAD_REPORT_SQL = with_base(
    f""", expected AS (
  SELECT (w.last_month - to_months(i))::DATE AS ref_month, f.feed, f.prefix || strftime((w.last_month - to_months(i))::DATE, '%Y%m') || f.suffix AS file_name
  FROM log_window w, range(0, (date_diff('month', w.first_month, w.last_month) + 1)::BIGINT) r(i),
       (VALUES ('daily', 'inf_diario_fi_', '.zip'), ('mensal', 'inf_mensal_fi_', '.zip'),
               ('cda', 'cda_fi_', '.zip'), ('perfil', 'perfil_mensal_fi_', '.csv')) f(feed, prefix, suffix)
),
fetch_status AS (
  SELECT file_name, CASE WHEN bytes_received < content_length THEN 'corrupt' ELSE 'ok' END AS status FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, fetch_id DESC) AS n
    FROM download_log WHERE http_status = 200) WHERE n = 1
),
counts AS (
  SELECT 'daily' AS feed, source_file, count(*) AS n FROM {current('daily_reports')} GROUP BY ALL
  UNION ALL SELECT 'mensal', source_file, count(*) FROM {current('monthly_positions')} GROUP BY ALL
  UNION ALL SELECT 'mensal', source_file, count(*) FROM {current('monthly_holders')} GROUP BY ALL
  UNION ALL SELECT 'cda', source_file, count(*) FROM {current('cda_positions', member=True)} GROUP BY ALL
  UNION ALL SELECT 'cda', source_file, count(*) FROM {current('cda_net_assets', member=True)} GROUP BY ALL
  UNION ALL SELECT 'perfil', source_file, count(*) FROM {current('holder_profiles')} GROUP BY ALL
)
SELECT e.ref_month, e.feed, e.file_name, coalesce(f.status, 'missing') AS status,
       (CASE WHEN coalesce(f.status, 'missing') = 'ok'
             THEN coalesce((SELECT sum(n) FROM counts c WHERE c.feed = e.feed AND c.source_file = e.file_name), 0)
             ELSE 0 END)::BIGINT AS rows
FROM expected e LEFT JOIN fetch_status f ON e.file_name = f.file_name""".replace(", expected AS (", "SELECT * FROM (WITH expected AS (", 1)
    + ")"
)

MONTHLY_SOURCE_FALLBACK_SQL = with_base(
    f""", fallback_months AS (
  SELECT DISTINCT {file_month()} AS m FROM cda_consolidated WHERE cnpj IN (SELECT cnpj FROM registry_ids)
  UNION SELECT DISTINCT {file_month()} FROM profile_rows WHERE cnpj IN (SELECT cnpj FROM registry_ids)
),
candidates AS (
  SELECT s, (w.first_month - to_months(s))::DATE AS f, (w.last_month - to_months(s))::DATE AS l
  FROM log_window w, (VALUES (3), (4), (5), (6)) v(s)
),
chosen AS (
  SELECT min(s) AS s FROM candidates c WHERE EXISTS (SELECT 1 FROM fallback_months WHERE m BETWEEN c.f AND c.l)
)
SELECT CASE WHEN p.yes THEN 'primary' WHEN ch.s IS NOT NULL THEN 'fallback' ELSE 'none' END AS source,
       CASE WHEN p.yes THEN 0 ELSE ch.s END::INTEGER AS chosen_skip,
       CASE WHEN p.yes THEN w.first_month WHEN ch.s IS NOT NULL THEN (w.first_month - to_months(ch.s))::DATE END AS first_month,
       CASE WHEN p.yes THEN w.last_month WHEN ch.s IS NOT NULL THEN (w.last_month - to_months(ch.s))::DATE END AS last_month
FROM primary_used p, chosen ch, log_window w""".replace(", fallback_months AS (", "SELECT * FROM (WITH fallback_months AS (", 1)
    + ")"
)

# ---- holdings dashboards -------------------------------------------------------------------

RANKED_COMPOSITION_SQL = with_base(
    f"""SELECT cnpj, data, rank::INTEGER AS rank, tipo_ativo, emissor, isin, valor_mercado, percentual,
       {rnd('percentual', 2)} AS chart_percentual FROM (
  SELECT a.*, row_number() OVER (PARTITION BY a.cnpj ORDER BY valor_mercado DESC, tipo_ativo ASC NULLS LAST,
                                 emissor ASC NULLS LAST, isin ASC NULLS LAST) AS rank
  FROM by_asset a JOIN (
    SELECT cnpj, coalesce(max(CASE WHEN data = (SELECT min(data) FROM by_asset) THEN data END), max(data)) AS d
    FROM by_asset GROUP BY cnpj) c ON a.cnpj = c.cnpj AND a.data = c.d)"""
)


def _asset_label() -> str:
    issuer = "CASE WHEN emissor IS NOT NULL AND emissor <> '' THEN emissor ELSE 'Sem emissor' END"
    suffix = "CASE WHEN isin IS NOT NULL AND isin <> '' THEN ' (' || isin || ')' ELSE '' END"
    return f"({issuer} || {suffix})"


ASSET_WEIGHT_TOTALS_SQL = with_base(
    f"""SELECT cnpj, asset_key, arg_min(label, ord) AS label, sum(percentual::DECIMAL(38,4))::DOUBLE AS score FROM (
  SELECT cnpj, percentual, {_asset_label()} AS label,
         CASE WHEN isin IS NOT NULL AND isin <> '' THEN isin ELSE {_asset_label()} END AS asset_key,
         row_number() OVER (PARTITION BY cnpj ORDER BY data, tipo_ativo NULLS LAST, emissor NULLS LAST, isin NULLS LAST) AS ord
  FROM by_asset) GROUP BY cnpj, asset_key"""
)

TOP_ASSETS_HISTORY_SQL = with_base(
    f""", assets AS (
  SELECT cnpj, data, percentual,
         CASE WHEN isin IS NOT NULL AND isin <> '' THEN isin ELSE {_asset_label()} END AS asset_key,
         {_asset_label()} AS label,
         row_number() OVER (PARTITION BY cnpj ORDER BY data, tipo_ativo NULLS LAST, emissor NULLS LAST, isin NULLS LAST) AS ord
  FROM by_asset
),
scores AS (
  SELECT cnpj, asset_key, arg_min(label, ord) AS label, sum(percentual::DECIMAL(38,4))::DOUBLE AS score FROM assets GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY score DESC, asset_key) AS rk,
         count(*) OVER (PARTITION BY cnpj) AS n_assets FROM scores
),
series AS (
  SELECT DISTINCT cnpj, CASE WHEN rk <= 8 THEN label ELSE 'Outros' END AS serie FROM ranked WHERE rk <= 8 OR n_assets > 8
),
sums AS (
  SELECT a.cnpj, a.data, CASE WHEN r.rk <= 8 THEN r.label ELSE 'Outros' END AS serie,
         sum(a.percentual::DECIMAL(38,4))::DOUBLE AS p
  FROM assets a JOIN ranked r ON a.cnpj = r.cnpj AND a.asset_key = r.asset_key GROUP BY ALL
)
SELECT d.cnpj, d.data, s.serie, coalesce(x.p, 0.0) AS percentual
FROM (SELECT DISTINCT cnpj, data FROM assets) d JOIN series s ON d.cnpj = s.cnpj
LEFT JOIN sums x ON x.cnpj = d.cnpj AND x.data = d.data AND x.serie = s.serie""".replace(", assets AS (", "SELECT * FROM (WITH assets AS (", 1)
    + ")"
)

APPROX_DISTINCT_FUNDS_PER_ISSUER_SQL = with_base(
    "SELECT emissor, count(DISTINCT cnpj)::DOUBLE AS funds_estimate FROM staged_holdings WHERE emissor IS NOT NULL GROUP BY emissor"
)

REFRESH_RECENT_MONTHS_SQL = f"""
WITH log_window AS (
  SELECT strptime(max(ref_month), '%Y%m')::DATE - INTERVAL 23 MONTH AS first_month, strptime(max(ref_month), '%Y%m')::DATE AS last_month
  FROM download_log
),
first_load AS (SELECT * FROM daily_reports WHERE landed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
versions AS (SELECT source_file AS sf, max(landed_at) AS mx FROM first_load GROUP BY source_file),
first_rows AS (
  SELECT DISTINCT ON (source_file, line_no, landed_at) t.* FROM first_load t JOIN versions v ON t.source_file = v.sf AND t.landed_at = v.mx
),
refreshed AS (SELECT * FROM {current('daily_reports')}),
stored AS (
  SELECT * FROM first_rows, log_window w WHERE NOT ({file_month()} BETWEEN w.first_month AND w.last_month)
  UNION ALL
  SELECT * FROM refreshed, log_window w WHERE {file_month()} BETWEEN w.first_month AND w.last_month
)
SELECT {digits(resolved_id())} AS cnpj, {iso('DT_COMPTC')} AS data_cotacao,
       {plain('VL_TOTAL')} AS valor_total, {plain('VL_QUOTA')} AS valor_cota,
       {plain('VL_PATRIM_LIQ')} AS patrimonio_liquido, {plain('CAPTC_DIA')} AS captacoes,
       {plain('RESG_DIA')} AS resgates, coalesce({to_long(plain('NR_COTST'))}, 0) AS numero_cotistas,
       'CVM' AS fonte, TP_FUNDO, ID_SUBCLASSE, source_file, line_no, {file_month()} AS ref_month
FROM stored
"""

REFERENCE_SQL.update(
    {
        "stream_daily_reports": STREAM_DAILY_REPORTS_SQL,
        "stream_cda_positions": STREAM_CDA_POSITIONS_SQL,
        "stream_holder_profiles": STREAM_HOLDER_PROFILES_SQL,
        "stream_exchange_quotes": STREAM_EXCHANGE_QUOTES_SQL,
        "build_staging_tables": BUILD_STAGING_TABLES_SQL,
        "build_star_schema": BUILD_STAR_SCHEMA_SQL,
        "monthly_source_fallback": MONTHLY_SOURCE_FALLBACK_SQL,
        "ranked_composition": RANKED_COMPOSITION_SQL,
        "asset_weight_totals": ASSET_WEIGHT_TOTALS_SQL,
        "top_assets_history": TOP_ASSETS_HISTORY_SQL,
        "approx_distinct_funds_per_issuer": APPROX_DISTINCT_FUNDS_PER_ISSUER_SQL,
        "refresh_recent_months": REFRESH_RECENT_MONTHS_SQL,
    }
)

MONTHLY_NET_FLOWS_SQL = with_base(
    """SELECT cnpj, month, captacoes, resgates, captacao_liquida, dias, patrimonio_liquido FROM (
  SELECT cnpj, month, s_in::DOUBLE AS captacoes, s_out::DOUBLE AS resgates, (s_in - s_out)::DOUBLE AS captacao_liquida,
         dias, pl AS patrimonio_liquido FROM (
    SELECT d.cnpj AS cnpj, date_trunc('month', d.data_cotacao)::DATE AS month,
           coalesce(sum(d.captacoes::DECIMAL(38,4)), 0) AS s_in,
           coalesce(sum(d.resgates::DECIMAL(38,4)), 0) AS s_out,
           count(DISTINCT d.data_cotacao)::BIGINT AS dias,
           arg_max(d.patrimonio_liquido, (d.data_cotacao, d.source_file, d.line_no)) AS pl
    FROM daily_typed d WHERE d.data_cotacao IS NOT NULL AND d.cnpj IN (SELECT cnpj FROM registry_ids)
    GROUP BY d.cnpj, date_trunc('month', d.data_cotacao)::DATE))"""
)
REFERENCE_SQL["monthly_net_flows"] = MONTHLY_NET_FLOWS_SQL
