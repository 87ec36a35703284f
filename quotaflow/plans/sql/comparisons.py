"""Reference SQL of jobs that compare quotes, portfolios and filings over time.

Each statement is written from the job's rules and shares no steps with the Spark code:
as-of joins, range joins and set operations stand where that sorts, carries forward or
merges sketches.
"""

from __future__ import annotations

from quotaflow.plans.sql.reference import (
    STREAM_DAILY_REPORTS_SQL,
    TRUNCATED,
    comma,
    current,
    digits,
    iso,
    money_sum,
    nav_sum,
    plain,
    resolved_id,
    to_long,
    with_base,
)
from quotaflow.schemas import PROFILE_COUNT_COLUMNS


def total(x: str) -> str:
    return f"coalesce({money_sum(x)}, 0.0)"


# Every landing of the daily reports, typed, with copies of a row counted once.
LANDINGS = f"""landings AS (
  SELECT source_file, line_no, landed_at, {digits(resolved_id())} AS cnpj, {iso('DT_COMPTC')} AS data_cotacao, ID_SUBCLASSE,
         {plain('VL_TOTAL')} AS valor_total, {plain('VL_QUOTA')} AS valor_cota, {plain('VL_PATRIM_LIQ')} AS patrimonio_liquido,
         {plain('CAPTC_DIA')} AS captacoes, {plain('RESG_DIA')} AS resgates, coalesce({to_long(plain('NR_COTST'))}, 0) AS numero_cotistas
  FROM (SELECT DISTINCT ON (source_file, line_no, landed_at) * FROM daily_reports)
),
files AS (
  SELECT source_file, landed_at, lag(landed_at) OVER w AS before, lead(landed_at) OVER w AS after
  FROM (SELECT DISTINCT source_file, landed_at FROM daily_reports) WINDOW w AS (PARTITION BY source_file ORDER BY landed_at)
)"""

# The category of a fund's last registry entry.
CATEGORY = "category AS (SELECT cnpj, categoria_cvm FROM dim_fundo QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY position DESC) = 1)"

# The last quote of each registered fund and date. Of copies, the last one returns 0.
LAST_RETURNS = """last_returns AS (
  SELECT cnpj, data, valor_cota, retorno_pct FROM returns WHERE cnpj IN (SELECT cnpj FROM registry_ids)
  QUALIFY row_number() OVER (PARTITION BY cnpj, data ORDER BY o1 DESC, source_file DESC, line_no DESC, retorno_pct = 0 DESC) = 1
)"""

EXCHANGE_PRICE_GAP_SQL = with_base(
    """, listed AS (
  SELECT DISTINCT ON (source_file, sheet_row) * FROM exchange_typed WHERE cnpj <> '' AND data_cotacao IS NOT NULL AND valor_cota > 0
),
navs AS (
  SELECT cnpj, data_cotacao, valor_cota FROM daily_typed WHERE data_cotacao IS NOT NULL AND valor_cota > 0
  QUALIFY row_number() OVER (PARTITION BY cnpj, data_cotacao ORDER BY source_file DESC, line_no DESC) = 1
)
SELECT e.source_file, e.sheet_row, e.cnpj, e.data_cotacao, e.valor_cota, n.data_cotacao AS nav_date, n.valor_cota AS nav,
       (e.data_cotacao - n.data_cotacao)::INTEGER AS days_apart, (e.valor_cota / n.valor_cota - 1) * 100 AS gap_pct
FROM listed e ASOF LEFT JOIN navs n ON e.cnpj = n.cnpj AND e.data_cotacao >= n.data_cotacao"""
)

QUOTES_AS_KNOWN_AT_SQL = f"""WITH {LANDINGS},
times AS (
  SELECT unnest(generate_series(date_trunc('month', min(landed_at)) + INTERVAL 1 MONTH,
                                date_trunc('month', max(landed_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS known_at FROM files
)
SELECT t.known_at, l.cnpj, l.data_cotacao, l.valor_cota, l.patrimonio_liquido, l.source_file, l.line_no
FROM times t JOIN files f ON f.landed_at <= t.known_at AND (f.after IS NULL OR t.known_at < f.after)
JOIN landings l ON l.source_file = f.source_file AND l.landed_at = f.landed_at
WHERE l.cnpj <> '' AND l.data_cotacao IS NOT NULL AND l.valor_cota > 0
QUALIFY row_number() OVER (PARTITION BY t.known_at, l.cnpj ORDER BY l.data_cotacao DESC, l.source_file DESC, l.line_no DESC) = 1
"""

MAINTAINED_ROLLUPS_SQL = with_base(
    f""", facts AS (
  SELECT f.categoria_cvm, f.gestora, f.grupo_looker, d.data_cotacao, d.valor_cota, d.patrimonio_liquido, v.landed_at
  FROM daily_typed d JOIN dim_fundo f ON d.cnpj = f.cnpj
  JOIN (SELECT source_file, max(landed_at) AS landed_at FROM daily_reports GROUP BY source_file) v ON d.source_file = v.source_file
  WHERE d.data_cotacao IS NOT NULL AND d.valor_cota > 0 AND d.patrimonio_liquido IS NOT NULL
),
stacked AS (
  SELECT 'categoria_cvm' AS dimension, categoria_cvm AS valor, * FROM facts
  UNION ALL SELECT 'gestora', gestora, * FROM facts
  UNION ALL SELECT 'grupo_looker', grupo_looker, * FROM facts
)
SELECT dimension, data_cotacao, valor, {nav_sum('valor_cota')} / count(*) AS valor_cota,
       {money_sum('patrimonio_liquido')} AS patrimonio_liquido, count(*) AS quotes, max(landed_at) AS refreshed_at
FROM stacked GROUP BY dimension, data_cotacao, valor"""
)

LATE_DAILY_TOTALS_SQL = f"""WITH sides AS (
  SELECT s.*, l.landed_at >= s.data_cotacao + INTERVAL 45 DAY AS late FROM ({STREAM_DAILY_REPORTS_SQL}) s
  JOIN (SELECT source_file, min(landed_at) AS landed_at FROM daily_reports GROUP BY source_file) l ON s.source_file = l.source_file
  WHERE s.data_cotacao IS NOT NULL
)
SELECT data_cotacao, count(*) FILTER (NOT late) AS rows,
       {', '.join(total(f'CASE WHEN NOT late THEN {m} END') + f' AS {m}' for m in ('patrimonio_liquido', 'captacoes', 'resgates'))},
       count(*) FILTER (late) AS late_rows,
       {', '.join(total(f'CASE WHEN late THEN {m} END') + f' AS late_{m}' for m in ('patrimonio_liquido', 'captacoes', 'resgates'))}
FROM sides GROUP BY data_cotacao
"""

PORTFOLIO_OVERLAP_SQL = with_base(
    f""", held AS (
  SELECT data_referencia, cnpj, emissor, sum(valor_mercado) AS value FROM cda_consolidated GROUP BY ALL
),
shares AS (SELECT *, value / sum(value) OVER (PARTITION BY data_referencia, cnpj) * 100 AS share FROM held)
SELECT a.data_referencia, a.cnpj AS cnpj_a, b.cnpj AS cnpj_b, sum(least(a.share, b.share)) AS overlap_pct, count(*) AS shared_issuers
FROM shares a JOIN shares b ON a.data_referencia = b.data_referencia AND a.emissor = b.emissor AND a.cnpj < b.cnpj
GROUP BY ALL HAVING sum(least(a.share, b.share)) >= 50"""
)

REPORTING_GAPS_SQL = with_base(
    """, quotes AS (
  SELECT DISTINCT cnpj, data_cotacao AS day FROM daily_typed WHERE cnpj <> '' AND data_cotacao IS NOT NULL AND valor_cota > 0
),
reporting_days AS (
  SELECT day, row_number() OVER (ORDER BY day) AS number FROM (
    SELECT day, count(*) AS funds, max(count(*)) OVER (PARTITION BY date_trunc('month', day)) AS busiest FROM quotes GROUP BY day
  ) WHERE funds >= busiest / 2
),
present AS (SELECT cnpj, day, number FROM quotes JOIN reporting_days USING (day)),
starts AS (
  SELECT p.cnpj, p.number FROM present p ANTI JOIN present q ON p.cnpj = q.cnpj AND p.number = q.number + 1
),
ends AS (
  SELECT p.cnpj, p.number FROM present p ANTI JOIN present q ON p.cnpj = q.cnpj AND p.number = q.number - 1
),
periods AS (
  SELECT s.cnpj, s.number AS first, min(e.number) AS last, lead(s.number) OVER (PARTITION BY s.cnpj ORDER BY s.number) AS next
  FROM starts s JOIN ends e ON s.cnpj = e.cnpj AND e.number >= s.number GROUP BY s.cnpj, s.number
)
SELECT p.cnpj, f.day AS first_day, l.day AS last_day, p.last - p.first + 1 AS days, p.next - p.last - 1 AS missing_after
FROM periods p JOIN reporting_days f ON p.first = f.number JOIN reporting_days l ON p.last = l.number"""
)

CATEGORY_BETA_SQL = with_base(
    f""", {CATEGORY}, {LAST_RETURNS},
own AS (
  SELECT r.cnpj, r.data, c.categoria_cvm, r.retorno_pct FROM last_returns r JOIN category c ON r.cnpj = c.cnpj
  WHERE r.data > (SELECT min(data) FROM last_returns f WHERE f.cnpj = r.cnpj)
),
means AS (SELECT categoria_cvm, data, {money_sum('retorno_pct')} / count(*) AS mean FROM own GROUP BY ALL),
pairs AS (SELECT o.*, m.mean FROM own o JOIN means m ON o.data = m.data AND o.categoria_cvm IS NOT DISTINCT FROM m.categoria_cvm)
SELECT p.cnpj, p.data, p.categoria_cvm, count(*) AS observations,
       CASE WHEN count(*) >= 20 AND min(w.mean) < max(w.mean) THEN regr_slope(w.retorno_pct, w.mean) END AS beta
FROM pairs p JOIN pairs w ON p.cnpj = w.cnpj AND w.data BETWEEN p.data - 89 AND p.data
GROUP BY p.cnpj, p.data, p.categoria_cvm"""
)

# Exact numbers; the job's estimates are exact as well for up to 100 holders.
ISSUER_HOLDER_TURNOVER_SQL = with_base(
    """, held AS (SELECT DISTINCT emissor, cnpj, year(data_referencia)::INTEGER AS year FROM cda_consolidated WHERE emissor IS NOT NULL),
years AS (SELECT unnest(generate_series(min(year) + 1, max(year)))::INTEGER AS year FROM held),
sides AS (
  SELECT h.emissor, h.cnpj, y.year, bool_or(h.year = y.year) AS now, bool_or(h.year = y.year - 1) AS before
  FROM held h JOIN years y ON h.year IN (y.year, y.year - 1) GROUP BY ALL
)
SELECT emissor, year, count(*) FILTER (NOT before)::DOUBLE AS came_estimate, count(*) FILTER (NOT now)::DOUBLE AS left_estimate
FROM sides GROUP BY emissor, year"""
)

TABLE_SNAPSHOTS_SQL = f"""WITH {LANDINGS},
times AS (SELECT max(landed_at) AS as_of, row_number() OVER (ORDER BY max(landed_at)) AS version FROM files GROUP BY year(landed_at))
SELECT t.version, t.as_of, count(*) AS rows, count(DISTINCT nullif(l.cnpj, '')) AS funds, {total('l.patrimonio_liquido')} AS patrimonio_liquido
FROM times t JOIN files f ON f.landed_at <= t.as_of AND (f.after IS NULL OR f.after > t.as_of)
JOIN landings l ON l.source_file = f.source_file AND l.landed_at = f.landed_at
GROUP BY t.version, t.as_of
"""

NET_ASSETS_ATTRIBUTION_SQL = with_base(
    f""", {CATEGORY},
fund_months AS (
  SELECT cnpj, date_trunc('month', data_cotacao)::DATE AS month, max(data_cotacao) AS last_day,
         {total('captacoes')} - {total('resgates')} AS flow FROM staged_daily GROUP BY ALL
),
closings AS (
  SELECT m.cnpj, m.month, m.flow, {money_sum('d.patrimonio_liquido')} AS closing
  FROM fund_months m JOIN staged_daily d ON m.cnpj = d.cnpj AND m.last_day = d.data_cotacao GROUP BY ALL
),
moves AS (
  SELECT coalesce(n.cnpj, o.cnpj) AS cnpj, coalesce(n.month, (o.month + INTERVAL 1 MONTH)::DATE) AS month,
         o.closing AS opening, n.closing, n.flow
  FROM closings n FULL JOIN closings o ON n.cnpj = o.cnpj AND n.month = o.month + INTERVAL 1 MONTH
),
parts AS (
  SELECT m.month, c.categoria_cvm, {total('opening')} AS opening, {total('CASE WHEN opening IS NULL THEN closing END')} AS entered,
         {total('CASE WHEN closing IS NULL THEN opening END')} AS departed,
         {total('CASE WHEN opening IS NOT NULL AND closing IS NOT NULL THEN flow END')} AS flows, {total('closing')} AS closing
  FROM moves m LEFT JOIN category c ON m.cnpj = c.cnpj WHERE m.month <= (SELECT max(month) FROM closings) GROUP BY ALL
)
SELECT month, categoria_cvm, opening, entered, departed, flows, closing - opening - entered + departed - flows AS market, closing FROM parts"""
)

REGISTRY_REVIEW_SQL = with_base(
    f""", filed AS (
  SELECT * FROM (
    SELECT {digits(resolved_id())} AS cnpj, {iso('DT_COMPTC')} AS day, DENOM_SOCIAL AS name, source_file, member, line_no
    FROM {current('cda_net_assets', member=True)} WHERE source_file NOT IN {TRUNCATED}
  ) WHERE cnpj <> '' AND day IS NOT NULL
),
names AS (
  SELECT cnpj, name FROM filed
  QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY day DESC, source_file DESC, member DESC, line_no DESC) = 1
),
filings AS (
  SELECT cnpj, min(day) AS first_filed, max(day) AS last_filed FROM (
    SELECT cnpj, day FROM filed UNION ALL SELECT cnpj, data_cotacao FROM daily_typed WHERE data_cotacao IS NOT NULL
  ) GROUP BY cnpj
),
entries AS (SELECT cnpj, count(*) AS entries, arg_max(nome, position) AS nome FROM dim_fundo GROUP BY cnpj),
funds AS (
  SELECT coalesce(e.cnpj, f.cnpj) AS cnpj, coalesce(e.entries, 0) AS entries, e.nome, n.name AS filed_name, first_filed, last_filed
  FROM entries e FULL JOIN filings f ON e.cnpj = f.cnpj LEFT JOIN names n ON n.cnpj = coalesce(e.cnpj, f.cnpj)
)
SELECT cnpj, CASE WHEN entries = 0 THEN 'unregistered' WHEN first_filed IS NULL THEN 'unfiled' WHEN entries > 1 THEN 'repeated'
                  WHEN lower(strip_accents(trim(nome))) <> lower(strip_accents(trim(filed_name))) THEN 'renamed' ELSE 'ok' END AS status,
       entries, nome, filed_name, first_filed, last_filed
FROM funds WHERE cnpj <> ''"""
)

READ_AS = {
    "daily_reports": (plain, ("VL_TOTAL", "VL_QUOTA", "VL_PATRIM_LIQ", "CAPTC_DIA", "RESG_DIA", "NR_COTST")),
    "monthly_positions": (plain, ("VL_MERC_POS_FINAL", "QT_POS_FINAL")),
    "monthly_holders": (plain, ("QT_COTISTAS", "VL_PATRIM_LIQ")),
    "cda_positions": (comma, ("VL_MERC_POS_FINAL",)),
    "cda_net_assets": (comma, ("VL_PATRIM_LIQ",)),
    "holder_profiles": (comma, PROFILE_COUNT_COLUMNS),
}


def unreadable(feed: str, column: str, value: str) -> str:
    rows = current(feed, member=feed.startswith("cda_"))
    return f"""SELECT '{feed}' AS feed, source_file, '{column}' AS column_name, count(*) AS filled, count(*) FILTER (v IS NULL) AS lost,
       min(t) FILTER (v IS NULL) AS example
FROM (SELECT source_file, {column} AS t, {value} AS v FROM {rows}) WHERE regexp_matches(t, '\\S') GROUP BY source_file
HAVING count(*) FILTER (v IS NULL) > 0"""


UNREADABLE_VALUES_SQL = "\nUNION ALL\n".join(
    [unreadable(feed, "DT_COMPTC", iso("DT_COMPTC")) for feed in READ_AS]
    + [
        unreadable(feed, column, to_long(read(column)) if column in ("NR_COTST", "QT_COTISTAS") else read(column))
        for feed, (read, columns) in READ_AS.items()
        for column in columns
    ]
)

RESTATEMENT_AUDIT_SQL = f"""WITH {LANDINGS},
fields AS (
  SELECT source_file, landed_at, cnpj, data_cotacao, count(*) AS n, {nav_sum('valor_cota')} / count(valor_cota) AS nav,
         {total('patrimonio_liquido')} AS net_assets,
         list_sort(list(concat_ws('|', coalesce(ID_SUBCLASSE, '-'), coalesce(valor_total::VARCHAR, '-'), coalesce(valor_cota::VARCHAR, '-'),
           coalesce(patrimonio_liquido::VARCHAR, '-'), coalesce(captacoes::VARCHAR, '-'), coalesce(resgates::VARCHAR, '-'),
           numero_cotistas))) AS content
  FROM landings GROUP BY ALL
),
later AS (SELECT f.before, x.* FROM fields x JOIN files f USING (source_file, landed_at) WHERE f.before IS NOT NULL),
earlier AS (SELECT f.after, x.* FROM fields x JOIN files f USING (source_file, landed_at) WHERE f.after IS NOT NULL)
SELECT coalesce(l.source_file, e.source_file) AS source_file, coalesce(l.landed_at, e.after) AS landed_at,
       coalesce(l.cnpj, e.cnpj) AS cnpj, coalesce(l.data_cotacao, e.data_cotacao) AS data_cotacao,
       CASE WHEN e.n IS NULL THEN 'added' WHEN l.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(e.n, 0) AS rows_before, coalesce(l.n, 0) AS rows_after, e.nav AS nav_before, l.nav AS nav_after,
       coalesce(e.net_assets, 0.0) AS net_assets_before, coalesce(l.net_assets, 0.0) AS net_assets_after
FROM later l FULL JOIN earlier e ON l.source_file = e.source_file AND l.landed_at = e.after AND l.cnpj = e.cnpj
  AND coalesce(l.data_cotacao, DATE '0001-01-01') = coalesce(e.data_cotacao, DATE '0001-01-01')
WHERE l.content IS DISTINCT FROM e.content
"""

NET_ASSETS_RECONCILIATION_SQL = with_base(
    f""", reported AS (
  SELECT cnpj, date_trunc('month', data_cotacao)::DATE AS month, patrimonio_liquido FROM daily_typed
  WHERE cnpj <> '' AND data_cotacao IS NOT NULL AND valor_cota > 0 AND patrimonio_liquido IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY cnpj, date_trunc('month', data_cotacao) ORDER BY data_cotacao DESC) = 1
),
filed AS (
  SELECT cnpj, date_trunc('month', data_referencia)::DATE AS month, patrimonio_liquido FROM pl_consolidated
  QUALIFY rank() OVER (PARTITION BY cnpj, date_trunc('month', data_referencia) ORDER BY source_file DESC) = 1
),
held AS (
  SELECT cnpj, date_trunc('month', data_referencia)::DATE AS month, valor_mercado FROM cda_consolidated
  QUALIFY rank() OVER (PARTITION BY cnpj, date_trunc('month', data_referencia) ORDER BY source_file DESC) = 1
),
figures AS (
  SELECT cnpj, month, sum(d) AS daily_net_assets, sum(f) AS filed_net_assets, sum(p) AS positions_total FROM (
    SELECT cnpj, month, {money_sum('patrimonio_liquido')} AS d, NULL::DOUBLE AS f, NULL::DOUBLE AS p FROM reported GROUP BY ALL
    UNION ALL SELECT cnpj, month, NULL, {money_sum('patrimonio_liquido')}, NULL FROM filed GROUP BY ALL
    UNION ALL SELECT cnpj, month, NULL, NULL, {money_sum('valor_mercado')} FROM held GROUP BY ALL
  ) GROUP BY cnpj, month
)
SELECT *, (filed_net_assets / nullif(daily_net_assets, 0) - 1) * 100 AS difference_pct,
       positions_total / nullif(filed_net_assets, 0) * 100 AS coverage_pct FROM figures"""
)

FUND_PERFORMANCE_SQL = with_base(
    f""", {CATEGORY}, {LAST_RETURNS},
ends AS (SELECT cnpj, max(data) AS data, (max(data) - INTERVAL 12 MONTH)::DATE AS start FROM last_returns GROUP BY cnpj),
changes AS (
  SELECT cnpj, data, (valor_cota / lag(valor_cota) OVER w - 1) * 100 AS change, (valor_cota / max(valor_cota) OVER w - 1) * 100 AS fall
  FROM last_returns WINDOW w AS (PARTITION BY cnpj ORDER BY data)
),
figures AS (
  SELECT e.cnpj, e.data, c.categoria_cvm,
         ((SELECT valor_cota FROM last_returns r WHERE r.cnpj = e.cnpj AND r.data = e.data)
          / (SELECT arg_max(valor_cota, data) FROM last_returns r WHERE r.cnpj = e.cnpj AND r.data <= e.start) - 1) * 100 AS return_12m,
         (SELECT stddev_samp(change) * sqrt(252) FROM changes x WHERE x.cnpj = e.cnpj AND x.data > e.start) AS volatility_12m,
         (SELECT min(fall) FROM changes x WHERE x.cnpj = e.cnpj) AS max_drawdown
  FROM ends e JOIN category c ON e.cnpj = c.cnpj
)
SELECT *, CASE WHEN return_12m IS NOT NULL THEN
         rank() OVER (PARTITION BY categoria_cvm ORDER BY return_12m DESC NULLS LAST) END::INTEGER AS category_rank FROM figures"""
)

POSITION_CHANGES_SQL = with_base(
    f""", held AS (
  SELECT cnpj, data_referencia AS data, tipo_ativo, emissor, isin, {money_sum('valor_mercado')} AS value
  FROM staged_holdings WHERE data_referencia IS NOT NULL GROUP BY ALL
),
shares AS (SELECT *, value / (sum(value::DECIMAL(38,4)) OVER (PARTITION BY cnpj, data))::DOUBLE * 100 AS share FROM held),
dates AS (
  SELECT cnpj, data, lag(data) OVER (PARTITION BY cnpj ORDER BY data) AS previous_date FROM (SELECT DISTINCT cnpj, data FROM held)
),
assets AS (
  SELECT DISTINCT d.cnpj, d.data, d.previous_date, tipo_ativo, emissor, isin
  FROM dates d JOIN held h ON d.cnpj = h.cnpj AND h.data IN (d.data, d.previous_date) WHERE previous_date IS NOT NULL
)
SELECT k.cnpj, k.data, k.tipo_ativo, k.emissor, k.isin, k.previous_date,
       CASE WHEN b.value IS NULL THEN 'entered' WHEN a.value IS NULL THEN 'left' ELSE 'kept' END AS movement,
       coalesce(b.value, 0) AS value_before, coalesce(a.value, 0) AS value_after,
       coalesce(b.share, 0) AS share_before, coalesce(a.share, 0) AS share_after
FROM assets k
LEFT JOIN shares a ON a.cnpj = k.cnpj AND a.data = k.data AND (a.tipo_ativo, a.emissor, a.isin) IS NOT DISTINCT FROM (k.tipo_ativo, k.emissor, k.isin)
LEFT JOIN shares b ON b.cnpj = k.cnpj AND b.data = k.previous_date AND (b.tipo_ativo, b.emissor, b.isin) IS NOT DISTINCT FROM (k.tipo_ativo, k.emissor, k.isin)"""
)

COMPARISON_SQL = {
    "position_changes": POSITION_CHANGES_SQL,
    "exchange_price_gap": EXCHANGE_PRICE_GAP_SQL,
    "quotes_as_known_at": QUOTES_AS_KNOWN_AT_SQL,
    "maintained_rollups": MAINTAINED_ROLLUPS_SQL,
    "late_daily_totals": LATE_DAILY_TOTALS_SQL,
    "portfolio_overlap": PORTFOLIO_OVERLAP_SQL,
    "reporting_gaps": REPORTING_GAPS_SQL,
    "category_beta": CATEGORY_BETA_SQL,
    "issuer_holder_turnover": ISSUER_HOLDER_TURNOVER_SQL,
    "table_snapshots": TABLE_SNAPSHOTS_SQL,
    "net_assets_attribution": NET_ASSETS_ATTRIBUTION_SQL,
    "restatement_audit": RESTATEMENT_AUDIT_SQL,
    "net_assets_reconciliation": NET_ASSETS_RECONCILIATION_SQL,
    "fund_performance_report": FUND_PERFORMANCE_SQL,
}
