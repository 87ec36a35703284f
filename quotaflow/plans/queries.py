"""Named jobs over a folder of landed tables.

Every function takes ``(spark, tables_dir)`` plus optional parameters and
returns a DataFrame with the published column names. Jobs that save tables
write under the shared folder named by ``spark.checkpoint.dir`` (see
:func:`quotaflow.session.run_folder`) unless an output folder is given.

Without parameters a run covers the whole landed history (see
:class:`quotaflow.plans.params.RunParams`) and includes exchange quotes.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from quotaflow.operators import comparisons, curated, holdings, issuers, quote_history, series, snapshots, staging
from quotaflow.plans import raw_load
from quotaflow.plans import star_schema as star
from quotaflow.plans.analytics import FundAnalytics
from quotaflow.plans.params import RunParams
from quotaflow.schemas import FATO_COTA_DIARIA, LANDED_SCHEMAS
from quotaflow.session import run_folder
from quotaflow.sources.landed import Feeds, dedupe_rows, drop_truncated, latest_rows, rows_of_versions, spread, truncated_files
from quotaflow.streaming import StreamSpec, daily_totals, refresh_months, rollup_store, run_stream, staged_rows

# Registered runs cover the whole landed history and include exchange quotes.
DEFAULT_PARAMS = RunParams(enable_exchange=True)


def _params(params: RunParams | None) -> RunParams:
    return params or DEFAULT_PARAMS


def _analytics(spark: SparkSession, tables_dir: str, params: RunParams | None, reuse: bool = False) -> FundAnalytics:
    """Analytics from landed rows; ``reuse`` when the job reads a staged fact more than once."""
    return FundAnalytics.from_landed(spark, tables_dir, _params(params), reuse)


def output_folder(spark: SparkSession, tables_dir: str, params: RunParams | None, kind: str) -> str:
    return f"{run_folder(spark, tables_dir, _params(params))}/{kind}"


def _saved(df: DataFrame, tables_dir: str, name: str, part: str = "all") -> DataFrame:
    """Save one table under the run's folder and return it read back.

    ``part`` keeps apart jobs that each save their share of the same table.
    """
    return star.save_table(df, output_folder(df.sparkSession, tables_dir, None, f"tables/{part}/{name}"))


# ---- ingestion -----------------------------------------------------------------


def ingest_daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily fact from each daily file's current version."""
    df = star.ingest_daily(Feeds(spark, tables_dir))
    return _saved(df, tables_dir, "fato_cota_diaria", "daily").drop("ref_month")


def ingest_monthly_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved(star.ingest_monthly_positions(Feeds(spark, tables_dir)), tables_dir, "fato_carteira_mensal", "primary")


def ingest_monthly_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved(star.ingest_monthly_holders(Feeds(spark, tables_dir)), tables_dir, "fato_cotistas_mensal", "primary")


def ingest_cda_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.ingest_cda_positions(Feeds(spark, tables_dir)).select(
        "source_file", "cnpj", "data_referencia", "tipo_ativo", "emissor", "isin", "valor_mercado", "fonte"
    )


def consolidated_net_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.consolidated_net_assets(Feeds(spark, tables_dir))


def ingest_holder_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved(star.ingest_holder_profiles(Feeds(spark, tables_dir)), tables_dir, "fato_cotistas_mensal", "profiles")


def ingest_exchange_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved(star.ingest_exchange_quotes(Feeds(spark, tables_dir)), tables_dir, "fato_cota_diaria", "exchange")


def fund_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved(staging.fund_dimension(Feeds(spark, tables_dir).fund_registry), tables_dir, "dim_fundo")


def dim_gestora(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved(staging.distinct_values(Feeds(spark, tables_dir).fund_registry, "gestora"), tables_dir, "dim_gestora")


def dim_categoria_cvm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved(staging.distinct_values(Feeds(spark, tables_dir).fund_registry, "categoria_cvm"), tables_dir, "dim_categoria_cvm")


def dim_classe_anbima(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved(staging.distinct_values(Feeds(spark, tables_dir).fund_registry, "classe_anbima"), tables_dir, "dim_classe_anbima")


def load_raw_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw regulator files into staging tables; one row per file and kind of rows with its control totals."""
    out = out_dir or output_folder(spark, tables_dir, None, "raw_files")
    return raw_load.load_raw_files(Feeds(spark, tables_dir).landed_files, out)


def monthly_source_fallback(spark: SparkSession, tables_dir: str, params: RunParams | None = None) -> DataFrame:
    feeds = Feeds(spark, tables_dir)
    return star.monthly_source_decision(feeds, _params(params).resolved(feeds.download_log, feeds.log_months()))


# ---- star schema, staging, curated ---------------------------------------------


def build_star_schema(
    spark: SparkSession, tables_dir: str, params: RunParams | None = None, out_dir: str | None = None
) -> DataFrame:
    """Save the three facts and four dimensions; one row per table with its count."""
    s = star.build_star_schema(Feeds(spark, tables_dir), _params(params))
    out = out_dir or output_folder(spark, tables_dir, params, "star_schema")
    return star.write_tables(s.tables, out)


def build_staging_tables(
    spark: SparkSession, tables_dir: str, params: RunParams | None = None, out_dir: str | None = None
) -> DataFrame:
    """Save the cleaned staging tables; one row per table with its count after cleaning."""
    s = star.build_staging_tables(Feeds(spark, tables_dir), _params(params))
    out = out_dir or output_folder(spark, tables_dir, params, "staging")
    return star.write_tables(s.tables, out)


def enriched_daily_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics(spark, tables_dir, None).enriched


def curated_cotas_por_categoria(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved(_analytics(spark, tables_dir, None).rollup("categoria_cvm"), tables_dir, "curated_cotas_por_categoria")


def curated_cotas_por_gestora(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved(_analytics(spark, tables_dir, None).rollup("gestora"), tables_dir, "curated_cotas_por_gestora")


def curated_cotas_por_grupo_looker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved(_analytics(spark, tables_dir, None).rollup("grupo_looker"), tables_dir, "curated_cotas_por_grupo_looker")


def build_curated_rollups(
    spark: SparkSession, tables_dir: str, params: RunParams | None = None, out_dir: str | None = None
) -> DataFrame:
    """Save the three curated rollups and return them stacked."""
    a = _analytics(spark, tables_dir, params)
    out = out_dir or output_folder(spark, tables_dir, params, "curated")
    stacked_path = f"{out}/_stacked"
    a.rollups.write.mode("overwrite").partitionBy("dimension").parquet(stacked_path)
    saved = spark.read.schema(a.rollups.schema).parquet(stacked_path)
    for name, df in curated.split_rollups(saved).items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return saved.select("dimension", "data_cotacao", "valor", "valor_cota", "patrimonio_liquido")


def curated_drilldown(
    spark: SparkSession,
    tables_dir: str,
    dimension: str = "categoria_cvm",
    start: dt.date | None = None,
    end: dt.date | None = None,
    values: list[str | None] | None = None,
) -> DataFrame:
    return _analytics(spark, tables_dir, None).drilldown(dimension, start, end, values)


def month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics(spark, tables_dir, None).month_over_month


# ---- holdings ---------------------------------------------------------------------


def latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics(spark, tables_dir, None, reuse=True).latest_positions


def latest_portfolio_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics(spark, tables_dir, None, reuse=True).latest_totals


def top_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics(spark, tables_dir, None, reuse=True).top_holdings


def allocation_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics(spark, tables_dir, None).by_type


def allocation_by_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics(spark, tables_dir, None, reuse=True).by_asset


def positions_on_date(spark: SparkSession, tables_dir: str, requested: dt.date | None = None) -> DataFrame:
    return _analytics(spark, tables_dir, None, reuse=True).positions_on_date(requested)


def ranked_composition(spark: SparkSession, tables_dir: str, requested: dt.date | None = None) -> DataFrame:
    return _analytics(spark, tables_dir, None, reuse=True).ranked_composition(requested)


def allocation_timeline(
    spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    return holdings.allocation_timeline(_analytics(spark, tables_dir, None, reuse=True).by_type, start, end)


def asset_weight_totals(
    spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    return holdings.asset_weight_totals(_analytics(spark, tables_dir, None, reuse=True).by_asset, start, end)


def top_assets_history(
    spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    return holdings.top_assets_history(_analytics(spark, tables_dir, None, reuse=True).by_asset_saved, start, end)


def issuer_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings.issuer_exposure(_analytics(spark, tables_dir, None, reuse=True).latest_positions)


def approx_distinct_funds_per_issuer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings.approx_distinct_funds_per_issuer(_analytics(spark, tables_dir, None).holdings_fact)


# ---- series ---------------------------------------------------------------------------


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics(spark, tables_dir, None).returns.select(
        "cnpj", "data", "source_file", "line_no", "valor_cota", "retorno_pct"
    )


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics(spark, tables_dir, None).daily_series


def holders_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics(spark, tables_dir, None).holders_series


def latest_daily_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics(spark, tables_dir, None).snapshot


def latest_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics(spark, tables_dir, None).latest_holders


def fund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics(spark, tables_dir, None).summary


def date_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics(spark, tables_dir, None).date_domain


def fund_history(
    spark: SparkSession,
    tables_dir: str,
    cnpj: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    return _analytics(spark, tables_dir, None).fund_history(cnpj, start, end)


def search_funds(spark: SparkSession, tables_dir: str, q: str = "acoes") -> DataFrame:
    return series.search_funds(staging.fund_dimension(Feeds(spark, tables_dir).fund_registry), q)


def fund_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analytics(spark, tables_dir, None).coverage.select(
        "cnpj", "daily_records", "cotistas_records", "carteira_records", "has_carteira"
    )


def category_daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.category_daily_returns(_analytics(spark, tables_dir, None).returns_with_category)


def return_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.return_quantiles(_analytics(spark, tables_dir, None).returns_with_category)


def manager_latest_net_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _analytics(spark, tables_dir, None)
    return series.manager_latest_net_assets(a.dim_fundo, a.snapshot)


# ---- documents and sinks ---------------------------------------------------------------


def _new_publish_folder(spark: SparkSession, tables_dir: str, params: RunParams | None) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return output_folder(spark, tables_dir, params, f"site/{stamp}")


# ---- incremental jobs -----------------------------------------------------------------


def _stream_folder(spark: SparkSession, landing_dir: str, name: str) -> str:
    """Staged rows, file register and checkpoint of one stream over one landing folder."""
    return f"{run_folder(spark, 'stream', landing_dir)}/streams/{name}"


def _truncated_on_first_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return truncated_files(Feeds(spark, tables_dir).download_log, which="first")


def daily_stream_spec() -> StreamSpec:
    def transform(rows: DataFrame) -> DataFrame:
        return staging.daily_fact(dedupe_rows(rows))

    return StreamSpec(LANDED_SCHEMAS["daily_reports"], transform, ("source_file", "line_no"))


def stream_daily_reports(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Stage daily report files as they land, each path once at its first landing."""
    out = _stream_folder(spark, landing_dir or tables_dir, "daily_reports")
    run_stream(spark, landing_dir or tables_dir, "daily_reports*.parquet", daily_stream_spec(), out)
    return staged_rows(spark, out, daily_stream_spec()).drop("ref_month")


def cda_stream_spec(truncated: DataFrame) -> StreamSpec:
    def transform(rows: DataFrame) -> DataFrame:
        return staging.cda_position_rows(drop_truncated(rows, truncated))

    return StreamSpec(LANDED_SCHEMAS["cda_positions"], transform, ("source_file", "member", "line_no"))


def stream_cda_positions(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Stage holdings archives as they land; positions consolidated per archive on read.

    An archive whose first successful fetch was short is skipped whole.
    """
    out = _stream_folder(spark, landing_dir or tables_dir, "cda_positions")
    spec = cda_stream_spec(_truncated_on_first_fetch(spark, tables_dir))
    run_stream(spark, landing_dir or tables_dir, "cda_positions*.parquet", spec, out)
    staged = staged_rows(spark, out, spec)
    return staging.consolidate_positions(spread(staged, staging.POSITION_KEYS, staged)).select(
        "source_file", "cnpj", "data_referencia", "tipo_ativo", "emissor", "isin", "valor_mercado", "fonte"
    )


def profile_stream_spec() -> StreamSpec:
    def transform(rows: DataFrame) -> DataFrame:
        return staging.profile_holder_rows(rows, keep_ids=True)

    return StreamSpec(LANDED_SCHEMAS["holder_profiles"], transform, ("source_file", "line_no"))


def stream_holder_profiles(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Stage shareholder profile files as they land; holder totals per fund and month."""
    out = _stream_folder(spark, landing_dir or tables_dir, "holder_profiles")
    run_stream(spark, landing_dir or tables_dir, "holder_profiles*.parquet", profile_stream_spec(), out)
    return (
        staged_rows(spark, out, profile_stream_spec())
        .groupBy("cnpj", "data_referencia")
        .agg(F.sum("numero_cotistas").cast("long").alias("numero_cotistas"))
    )


def exchange_stream_spec() -> StreamSpec:
    return StreamSpec(
        LANDED_SCHEMAS["exchange_quotes"], staging.exchange_quotes_fact, ("source_file", "sheet_row"), first_landing=False
    )


def stream_exchange_quotes(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Stage exchange workbook rows as workbooks land, each row once."""
    out = _stream_folder(spark, landing_dir or tables_dir, "exchange_quotes")
    run_stream(spark, landing_dir or tables_dir, "exchange_quotes*.parquet", exchange_stream_spec(), out)
    return staged_rows(spark, out, exchange_stream_spec())


# Default refresh: the regulator's usual two-year window, refreshed after a
# first load made in mid-2024.
REFRESH_PARAMS = RunParams(months=24)
REFRESH_FIRST_LOAD = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def refresh_recent_months(
    spark: SparkSession,
    tables_dir: str,
    t0: dt.datetime = REFRESH_FIRST_LOAD,
    t1: dt.datetime | None = None,
    params: RunParams = REFRESH_PARAMS,
    out_dir: str | None = None,
) -> DataFrame:
    """First load everything landed by ``t0``, then refresh the window's months as of ``t1``.

    Months outside the window keep the first load's rows; rerunning the
    refresh changes nothing. Returns the stored table.
    """
    feeds = Feeds(spark, tables_dir)
    p = params.resolved(feeds.download_log, feeds.log_months())
    out = out_dir or output_folder(spark, tables_dir, p, "refresh/fato_cota_diaria")
    raw = feeds.daily_reports
    first_rows = raw.filter(F.col("landed_at") <= F.lit(t0))
    staging.daily_fact(dedupe_rows(latest_rows(first_rows))).write.mode("overwrite").partitionBy("ref_month").parquet(out)
    later = raw if t1 is None else raw.filter(F.col("landed_at") <= F.lit(t1))
    first, last = p.window_bounds()
    refresh_months(staging.daily_fact(dedupe_rows(latest_rows(later, first, last))), out)
    return spark.read.schema(FATO_COTA_DIARIA).parquet(out).select(*FATO_COTA_DIARIA.fieldNames())


def monthly_net_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly inflows, redemptions, net flow and month-end net assets per registered fund."""
    feeds = Feeds(spark, tables_dir)
    return series.monthly_net_flows(star.ingest_daily(feeds), staging.fund_dimension(feeds.fund_registry))


# ---- comparisons ------------------------------------------------------------------------


def position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every fund bought into, left or kept between consecutive portfolios."""
    return comparisons.position_changes(_analytics(spark, tables_dir, None).holdings_fact)


def restatement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fund days on which a restated daily file differs from the version that it replaced."""
    return comparisons.restatement_audit(Feeds(spark, tables_dir).daily_reports)


def net_assets_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end net assets per fund in the daily report, the holdings filing and the positions."""
    feeds = Feeds(spark, tables_dir)
    # A fund's days are few, and together they are summed without another shuffle.
    daily = spread(star.ingest_daily(feeds), ["cnpj"], feeds.daily_reports)
    return comparisons.net_assets_reconciliation(
        daily, star.consolidated_net_assets(feeds), star.ingest_cda_positions(feeds)
    )


def net_assets_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's monthly change in net assets: flows, market result, and funds that came or went."""
    a = _analytics(spark, tables_dir, None)
    return comparisons.net_assets_attribution(a.daily, a.dim_fundo)


def fund_performance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered funds by twelve-month return, volatility and deepest fall, ranked in their category."""
    a = _analytics(spark, tables_dir, None)
    return comparisons.fund_performance(a.returns, a.dim_fundo)


# ---- quotes over time ---------------------------------------------------------------------


def exchange_price_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exchange quote against the fund's last regulator quote on or before its date."""
    feeds = Feeds(spark, tables_dir)
    return quote_history.exchange_price_gap(star.ingest_exchange_quotes(feeds), star.ingest_daily(feeds))


def quotes_as_known_at(spark: SparkSession, tables_dir: str, times: list[dt.datetime] | None = None) -> DataFrame:
    """Each fund's latest quote as it was known at ``times``, by default at the start of every month.

    All quotes are saved with the time span in which each was current.
    """
    raw = Feeds(spark, tables_dir).daily_reports
    spans = _saved(quote_history.quote_spans(raw).drop("ref_month"), tables_dir, "quote_spans")
    return quote_history.quotes_as_known_at(spans, quote_history.month_starts(raw) if times is None else times)


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fund's unbroken reporting periods and the reporting days missing between them."""
    return quote_history.reporting_gaps(star.ingest_daily(Feeds(spark, tables_dir)))


def category_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope of each fund's daily return against its category's mean over the last 90 days."""
    a = _analytics(spark, tables_dir, None)
    return quote_history.category_beta(a.returns, a.dim_fundo)


def table_snapshots(
    spark: SparkSession, tables_dir: str, times: list[dt.datetime] | None = None, table_dir: str | None = None
) -> DataFrame:
    """Commit a version of the daily quotes for each of ``times``, by default for the end of every year.

    Returns all versions read back. Each call makes a new table unless ``table_dir`` is given.
    """
    raw = Feeds(spark, tables_dir).daily_reports
    table = table_dir or f"{_new_publish_folder(spark, tables_dir, None)}/daily_quotes"
    for time in snapshots.last_landings_of_years(raw) if times is None else times:
        snapshots.commit_version(raw, table, time)
    return snapshots.version_summary(spark, table)


def maintained_rollups(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Daily rollups from stored totals of each file, brought up to date with what has landed.

    Without ``store`` a new one is filled with every file's first landing, and then
    brought up to date with the restated ones.
    """
    feeds = Feeds(spark, tables_dir)
    if store is None:
        store = f"{_new_publish_folder(spark, tables_dir, None)}/rollup_store"
        first = rows_of_versions(feeds.daily_reports, feeds.versions("daily_reports", latest=False))
        rollup_store.take_landings(first.drop("ref_month"), feeds.fund_registry, store)
    rollup_store.take_landings(feeds.daily_reports, feeds.fund_registry, store)
    return rollup_store.maintained_rollups(spark, store)


def late_daily_totals(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Totals of each day that close 45 days after it, and apart from them those of what landed later."""
    out = _stream_folder(spark, landing_dir or tables_dir, "daily_totals")
    return daily_totals.late_daily_totals(spark, landing_dir or tables_dir, out)


# ---- issuers ------------------------------------------------------------------------------


def portfolio_overlap(spark: SparkSession, tables_dir: str, min_overlap: float = 50.0) -> DataFrame:
    """Pairs of funds whose portfolios on one date lie at least half with the same issuers."""
    return issuers.portfolio_overlap(star.ingest_cda_positions(Feeds(spark, tables_dir)), min_overlap)


def issuer_holder_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every issuer and year, about how many funds started and stopped holding it."""
    return issuers.issuer_holder_turnover(star.ingest_cda_positions(Feeds(spark, tables_dir)))
