"""Fund analytics over staged tables, wired once per run.

:class:`FundAnalytics` builds each intermediate result lazily and at most once
(as a DataFrame plan), so a job that needs several results shares their
definitions. Staged tables come either from landed rows (computed in the same
plan) or from a folder of saved staging tables.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.operators import curated, holdings, series
from quotaflow.plans.params import RunParams
from quotaflow.plans.star_schema import DIMENSIONS, FACTS, StarSchema, build_staging_tables, read_saved
from quotaflow.sources.landed import Feeds


class FundAnalytics:
    """All analytics of one run, over staged facts and the fund dimension."""

    def __init__(self, tables: dict[str, DataFrame], params: RunParams | None = None, materialize: bool = False):
        self.tables = dict(tables)
        self.params = params
        self.materialize = materialize
        self._materialized: set[str] = set()

    @classmethod
    def from_landed(
        cls, spark: SparkSession, tables_dir: str, params: RunParams, reuse: bool = False
    ) -> FundAnalytics:
        """Analytics over facts staged from landed rows in the same job.

        With ``reuse`` (for jobs that read a fact several times: totals,
        rankings, latest dates) each staged fact is checkpointed on first use,
        so the scan, version choice and deduplication of the landed feed run
        once. Jobs that read each fact once keep a single plan instead.
        """
        star: StarSchema = build_staging_tables(Feeds(spark, tables_dir), params)
        return cls(star.tables, star.params, materialize=reuse)

    @classmethod
    def from_saved(cls, spark: SparkSession, staging_dir: str) -> FundAnalytics:
        return cls({n: read_saved(spark, staging_dir, n) for n in FACTS + DIMENSIONS})

    # ---- staged inputs ----
    def _fact(self, name: str) -> DataFrame:
        if self.materialize and name not in self._materialized:
            # Reliable checkpoint in spark.checkpoint.dir: survives lost
            # executors and cuts the lineage back to the landed rows.
            self.tables[name] = self.tables[name].checkpoint(eager=True)
            self._materialized.add(name)
        return self.tables[name]

    @property
    def daily(self) -> DataFrame:
        return self._fact("fato_cota_diaria")

    @property
    def holdings_fact(self) -> DataFrame:
        return self._fact("fato_carteira_mensal")

    @property
    def holders(self) -> DataFrame:
        return self._fact("fato_cotistas_mensal")

    @property
    def dim_fundo(self) -> DataFrame:
        return self.tables["dim_fundo"]

    @cached_property
    def fund_ids(self) -> DataFrame:
        return self.dim_fundo.select("cnpj").distinct()

    # ---- curated ----
    @cached_property
    def enriched(self) -> DataFrame:
        return curated.enrich_daily(self.daily, self.dim_fundo)

    @cached_property
    def rollups(self) -> DataFrame:
        return curated.rollup_all(self.enriched)

    def rollup(self, dimension: str) -> DataFrame:
        return curated.rollup(self.enriched, dimension)

    def drilldown(self, dimension: str, start=None, end=None, values=None) -> DataFrame:
        return curated.drilldown(self.rollups, dimension, start, end, values)

    @cached_property
    def month_over_month(self) -> DataFrame:
        return curated.month_over_month(self.rollups)

    # ---- series ----
    @cached_property
    def returns(self) -> DataFrame:
        return series.daily_returns(self.daily)

    @cached_property
    def daily_series(self) -> DataFrame:
        return series.daily_series(self.returns, self.dim_fundo)

    @cached_property
    def daily_series_ordered(self) -> DataFrame:
        """Daily series with the return order columns ``_o1.._o3`` kept for sorting."""
        return series.daily_series(self.returns, self.dim_fundo, keep_order=True)

    @cached_property
    def snapshot(self) -> DataFrame:
        return series.latest_daily_snapshot(series.valid_quotes(self.daily), self.dim_fundo)

    @cached_property
    def last_returns(self) -> DataFrame:
        return series.last_returns(self.returns, self.dim_fundo)

    @cached_property
    def holders_series(self) -> DataFrame:
        return series.holders_series(self.holders, self.dim_fundo)

    @cached_property
    def latest_holders(self) -> DataFrame:
        return series.latest_holders(self.holders, self.dim_fundo)

    @cached_property
    def summary(self) -> DataFrame:
        return series.fund_summary(self.dim_fundo, self.snapshot, self.latest_holders)

    @cached_property
    def date_domain(self) -> DataFrame:
        return series.date_domain(
            self.dim_fundo,
            {"daily": self.daily_series, "cotistas": self.holders_series, "carteira": self.by_type},
        )

    @cached_property
    def coverage(self) -> DataFrame:
        return series.fund_coverage(self.dim_fundo, self.daily_series, self.holders_series, self.by_type)

    @cached_property
    def returns_with_category(self) -> DataFrame:
        return series.returns_with_category(self.returns, self.dim_fundo)

    def fund_history(self, cnpj: str | None = None, start=None, end=None) -> DataFrame:
        """One fund's daily series; without ``cnpj``, the registry's first fund."""
        if cnpj is None:
            first = self.dim_fundo.agg(F.min_by("cnpj", "position").alias("cnpj"))
            rows = self.daily_series.join(first, "cnpj", "left_semi")
            return series.fund_history(rows, F.col("cnpj"), start, end)
        return series.fund_history(self.daily_series, cnpj, start, end)

    # ---- holdings ----
    @cached_property
    def latest_positions(self) -> DataFrame:
        return holdings.latest_positions(self.holdings_fact)

    @cached_property
    def latest_totals(self) -> DataFrame:
        return holdings.latest_portfolio_total(self.fund_ids, self.holdings_fact)

    @cached_property
    def top_holdings(self) -> DataFrame:
        return holdings.top_holdings(self.holdings_fact)

    @cached_property
    def by_type(self) -> DataFrame:
        return holdings.allocation_by_type(self.holdings_fact)

    @cached_property
    def by_asset(self) -> DataFrame:
        return holdings.allocation_by_asset(self.holdings_fact)

    @cached_property
    def by_asset_saved(self) -> DataFrame:
        """The same, checkpointed for jobs that read it several times, so that its join runs once."""
        return self.by_asset.checkpoint()

    def requested_or_first(self, requested: dt.date | None) -> Column:
        if requested is not None:
            return F.lit(requested).cast("date")
        return self.holdings_fact.where("valor_mercado > 0").agg(F.min("data_referencia")).scalar()

    def positions_on_date(self, requested: dt.date | None = None) -> DataFrame:
        """Positions on ``requested`` (default: the first portfolio date on file)."""
        return holdings.positions_on_date(self.by_asset_saved, self.requested_or_first(requested))

    def ranked_composition(self, requested: dt.date | None = None) -> DataFrame:
        return holdings.ranked_composition(self.positions_on_date(requested), self.top_holdings)

