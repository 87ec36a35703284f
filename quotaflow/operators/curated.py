"""Daily rollups of the enriched daily fact by fund attribute.

The three rollups (category, manager, reporting group) are computed in one
pass: each enriched row is expanded into one row per dimension, then a single
aggregation with map-side partial sums produces all three. Group values are
compared exactly as stored and a null value is a group of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotaflow.functions import exact_sum, month_start
from quotaflow.functions.numbers import MONEY_SCALE, NAV_SCALE
from quotaflow.session import broadcast_if_small

ROLLUP_DIMENSIONS = ("categoria_cvm", "gestora", "grupo_looker")
# Table name of each rollup.
ROLLUP_TABLES = {
    "categoria_cvm": "curated_cotas_por_categoria",
    "gestora": "curated_cotas_por_gestora",
    "grupo_looker": "curated_cotas_por_grupo_looker",
}

ENRICHED_COLUMNS = [
    "cnpj",
    "data_cotacao",
    "valor_cota",
    "patrimonio_liquido",
    "numero_cotistas",
    "fonte",
    "nome",
    "categoria_cvm",
    "gestora",
    "classe_anbima",
    "grupo_looker",
]


def enrich_daily(daily: DataFrame, dim_fundo: DataFrame) -> DataFrame:
    """Left join of the daily fact to the fund dimension on ``cnpj``.

    Unmatched rows get null attributes; a fund listed twice in the registry
    repeats its rows. The dimension is broadcast after a size check.
    """
    dim = dim_fundo.select("cnpj", "nome", "categoria_cvm", "gestora", "classe_anbima", "grupo_looker")
    return daily.join(broadcast_if_small(dim), "cnpj", "left").select(*ENRICHED_COLUMNS)


def _measures() -> list:
    return [
        (exact_sum("valor_cota", NAV_SCALE) / F.count("valor_cota")).alias("valor_cota"),
        F.coalesce(exact_sum("patrimonio_liquido", MONEY_SCALE), F.lit(0.0)).alias("patrimonio_liquido"),
    ]


def rollup(enriched: DataFrame, dimension: str) -> DataFrame:
    """Per day and dimension value: unweighted mean NAV and summed net assets.

    The mean counts every row with a NAV once (a repeated fund-day counts
    twice); net assets sum non-null values and are 0 when all are null.
    """
    return enriched.groupBy("data_cotacao", dimension).agg(*_measures())


def rollup_all(enriched: DataFrame, dimensions: tuple[str, ...] = ROLLUP_DIMENSIONS) -> DataFrame:
    """All rollups stacked: ``dimension, data_cotacao, valor, valor_cota, patrimonio_liquido``."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("valor")) for d in dimensions])
    expanded = enriched.select("data_cotacao", "valor_cota", "patrimonio_liquido", F.inline(pairs))
    return expanded.groupBy("dimension", "data_cotacao", "valor").agg(*_measures())


def split_rollups(stacked: DataFrame) -> dict[str, DataFrame]:
    """The stacked rollups as one table per dimension, named as published."""
    out = {}
    for dim, table in ROLLUP_TABLES.items():
        out[table] = stacked.filter(F.col("dimension") == dim).select(
            "data_cotacao", F.col("valor").alias(dim), "valor_cota", "patrimonio_liquido"
        )
    return out


def drilldown(
    stacked: DataFrame,
    dimension: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    values: list[str | None] | None = None,
) -> DataFrame:
    """One rollup filtered by an inclusive period and chosen values, sorted by value.

    Either bound may be omitted. With ``values``, rows whose value equals a
    listed one are kept (a listed ``None`` selects the null group); an empty
    list keeps nothing. Sorted by value (nulls last), then day.
    """
    rows = stacked.filter(F.col("dimension") == dimension)
    if start is not None:
        rows = rows.filter(F.col("data_cotacao") >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col("data_cotacao") <= F.lit(end))
    if values is not None:
        listed = [v for v in values if v is not None]
        cond = F.col("valor").isin(listed) if listed else F.lit(False)
        if any(v is None for v in values):
            cond = cond | F.col("valor").isNull()
        rows = rows.filter(cond)
    return rows.select("data_cotacao", "valor", "valor_cota", "patrimonio_liquido").orderBy(
        F.col("valor").asc_nulls_last(), F.col("data_cotacao").asc()
    )


def month_over_month(stacked: DataFrame) -> DataFrame:
    """Month-on-month percent change per rollup group.

    Each group's last observation of a calendar month gives that month's NAV
    and net assets; the change is against the calendar month just before, and
    is null when that month has no row or its value is 0 or null.
    """
    monthly = stacked.groupBy("dimension", "valor", month_start("data_cotacao").alias("month")).agg(
        F.max_by(F.struct("valor_cota", "patrimonio_liquido"), F.col("data_cotacao")).alias("last")
    )
    monthly = monthly.select("dimension", "valor", "month", "last.valor_cota", "last.patrimonio_liquido")
    # A group has one row per month, so this window holds at most a few
    # hundred rows per group.
    w = Window.partitionBy("dimension", "valor").orderBy("month")
    prev_month = F.lag("month").over(w)
    consecutive = prev_month == F.add_months(F.col("month"), -1)

    def change(c: str) -> F.Column:
        prev = F.lag(c).over(w)
        ok = consecutive & prev.isNotNull() & (prev != 0)
        return F.when(ok, (F.col(c) / prev - F.lit(1.0)) * F.lit(100.0))

    return monthly.select(
        "dimension",
        "valor",
        "month",
        "valor_cota",
        "patrimonio_liquido",
        change("valor_cota").alias("nav_change_pct"),
        change("patrimonio_liquido").alias("pl_change_pct"),
    )
