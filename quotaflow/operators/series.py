"""Per-fund time series: returns, published series, latest snapshots, summaries.

Everything is computed for all funds at once, keyed by ``cnpj``. Windows are
partitioned by fund and only used where a fund's rows are bounded by its own
calendar history (one row per day or month); "latest" values are aggregates
(``max_by``), which combine partially on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotaflow.functions import digits, exact_sum, fold_text, round_half_even
from quotaflow.functions.numbers import NAV_SCALE, exact_difference
from quotaflow.operators.staging import SOURCE_EXCHANGE
from quotaflow.session import broadcast_if_small


def source_order(prefix: str = "") -> list[F.Column]:
    """Order of rows sharing a date: regulator rows first, then file, then line."""
    return [
        (F.col(prefix + "fonte") == SOURCE_EXCHANGE).cast("int"),
        F.col(prefix + "source_file"),
        F.col(prefix + "line_no"),
    ]


def valid_quotes(daily: DataFrame) -> DataFrame:
    """Quotes with a date and a NAV > 0."""
    return daily.filter(F.col("data_cotacao").isNotNull() & (F.col("valor_cota") > 0)).select(
        "cnpj",
        F.col("data_cotacao").alias("data"),
        "source_file",
        "line_no",
        "fonte",
        "valor_cota",
        "patrimonio_liquido",
        "numero_cotistas",
    )


def daily_returns(daily: DataFrame) -> DataFrame:
    """Percent return of each valid quote against the fund's previous one.

    Rows are ordered by date, then source order; the first row of a fund
    returns 0 and repeated dates are separate rows. Rounded to 4 decimals; NAV
    is returned unrounded.
    """
    w = Window.partitionBy("cnpj").orderBy(F.col("data"), *source_order())
    prev = F.lag("valor_cota").over(w)
    ret = F.when(prev.isNull(), F.lit(0.0)).otherwise((F.col("valor_cota") / prev - F.lit(1.0)) * F.lit(100.0))
    return valid_quotes(daily).withColumn("retorno_pct", round_half_even(ret, 4))


def registered(df: DataFrame, dim_fundo: DataFrame) -> DataFrame:
    """Rows of funds in the registry; a fund listed twice still appears once."""
    ids = broadcast_if_small(dim_fundo.select("cnpj").distinct())
    return df.join(ids, "cnpj", "left_semi")


def daily_series(returns: DataFrame, dim_fundo: DataFrame, keep_order: bool = False) -> DataFrame:
    """Published daily records of registered funds, rounded; null measures become 0.

    With ``keep_order`` the return order is kept as columns ``_o1.._o3``.
    """
    rows = registered(returns, dim_fundo)
    order = [c.alias(f"_o{i + 1}") for i, c in enumerate(source_order())] if keep_order else []
    return rows.select(
        "cnpj",
        "data",
        *order,
        round_half_even("valor_cota", 6).alias("valor_cota"),
        F.coalesce(round_half_even("patrimonio_liquido", 2), F.lit(0.0)).alias("patrimonio_liquido"),
        F.coalesce(F.col("numero_cotistas"), F.lit(0).cast("long")).alias("numero_cotistas"),
        "retorno_pct",
    )


def quote_order() -> F.Column:
    """Order of a fund's quotes as one value: by date, then source order."""
    return F.struct(F.col("data"), *[c.alias(f"o{i}") for i, c in enumerate(source_order())])


def return_order() -> F.Column:
    """Order of a fund's returns. Copies of a quote share a place; all but the first of them return 0, so the last one does."""
    return F.struct(quote_order().alias("quote"), (F.col("retorno_pct") == 0).alias("again"))


def latest_daily_snapshot(quotes: DataFrame, dim_fundo: DataFrame) -> DataFrame:
    """Each registered fund's last valid quote, in return order; nulls stay null.

    ``quotes`` are those of :func:`valid_quotes`, so one partial aggregate is
    enough and no fund's history is sorted.
    """
    last = registered(quotes, dim_fundo).groupBy("cnpj").agg(
        F.max_by(F.struct("data", "valor_cota", "patrimonio_liquido", "numero_cotistas"), quote_order()).alias("s")
    )
    return last.select(
        "cnpj",
        F.col("s.data").alias("data"),
        round_half_even("s.valor_cota", 6).alias("valor_cota"),
        round_half_even("s.patrimonio_liquido", 2).alias("patrimonio_liquido"),
        F.col("s.numero_cotistas").cast("long").alias("numero_cotistas"),
    )


def last_returns(returns: DataFrame, dim_fundo: DataFrame) -> DataFrame:
    """The return of each registered fund's last valid quote."""
    return registered(returns, dim_fundo).groupBy("cnpj").agg(F.max_by("retorno_pct", return_order()).alias("retorno_pct"))


def holders_series(holders: DataFrame, dim_fundo: DataFrame) -> DataFrame:
    """Published monthly holder records of registered funds; nulls become 0."""
    rows = registered(holders.filter(F.col("data_referencia").isNotNull()), dim_fundo)
    return rows.select(
        "cnpj",
        F.col("data_referencia").alias("data"),
        F.coalesce(F.col("numero_cotistas"), F.lit(0).cast("long")).cast("long").alias("numero_cotistas"),
        F.coalesce(round_half_even("patrimonio_liquido", 2), F.lit(0.0)).alias("patrimonio_liquido"),
    )


def latest_holders(holders: DataFrame, dim_fundo: DataFrame) -> DataFrame:
    """Each registered fund's last monthly holder record; nulls stay null.

    When several rows share the latest date (one per holder class), the one
    with the most holders, then the largest net assets, is returned, so the
    choice does not depend on partitioning.
    """
    rows = registered(holders.filter(F.col("data_referencia").isNotNull()), dim_fundo)
    record = F.struct("data_referencia", "numero_cotistas", "patrimonio_liquido")
    last = rows.groupBy("cnpj").agg(F.max_by(record, record).alias("s"))
    return last.select(
        "cnpj",
        F.col("s.data_referencia").alias("data"),
        F.col("s.numero_cotistas").cast("long").alias("numero_cotistas"),
        round_half_even("s.patrimonio_liquido", 2).alias("patrimonio_liquido"),
    )


def fund_summary(dim_fundo: DataFrame, snapshot: DataFrame, last_holders: DataFrame) -> DataFrame:
    """One summary line per registry entry.

    The holder count is the monthly one when present (0 is a value), else the
    daily snapshot's.
    """
    snap = snapshot.select(
        "cnpj",
        "data",
        "valor_cota",
        "patrimonio_liquido",
        F.col("numero_cotistas").alias("_daily_holders"),
    )
    hold = last_holders.select("cnpj", F.col("numero_cotistas").alias("_monthly_holders"))
    joined = dim_fundo.join(snap, "cnpj", "left").join(hold, "cnpj", "left")
    return joined.select(
        "position",
        "cnpj",
        F.when(F.col("nome").isNotNull() & (F.col("nome") != ""), F.col("nome")).otherwise(F.col("cnpj")).alias("display_name"),
        "categoria_cvm",
        "gestora",
        "data",
        "valor_cota",
        "patrimonio_liquido",
        F.coalesce("_monthly_holders", "_daily_holders").alias("numero_cotistas"),
    )


def date_domain(dim_fundo: DataFrame, series: dict[str, DataFrame]) -> DataFrame:
    """Sorted distinct dates with their ends, per registered fund and series.

    ``series`` maps a series name to rows with ``cnpj`` and ``data``. Funds
    without rows in a series get an empty array and null ends. Each fund's
    array holds distinct dates only, so it is bounded by the calendar.
    """
    ids = dim_fundo.select("cnpj").distinct()
    names = F.array(*[F.lit(n) for n in series])
    spine = ids.select("cnpj", F.explode(names).alias("series"))
    dated = None
    for name, df in series.items():
        part = df.select("cnpj", F.lit(name).alias("series"), "data").filter(F.col("data").isNotNull())
        dated = part if dated is None else dated.unionByName(part)
    per_day = dated.distinct()
    agg = per_day.groupBy("cnpj", "series").agg(
        F.min("data").alias("first_date"),
        F.max("data").alias("last_date"),
        F.sort_array(F.collect_list("data")).alias("dates"),
    )
    out = spine.join(agg, ["cnpj", "series"], "left")
    return out.select(
        "cnpj",
        "series",
        "first_date",
        "last_date",
        F.coalesce(F.col("dates"), F.array().cast("array<date>")).alias("dates"),
    )


def fund_history(series: DataFrame, cnpj: F.Column | str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """One fund's published daily series within an inclusive date range.

    With no bounds every row is returned, null dates included. If ``start`` is
    after ``end``, ``end`` snaps to ``start``. Returns are not recomputed.
    """
    rows = series.filter(F.col("cnpj") == (F.lit(cnpj) if isinstance(cnpj, str) else cnpj))
    if start is not None and end is not None and start > end:
        end = start
    if start is None and end is None:
        return rows
    cond = F.col("data").isNotNull()
    if start is not None:
        cond = cond & (F.col("data") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("data") <= F.lit(end))
    return rows.filter(cond)


def search_funds(dim_fundo: DataFrame, q: str | None) -> DataFrame:
    """Registry entries whose name or id contains ``q``, ignoring case and accents.

    A blank query matches every entry; no match gives no rows. The query is
    folded with the same expression as the names.
    """
    cols = ["position", "cnpj", "nome", "categoria_cvm", "gestora"]
    text = (q or "").strip()
    if text == "":
        return dim_fundo.select(*cols)
    needle = fold_text(F.lit(text))
    hit = F.contains(fold_text("nome"), needle) | F.contains(fold_text("cnpj"), needle)
    return dim_fundo.filter(hit).select(*cols)


def fund_coverage(dim_fundo: DataFrame, daily: DataFrame, holders: DataFrame, by_type: DataFrame) -> DataFrame:
    """Record counts per registered fund; zeros and false for funds without data."""
    ids = dim_fundo.select("cnpj").distinct()

    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cnpj").agg(F.count(F.lit(1)).alias(name))

    out = (
        ids.join(counts(daily, "daily_records"), "cnpj", "left")
        .join(counts(holders, "cotistas_records"), "cnpj", "left")
        .join(counts(by_type, "carteira_records"), "cnpj", "left")
    )
    z = F.lit(0).cast("long")
    return out.select(
        "cnpj",
        F.coalesce("daily_records", z).alias("daily_records"),
        F.coalesce("cotistas_records", z).alias("cotistas_records"),
        F.coalesce("carteira_records", z).alias("carteira_records"),
        (F.coalesce("carteira_records", z) > 0).alias("has_carteira"),
    )


def returns_with_category(returns: DataFrame, dim_fundo: DataFrame) -> DataFrame:
    """Daily returns left-joined to the fund dimension's category."""
    dim = broadcast_if_small(dim_fundo.select("cnpj", "categoria_cvm"))
    return returns.join(dim, "cnpj", "left")


def category_daily_returns(joined: DataFrame) -> DataFrame:
    """Per day and category: unweighted mean return and row count."""
    return joined.groupBy("data", "categoria_cvm").agg(
        (exact_sum("retorno_pct") / F.count(F.lit(1))).alias("mean_retorno_pct"),
        F.count(F.lit(1)).alias("n"),
    )


def return_quantiles(joined: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of returns per category.

    Uses Spark's mergeable quantile sketch; with the default accuracy the rank
    error is at most 1/10,000 of the group size. The count is exact.
    """
    q = F.percentile_approx("retorno_pct", [0.05, 0.5, 0.95], accuracy)
    agg = joined.groupBy("categoria_cvm").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("categoria_cvm", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def manager_latest_net_assets(dim_fundo: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per manager: funds with a latest snapshot, their summed net assets, latest date.

    Each distinct (manager, fund) pair of the registry counts once.
    """
    pairs = dim_fundo.select("gestora", "cnpj").distinct()
    snap = snapshot.select("cnpj", "data", "patrimonio_liquido")
    joined = pairs.join(snap, "cnpj", "left")
    return joined.groupBy("gestora").agg(
        F.count("data").alias("funds_reporting"),
        F.coalesce(exact_sum("patrimonio_liquido"), F.lit(0.0)).alias("patrimonio_liquido"),
        F.max("data").alias("last_date"),
    )


def registry_ids(registry: DataFrame) -> DataFrame:
    """Distinct registry ids reduced to digits."""
    return registry.select(digits("cnpj").alias("cnpj")).distinct()


__all__ = [
    "NAV_SCALE",
    "category_daily_returns",
    "daily_returns",
    "daily_series",
    "date_domain",
    "fund_coverage",
    "fund_history",
    "fund_summary",
    "holders_series",
    "last_returns",
    "latest_daily_snapshot",
    "latest_holders",
    "manager_latest_net_assets",
    "registered",
    "registry_ids",
    "return_quantiles",
    "returns_with_category",
    "search_funds",
    "valid_quotes",
]


def monthly_net_flows(daily: DataFrame, dim_fundo: DataFrame) -> DataFrame:
    """Monthly inflows, redemptions and net flow per registered fund.

    ``daily`` has every reported row, also those without a valid quote, since
    their flows count. Sums are 0 when a month has no reported value; ``dias``
    counts distinct dates; the month-end net assets are those of the month's last
    row that has any. The aggregation is partial on the map side, keyed by fund and month.
    """
    rows = registered(daily.filter(F.col("data_cotacao").isNotNull()), dim_fundo)
    order = F.struct(F.col("data_cotacao"), F.col("source_file"), F.col("line_no"))
    flows = rows.groupBy("cnpj", F.trunc("data_cotacao", "MM").alias("month")).agg(
        F.coalesce(exact_sum("captacoes"), F.lit(0.0)).alias("captacoes"),
        F.coalesce(exact_sum("resgates"), F.lit(0.0)).alias("resgates"),
        F.countDistinct("data_cotacao").alias("dias"),
        F.max_by("patrimonio_liquido", F.when(F.col("patrimonio_liquido").isNotNull(), order)).alias(
            "patrimonio_liquido"
        ),
    )
    return flows.select(
        "cnpj",
        "month",
        "captacoes",
        "resgates",
        exact_difference("captacoes", "resgates").alias("captacao_liquida"),
        "dias",
        "patrimonio_liquido",
    )
