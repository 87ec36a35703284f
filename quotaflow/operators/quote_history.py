"""Quotes over time: against the exchange, as known in the past, with gaps, and against the category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions import exact_sum
from quotaflow.operators.series import registered, return_order
from quotaflow.operators.staging import daily_fact
from quotaflow.session import broadcast_if_small

BETA_DAYS = 90
BETA_OBSERVATIONS = 20


def quoted(daily: DataFrame) -> DataFrame:
    """Rows of a daily fact that have a fund, a date and a NAV above zero."""
    return daily.where("cnpj != '' AND data_cotacao IS NOT NULL AND valor_cota > 0")


def exchange_price_gap(exchange: DataFrame, daily: DataFrame) -> DataFrame:
    """Each exchange quote with the fund's last regulator quote on or before its date.

    Both sides are put in one order of time for each fund, and every exchange quote
    takes the last regulator quote before it. So no pair of rows is formed that isn't
    in the result. Regulator quotes are first reduced to one per fund and date: the
    one from the greatest source_file, then line_no. Exchange quotes without an earlier
    regulator quote stay, with nulls.
    """
    listed = quoted(exchange.dropDuplicates(["source_file", "sheet_row"]))
    funds = broadcast_if_small(listed.select("cnpj").distinct())
    last = F.max_by("valor_cota", F.struct("source_file", "line_no"))
    navs = quoted(daily).join(funds, "cnpj", "left_semi").groupBy("cnpj", "data_cotacao").agg(last.alias("nav"))
    both = navs.select("cnpj", "data_cotacao", F.struct(F.col("data_cotacao").alias("nav_date"), "nav").alias("known")).unionByName(
        listed.select("cnpj", "data_cotacao", F.struct("source_file", "sheet_row", "valor_cota").alias("quote")),
        allowMissingColumns=True,
    )
    # A fund's rows are bounded by the calendar. On one date the regulator's quote comes first.
    before = Window.partitionBy("cnpj").orderBy("data_cotacao", F.col("quote").isNotNull())
    met = both.withColumn("known", F.last("known", ignorenulls=True).over(before)).where("quote IS NOT NULL")
    return met.select(
        "quote.source_file", "quote.sheet_row", "cnpj", "data_cotacao", "quote.valor_cota", "known.nav_date", "known.nav",
        F.date_diff("data_cotacao", "known.nav_date").alias("days_apart"),
        ((F.col("quote.valor_cota") / F.col("known.nav") - 1) * 100).alias("gap_pct"),
    )


def landing_spans(rows: DataFrame) -> DataFrame:
    """(source_file, landed_at, replaced_at): when each landing of a file was current; null if it still is."""
    next_landing = F.lead("landed_at").over(Window.partitionBy("source_file").orderBy("landed_at"))
    landings = rows.select("source_file", "landed_at").distinct().withColumn("replaced_at", next_landing)
    return broadcast_if_small(landings)


def quote_spans(daily_reports: DataFrame) -> DataFrame:
    """Typed quotes of every landing, each with the time span in which it was current."""
    rows = daily_reports.dropDuplicates(["source_file", "line_no", "landed_at"])
    spanned = rows.join(landing_spans(daily_reports), ["source_file", "landed_at"])
    return daily_fact(spanned, "landed_at", "replaced_at")


def month_starts(daily_reports: DataFrame) -> list[dt.datetime]:
    """00:00 UTC on the first day of every month after the first landing, up to the first one after the last landing."""
    bounds = daily_reports.agg(*[F.unix_micros(f("landed_at")) for f in (F.min, F.max)]).first()
    if bounds[0] is None:
        return []
    first, last = (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=m) for m in bounds)
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [dt.datetime(m // 12, m % 12 + 1, 1, tzinfo=dt.timezone.utc) for m in months]


def quotes_as_known_at(spans: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """Each fund's latest quote among those that were current at each of ``times``.

    ``spans`` are those of :func:`quote_spans`. Quotes that were never replaced
    are carried forward, so each counts once, at the first time from which it was
    known. Only replaced ones are looked at for every time in their span. Files that
    land later never change what is returned for an earlier time.
    """
    moments = F.array_sort(F.array(*[F.lit(t) for t in times])) if times else F.array().cast("array<timestamp>")
    best = F.max(F.struct("data_cotacao", "source_file", "line_no", "valor_cota", "patrimonio_liquido"))
    # One row for each fund and landing is enough.
    landed = quoted(spans).groupBy("cnpj", "landed_at", "replaced_at").agg(best.alias("quote"))
    lasting = F.col("replaced_at").isNull()
    known = F.filter(moments, lambda t: (t >= F.col("landed_at")) & (lasting | (t < F.col("replaced_at"))))
    seen = landed.select("cnpj", "quote", lasting.alias("lasting"), F.explode(F.when(lasting, F.slice(known, 1, 1)).otherwise(known)).alias("known_at"))
    events = seen.groupBy("cnpj", "known_at").agg(
        F.max(F.when(F.col("lasting"), F.col("quote"))).alias("kept"), F.max(F.when(~F.col("lasting"), F.col("quote"))).alias("once")
    )
    first = events.groupBy("cnpj").agg(F.min("known_at").alias("first"))
    grid = first.select("cnpj", F.explode(F.filter(moments, lambda t: t >= F.col("first"))).alias("known_at"))
    until = Window.partitionBy("cnpj").orderBy("known_at")  # one row for each fund and time
    filled = grid.join(events, ["cnpj", "known_at"], "left").withColumn("kept", F.max("kept").over(until))
    latest = filled.select("known_at", "cnpj", F.greatest("kept", "once").alias("quote")).where("quote IS NOT NULL")
    return latest.select(
        "known_at", "cnpj", "quote.data_cotacao", "quote.valor_cota", "quote.patrimonio_liquido", "quote.source_file", "quote.line_no"
    )


def reporting_gaps(daily: DataFrame) -> DataFrame:
    """Each fund's unbroken reporting periods and the reporting days missing before the next one.

    A reporting day has quotes of at least half as many funds as the busiest date of
    its month. Other dates are ignored, so weekends and holidays break nothing.
    """
    pairs = quoted(daily).select("cnpj", F.col("data_cotacao").alias("day")).distinct()
    # From here on the calendar bounds the rows of each window.
    busiest = F.max("funds").over(Window.partitionBy(F.trunc("day", "month")))
    dates = pairs.groupBy("day").agg(F.count("*").alias("funds")).withColumn("busiest", busiest).where("2 * funds >= busiest")
    numbered = dates.select("day", F.row_number().over(Window.orderBy("day")).alias("number"))
    by_day = Window.partitionBy("cnpj").orderBy("number")
    runs = pairs.join(broadcast_if_small(numbered), "day").withColumn("run", F.col("number") - F.row_number().over(by_day))
    periods = runs.groupBy("cnpj", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days"),
        F.min("number").alias("first"), F.max("number").alias("last"),
    )
    following = F.lead("first").over(Window.partitionBy("cnpj").orderBy("first"))
    missing = (following - F.col("last") - 1).cast("long")
    return periods.select("cnpj", "first_day", "last_day", "days", missing.alias("missing_after"))


def category_beta(returns: DataFrame, dim_fundo: DataFrame) -> DataFrame:
    """How strongly each registered fund's return followed its category's mean over the last 90 days.

    ``returns`` are those of :func:`quotaflow.operators.series.daily_returns`; of
    several on one date the last counts, and a fund's first date has none. The slope
    is null below 20 observations or if the category's return never changed.
    """
    days = registered(returns, dim_fundo).groupBy("cnpj", "data").agg(F.max_by("retorno_pct", return_order()).alias("own"))
    later = F.col("data") > F.min("data").over(Window.partitionBy("cnpj"))
    category = dim_fundo.groupBy("cnpj").agg(F.max_by("categoria_cvm", "position").alias("categoria_cvm"))
    rows = days.withColumn("later", later).where("later").join(broadcast_if_small(category), "cnpj")
    mean = exact_sum("own") / F.count("*")
    means = rows.groupBy("categoria_cvm", "data").agg(mean.alias("mean"))
    joined = rows.alias("r").join(
        means.alias("m"), (F.col("r.data") == F.col("m.data")) & F.col("r.categoria_cvm").eqNullSafe(F.col("m.categoria_cvm"))
    )
    joined = joined.select("r.cnpj", "r.data", "r.categoria_cvm", "own", "mean")
    window = Window.partitionBy("cnpj").orderBy(F.unix_date("data")).rangeBetween(1 - BETA_DAYS, 0)
    observations = F.count("*").over(window)
    moved = F.min("mean").over(window) < F.max("mean").over(window)
    slope: Column = F.when((observations >= BETA_OBSERVATIONS) & moved, F.regr_slope("own", "mean").over(window))
    return joined.select("cnpj", "data", "categoria_cvm", observations.alias("observations"), slope.alias("beta"))
