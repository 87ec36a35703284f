"""Comparisons: portfolios over time, restated files, filings with each other, funds with their peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions import exact_sum
from quotaflow.functions.numbers import NAV_SCALE
from quotaflow.operators.series import registered, source_order
from quotaflow.operators.staging import daily_fact
from quotaflow.session import broadcast_if_small

ASSET = ["tipo_ativo", "emissor", "isin"]
TRADING_DAYS = 252


def position_changes(holdings: DataFrame) -> DataFrame:
    """What each fund bought into, left or kept from one portfolio date to its next.

    ``holdings`` has positive values only. Every position counts once as held
    after the previous date and once as held before the next one, and both are
    brought together by asset. So the holdings aren't joined with themselves, and
    a fund with many positions is spread over many tasks.
    """
    held = (
        holdings.where("data_referencia IS NOT NULL")
        .groupBy("cnpj", F.col("data_referencia").alias("data"), *ASSET)
        .agg(exact_sum("valor_mercado").alias("value"))
    )
    # One row per fund and date from here to the window.
    totals = held.groupBy("cnpj", "data").agg(exact_sum("value").alias("total"))
    by_date = Window.partitionBy("cnpj").orderBy("data")
    dates = totals.withColumns({"previous": F.lag("data").over(by_date), "next": F.lead("data").over(by_date)})
    share, none = F.col("value") / F.col("total") * 100, F.lit(0.0)

    def side(data: str, previous: str, before: list, after: list) -> F.Column:
        values = [before[0].alias("value_before"), after[0].alias("value_after"), before[1].alias("share_before"), after[1].alias("share_after")]
        return F.struct(F.col(data).alias("data"), F.col(previous).alias("previous_date"), *values)

    value = [F.col("value"), share]
    sides = F.array(side("data", "previous", [none, none], value), side("next", "data", value, [none, none]))
    moved = held.join(dates, ["cnpj", "data"]).select("cnpj", *ASSET, F.inline(sides))
    changes = (
        moved.where("data IS NOT NULL AND previous_date IS NOT NULL")
        .groupBy("cnpj", "data", *ASSET, "previous_date")
        .agg(*[F.sum(c).alias(c) for c in ("value_before", "value_after", "share_before", "share_after")])
    )
    movement = F.when(F.col("value_before") == 0, "entered").when(F.col("value_after") == 0, "left").otherwise("kept")
    return changes.select(
        "cnpj", "data", *ASSET, "previous_date", movement.alias("movement"),
        "value_before", "value_after", "share_before", "share_after",
    )


def restatement_audit(daily_reports: DataFrame) -> DataFrame:
    """Fund days that a restated daily file added, removed or changed.

    Each landing of a file is compared with the one before it. Rows are counted
    by content on both sides, so neither their order nor their line numbers matter.
    """
    in_file = Window.partitionBy("source_file").orderBy("landed_at")
    # One row per landing, of files that landed more than once.
    landings = (
        daily_reports.select("source_file", "landed_at").distinct()
        .withColumn("next", F.lead("landed_at").over(in_file))
        .withColumn("restates", F.lag("landed_at").over(in_file).isNotNull())
        .where("restates OR next IS NOT NULL")
    )
    rows = daily_reports.join(broadcast_if_small(landings), ["source_file", "landed_at"]).dropDuplicates(
        ["source_file", "line_no", "landed_at"]
    )
    after = F.struct(F.when(F.col("restates"), F.col("landed_at")).alias("landed_at"), F.lit(0).alias("before"), F.lit(1).alias("after"))
    before = F.struct(F.col("next").alias("landed_at"), F.lit(1).alias("before"), F.lit(0).alias("after"))
    typed = daily_fact(rows, "restates", "next", "landed_at")
    content = ["ID_SUBCLASSE", "valor_total", "valor_cota", "patrimonio_liquido", "captacoes", "resgates", "numero_cotistas"]
    day = ["source_file", "landed_at", "cnpj", "data_cotacao"]
    sides = typed.select("source_file", "cnpj", "data_cotacao", *content, F.inline(F.array(after, before)))
    counted = (
        sides.where("landed_at IS NOT NULL").groupBy(*day, *content)
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    )

    def mean(side: str) -> F.Column:
        given = F.when(F.col("valor_cota").isNotNull(), F.col(side))
        total = exact_sum(F.when(F.col(side) > 0, F.col("valor_cota") * F.col(side)), NAV_SCALE)
        return F.try_divide(total, F.sum(given))

    def total(side: str) -> F.Column:
        return F.coalesce(exact_sum(F.when(F.col(side) > 0, F.col("patrimonio_liquido") * F.col(side))), F.lit(0.0))

    days = counted.groupBy(*day).agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        mean("before").alias("nav_before"),
        mean("after").alias("nav_after"),
        total("before").alias("net_assets_before"),
        total("after").alias("net_assets_after"),
        F.bool_or(F.col("before") != F.col("after")).alias("differs"),
    )
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return days.where("differs").select(
        *day, change.alias("change"), "rows_before", "rows_after",
        "nav_before", "nav_after", "net_assets_before", "net_assets_after",
    )


def net_assets_reconciliation(daily: DataFrame, net_assets: DataFrame, positions: DataFrame) -> DataFrame:
    """Month-end net assets of each fund as its daily report, holdings filing and positions state them.

    Subclass rows of the last reported day add up. Where several archives hold
    a fund's month, the one with the greatest name counts.
    """

    def monthly(rows: DataFrame, date: str, value: str, latest: str, name: str) -> DataFrame:
        known = rows.where((F.col("cnpj") != "") & F.col(date).isNotNull())
        summed = known.groupBy("cnpj", F.trunc(date, "month").alias("month"), latest).agg(exact_sum(value).alias("value"))
        return summed.groupBy("cnpj", "month").agg(F.max_by("value", latest).alias(name))

    reported = daily.where("valor_cota > 0 AND patrimonio_liquido IS NOT NULL")
    figures = monthly(reported, "data_cotacao", "patrimonio_liquido", "data_cotacao", "daily_net_assets")
    filed = monthly(net_assets, "data_referencia", "patrimonio_liquido", "source_file", "filed_net_assets")
    held = monthly(positions, "data_referencia", "valor_mercado", "source_file", "positions_total")
    joined = figures.join(filed, ["cnpj", "month"], "full").join(held, ["cnpj", "month"], "full")
    return joined.withColumns(
        {
            "difference_pct": (F.try_divide("filed_net_assets", "daily_net_assets") - 1) * 100,
            "coverage_pct": F.try_divide("positions_total", "filed_net_assets") * 100,
        }
    )


def fund_performance(returns: DataFrame, dim_fundo: DataFrame) -> DataFrame:
    """Twelve-month return, yearly volatility and deepest fall per registered fund, ranked in its category.

    Windows run over a fund's days, which its calendar bounds, and over one row
    per fund of a category.
    """
    quotes = registered(returns, dim_fundo).groupBy("cnpj", "data").agg(
        F.max_by("valor_cota", F.struct(*[o.alias(f"o{i}") for i, o in enumerate(source_order())])).alias("nav")
    )
    by_date = Window.partitionBy("cnpj").orderBy("data")
    peak = F.max("nav").over(by_date)
    series = quotes.select(
        "cnpj", "data", "nav",
        ((F.col("nav") / F.lag("nav").over(by_date) - 1) * 100).alias("change"),
        ((F.col("nav") / peak - 1) * 100).alias("fall"),
        F.add_months(F.max("data").over(Window.partitionBy("cnpj")), -12).alias("start"),
    )
    at_start = F.max_by("nav", F.when(F.col("data") <= F.col("start"), F.col("data")))
    funds = series.groupBy("cnpj").agg(
        F.max("data").alias("data"),
        ((F.max_by("nav", "data") / at_start - 1) * 100).alias("return_12m"),
        (F.stddev_samp(F.when(F.col("data") > F.col("start"), F.col("change"))) * F.sqrt(F.lit(float(TRADING_DAYS)))).alias("volatility_12m"),
        F.min("fall").alias("max_drawdown"),
    )
    category = dim_fundo.groupBy("cnpj").agg(F.max_by("categoria_cvm", "position").alias("categoria_cvm"))
    in_category = Window.partitionBy("categoria_cvm").orderBy(F.desc_nulls_last("return_12m"))
    place = F.when(F.col("return_12m").isNotNull(), F.rank().over(in_category))
    return funds.join(category, "cnpj").select(
        "cnpj", "data", "categoria_cvm", "return_12m", "volatility_12m", "max_drawdown", place.alias("category_rank")
    )


def net_assets_attribution(daily: DataFrame, dim_fundo: DataFrame) -> DataFrame:
    """Each category's monthly change in net assets, split into flows, market result, and funds that came or went.

    A fund's closing is what its rows of the month's last date add up to, and its
    opening the closing of the month before. ``entered`` has the closings of funds
    without an opening, ``departed`` the openings of those without a closing, and
    ``flows`` the net inflows of funds with both; ``market`` is what remains.
    """
    zero = F.lit(0.0)
    days = daily.groupBy("cnpj", "data_cotacao").agg(
        exact_sum("patrimonio_liquido").alias("net"),
        (F.coalesce(exact_sum("captacoes"), zero) - F.coalesce(exact_sum("resgates"), zero)).alias("flow"),
    )
    months = days.groupBy("cnpj", F.trunc("data_cotacao", "month").alias("month")).agg(
        F.max_by("net", "data_cotacao").alias("closing"), exact_sum("flow").alias("flow")
    )
    # A closing counts again as the opening of the following month, up to the last one.
    last = months.agg(F.max("month")).scalar()
    none = F.lit(None).cast("double")
    sides = F.array(
        F.struct(F.col("month").alias("of"), none.alias("opening"), F.col("closing").alias("closing"), F.col("flow").alias("flow")),
        F.struct(F.add_months("month", 1).alias("of"), F.col("closing").alias("opening"), none.alias("closing"), none.alias("flow")),
    )
    funds = months.withColumn("last", last).select("cnpj", "last", F.inline(sides)).where("of <= last")
    funds = funds.groupBy("cnpj", "of").agg(*[F.max(c).alias(c) for c in ("opening", "closing", "flow")])
    category = dim_fundo.groupBy("cnpj").agg(F.max_by("categoria_cvm", "position").alias("categoria_cvm"))
    joined = funds.join(broadcast_if_small(category), "cnpj", "left")
    stays = F.col("opening").isNotNull() & F.col("closing").isNotNull()
    parts = {
        "opening": F.col("opening"),
        "entered": F.when(F.col("opening").isNull(), F.col("closing")),
        "departed": F.when(F.col("closing").isNull(), F.col("opening")),
        "flows": F.when(stays, F.col("flow")),
        "closing": F.col("closing"),
    }
    summed = joined.groupBy(F.col("of").alias("month"), "categoria_cvm").agg(
        *[F.coalesce(exact_sum(value), zero).alias(name) for name, value in parts.items()]
    )
    market = F.col("closing") - F.col("opening") - F.col("entered") + F.col("departed") - F.col("flows")
    return summed.select("month", "categoria_cvm", "opening", "entered", "departed", "flows", market.alias("market"), "closing")
