"""Portfolio analytics over the staged holdings fact.

Holdings are skewed: a single fund may file a large share of all positions
every month. Per-fund and per-fund-date totals are therefore computed as
aggregates (partial sums on the map side) and joined back, instead of windows
that would pull a hot fund's rows into one task. Windows are used only on
already aggregated rows, or under a ``row_number`` limit that Spark applies
partially before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotaflow.functions import asset_key, asset_label, exact_sum, round_half_even, safe_percent, type_label
from quotaflow.functions.numbers import MONEY_SCALE
from quotaflow.session import broadcast_if_small

TOP_HOLDINGS = 10
TOP_ASSETS = 8
OTHERS_SERIES = "Outros"

POSITION_COLUMNS = ["cnpj", "data_referencia", "tipo_ativo", "emissor", "isin", "valor_mercado", "fonte"]


def _value_order() -> list[F.Column]:
    """Largest value first; ties by type, issuer and code ascending, nulls last."""
    return [
        F.col("valor_mercado").desc(),
        F.col("tipo_ativo").asc_nulls_last(),
        F.col("emissor").asc_nulls_last(),
        F.col("isin").asc_nulls_last(),
    ]


def distributed_rank(
    df: DataFrame, group: str, order: list[Column], name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """``row_number()`` within ``group`` by ``order``, without gathering a group in one task.

    Rows are range-partitioned on (group, order) and sorted within partitions,
    so a group with many rows is split over several partitions. Each row gets
    its position inside its partition; a small aggregate (one row per group
    and partition) gives how many rows of the group precede each partition.
    The numbered rows are checkpointed once so both uses see the same
    numbering. Without ``partitions`` adaptive execution sizes the range
    partitions, so a large group spans as many as its size needs.
    """
    keys = [F.col(group).asc()] + order
    spread = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    numbered = (
        spread
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    parts = numbered.groupBy(group, "_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row per group and partition it spans.
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = numbered.join(broadcast_if_small(offsets.select(group, "_pid", "_first", "_offset")), [group, "_pid"])
    position = F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(1)
    return ranked.withColumn(name, position.cast("int")).drop("_pid", "_mid", "_first", "_offset")


def latest_dates(holdings: DataFrame) -> DataFrame:
    """Each fund's latest portfolio date (one row per fund)."""
    return holdings.groupBy("cnpj").agg(F.max("data_referencia").alias("data_referencia"))


def latest_positions(holdings: DataFrame) -> DataFrame:
    """Every holding on each fund's own latest portfolio date, unchanged.

    The latest dates (one row per fund) are broadcast after a size check, so
    the positions are filtered where they are read, without a shuffle.
    """
    latest = broadcast_if_small(latest_dates(holdings))
    return holdings.join(latest, ["cnpj", "data_referencia"], "left_semi").select(*POSITION_COLUMNS)


def latest_portfolio_total(ids: DataFrame, holdings: DataFrame) -> DataFrame:
    """Total value of each fund's latest portfolio, rounded to 2 decimals.

    ``ids`` lists the funds to report (one row per ``cnpj``); funds without
    holdings get a null date and 0.0.
    """
    latest = latest_positions(holdings)
    totals = latest.groupBy("cnpj").agg(
        F.max("data_referencia").alias("data"), exact_sum("valor_mercado", MONEY_SCALE).alias("total")
    )
    return ids.join(totals, "cnpj", "left").select(
        "cnpj", "data", F.coalesce(round_half_even("total", 2), F.lit(0.0)).alias("total")
    )


def top_holdings(holdings: DataFrame, n: int = TOP_HOLDINGS) -> DataFrame:
    """The ``n`` largest positions of each fund's latest portfolio.

    The share is of the whole latest portfolio (0 if its total is 0), computed
    from unrounded values; value and share are rounded to 2 decimals.
    """
    latest = latest_positions(holdings)
    totals = latest.groupBy("cnpj").agg(exact_sum("valor_mercado", MONEY_SCALE).alias("_total"))
    w = Window.partitionBy("cnpj").orderBy(*_value_order())
    ranked = latest.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.join(totals, "cnpj").select(
        "cnpj",
        F.col("data_referencia").alias("data"),
        F.col("rank").cast("int").alias("rank"),
        "tipo_ativo",
        "emissor",
        "isin",
        F.coalesce(round_half_even("valor_mercado", 2), F.lit(0.0)).alias("valor_mercado"),
        F.coalesce(round_half_even(safe_percent("valor_mercado", "_total"), 2), F.lit(0.0)).alias("percentual"),
    )


def allocation_by_type(holdings: DataFrame) -> DataFrame:
    """Summed value per fund, date and asset type with its percent of the date's total.

    Group sums are kept when > 0 and rounded to 2 decimals before dividing by
    the sum of the rounded values of the same fund and date.
    """
    by_type = (
        holdings.groupBy("cnpj", F.col("data_referencia").alias("data"), "tipo_ativo")
        .agg(exact_sum("valor_mercado", MONEY_SCALE).alias("v"))
        .filter(F.col("v") > 0)
        .withColumn("valor_mercado", round_half_even("v", 2))
    )
    # One row per fund, date and type: the window input is already aggregated.
    w = Window.partitionBy("cnpj", "data")
    total = exact_sum("valor_mercado", MONEY_SCALE, over=w)
    return by_type.select(
        "cnpj",
        "data",
        "tipo_ativo",
        "valor_mercado",
        round_half_even(safe_percent(F.col("valor_mercado"), total), 2).alias("percentual"),
    )


def allocation_by_asset(holdings: DataFrame) -> DataFrame:
    """Each positive position with its percent of the fund-date total, no regrouping.

    The percent uses unrounded values and is rounded to 4 decimals; the value
    is then rounded to 2. Totals are an aggregate joined back, so a fund with
    many positions per date is spread over tasks by the join.
    """
    rows = holdings.filter(F.col("valor_mercado") > 0)
    totals = rows.groupBy("cnpj", "data_referencia").agg(exact_sum("valor_mercado", MONEY_SCALE).alias("_total"))
    joined = rows.join(totals, ["cnpj", "data_referencia"])
    return joined.select(
        "cnpj",
        F.col("data_referencia").alias("data"),
        "tipo_ativo",
        "emissor",
        "isin",
        round_half_even("valor_mercado", 2).alias("valor_mercado"),
        round_half_even(safe_percent("valor_mercado", "_total"), 4).alias("percentual"),
    )


def positions_on_date(by_asset: DataFrame, requested: dt.date) -> DataFrame:
    """Per fund, rows on the requested date if it has any, else rows of its latest date.

    Nearby dates do not count; this is not an as-of match.
    """
    x = requested if isinstance(requested, Column) else F.lit(requested).cast("date")
    chosen = by_asset.groupBy("cnpj").agg(
        F.coalesce(F.max(F.when(F.col("data") == x, F.col("data"))), F.max("data")).alias("data")
    )
    return by_asset.join(broadcast_if_small(chosen), ["cnpj", "data"], "left_semi")


def ranked_composition(snapshot: DataFrame, top: DataFrame) -> DataFrame:
    """Every position of each fund's chosen snapshot ranked by value, with shares.

    The share is the stored percent when finite, else value over the snapshot
    total, else 0; ``chart_percentual`` rounds it to 2 decimals. Funds with no
    snapshot rows but with top holdings use those instead, in their order.
    """
    totals = snapshot.groupBy("cnpj").agg(exact_sum("valor_mercado", MONEY_SCALE).alias("_total"))
    finite = F.col("percentual").isNotNull() & ~F.isnan("percentual") & (F.abs("percentual") != float("inf"))
    share = F.when(finite, F.col("percentual")).otherwise(
        F.coalesce(F.try_divide(F.col("valor_mercado"), F.col("_total")) * F.lit(100.0), F.lit(0.0))
    )
    # The ranking has no limit, so it is distributed: one fund's snapshot may
    # be a large share of all positions.
    ranked = distributed_rank(snapshot, "cnpj", _value_order()).join(broadcast_if_small(totals), "cnpj").select(
        "cnpj",
        "data",
        "rank",
        "tipo_ativo",
        "emissor",
        "isin",
        "valor_mercado",
        share.alias("percentual"),
    )
    fallback = top.join(snapshot.select("cnpj").distinct(), "cnpj", "left_anti").select(
        "cnpj", "data", "rank", "tipo_ativo", "emissor", "isin", "valor_mercado", "percentual"
    )
    both = ranked.unionByName(fallback)
    return both.withColumn("chart_percentual", round_half_even("percentual", 2))


def in_range(df: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows with ``data`` inside the inclusive bounds; no bounds keep every row."""
    if start is not None:
        df = df.filter(F.col("data") >= F.lit(start))
    if end is not None:
        df = df.filter(F.col("data") <= F.lit(end))
    return df


def allocation_timeline(by_type: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Dense date-by-type grid of allocation shares per fund, 0 where a type is absent.

    The grid is the output itself: one row per date the fund has in range
    times each type label it has in range. Both sides are distinct per fund,
    so the join emits exactly the grid and nothing more.
    """
    rows = in_range(by_type, start, end).withColumn("label", type_label("tipo_ativo"))
    sums = rows.groupBy("cnpj", "data", "label").agg(
        F.sum(F.col("percentual").cast("decimal(38,2)")).cast("double").alias("p")
    )
    dates = rows.select("cnpj", "data").distinct()
    labels = rows.select("cnpj", "label").distinct()
    grid = dates.join(labels, "cnpj")
    out = grid.join(sums, ["cnpj", "data", "label"], "left")
    return out.select("cnpj", "data", F.col("label").alias("tipo_ativo"), F.coalesce("p", F.lit(0.0)).alias("percentual"))


def rows_in_use(by_asset: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows of the range; a fund with none in range uses all of its rows."""
    if start is None and end is None:
        return by_asset
    inside = F.lit(True)
    if start is not None:
        inside = inside & (F.col("data") >= F.lit(start))
    if end is not None:
        inside = inside & (F.col("data") <= F.lit(end))
    flagged = by_asset.withColumn("_in", F.coalesce(inside, F.lit(False)))
    funds_in = flagged.groupBy("cnpj").agg(F.max("_in").alias("_any"))
    return flagged.join(funds_in, "cnpj").filter(F.col("_in") | ~F.col("_any")).drop("_in", "_any")


def asset_weight_totals(by_asset: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Score of each asset of each fund: the sum of its shares over the rows in use.

    The asset key is its ISIN, else its label; the label is that of the asset's
    earliest row by date, then type, issuer and code.
    """
    rows = rows_in_use(by_asset, start, end).select(
        "cnpj",
        "data",
        "tipo_ativo",
        "emissor",
        "isin",
        "percentual",
        asset_key("emissor", "isin").alias("asset_key"),
        asset_label("emissor", "isin").alias("label"),
    )
    first = F.struct(
        F.col("data"),
        F.col("tipo_ativo").isNull().alias("t0"),
        F.col("tipo_ativo"),
        F.col("emissor").isNull().alias("e0"),
        F.col("emissor"),
        F.col("isin").isNull().alias("i0"),
        F.col("isin"),
    )
    return rows.groupBy("cnpj", "asset_key").agg(
        F.min_by("label", first).alias("label"),
        F.sum(F.col("percentual").cast("decimal(38,4)")).cast("double").alias("score"),
    ).select("cnpj", "asset_key", "label", "score")


def top_assets_history(by_asset: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Share history of each fund's eight highest-scoring assets, plus ``Outros``.

    Assets rank by score descending, ties by key. Every date of the fund's rows
    in use gets one row per top asset (0 when absent) and, when the fund has
    more than eight assets, one ``Outros`` row summing the rest.
    """
    rows = rows_in_use(by_asset, start, end).withColumn("asset_key", asset_key("emissor", "isin"))
    scores = asset_weight_totals(by_asset, start, end)
    # Only the top eight per fund are ranked; Spark applies the limit before
    # the shuffle, so a fund with many assets never sorts them all in one task.
    w = Window.partitionBy("cnpj").orderBy(F.col("score").desc(), F.col("asset_key").asc())
    top = scores.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= TOP_ASSETS)
    top = top.select("cnpj", "asset_key", F.col("label").alias("serie"))
    counts = scores.groupBy("cnpj").agg(F.count(F.lit(1)).alias("_n_assets"))
    serie = F.coalesce(F.col("serie"), F.lit(OTHERS_SERIES))
    sums = (
        rows.join(top, ["cnpj", "asset_key"], "left")
        .groupBy("cnpj", "data", serie.alias("serie"))
        .agg(F.sum(F.col("percentual").cast("decimal(38,4)")).cast("double").alias("p"))
    )
    others = counts.filter(F.col("_n_assets") > TOP_ASSETS).select("cnpj", F.lit(OTHERS_SERIES).alias("serie"))
    series = top.select("cnpj", "serie").unionByName(others).distinct()
    dates = rows.select("cnpj", "data").distinct()
    # At most nine series per fund, so the grid is bounded by nine rows per date.
    grid = dates.join(series, "cnpj")
    out = grid.join(sums, ["cnpj", "data", "serie"], "left")
    return out.select("cnpj", "data", "serie", F.coalesce("p", F.lit(0.0)).alias("percentual"))


def issuer_exposure(latest: DataFrame) -> DataFrame:
    """Latest portfolios aggregated by issuer: value, distinct funds, share of all.

    The grand total is a scalar subquery, so the per-issuer rows are never
    gathered into one partition.
    """
    by_issuer = latest.groupBy("emissor").agg(
        exact_sum("valor_mercado", MONEY_SCALE).alias("valor_mercado"),
        F.count_distinct("cnpj").alias("funds"),
    )
    grand = latest.agg(exact_sum("valor_mercado", MONEY_SCALE))
    return by_issuer.select(
        "emissor",
        "valor_mercado",
        F.col("funds").cast("long").alias("funds"),
        safe_percent(F.col("valor_mercado"), grand.scalar()).alias("percentual"),
    )


def approx_distinct_funds_per_issuer(holdings: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated number of distinct funds that held each issuer, on any date.

    Uses mergeable HLL sketches: small cardinalities are kept as exact coupon
    lists inside the sketch, and large ones have a relative error of about
    1.6% at the default size, well inside 5%. Sketches could be stored per
    month and merged later with ``hll_union_agg``.
    """
    rows = holdings.filter(F.col("emissor").isNotNull())
    return rows.groupBy("emissor").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("cnpj", lg_config_k)).cast("double").alias("funds_estimate")
    )
