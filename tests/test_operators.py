"""Operator edge cases on small hand-built inputs (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotaflow.functions import exact_sum
from quotaflow.operators import curated, holdings, series, staging
from quotaflow.sources import landed

D = dt.date


def dim(spark, rows):
    return spark.createDataFrame(
        rows, "position long, cnpj string, nome string, categoria_cvm string, gestora string, classe_anbima string, grupo_looker string"
    )


def daily(spark, rows):
    return spark.createDataFrame(
        [(c, d, v, pl, n, "CVM", "f.zip", i) for i, (c, d, v, pl, n) in enumerate(rows)],
        "cnpj string, data_cotacao date, valor_cota double, patrimonio_liquido double, numero_cotistas long, "
        "fonte string, source_file string, line_no long",
    )


def positions(spark, rows):
    return spark.createDataFrame(
        [(c, d, t, e, i, v, "CVM") for c, d, t, e, i, v in rows],
        "cnpj string, data_referencia date, tipo_ativo string, emissor string, isin string, valor_mercado double, fonte string",
    )


def test_rollup_averages_quotes_and_adds_net_assets(spark):
    # Made-up quotes: two rows of one fund and one of another on the same day, and a later day.
    day, later = D(2021, 5, 10), D(2021, 5, 14)
    f = daily(spark, [("71", day, 3.5, 40.0, 1), ("71", day, 4.5, 60.5, 1), ("82", day, 7.0, 9.5, 2), ("82", later, 6.25, 8.0, 2)])
    d = dim(spark, [(0, "71", "Ipê", "Cambial", "Norte", None, "R1"), (1, "82", "Jatobá", "Cambial", "Sul", None, "R2")])
    out = {(r[0], r[1]): (round(r[2], 9), r[3]) for r in curated.rollup(curated.enrich_daily(f, d), "categoria_cvm").collect()}
    assert out == {(day, "Cambial"): (5.0, 110.0), (later, "Cambial"): (6.25, 8.0)}


def test_sums_keep_tiny_values_and_take_huge_ones(spark):
    d = dim(spark, [(0, "71", "Ipê", "Cambial", "Norte", None, None)])
    for values, total in (([0.00001], 0.00001), ([1e35, 1e35], 2e35), ([0.1, 0.2, None], 0.3)):
        f = daily(spark, [("71", D(2021, 5, 10), 1.0, v, 1) for v in values])
        assert curated.rollup(curated.enrich_daily(f, d), "categoria_cvm").first()["patrimonio_liquido"] == total
        held = positions(spark, [("71", D(2021, 5, 31), "Ações", "E", "", v) for v in values])
        assert held.agg(exact_sum("valor_mercado")).first()[0] == total


def test_net_flows_count_days_and_rows_without_a_quote(spark):
    rows = [
        ("71", D(2021, 5, 3), 1.5, 100.0, 10.25, 4.0, "f", 1),
        ("71", D(2021, 5, 3), None, 101.0, 5.0, None, "f", 2),  # a second row of the day, without a quote
        ("71", D(2021, 5, 4), 0.0, None, None, 1.25, "f", 3),
    ]
    kinds = "cnpj string, data_cotacao date, valor_cota double, patrimonio_liquido double, captacoes double, resgates double, source_file string, line_no long"
    d = dim(spark, [(0, "71", "Ipê", "Cambial", "Norte", None, None)])
    got = series.monthly_net_flows(spark.createDataFrame(rows, kinds), d).collect()
    assert [tuple(r)[2:6] for r in got] == [(15.25, 5.25, 10.0, 2)]


def test_rollup_keeps_null_group_and_zero_sum(spark):
    f = daily(spark, [("9", D(2023, 1, 1), 2.0, None, 1)])
    d = dim(spark, [(0, "1", "F1", "A", "G1", None, None)])
    rows = curated.rollup(curated.enrich_daily(f, d), "categoria_cvm").collect()
    assert [(r[1], r[2], r[3]) for r in rows] == [(None, 2.0, 0.0)]


def test_returns_skip_invalid_quotes(spark):
    f = daily(spark, [("1", D(2023, 1, 2), 100.0, 1.0, 1), ("1", D(2023, 1, 3), 0.0, 1.0, 1), ("1", D(2023, 1, 9), 110.0, 1.0, 1)])
    rows = series.daily_returns(f).orderBy("data").collect()
    assert [r["retorno_pct"] for r in rows] == [0.0, 10.0]


def test_snapshot_keeps_null_and_series_fills_zero(spark):
    f = daily(spark, [("1", D(2023, 1, 2), 1.0, 5.0, 3), ("1", D(2023, 1, 3), 1.1, None, None)])
    d = dim(spark, [(0, "1", "F1", "A", "G1", None, None)])
    r = series.daily_returns(f)
    snap = series.latest_daily_snapshot(r, d).first()
    assert snap["patrimonio_liquido"] is None and snap["numero_cotistas"] is None
    last = series.daily_series(r, d).orderBy("data").collect()[-1]
    assert last["patrimonio_liquido"] == 0.0 and last["numero_cotistas"] == 0


def test_top_holdings_breaks_ties_and_limits_to_ten(spark):
    rows = [("1", D(2024, 1, 31), "T", f"E{i:02d}", None, 100.0) for i in range(12)]
    top = holdings.top_holdings(positions(spark, rows)).orderBy("rank").collect()
    assert len(top) == 10
    assert [r["emissor"] for r in top] == [f"E{i:02d}" for i in range(10)]
    assert {r["percentual"] for r in top} == {8.33}


def test_latest_positions_use_each_funds_own_date(spark):
    rows = [("1", D(2024, 1, 31), "T", "A", None, 1.0), ("1", D(2024, 2, 29), "T", "B", None, 2.0), ("2", D(2024, 1, 31), "T", "C", None, 3.0)]
    got = sorted(r["emissor"] for r in holdings.latest_positions(positions(spark, rows)).collect())
    assert got == ["B", "C"]


def test_allocation_by_type_rounds_before_dividing(spark):
    rows = [("1", D(2024, 1, 31), "Caixa", "X", None, 450000.0), ("1", D(2024, 1, 31), "Titulos", "Y", "BR1", 750000.0)]
    got = {r["tipo_ativo"]: r["percentual"] for r in holdings.allocation_by_type(positions(spark, rows)).collect()}
    assert got == {"Caixa": 37.5, "Titulos": 62.5}


def test_positions_on_date_falls_back_to_latest(spark):
    rows = [("1", D(2024, 1, 31), "T", "A", None, 1.0), ("1", D(2024, 2, 29), "T", "B", None, 2.0)]
    by_asset = holdings.allocation_by_asset(positions(spark, rows))
    on_jan = [r["emissor"] for r in holdings.positions_on_date(by_asset, D(2024, 1, 31)).collect()]
    missing = [r["emissor"] for r in holdings.positions_on_date(by_asset, D(2024, 1, 15)).collect()]
    assert on_jan == ["A"] and missing == ["B"]


def test_top_assets_history_others_only_beyond_eight(spark):
    eight = [("1", D(2024, 1, 31), "T", f"E{i}", f"BR{i}", 10.0 + i) for i in range(8)]
    nine = eight + [("1", D(2024, 1, 31), "T", "E9", "BR9", 1.0)]
    h8 = holdings.top_assets_history(holdings.allocation_by_asset(positions(spark, eight))).collect()
    h9 = holdings.top_assets_history(holdings.allocation_by_asset(positions(spark, nine))).collect()
    assert all(r["serie"] != "Outros" for r in h8) and len(h8) == 8
    others = [r["percentual"] for r in h9 if r["serie"] == "Outros"]
    ninth = holdings.allocation_by_asset(positions(spark, nine)).filter(F.col("emissor") == "E9").first()["percentual"]
    assert others == [ninth]
    assert abs(sum(r["percentual"] for r in h9) - 100.0) < 0.01


def test_search_is_accent_insensitive_and_returns_nothing_without_match(spark):
    d = dim(spark, [(0, "01000000000154", "Fundo Ações Brasil", "Ações", "G", None, None)])
    assert series.search_funds(d, "acoes").count() == 1
    assert series.search_funds(d, "  AÇÕES ").count() == 1
    assert series.search_funds(d, "zzz").count() == 0
    assert series.search_funds(d, "").count() == 1
    assert series.search_funds(d, "01.000.000").count() == 0


def cda_rows(spark, rows):
    cols = (
        "source_file string, member string, line_no long, CNPJ_FUNDO string, CNPJ_FUNDO_CLASSE string, DT_COMPTC string, "
        "TP_APLIC string, TP_ATIVO string, EMISSOR string, DS_ATIVO string, DS_ATIVO_EXTERIOR string, "
        "NM_FUNDO_CLASSE_SUBCLASSE_COTA string, EMISSOR_LIGADO string, CD_ISIN string, CD_ATIVO string, "
        "CD_ATIVO_BV_MERC string, VL_MERC_POS_FINAL string"
    )
    return spark.createDataFrame(rows, cols)


def test_cda_keeps_positive_values_and_null_codes(spark):
    base = ["a.zip", "m.csv"]
    rows = [
        (*base, 1, "01.000.000/0001-54", None, "2024-01-31", "Ações", "", "EMP", None, None, None, None, "BR1", None, None, "100"),
        (*base, 2, "01.000.000/0001-54", None, "2024-01-31", "Ações", "", "EMP", None, None, None, None, "BR1", None, None, "-40"),
        (*base, 3, "01.000.000/0001-54", None, "2024-01-31", "Caixa", None, None, "Conta", None, None, None, None, None, None, "1.234,50"),
    ]
    out = {(r["tipo_ativo"], r["emissor"], r["isin"]): r["valor_mercado"] for r in staging.cda_positions_fact(cda_rows(spark, rows)).collect()}
    assert out == {("Ações", "EMP", "BR1"): 100.0, ("Caixa", "Conta", None): 1234.5}


def test_tasks_that_consolidate_positions_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(landed, "TASK_ROWS", 5, raising=False)
    line = ["01.000.000/0001-54", None, "2024-01-31", "Caixa", None, None, "Conta", None, None, None, None, None, None, "2"]
    fact = staging.cda_positions_fact(cda_rows(spark, [("a.zip", "m.csv", i, *line) for i in range(100)]))
    assert fact.rdd.getNumPartitions() == 20
    assert [r["valor_mercado"] for r in fact.collect()] == [200.0]


def test_holders_without_profiles_fall_back_to_net_assets(spark):
    pl = spark.createDataFrame([("a.zip", "1", D(2024, 1, 31), 10.0)], "source_file string, cnpj string, data_referencia date, patrimonio_liquido double")
    empty = spark.createDataFrame([], "cnpj string, data_referencia date, numero_cotistas long")
    only = staging.holders_with_net_assets(empty, pl).collect()
    assert [(r["numero_cotistas"], r["patrimonio_liquido"]) for r in only] == [(0, 10.0)]
    other = spark.createDataFrame([("2", D(2024, 1, 31), 5)], "cnpj string, data_referencia date, numero_cotistas long")
    joined = staging.holders_with_net_assets(other, pl).collect()
    assert [(r["cnpj"], r["numero_cotistas"], r["patrimonio_liquido"]) for r in joined] == [("2", 5, None)]


def test_profile_counts_round_half_even(spark):
    rows = spark.createDataFrame(
        [("p.csv", 1, "01.000.000/0001-54", None, "2024-01-31", "1", "1,5", "")],
        "source_file string, line_no long, CNPJ_FUNDO string, CNPJ_FUNDO_CLASSE string, DT_COMPTC string, "
        "NR_COTST_PF_PB_PRIVATE string, NR_COTST_PF_VAREJO string, NR_COTST_BANCO string",
    )
    assert staging.profile_holder_rows(rows).first()["numero_cotistas"] == 2


def test_fund_with_no_data_gets_zero_coverage(spark):
    d = dim(spark, [(0, "1", "F1", "A", "G", None, None)])
    empty_daily = spark.createDataFrame([], "cnpj string, data date")
    cov = series.fund_coverage(d, empty_daily, empty_daily, empty_daily).first()
    assert (cov["daily_records"], cov["cotistas_records"], cov["has_carteira"]) == (0, 0, False)


def test_distributed_rank_equals_row_number_on_a_hot_group(spark):
    from pyspark.sql.window import Window

    # One made-up fund with most rows, several small ones, and tied values.
    rows = [("hot", float(i % 997), f"E{i % 13}") for i in range(6000)]
    rows += [(f"f{k}", float(j), "E") for k in range(20) for j in range(5)]
    df = spark.createDataFrame(rows, "cnpj string, valor_mercado double, emissor string").repartition(8)
    order = [F.col("valor_mercado").desc(), F.col("emissor").asc_nulls_last()]
    got = holdings.distributed_rank(df, "cnpj", order, partitions=8)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("cnpj").orderBy(*order)))
    key = ["cnpj", "rank"]
    a = sorted((r["cnpj"], r["rank"], r["valor_mercado"], r["emissor"]) for r in got.select(*key, "valor_mercado", "emissor").collect())
    b = sorted((r["cnpj"], r["rank"], r["valor_mercado"], r["emissor"]) for r in want.select(*key, "valor_mercado", "emissor").collect())
    assert a == b
    # The hot fund is split over several range partitions.
    keys = [F.col("cnpj").asc()] + order
    spread = df.repartitionByRange(8, *keys).filter(F.col("cnpj") == "hot").select(F.spark_partition_id().alias("p"))
    assert spread.distinct().count() > 1


def test_values_beyond_the_decimal_type_add_up(spark):
    day, huge = D(2021, 5, 31), 1e37
    held = positions(spark, [("71", day, "A", None, None, huge), ("71", day, "B", None, None, 3 * huge)])
    assert {r["tipo_ativo"]: r["percentual"] for r in holdings.allocation_by_type(held).collect()} == {"A": 25.0, "B": 75.0}
    funds = dim(spark, [(1, "71", "x", "R", "G", None, None), (2, "82", "x", "R", "G", None, None)])
    quotes = series.valid_quotes(daily(spark, [("71", day, 1.0, huge, 1), ("82", day, 1.0, huge, 1)]))
    assert series.manager_latest_net_assets(funds, series.latest_daily_snapshot(quotes, funds)).first()["patrimonio_liquido"] == 2 * huge
    returns = spark.createDataFrame([(day, "R", 1e35), (day, "R", 3e35)], "data date, categoria_cvm string, retorno_pct double")
    assert series.category_daily_returns(returns).first()["mean_retorno_pct"] == 2e35


def test_date_domain_covers_funds_with_and_without_rows(spark):
    funds = dim(spark, [(1, "71", "x", None, None, None, None), (2, "82", "x", None, None, None, None), (3, "71", "X", None, None, None, None)])
    day, later = D(2021, 5, 10), D(2021, 5, 14)
    rows = spark.createDataFrame([("71", later), ("71", day), ("71", later), ("71", None), ("93", day)], "cnpj string, data date")
    got = series.date_domain(funds, {"daily": rows, "cotistas": rows.limit(0)}).collect()
    assert {(r["cnpj"], r["series"]): (r["first_date"], r["last_date"], r["dates"]) for r in got} == {
        ("71", "daily"): (day, later, [day, later]),
        ("71", "cotistas"): (None, None, []),
        ("82", "daily"): (None, None, []),
        ("82", "cotistas"): (None, None, []),
    }
    assert len(got) == 4
