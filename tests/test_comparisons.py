"""Portfolio changes, restated files, reconciled net assets and fund performance, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from quotaflow.operators import comparisons
from quotaflow.plans import star_schema
from quotaflow.schemas import LANDED_SCHEMAS
from quotaflow.sources import landed

D = dt.date


def test_position_changes_cover_both_portfolios(spark):
    rows = [
        ("7", D(2021, 1, 31), "Ações", "Usina", None, 30.0),
        ("7", D(2021, 1, 31), "Ações", "Porto", "", 50.0),
        ("7", D(2021, 1, 31), "Ações", "Porto", "", 20.0),
        ("7", D(2021, 4, 30), "Ações", "Usina", None, 50.0),
        ("7", D(2021, 4, 30), "Ações", "Usina", "", 150.0),
        ("7", None, "Ações", "Usina", None, 9.0),
        ("8", D(2021, 1, 31), "Ações", "Usina", None, 1.0),
    ]
    fact = spark.createDataFrame(rows, "cnpj string, data_referencia date, tipo_ativo string, emissor string, isin string, valor_mercado double")
    got = {(r["emissor"], r["isin"]): r for r in comparisons.position_changes(fact).collect()}
    assert {k: (*r[6:7], *r[7:]) for k, r in got.items()} == {
        ("Usina", None): ("kept", 30.0, 50.0, 30.0, 25.0),
        ("Usina", ""): ("entered", 0.0, 150.0, 0.0, 75.0),
        ("Porto", ""): ("left", 70.0, 0.0, 70.0, 0.0),
    }
    assert {(r["data"], r["previous_date"]) for r in got.values()} == {(D(2021, 4, 30), D(2021, 1, 31))}


def daily_rows(spark, rows):
    """Landed daily rows from (file, landing hour, line, day, NAV, net assets)."""
    schema = LANDED_SCHEMAS["daily_reports"]
    full = []
    for file, hour, line, day, nav, net in rows:
        known = {"source_file": file, "line_no": line, "landed_at": dt.datetime(2022, 1, 1, hour), "CNPJ_FUNDO": "5"}
        known |= {"DT_COMPTC": day, "VL_QUOTA": nav, "VL_PATRIM_LIQ": net}
        full.append(tuple(known.get(f) for f in schema.fieldNames()))
    return spark.createDataFrame(full, schema)


def test_restatements_show_added_removed_and_changed_days(spark):
    a, b = "inf_diario_fi_202101.zip", "inf_diario_fi_202102.zip"
    old = [(a, 1, 1, "2021-01-04", "2", "10"), (a, 1, 2, "2021-01-05", "3", "10"), (a, 1, 3, "2021-01-06", "4", "10"), (a, 1, 4, "2021-01-06", "4", "10")]
    new = [(a, 2, 1, "2021-01-06", "4", "10"), (a, 2, 2, "2021-01-05", "3", "10"), (a, 2, 3, "2021-01-07", "", "")]
    # The first row landed twice; the other file was never restated.
    rows = daily_rows(spark, [*old, old[0], *new, (b, 1, 1, "2021-02-01", "1", "1")])
    got = {str(r["data_cotacao"]): tuple(r[4:]) for r in comparisons.restatement_audit(rows).collect()}
    assert got == {
        "2021-01-04": ("removed", 1, 0, 2.0, None, 10.0, 0.0),
        "2021-01-06": ("changed", 2, 1, 4.0, 4.0, 20.0, 10.0),
        "2021-01-07": ("added", 0, 1, None, None, 0.0, 0.0),
    }


def test_net_assets_of_three_sources_meet_by_month(spark):
    daily = spark.createDataFrame(
        [("1", D(2021, 3, 30), 1.0, 999.0), ("1", D(2021, 3, 31), 1.0, 60.0), ("1", D(2021, 3, 31), 1.1, 20.0), ("1", D(2021, 3, 31), 0.0, 5.0), ("", D(2021, 3, 31), 1.0, 5.0)],
        "cnpj string, data_cotacao date, valor_cota double, patrimonio_liquido double",
    )
    filed = spark.createDataFrame(
        [("a.zip", "1", D(2021, 3, 31), 70.0), ("b.zip", "1", D(2021, 3, 31), 100.0), ("a.zip", "2", D(2021, 3, 31), 0.0)],
        "source_file string, cnpj string, data_referencia date, patrimonio_liquido double",
    )
    held = spark.createDataFrame(
        [("a.zip", "1", D(2021, 3, 31), 30.0), ("a.zip", "1", D(2021, 3, 31), 20.0), ("a.zip", "2", D(2021, 3, 31), 4.0)],
        "source_file string, cnpj string, data_referencia date, valor_mercado double",
    )
    got = {r["cnpj"]: tuple(r[1:]) for r in comparisons.net_assets_reconciliation(daily, filed, held).collect()}
    assert got == {"1": (D(2021, 3, 1), 80.0, 100.0, 50.0, 25.0, 50.0), "2": (D(2021, 3, 1), None, 0.0, 4.0, None, None)}


def test_tasks_that_remove_copies_of_daily_rows_follow_the_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(landed, "TASK_ROWS", 5)
    rows = [("inf_diario_fi_202101.zip", 1, line // 2, "2021-01-04", "2", "10") for line in range(100)]  # each line twice
    daily_rows(spark, rows).write.parquet(f"{scratch}/daily_reports.parquet")
    fact = star_schema.ingest_daily(landed.Feeds(spark, scratch))
    assert fact.rdd.getNumPartitions() == 20
    assert sorted(r["line_no"] for r in fact.collect()) == list(range(50))


def test_performance_is_ranked_within_the_category(spark):
    quotes = {
        "1": [(D(2020, 2, 28), 10.0), (D(2020, 8, 3), 20.0), (D(2021, 2, 28), 15.0)],
        "2": [(D(2020, 1, 2), 10.0), (D(2021, 1, 4), 10.0), (D(2021, 1, 5), 15.0)],
        "3": [(D(2021, 1, 4), 10.0)],
    }
    rows = [(cnpj, day, "CVM", "f.zip", 2, nav) for cnpj, days in quotes.items() for day, nav in days]
    rows.append(("1", D(2021, 2, 28), "CVM", "f.zip", 1, 99.0))  # replaced by the day's later line
    returns = spark.createDataFrame(rows, "cnpj string, data date, fonte string, source_file string, line_no long, valor_cota double")
    registry = spark.createDataFrame([(0, "1", "old"), (1, "1", "A"), (2, "2", "A"), (3, "3", "A")], "position long, cnpj string, categoria_cvm string")
    got = {r["cnpj"]: r for r in comparisons.fund_performance(returns, registry).collect()}
    assert {k: (r["return_12m"], r["max_drawdown"], r["category_rank"]) for k, r in got.items()} == {
        "1": (50.0, -25.0, 1),
        "2": (50.0, 0.0, 1),
        "3": (None, 0.0, None),
    }
    # Changes of 100% and -25%, and of 0% and 50%.
    assert got["1"]["volatility_12m"] == pytest.approx(125 / 2**0.5 * 252**0.5)
    assert got["2"]["volatility_12m"] == pytest.approx(50 / 2**0.5 * 252**0.5)
    assert got["3"]["volatility_12m"] is None
