"""Where monthly facts come from when the primary feed has no file in the window. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from quotaflow.plans import queries
from quotaflow.plans.params import RunParams
from quotaflow.plans.star_schema import build_star_schema
from quotaflow.schemas import LANDED_SCHEMAS
from quotaflow.sources.landed import Feeds

FUND, OTHER = "31415926000153", "27182818000128"
LANDED = dt.datetime(2022, 8, 1)


def position(cnpj: str, month: str, value: str) -> dict:
    row = {"source_file": f"cda_fi_{month}.zip", "member": f"cda_fi_BLC_1_{month}.csv", "line_no": 2, "landed_at": LANDED}
    return row | {"CNPJ_FUNDO": cnpj, "DT_COMPTC": f"{month[:4]}-{month[4:]}-28", "TP_APLIC": "Ações", "EMISSOR": "Usina", "VL_MERC_POS_FINAL": value}


@pytest.fixture()
def tables(spark, scratch):
    """One registered fund with a portfolio in January 2022; another fund has one in March."""
    rows = {
        "fund_registry": [{"position": 0, "cnpj": FUND, "nome": "Sabiá", "categoria_cvm": "Ações", "gestora": "Casa"}],
        "cda_positions": [position(FUND, "202201", "1.234,5"), position(OTHER, "202203", "7")],
        "monthly_holders": [{"source_file": "inf_mensal_fi_202101.zip", "line_no": 2, "landed_at": LANDED, "CNPJ_FUNDO": FUND, "DT_COMPTC": "2021-01-31"}],
    }
    for name, schema in LANDED_SCHEMAS.items():
        data = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows.get(name, [])]
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize(
    "as_of, expected",
    [
        # Three months back only the unregistered fund has rows, so the next window counts.
        (dt.date(2022, 6, 1), ("fallback", 4, dt.date(2022, 1, 1), dt.date(2022, 2, 1))),
        (dt.date(2021, 2, 1), ("primary", 0, dt.date(2021, 1, 1), dt.date(2021, 2, 1))),
        (dt.date(2024, 6, 1), ("none", None, None, None)),
    ],
)
def test_source_of_monthly_facts(spark, tables, as_of, expected):
    rows = queries.monthly_source_fallback(spark, tables, RunParams(as_of=as_of, months=2)).collect()
    assert [tuple(r) for r in rows] == [expected]


def test_holdings_come_from_the_fallback_window(spark, tables):
    star = build_star_schema(Feeds(spark, tables), RunParams(as_of=dt.date(2022, 6, 1), months=2))
    rows = star.tables["fato_carteira_mensal"].collect()
    assert [(r["cnpj"], r["data_referencia"], r["emissor"], r["valor_mercado"]) for r in rows] == [(FUND, dt.date(2022, 1, 28), "Usina", 1234.5)]
