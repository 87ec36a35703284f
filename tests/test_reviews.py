"""Net assets by cause, watched funds against their filings, and values that staging can't read, on made-up rows."""

from __future__ import annotations

import datetime as dt

from quotaflow.operators import comparisons
from quotaflow.schemas import LANDED_SCHEMAS

D = dt.date


def test_net_assets_change_by_flows_market_and_funds(spark):
    rows = [
        ("1", D(2021, 1, 5), 90.0, 1.0, 0.0),
        ("1", D(2021, 1, 29), 60.0, None, None),
        ("1", D(2021, 1, 29), 40.0, 9.0, 0.0),  # two rows of the last day add up
        ("1", D(2021, 2, 26), 130.0, 50.0, 30.0),
        ("2", D(2021, 2, 10), 70.0, 5.0, 0.0),  # comes in February and has no March
        ("3", D(2021, 1, 4), 8.0, 0.0, 0.0),  # isn't registered
        ("1", D(2021, 3, 31), 120.0, 0.0, 0.0),
    ]
    daily = spark.createDataFrame(rows, "cnpj string, data_cotacao date, patrimonio_liquido double, captacoes double, resgates double")
    funds = spark.createDataFrame([("1", "B", 1), ("1", "A", 2), ("2", "A", 3)], "cnpj string, categoria_cvm string, position long")
    got = {(str(r.month)[:7], r.categoria_cvm): tuple(r[2:]) for r in comparisons.net_assets_attribution(daily, funds).collect()}
    # opening, entered, departed, flows, market, closing
    assert got == {
        ("2021-01", "A"): (0.0, 100.0, 0.0, 0.0, 0.0, 100.0),
        ("2021-02", "A"): (100.0, 70.0, 0.0, 20.0, 10.0, 200.0),
        ("2021-03", "A"): (200.0, 0.0, 70.0, 0.0, -10.0, 120.0),
        ("2021-01", None): (0.0, 8.0, 0.0, 0.0, 0.0, 8.0),
        ("2021-02", None): (8.0, 0.0, 8.0, 0.0, 0.0, 0.0),
    }


def landed(spark, table, rows):
    schema = LANDED_SCHEMAS[table]
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema)
