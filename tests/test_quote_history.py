"""Quotes over time and issuers' holders against plain Python, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from quotaflow.operators import issuers, quote_history
from quotaflow.schemas import LANDED_SCHEMAS

D = dt.date
UTC = dt.timezone.utc
DAILY = "source_file string, line_no long, cnpj string, data_cotacao date, valor_cota double"


def test_exchange_quotes_meet_the_last_regulator_quote(spark):
    daily = [
        ("f1", 1, "7", D(2023, 1, 2), 10.0),
        ("f1", 2, "7", D(2023, 1, 5), 20.0),
        ("f1", 9, "7", D(2023, 1, 5), 25.0),
        ("f2", 1, "7", D(2023, 1, 5), 40.0),
        ("f2", 2, "7", D(2023, 1, 6), 0.0),
        ("f2", 3, "8", D(2023, 1, 9), 1.0),
    ]
    exchange = [
        ("x", 1, "7", D(2023, 1, 1), 10.0),
        ("x", 2, "7", D(2023, 1, 4), 11.0),
        ("x", 3, "7", D(2023, 1, 5), 50.0),
        ("x", 3, "7", D(2023, 1, 5), 50.0),
        ("x", 4, "7", D(2023, 12, 5), 20.0),
        ("x", 5, "8", D(2023, 1, 8), 2.0),
        ("x", 6, "", D(2023, 1, 8), 2.0),
        ("x", 7, "9", None, 2.0),
    ]
    got = quote_history.exchange_price_gap(
        spark.createDataFrame(exchange, DAILY.replace("line_no", "sheet_row")), spark.createDataFrame(daily, DAILY)
    )
    assert {r.sheet_row: (r.nav_date, r.nav, r.days_apart, r.gap_pct and round(r.gap_pct, 9)) for r in got.collect()} == {
        1: (None, None, None, None),
        2: (D(2023, 1, 2), 10.0, 2, 10.0),
        3: (D(2023, 1, 5), 40.0, 0, 25.0),
        4: (D(2023, 1, 5), 40.0, 334, -50.0),
        5: (None, None, None, None),
    }
    assert got.count() == 5


def landed_daily(spark, rows):
    """Landed rows from (file, landing, line, fund, day, NAV)."""
    schema = LANDED_SCHEMAS["daily_reports"]
    names = ("source_file", "landed_at", "line_no", "CNPJ_FUNDO", "DT_COMPTC", "VL_QUOTA")
    return spark.createDataFrame([tuple(dict(zip(names, row)).get(f) for f in schema.fieldNames()) for row in rows], schema)


def test_quotes_are_those_known_at_the_time(spark):
    rng = random.Random(1)
    rows = []
    for month in range(1, 13):
        landings = [dt.datetime(2021, month, 3, tzinfo=UTC) + dt.timedelta(days=d) for d in sorted(rng.sample(range(0, 200), rng.choice([1, 1, 2, 3])))]
        for landed in landings:
            for fund in "123":
                for line in range(rng.randrange(3)):
                    rows.append((f"inf_2021{month:02}.zip", landed, 10 * int(fund) + line, fund, f"2021-{month:02}-{rng.randrange(1, 5)}", str(rng.randrange(3))))
    rows += rows[:5]
    table = landed_daily(spark, rows)
    times = quote_history.month_starts(table)
    assert times[0] == dt.datetime(2021, min(r[1] for r in rows).month + 1, 1, tzinfo=UTC) and times[-1] > max(r[1] for r in rows) >= times[-2]
    want = set()
    for time in times:
        current = {}
        for file, landed, *_ in rows:
            if landed <= time:
                current[file] = max(landed, current.get(file, landed))
        for fund in "123":
            known = [(r[4], r[0], r[2], float(r[5])) for r in rows if r[3] == fund and r[5] != "0" and current.get(r[0]) == r[1]]
            if known:
                want.add((int(time.timestamp()), fund, *max(known)))
    got = quote_history.quotes_as_known_at(quote_history.quote_spans(table), times)
    got = got.selectExpr("unix_seconds(known_at)", "cnpj", "date_format(data_cotacao, 'yyyy-MM-d')", "source_file", "line_no", "valor_cota").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_periods_and_gaps_count_reporting_days(spark):
    days = [D(2023, 1, d) for d in (2, 3, 4, 5, 6, 9, 10)]
    skipped = {"2": {1}, "3": {0, 3, 4}, "4": {6}}
    rows = [("f", 1, fund, day, 1.0) for fund in "1234" for i, day in enumerate(days) if i not in skipped.get(fund, ())]
    rows += [("f", 1, "1", D(2023, 1, 7), 1.0), ("f", 2, "2", D(2023, 1, 3), 0.0), ("f", 3, "1", days[0], 2.0)]
    got = quote_history.reporting_gaps(spark.createDataFrame(rows, DAILY)).collect()
    assert {tuple(r) for r in got} == {
        ("1", days[0], days[6], 7, None),
        ("2", days[0], days[0], 1, 1),
        ("2", days[2], days[6], 5, None),
        ("3", days[1], days[2], 2, 2),
        ("3", days[5], days[6], 2, None),
        ("4", days[0], days[5], 6, None),
    }


def test_beta_is_the_slope_against_the_category(spark):
    rng = np.random.default_rng(2)
    days = [D(2023, 1, 1) + dt.timedelta(days=3 * i) for i in range(50)]
    moves = {fund: rng.normal(size=50).round(4) for fund in "123"}
    rows = [(fund, day, "CVM", "f", 1, float(moves[fund][i])) for fund in "123" for i, day in enumerate(days)]
    rows.append(("1", days[30], "CVM", "e", 9, 99.0))  # an earlier row of the same date
    # A copy of fund 2's quote: the last one counts, which returns 0.
    rows.insert(0, ("2", days[20], "CVM", "f", 1, 0.0))
    moves["2"][20] = 0.0
    returns = spark.createDataFrame(rows, "cnpj string, data date, fonte string, source_file string, line_no long, retorno_pct double")
    funds = spark.createDataFrame([("1", "A", 1), ("2", "B", 2), ("1", "B", 3), ("3", "C", 4)], "cnpj string, categoria_cvm string, position long")
    got = {(r.cnpj, r.data): r for r in quote_history.category_beta(returns, funds).collect()}
    assert len(got) == 3 * 49
    mean = (moves["1"] + moves["2"]) / 2
    for i in range(1, 50):
        first = max(1, i - 29)
        row = got["1", days[i]]
        assert (row.categoria_cvm, row.observations) == ("B", i - first + 1)
        if row.observations < 20:
            assert row.beta is None
        else:
            assert row.beta == pytest.approx(np.polyfit(mean[first : i + 1], moves["1"][first : i + 1], 1)[0], rel=1e-9)
            assert got["3", days[i]].beta == pytest.approx(1)


POSITIONS = "data_referencia date, cnpj string, emissor string, valor_mercado double"


def test_overlapping_portfolios_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(issuers, "FUNDS_AT_ONCE", 7)
    monkeypatch.setattr(issuers, "FUNDS_IN_MEMORY", 3)
    rng = random.Random(4)
    rows = []
    for day in (D(2023, 1, 31), D(2023, 2, 28)):
        for fund in range(60):
            for _ in range(rng.randrange(1, 7)):
                rows.append((day, str(fund), rng.choice([None, "", "T", "T", "T", *"abcdefghij"]), float(rng.randrange(1, 100))))
    want = {}
    for day in {r[0] for r in rows}:
        funds = {}
        for d, fund, issuer, value in rows:
            if d == day:
                own = funds.setdefault(fund, {})
                own[issuer] = own.get(issuer, 0) + value
        for a, b in combinations(sorted(funds), 2):
            shared = funds[a].keys() & funds[b].keys() - {None}
            overlap = sum(min(funds[f][i] / sum(funds[f].values()) for f in (a, b)) for i in shared) * 100
            if overlap >= 50:
                want[day, a, b] = (pytest.approx(overlap), len(shared))
    got = {tuple(r[:3]): tuple(r[3:]) for r in issuers.portfolio_overlap(spark.createDataFrame(rows, POSITIONS)).collect()}
    assert got == want and len(want) > 100


def test_overlap_shuffles_no_pairs(spark, capsys):
    rows = [(D(2023, 1, 31), str(fund), "T", 1.0) for fund in range(9)]
    found = issuers.portfolio_overlap(spark.createDataFrame(rows, POSITIONS))
    assert found.count() == 36
    # Portfolios are shuffled, but not their pairs, whose number grows with the square of the funds.
    found.explain()
    assert not [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line and "cnpj_" in line]


def test_turnover_of_holders(spark):
    held = {("A", 2020): range(0, 50), ("A", 2021): range(20, 90), ("A", 2023): range(0, 3), ("B", 2022): range(9), ("C", 2020): range(5)}
    held |= {("L", 2020): range(40_000), ("L", 2021): range(30_000, 60_000)}
    rows = spark.createDataFrame([(issuer, year, len(funds), funds[0]) for (issuer, year), funds in held.items()], "emissor string, year int, n int, first int")
    rows = rows.selectExpr("make_date(year, 5, 31) AS data_referencia", "emissor", "explode(sequence(first, first + n - 1)) AS fund")
    rows = rows.selectExpr("data_referencia", "string(fund) AS cnpj", "emissor", "1D AS valor_mercado")
    rows = rows.union(spark.createDataFrame([(D(2021, 1, 1), "x", None, 1.0)], POSITIONS))
    got = {(r.emissor, r.year): (r.came_estimate, r.left_estimate) for r in issuers.issuer_holder_turnover(rows).collect()}
    came, left = got.pop(("L", 2021))
    assert abs(came - 20_000) <= 0.05 * 60_000 and abs(left - 30_000) <= 0.05 * 60_000
    assert abs(got.pop(("L", 2022))[1] - 30_000) <= 0.05 * 30_000
    assert got == {
        ("A", 2021): (40, 20), ("A", 2022): (0, 70), ("A", 2023): (3, 0), ("B", 2022): (9, 0), ("B", 2023): (0, 9), ("C", 2021): (0, 5),
    }
