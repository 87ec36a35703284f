"""Approximate aggregates checked against exact brute-force answers."""

from __future__ import annotations

import math

from quotaflow.plans import queries


def test_return_quantiles_are_within_one_percent_of_rank(spark, sf001):
    joined = queries._analytics(spark, sf001, None).returns_with_category
    exact: dict[object, list[float]] = {}
    for r in joined.select("categoria_cvm", "retorno_pct").collect():
        exact.setdefault(r[0], []).append(r[1])
    got = {r["categoria_cvm"]: r for r in queries.return_quantiles_by_category(spark, sf001).collect()}
    assert set(got) == set(exact)
    for cat, values in exact.items():
        values.sort()
        n = len(values)
        row = got[cat]
        assert row["n"] == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (cat, col)
            tolerance = max(1, math.ceil(0.01 * n))
            assert min(abs(rank - target) for rank in ranks) <= tolerance, (cat, col)


def test_distinct_fund_estimates_are_close(spark, sf001):
    holdings = queries._analytics(spark, sf001, None).holdings_fact
    exact: dict[str, set] = {}
    for r in holdings.select("emissor", "cnpj").collect():
        if r[0] is not None:
            exact.setdefault(r[0], set()).add(r[1])
    got = {r[0]: r[1] for r in queries.approx_distinct_funds_per_issuer(spark, sf001).collect()}
    assert set(got) == set(exact)
    for issuer, funds in exact.items():
        n = len(funds)
        assert got[issuer] == n if n <= 100 else abs(got[issuer] - n) <= 0.05 * n
