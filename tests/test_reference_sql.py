"""Every job with reference SQL returns the rows of that SQL.

Figures are equal too. Only in comparisons may ratios and slopes differ in their last digits.
"""

from __future__ import annotations

import pytest

from quotaflow.plans import queries
from quotaflow.plans.sql import oracle_statements
from quotaflow.plans.sql.comparisons import COMPARISON_SQL
from tests.compare import duckdb_rows, mismatches, normalized

STATEMENTS = oracle_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    got = normalized(df.collect())
    cols, rows = duckdb_rows(sf001, STATEMENTS[name])
    want = normalized(rows)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert len(got) == len(want)
    diff = mismatches(got, want, rel=1e-9 if name in COMPARISON_SQL else 0.0)
    assert not diff, f"{len(diff)} differing rows, first: {diff[:2]}"
