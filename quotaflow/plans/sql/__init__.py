"""Reference SQL (DuckDB dialect) for the named jobs, used as independent checks.

Each statement restates a job's rules directly in SQL over the landed tables,
registered as views under their table names, with the default run parameters
(whole landed history, exchange quotes included). Tests compare every job
with its statement.
"""

from quotaflow.plans.sql.comparisons import COMPARISON_SQL
from quotaflow.plans.sql.reference import REFERENCE_SQL


def oracle_statements() -> dict[str, str]:
    """Query name to reference SQL."""
    return REFERENCE_SQL | COMPARISON_SQL
