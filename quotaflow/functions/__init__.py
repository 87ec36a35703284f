"""Column expressions used throughout the library.

Every function takes and returns :class:`pyspark.sql.Column` objects and is
built from native Spark SQL functions, so it runs inside whole-stage codegen
with no Python evaluation.
"""

from quotaflow.functions.dates import (
    dayfirst_or_iso_date,
    file_month,
    iso_date,
    month_start,
    parse_date_formats,
)
from quotaflow.functions.ids import digits, exchange_fund_id, resolved_id_text
from quotaflow.functions.numbers import (
    comma_decimal,
    exact_sum,
    plain_number,
    round_half_even,
    safe_percent,
    truncate_to_long,
)
from quotaflow.functions.text import first_non_empty, fold_text, non_empty

__all__ = [
    "comma_decimal",
    "dayfirst_or_iso_date",
    "digits",
    "exact_sum",
    "exchange_fund_id",
    "file_month",
    "first_non_empty",
    "fold_text",
    "iso_date",
    "month_start",
    "non_empty",
    "parse_date_formats",
    "plain_number",
    "resolved_id_text",
    "round_half_even",
    "safe_percent",
    "truncate_to_long",
]
