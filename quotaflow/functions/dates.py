"""Date parsing expressions with fixed formats.

Formats are never inferred from the data, so a value parses the same way
whatever partition it lands in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DAY_FIRST_SLASH_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DAY_FIRST_DASH_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
SERIAL_PATTERN = r"^[0-9]{1,5}$"
# Spreadsheet day serials count days from this date.
SPREADSHEET_EPOCH = "1899-12-30"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """Year-month-day text with one- or two-digit month and day; else null.

    Impossible dates such as ``2023-02-30`` are null.
    """
    t = _col(c)
    return F.when(t.rlike(ISO_PATTERN), F.try_to_date(t, "yyyy-M-d"))


def dayfirst_or_iso_date(c: Column | str) -> Column:
    """Date of an exchange workbook cell.

    Accepts ``d/M/yyyy``, ``d-M-yyyy``, ``yyyy-M-d`` and spreadsheet day serials
    of one to five digits; anything else is null.
    """
    t = _col(c)
    return (
        F.when(t.rlike(DAY_FIRST_SLASH_PATTERN), F.try_to_date(t, "d/M/yyyy"))
        .when(t.rlike(DAY_FIRST_DASH_PATTERN), F.try_to_date(t, "d-M-yyyy"))
        .when(t.rlike(ISO_PATTERN), F.try_to_date(t, "yyyy-M-d"))
        .when(t.rlike(SERIAL_PATTERN), F.date_add(F.lit(SPREADSHEET_EPOCH).cast("date"), t.cast("int")))
    )


def parse_date_formats(c: Column | str, formats: list[str], strict: bool = False) -> Column:
    """Date in the first of ``formats`` (Spark datetime patterns) that parses the text.

    Null when none matches; with ``strict`` a non-null text that matches no
    format fails the job instead.
    """
    t = _col(c)
    parsed = F.coalesce(*[F.try_to_date(t, f) for f in formats])
    if strict:
        return F.when(t.isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("no date format matches: "), t)).cast("date")
        )
    return parsed


def file_month(source_file: Column | str) -> Column:
    """First day of the ``YYYYMM`` month written in a regulator file name.

    ``inf_diario_fi_202305.zip`` gives 2023-05-01; a name without such a month
    gives null.
    """
    ym = F.regexp_extract(_col(source_file), r"_([0-9]{6})\.", 1)
    return F.when(ym != "", F.try_to_date(ym, "yyyyMM"))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "MM")
