"""Fund identifier (CNPJ) expressions.

A CNPJ is a 14-digit text whose leading zeros matter; it is never cast to a
number. Feeds write it punctuated (``01.000.417/0001-17``), bare, padded with
spaces or empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits(c: Column | str) -> Column:
    """Keep the digits of an id text, in order; null gives ''.

    No padding and no check-digit test: ``12.345.678/0001-90`` becomes
    ``12345678000190`` and ``123`` stays ``123``.
    """
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), "[^0-9]", "")


def resolved_id_text(new: Column | str, old: Column | str) -> Column:
    """Raw id text of a row that may carry either of two id headers.

    Feeds renamed ``CNPJ_FUNDO`` to ``CNPJ_FUNDO_CLASSE`` in late 2023; the newer
    header wins when it holds a non-empty value, otherwise the older one is used.
    """
    new_c = _col(new)
    return F.when(new_c.isNotNull() & (new_c != ""), new_c).otherwise(_col(old))


def exchange_fund_id(text: Column | str) -> Column:
    """Id of an exchange workbook cell.

    Spreadsheets store ids as numbers and drop leading zeros, so a text made only
    of digits and shorter than 14 is left-padded with zeros; any other text is
    reduced to its digits.
    """
    t = _col(text)
    only_digits = t.rlike("^[0-9]+$")
    return F.when(only_digits & (F.length(t) < 14), F.lpad(t, 14, "0")).otherwise(digits(t))
