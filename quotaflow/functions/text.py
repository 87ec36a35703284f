"""Text expressions: first non-empty value and accent-insensitive folding."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Combining diacritical marks dropped by the fold (U+0300 to U+036F).
COMBINING_MARKS_PATTERN = r"[\u0300-\u036F]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_empty(c: Column | str) -> Column:
    """True when the value is neither null nor ''; white space counts as a value."""
    v = _col(c)
    return v.isNotNull() & (v != "")


def first_non_empty(*cols: Column | str) -> Column:
    """First value that is neither null nor '' (white space counts); null if none."""
    return F.coalesce(*[F.nullif(_col(c), F.lit("")) for c in cols])


def _precomposed_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base character plus marks.

    Built from the Unicode database rather than written out: every code point in
    Unicode that decomposes (NFD) into a single base
    character followed only by combining marks maps to that base character.
    """
    src, dst = [], []
    for cp in range(0x00C0, sys.maxunicode + 1):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(x for x in decomposed if not 0x300 <= ord(x) <= 0x36F)
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _precomposed_table()


def fold_text(c: Column | str) -> Column:
    """Accent- and case-insensitive form of a text; null gives ''.

    Equivalent to canonical decomposition, dropping marks U+0300..U+036F and
    lower-casing, expressed with native functions: precomposed letters are
    translated to their base letter, stray combining marks are removed, then
    the text is lower-cased.
    """
    t = F.coalesce(_col(c), F.lit(""))
    return F.lower(F.regexp_replace(F.translate(t, _FOLD_FROM, _FOLD_TO), COMBINING_MARKS_PATTERN, ""))
