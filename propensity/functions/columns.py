"""Scalar Column expressions shared by the cleaning and feature jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Text comparisons are binary; missing doubles are null or NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing run of any Unicode white space (Java regex, tabs included).
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Fixed channel codes of the campaign view; anything else is -1.
CHANNEL_CODES = {"branch": 0, "phone": 1, "online": 2, "mobile": 3}

# Age bands: (upper bound, label); a band covers (previous bound, bound].
AGE_BANDS = ((25, "18-25"), (40, "26-40"), (60, "41-60"), (999, "60+"))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def normalize_text(c: str | Column) -> Column:
    """Strip Unicode white space at both ends and lower-case."""
    return F.lower(strip_text(c))


def parse_iso_date(c: str | Column) -> Column:
    """A date when the stripped text is a valid calendar date yyyy-mm-dd, else null."""
    text = strip_text(c)
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values pass through."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def is_missing(c: str | Column, is_double: bool) -> Column:
    """True for null, and for NaN in a double column."""
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if is_double else col.isNull()


def years_since(c: str | Column, as_of: str) -> Column:
    """Whole days from the date to ``as_of`` divided by 365.25; null for a null date."""
    return F.datediff(F.lit(as_of).cast("date"), _col(c)) / F.lit(365.25)


def age_bucket(age: str | Column) -> Column:
    """Right-closed age bands; ages outside (0, 999] and null give null."""
    a = _col(age)
    expr = None
    lower = 0
    for upper, label in AGE_BANDS:
        cond = (a > lower) & (a <= upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
        lower = upper
    return expr


def channel_code(channel: str | Column, codes: dict[str, int] | None = None, default: int = -1) -> Column:
    """Fixed lookup code of a normalised channel, ``default`` for null or unknown values."""
    codes = codes or CHANNEL_CODES
    c = _col(channel)
    expr = None
    for value, code in codes.items():
        expr = F.when(c == value, code) if expr is None else expr.when(c == value, code)
    return expr.otherwise(default).cast("int")


def floored_ratio(num: str | Column, den: str | Column, floor: float) -> Column:
    """num / max(den, floor); a null input gives null."""
    d = _col(den)
    return _col(num) / F.when(d < floor, F.lit(float(floor))).otherwise(d)


def high_value(credit_score: str | Column, income: str | Column, min_score: float = 700, min_income: float = 75000) -> Column:
    """1 when credit score and income both exceed their cut, else 0 (nulls give 0)."""
    return F.when((_col(credit_score) > min_score) & (_col(income) > min_income), 1).otherwise(0).cast("int")


def decision_flag(c: str | Column, threshold: float = 0.5) -> Column:
    """1 when the score reaches the threshold, 0 below it, null for null."""
    col = _col(c)
    return F.when(col >= threshold, 1).when(col.isNotNull(), 0).cast("int")


def first_present(cols: Sequence[str]) -> Column:
    """Coalesce of the named columns."""
    return F.coalesce(*[F.col(c) for c in cols])
