"""Parsing of numeric text cells.

Exports keep every feature as text. A cell is a number when, trimmed of
surrounding spaces, it is an optionally signed decimal with an optional
fraction and exponent, or ``NaN`` / ``Infinity`` with an optional sign (case as
written). Anything else, such as ``?``, an empty cell or the comma decimal
``13,87``, is not a number. The accepted text is converted to the nearest
float32 value by Spark's own cast, so the whole test stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored with \z so that a trailing newline never passes as a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
SPECIAL_PATTERN = r"^[+-]?(NaN|Infinity)\z"

POS_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed cell is a plain decimal number (no NaN/Infinity)."""
    return F.trim(_col(c)).rlike(DECIMAL_PATTERN)


def is_special_text(c: Column | str) -> Column:
    """True when the trimmed cell spells NaN or Infinity, optionally signed."""
    return F.trim(_col(c)).rlike(SPECIAL_PATTERN)


def parse_float_cell(c: Column | str) -> Column:
    """The float32 value of a numeric cell; null for any cell that is not a number.

    NaN and infinities are kept; callers that need finite values test with
    :func:`is_finite`.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN) | t.rlike(SPECIAL_PATTERN), t.try_cast("float"))


def parse_finite_cell(c: Column | str, dtype: str = "float") -> Column:
    """The value of a decimal cell when it is finite, else null."""
    t = F.trim(_col(c))
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(dtype))
    return F.when(is_finite(v), v)


def is_finite(c: Column | str) -> Column:
    """True for finite values, false for NaN and infinities, null for null.

    Spark orders NaN above every number, so both comparisons fail for NaN.
    """
    v = _col(c)
    return (v < F.lit(POS_INF)) & (v > F.lit(-POS_INF))


def cell_reason(c: Column | str) -> Column:
    """Why a cell is rejected: 'null', 'empty', 'unparseable', or null when good."""
    v = _col(c)
    t = F.trim(v)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(t == "", F.lit("empty"))
        .when(t.rlike(DECIMAL_PATTERN) | t.rlike(SPECIAL_PATTERN), F.lit(None).cast("string"))
        .otherwise(F.lit("unparseable"))
    )


def cell_class(c: Column | str) -> Column:
    """Classify a cell once: null, empty, question, nonfinite, good or other."""
    v = _col(c)
    t = F.trim(v)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(t == "", F.lit("empty"))
        .when(t == "?", F.lit("question"))
        .when(t.rlike(SPECIAL_PATTERN), F.lit("nonfinite"))
        .when(t.rlike(DECIMAL_PATTERN), F.lit("good"))
        .otherwise(F.lit("other"))
    )
