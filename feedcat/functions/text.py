"""Text functions of the catalogue job, as native Spark column expressions.

All of them are total: NULL input gives NULL output and no input raises,
also with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedcat.spec import CONSUMPTION_UNIT, CONSUMPTION_UNIT_CODE

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction) and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DIGITS_PATTERN = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentence_case(c: Column | str) -> Column:
    """First character unchanged, every later character lower-cased.

    ``'MERCEDES-BENZ'`` gives ``'Mercedes-benz'`` and ``'eMOTO'`` gives
    ``'emoto'``; NULL and ``''`` pass through.
    """
    c = _col(c)
    return F.concat(F.substring(c, 1, 1), F.lower(F.substr(c, F.lit(2))))


def piece(c: Column | str, index: int, separator: str = " ") -> Column:
    """The ``index``-th (0-based) piece of the text cut at every ``separator``.

    No trimming: two separators in a row give an empty piece. A missing piece
    is NULL.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)
    return F.get(F.split(_col(c), pattern), index)


def strip_whitespace(c: Column | str) -> Column:
    """Removes white space (not only blanks) at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def strict_double(c: Column | str) -> Column:
    """The text as a double when, trimmed, it is a plain decimal number.

    ``' 45000 '`` gives 45000.0 and ``'1e3'`` gives 1000.0; ``"12'500"``,
    ``'45000 km'``, ``'1,5'``, ``'null'`` and ``''`` give NULL.
    """
    s = strip_whitespace(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def whole_number(c: Column | str, dtype: str = "int") -> Column:
    """The text as an integer when, trimmed, it is only decimal digits."""
    s = strip_whitespace(c)
    return F.when(s.rlike(DIGITS_PATTERN), s.try_cast(dtype))


def recode_unit(c: Column | str) -> Column:
    """The catalogue's unit code for litres per 100 km; NULL for anything else."""
    return F.when(_col(c) == F.lit(CONSUMPTION_UNIT), F.lit(CONSUMPTION_UNIT_CODE))
