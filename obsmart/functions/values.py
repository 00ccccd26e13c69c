"""Value rules of the processed observations: rounding, defaults, violations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsmart.schemas import FLOAT_COLUMNS, MAX_TEXT_LENGTH, REQUIRED_COLUMNS, TEXT_COLUMNS


def round_half_away(x: Column) -> Column:
    """Round a DOUBLE to a whole number, halves away from zero."""
    return F.round(x, 0)


def to_int_or_null(x: Column) -> Column:
    """A whole DOUBLE as INT, NULL when it does not fit 32 bits."""
    return F.when((x >= -2147483648) & (x <= 2147483647), x.cast("int"))


def precipitation(x: Column) -> Column:
    """Last-hour rain or snow: 0.0 when absent, null or not a number."""
    return F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))


def is_missing(name: str) -> Column:
    """True when a processed column holds NULL, or NaN for a floating column."""
    c = F.col(name)
    if name in FLOAT_COLUMNS:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_too_long(name: str) -> Column:
    """True when a text column exceeds the warehouse length (Unicode code points)."""
    return F.coalesce(F.length(F.col(name)) > MAX_TEXT_LENGTH, F.lit(False))


def violation_list() -> Column:
    """Sorted names of the processed columns a row violates (empty when clean)."""
    checks = []
    for name in sorted(set(REQUIRED_COLUMNS) | set(TEXT_COLUMNS)):
        bad = F.lit(False)
        if name in REQUIRED_COLUMNS:
            bad = bad | is_missing(name)
        if name in TEXT_COLUMNS:
            bad = bad | is_too_long(name)
        checks.append(F.when(bad, F.lit(name)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def is_clean() -> Column:
    """True when a processed row may be loaded: nothing missing, no text too long."""
    ok = F.lit(True)
    for name in REQUIRED_COLUMNS:
        ok = ok & ~is_missing(name)
    for name in TEXT_COLUMNS:
        ok = ok & ~is_too_long(name)
    return ok
