"""Date arithmetic expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_on(as_of: date, birth_date: str) -> Column:
    """Return the age in whole years on ``as_of``.

    In non-leap years, a 29 February birthday falls on 1 March.
    """
    is_before_birthday = (
        f"(month({birth_date}), day({birth_date})) > ({as_of.month}, {as_of.day})"
    )
    return F.expr(f"{as_of.year} - year({birth_date}) - int({is_before_birthday})")


def days_elapsed(start: str, end: str) -> Column:
    """Return the days from ``start`` to ``end``, or 0 if negative or either date is null."""
    return F.expr(f"greatest(datediff({end}, {start}), 0)")


def years_spanned(start: str, end: str) -> Column:
    """Return the calendar years from ``start`` to ``end``, as equi-join keys for a range join."""
    return F.expr(
        f"IF({start} <= {end}, sequence(year({start}), year({end})), array())"
    )
