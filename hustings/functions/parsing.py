"""Strict parsers for dates, flags, ids, timestamps and file names.

Each parser returns null for malformed input. Spark's built-in casts are too lenient for this:
they trim whitespace and accept signs, exponents and words such as ``yes``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"\d\d/\d\d/{_YEAR}"
_OFFSET = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_TIMESTAMP = rf"{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d{_OFFSET}"
_ARCHIVE_NAME = r"(?s)\d+__.*__\d{4}\.json"


def _if_matches_sql(text: str, pattern: str, value_sql: str) -> str:
    return rf"IF({text} RLIKE r'\A{pattern}\z', {value_sql}, NULL)"


def _parse_id_sql(text: str) -> str:
    return _if_matches_sql(text, r"\d+", f"try_cast({text} AS bigint)")


def empty_as_null(text: str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.expr(f"IF({text} = '', NULL, {text})")


def parse_day(text: str) -> Column:
    """Parse a valid calendar date formatted exactly as ``dd/MM/yyyy``."""
    iso_date = (
        f"concat_ws('-', substr({text}, 7), substr({text}, 4, 2), substr({text}, 1, 2))"
    )
    return F.expr(_if_matches_sql(text, _DATE, f"try_cast({iso_date} AS date)"))


def parse_flag(text: str) -> Column:
    """Parse ``1`` as true and ``0`` as false."""
    return F.expr(f"CASE {text} WHEN '1' THEN true WHEN '0' THEN false END")


def parse_code(text: str) -> Column:
    """Parse one to nine digits as an int."""
    return F.expr(_if_matches_sql(text, r"\d{1,9}", f"try_cast({text} AS int)"))


def parse_id(text: str) -> Column:
    """Parse digits as a bigint. Ids can have 19 digits, so they are never cast through a double."""
    return F.expr(_parse_id_sql(text))


def parse_ids(texts: str) -> Column:
    """Apply :func:`parse_id` to each element of an array."""
    return F.expr(f"transform({texts}, text -> {_parse_id_sql('text')})")


def parse_instant(text: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss+hh:mm`` as a timestamp_ntz in UTC."""
    naive_ts = f"try_cast(substring_index({text}, '+', 1) AS timestamp_ntz)"
    since_epoch = (
        f"CAST(unix_seconds(try_cast({text} AS timestamp_ltz)) AS INTERVAL SECOND)"
    )
    converted_ts = f"TIMESTAMP_NTZ '1970-01-01' + {since_epoch}"
    utc_ts = f"IF(endswith({text}, '+00:00'), {naive_ts}, {converted_ts})"
    return F.expr(_if_matches_sql(text, _TIMESTAMP, utc_ts))


def truncate_to_second(instant: str) -> Column:
    """Truncate a timestamp_ntz to whole seconds.

    Avoids ``date_trunc``, which converts through the session time zone.
    """
    return F.expr(f"CAST(substring_index(string({instant}), '.', 1) AS timestamp_ntz)")


def format_instant(instant: str) -> Column:
    """Format a UTC timestamp_ntz as a string that :func:`parse_instant` accepts."""
    return F.concat(truncate_to_second(instant).cast("string"), F.lit("+00:00"))


def archive_account(file_name: str) -> Column:
    """Extract the account id from ``ACCOUNT__anything__PERIOD.json``; null for other file names.

    Only the prefix and suffix are parsed, because usernames and surnames can contain underscores.
    """
    account_id = f"try_cast(substring_index({file_name}, '_', 1) AS bigint)"
    return F.expr(_if_matches_sql(file_name, _ARCHIVE_NAME, account_id))


def archive_period(file_name: str) -> Column:
    """Extract the period from a file name that :func:`archive_account` accepts."""
    return F.expr(f"left(substring_index({file_name}, '_', -1), 4)")
