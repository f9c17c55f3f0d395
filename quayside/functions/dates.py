"""Timestamp parsing and arithmetic, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

_YEAR = r"(?!0000)\d{4}"
_ONE_OR_TWO_DIGITS = r"\d\d?"
_DAY = r"(?:\d\d?| \d)"
_WHITESPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_ISO_DATE = f"{_YEAR}-{_ONE_OR_TWO_DIGITS}-{_DAY}"
_US_DATE = f"{_ONE_OR_TWO_DIGITS}/{_DAY}/{_YEAR}"

# Date formats used by the sources: Y-M-D H:M:S, M/D/Y H:M, M/D/Y, Y-M-D and Y-M-DTH:M:S.
DATE_FORMATS = {
    "iso": f"{_ISO_DATE}[{_WHITESPACE}]+{_ONE_OR_TWO_DIGITS}:{_ONE_OR_TWO_DIGITS}:{_ONE_OR_TWO_DIGITS}",
    "us_minute": f"{_US_DATE}[{_WHITESPACE}]+{_ONE_OR_TWO_DIGITS}:{_ONE_OR_TWO_DIGITS}",
    "us_day": _US_DATE,
    "iso_day": _ISO_DATE,
    "iso_t": f"{_ISO_DATE}T{_ONE_OR_TWO_DIGITS}:{_ONE_OR_TWO_DIGITS}:{_ONE_OR_TWO_DIGITS}",
}

_ISO_OR_US_DATE = rf"^(?:(\d+)-(\d+)- ?(\d+)|(\d+)/ ?(\d+)/(\d+))[T{_WHITESPACE}]*"
_ISO_DATE_REPLACEMENT = "$1$6-$2$4-$3$5 "


def matches_date_format(text: str, formats: Iterable[str]) -> str:
    """Check whether ``text`` matches one of the named formats. A match may still be an invalid date."""
    return rf"{text} RLIKE r'^(?:{'|'.join(DATE_FORMATS[fmt] for fmt in formats)})\z'"


def parse_timestamp(text: str, formats: Iterable[str]) -> str:
    """Parse ``text`` as TIMESTAMP_NTZ, returning null unless it is a valid date in one of the named formats."""
    iso_text = (
        f"regexp_replace({text}, r'{_ISO_OR_US_DATE}', '{_ISO_DATE_REPLACEMENT}')"
    )
    return f"if({matches_date_format(text, formats)}, try_cast({iso_text} AS TIMESTAMP_NTZ), NULL)"


def format_timestamp(timestamp: str) -> str:
    """Format as ``YYYY-MM-DD HH:MM:SS``, truncating fractional seconds."""
    return f"substring_index(string({timestamp}), '.', 1)"


def format_us_minute(timestamp: str) -> str:
    """Format as ``MM/DD/YYYY HH:MM``, truncating seconds."""
    return rf"regexp_replace(string({timestamp}), r'(\d+)-(\d+)-(\d+) (\d+:\d+).*', '$2/$3/$1 $4')"


def format_month(timestamp: str) -> str:
    """Format as ``YYYY-MM``."""
    return f"substring_index(string(date({timestamp})), '-', 2)"


def seconds_between(start: str, end: str) -> str:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return f"CAST(({end} - {start}) AS DECIMAL(20, 6))"


def to_utc_ntz(instant: str) -> str:
    """Convert an instant to TIMESTAMP_NTZ in UTC."""
    return f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + unix_micros({instant}) * INTERVAL 1 MICROSECOND"


def in_date_range(
    column: str, start_date: date | None, end_date: date | None = None
) -> str:
    """Check whether a date or timestamp is within an inclusive date range. Either bound may be None."""
    exclusive_end = end_date and end_date + timedelta(days=1)
    predicates = [
        f"{column} {op} DATE'{bound}'"
        for op, bound in ((">=", start_date), ("<", exclusive_end))
        if bound
    ]
    return " AND ".join(predicates) or "true"
