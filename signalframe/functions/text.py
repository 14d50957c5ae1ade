"""Strict parsers for date and number strings from price sources. Malformed input yields null."""

from datetime import date

# Date format used by the price source, e.g. "Jan 5, 2024".
LABEL_FORMAT = "MMM d, yyyy"

_LABEL_PATTERN = r"^[A-Za-z]{3} +\d{1,2}, +(?!0000)\d{4}\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
_NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def label_date(label: str) -> str:
    """Parse a date label like ``Jan 5, 2024``, ignoring case and repeated inner spaces."""
    single_spaced = f"regexp_replace({label}, ' +', ' ')"
    return f"CASE WHEN {label} RLIKE r'{_LABEL_PATTERN}' THEN try_to_date({single_spaced}, '{LABEL_FORMAT}') END"


def iso_date(text: str) -> str:
    """Parse a strict ``yyyy-MM-dd`` date; a plain cast would also accept ``2024`` or ``2024-1-5``."""
    return f"CASE WHEN {text} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast({text} AS DATE) END"


def finite_number(text: str) -> str:
    """Parse a finite decimal number with an optional exponent; a plain cast would also accept ``NaN`` or ``1f``."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' AND abs({value}) < double('inf') THEN {value} END"


def day(value: date) -> str:
    """Format ``value`` as a SQL date literal."""
    return f"DATE '{value.isoformat()}'"


def month_start(time: str) -> str:
    """Truncate a date or timestamp to the first day of its calendar month."""
    return f"trunc(CAST({time} AS DATE), 'month')"
