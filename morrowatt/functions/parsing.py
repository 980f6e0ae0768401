"""Strict parsers for text fields in input files. Malformed values yield null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark casts also accept padded, partial and exponent forms, so validate the format first.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + r"-\d\d-\d\d"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"
_ISO_TIMESTAMP_PATTERN = (
    rf"^{_ISO_DATE_PATTERN}[ T]\d\d:\d\d:\d\d{_UTC_OFFSET_PATTERN}?\z"
)
_US_TIMESTAMP_PATTERN = (
    rf"^\d\d?/\d\d?/{_YEAR_PATTERN} (0?[1-9]|1[0-2]):\d\d:\d\d [AP]M\z"
)
_DECIMAL_PATTERN = r"^-?\d+(\.\d+)?\z"

US_TIME_FORMAT = "M/d/yyyy h:mm:ss a"


def parse_instant(text: str) -> Column:
    """Parse a US (`11/2/2025 1:00:00 AM`) or ISO timestamp, assuming UTC if it has no offset."""
    return F.expr(f"""CASE
            WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}'
            THEN try_cast(if(length({text}) = 19, {text} || 'Z', {text}) AS TIMESTAMP_LTZ)
            WHEN {text} RLIKE r'{_US_TIMESTAMP_PATTERN}'
            THEN try_to_timestamp({text} || ' Z', '{US_TIME_FORMAT} X')
        END""")


def has_utc_offset(text: str) -> Column:
    """Return whether a timestamp string ends in `Z` or a UTC offset."""
    return F.expr(rf"{text} RLIKE r'{_UTC_OFFSET_PATTERN}\z'")


def parse_date(text: str) -> Column:
    """Parse a date in yyyy-MM-dd format."""
    return F.expr(
        rf"if({text} RLIKE r'^{_ISO_DATE_PATTERN}\z', try_cast({text} AS DATE), NULL)"
    )


def is_decimal(text: str) -> Column:
    """Return whether the text is a plain decimal: optional minus, digits, optional fraction."""
    return F.expr(f"{text} RLIKE r'{_DECIMAL_PATTERN}'")


def parse_decimal(text: str) -> Column:
    """Parse a plain decimal as a double, returning null on overflow."""
    is_finite = f"abs(try_cast({text} AS DOUBLE)) < double('inf')"
    return F.expr(
        f"if({text} RLIKE r'{_DECIMAL_PATTERN}' AND {is_finite}, try_cast({text} AS DOUBLE), NULL)"
    )
