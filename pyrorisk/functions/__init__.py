"""Column-level helpers: parsing, text normalisation and date arithmetic."""

from pyrorisk.functions.parse import (
    compact_date_or_null,
    decimal_or_null,
    decimal_or_zero,
    iso_date_prefix,
    is_compact_date,
    is_decimal_text,
    utc_date,
)
from pyrorisk.functions.text import display_label, strip_unicode_space

__all__ = [
    "compact_date_or_null",
    "decimal_or_null",
    "decimal_or_zero",
    "display_label",
    "iso_date_prefix",
    "is_compact_date",
    "is_decimal_text",
    "strip_unicode_space",
    "utc_date",
]
