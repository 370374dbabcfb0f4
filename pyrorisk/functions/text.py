"""Text normalisation that behaves the same in Spark (Java regex) and DuckDB (RE2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space property: tab..carriage return, space, next line,
# no-break space, ogham space mark, en quad..hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
OUTER_SPACE_PATTERN = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"


def strip_unicode_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text, case and accents stay.

    Spark's ``trim`` only removes ASCII spaces, so tabs and no-break spaces would
    survive and split one key into several.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, OUTER_SPACE_PATTERN, "")


def has_outer_space(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(f"^{UNICODE_SPACE_CLASS}|{UNICODE_SPACE_CLASS}$")


def display_label(col: Column | str) -> Column:
    """Variable name as a chart label: underscores become spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, "_", " ")
