"""Lenient parsing of cell text into numbers and years, NULL on failure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,6)"
MONEY_SUM = "decimal(38,6)"

# Optional sign, ASCII digits, optional fraction; whitespace around them is left out.
_NUMBER_SHAPE = r"(?U)\A\s*+([+-]?[0-9]+(?:\.[0-9]+)?)\s*+\z"


def blank(col: Column) -> Column:
    """NULL, empty or '-' after trimming whitespace (U+3000 included)."""
    # Names the text once and stops at its first other character: most callers look it up in a record.
    return F.coalesce(col.rlike(r"(?U)\A\s*+-?\s*+\z"), F.lit(True))


def nonblank(col: Column) -> Column:
    """The text, or NULL when it is blank."""
    return F.when(~blank(col), col)


def parse_number(col: Column) -> Column:
    """Decimal(28,6) from lenient text: '1,234円' is 1234; '95%', '-', '' are NULL."""
    # Text of another shape leaves '', which is no number; so the text is worked out only once.
    plain = F.replace(F.replace(col, F.lit(",")), F.lit("円"))
    return F.regexp_extract(plain, _NUMBER_SHAPE, 1).try_cast(MONEY)


def parse_double(col: Column) -> Column:
    return parse_number(col).cast("double")


def parse_year(col: Column) -> Column:
    """A parsed number truncated toward zero, else the first four consecutive ASCII digits."""
    num = parse_number(col)
    digits = F.regexp_extract(col, "([0-9]{4})", 1)
    from_text = F.when(digits != "", digits.try_cast("int"))
    return F.when(num.isNotNull(), num.try_cast("int")).otherwise(from_text)
