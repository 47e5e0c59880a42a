"""Column expressions for the strict comma-separated line formats.

All three text inputs share one tokenisation rule: drop one leading and one
trailing comma if present, then split at every comma.  A field is trimmed of
spaces and tabs before it is checked.  Everything here is a built-in Spark
expression, so parsing runs inside the JVM and inside whole-stage codegen where
Spark supports it; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, ASCII digits.  The 64-bit range is checked
# separately by a cast that yields null on overflow.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A number field: optional sign, digits with at most one decimal point, and an
# optional exponent; or one of the three special spellings below.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SPECIAL_NUMBERS = ["NaN", "Infinity", "-Infinity"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """``array<string>`` of trimmed fields of a line.

    One leading and one trailing comma are removed first; the remaining text is
    split at every comma, keeping empty fields, so ``"1,,2"`` has three fields and
    a blank line has one empty field.
    """
    text = F.regexp_replace(F.regexp_replace(_col(line), r"^,", ""), r",\z", "")
    parts = F.split(text, ",", -1)
    return F.transform(parts, lambda f: F.regexp_replace(f, r"^[ \t]+|[ \t]+\z", ""))


def is_integer(field: Column) -> Column:
    """True when a trimmed field is a signed 64-bit integer."""
    return F.coalesce(
        field.rlike(INTEGER_PATTERN) & field.try_cast("bigint").isNotNull(), F.lit(False)
    )


def to_long(field: Column) -> Column:
    """The value of a field accepted by :func:`is_integer`, else null."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def is_number(field: Column) -> Column:
    """True when a trimmed field is a decimal or exponent number, NaN or +-Infinity."""
    return F.coalesce(field.rlike(NUMBER_PATTERN) | field.isin(SPECIAL_NUMBERS), F.lit(False))


def to_double(field: Column) -> Column:
    """The value of a field accepted by :func:`is_number`, else null."""
    return F.when(is_number(field), field.try_cast("double"))
