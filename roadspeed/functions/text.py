"""Strict text-to-number checks.

A whole decimal integer is an optional sign and digits ("7.0" is not one).  A
decimal number is an optional sign, digits and an optional fraction; words,
exponents, digit grouping and empty text are not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def as_long(text: Column) -> Column:
    """BIGINT for a whole decimal integer, else NULL (overflow is NULL too)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def as_double(text: Column) -> Column:
    """DOUBLE for a decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def strip_bom_cr(text: Column) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2), F.length(text))) \
        .otherwise(text)
    return F.when(no_bom.endswith("\r"), F.substr(no_bom, F.lit(1), F.length(no_bom) - 1)) \
        .otherwise(no_bom)


def with_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once for each row, however many later steps use them.

    Spark copies a column's expression into every filter and column that uses it, so a
    parsed line would be split and checked again for each of its fields.  What a generator
    returns is not copied.
    """
    values = F.struct(*[c.alias(name) for name, c in columns.items()])
    kept = [c for c in df.columns if c not in columns]
    return df.select(*kept, F.inline(F.array(values)))
