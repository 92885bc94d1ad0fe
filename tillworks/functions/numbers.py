"""Money and other numbers. A value that cannot be represented becomes null; it never stops a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, log1p, signum, try_divide, when

AMOUNT_TYPE = "decimal(20,2)"
TOTAL_TYPE = "decimal(30,2)"

INTEGER_PATTERN = r"\A[+-]?\d+\z"
NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
PATTERNS_BY_TYPE = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "float": NUMBER_PATTERN,
    "double": NUMBER_PATTERN,
}


def strict_cast(text: Column, data_type: str) -> Column:
    """Convert delivered text to a declared type. Stricter than a cast, which accepts ``NaN`` and ``4f``."""
    if data_type == "string":
        return text
    return when(text.rlike(PATTERNS_BY_TYPE[data_type]), text.try_cast(data_type))


def to_cents(amount: Column, data_type: str = AMOUNT_TYPE) -> Column:
    """Round to cents, halves away from zero."""
    return amount.try_cast(data_type)


def sum_amounts(amount: Column | str) -> Column:
    """Exact sum of amounts; 0 where there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Quotient in double precision; null where the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def finite_or_null(number: Column) -> Column:
    """The number itself, or null for NaN and the infinities."""
    return when(F.abs(number) < float("inf"), number)


def signed_log(number: Column | str) -> Column:
    """Compress a heavy-tailed number while keeping its sign."""
    return signum(number) * log1p(F.abs(number))
