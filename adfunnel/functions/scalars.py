"""Column expressions for strings, numbers and conditional logic."""

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, nanvl, translate, when

# The digit limit rejects most overflowing numbers before the cast, where each would incur the cost of an exception.
_DECIMAL_INTEGER_PATTERN = r"\A *[+-]?0*[0-9]{1,19} *\z"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def decimal_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a bigint; return null for anything else.

    A plain cast would also accept tabs, line breaks and other control characters as padding.
    """
    return when(text.rlike(_DECIMAL_INTEGER_PATTERN), text.try_cast("bigint"))


def contains_ignoring_case(text: Column, substring: str) -> Column:
    """Check whether `text` contains the literal `substring`, ignoring ASCII case. Returns false for null text."""
    lowercase_text = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return text.isNotNull() & lowercase_text.contains(substring.translate(_ASCII_LOWER))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first case whose condition is true, or `default`. Case values must not be null."""
    return coalesce(
        *(when(condition, value) for condition, value in cases), lit(default)
    )


def map_literal_values(key: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up `key` in a small literal mapping, falling back to `default`."""
    return first_match(
        ((key == map_key, value) for map_key, value in mapping.items()), default
    )


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null so that it fails every comparison. Spark otherwise treats NaN as the largest number."""
    return nanvl(number, lit(None).cast("double"))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column as `total` does, keeping the original column names."""
    return [expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in names]
