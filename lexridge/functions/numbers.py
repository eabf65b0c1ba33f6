"""Checks on numeric text fields, kept as regular expressions on the JVM side."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal literal: optional sign, digits with an optional point, optional exponent.
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# The whole text; unlike $, \z does not match before a line end.
DECIMAL_PATTERN = rf"^{DECIMAL}\z"

# The non-finite spellings a float parser accepts: nan, inf, infinity, any case, signed.
SPECIAL_FLOAT_PATTERN = r"^[+-]?(?i)(nan|inf|infinity)\z"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space, CR and LF included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_finite(value: Column) -> Column:
    """True for a number that is neither null, nan nor infinite."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def is_decimal(c: Column) -> Column:
    """True when the (already trimmed) text is a finite decimal number."""
    return c.rlike(DECIMAL_PATTERN) & is_finite(c.try_cast("double"))


def is_special_float(c: Column) -> Column:
    """True when the (already trimmed) text spells nan or infinity, or a number beyond a double's range."""
    return c.rlike(SPECIAL_FLOAT_PATTERN) | (c.rlike(DECIMAL_PATTERN) & ~is_finite(c.try_cast("double")))


@F.pandas_udf(T.StringType())
def _csv_line(values):
    # repr gives the shortest decimal form that reads back to the same double.
    return values.map(lambda arr: None if arr is None else ",".join(repr(float(v)) for v in arr))


def csv_line(values: Column | str) -> Column:
    """An array of doubles as one CSV line, each value in shortest round-trip form."""
    return _csv_line(F.col(values) if isinstance(values, str) else values)


# Ship the small formatting helpers with each task instead of requiring the package on workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
