"""Pair text: one ``(u'term', value)`` per line, as Python 2 prints a tuple.

Saved term-score sets are text part files with one such line per term. Reading
never evaluates a line: a line is well-formed when it matches ``LINE_PATTERN``
exactly, and the quoted term is decoded with built-in expressions. Writing
escapes every code point the way the readers expect.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexridge.functions.numbers import is_finite

# Four hexadecimal digits of a character, which no surrogate is.
_HEX4 = r"(?:[0-9a-ce-fA-CE-F][0-9a-fA-F]{3}|[dD][0-7][0-9a-fA-F]{2})"

# One escape or one plain character inside the quotes of a term.
_TERM_UNIT = (
    rf"[^'\\]|\\x[0-9a-fA-F]{{2}}|\\u{_HEX4}"
    rf"|\\U(?:0000{_HEX4}|000[1-9a-fA-F][0-9a-fA-F]{{4}}|0010[0-9a-fA-F]{{4}})|\\\\|\\'"
)

# A decimal integer or float literal with optional sign and exponent (no nan, no inf).
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# The whole line: parenthesis, optional u, quoted term, comma, spaces, number, optional L.
LINE_PATTERN = rf"^\(u?'((?:{_TERM_UNIT})*)', *({_NUMBER})L?\)\z"

_UNIT_SPLIT = r"(?s)\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\\\|\\'|."


def decode_escaped(body: Column) -> Column:
    """Decode ``\\xNN``, ``\\uNNNN``, ``\\UNNNNNNNN``, ``\\\\`` and ``\\'`` in a quoted term."""
    units = F.regexp_extract_all(body, F.lit(_UNIT_SPLIT), 0)

    def unit(u: Column) -> Column:
        hexcode = F.lpad(F.substring(u, 3, 8), 8, "0")
        return (
            F.when(u.rlike(r"^\\[xuU]"), F.decode(F.unhex(hexcode), "UTF-32"))
            .when(u == F.lit("\\\\"), F.lit("\\"))
            .when(u == F.lit("\\'"), F.lit("'"))
            .otherwise(u)
        )

    decoded = F.array_join(F.transform(units, unit), "")
    return F.when(body.contains("\\"), decoded).otherwise(body)


def parse_pair_line(line: Column | str) -> Column:
    """A struct ``(ok, term, score)``; ``ok`` is false for any line that is not well-formed."""
    col = F.col(line) if isinstance(line, str) else line
    body = F.regexp_extract(col, LINE_PATTERN, 1)
    number = F.regexp_extract(col, LINE_PATTERN, 2).try_cast("double")
    ok = F.when(col.isNotNull(), col.rlike(LINE_PATTERN) & is_finite(number))
    return F.struct(
        ok.alias("ok"),
        F.when(ok, decode_escaped(body)).alias("term"),
        F.when(ok, number).alias("score"),
    )


def escape_term(term: str) -> str:
    """Escape a term code point by code point for a single-quoted pair line."""
    out = []
    for ch in term:
        cp = ord(ch)
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif 32 <= cp <= 126:
            out.append(ch)
        elif cp < 0x100:
            out.append(f"\\x{cp:02x}")
        elif cp < 0x10000:
            out.append(f"\\u{cp:04x}")
        else:
            out.append(f"\\U{cp:08x}")
    return "".join(out)


@F.pandas_udf(T.StringType())
def _pair_line_float(term: pd.Series, value: pd.Series) -> pd.Series:
    # repr gives the shortest decimal form that reads back to the same double.
    return pd.Series(
        [None if t is None or v is None else f"(u'{escape_term(t)}', {float(v)!r})" for t, v in zip(term, value)]
    )


def pair_line(term: Column | str, value: Column | str, integral: bool = False) -> Column:
    """Format ``(u'TERM', VALUE)``; integral values print as plain integers, floats in shortest form."""
    t = F.col(term) if isinstance(term, str) else term
    v = F.col(value) if isinstance(value, str) else value
    if integral:
        return F.concat(F.lit("(u'"), _escape_column(t), F.lit("', "), v.cast("long").cast("string"), F.lit(")"))
    return _pair_line_float(t, v.cast("double"))


def _escape_column(t: Column) -> Column:
    """JVM-side version of ``escape_term`` for the integer lines of a TF set."""
    chars = F.regexp_extract_all(t, F.lit("(?s)."), 0)

    def one(c: Column) -> Column:
        cp = F.conv(F.hex(F.encode(c, "UTF-32")), 16, 10).cast("long")
        hx = F.lower(F.hex(cp))
        return (
            F.when(c == F.lit("\\"), F.lit("\\\\"))
            .when(c == F.lit("'"), F.lit("\\'"))
            .when((cp >= 32) & (cp <= 126), c)
            .when(cp < 0x100, F.concat(F.lit("\\x"), F.lpad(hx, 2, "0")))
            .when(cp < 0x10000, F.concat(F.lit("\\u"), F.lpad(hx, 4, "0")))
            .otherwise(F.concat(F.lit("\\U"), F.lpad(hx, 8, "0")))
        )

    return F.array_join(F.transform(chars, one), "")


# Ship the small formatting helpers with each task instead of requiring the package on workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
