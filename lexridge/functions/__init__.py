"""Column expressions shared by the sources and operators."""

from lexridge.functions.text import terms, WHITESPACE_CLASS
from lexridge.functions.pairtext import parse_pair_line, pair_line, decode_escaped
from lexridge.functions.numbers import DECIMAL_PATTERN, is_decimal, is_special_float

__all__ = [
    "terms",
    "WHITESPACE_CLASS",
    "parse_pair_line",
    "pair_line",
    "decode_escaped",
    "DECIMAL_PATTERN",
    "is_decimal",
    "is_special_float",
]
