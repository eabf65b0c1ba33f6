"""Term normalisation as a chain of built-in string expressions.

A term is what remains of a whitespace-separated token after lower-casing and
deleting every character that is not a letter: ``Ba,Na:Na.123`` is ``banana`` and
``re-use`` is ``reuse``. The steps, all in the JVM:

1. Capital sigma becomes small sigma before lower-casing, so that a word-final
   sigma is not turned into the final form; every other character takes its
   lower case (a dotted capital I leaves a combining dot that step 2 deletes).
2. Everything that is neither a Unicode letter nor whitespace is deleted.
3. The text is split on runs of whitespace and empty strings are dropped.

Whitespace is wider than Java's ``\\s``: tab, LF, VT, FF, CR, the information
separators U+001C..U+001F, NEXT LINE U+0085 and every Unicode separator (Z*),
which covers U+00A0 and U+2003.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens, as a Java regex character-class body.
WHITESPACE_CLASS = r"\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}"

_NOT_LETTER_OR_SPACE = f"[^\\p{{L}}{WHITESPACE_CLASS}]"
_SPACE_RUN = f"[{WHITESPACE_CLASS}]+"


def normalised_text(text: Column | str) -> Column:
    """Lower-cased text with every non-letter, non-space character deleted."""
    col = F.col(text) if isinstance(text, str) else text
    lowered = F.lower(F.translate(col, "Σ", "σ"))
    return F.regexp_replace(lowered, _NOT_LETTER_OR_SPACE, "")


def terms(text: Column | str) -> Column:
    """The array of terms of a text, in order; null text gives null (no terms)."""
    parts = F.split(normalised_text(text), _SPACE_RUN)
    return F.filter(parts, lambda t: t != F.lit(""))
