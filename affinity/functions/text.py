"""Regular expressions of the three tokeniser modes (Java regex syntax).

``\\p{Punct}`` is Java's POSIX class: exactly the 32 ASCII punctuation
characters !"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~ .  ``\\p{Nd}`` is any Unicode
decimal digit.  White space is every character Python's ``str.split`` treats as
a separator: the Unicode space separators plus tab, line feed, vertical tab,
form feed, carriage return, the four information separators and next line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PUNCTUATION = r"\p{Punct}"
DIGITS = r"\p{Nd}"
WHITE_SPACE = r"\p{Z}\x09-\x0d\x1c-\x1f\x85"

# split mode: punctuation, digits and white space all separate tokens.
SPLIT_SEPARATORS = f"[{PUNCTUATION}{DIGITS}{WHITE_SPACE}]+"
# strip mode: punctuation and digits are deleted, white space separates.
STRIP_DELETED = f"[{PUNCTUATION}{DIGITS}]"
# ascii mode: punctuation is deleted, white space separates, only a-z words stay.
ASCII_DELETED = f"[{PUNCTUATION}]"
WHITE_SPACE_RUN = f"[{WHITE_SPACE}]+"
ASCII_WORD = r"^[a-z]+$"

MODES = ("split", "strip", "ascii")


def token_array(text: Column, mode: str = "split") -> Column:
    """Lower-cased tokens of ``text`` as an array, in text order; null text gives null."""
    lowered = F.lower(text)
    if mode == "split":
        parts = F.split(lowered, SPLIT_SEPARATORS)
        return F.filter(parts, lambda t: t != "")
    if mode == "strip":
        parts = F.split(F.regexp_replace(lowered, STRIP_DELETED, ""), WHITE_SPACE_RUN)
        return F.filter(parts, lambda t: t != "")
    if mode == "ascii":
        parts = F.split(F.regexp_replace(lowered, ASCII_DELETED, ""), WHITE_SPACE_RUN)
        return F.filter(parts, lambda t: t.rlike(ASCII_WORD))
    raise ValueError(f"unknown tokeniser mode {mode!r}; expected one of {MODES}")
