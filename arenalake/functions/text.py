"""Text cleaning and the catalog's name-matching rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .constants import MISSING_TOKENS, TYPES

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


# Characters removed around every raw field: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(col, F.lit(WHITESPACE))


def clean_field(col: Column) -> Column:
    """Trimmed text, or null when the field is one of the missing-value spellings."""
    trimmed = strip_ws(col)
    return F.when(trimmed.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(trimmed)


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters A-Z only; accented letters keep their case."""
    return F.translate(col, _UPPER, _LOWER)


def ascii_upper(col: Column) -> Column:
    """Upper-case ASCII letters a-z only."""
    return F.translate(col, _LOWER, _UPPER)


def is_integer_text(col: Column) -> Column:
    """True when the text is an optional sign followed by digits."""
    return col.rlike(r"^[+-]?[0-9]+$")


def canonical_type(col: Column, types=TYPES) -> Column:
    """The canonical spelling of a type name given in any case; null when unknown."""
    pairs = []
    for t in types:
        pairs += [F.lit(t.lower()), F.lit(t)]
    return F.element_at(F.create_map(*pairs), F.lower(col))


def like_pattern(fragment: Column) -> Column:
    """Pattern matching names that contain ``fragment``.

    ``%`` and ``_`` in the fragment stay wildcards; ASCII letters are folded to
    lower case (compare with ``ascii_lower`` of the name), and backslashes are
    doubled so that they match themselves.
    """
    escaped = F.regexp_replace(ascii_lower(fragment), r"\\", r"\\\\")
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def name_contains(name: Column, fragment: Column) -> Column:
    """The catalog's search rule: ASCII-case-insensitive LIKE '%fragment%'."""
    return F.like(ascii_lower(name), like_pattern(fragment))
