"""Text helpers: integer recognition, trimming and field splitting."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field of a text record: optional minus and 1 to 18 digits, so it always fits a long.
INTEGER_18 = r"^-?[0-9]{1,18}\z"
# Any optional-minus digit string; callers still use ``try_cast`` against overflow.
INTEGER_ANY = r"^-?[0-9]+\z"



def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def integer_or_null(col: Column, pattern: str = INTEGER_18) -> Column:
    """The integer value of a text field, or null when it is not an integer."""
    return F.when(col.rlike(pattern), col.try_cast("long"))


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def utf8_text(binary: Column) -> Column:
    """Bytes read as UTF-8 text; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def split_tabs(text: Column) -> Column:
    """Split on tabs, keeping trailing empty fields."""
    return F.split(text, "\t", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (from 0) of a split line; null past the end."""
    return F.get(fields, index)
