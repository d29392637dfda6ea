"""Words of a text as column expressions: runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, and tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
_WHITE_SPACE_RUN = r"[ \t-\r]+"


def text_or_empty(text: Column) -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array when there is none or the text is NULL."""
    trimmed = F.btrim(text_or_empty(text), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _WHITE_SPACE_RUN))


def has_word(line: Column) -> Column:
    """Whether ``line`` holds anything but white space."""
    return F.btrim(line, F.lit(WHITE_SPACE)) != ""


def total(values: Column, kind: str = "bigint") -> Column:
    """Sum of an array of numbers; 0 when it is empty."""
    return F.aggregate(values, F.lit(0).cast(kind), lambda a, v: a + v.cast(kind))
