"""Word rules that several operators share, as Spark expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for NULL and blank text."""
    pieces = F.size(F.split(text, SPACE + "+"))
    # a blank piece stands before leading and after trailing white space
    edges = F.left(text, F.lit(1)).rlike(SPACE).cast("int") + F.right(text, F.lit(1)).rlike(SPACE).cast("int")
    return F.when(text.isNull() | (text == ""), 0).otherwise(pieces - edges).cast("long")


def lower_ascii(text: Column) -> Column:
    """Text with A-Z in lower case and every other character as it was."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
