"""Word arrays built with Spark's own functions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Everything but digits, ASCII letters and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_and_end(text: Column) -> Column:
    """The words of a text, with A-Z in lower case, followed by one empty string,
    whose place is the number of words.  A null text has no words."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.split(F.regexp_replace(F.concat(lower, F.lit(" ")), "^" + SEPARATORS, ""), SEPARATORS)
