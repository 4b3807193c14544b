"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exported values that mean "no value": empty text and common spellings of NA / null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>", "#N/A")

# Characters removed by strip(): space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\x0b"


def null_if_token(c: Column) -> Column:
    """Null when the text is exactly one of NULL_TOKENS, else the text unchanged."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip(c: Column) -> Column:
    """Remove leading and trailing whitespace, including tabs and line breaks."""
    return F.btrim(c, F.lit(WHITESPACE))


def norm_upper(c: Column) -> Column:
    """Stripped and upper-cased text, for case-insensitive comparisons."""
    return F.upper(strip(c))
