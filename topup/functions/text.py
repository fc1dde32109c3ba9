"""Column expressions for splitting text lines into words.

Only the plain blank U+0020 separates words. Trailing blanks are dropped,
leading and inner empty tokens are kept, and a line of blanks only has no
tokens; an empty line has one empty token. Tabs, carriage returns, other
space characters, punctuation, case and Unicode form stay inside words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """The array of words of a line."""
    return F.when(line.rlike(r"^ +\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.rtrim(line), " ", -1))


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character alone."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())
