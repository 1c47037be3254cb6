"""Text renderings used in reports and audit images."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_number(col: Column) -> Column:
    """A decimal as plain text: no trailing zeros or point, no zero before the point.

    50000.00 -> 50000, 12.50 -> 12.5, 0.50 -> .5, -0.25 -> -.25, 0 -> 0.
    NULL stays NULL.
    """
    text = col.cast("string")
    text = F.when(text.contains("."), F.regexp_replace(F.regexp_replace(text, "0+$", ""), "\\.$", "")) \
        .otherwise(text)
    return F.regexp_replace(text, "^(-?)0\\.", "$1.")


def two_decimals(col: Column) -> Column:
    """Exactly two decimals at any width, with a minus sign if negative."""
    return col.cast("decimal(38,2)").cast("string")


def alternating_case(col: Column) -> Column:
    """Upper-case characters at odd positions (1, 3, ...) and lower-case the rest.

    Positions count Unicode code points; spaces and punctuation take a position.
    A character whose case mapping would change the length (such as a German
    sharp s) is kept as it is, so the result has as many characters as the input.
    """
    chars = F.regexp_extract_all(col, F.lit("(?s)."), 0)

    def flip(c: Column, i: Column) -> Column:
        up, low = F.upper(c), F.lower(c)
        return F.when(i % 2 == 0, F.when(F.length(up) == 1, up).otherwise(c)) \
            .otherwise(F.when(F.length(low) == 1, low).otherwise(c))

    return F.when(col.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.array_join(F.transform(chars, flip), ""))


def count_vowels(col: Column) -> Column:
    """ASCII vowels A, E, I, O, U in either case; accented letters do not count."""
    return F.regexp_count(col, F.lit("[AEIOUaeiou]"))


def title_case_word(col: Column) -> Column:
    """First character upper-cased, the rest lower-cased (NULL stays NULL)."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))
