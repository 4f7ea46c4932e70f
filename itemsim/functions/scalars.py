"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with surrounding white space.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"

# Everything except ASCII letters and the six white-space characters
# (space, \t, \n, \x0B, \f, \r) is deleted from the feature text.
NON_LETTER = r"[^a-zA-Z\s]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_to_double(c) -> Column:
    """'120' -> 120.0, ' 12.5 ' -> 12.5; null, '', 'n/a' and other text -> null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.regexp_extract(c, DECIMAL_TEXT, 1).cast("double"))


def price_label(price) -> Column:
    """Card label of a price text: null -> 'N/A', a decimal zero -> 'Free', else '$' + text."""
    price = _col(price)
    return (
        F.when(price.isNull(), F.lit("N/A"))
        .when(decimal_to_double(price) == 0, F.lit("Free"))
        .otherwise(F.concat(F.lit("$"), price))
    )


def rounded_score(score) -> Column:
    """Scores are compared after rounding to 9 decimals, so float noise never reorders them."""
    return F.round(_col(score), 9)


def match_percent(score) -> Column:
    """100 x the rounded score, truncated and not capped (scores span 0-2)."""
    return (rounded_score(score) * 100).cast("int")


def match_band(percent) -> Column:
    """above 85 'high', below 50 'low', otherwise 'medium'."""
    percent = _col(percent)
    return (
        F.when(percent > 85, F.lit("high"))
        .when(percent < 50, F.lit("low"))
        .otherwise(F.lit("medium"))
    )


def clean_text(text) -> Column:
    """Delete everything but ASCII letters and white space, then lower-case."""
    return F.lower(F.regexp_replace(_col(text), NON_LETTER, ""))


def join_words(arr) -> Column:
    """Non-null elements joined by one space; a null array gives ''."""
    return F.concat_ws(" ", _col(arr))
