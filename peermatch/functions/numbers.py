"""Parsing and formatting of scores and similarities."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Casting to double also accepts 'NaN', '7d', hexadecimal and tabs. Rejecting the
# characters those forms require restricts the cast to plain decimal strings.
_NON_NUMERIC_PATTERN = r"[^0-9eE.+\- ]"
_PERCENT_PATTERN = r"\A[0-9]+(\.[0-9]+)?%\z"
RANK_DECIMALS = 9
# A sum of squares of values below 2 ** 480 will not overflow a double.
MAX_SAFE_EXPONENT = 480


def parse_score(text: Column) -> Column:
    """Parse a finite decimal string with optional sign, exponent and surrounding spaces; null if invalid."""
    number = text.try_cast("double")
    return F.when(
        (F.abs(number) < math.inf) & ~text.rlike(_NON_NUMERIC_PATTERN), number
    )


def cast_scores(raw_scores: Column, concatenated: Column | None = None) -> Column:
    """Cast an array of score strings to doubles. Validate the result with `all_finite`.

    Callers with a faster way to concatenate the strings can pass the result as `concatenated`.
    """
    concatenated = (
        F.array_join(raw_scores, "") if concatenated is None else concatenated
    )
    return F.when(
        ~concatenated.rlike(_NON_NUMERIC_PATTERN), raw_scores.try_cast("array<double>")
    )


def all_finite(scores: Column | str) -> Column:
    """Given the output of `cast_scores`, return whether `parse_score` would accept every input string."""
    # An element that failed to cast is null, so arrays_overlap returns null instead of false.
    return F.arrays_overlap(
        scores, F.expr("array(double('inf'), double('-inf'))")
    ).eqNullSafe(False)


def format_percent(similarity: Column) -> Column:
    """Format a similarity for storage, such as ``93.25%``, with enough precision to round-trip."""
    return F.concat(similarity.cast("string"), F.lit("%"))


def parse_percent(text: Column) -> Column:
    """Parse the number from a string of exactly the form ``93%`` or ``93.25%``; null otherwise."""
    return F.when(
        text.rlike(_PERCENT_PATTERN), F.substring_index(text, "%", 1).try_cast("double")
    )


def round_for_ranking(column_name: str) -> Column:
    """Round a double column to `RANK_DECIMALS` so that floating-point noise does not break ties.

    This matches NumPy's rounding, so Python tasks and Spark agree, and avoids `F.round`'s BigDecimal overhead.
    """
    return F.rint(F.col(column_name) * 10.0**RANK_DECIMALS) / 10.0**RANK_DECIMALS


def overflow_safe_divisor(max_value: Column) -> Column:
    """Return a power-of-two divisor (usually 1) that keeps sums of squares finite for values up to `max_value`."""
    return F.pow(
        F.lit(2.0), F.greatest(F.ceil(F.log2(max_value)) - MAX_SAFE_EXPONENT, F.lit(0))
    )
