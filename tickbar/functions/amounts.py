"""Prices and quantities travel as text; these columns read them as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. No surrounding white space, thousands separators or
# words; the literal NaN is handled separately.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decimal_text_to_double(text: str | Column) -> Column:
    """Read decimal text as a double; anything else becomes NULL, ``NaN`` stays NaN.

    ``abc``, ``N/A``, ``1,204.5``, empty text and numbers with white space around give
    NULL instead of failing the job, whatever the session's ANSI setting.
    """
    text = F.col(text) if isinstance(text, str) else text
    return (
        F.when(text == F.lit("NaN"), F.lit(float("nan")))
        .when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def cast_amounts(trades, price_col: str = "price_raw", quantity_col: str = "quantity_raw"):
    """Add ``price`` and ``quantity`` doubles parsed from the raw text columns."""
    return trades.withColumn("price", decimal_text_to_double(price_col)).withColumn(
        "quantity", decimal_text_to_double(quantity_col)
    )
