"""Numeric column expressions: safe arithmetic, price guards and signal bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as written in payloads and page text: optional sign,
# digits with an optional fraction, optional exponent. Anything else (empty,
# words, NaN, Infinity) is not a number.
NUMBER_PATTERN = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"

# Open range in which a parsed price is believed; outside it the parse is wrong.
PRICE_FLOOR = 100_000.0
PRICE_CEILING = 3_000_000.0


def to_number(text: Column) -> Column:
    """Parse text as a DOUBLE; empty or non-numeric text gives NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def pct_change(current: Column, previous: Column) -> Column:
    """100 * (current / previous - 1); NULL when either is NULL or previous is zero."""
    return F.when(previous != 0, (current / previous - 1.0) * 100.0)


def apply_growth(level: Column, pct: Column) -> Column:
    """level * (1 + pct / 100)."""
    return level * (1.0 + pct / 100.0)


def valid_price(price: Column, low: float = PRICE_FLOOR, high: float = PRICE_CEILING) -> Column:
    """The price when low < price < high, else NULL."""
    return F.when((price > low) & (price < high), price)


def score_band(score: Column) -> Column:
    """'positive' when the score is above zero, else 'negative' (NULL score gives NULL)."""
    return F.when(score.isNull(), F.lit(None).cast("string")).when(score > 0, "positive").otherwise("negative")


def oil_band(oil: Column, high: float = 80.0, low: float = 60.0) -> Column:
    """Housing signal of the oil price: above ``high`` negative, below ``low`` positive."""
    return (F.when(oil.isNull(), F.lit(None).cast("string"))
            .when(oil > high, "negative").when(oil < low, "positive").otherwise("neutral"))


def positive_part(x: Column) -> Column:
    """max(x, 0), NULL stays NULL."""
    return F.when(x.isNotNull(), F.greatest(x, F.lit(0.0)))


def negative_part(x: Column) -> Column:
    """min(x, 0), NULL stays NULL."""
    return F.when(x.isNotNull(), F.least(x, F.lit(0.0)))
