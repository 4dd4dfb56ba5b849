"""Price parsing and exact decimal rounding.

Vendors send prices as JSON numbers or as currency text such as ``"R7.45"``
or ``"R1,021.00"``. Everything here is a built-in Column expression, so it
stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricefeed.functions.json_fields import WHITESPACE_CLASS

# Characters removed from price text wherever they stand: the rand sign
# (capital R only) and the thousands separator.
CURRENCY_CHARS = "R,"

# A plain decimal numeral: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
NUMERAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Exact price amounts before any column limit.
PRICE_TYPE = "decimal(20,2)"
BEYOND_PRICES = "999999999999999999.99"
# Money as stored in silver and the marts.
MONEY_TYPE = "decimal(10,2)"
# Money columns hold amounts strictly below this in absolute value.
MONEY_LIMIT = 10 ** 8


def clean_price_text(text: Column, currency_chars: str = CURRENCY_CHARS) -> Column:
    """Drop currency characters, then trim Unicode whitespace at both ends."""
    stripped = F.translate(text, currency_chars, "")
    edges = r"(?U)^" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+$"
    return F.regexp_replace(stripped, edges, "")


def price_from_text(text: Column, currency_chars: str = CURRENCY_CHARS) -> Column:
    """Exact amount of price text, rounded half away from zero to cents, or null."""
    cleaned = clean_price_text(text, currency_chars)
    return F.when(cleaned.rlike(NUMERAL_PATTERN), cleaned.try_cast(PRICE_TYPE))


def normalize_price(value: Column, label: Column, currency_chars: str = CURRENCY_CHARS) -> Column:
    """Price of one JSON value (a variant) given its type label.

    Numbers give their value and ``true``/``false`` give 1 and 0; text is
    cleaned and must then be a plain numeral; null, arrays, objects and
    anything unparseable give null. Rounded half away from zero to 2 places.
    Amounts beyond ``decimal(20,2)`` give null.
    """
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(label.isin("int", "float", "bool"), value.try_cast(PRICE_TYPE))
        .when(label == "str", price_from_text(as_text, currency_chars))
    )


def is_numeral(value: Column, label: Column, currency_chars: str = CURRENCY_CHARS) -> Column:
    """True for numbers and for text that is a plain numeral once cleaned, however large."""
    text = clean_price_text(F.try_variant_get(value, "$", "string"), currency_chars)
    return label.isin("int", "float") | ((label == "str") & text.rlike(NUMERAL_PATTERN))


def to_money(amount: Column) -> Column:
    """Amount as money, ``decimal(10,2)``; null when it does not fit."""
    return amount.try_cast(MONEY_TYPE)


def exceeds_money(amount: Column) -> Column:
    """True when an amount is too large in absolute value for a money column."""
    return F.abs(amount) >= F.lit(MONEY_LIMIT)


def rounded_ratio(numerator: Column, denominator: Column, places: int, result_type: str) -> Column:
    """``numerator / denominator`` rounded once, half away from zero, to ``places``.

    Both inputs are integral (a sum in cents and a count, or two counts).
    Only integer division is used, so no intermediate rounding can creep in:
    ``sign(a) * ((2 * |a| * 10^p + b) div (2 * b)) / 10^p``.
    Null when the denominator is 0 or null.
    """
    num = numerator.cast("decimal(38,0)") * F.lit(10 ** places).cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    quotient = F.call_function("div", F.abs(num) * two + den, den * two)
    units = F.signum(num).cast("bigint") * quotient
    return F.when(den != 0, (units.cast("decimal(38,0)") / F.lit(10 ** places)).cast(result_type))


def cents(amount: Column) -> Column:
    """A money amount as an integral number of cents."""
    return (amount * F.lit(100)).cast("decimal(38,0)")
