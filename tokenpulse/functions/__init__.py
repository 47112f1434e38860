"""Column expressions shared by the operators. All are built-in Spark functions."""

from tokenpulse.functions.numbers import decimal_text_to_double, is_decimal_text
from tokenpulse.functions.text import CRYPTO_PREFIX, is_crypto_ticker, strip_crypto_prefix
from tokenpulse.functions.time import (
    day_of,
    epoch_ms_to_second,
    midnight,
    month_of,
    parse_published,
)

__all__ = [
    "CRYPTO_PREFIX",
    "day_of",
    "decimal_text_to_double",
    "epoch_ms_to_second",
    "is_crypto_ticker",
    "is_decimal_text",
    "midnight",
    "month_of",
    "parse_published",
    "strip_crypto_prefix",
]
