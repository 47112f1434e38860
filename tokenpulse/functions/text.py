"""Ticker text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix the news provider puts in front of crypto tickers, e.g. CRYPTO:BTC.
CRYPTO_PREFIX = "CRYPTO:"


def is_crypto_ticker(ticker: Column, prefix: str = CRYPTO_PREFIX) -> Column:
    """Case-sensitive prefix test; NULL for a NULL ticker."""
    return ticker.startswith(prefix)


def strip_crypto_prefix(ticker: Column, prefix: str = CRYPTO_PREFIX) -> Column:
    """Remove every occurrence of the prefix, not only the leading one."""
    return F.replace(ticker, F.lit(prefix), F.lit(""))
