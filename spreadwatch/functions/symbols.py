"""Base asset of an exchange symbol, the key of cross-exchange comparison.

The quote currency is ignored on purpose: USDT counts as USD, ``BTC-EUR`` and
``BTC-USD`` share the base ``BTC``, and ``BTCUSDC`` stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKER_EXCHANGE = "binance"
CANDLE_EXCHANGE = "coinbase"
# Suffix a ticker symbol loses to become its base asset (case-sensitive, once).
TICKER_QUOTE_SUFFIX = "USDT"


def base_symbol(exchange: Column, symbol: Column) -> Column:
    """Ticker symbols drop one trailing ``USDT``; candle products keep the text
    before the first ``-`` (all of it when there is none); other exchanges
    give NULL."""
    cut = F.length(symbol) - F.lit(len(TICKER_QUOTE_SUFFIX))
    ticker_base = F.when(symbol.endswith(TICKER_QUOTE_SUFFIX), symbol.substr(F.lit(1), cut)).otherwise(symbol)
    candle_base = F.split_part(symbol, F.lit("-"), F.lit(1))
    return F.when(exchange == F.lit(TICKER_EXCHANGE), ticker_base).when(
        exchange == F.lit(CANDLE_EXCHANGE), candle_base
    )
