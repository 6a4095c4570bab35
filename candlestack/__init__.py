"""Spark jobs for hourly market candles.

The package takes candles from recorded exchange responses, lands them as
JSON snapshot documents, flattens them into a tidy 14-column table, and
merges tidy batches into a star schema (coin, currency, interval and time
dimensions around a candle fact).  Every step is a DataFrame plan, so the
same code runs on a laptop and on a large cluster.
"""

__all__ = ["session", "schemas"]
