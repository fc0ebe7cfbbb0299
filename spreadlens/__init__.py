"""spreadlens: cross-exchange crypto price analytics on Spark.

Raw ticker responses and topic records from four exchanges are normalised into one
USDT-priced tick table, deduplicated, and turned into indicators: the Korean premium per
3-minute window, fee-adjusted values of foreign-to-Korean transfer routes, dashboard panels
and threshold alerts. Every operator is a DataFrame-to-DataFrame function, so the same code
runs in batch over stored tables and, where Spark allows, on Structured Streaming input.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
