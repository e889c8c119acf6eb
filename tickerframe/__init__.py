"""tickerframe: market time-series analytics as Spark DataFrame jobs.

Landed price, news, social and macro data are normalised into long tables keyed by
``(symbol, date)``; indicators, text features, samples, per-symbol models, forecasts
and ranked reports are all DataFrame-to-DataFrame functions that handle every symbol
at once.
"""

__version__ = "0.1.0"
