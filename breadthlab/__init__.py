"""Market breadth on Spark.

Ingests landed end-of-day exchange files into a long date-by-symbol panel, computes
trailing moving averages of closing price and delivery percentage over the shared
trading calendar, classifies every symbol-date as bullish, bearish or sideways, and
reports how widely a trend is shared, per day and per month.

Every step is a DataFrame-to-DataFrame function built from Spark SQL expressions, so
Catalyst plans the whole job and the work is partitioned and shuffled by Spark.
"""

__version__ = "0.1.0"
