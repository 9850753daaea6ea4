"""pulseboard: product metrics, cohort retention and metric alerting on Spark.

The package turns raw feed and messenger action tables (and pre-aggregated
metric feeds) into daily reports, 15-minute alert series, three-sigma alert
checks, backtests and persisted report/outbox tables. Every operator takes
and returns Spark DataFrames; nothing is collected to the driver.
"""

__version__ = "0.1.0"
