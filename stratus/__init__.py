"""Daily weather-station analytics on Spark.

Decodes fixed-width monthly station lines into daily observations, builds a
per-station calendar-day baseline, scores and classifies temperature anomalies
and derives decade, station, yearly and report tables from them. Every stage is
a ``DataFrame -> DataFrame`` operator; jobs in :mod:`stratus.plans` compose them
over a folder of input tables.
"""

__version__ = "0.1.0"
