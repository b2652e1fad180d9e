"""aeris: a Spark-native ELT and analytics library for air-quality monitoring readings.

It loads hourly station readings unchanged into a raw layer, fills gaps with
station means, derives a PM2.5 index and health categories, and builds the
daily, hourly, per-station and overall reports, dashboard feeds, data-quality
checks, time-series analytics, exports and streaming ingest on top of them.
Every operator is a ``DataFrame -> DataFrame`` function of built-in Spark
expressions, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
