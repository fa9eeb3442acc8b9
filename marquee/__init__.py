"""marquee: feature engineering, profiling and a feature store for user-item rating data on Spark.

The library turns a rating log, a movie catalogue and free-text tags into per-user and
per-movie feature tables, profiles the raw data, checks the feature tables, and serves the
features through an offline (Parquet) and an online (key-value) store. Every job is a
DataFrame plan: functions take DataFrames (or a data directory and a SparkSession) and
return DataFrames, so Catalyst and AQE choose the physical plan.
"""

__version__ = "0.1.0"
