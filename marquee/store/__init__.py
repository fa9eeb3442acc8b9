"""Offline (Parquet) and online (key-value) feature stores."""
