"""Named jobs over a data directory: each takes (spark, data_dir) and returns a DataFrame.

A data directory holds the input tables as `<name>.parquet` (ratings, movies, tags,
feature_kv, lookup_requests, csv_lines). These are the entry points a scheduler or a
notebook calls; the operators they compose live in `marquee.operators`.
"""
