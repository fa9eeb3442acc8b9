"""DataFrame-to-DataFrame operators: features, profiles, data quality, tags, analytics."""
