"""Structured Streaming versions of the feature and activity jobs.

Every stream keeps its progress and aggregation state in a checkpoint folder and writes
each micro-batch to its own `batch_id=<n>` partition of a changelog table. A batch that
is replayed after a stop writes a newer attempt of its partition, which readers prefer,
so restarts neither lose nor double rows; readers take the latest row per key.
"""
