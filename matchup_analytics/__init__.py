"""Spark-native analytics for head-to-head game data.

The package turns fetched schedule and box-score pages into typed game tables,
derives per-game efficiency measures and trailing team history, fits and
cross-validates a ridge model of the score margin, and scores tables of
matchups.  Every stage is a DataFrame-to-DataFrame function; the ``plans``
modules compose them into whole jobs that read a folder of Parquet tables.
"""

__all__ = ["config"]
