"""Playback analytics on Spark.

Batch and streaming jobs for video-playback clickstream events: read raw JSON, CSV,
Parquet and stream records, clean and enrich them, check their quality, store them as
date-partitioned Parquet tables, and answer counting questions with DataFrame plans.
"""

__version__ = "0.1.0"
