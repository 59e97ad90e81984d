"""urbanlake: Spark-native ingestion and analytics for city telemetry landing data.

The library turns raw weather, pollution and sensor CSV feeds into date-partitioned
Parquet, archives and relays landed objects with the copy work spread over executors,
keeps a file registry from object-created notifications, validates JSON order requests,
and loads daily visitor estimates.  Every operator is a function from DataFrame to
DataFrame (or a job built from them) so the same logic serves batch and Structured
Streaming.
"""

__version__ = "0.1.0"
