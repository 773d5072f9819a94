"""aerograph: air-quality and city ingestion on Apache Spark.

Station readings and a world-cities list arrive as JSON messages on two topics
(or as landed files).  The library parses and flattens them, keeps
de-duplicated node tables (station info, measurements, cities), links them
into a graph stored as DataFrames, resolves coordinates to cities and writes
the results to files or topics.  Every step is a ``DataFrame -> DataFrame``
function, so the same code serves batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
