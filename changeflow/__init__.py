"""changeflow: change-data-capture and log ingestion on Spark.

The library turns a captured multi-table change topic into keyed dimension
tables, an audit log and source mirrors, routes changes by a rule table that is
itself a change feed, and ships application logs and topic messages into
tables.  Every operator is a ``DataFrame -> DataFrame`` function built from
native Spark expressions, so the same code serves batch replays and
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
