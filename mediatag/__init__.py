"""mediatag: a Spark-native video-tagging dataflow.

Request messages are parsed and validated, given trace ids and turned into
typed video records; frame extraction runs with a bounded retry rule; every
forwarded record fans out to two category predictors; and every step leaves an
audit row in date-partitioned Parquet tables that can be queried afterwards.

Every transform is a plain ``DataFrame -> DataFrame`` function built from
Spark column expressions, so the same code runs on batch tables and on
Structured Streaming sources.
"""

__version__ = "0.1.0"
