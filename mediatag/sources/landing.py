"""The landing folder of request messages.

Messages arrive as JSON-lines files, one message object per line with the
fields ``message_id``, ``sent_at``, ``received_at``, ``receive_count`` and
``body``. The folder is read as a stream with that declared schema; the
stream's checkpoint acknowledges the files already read, so each landed file
is read exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediatag.schemas import CORRUPT_COLUMN, QUEUE_MESSAGES

# Timestamps in landed files keep microseconds and an explicit offset.
LANDING_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Bound on the files one micro-batch takes, so a backlog is worked off in
# batches of predictable size.
MAX_FILES_PER_TRIGGER = 64
# By default a stream passes over files much older than the newest one it has
# read. Moved or copied files keep their times, so no age is too old here.
MAX_FILE_AGE = "36500d"


def ingest_requests(spark: SparkSession, landing: str,
                    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Newly landed request messages, as a stream with the declared schema.

    A line that is not a message object comes with its whole text as ``body``,
    so the intake quarantines it as it stands.
    """
    schema = T.StructType([*QUEUE_MESSAGES.fields, T.StructField(CORRUPT_COLUMN, T.StringType())])
    lines = (spark.readStream.schema(schema)
            .option("maxFileAge", MAX_FILE_AGE)
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
            .option("timestampFormat", LANDING_TIMESTAMP_FORMAT)
            .option("maxFilesPerTrigger", str(max_files_per_trigger))
            .option("mode", "PERMISSIVE")
            .json(landing))
    return lines.withColumn("body", F.coalesce(CORRUPT_COLUMN, "body")).drop(CORRUPT_COLUMN)


def land_messages(messages: DataFrame, landing: str) -> None:
    """Write messages as JSON-lines files in the landing format (one batch)."""
    (messages.select(*QUEUE_MESSAGES.names).write.mode("append")
     .option("timestampFormat", LANDING_TIMESTAMP_FORMAT)
     .option("ignoreNullFields", "false")
     .json(landing))
