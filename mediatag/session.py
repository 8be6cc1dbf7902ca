"""Session and work-folder helpers.

Jobs that write intermediate tables, topics or streaming checkpoints put them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so
they survive the loss of any executor. A machine-local folder is only used
when the session runs in local mode and names no checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Shuffle partitions start at this many per core (never below Spark's default
# of 200); adaptive execution then merges them up to the advisory size, so a
# large input never lands in a few oversized partitions.
SHUFFLE_PARTITIONS_PER_CORE = 4
ADVISORY_PARTITION_BYTES = 128 * 1024 * 1024
# Streaming state (the ids a deduplicating stream remembers) lives in RocksDB
# on each executor's disk rather than on the JVM heap, and only the changes of
# each micro-batch are written to the checkpoint.
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Topics and audit tables consist mostly of trace ids, random hex digits that this
# codec halves and Spark's default one leaves as they are.
COMPRESSION = "zstd"


def build_session(app_name: str = "mediatag", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time, and splits skewed join partitions; the session time zone is UTC
    because every date in the audit trail is a UTC calendar date. Unless
    ``shuffle_partitions`` is given or the launch configuration sets it, the
    shuffle partition count follows the cluster's cores.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(ADVISORY_PARTITION_BYTES))
        .config("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config(SHUFFLE_PARTITIONS_KEY, str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if not shuffle_partitions and not spark.sparkContext.getConf().contains(SHUFFLE_PARTITIONS_KEY):
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, str(max(200, SHUFFLE_PARTITIONS_PER_CORE * cores)))
    return spark


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` or ``setCheckpointDir``.

    When it is unset and the session is local (tests, a laptop), a fresh
    temporary folder is named instead and registered as the checkpoint folder.
    On a cluster an unset value is an error: work written to one machine's
    disk would be lost with that machine.
    """
    root = None
    try:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    except Exception:
        root = None
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a shared folder; jobs keep their "
                "checkpoints and intermediate tables there")
        root = tempfile.mkdtemp(prefix="mediatag-")
    try:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a folder, in whichever file system its path names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job under the shared root."""
    path = f"{shared_root(spark)}/mediatag/{name}-{uuid.uuid4().hex[:12]}"
    ensure_dir(spark, path)
    return path
