"""Session settings and the shared working folder.

The operators assume timestamps are UTC instants.  ``build_session`` pins
the session time zone to UTC and turns on adaptive query execution, so
joins against small per-symbol tables become broadcast joins only after the
small side has been measured at run time, and skewed partitions (a hot
symbol) are split.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tickwise job relies on.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Remove the files of a checkpointed DataFrame once nothing refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# For long-running streams over many symbols: keep window state in RocksDB,
# off the JVM heap, instead of the default in-memory state store.  Set before
# a stream's first run; a checkpoint keeps the provider it was started with.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tickwise",
                  conf: dict[str, str] | None = None, streaming: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings the operators expect.

    ``streaming`` adds the state-store settings for long-running streams.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **(STREAMING_CONF if streaming else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, written tables and lineage cuts go below it.  On a
    local session that has none, a fresh private folder is made and set, so
    tests and single-machine runs work; a cluster session without the setting
    is an error, because a machine-local folder would be lost with its host.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tickwise-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def reliable_checkpoint(frame):
    """Materialise ``frame`` in the shared checkpoint folder and cut its lineage.

    Later plans read the written files instead of recomputing, and the files
    outlive any executor, unlike a cached or locally checkpointed copy.
    """
    spark = frame.sparkSession
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return frame.checkpoint(eager=True)


def stored(frame, name: str):
    """Write ``frame`` to a new folder below the shared one and read it back.

    Spark then knows the table's size when it plans a join, so it can broadcast
    a small table and leave the large side where it lies.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tickwise/{job}/{uuid.uuid4().hex}"
