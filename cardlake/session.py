"""Session helpers: a tuned local session and shared working folders.

Working folders (staged tables, streaming checkpoints, warehouse versions)
live under the folder the cluster names in ``spark.checkpoint.dir``, which is
shared by all executors.  The setting is read from the session; only local
sessions built here fill it in when it is unset.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "cardlake.warehouse.dir"
PARTITIONS_CONF = "cardlake.read.partitions"

# Streaming state lies in RocksDB on the executors' disks, with one bound on its memory per
# executor.  Spark's own default holds every key of the state in the executors' heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows takes one more lookup for each change.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings every job in the package assumes: UTC dates, adaptive execution
# (runtime broadcast choice, skew splitting, partition coalescing).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    **STATE_DEFAULTS,
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cardlake") -> SparkSession:
    """A local session with the package defaults, for tests and single-node runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; only a local session may have one created.

    On a cluster a folder of this machine would be out of the executors' reach,
    so a session without the setting is an error there.
    """
    local_only = spark.sparkContext.master.split("[")[0] == "local"
    current = checkpoint_root(spark, required=not local_only)
    if current:
        return current
    local = tempfile.mkdtemp(prefix="cardlake-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder for checkpoints and staged tables, as the session names it."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and required:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return value or None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run of ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/cardlake/{name}-{uuid.uuid4().hex[:12]}"


def warehouse_root(spark: SparkSession, name: str = "warehouse") -> str:
    """Where the tables called ``name`` are written: a folder of their own under
    ``cardlake.warehouse.dir``, or a fresh shared folder where that is unset."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return f"{configured.rstrip('/')}/{name}"
    return work_dir(spark, name)


def read_partitions(spark: SparkSession) -> int | None:
    """How many tasks price inputs are dealt to after the read (``cardlake.read.partitions``, unset: as planned)."""
    value = spark.conf.get(PARTITIONS_CONF, None)
    return int(value) if value else None


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk, in any session; settings that the session names itself hold.

    A stream takes its settings over when it starts, and one that restarts keeps
    the kind of state it began with.
    """
    unset = [key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset:
        spark.conf.set(key, STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset:
            spark.conf.unset(key)


def cut_lineage(df):
    """Materialize ``df`` once into the shared checkpoint folder and return the checkpointed frame.

    The frame is persisted while the checkpoint is written, so its plan runs
    once rather than once for the job and again for the checkpoint file; the
    checkpointed frame keeps the plan's partitioning, so later joins on the
    same key need no new shuffle.  Executors lost later re-read the files.
    """
    from pyspark import StorageLevel

    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
