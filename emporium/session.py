"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A local session tuned for small runs: adaptive execution on, UI off, UTC."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("emporium")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def scale_settings(input_bytes: int, executor_cores: int, executors: int) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of raw feeds.

    The initial shuffle partition count aims at about 256 MiB per partition of
    the largest shuffle (the order-line consolidation moves roughly a third of
    the input after column pruning), and never below two tasks per core.
    Adaptive execution then coalesces small partitions and splits skewed
    ones; scan splits stay at 256 MiB so a task's input fits in its memory.
    Checkpoints written for surrogate keys are removed once their frames are
    no longer referenced.
    """
    target = 256 * 1024 * 1024
    largest_shuffle = input_bytes // 3
    partitions = max(2 * executor_cores * executors, largest_shuffle // target)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder ``checkpoint()`` writes to.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    is used as it is.  Only a local session without the setting gets a fresh
    folder of its own, since its executors share the driver's disk.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a Spark Connect client has no SparkContext; the server owns the setting
        return spark.conf.get("spark.checkpoint.dir", "")
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="emporium-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder on shared storage that all executors reach"
    )


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of catalog tables, from ``spark.sql.warehouse.dir``."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
