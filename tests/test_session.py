"""Session helpers: settings sized for a cluster run, and the checkpoint folder."""

from __future__ import annotations

from emporium.session import checkpoint_dir, scale_settings


def test_scale_settings_size_partitions_by_input():
    tb = 1024**4
    big = scale_settings(100 * tb, executor_cores=4, executors=1000)
    small = scale_settings(10 * 1024**3, executor_cores=4, executors=10)
    assert int(big["spark.sql.shuffle.partitions"]) == (100 * tb // 3) // (256 * 1024**2)
    assert int(small["spark.sql.shuffle.partitions"]) == 2 * 4 * 10
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(big["spark.sql.files.maxPartitionBytes"]) == 256 * 1024**2


def test_checkpoint_folder_is_set(spark):
    assert checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir()
