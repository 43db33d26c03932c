"""Spark session defaults for the jobs and a checkpoint-folder helper."""

from __future__ import annotations


from pyspark.sql import SparkSession

# Settings every job relies on: UTC business time, adaptive execution (runtime
# broadcast of small sides, skew-join splitting, partition coalescing).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "relaycast",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job defaults applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write lineage cuts, stream checkpoints and staged tables below it. The
    setting must point at storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ship_library(spark: SparkSession) -> None:
    """Make this package's code usable inside Python workers.

    Python that runs inside tasks (stream processors, batch functions) is pickled on
    the driver. Registering the package for pickling by value sends the code itself
    with each task, so executors need no copy of the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
