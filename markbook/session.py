"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.markbook.outputDir"


def build_session(app_name: str = "markbook", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and shuffle sizes from runtime sizes and
    splits skewed join partitions (the shared walk-in student account holds a
    large share of all attendance rows). Streams keep their state, which grows
    with the ids they have seen, on disk. The UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is
    used, since the local machine is then the whole cluster. On a cluster an
    unset folder is an error: executors must share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="markbook-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def output_dir(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.markbook.outputDir``, else a folder
    beside the checkpoints."""
    try:
        configured = spark.conf.get(OUTPUT_DIR_CONF)
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/markbook-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, so a job never overwrites other output."""
    return f"{output_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
