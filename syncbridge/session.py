"""Spark session settings the jobs rely on."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC instants, ANSI errors for bad input, and
# adaptive execution so that shuffle partition counts and skewed joins are
# re-planned from runtime statistics. An object that repeats a member is valid
# JSON; its last value counts.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "syncbridge",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings in :data:`REQUIRED_CONF`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`REQUIRED_CONF` to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Make a session ready for the jobs: :data:`REQUIRED_CONF`, and a checkpoint folder if none is named.

    A session on one machine may do without naming one and gets a temporary
    folder. On a cluster the folder has to be shared, so it is never made up.
    """
    configure(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
        if named or re.match(r"local(\[|$)", sc.master):
            sc.setCheckpointDir(named or tempfile.mkdtemp(prefix="syncbridge-"))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for checkpoints, shared by the cluster."""
    folder = prepare(spark).sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return folder
