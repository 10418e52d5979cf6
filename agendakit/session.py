"""Session helpers: the shared folder for job outputs and lineage cuts.

Jobs write their tables, models and stream checkpoints under the folder the cluster
names in ``spark.checkpoint.dir``, which every executor can reach.  The setting is
read from the session; it is only filled in by :func:`local_session` (tests and
single-machine runs) when it is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the cluster's shared checkpoint folder.

    A cluster names the folder in ``spark.checkpoint.dir``.  A session that names
    none is a single-machine run; it gets a fresh folder of its own, set once.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="agendakit-")
        spark.conf.set(CHECKPOINT_CONF, base)
    return os.path.join(base, *parts)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return shared_dir(spark, "agendakit", job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Used between the heavy stages of a job so that a lost executor recomputes from
    the checkpoint rather than from the raw scans.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark, "agendakit", "rdd-checkpoints"))
    return df.checkpoint(eager=True)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "agendakit") -> SparkSession:
    """A local session for tests and single-machine runs, with AQE on and no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    if not spark.conf.get(CHECKPOINT_CONF, None):
        spark.conf.set(CHECKPOINT_CONF, tempfile.mkdtemp(prefix="agendakit-"))
    spark.sparkContext.setLogLevel("ERROR")
    return spark
