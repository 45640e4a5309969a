"""Session helpers: a local session for tests and benchmarks, and the
shared work folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "labelaudit") -> SparkSession:
    """A single-machine session with the settings the jobs are tuned for.

    On a cluster, build the session from the cluster's own configuration
    instead; the jobs only rely on AQE being on and on a shared
    ``spark.checkpoint.dir``.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.host", "127.0.0.1")
        .config("spark.driver.bindAddress", "127.0.0.1")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder, shared by every executor, where jobs write tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder
    already set on the SparkContext).  Only a local session without one
    gets a fresh temporary folder, so that tests can run.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base is None:
        conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
        if conf_dir:
            sc.setCheckpointDir(conf_dir)
        elif _is_local(spark):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="labelaudit-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder "
                "to write their tables to")
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/labelaudit/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder, so that every use
    reads the same rows and a lost executor costs no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a table of one run of ``job`` and read back.  Unlike a
    checkpoint, the planner knows its size, and columns that are not used are not read."""
    path = new_run_dir(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
