"""Session helpers: where jobs keep intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage that every executor can reach.
    Only in local mode, and only when nothing is configured, a private folder
    is created and installed as the checkpoint directory.
    """
    path = spark.conf.get(CHECKPOINT_SETTING, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_SETTING} must name a shared folder on a cluster"
            )
        path = tempfile.mkdtemp(prefix="pluvio-")
        spark.conf.set(CHECKPOINT_SETTING, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/pluvio/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and read it back.

    Unlike a checkpoint the table is columnar and compressed, so it suits
    intermediate results that several later steps read in part.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
