"""Session helpers: where jobs write their tables and stage their work.

Everything that one step writes for another to read lies in a folder that
all machines share: the setting ``painel.output.dir``, or else the session's
``spark.checkpoint.dir``.  Only a local session without either gets a
temporary folder of its own; on a cluster that is an error, because executors
would each write to their own disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Optional setting naming the folder where jobs write their stores.
OUTPUT_CONF = "painel.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.  Where none is set, a local session
    gets one of its own and any other session fails."""
    found = checkpoint_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all machines share (master: {master})")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="painel-"))
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``painel.output.dir`` if set, else a
    ``painel`` folder in the shared checkpoint folder."""
    return spark.conf.get(OUTPUT_CONF, None) or join(ensure_checkpoint_dir(spark), "painel")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job`` (nothing is created)."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def stage(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh shared folder and read back,
    so that later steps neither repeat its work nor depend on the executors
    that did it."""
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join(root: str, *parts: str) -> str:
    """Join path parts with '/', keeping a URI scheme such as ``file:`` or
    ``s3a:`` of the root intact."""
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])
