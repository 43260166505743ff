"""Where jobs keep their durable working files, and the knobs they read.

Streaming checkpoints, written join results and reject outputs must live on
storage that every executor and a restarted driver can reach.  The cluster
names that place in ``spark.checkpoint.dir``; jobs read it from the session.
Only a local-mode session without the setting (a laptop or a unit test)
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings read by the skew-aware joins (see operators/skew.py).
HOT_KEY_ROWS_CONF = "joinery.skew.hotKeyRows"
HOT_KEY_PAIRS_CONF = "joinery.skew.hotKeyPairs"
SMALL_SIDE_ROWS_CONF = "joinery.broadcast.maxRows"
SMALL_SIDE_BYTES_CONF = "joinery.broadcast.maxBytes"
# The most files that a stream over a table reads in one batch.
STREAM_FILES_CONF = "joinery.stream.maxFiles"
# Names a run, so that it can be stopped and continued.
RUN_NAME_CONF = "joinery.run.name"

DEFAULT_HOT_KEY_ROWS = 1_000_000
DEFAULT_HOT_KEY_PAIRS = 100_000_000
DEFAULT_SMALL_SIDE_ROWS = 100_000
DEFAULT_SMALL_SIDE_BYTES = 64 * 1024 * 1024


def conf_int(spark: SparkSession, name: str, default: int) -> int:
    value = spark.conf.get(name, None)
    return int(value) if value not in (None, "") else default


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable job output, from ``spark.checkpoint.dir``.

    A local-mode session that lacks the setting gets a fresh temporary folder,
    which is also installed as its checkpoint directory.  On a cluster the
    setting is required: a machine-local folder would not survive the loss
    of the executor or driver that wrote it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="joinery-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder path, unique to this run, under the shared work root."""
    return f"{work_root(spark)}/joinery/{job}/run-{uuid.uuid4().hex[:12]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """The folder of the run that ``joinery.run.name`` names, or a new one without that setting.

    A job stopped part-way and started again under the same name goes on in its
    folder.  A name stands for one run over the same tables."""
    name = spark.conf.get(RUN_NAME_CONF, None)
    return f"{work_root(spark)}/joinery/{job}/named-{name}" if name else new_run_folder(spark, job)


def folder_exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def publish(spark: SparkSession, staged: str, folder: str) -> None:
    """Give a completely written folder its final name, so that no partial one ever bears it."""
    old, new = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (staged, folder))
    if not old.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).rename(old, new):
        raise OSError(f"could not rename {staged} to {folder}")


def write_once(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as ``folder`` unless an earlier start of the run did, and read them from there."""
    spark = rows.sparkSession
    if not folder_exists(spark, folder):
        staged = f"{folder}-{uuid.uuid4().hex[:8]}.part"
        rows.write.parquet(staged)
        publish(spark, staged, folder)
    return spark.read.schema(rows.schema).parquet(folder)


def table_path(base_dir: str, name: str) -> str:
    """Path of a named parquet table inside a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")
