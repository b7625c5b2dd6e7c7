"""The shared folder jobs write intermediate and published data to.

On a cluster this is the folder named by ``spark.checkpoint.dir``: every
executor and the driver can reach it, so a written table or a checkpoint
survives the loss of any one machine.  Only a local-mode session without that
setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if needed.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context).  When neither is set and the session runs in local mode, a new
    private folder is created and used.  On a cluster an unset folder is an
    error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # The context appends a per-application folder; use its parent so that
        # the warehouse outlives the application.
        return current.rstrip("/").rsplit("/", 1)[0]
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all "
            "executors (for example on HDFS or an object store)"
        )
    folder = tempfile.mkdtemp(prefix="starhouse-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run's intermediate
    data."""
    return f"{shared_dir(spark)}/starhouse-scratch/{purpose}-{uuid.uuid4().hex}"


def move_to_new(spark: SparkSession, folder: str, target: str) -> bool:
    """Move ``folder``, which holds files, to ``target`` unless that exists; tells
    whether it did.  Of several jobs that move to one target, exactly one succeeds:
    the file system renames the whole folder in one step.  An object store without
    such a rename needs a file system layer that has it."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs = jvm.org.apache.hadoop.fs
    source, goal = fs.Path(folder), fs.Path(target)
    files = source.getFileSystem(conf)
    own = [status.getPath().getName() for status in files.listStatus(source)]
    files.mkdirs(goal.getParent())
    options = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)
    try:
        fs.FileContext.getFileContext(files.getUri(), conf).rename(source, goal, options)
    except Py4JJavaError as failed:
        if not files.exists(goal):
            raise failed
    # a local file system may put a folder that comes late inside the first one
    return all(files.exists(fs.Path(goal, name)) for name in own)


def delete_own(spark: SparkSession, folders: Iterable[str]) -> None:
    """Delete folders that the calling job wrote itself and that nobody reads yet."""
    for folder in folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
