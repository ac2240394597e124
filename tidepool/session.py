"""Session helpers: a configured local session and a shared scratch location.

Jobs that must cut lineage or keep streaming checkpoints write under the
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the settings every job here assumes (UTC, adaptive execution)."""
    builder = SparkSession.builder.master(master).appName("tidepool")
    for k, v in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Spark settings sized for a run over ``input_bytes`` of Parquet on ``total_cores`` cores.

    * Scan splits of ``target_partition_bytes`` (256 MB by default), so a task
      reads one split and decoded rows fit in its share of executor memory.
    * Initial shuffle partitions: the input divided into target-sized pieces,
      at least three waves of tasks over all cores.  Adaptive execution then
      coalesces small partitions to the advisory size and splits skewed ones
      (a partition five times the median and over 1 GB), so a key holding a
      third of the rows is spread over several join tasks.
    * Spark broadcasts join sides of up to 64 MB by itself.
    """
    pieces = max(1, input_bytes // target_partition_bytes)
    partitions = max(3 * total_cores, int(pieces))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1 << 30),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.session.timeZone": "UTC",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be configured (``spark.checkpoint.dir``); a local
    session without one gets a fresh temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    # spark.checkpoint.dir cannot change in a running session; the context's
    # checkpoint folder can, and later calls find it through getCheckpointDir.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidepool-ckpt-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


# Scratch folders made by this thread, oldest first (see ``scratch_scope``).
_made = threading.local()


def _made_here() -> list[str]:
    if not hasattr(_made, "paths"):
        _made.paths = []
    return _made.paths


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/tidepool/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    _made_here().append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession):
    """Remove, on leaving the block, the scratch folders made inside it.

    Jobs that cut lineage (written copies, closure rounds) or run streams
    keep files under the checkpoint root, and the DataFrames they return read
    those files; consume the results (write or collect them) inside the block.
    Only folders that ``scratch_dir`` made in this thread during the block
    are removed, through the Hadoop file system of each path, so shared
    storage is cleaned as well as local folders.
    """
    made = _made_here()
    start = len(made)
    try:
        yield
    finally:
        mine = made[start:]
        del made[start:]
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in reversed(mine):
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)


def table_path(base_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str):
    return spark.read.parquet(table_path(base_dir, name))


def written_copy(df, job: str):
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    Cuts the lineage of iterative jobs; the files live in the shared folder the
    cluster names, so a lost executor does not lose them.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    Streams read folders; when ``path`` is a single landed file it is given as
    a glob matching exactly that file (the last character as a one-letter
    class), so the stream treats its parent as the folder.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
