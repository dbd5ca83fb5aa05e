"""Session settings and the shared work folder.

Jobs that write intermediate or published data put it below the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors and survives the loss of any one of them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def builder(master: str | None = None, app_name: str = "feedsmith") -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the folder must be configured (``spark.checkpoint.dir``).  A
    local-mode session without one gets a fresh folder of its own, since there
    the local disk is the whole cluster.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedsmith-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of ``name``."""
    return f"{checkpoint_root(spark)}/feedsmith/{name}-{uuid.uuid4().hex[:12]}"


def _store(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    fs, hadoop_path = _store(spark, path)
    return fs.exists(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that match a pattern with ``*``."""
    fs, hadoop_path = _store(spark, pattern)
    return [str(found.getPath()) for found in fs.globStatus(hadoop_path) or ()]


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``."""
    fs, hadoop_path = _store(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared work folder and read back.

    It cuts the lineage: later steps reread the files and survive lost
    executors, and rows computed from random or range-cut input stay fixed.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
