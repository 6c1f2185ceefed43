"""Where jobs keep intermediate tables, taken from the running session.

Iterative plans (graph walks, PageRank) and multi-step jobs cut their lineage
by writing to the shared folder named by ``spark.checkpoint.dir``, so that a
lost executor never forces a recomputation from the first step. The folder is
read from the session; the library never picks a machine-local folder itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    On a cluster it must be set (``spark.checkpoint.dir``); the call raises
    otherwise. A ``local[...]`` session, whose executors all run on this one
    machine, gets a fresh temporary folder when none is set.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="postpulse-checkpoint-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set: give the session a shared folder "
            "(for example on the cluster's distributed file system) for intermediate tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/postpulse/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder and continue from there.

    A reliable ``checkpoint()`` survives executor loss, unlike a local one.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this job wrote, on whichever file system holds it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


class Workspace:
    """The intermediate tables of one job, as Parquet under the checkpoint folder.

    ``store`` writes a table once and returns the written copy, which survives
    the loss of any executor and cuts the lineage. ``drop`` deletes copies that
    nothing reads any more. What a lazily returned result still reads stays.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._root = scratch_path(spark, name)
        self._paths: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self._root}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        copy = self._spark.read.schema(df.schema).parquet(path)
        self._paths.append((copy, path))
        return copy

    def drop(self, *copies: DataFrame) -> None:
        for copy in copies:
            for entry in [e for e in self._paths if e[0] is copy]:
                self._paths.remove(entry)
                delete_folder(self._spark, entry[1])
