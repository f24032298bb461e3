"""Cut lineage by writing a DataFrame once as Parquet into the cluster's shared checkpoint folder.

Unlike ``DataFrame.checkpoint``, which computes the plan once to count and again to write, this
computes it once; the columnar copy also lets later reads prune columns. The copy is on shared
storage, so losing an executor never forces recomputation from the sources.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which the driver and all executors share.

    Where none is set, a session inside a single process gets a temporary one; a cluster must set
    ``spark.checkpoint.dir``.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame, label: str = "work") -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and return it read back."""
    path = f"{shared_folder(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
