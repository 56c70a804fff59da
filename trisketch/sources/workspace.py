"""Where jobs keep checkpoints and written tables.

Jobs that write (stream checkpoints, loaded tables, exports) put their files in
a fresh folder under the session's checkpoint folder -- the shared folder that
every executor and the driver can reach -- or under a path the caller passes.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A folder set with ``SparkContext.setCheckpointDir`` comes first, then the
    setting ``spark.checkpoint.dir``. Without either there is no folder known to
    be shared by all executors, so the job stops with an error.
    """
    context = spark.sparkContext
    base = context.getCheckpointDir()
    if base:
        return base
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("this job stores intermediate tables: set spark.checkpoint.dir, "
                         "or call SparkContext.setCheckpointDir, with a folder that all executors share")
    context.setCheckpointDir(base)
    return base


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")


def store_columns(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as compressed columns: several times smaller, for tables of edges or triangles."""
    path = fresh_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and continue from the stored copy.

    Used where a job reads the same derived table several times (parsed edge
    lines, a cleaned graph): the derivation runs once, later plans start from
    reliable storage, and a lost executor does not replay the derivation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
