"""Cutting lineage with checkpoints and intermediate tables on the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def checkpoint(df: DataFrame, eager: bool = True) -> DataFrame:
    """``df.checkpoint`` into the folder named by the session's ``spark.checkpoint.dir``.

    The context reads that setting when it starts; a session that set it later
    is honoured here by passing it to the context.  The data is written to
    shared storage, so it survives the loss of any executor.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir must name a folder on shared storage")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=eager)


def stored(df: DataFrame, **options: str) -> DataFrame:
    """Writes ``df`` as Parquet below ``spark.checkpoint.dir``, with the writer's ``options``, and reads it back.

    Unlike a checkpoint, the table keeps its columns apart, so later steps read
    only those they use.  Each call writes to a new folder.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder on shared storage")
    path = f"{root.rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
