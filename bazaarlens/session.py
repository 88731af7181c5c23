"""Where jobs keep what they write.

Jobs that must store a table (the wide table, a quarantine table, streaming
targets and their checkpoints) write below the session's shared checkpoint
folder, ``spark.checkpoint.dir``. A session without that setting uses a folder in
its warehouse (``spark.sql.warehouse.dir``), which every executor reaches too. The
rule is the same for local sessions and clusters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to one in the warehouse if missing."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir")
                            or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/bazaarlens/{job}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    Used where a plan would otherwise recompute an expensive subtree several
    times; the written table also cuts the lineage, so a lost executor does not
    replay the joins behind it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
