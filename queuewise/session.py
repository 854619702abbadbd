"""Session-level helpers: where durable intermediate tables go, and how to cut lineage.

Intermediate results that feed several branches are written through
`DataFrame.checkpoint()`, which stores them in the cluster's shared checkpoint
folder (`spark.checkpoint.dir`). That survives lost executors and keeps plans
short. When no checkpoint folder is configured the frame is persisted instead.
"""

from __future__ import annotations

import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Spark reads a table in about one part for each core, so a few parts more than cores double the time. Groups of files, each read
# in as many parts, keep the parts small.
FILE_GROUPS = 4


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, if one is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame, durable: bool = True) -> DataFrame:
    """Compute `df` once for frames read by several branches.

    Durable results (splits, vocabularies, models) are checkpointed into the
    shared folder, which cuts their lineage and survives lost executors. Large
    short-lived intermediates are persisted in executor memory and disk
    instead; if an executor is lost they are recomputed from their (short)
    lineage.
    """
    if durable and checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for a job's output tables."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    return f"{base.rstrip('/')}/queuewise-{name}-{uuid.uuid4().hex[:12]}"


def written_table(df: DataFrame, name: str) -> DataFrame:
    """`df` as a Parquet table in the shared checkpoint folder, for large tables that several steps read.

    It takes no executor memory, is not computed again when an executor is lost, and its readers skip the columns they do not use.
    When no checkpoint folder is configured the frame is persisted instead.
    """
    if not checkpoint_dir(df.sparkSession):
        return materialize(df, durable=False)
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    reader = df.sparkSession.read.schema(df.schema)
    files = sorted(unquote(file) for file in reader.parquet(path).inputFiles())
    groups = [group for group in (files[i::FILE_GROUPS] for i in range(FILE_GROUPS)) if group]
    return reduce(DataFrame.unionAll, [reader.parquet(*group) for group in groups]) if groups else reader.parquet(path)
