"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from adledger.sources.files import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    It may be left unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="adledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/adledger-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage to avoid recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def sorted_into_files(rows: DataFrame, kind: Column) -> Iterator[DataFrame]:
    """Stage the rows as Parquet partitioned by `kind` and yield a DataFrame that is valid within the context.

    Unlike a checkpoint, this gives each downstream reader data skipping and column pruning.
    """
    spark = rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    with FileSystem(spark, checkpoint_dir).own_folder(checkpoint_dir) as temp_dir:
        rows.withColumn("kind", kind).write.partitionBy("kind").parquet(
            f"{temp_dir}/rows"
        )
        yield spark.read.schema(rows.schema).option(
            "recursiveFileLookup", True
        ).parquet(f"{temp_dir}/rows")
