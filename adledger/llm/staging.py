"""Staging tables on the cluster's shared storage. They truncate lineage, so losing an executor only reruns its tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from adledger.sources.files import FileSystem
from adledger.sources.scratch import new_scratch_path, get_checkpoint_dir

Store = Callable[[DataFrame], DataFrame]

# Keeps a broadcast table under 100 MB, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 500_000

# Small row groups limit writer memory and let many tasks read one file in parallel.
ROW_GROUP_BYTES = 16 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet table and read it back. Shuffle files from the write are cleaned up immediately."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    # This setting only controls when finished shuffles are deleted, so it cannot change another query's plan or result.
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    with FileSystem(spark, checkpoint_dir).own_folder(checkpoint_dir) as temp_dir:
        yield lambda df: materialize(df, f"{temp_dir}/{uuid4().hex}")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small. Otherwise its joins shuffle."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
