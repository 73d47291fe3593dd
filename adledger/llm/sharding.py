"""A uniform random shuffle into shards of exact sizes, without a global sort.

Rows move from source blocks to target blocks, where a target is a range of slots in one shard. The row count for
each source and target pair, the *communication matrix*, is sampled from the multivariate hypergeometric
distribution induced by a uniform permutation. Each source permutes its rows and distributes them according to its
row of the matrix; each target permutes the rows it receives. See Gustedt, "Efficient sampling of random
permutations", JDA 2008.

For n rows there are about sqrt(n) blocks of sqrt(n) rows, so each task and the driver need only O(sqrt(n)) memory.
The full matrix is never materialized: each source derives its own row from the seed.
Rows are assigned to sources by hash, so large groups of duplicates are salted first to avoid skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    first,
    lit,
    pmod,
    row_number,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from adledger.llm import arrays

# Source blocks larger than this multiple of the expected size are salted. The shuffle is uniform either way.
SKEW_FACTOR = 4


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, size: int
) -> np.ndarray:
    """Sample `size` items without replacement and return the count per category. NumPy's sampler is limited to 10^9.

    Bernoulli sampling gives a uniform subset of approximately the right size. Recursively sampling the excess
    to remove, or the shortfall to add, makes the size exact.
    """
    if size == 0:
        return np.zeros_like(counts)
    sample = rng.binomial(counts, size / counts.sum())
    missing = size - int(sample.sum())
    return (
        sample + sample_hypergeometric(rng, counts - sample, missing)
        if missing >= 0
        else sample - sample_hypergeometric(rng, sample, -missing)
    )


def sample_target_counts(
    source: int, source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows that `source` sends to each target block.

    The range of sources is repeatedly bisected, and the target counts are split between the halves by a draw
    seeded with that range. Shared draws are therefore identical across sources, tasks and retries.
    """
    low, high = 0, len(source_sizes)
    while high - low > 1:
        mid = (low + high) // 2
        lower_half = sample_hypergeometric(
            np.random.default_rng([seed, low, high]),
            target_sizes,
            int(source_sizes[low:mid].sum()),
        )
        low, high, target_sizes = (
            (low, mid, lower_half)
            if source < mid
            else (mid, high, target_sizes - lower_half)
        )
    return target_sizes


def _even_split(total: int, parts: int) -> np.ndarray:
    return total // parts + (np.arange(parts) < total % parts)


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Randomly assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Accepts any schema. Shard sizes differ by at most one, with the larger shards first. The result depends on the
    data and the seed, but not on input partitioning. Duplicate and all-null rows are preserved, and duplicates
    are placed as independently as any other rows. Existing `shard` and `slot` columns are replaced.
    """
    if shards < 1 or seed < 0:
        raise ValueError("shards must be positive and seed must not be negative")
    df = df.drop("shard", "slot")
    n_rows = df.count()
    sources = math.isqrt(n_rows) + 1
    blocks_per_shard = math.ceil(sources / shards)
    block_sizes = np.stack(
        [_even_split(size, blocks_per_shard) for size in _even_split(n_rows, shards)]
    )
    target_sizes = block_sizes.ravel()
    first_slots = (block_sizes.cumsum(axis=1) - block_sizes).ravel()

    with_source, source_sizes = assign_source_blocks(df, sources, seed)
    plan = df.sparkSession.sparkContext.broadcast(
        (source_sizes, target_sizes, first_slots)
    )

    @arrow_udf("target long, first_slot long")
    def assign_targets(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        source_sizes, target_sizes, first_slots = plan.value
        for source_ids, positions in batches:
            source_ids = source_ids.to_numpy()
            positions = positions.to_numpy()
            targets = np.empty(len(source_ids), np.int64)
            for source in np.unique(source_ids).tolist():
                assignments = np.repeat(
                    np.arange(len(target_sizes)),
                    sample_target_counts(source, source_sizes, target_sizes, seed),
                )
                np.random.default_rng([seed, source, source]).shuffle(assignments)
                targets[source_ids == source] = assignments[
                    positions[source_ids == source]
                ]
            yield pa.StructArray.from_arrays(
                [targets, first_slots[targets]], ["target", "first_slot"]
            )

    numbered = with_source.withColumn(
        "place",
        row_number().over(Window.partitionBy("source").orderBy("fingerprint")) - 1,
    )
    sort_key = xxhash64(lit(seed), "source", "place").alias("ticket")
    with_target = numbered.withColumn("to", assign_targets("source", "place")).select(
        "row", sort_key, "to.*"
    )
    shard = expr(f"target div {blocks_per_shard}").cast("int")
    slot = (
        col("first_slot")
        + row_number().over(Window.partitionBy("target").orderBy("ticket"))
        - 1
    )
    return with_target.select("row.*", shard.alias("shard"), slot.alias("slot"))


def assign_source_blocks(
    df: DataFrame, sources: int, seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Return `(row, fingerprint, source)` rows and the source block sizes. Expects about `sources` squared rows."""
    source = pmod("fingerprint", lit(sources)).alias("source")

    def count_by_source(hashed: DataFrame) -> np.ndarray:
        source_ids, counts = arrays.columns_to_numpy(
            hashed.groupBy(source).count().toArrow(), "source", "count"
        )
        source_sizes = np.zeros(sources, np.int64)
        source_sizes[source_ids] = counts
        return source_sizes

    hashed = _with_fingerprint(df, seed)
    source_sizes = count_by_source(hashed)
    if skewed_sources := np.flatnonzero(source_sizes > SKEW_FACTOR * sources).tolist():
        is_skewed = source.isin(skewed_sources)
        hashed = hashed.filter(~is_skewed).unionByName(
            _salt_duplicates(hashed.filter(is_skewed), sources)
        )
        source_sizes = count_by_source(hashed)
    return hashed.select("*", source), source_sizes


def _salt_duplicates(hashed: DataFrame, chunk_size: int) -> DataFrame:
    """Salt the fingerprints so that each copy of a duplicate row gets a different one.

    Duplicates are counted map-side, then re-expanded across many tasks in chunks of `chunk_size` copies.
    """
    content_hash = sha2(col("row").cast("string"), 256).alias("content")
    counts = hashed.groupBy("fingerprint", content_hash).agg(
        first("row").alias("row"), count("*").alias("copies")
    )
    chunks = counts.withColumn(
        "start", expr(f"explode(sequence(0L, copies - 1, {chunk_size}L))")
    )
    # Chunks are tiny until exploded, so set the partition count explicitly to stop AQE from coalescing them.
    n_partitions = int(hashed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = chunks.repartition(n_partitions, "fingerprint", "start")
    numbered = repartitioned.withColumn(
        "copy",
        expr(f"explode(sequence(start, least(start + {chunk_size}, copies) - 1))"),
    )
    return numbered.select("row", xxhash64("fingerprint", "copy").alias("fingerprint"))


def _with_fingerprint(df: DataFrame, seed: int) -> DataFrame:
    """Return each `row` as a struct with a seeded hash of its values. Unlike a random number, it is stable on retry."""
    values = []
    for index, field in enumerate(df.schema):
        value = (
            df[index]
            if isinstance(field.dataType, AtomicType)
            else df[index].cast("string")
        )
        values += [value, value.isNull()]
    return df.select(
        struct("*").alias("row"), xxhash64(lit(seed), *values).alias("fingerprint")
    )


def write_shards(df: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Shuffle `df` and write it to a new Parquet table partitioned by shard, with each file sorted by slot."""
    sharded = shuffle_into_shards(df, shards, seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
