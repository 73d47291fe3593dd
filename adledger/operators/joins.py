"""Join helpers that preserve parallelism under key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from adledger.sources.scratch import materialize

# A broadcast table of this many hashes takes a few hundred MB of memory.
MAX_BROADCAST_HASHES = 5_000_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str] | Mapping[str, str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    scatter: Sequence[str] = (),
) -> DataFrame:
    """Join `rows` to `table`, adding the table's non-key columns.

    No broadcast hint is used: Spark broadcasts a side it measures as small and shuffles otherwise.
    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides come directly
    from a shuffle, which is not true of a side aggregated by the join keys. Joining on a hash of the
    keys gives each side its own shuffle and is also much cheaper to sort than many string columns.
    The actual keys are then compared, so hash collisions cannot produce false matches.

    Args:
        keys: the table's join key columns, or a mapping from each to a SQL expression over `rows`.
        how: `left`, `inner`, `left_semi` or `left_anti`.
        nulls_match: whether to use null-safe equality for the keys.
        scatter: columns of `rows` used as a salt to spread unmatchable null-key rows across partitions.
    """
    key_exprs = (
        dict(keys) if isinstance(keys, Mapping) else {name: name for name in keys}
    )
    left_hash = f"xxhash64({', '.join(key_exprs.values())})"
    if not nulls_match:
        table = table.filter(" AND ".join(f"{name} IS NOT NULL" for name in key_exprs))
        keys_not_null = " AND ".join(
            f"{expr} IS NOT NULL" for expr in key_exprs.values()
        )
        if how in ("inner", "left_semi"):
            rows = rows.filter(keys_not_null)
        elif scatter:
            left_hash = (
                f"if({keys_not_null}, {left_hash}, xxhash64({', '.join(scatter)}))"
            )

    keys_sql = ", ".join(key_exprs)
    value_columns = [name for name in table.columns if name not in key_exprs]
    right = table.selectExpr(
        f"xxhash64({keys_sql}) AS _target",
        f"struct({keys_sql}) AS _key",
        *value_columns,
    )
    left_key = (
        "struct("
        + ", ".join(f"{expr} AS {name}" for name, expr in key_exprs.items())
        + ")"
    )
    # Use >= and <= because an equality would become a second join key to shuffle and sort by.
    # With BETWEEN, Spark would build the key struct before the shuffle, so every row would carry its keys twice.
    condition = F.expr(
        f"_route = _target AND {left_key} >= _key AND {left_key} <= _key"
    )
    left = rows.selectExpr("*", f"{left_hash} AS _route")
    return left.join(right, condition, how).drop("_route", "_target", "_key")


def split_by_batch_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split existing rows into candidates that may match a batch key and rows that definitely do not.

    Broadcasting the batch's key hashes avoids a shuffle, so merging a small batch into a large table shuffles
    data roughly the size of the batch. If there are too many hashes to broadcast, all rows are candidates.
    This is only a prefilter: downstream processing must leave candidates with non-matching keys unchanged.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    batch_hashes = materialize(batch.selectExpr(f"{key_hash} AS _hash").distinct())
    if batch_hashes.count() > MAX_BROADCAST_HASHES:
        return existing, existing.filter("false")
    broadcast_hashes = broadcast(batch_hashes)
    hash_matches = F.expr(f"{key_hash} = _hash")
    return existing.join(broadcast_hashes, hash_matches, "left_semi"), existing.join(
        broadcast_hashes, hash_matches, "left_anti"
    )


def semi_join_batch(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return existing rows whose keys exactly match a batch row. Null keys never match."""
    candidates, _ = split_by_batch_keys(existing, batch, keys)
    return lookup(candidates, batch.select(*keys).distinct(), keys, "left_semi")
