"""Joins and deduplication for data with skewed keys."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.operators.relational import aggregate, get_shuffle_partitions
from signalframe.session import enable_rocksdb_state_store

# Use more salts than partitions to reduce the imbalance from hash collisions.
_SALTS_PER_PARTITION = 8

_ROWS_PER_SALT = 10_000

_MOST_BROADCAST_ROWS = 100_000
_MOST_BROADCAST_TEXT_BYTES = 32 << 20


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    rows_per_salt: int = _ROWS_PER_SALT,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``df`` to distribute them across tasks.

    Hot keys are salted with a hash of the ``salt_by`` column, and only their ``lookup`` rows are replicated. Fewer keys
    than there are shuffle partitions can exceed the average partition size, which bounds the broadcast hot key list.
    Rows with a null key never match, so they can go to any task.

    ``df`` is read a second time to count its keys, unless ``sizes`` provides one row per hot key with its ``size``.
    """
    keys = list(keys)
    n_partitions = get_shuffle_partitions(df)
    if sizes is None:
        sizes = aggregate(df, keys, {"size": "count(*)"})
    hot_keys = (
        sizes.filter(f"size > {rows_per_salt}")
        .orderBy(F.desc("size"), *keys)
        .limit(n_partitions)
    )
    n_salts = (
        f"least(ceil(size / {rows_per_salt}), {n_partitions * _SALTS_PER_PARTITION})"
    )
    salt_counts = F.broadcast(hot_keys.selectExpr(*keys, f"{n_salts} AS _salts"))
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    hash_expr = f"xxhash64({salt_by})"
    salted = df.join(salt_counts, keys, "left").selectExpr(
        *df.columns,
        f"IF({has_null_key}, {hash_expr}, pmod({hash_expr}, coalesce(_salts, 1))) AS _salt",
    )
    replicated_lookup = lookup.join(salt_counts, keys, "left").selectExpr(
        *lookup.columns, "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join a materialized lookup table on possibly skewed keys: broadcast it if small, otherwise use a salted join.

    Adaptive query execution is not enough: it won't split a hot key if the next step relies on the join's partitioning.
    """
    if _is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt_by, how, _ROWS_PER_SALT, sizes)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table within the row and text size limits. Otherwise return it as is."""
    return F.broadcast(df) if _is_broadcastable(df) else df


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows from a batch or streaming DataFrame.

    In batch queries Spark deduplicates before the shuffle. In streaming it doesn't, and all copies of a row would land
    in one task, so each task deduplicates locally first. Streaming state never expires, so it is kept off-heap.
    """
    if not df.isStreaming:
        return df.distinct()
    enable_rocksdb_state_store(df.sparkSession)
    return df.mapInArrow(_deduplicate_batches, df.schema).distinct()


def _is_broadcastable(df: DataFrame) -> bool:
    """Check the row count and the size of variable-length (string and binary) columns against the broadcast limits."""
    if df.count() > _MOST_BROADCAST_ROWS:
        return False
    size_exprs = [
        F.sum(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return (
        not size_exprs
        or sum(filter(None, df.agg(*size_exprs).first())) <= _MOST_BROADCAST_TEXT_BYTES
    )


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()
