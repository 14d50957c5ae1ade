"""Relational helpers shared by the other operators."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of ranges that `split_by_key_range` broadcasts. Keys in the same hash bucket share a wider range.
_RANGE_SLOTS = 1 << 20

# Bytes of input that each `repartition_latest_per_key` task sorts at a time.
_CHUNK_BYTES = 32 << 20


def with_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns, given as SQL expressions over the existing ones."""
    existing = {name: f"`{name}`" for name in df.columns}
    updates = {name: f"{expr} AS `{name}`" for name, expr in exprs.items()}
    return (
        df.selectExpr(*(existing | updates).values())
        if existing.keys() & updates
        else df.selectExpr("*", *updates.values())
    )


def aggregate(
    df: DataFrame, keys: Sequence[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute aggregates given as SQL expressions."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items())
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, key: str = "fund_id") -> DataFrame:
    """Repartition by ``key`` into the configured number of shuffle partitions, ahead of window functions.

    Adaptive query execution coalesces partitions by byte size. A price row is about a dozen bytes but costs hundreds
    of window frame updates, so without an explicit partition count that work would run in far too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df), key)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``precedence`` for each key.

    Spark also applies the one-row limit before the shuffle, so even a hot key covering a third of the table shuffles
    only one row per input partition.
    """
    order = ", ".join(f"{column} DESC" for column in precedence)
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS _place",
    )
    return ranked.filter("_place = 1").drop("_place")


def repartition_latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Apply ``latest_per_key`` and partition by the first key, using one shuffle instead of two.

    Each task first deduplicates its input chunk by chunk, so a hot key shuffles one row per chunk and sorting the input
    never spills. Downstream filters and projections are not pushed down to the scan, so apply them first.
    """
    deduplicated = df.mapInArrow(
        partial(_deduplicate_chunks, keys, precedence), df.schema
    )
    return latest_per_key(spread(deduplicated, keys[0]), keys, precedence)


def split_by_key_range(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``other_df`` on ``keys`` and rows that cannot.

    A row may match if its last key is within the range ``other_df`` has for its first key. Only those rows need a join.
    """
    first_key, last_key = keys[0], keys[-1]
    bucket_expr = f"pmod(hash(try_cast({first_key} AS {dict(df.dtypes)[first_key]})), {_RANGE_SLOTS})"
    bounds = {"_low": f"min({last_key})", "_high": f"max({last_key})"}
    ranges = aggregate(
        other_df.selectExpr(f"{bucket_expr} AS _slot", last_key), ["_slot"], bounds
    )
    joined = df.join(F.broadcast(ranges), F.expr(f"{bucket_expr} = _slot"), "left")
    in_range = f"coalesce({last_key} >= _low AND {last_key} <= _high, false)"
    return joined.filter(in_range).drop(*ranges.columns), joined.filter(
        f"NOT {in_range}"
    ).drop(*ranges.columns)


def melt(
    df: DataFrame, id_columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot the ``features`` columns into rows of ``feature`` and ``value``.

    Unlike ``DataFrame.unpivot``, this preserves partitioning, so grouping by fund afterwards needs no shuffle.
    """
    return _add_feature_names(_explode_features(df, id_columns, features), features)


def aggregate_features(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    exprs: Mapping[str, str],
) -> DataFrame:
    """Aggregate ``value`` per group and ``feature``. Feature names are added after aggregating, for performance."""
    return _add_feature_names(
        aggregate(_explode_features(df, keys, features), [*keys, "feature"], exprs),
        features,
    )


def _deduplicate_chunks(
    keys: Sequence[str], precedence: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    order = [
        *((key, "ascending") for key in keys),
        *((column, "descending") for column in precedence),
    ]
    for chunk in _chunk_batches(batches):
        ranked = pa.Table.from_batches(chunk).combine_chunks().sort_by(order)
        is_duplicate = reduce(
            pc.and_, (pc.equal(ranked[key][1:], ranked[key][:-1]) for key in keys)
        )
        yield from ranked[:1].to_batches()
        yield from ranked[1:].filter(
            pc.invert(is_duplicate.fill_null(False))
        ).to_batches(max(map(len, chunk)))


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    chunk, chunk_bytes = [], 0
    for batch in filter(len, batches):
        chunk.append(batch)
        chunk_bytes += batch.nbytes
        if chunk_bytes >= _CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _explode_features(
    df: DataFrame, id_columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        *id_columns, f"posexplode(array({', '.join(features)})) AS (feature, value)"
    )


def _add_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    names = ", ".join(f"'{feature}'" for feature in features)
    return with_columns(df, {"feature": f"array({names})[feature]"})
