"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from signalframe.llm.text import expand_counts
from signalframe.operators.ordering import POSITION_COLUMN, add_global_row_numbers
from signalframe.operators.relational import aggregate, with_columns
from signalframe.sources.workspace import materialize

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_TILE_KEYS = ["query_group", "shard"]

_MIN_SCORE = np.iinfo(np.int64).min

# Do not split id ranges below this size just to increase parallelism.
_MIN_RANGE_ROWS = 1024


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component of ``embedding`` to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    all_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    valid_embeddings = embeddings.filter(f"vec_id IS NOT NULL AND {all_finite}")
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x)))"
    return valid_embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", f"{vector_expr} AS vector"
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_size: int = 32,
    shard_rows: int = 65_536,
    group_rows: int = 4096,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output schema of ``quantize``. A query never matches its own ``vec_id``, and ties are broken by
    the lower id. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the maximum vector. An error is
    raised if a score could overflow 64 bits. Other columns are ignored, and the result is empty if either input is
    empty.

    Each task searches one shard, a range of at most ``shard_rows`` consecutive ids, for at most ``group_rows`` queries.
    A query first searches its home shard: the one containing its own id, or an arbitrary one if none does. The kth
    score found there is the pruning threshold for all other shards, which skip blocks whose upper bound is below it.
    Neither side is broadcast, so both may be of any size.
    """

    def search_tile(query_group: pa.Table, shard: pa.Table) -> pa.Table:
        return (
            _search_shard(query_group, shard, k, block_size)
            if len(query_group) and len(shard)
            else _HITS_SCHEMA.empty_table()
        )

    def search(routed_queries: DataFrame, shards: DataFrame) -> DataFrame:
        # Both sides share lineage, so re-alias their columns to avoid ambiguous column references.
        left, right = (
            df.toDF(*df.columns).groupBy(*_TILE_KEYS) for df in (routed_queries, shards)
        )
        return left.cogroup(right).applyInArrow(
            search_tile, "query_id BIGINT, vec_id BIGINT, score BIGINT"
        )

    shards, n_shards = _assign_id_ranges(candidates, "shard", shard_rows)
    query_groups, n_groups = _assign_id_ranges(queries, "query_group", group_rows)
    queries_with_shard = query_groups.join(shards.drop("vector"), "vec_id", "left")
    home_queries = materialize(
        with_columns(
            queries_with_shard, {"shard": f"coalesce(shard, query_group % {n_shards})"}
        )
    )
    home_shards = shards.join(home_queries.select(*_TILE_KEYS).distinct(), "shard")
    home_hits = materialize(
        search(with_columns(home_queries, {"bar": "bigint(NULL)"}), home_shards)
    )

    thresholds = aggregate(
        home_hits, ["query_id"], {"bar": f"IF(count(*) = {k}, min(score), NULL)"}
    ).toDF("vec_id", "bar")
    queries_with_threshold = home_queries.withColumnRenamed("shard", "home").join(
        thresholds, "vec_id", "left"
    )
    fanout_queries = _replicate_across_ranges(
        queries_with_threshold, "shard", n_shards
    ).filter("shard != home")
    hits = home_hits.union(
        search(
            fanout_queries, _replicate_across_ranges(shards, "query_group", n_groups)
        )
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return hits.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _assign_id_ranges(
    vectors: DataFrame, axis: str, max_rows: int
) -> tuple[DataFrame, int]:
    """Deduplicate vectors by id and add a range number in column ``axis``. Return the rows and the range count."""
    numbered = add_global_row_numbers(
        aggregate(vectors, ["vec_id"], {"vector": "max(vector)"}), ["vec_id"]
    ).rows
    n_rows = numbered.count()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(
        1, math.ceil(n_rows / max_rows), min(parallelism, n_rows // _MIN_RANGE_ROWS)
    )
    range_size = max(1, math.ceil(n_rows / n_ranges))
    return (
        numbered.selectExpr(
            "vec_id", "vector", f"{POSITION_COLUMN} DIV {range_size} AS {axis}"
        ),
        n_ranges,
    )


def _replicate_across_ranges(df: DataFrame, axis: str, n_ranges: int) -> DataFrame:
    return df.selectExpr("*", f"explode(sequence(0L, {n_ranges - 1})) AS {axis}")


class BlockIndex:
    """Block-max index that stores a forward index and per-term maxima for each block of consecutive ids.

    Each dimension maps to two terms, its value and its negation, so the upper bounds also hold for signed vectors.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        slots = np.arange(math.ceil(len(ids) / block_size) * block_size).reshape(
            -1, block_size
        )
        row_indices = np.argsort(ids).take(slots, mode="clip")
        self._filled = slots < len(ids)
        self._ids = ids[row_indices]
        self._forward = vectors[row_indices]
        self._maxima = np.hstack(
            [self._forward.max(axis=1), -self._forward.min(axis=1)]
        )
        self.blocks_scored = 0

    def search(
        self, query: np.ndarray, query_id: int, k: int, min_score: int = _MIN_SCORE
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors scoring at least ``min_score``, excluding ``query_id``.

        Blocks are scored in descending order of upper bound, in batches that double in size. A block whose bound equals
        the kth score is still scored, since it may contain a tie with a lower id.
        """
        upper_bounds = self._maxima @ np.maximum(np.concatenate([query, -query]), 0)
        block_order = np.argsort(-upper_bounds, kind="stable")
        ids = np.empty(0, np.int64)
        scores = np.empty(0, query.dtype)
        threshold = min_score
        for step in range(len(block_order).bit_length()):
            blocks = block_order[2**step - 1 : 2 ** (step + 1) - 1]
            blocks = blocks[upper_bounds[blocks] >= threshold]
            if not len(blocks):
                break
            self.blocks_scored += len(blocks)
            new_ids = self._ids[blocks]
            new_scores = self._forward[blocks] @ query
            is_candidate = (
                (new_scores >= threshold) & self._filled[blocks] & (new_ids != query_id)
            )
            ids = np.concatenate([ids, new_ids[is_candidate]])
            scores = np.concatenate([scores, new_scores[is_candidate]])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(top_indices) == k:
                threshold = scores[-1]
        return ids, scores.astype(np.int64)


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, block_size: int
) -> pa.Table:
    vectors = _to_exact_matrix(
        pa.concat_arrays(queries["vector"].chunks + shard["vector"].chunks)
    )
    index = BlockIndex(shard["vec_id"].to_numpy(), vectors[len(queries) :], block_size)
    query_ids = queries["vec_id"].to_numpy()
    thresholds = queries["bar"].fill_null(_MIN_SCORE).to_numpy()
    hits = (
        index.search(vectors[row], query_ids[row], k, thresholds[row])
        for row in range(len(queries))
    )
    ids, scores = zip(*hits, strict=True)
    return pa.table(
        [
            np.repeat(query_ids, [*map(len, ids)]),
            np.concatenate(ids),
            np.concatenate(scores),
        ],
        schema=_HITS_SCHEMA,
    )


def _to_exact_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack the vectors as matrix rows, using the fastest dtype that represents every score and bound exactly."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    max_abs_score = (
        int(lengths.max())
        * max(int(values.max(initial=0)), -int(values.min(initial=0))) ** 2
    )
    if max_abs_score >= 2**63:
        raise OverflowError(
            "the inner products of these vectors may not fit into 64 bits; quantize on a smaller scale"
        )
    matrix = np.zeros(
        (len(vectors), lengths.max()),
        np.float32 if max_abs_score <= 2**24 else np.int64,
    )
    matrix[expand_counts(lengths)] = values
    return matrix
