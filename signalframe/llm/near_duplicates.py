"""Near-duplicate clustering using LSH banding of DartMinHash signatures, verified by shingle Jaccard similarity."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from signalframe.llm.components import connected_components
from signalframe.llm.dart_minhash import compute_signatures
from signalframe.llm.text import (
    GOLDEN_RATIO_64,
    matrix_to_binary_array,
    runs_to_binary_array,
    expand_counts,
    select_id_and_text,
    matrix_to_list_array,
    mix64,
    offsets,
    split_words,
    slice_text_batches,
)
from signalframe.operators.relational import aggregate, with_columns
from signalframe.operators.skew import broadcast_if_small, lookup_join, salted_join
from signalframe.sources.workspace import materialize

# A document occupies one extra block slot per this many shingles, which bounds the size of a block in bytes.
_SHINGLES_PER_PLACE = 4096

_TILE_KEYS = ["bucket", "low", "high"]
_LINKS_SCHEMA = "doc_id BIGINT, partner BIGINT"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their shingles, weighted by occurrence count, is at least
    ``threshold``. With the defaults, the false negative rate is about one in 10,000 pairs exactly at the threshold, and
    below one in a million at 0.85. Each task compares two blocks of about ``block_size`` documents at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    block_size: int = 512

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching coordinates: four standard deviations below the mean for a pair at the threshold."""
        expected = self.coordinates * self.threshold
        return expected - 4 * math.sqrt(expected * (1 - self.threshold))


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id`` (the minimum id in its connected component) and ``is_duplicate``.

    Documents are first deduplicated by fingerprint. Each member of an LSH bucket is then compared with the bucket's
    lowest-id member, which links even a very large cluster at linear cost. Buckets that still contain multiple clusters
    are compared block by block, and tasks emit only the links that merge two clusters. Buckets are never truncated.

    Case and punctuation are ignored. A text shorter than the shingle size forms a single shingle. Texts with no words
    match only identical texts, and null is treated as empty. Rows that share a ``doc_id`` count as one document; rows
    with a null id are dropped. Texts are never truncated, other columns are not read, and empty input produces empty
    output.
    """
    return _cluster_documents(documents, similarity).selectExpr(
        "doc_id", "class_id", "class_id < doc_id AS is_duplicate"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each cluster from ``cluster_near_duplicates``, preserving all columns.

    If several rows share that id, the one with the longest text is kept, with ties broken by the row's JSON
    representation. This keeps the result deterministic across task retries.
    """
    duplicates_df = _cluster_documents(documents, similarity).filter(
        "class_id < doc_id OR n_rows > 1"
    )
    duplicates_df = broadcast_if_small(materialize(duplicates_df))
    deduplicated_df = documents.filter("doc_id IS NOT NULL").join(
        duplicates_df, "doc_id", "left_anti"
    )
    repeated_ids_df = duplicates_df.filter("class_id = doc_id")
    if not repeated_ids_df.isEmpty():
        best_row_agg = {
            "kept": "min_by(struct(*), struct(-coalesce(length(text), 0), to_json(struct(*))))"
        }
        best_rows_df = aggregate(
            documents.join(repeated_ids_df, "doc_id", "left_semi"),
            ["doc_id"],
            best_row_agg,
        )
        deduplicated_df = deduplicated_df.unionByName(best_rows_df.select("kept.*"))
    return deduplicated_df.to(documents.schema.toNullable())


def _cluster_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts_df = select_id_and_text(documents).filter("doc_id IS NOT NULL")
    schema = "doc_id BIGINT, fingerprint BINARY, buckets ARRAY<BIGINT>, sketch BINARY, places BIGINT"
    signatures_df = materialize(
        texts_df.mapInArrow(partial(_compute_signature_batches, similarity), schema)
    )

    with_original_df = _add_group_size_and_min_id(
        signatures_df, "fingerprint", "original", "left"
    )
    originals_df = with_original_df.filter("original IS NULL OR original = doc_id")

    members_df = _find_shared_buckets(originals_df)
    candidate_ids_df = broadcast_if_small(
        materialize(members_df.select("doc_id").distinct())
    )
    candidates_df = texts_df.join(candidate_ids_df, "doc_id", "left_semi")
    raw_shingles_df = candidates_df.mapInArrow(
        partial(_compute_shingle_sets, similarity), "doc_id BIGINT, shingles BINARY"
    )
    # Deduplicate to avoid join fan-out, which would compare every copy of a row with every copy of its partner.
    shingles_df = materialize(raw_shingles_df.distinct())

    candidate_pairs_df = (
        members_df.filter("doc_id > partner").select("doc_id", "partner").distinct()
    )
    initial_clusters_df = connected_components(
        _verify_pairs(candidate_pairs_df, shingles_df, similarity)
    )
    cross_links_df = _find_cross_cluster_links(
        _build_tiles(
            members_df, initial_clusters_df, originals_df, similarity.block_size
        ),
        shingles_df,
        similarity,
    )
    clusters_df = connected_components(
        initial_clusters_df.union(cross_links_df).union(
            with_original_df.select("doc_id", "original")
        )
    )
    return _add_class_id(
        aggregate(signatures_df, ["doc_id"], {"n_rows": "count(*)"}), clusters_df
    )


def _add_class_id(df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = df.join(
        broadcast_if_small(components_df.toDF("doc_id", "class_id")), "doc_id", "left"
    )
    return with_columns(joined_df, {"class_id": "coalesce(class_id, doc_id)"})


def _add_group_size_and_min_id(
    df: DataFrame, key: str, min_id_col: str, how: str
) -> DataFrame:
    """Add the row count (``size``) and minimum ``doc_id`` (``min_id_col``) of each ``key`` group with multiple rows."""
    groups_df = materialize(
        aggregate(df, [key], {min_id_col: "min(doc_id)", "size": "count(*)"}).filter(
            "size > 1"
        )
    )
    return lookup_join(df, groups_df, [key], "doc_id", how, sizes=groups_df)


def _find_shared_buckets(signatures_df: DataFrame) -> DataFrame:
    """Return the members of each multi-member bucket, with the bucket ``size`` and its minimum id as ``partner``."""
    exploded_df = signatures_df.selectExpr(
        "doc_id", "places", "explode(buckets) AS bucket"
    )
    return materialize(
        _add_group_size_and_min_id(exploded_df, "bucket", "partner", "inner").distinct()
    )


def _verify_pairs(
    pairs_df: DataFrame, shingles_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``doc_id``, ``partner``) pairs whose shingle Jaccard similarity meets the threshold."""
    with_partner_df = salted_join(
        materialize(pairs_df),
        shingles_df.toDF("partner", "partner_shingles"),
        ["partner"],
        "doc_id",
    )
    return with_partner_df.join(shingles_df, "doc_id").mapInArrow(
        partial(_filter_similar_pairs, similarity.threshold), _LINKS_SCHEMA
    )


def _build_tiles(
    members_df: DataFrame,
    clusters_df: DataFrame,
    signatures_df: DataFrame,
    block_size: int,
) -> DataFrame:
    """Return one row per member and tile, with signatures, for buckets that still contain multiple clusters.

    A tile is a pair of blocks to compare. Each bucket's largest cluster (``core``) and its remaining members are split
    into ``core_blocks`` and ``stray_blocks`` blocks respectively. Each non-core block is paired with every block. Core
    blocks are never paired with each other, however large the cluster is.
    """
    clustered_df = _add_class_id(
        members_df.filter("size > 2 AND doc_id > partner").select(
            "bucket", "doc_id", "places"
        ),
        clusters_df,
    )
    cluster_sizes_df = aggregate(
        clustered_df, ["bucket", "class_id"], {"size": "sum(places)"}
    )
    layout_aggs = {
        "core": "max_by(class_id, struct(size, class_id))",
        "core_blocks": f"ceil(max(size) / {block_size})",
        "stray_blocks": f"ceil((sum(size) - max(size)) / {block_size})",
        "size": "sum(size)",
    }
    mixed_buckets_df = materialize(
        aggregate(cluster_sizes_df, ["bucket"], layout_aggs).filter("stray_blocks > 0")
    )
    with_layout_df = lookup_join(
        clustered_df, mixed_buckets_df, ["bucket"], "doc_id", sizes=mixed_buckets_df
    )
    with_sketch_df = with_layout_df.join(
        signatures_df.select("doc_id", "buckets", "sketch"), "doc_id"
    )
    core_block_expr = "stray_blocks + pmod(hash(doc_id), core_blocks)"
    non_core_block_expr = "pmod(hash(doc_id), stray_blocks)"
    block_pairs_df = with_sketch_df.selectExpr(
        "*",
        f"IF(class_id = core, {core_block_expr}, {non_core_block_expr}) AS block",
        "explode(sequence(0, stray_blocks + IF(class_id = core, 0, core_blocks) - 1)) AS other",
    )
    tiles_df = with_columns(
        block_pairs_df, {"low": "least(block, other)", "high": "greatest(block, other)"}
    )
    return tiles_df.select(
        *_TILE_KEYS, "block", "doc_id", "class_id", "buckets", "sketch"
    )


def _find_cross_cluster_links(
    tiles_df: DataFrame, shingles_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find links between clusters, pre-filtering each tile by sketch so that shingles are joined only for candidates."""

    def group_by_tile(members_df: DataFrame) -> DataFrame:
        return aggregate(
            members_df, _TILE_KEYS, {"members": "collect_set(struct(*))"}
        ).select("members")

    candidates_df = group_by_tile(tiles_df).mapInArrow(
        partial(_select_candidate_rows, similarity), tiles_df.schema
    )
    return group_by_tile(candidates_df.join(shingles_df, "doc_id")).mapInArrow(
        partial(_link_tile_clusters, similarity), _LINKS_SCHEMA
    )


def _compute_weighted_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, occurrence count and text index of each distinct shingle in each text."""
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    # Pad each text with ``shingle_size`` zeros so that a short text's only shingle doesn't extend into the next text.
    padded = np.zeros(len(words.hashes) + shingle_size * len(texts), np.uint64)
    padded[np.arange(len(words.hashes)) + shingle_size * words.owners] = words.hashes
    starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
    for index in np.flatnonzero(n_words == 0):
        padded[starts[index]] = xxhash.xxh64_intdigest(texts[index].as_py().encode())
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes = hashes * GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)]
    stops = starts + np.maximum(n_words - shingle_size + 1, 1)
    shingle_counts = [
        np.unique_counts(hashes[start:stop])
        for start, stop in zip(starts, stops, strict=True)
    ]
    text_indices = np.repeat(
        np.arange(len(texts)), [len(counts) for _, counts in shingle_counts]
    )
    return (
        mix64(np.concatenate([values for values, _ in shingle_counts])),
        np.concatenate([counts for _, counts in shingle_counts]),
        text_indices,
    )


def _compute_signature_batches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's 128-bit shingle fingerprint, LSH bucket per band, and sketch (one byte per coordinate)."""
    for batch in slice_text_batches(batches):
        shingles, counts, text_indices = _compute_weighted_shingles(
            batch["text"], similarity.shingle_words
        )
        signatures = compute_signatures(
            shingles, counts, text_indices, len(batch), similarity.coordinates
        )
        weighted_hashes = (
            np.column_stack([shingles, mix64(shingles)])
            * counts.view(np.uint64)[:, None]
        )
        fingerprints = np.add.reduceat(
            weighted_hashes, np.searchsorted(text_indices, np.arange(len(batch)))
        )
        positional_hashes = mix64(
            signatures + np.arange(similarity.coordinates, dtype=np.uint64)
        )
        buckets = positional_hashes.reshape(len(batch), similarity.bands, -1).sum(
            axis=2
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": matrix_to_binary_array(fingerprints),
                "buckets": matrix_to_list_array(buckets.view(np.int64)),
                "sketch": matrix_to_binary_array(signatures.astype(np.uint8)),
                "places": 1
                + np.bincount(text_indices, counts).astype(np.int64)
                // _SHINGLES_PER_PLACE,
            }
        )


def _compute_shingle_sets(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash each shingle occurrence to 32 bits, so that plain Jaccard on the hashes gives the weighted similarity."""
    for batch in slice_text_batches(batches):
        shingles, counts, text_indices = _compute_weighted_shingles(
            batch["text"], similarity.shingle_words
        )
        shingle_indices, occurrence_indices = expand_counts(counts)
        hashes = (
            mix64(shingles[shingle_indices] + occurrence_indices.view(np.uint64)) >> 32
        )
        sorted_hashes = np.sort(
            text_indices[shingle_indices].view(np.uint64) << 32 | hashes
        ).astype(np.uint32)
        shingle_sets = runs_to_binary_array(
            sorted_hashes, offsets(np.bincount(text_indices[shingle_indices]))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingle_sets})


def _decode_shingle_sets(shingles: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(encoded, np.uint32) for encoded in shingles.to_pylist()]


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    intersection_size = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return intersection_size / (len(left) + len(right) - intersection_size)


def _filter_similar_pairs(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similarities = map(
            _jaccard,
            _decode_shingle_sets(batch["shingles"]),
            _decode_shingle_sets(batch["partner_shingles"]),
        )
        yield batch.select(["doc_id", "partner"]).filter(
            np.fromiter(similarities, float) >= threshold
        )


def _iter_candidate_pairs(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each tile that has candidate pairs, along with their row indices in descending order of sketch agreement.

    A pair is a candidate if its documents are in different clusters and their sketches match in at least
    ``least_agreement`` coordinates. Each pair is considered only in the first band where it shares a bucket.
    """
    for batch in batches:
        members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        bucket, low, high, block, cluster_ids = (
            members[name].to_numpy() for name in [*_TILE_KEYS, "block", "class_id"]
        )
        buckets = members["buckets"].flatten().to_numpy().reshape(-1, similarity.bands)
        sketches = np.frombuffer(
            b"".join(members["sketch"].to_pylist()), np.uint8
        ).reshape(-1, similarity.coordinates)
        for start, stop in pairwise(
            offsets(batch["members"].value_lengths().to_numpy())
        ):
            left, right = (
                start + np.flatnonzero(block[start:stop] == side[start])
                for side in (low, high)
            )
            band = (buckets[start:stop] == bucket[start]).any(axis=0).argmax()
            agreement = (sketches[left, None] == sketches[right]).sum(
                axis=2, dtype=np.int16
            )
            is_candidate = (agreement >= similarity.least_agreement) & (
                cluster_ids[left, None] != cluster_ids[right]
            )
            is_candidate &= (buckets[left, None, :band] != buckets[right, :band]).all(
                axis=2
            )
            left_idx, right_idx = np.nonzero(
                np.triu(is_candidate) if low[start] == high[start] else is_candidate
            )
            if len(left_idx):
                pairs = np.column_stack([left[left_idx], right[right_idx]]) - start
                yield members[start:stop], pairs[
                    np.argsort(-agreement[left_idx, right_idx])
                ]


def _select_candidate_rows(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        tile.take(np.unique(pairs))
        for tile, pairs in _iter_candidate_pairs(similarity, batches)
    )


def _link_tile_clusters(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each cluster in a tile to the lowest cluster id it connects to, skipping pairs that are already merged."""
    for tile, pairs in _iter_candidate_pairs(similarity, batches):
        shingle_sets = _decode_shingle_sets(tile["shingles"])
        initial_ids = tile["class_id"].to_numpy()
        cluster_ids = initial_ids.copy()
        for left, right in pairs.tolist():
            if (
                cluster_ids[left] != cluster_ids[right]
                and _jaccard(shingle_sets[left], shingle_sets[right])
                >= similarity.threshold
            ):
                target_id, source_id = sorted(cluster_ids[[left, right]])
                cluster_ids[cluster_ids == source_id] = target_id
        yield pa.record_batch({"doc_id": initial_ids, "partner": cluster_ids}).filter(
            initial_ids != cluster_ids
        )
