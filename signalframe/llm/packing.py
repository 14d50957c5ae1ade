"""Pack tokenized documents into fixed-length training sequences."""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.packing_plan import Pattern, plan_sequences
from signalframe.llm.text import (
    runs_to_binary_array,
    expand_counts,
    select_id_and_text,
    offsets,
)
from signalframe.llm.tokenizer import Encoder
from signalframe.operators.ordering import POSITION_COLUMN, add_global_row_numbers
from signalframe.operators.relational import aggregate
from signalframe.sources.tables import create_small_table
from signalframe.sources.workspace import materialize

_SLOTS_SCHEMA = "length BIGINT, first BIGINT, stop BIGINT, copies BIGINT, first_sequence BIGINT, first_offset BIGINT"


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of ``window`` tokens plus any remainder.

    The output columns are ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``ids``
    (little-endian uint32) and ``doc_tokens``. Null or empty text produces only ``end_id``. Every row is treated as a
    document, even if its ID is null, so duplicate rows are duplicated in the training data. There is no limit on text
    length, other columns are not read, and empty input produces empty output.
    """
    chunk_fn = partial(_chunk_batches, Encoder(tokenizer_path), window, end_id)
    return select_id_and_text(documents).mapInArrow(
        chunk_fn,
        "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT",
    )


def pack_chunks(chunks: DataFrame, window: int) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset``, packing chunks contiguously without splitting.

    ``chunks`` must have ``doc_id``, ``start`` and a ``length`` between 1 and ``window``; other lengths raise
    ``ValueError``. Extra columns are passed through, and existing ``sequence_id`` and ``offset`` columns are
    overwritten. Chunks of equal length are assigned in ``doc_id``, ``start`` order.

    Only the length histogram is collected to the driver, and the size of the packing plan depends only on the window.
    Chunks get global row numbers ordered by length, using range partitioning that also splits heavily skewed lengths.
    Each row number maps to a slot in the plan. Payload columns, such as the token IDs, skip this step and are joined
    back at the end.
    """
    payload = chunks.drop("sequence_id", "offset")
    sort_cols = ["length", "doc_id", "start"]
    staged = materialize(
        payload.selectExpr(
            *sort_cols,
            "monotonically_increasing_id() AS piece_id",
            "struct(*) AS piece",
        )
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in (
        staged.groupBy(F.expr(f"IF(length BETWEEN 1 AND {window}, length, 0)"))
        .count()
        .collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}")
    slots = create_small_table(
        chunks.sparkSession,
        _iter_slots(plan_sequences(histogram), histogram),
        _SLOTS_SCHEMA,
    )
    numbered = add_global_row_numbers(
        staged.drop("piece"), [*sort_cols, "piece_id"]
    ).rows
    with_slots = numbered.join(F.broadcast(slots), "length").filter(
        f"{POSITION_COLUMN} >= first AND {POSITION_COLUMN} < stop"
    )
    assignments = with_slots.selectExpr(
        "piece_id",
        f"first_sequence + ({POSITION_COLUMN} - first) DIV copies AS sequence_id",
        f"first_offset + ({POSITION_COLUMN} - first) % copies * length AS offset",
    )
    return staged.join(assignments.hint("shuffle_hash"), "piece_id").select(
        "piece.*", "sequence_id", "offset"
    )


def build_sequences(
    packed_chunks: DataFrame, window: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id``, ``ids`` (padded to ``window``) and ``piece_offsets``."""
    grouped = aggregate(
        packed_chunks,
        ["sequence_id"],
        {"pieces": "array_sort(collect_list(struct(offset, ids)))"},
    )
    concat_expr = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    padded_expr = (
        f"rpad({concat_expr}, {4 * window}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    )
    return grouped.selectExpr(
        "sequence_id", f"{padded_expr} AS ids", "pieces.offset AS piece_offsets"
    )


def _chunk_batches(
    encoder: Encoder, window: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, ids, bounds in encoder.encode(batches):
        doc_lengths = np.diff(bounds) + 1
        doc_indices, chunk_indices = expand_counts((doc_lengths + window - 1) // window)
        chunk_lengths = np.minimum(
            doc_lengths[doc_indices] - chunk_indices * window, window
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": chunk_indices * window,
                "length": chunk_lengths,
                "ids": runs_to_binary_array(
                    np.insert(ids, bounds[1:], end_id), offsets(chunk_lengths)
                ),
                "doc_tokens": doc_lengths[doc_indices],
            }
        )


def _iter_slots(
    plan: Counter[Pattern], histogram: np.ndarray
) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk row numbers assigned to each (pattern, length), with ``copies`` chunks per sequence."""
    next_row = offsets(histogram).tolist()
    sequence_id = 0
    for pattern, count in sorted(plan.items()):
        offset = 0
        for length, copies in Counter(pattern).items():
            yield length, next_row[length], next_row[
                length
            ] + count * copies, copies, sequence_id, offset
            next_row[length] += count * copies
            offset += length * copies
        sequence_id += count
