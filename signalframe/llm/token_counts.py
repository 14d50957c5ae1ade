"""Compute document lengths in flat, unindexed token files where each document ends with a separator token."""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from signalframe.operators.ordering import sliced_running_totals
from signalframe.operators.relational import get_shuffle_partitions
from signalframe.sources.workspace import materialize


def read_document_lengths(
    spark: SparkSession,
    input_path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in the files under ``input_path``, reading token IDs as NumPy type ``dtype``.

    The output columns are ``path``, ``ordinal`` (zero-based index in the file), ``start`` (token offset), ``n_tokens``
    (excluding the separator) and ``terminated``. Consecutive separators produce an empty document. Tokens after the
    last separator form an unterminated document, and a trailing partial token ID is ignored. Empty files and
    directories produce no rows; duplicate files are counted separately.

    Tasks read byte ranges of ``block_tokens`` tokens through PyArrow file systems, so a single large file is scanned in
    parallel. A prefix sum of the per-block document counts assigns the ordinals and identifies the earlier block in
    which each block's first document starts.
    """
    files = spark.read.load(input_path, "binaryFile", recursiveFileLookup=True)
    file_sizes = files.selectExpr(
        "path", f"length DIV {np.dtype(dtype).itemsize} AS file_tokens"
    ).filter("file_tokens > 0")
    blocks = file_sizes.selectExpr(
        "*", f"explode(sequence(0, file_tokens - 1, {block_tokens})) AS block"
    )
    scan_fn = partial(_find_document_ends, separator, np.dtype(dtype), block_tokens)
    schema = "path STRING, file_tokens BIGINT, block BIGINT, ends ARRAY<BIGINT>, found BIGINT, last_end BIGINT"
    scanned = materialize(
        blocks.repartition(get_shuffle_partitions(blocks), "path", "block").mapInArrow(
            scan_fn, schema
        )
    )

    running_totals = sliced_running_totals(
        scanned.drop("ends", "file_tokens"), ["path"], "block", ["found"]
    )
    previous_ends = running_totals.selectExpr(
        "path", "running_found AS earlier", "last_end AS earlier_end"
    )
    first_ordinals = running_totals.selectExpr(
        "path", "block", "running_found - found AS earlier"
    )
    joined = scanned.join(
        first_ordinals.join(previous_ends, ["path", "earlier"], "left"),
        ["path", "block"],
    )
    return joined.selectExpr("*", "posexplode(ends) AS (place, stop)").selectExpr(
        "path",
        "earlier + place AS ordinal",
        "coalesce(get(ends, place - 1), earlier_end, -1) + 1 AS start",
        "stop - start AS n_tokens",
        "stop < file_tokens AS terminated",
    )


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and the path within it."""
    uri = f"file:{path}" if path.startswith("/") else re.sub("^s3a:", "s3:", path)
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def _find_document_ends(
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block that contains document ends, with their token offsets in the file."""
    for batch in batches:
        for block in batch.to_pylist():
            start = block["block"]
            stop = min(block["block"] + block_tokens, block["file_tokens"])
            file_system, path = resolve_file_system(block["path"])
            with file_system.open_input_file(path) as file:
                ids = np.frombuffer(
                    file.read_at(
                        (stop - start) * dtype.itemsize, start * dtype.itemsize
                    ),
                    dtype,
                )
            ends = np.flatnonzero(ids == separator) + start
            if stop == block["file_tokens"] and ids[-1] != separator:
                ends = np.append(ends, stop)
            if len(ends):
                yield pa.RecordBatch.from_pylist(
                    [block | {"ends": ends, "found": len(ends), "last_end": ends[-1]}]
                )
