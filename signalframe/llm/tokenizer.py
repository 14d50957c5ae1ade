"""Encode full texts into token IDs using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from signalframe.llm.text import (
    runs_to_binary_array,
    offsets,
    compute_slice_ranges,
    slice_text_batches,
)

_SLICE_BYTES = 1 << 20

# Each task clears its word cache once it holds more than this many token IDs.
_MAX_CACHED_IDS = 4_000_000
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.large_list(pa.uint32())})

# Lookup table of bytes that are guaranteed to start a word when they follow a space. Excludes ASCII whitespace and
# any byte that could start a non-ASCII whitespace character or a special token.
_IS_WORD_START_BYTE = (np.arange(256) > ord(" ")) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3, ord("<")]
)


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer under ``TOKENIZER_DIR``."""
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


class Encoder:
    """Tokenizes texts without adding special tokens. The tokenizer file is only needed on the driver.

    A plain byte-level tokenizer never merges across word boundaries, so each task caches the token IDs of distinct
    words. Other tokenizers encode full texts. If ``special_as_text`` is set, special tokens that appear in the input
    are encoded as ordinary text.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_as_text = special_as_text
        self._by_word = _is_plain_byte_level_bpe(json.loads(self._definition))

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize the ``text`` column, yielding each batch slice with its flat token IDs and row offsets."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        cache = _WordCache(tokenizer) if self._by_word else None
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield batch, *(
                cache.encode(batch["text"])
                if cache
                else _encode(tokenizer, batch["text"])
            )


class _WordCache:
    """Per-task cache that maps words to their token IDs."""

    def __init__(self, tokenizer: Tokenizer):
        # With no special tokens added, the post-processor would only copy each encoding to adjust unused offsets.
        tokenizer.post_processor = None
        self._tokenizer = tokenizer
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(token_id))
                for token_id in range(tokenizer.get_vocab_size())
            ]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._n_ids > _MAX_CACHED_IDS:
            self._forget()
        data, text_offsets = _to_byte_buffer(texts)
        is_boundary = _find_word_starts(data, text_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = runs_to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token IDs for each word, encoding any cache misses. ``words`` must be distinct."""
        # Build the hash table from this batch's words and probe it with the cached words, which are far more numerous.
        match_indices = pc.index_in(self._known["word"], words)
        hit_indices = match_indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(match_indices.is_valid())
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        ids = pa.concat_arrays(
            [*cached_ids.chunks, self._learn(words.take(miss_indices))]
        )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _learn(self, words: pa.Array) -> pa.LargeListArray:
        """Encode new words and add them to the cache.

        Up to 64 words are concatenated into one input, as long as the pre-tokenizer still splits between them. The
        resulting IDs are mapped back to words by byte length.
        """
        data, word_offsets = _to_byte_buffer(words)
        is_boundary = ~_find_word_starts(data, word_offsets)[word_offsets]
        is_boundary[::64] = True
        flat_ids, _ = _encode(
            self._tokenizer,
            runs_to_binary_array(data, word_offsets[is_boundary]).view(pa.string()),
        )
        ids = pa.LargeListArray.from_arrays(
            np.searchsorted(offsets(self._token_bytes[flat_ids]), word_offsets),
            flat_ids,
        )
        self._known = pa.concat_tables(
            [self._known, pa.table([words, ids], schema=_WORD_CACHE_SCHEMA)]
        )
        self._n_ids += len(flat_ids)
        return ids

    def _forget(self) -> None:
        self._known, self._n_ids = _WORD_CACHE_SCHEMA.empty_table(), 0


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [np.empty(0, "<u4")], []
    for row_slice in compute_slice_ranges(texts, _SLICE_BYTES // 16):
        encodings = tokenizer.encode_batch_fast(
            texts[row_slice].to_pylist(), add_special_tokens=False
        )
        ids.append(
            np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
            )
        )
        lengths += map(len, encodings)
    return np.concatenate(ids), offsets(lengths)


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text_list = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary()))
    data = pc.binary_join(text_list, b"")[0].as_buffer()
    return np.frombuffer(data, np.uint8), offsets(pc.binary_length(texts).to_numpy())


def _find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed pre-tokenizer split points, with one entry per byte plus one for the end.

    The byte-level pre-tokenizer always splits before the last space or line feed preceding a word, and between a
    letter and a comma or period.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    whitespace_indices = np.flatnonzero((before == ord(" ")) | (before == ord("\n")))
    is_boundary[whitespace_indices] = _IS_WORD_START_BYTE[after[whitespace_indices]]
    is_boundary[1:-1] |= (
        ((after == ord(",")) | (after == ord(".")))
        & (before >= ord("a"))
        & (before <= ord("z"))
    )
    # The lookahead is invalid at the last byte of a text, because the next byte belongs to another text.
    is_boundary[text_offsets - 1] = False
    return is_boundary


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE whose special tokens all have the form ``<|name|>``."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(_is_plain_special_token(token) for token in definition["added_tokens"])
    )


def _is_plain_special_token(token: dict) -> bool:
    content = token["content"]
    is_single_word = (
        content.isascii()
        and content.startswith("<")
        and content.strip("<|>").isidentifier()
    )
    return is_single_word and not (token["lstrip"] or token["rstrip"])
