"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tripmesh.llm import arrays
from tripmesh.llm.documents import text_or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_BLOCK_BYTES = 1 << 25
_WORDS_PER_TEXT = 64
_TEXTS_PER_CALL = 256
_CHUNKS_PER_BATCH = 1024

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> Path:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def tokenise(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    max_length: int = 1024,
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, zero-based ``piece``, ``start`` in the document, ``length`` and ``ids``.

    A document is encoded as its token ids followed by ``end_id``; ``ids`` stores them as little-endian 32-bit integers.
    Only documents longer than ``max_length`` are split, and only their first chunk may be shorter than that. The
    tokenizer file is read on the driver and sent to the executors.

    Null or empty text encodes to just ``end_id``. Each row is a separate document, so null and duplicate ids are
    passed through. Other columns are ignored. Empty input returns no rows.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(Tokenizer.from_str(tokenizer_json))
        for table in arrays.rebatch_by_size(batches, _BLOCK_BYTES):
            token_ids, offsets = encoder.encode(table["text"])
            ids_with_eos = np.insert(token_ids, offsets[1:], end_id)
            yield from _split_into_chunks(
                table["doc_id"], ids_with_eos, np.diff(offsets) + 1, max_length
            ).to_batches(_CHUNKS_PER_BATCH)

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(text_or_empty()).cast("binary").alias("text"),
    )
    return texts.mapInArrow(tokenize_partition, _CHUNK_SCHEMA)


class WordEncoder:
    """Tokenizer wrapper that produces the same ids while encoding each distinct word only once per batch.

    A byte-level tokenizer never merges across a space that follows non-whitespace, so texts can be split there.
    Other tokenizer types receive the full texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return their concatenated token ids and per-text offsets."""
        data, text_offsets = arrays.unpack(texts, np.uint8)
        if not _splits_at_spaces(self._tokenizer):
            return self._encode_stretches(data, text_offsets)
        is_boundary = _is_safe_cut(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.pack(data, word_offsets).dictionary_encode()
        token_ids = self._encode_words(words.dictionary).take(words.indices)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ].astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated groups, then use token byte lengths to recover each word's ids."""
        data, offsets = arrays.unpack(words, np.uint8)
        is_segment_boundary = ~_is_safe_cut(data)[offsets]
        is_segment_boundary[::_WORDS_PER_TEXT] = True
        token_ids, _ = self._encode_stretches(data, offsets[is_segment_boundary])
        return pa.ListArray.from_arrays(
            np.searchsorted(arrays.offsets(self._token_bytes[token_ids]), offsets),
            token_ids,
        )

    def _encode_stretches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts, token_ids = arrays.pack(data, offsets).cast(pa.string()), []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            token_ids += [
                np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings
            ]
        return np.concatenate(
            [np.empty(0, TOKEN_ID_DTYPE), *token_ids]
        ), arrays.offsets([len(ids) for ids in token_ids])


def _is_safe_cut(data: np.ndarray) -> np.ndarray:
    """Return a mask over all positions, including the end, of spaces guaranteed not to follow whitespace."""
    space_positions = np.flatnonzero(data[1:] == ord(" ")) + 1
    prev_byte = data[space_positions - 1]
    second_prev_byte = data[space_positions - 2]
    is_safe = np.zeros(len(data) + 1, dtype=bool)
    is_safe[space_positions] = np.where(
        prev_byte < 0x80,
        prev_byte > ord(" "),
        ~np.isin(second_prev_byte, _WIDE_SPACE_BYTES),
    )
    return is_safe


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens_safe = all(
        re.fullmatch("[!-~]+", token.content) and not (token.lstrip or token.rstrip)
        for token in added_tokens
    )
    return is_byte_level and added_tokens_safe and tokenizer.normalizer is None


def _split_into_chunks(
    doc_ids: pa.ChunkedArray,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    max_length: int,
) -> pa.Table:
    chunk_counts = -(-doc_lengths // max_length)
    doc_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_index = arrays.concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    end = (
        doc_lengths[doc_index]
        - (chunk_counts[doc_index] - 1 - chunk_index) * max_length
    )
    length = np.minimum(end, max_length)
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": arrays.pack(token_ids, arrays.offsets(length)),
        }
    )
