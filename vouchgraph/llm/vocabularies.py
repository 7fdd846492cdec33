"""Tokenizer file loading and batch text encoding with a ``tokenizers`` vocabulary."""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from vouchgraph.llm.batches import (
    split_bytes,
    dictionary_encode_chunks,
    flatten_strings,
    lengths_to_offsets,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Limits on the per-worker token id cache: number of text chunks, and chunk length in bytes.
_MAX_CACHE_ENTRIES = 690_000
_MAX_CACHED_CHUNK_LENGTH = 32

_CHUNKS_PER_STRING = 256


def read_vocabulary(name: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from ``directory`` or ``$TOKENIZER_DIR``. Executors don't need it."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_bytes()


class BatchEncoder:
    """Produces the same ids as tokenizing whole texts, treating special tokens as plain text.

    A byte-level tokenizer pre-tokenizes a text into words and encodes each independently. Splitting
    texts at guaranteed word boundaries leaves the output unchanged, and lets a word be encoded once
    per worker rather than once per occurrence. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_between = _build_safe_split_table(self._tokenizer).ravel()
        self._remembered: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. ``texts`` must not contain nulls."""
        if not self._splits_between.any():
            return self._encode_plainly(texts)
        data, offsets = flatten_strings(texts)
        boundaries, chunks = dictionary_encode_chunks(
            data, offsets, self._splits(data[:-1], data[1:])
        )
        ids, chunk_offsets = flatten_strings(
            self._packed_ids(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(np.int32),
            chunk_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _splits(self, left_bytes: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
        return self._splits_between.take(
            left_bytes.astype(np.uint16) << 8 | right_bytes
        )

    def _packed_ids(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids packed as bytes, using the cache where possible."""
        chunks = distinct_chunks.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(
            list(map(self._remembered.get, chunks.tolist())), pa.large_binary()
        )
        is_cache_miss = cached_ids.is_null()
        uncached_chunks = distinct_chunks.filter(is_cache_miss)
        new_ids = self._encode_end_to_end(uncached_chunks)

        # Frequent words are cached early, so nothing is evicted once the cache is full.
        if len(self._remembered) + len(uncached_chunks) <= _MAX_CACHE_ENTRIES:
            is_cacheable = (
                pc.binary_length(uncached_chunks).to_numpy() <= _MAX_CACHED_CHUNK_LENGTH
            )
            keys = chunks[is_cache_miss.to_numpy(zero_copy_only=False)][is_cacheable]
            self._remembered.update(
                zip(keys, new_ids.to_numpy(zero_copy_only=False)[is_cacheable])
            )
        return pc.replace_with_mask(cached_ids, is_cache_miss, new_ids)

    def _encode_end_to_end(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks, concatenating adjacent ones that the tokenizer is sure to split again."""
        data, offsets = flatten_strings(chunks)
        keep_boundary = np.ones(len(offsets), bool)
        keep_boundary[1:-1] = ~self._splits(
            data[offsets[1:-1] - 1], data[offsets[1:-1]]
        )
        keep_boundary[::_CHUNKS_PER_STRING] = True
        ids, _ = self._encode_plainly(split_bytes(data, offsets[keep_boundary]))
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes.take(ids)), offsets
        )
        return split_bytes(ids.view(np.uint8), 4 * id_offsets)

    def _encode_plainly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return ids, lengths_to_offsets(list(map(len, encodings)))


@lru_cache(maxsize=1)
def shared_encoder(definition: bytes) -> BatchEncoder:
    """Return the worker's cached encoder, single-threaded by default as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BatchEncoder(definition)


def _build_safe_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of the byte pairs that the tokenizer splits regardless of context."""
    splits = np.zeros((256, 256), bool)
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and _is_byte_level(tokenizer)
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    ):
        visible = range(ord("!"), ord("~") + 1)
        alphanumeric = [byte for byte in visible if chr(byte).isalnum()]
        punctuation = [byte for byte in visible if not chr(byte).isalnum()]
        splits[np.ix_(visible, list(b" \t\n\v\f\r"))] = True
        splits[np.ix_(alphanumeric, punctuation)] = True
        splits[np.ix_(_non_whitespace_final_bytes(), list(b" \n"))] = True
    return splits


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether every byte has a token and each token character represents one byte."""
    model = tokenizer.model
    alphabet = pre_tokenizers.ByteLevel.alphabet()
    return (
        isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, alphabet)
    )


def _non_whitespace_final_bytes() -> list[int]:
    """Return the UTF-8 continuation bytes that never end a whitespace character."""
    spaces = (chr(code) for code in range(0x80, 0x10000) if chr(code).isspace())
    return sorted(set(range(0x80, 0xC0)) - {space.encode()[-1] for space in spaces})
