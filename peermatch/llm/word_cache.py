"""Tokenization cache that encodes each distinct word once.

Byte-level BPE pre-tokenizes text with a regex and never merges across matches, so text can be split at
any guaranteed match boundary and the pieces encoded independently. Boundaries are computed from the raw
bytes of a whole batch, then each distinct piece is looked up or encoded and the token ids are gathered.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peermatch.llm.arrays import unflatten_bytes, flatten_bytes

# Byte-level BPE pre-tokenization pattern: contractions, and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Token ids are packed as little-endian unsigned 32-bit integers.
PACKED_ID = np.dtype("<u4")
# Per-worker size limit for cached words and token ids, enough for about two million words.
CACHE_BYTES = 64 * 1024 * 1024
# Target batch size, large enough to amortize the full cache scan that each batch requires.
BATCH_BYTES = 4 * 1024 * 1024

_BYTES = np.arange(256)
_ASCII_LETTER = ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z"))
_ASCII_OTHER = (_BYTES < 0x80) & ~_ASCII_LETTER
# In UTF-8, non-ASCII whitespace starts with one of these four bytes.
_NON_SPACE_LEAD_BYTE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def resolve_tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Caching encoder for tokenizers that use `SPLIT_PATTERN`. `encode_words` maps UTF-8 words to packed token ids.

    When broadcast, the cache persists for the lifetime of the worker and is reused across tasks.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], list[bytes]]) -> None:
        self._encode_words = encode_words
        self._words: list[pa.Array] = []
        self._ids: list[pa.Array] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text. Null texts have no tokens."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & _NON_SPACE_LEAD_BYTE[data[1:]]
        is_boundary[1:-1] |= _ASCII_LETTER[data[:-1]] & _ASCII_OTHER[data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._packed(words.dictionary).take(words.indices)
        )
        return (
            ids.view(PACKED_ID),
            np.diff(id_offsets[np.searchsorted(word_offsets, text_offsets)])
            // PACKED_ID.itemsize,
        )

    def _packed(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for the distinct `words`. If the cache exceeds its limit, evict all other entries."""
        matches = pc.index_in(
            pa.chunked_array(self._words, pa.binary()), words
        ).combine_chunks()
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(words)) == 0
        )
        cached_ids = (
            pa.chunked_array(self._ids, pa.binary()).filter(matches.is_valid()).chunks
        )
        new_words = words.take(miss_indices)
        new_ids = pa.array(self._encode_words(new_words.to_pylist()), pa.binary())
        ids = pa.concat_arrays([*cached_ids, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )
        if len(miss_indices):
            self._words.append(new_words)
            self._ids.append(new_ids)
        if sum(chunk.nbytes for chunk in self._words + self._ids) > CACHE_BYTES:
            self._words, self._ids = [words], [ids]
        return ids
