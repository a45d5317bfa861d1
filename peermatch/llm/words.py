"""Array-based tokenization of text batches, for locating and hashing token spans without a per-token loop."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peermatch.llm.arrays import lengths_to_offsets, unflatten_bytes, flatten_bytes

# The whitespace characters used by `str.split`. The highest code point is U+3000 (ideographic space).
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3000 + 1))))


class TokenizedTexts:
    """Tokens indexed consecutively across a batch of texts, split on whitespace and after any character in `delimiters`.

    `values` holds the tokens, `starts` and `stops` their byte offsets in the UTF-8 `data`, and `bounds` the
    n + 1 text boundaries as token indices. Spans are half-open ranges of token indices.
    """

    def __init__(self, texts: pa.Array, delimiters: str = "") -> None:
        self.data, self._text_bounds = flatten_bytes(texts)
        is_token_byte = ~self.bytes_of(WHITE_SPACE)
        is_continuation_byte = self.data & 0xC0 == 0x80
        continues_token = np.zeros(len(self.data) + 1, bool)
        continues_token[1:-1] = is_token_byte[:-1] & is_token_byte[1:]
        if delimiters:
            continues_token[1:-1] &= (
                ~self.bytes_of(delimiters)[:-1] | is_continuation_byte[1:]
            )
        continues_token[self._text_bounds] = False
        self.starts = np.flatnonzero(is_token_byte & ~continues_token[:-1])
        self.stops = np.flatnonzero(is_token_byte & ~continues_token[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self._text_bounds)
        tokens_and_gaps = unflatten_bytes(
            self.data,
            np.append(np.column_stack([self.starts, self.stops]), len(self.data)),
        )
        self.values = tokens_and_gaps.take(np.arange(0, len(tokens_and_gaps), 2))
        self._further_bytes = np.flatnonzero(is_continuation_byte)

    def __len__(self) -> int:
        return len(self.starts)

    def bytes_of(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes in `data` that belong to any of the given characters."""
        encoded_chars = [character.encode() for character in characters]
        size_by_lead_byte = bytearray(256)
        for encoded in encoded_chars:
            size_by_lead_byte[encoded[0]] = len(encoded)
        sizes = np.frombuffer(
            self.data.tobytes().translate(size_by_lead_byte), np.uint8
        )
        mask = sizes == 1
        lead_offsets = np.flatnonzero(sizes > 1)
        for encoded in (encoded for encoded in encoded_chars if len(encoded) > 1):
            offsets = lead_offsets
            for i, byte in enumerate(encoded):
                offsets = offsets[self.data[offsets + i] == byte]
            mask[offsets[:, None] + np.arange(len(encoded))] = True
        return mask

    def rows(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.searchsorted(self.bounds, token_indices, "right") - 1

    def joined(self, span_starts: np.ndarray, span_ends: np.ndarray) -> Iterator[bytes]:
        """Return each span's tokens joined by single spaces. Spans overlap, so they are copied lazily."""
        joined_tokens = pc.binary_join(
            pa.ListArray.from_arrays([0, len(self)], self.values), b" "
        )[0].as_py()
        offsets = lengths_to_offsets(self.stops - self.starts + 1)
        return map(
            joined_tokens.__getitem__,
            map(
                slice, offsets[span_starts].tolist(), (offsets[span_ends] - 1).tolist()
            ),
        )

    def ranges(
        self, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's start and end code point offsets in its text, including trailing whitespace."""
        rows = self.rows(span_starts)
        text_starts = self._code_points(self._text_bounds)[rows]
        stops = np.minimum(
            np.append(self.starts, len(self.data))[span_ends],
            self._text_bounds[rows + 1],
        )
        return (
            self._code_points(self.starts[span_starts]) - text_starts,
            self._code_points(stops) - text_starts,
        )

    def _code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._further_bytes, byte_offsets)


def hash_words(words: pa.Array, hash_fn: Callable[[bytes], int]) -> np.ndarray:
    """Return the hash of every word, hashing each distinct word only once."""
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(hash_fn, distinct_words), np.uint64, len(distinct_words))[
        encoded.indices.to_numpy()
    ]
