"""Tokenize a task's texts without allocating a Python object per token."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from spokeflow.llm.arrays import counts_to_offsets, concat_ranges

_SPACE = ord(" ")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IS_SYMBOL = np.isin(np.arange(256), list(string.punctuation.encode()))

# Byte translation tables that map token delimiters to spaces.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
WHITESPACE_LOWERCASE_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_LOWERCASE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class TokenizedTexts:
    """Tokens from a batch of UTF-8 texts, indexed consecutively across the batch.

    ``data`` stores each token followed by one space, with token ``i`` at byte offset ``starts[i]``.
    Text ``t`` has ``counts[t]`` tokens, starting at token index ``bounds[t]``. If ``split_symbols``
    is set, each run of punctuation is a separate token.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        translation_table: bytes = WHITESPACE_TABLE,
        split_symbols: bool = False,
    ):
        raw_bytes = np.frombuffer(
            b" ".join([*texts, b""]).translate(translation_table), np.uint8
        )
        text_offsets = counts_to_offsets([len(text) + 1 for text in texts])
        if split_symbols:
            split_offsets = np.flatnonzero(np.diff(_IS_SYMBOL[raw_bytes])) + 1
            raw_bytes = np.insert(raw_bytes, split_offsets, _SPACE)
            text_offsets = text_offsets + np.searchsorted(split_offsets, text_offsets)
        in_token = raw_bytes != _SPACE
        is_token_end = np.zeros_like(in_token)
        is_token_end[1:] = in_token[:-1] > in_token[1:]
        normalized = raw_bytes[in_token | is_token_end]
        self.data = normalized.tobytes()
        self.starts = np.concatenate([[0], np.flatnonzero(normalized == _SPACE) + 1])
        self.bounds = np.searchsorted(np.flatnonzero(is_token_end), text_offsets)
        self.counts = np.diff(self.bounds)

    def joined(self, start_indices: np.ndarray, end_indices: np.ndarray) -> list[bytes]:
        """Return the space-joined tokens of each range. Ranges are end-exclusive and must be non-empty."""
        data = self.data
        return [
            data[start:end]
            for start, end in zip(
                self.starts[start_indices].tolist(),
                (self.starts[end_indices] - 1).tolist(),
            )
        ]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` tokens within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def to_arrow(self) -> pa.Array:
        """Return a zero-copy Arrow array of the tokens, including their trailing spaces."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts) - 1, buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        encoded = self.to_arrow().dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[encoded.indices.to_numpy()]


def ngram_hashes(token_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of every window of ``ngram_size`` consecutive tokens."""
    hashes = np.zeros(max(len(token_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes += token_hashes[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes
