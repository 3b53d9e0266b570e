"""Vectorised splitting of text batches into words or pre-tokens, without a Python object per token."""

from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to 0.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in ascii_lowercase + digits else 0
    for byte in bytes(range(256)).lower()
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. The tokens of text i are `terms[codes[bounds[i]:bounds[i + 1]]]`."""

    terms: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token `values` for each text."""
        return np.bincount(self.rows, values, len(self.bounds) - 1)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    data, offsets = _get_bytes_and_offsets(texts)
    normalised = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    is_word_byte = normalised != 0
    is_token_start = is_word_byte.copy()
    is_token_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[offsets < len(data)]
    is_token_start[text_starts] = is_word_byte[text_starts]
    bounds = np.searchsorted(np.flatnonzero(is_token_start), offsets)
    return _dictionary_encode(
        normalised[is_word_byte], np.flatnonzero(is_token_start[is_word_byte]), bounds
    )


def split_before_spaces(texts: pa.Array, whitespace_chars: str) -> TokenizedTexts:
    """Split texts before spaces, but never directly after one of `whitespace_chars`. All bytes are preserved."""
    data, offsets = _get_bytes_and_offsets(texts)
    may_end_whitespace = np.zeros(256, bool)
    may_end_whitespace[[char.encode()[-1] for char in whitespace_chars]] = True
    is_token_start = data == ord(" ")
    is_token_start[1:] &= ~may_end_whitespace[data[:-1]]
    is_token_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_token_start)
    return _dictionary_encode(data, starts, np.searchsorted(starts, offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their start offsets, followed by the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _dictionary_encode(
    data: np.ndarray, starts: np.ndarray, bounds: np.ndarray
) -> TokenizedTexts:
    offsets = np.append(starts, len(data)).astype(np.int32)
    tokens = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)
