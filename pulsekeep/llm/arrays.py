"""Vectorized NumPy and Arrow helpers for processing blocks of texts without per-word loops."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

WHITESPACE = b" \t\n\v\f\r"
_LOWERCASE_TABLE = bytes(range(256)).lower()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within the group, given the group sizes."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes 64-bit values uniformly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def is_in(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Test membership with a hash lookup, avoiding the sort used by `np.isin`."""
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct row of a matrix, in order of first appearance."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffer = pa.py_buffer(np.ascontiguousarray(matrix).reshape(-1))
    rows = pa.Array.from_buffers(row_type, len(matrix), [None, buffer])
    return rows.dictionary_encode().indices.to_numpy()


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: bytes | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` into strings of the given sizes."""
    buffers = [None, pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Copy short, possibly overlapping substrings of `data` into an Arrow binary array."""
    width = int(sizes.max(initial=1))
    windows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return binary_array(windows[np.arange(width) < sizes[:, None]], sizes)


def list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a block of texts, in order.

    `counts` holds the word count of each text. For each word, `owner` is the text index, and
    `starts` and `ends` are byte offsets within the block.
    """

    values: pa.Array
    counts: np.ndarray
    owner: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def per_text(self, weights: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean weights for each text."""
        return np.bincount(self.owner, weights, len(self.counts)).astype(np.int64)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> TokenizedTexts:
    """Tokenize texts into maximal runs of non-separator bytes; `lower` lowercases ASCII only."""
    data, offsets = byte_view(texts)
    raw = data.tobytes()
    is_word_byte = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    values = binary_array(
        raw.translate(_LOWERCASE_TABLE if lower else None, separators), ends - starts
    )
    counts = np.diff(np.searchsorted(starts, offsets))
    return TokenizedTexts(
        values, counts, np.repeat(np.arange(len(texts)), counts), starts, ends
    )


def stable_hashes(strings: pa.Array) -> np.ndarray:
    """Return 64-bit hashes of byte strings that are deterministic across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)
