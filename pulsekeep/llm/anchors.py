"""Minimizers (Roberts et al., 2004): shuffle keys that co-locate identical byte windows.

A window's *anchor* (minimizer) is the minimum hash of its substrings of a fixed, shorter length.
It depends only on the window's bytes. Adjacent windows usually share an anchor, so they can be
shuffled as a single run.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from pulsekeep.llm.arrays import (
    byte_view,
    expand_group_indices,
    run_start_mask,
    splitmix64_mix,
)
from pulsekeep.llm.suffix_array import pack_uint64_words

MIN_WINDOW_BYTES = 8

# Longer anchors produce fewer chance matches; shorter anchors produce longer runs.
_ANCHOR_LENGTH_RATIO = 0.6
_SLICE_BYTES = 32 * 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows that share an `anchor`.

    For each run, `owner` is the text index, `start` is the byte offset within the block, and
    `windows` is the number of windows.
    """

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> Self:
        arrays = (self.owner, self.start, self.windows, self.anchor)
        return type(self)(*(array[index] for array in arrays))

    def split(self, max_windows: np.ndarray) -> Self:
        """Split each run into chunks no longer than its entry in `max_windows`."""
        run_idx, chunk_idx = expand_group_indices(-(-self.windows // max_windows))
        offset = chunk_idx * max_windows[run_idx]
        windows = np.minimum(self.windows[run_idx] - offset, max_windows[run_idx])
        return type(self)(
            self.owner[run_idx],
            self.start[run_idx] + offset,
            windows,
            self.anchor[run_idx],
        )


def find_anchor_runs(texts: pa.Array, width: int) -> AnchorRuns:
    """Group all `width`-byte windows into anchor runs, excluding those that span multiple texts."""
    data, offsets = byte_view(texts)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for slice_start in range(0, len(data) - width + 1, _SLICE_BYTES):
        min_hashes = _sliding_min_hashes(
            data[slice_start : slice_start + _SLICE_BYTES + width - 1], width
        )
        is_run_start = run_start_mask(min_hashes)
        is_run_start[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [slice_start, slice_start + len(min_hashes)]
                    )
                )
            ]
            - slice_start
        ] = True
        starts.append(slice_start + np.flatnonzero(is_run_start))
        anchors.append(min_hashes[is_run_start])
    start = np.concatenate(starts)
    text_idx = np.searchsorted(offsets, start, "right") - 1
    stop = np.minimum(
        np.append(start, len(data))[1:], offsets[text_idx + 1] - width + 1
    )
    return AnchorRuns(
        text_idx, start, stop - start, splitmix64_mix(np.concatenate(anchors))
    )[stop > start]


def hash_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the full `width`-byte window at each offset in `starts`."""
    words = np.ndarray(max(len(data) - 7, 0), ">u8", data, strides=(1,))
    hashes = np.zeros(len(starts), np.uint64)
    for offset in _word_offsets(width):
        hashes = splitmix64_mix(hashes ^ words[starts + offset])
    return hashes


def _word_offsets(length: int) -> list[int]:
    return [*range(0, length - 8, 8), length - 8]


def _sliding_min_hashes(data: np.ndarray, width: int) -> np.ndarray:
    anchor_length = max(MIN_WINDOW_BYTES, round(_ANCHOR_LENGTH_RATIO * width))
    words = pack_uint64_words(data, 0)
    hashes = np.zeros(len(data) - anchor_length + 1, np.uint64)
    for offset in _word_offsets(anchor_length):
        hashes ^= words[offset : offset + len(hashes)]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _HASH_MULTIPLIER
    span, target_span = 1, width - anchor_length + 1
    while span < target_span:
        step = min(span, target_span - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes
