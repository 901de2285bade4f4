"""Two-stage suffix sorting (Itoh and Tanaka, SPIRE 1999), run in memory within a single task.

Suffixes are ordered by their first `depth` bytes, treating the text as zero-padded. This is enough
to make equal substrings of that length adjacent, and long repeats cost no more than short ones.
"""

import numpy as np

from pulsekeep.llm.arrays import sizes_to_offsets, run_start_mask

_ALPHABET_SIZE = 256
_BYTE_WEIGHTS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def pack_uint64_words(text: np.ndarray, padding: int) -> np.ndarray:
    """Pack the eight bytes at each position, plus `padding` more, into a big-endian sort key."""
    padded = np.pad(text, (0, padding + 8))
    return np.ndarray(len(text) + padding, ">u8", padded, strides=(1,)).astype(
        np.uint64
    )


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by their first `depth` bytes."""
    if not len(text):
        return np.empty(0, np.int64)
    is_s_type = _s_type_mask(text)
    s_suffixes = _sort_by_prefix(
        pack_uint64_words(text, depth), np.flatnonzero(is_s_type), depth
    )
    return _induced_sort(text, is_s_type, s_suffixes)


def build_lcp_array(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in `order`, up to `depth`."""
    words = pack_uint64_words(text, depth)
    lcp = np.zeros(len(order), np.int64)
    tied = np.arange(1, len(order))
    for offset in range(0, depth, 8):
        diff_bits = words[order[tied] + offset] ^ words[order[tied - 1] + offset]
        lcp[tied] += 8 - np.searchsorted(_BYTE_WEIGHTS, diff_bits, "right")
        tied = tied[diff_bits == 0]
    min_suffix_length = len(text) - np.maximum(order, np.roll(order, 1))
    return np.minimum(lcp, np.minimum(min_suffix_length, depth))


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, which sort before the suffix at the next position.

    A suffix is S-type if its leading run of equal bytes is followed by a larger byte.
    """
    run_starts = np.flatnonzero(run_start_mask(text))
    next_is_larger = np.append(text[run_starts[1:]] > text[run_starts[:-1]], False)
    return np.repeat(next_is_larger, np.diff(run_starts, append=len(text)))


def _sort_by_prefix(words: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Stage one: sort several bytes at a time, refining only the groups that are still tied."""
    tied = np.arange(len(order))
    group_ids = np.zeros(len(order), np.uint64)
    offset = 0
    while len(tied) and offset < depth:
        step = (64 - max(int(group_ids[-1]).bit_length(), 1)) // 8
        suffixes = order[tied]
        keys = group_ids << np.uint64(8 * step) | words[suffixes + offset] >> np.uint64(
            64 - 8 * step
        )
        key_order = np.argsort(keys)
        order[tied] = suffixes[key_order]
        is_group_start = run_start_mask(keys[key_order])
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        group_ids = np.cumsum(is_group_start[still_tied], dtype=np.uint64)
        offset += step
    return order


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, s_suffixes: np.ndarray
) -> np.ndarray:
    """Stage two: induce the order of L-type suffixes with an ascending scan of first-byte buckets.

    The sorted `s_suffixes` fill the end of their buckets. An L-type suffix is larger than its
    successor, so the scan reaches the successor first and then inserts the suffix into the next
    free slot of its bucket.
    """
    order = np.empty(len(text), np.int64)
    bucket_sizes = np.bincount(text, minlength=_ALPHABET_SIZE)
    bucket_offsets = sizes_to_offsets(bucket_sizes)
    next_free = bucket_offsets[:-1].copy()

    def insert_suffixes(suffixes: np.ndarray, cursors: np.ndarray) -> None:
        suffixes = suffixes[np.argsort(text[suffixes], kind="stable")]
        counts = np.bincount(text[suffixes], minlength=_ALPHABET_SIZE)
        shifts = np.repeat(cursors - (np.cumsum(counts) - counts), counts)
        order[shifts + np.arange(len(suffixes))] = suffixes
        cursors += counts

    def induce_from_range(start: int, stop: int) -> int:
        predecessors = order[start:stop] - 1
        insert_suffixes(
            predecessors[(predecessors >= 0) & ~is_s_type[predecessors]], next_free
        )
        return stop

    insert_suffixes(
        s_suffixes,
        bucket_offsets[1:] - np.bincount(text[s_suffixes], minlength=_ALPHABET_SIZE),
    )
    insert_suffixes(np.array([len(text) - 1]), next_free)
    for byte in np.flatnonzero(bucket_sizes):
        scan_pos = bucket_offsets[byte]
        while scan_pos < next_free[byte]:
            scan_pos = induce_from_range(scan_pos, next_free[byte])
        induce_from_range(scan_pos, bucket_offsets[byte + 1])
    return order
