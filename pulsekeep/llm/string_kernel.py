"""The gap-weighted subsequence kernel (Lodhi et al., JMLR 2002) on short byte strings.

Every three-byte subsequence of a word, including its start and end markers, is a feature. A
feature's weight decays with each skipped byte, so a word with an inserted character retains all
features of the original at a lower weight. Feature vectors are L2-normalized.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

from pulsekeep.llm.arrays import byte_view, expand_group_indices, substrings

GAP_DECAY = 0.6
MAX_CHUNK_BYTES = 20

# These two bytes never occur in UTF-8.
_WORD_START, _WORD_END = 0xFE, 0xFF
_CELLS_PER_BATCH = 250_000


def split_into_chunks(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split words into half-overlapping chunks short enough for the kernel.

    Returns the chunks and the chunk count per word. Chunks are aligned to character boundaries.
    A short or empty word produces a single chunk.
    """
    data, offsets = byte_view(words)
    stride = MAX_CHUNK_BYTES // 2
    sizes = np.minimum(np.diff(offsets), MAX_CHUNK_BYTES)
    excess = np.diff(offsets) - sizes
    counts = 1 - (-excess // stride)
    word_idx, chunk_idx = expand_group_indices(counts)
    starts = offsets[word_idx] + np.minimum(chunk_idx * stride, excess[word_idx])
    boundaries = np.stack([starts, starts + sizes[word_idx]])
    is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
    while (misaligned := is_continuation_byte[boundaries]).any():
        boundaries -= misaligned
    return substrings(data, boundaries[0], boundaries[1] - boundaries[0]), counts


class KernelExpansion:
    """Weighted sums of the kernel between a word and fixed landmarks.

    `coefficients` has one row per landmark and one column per sum. Landmark features are
    pre-aggregated, so the cost per word is independent of the number of landmarks.
    """

    def __init__(self, landmarks: pa.Array, coefficients: np.ndarray) -> None:
        alphabet = np.union1d(byte_view(landmarks)[0], [_WORD_START, _WORD_END])
        self._base = len(alphabet) + 1
        self._symbols = np.zeros(256, np.intp)
        self._symbols[alphabet] = np.arange(1, self._base)
        features = list(self._features(landmarks))
        landmark_codes = np.unique(
            np.concatenate([codes.ravel() for _, codes, _, _ in features])
        )
        self._slots = np.zeros(self._base**3, np.int32)
        self._slots[landmark_codes] = np.arange(1, len(landmark_codes) + 1)
        self._weights = np.zeros(
            (len(landmark_codes) + 1, coefficients.shape[1]), np.float32
        )
        for rows, codes, decay, norms in features:
            terms = decay[:, None, None] * (coefficients[rows] / norms[:, None])
            np.add.at(self._weights, self._slots[codes], terms.astype(np.float32))

    def __call__(self, words: pa.Array) -> np.ndarray:
        """Return one row of weighted sums per word, with zeros for an empty word."""
        sums = np.zeros((len(words), self._weights.shape[1]))
        for rows, codes, decay, norms in self._features(words):
            weights = self._weights.take(self._slots.take(codes), axis=0)
            sums[rows] = np.tensordot(decay, weights, 1) / norms[:, None]
        return sums

    def _features(self, words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (rows, feature codes, decay weights, norms) per batch of equal-length words."""
        data, offsets = byte_view(words)
        sizes = np.diff(offsets)
        for size in np.unique(sizes[sizes > 0]):
            first, second, third = np.array(list(combinations(range(size + 2), 3))).T
            decay = GAP_DECAY ** (third - first - 2)
            group = np.flatnonzero(sizes == size)
            for rows in np.array_split(
                group, 1 + len(group) * len(decay) // _CELLS_PER_BATCH
            ):
                padded = np.empty((size + 2, len(rows)), np.uint8)
                padded[0], padded[-1] = _WORD_START, _WORD_END
                padded[1:-1] = data[offsets[rows] + np.arange(size)[:, None]]
                symbols = self._symbols[padded]
                codes = (symbols * self._base**2)[first]
                codes += (symbols * self._base)[second]
                codes += symbols[third]
                yield rows, codes, decay, np.sqrt(_self_kernel(padded))


def kernel_matrix(
    words: pa.Array, landmarks: pa.Array, landmarks_at_once: int = 32
) -> np.ndarray:
    """Compute the kernel between each word and each landmark. Landmarks must not be empty."""
    batches = (
        landmarks[offset : offset + landmarks_at_once]
        for offset in range(0, len(landmarks), landmarks_at_once)
    )
    return np.hstack(
        [KernelExpansion(batch, np.eye(len(batch)))(words) for batch in batches]
    )


def _self_kernel(padded: np.ndarray) -> np.ndarray:
    """Compute the unnormalized kernel of each column with itself.

    Sums, over all pairs of matching middle bytes, the product of the prefix and suffix scores.
    """
    distance = np.subtract.outer(np.arange(len(padded)), np.arange(len(padded)))
    decay = np.tril(GAP_DECAY ** (distance - 1.0), -1)
    matches = (padded[:, None] == padded[None, :]).astype(float)
    prefix_scores = decay @ np.tensordot(decay, matches, 1)
    suffix_scores = decay.T @ np.tensordot(decay.T, matches, 1)
    return np.einsum("ijn,ijn,ijn->n", prefix_scores, matches, suffix_scores)
