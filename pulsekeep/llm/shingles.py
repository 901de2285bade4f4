"""Word shingle sets for a block of texts, with MinHash and bitmap sketches and exact overlaps."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsekeep.llm.arrays import (
    sizes_to_offsets,
    expand_group_indices,
    list_array,
    factorize_rows,
    run_start_mask,
    splitmix64_mix,
    split_words,
    stable_hashes,
)

PARITY_WORDS = 16


class ShingleSets:
    """The distinct `width`-word shingles of each text; a shorter text forms a single shingle.

    Texts are split on ASCII whitespace, with A-Z lowercased. `owner` and `shingle` hold the text
    index and shingle id of every set member, ordered by text. Within a block, identical shingles
    have the same id.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        self._words = split_words(texts, lower=True)
        word_ids, self._distinct_words = self._words.encode()
        counts = self._words.counts
        text_idx, position = expand_group_indices(
            np.maximum(counts - width + 1, counts > 0)
        )
        start = sizes_to_offsets(counts)[text_idx] + position
        remaining = counts[text_idx] - position
        rows = np.column_stack(
            [
                np.where(remaining > k, word_ids.take(start + k, mode="clip"), -1)
                for k in range(width)
            ]
        )
        shingle_ids = factorize_rows(rows)
        self._rows = rows[run_start_mask(np.maximum.accumulate(shingle_ids))]
        members = np.sort(text_idx << 32 | shingle_ids)
        self.owner, self.shingle = np.divmod(members[run_start_mask(members)], 1 << 32)
        self.sizes = np.bincount(self.owner, minlength=len(texts))

    def digests(self) -> list[bytes]:
        """Return a digest of each text's words. Equal digests imply equal shingle sets."""
        words = list_array(self._words.values, self._words.counts)
        joined = pc.binary_join(words, pa.scalar(b" ", pa.large_binary()))
        return [hashlib.sha256(text).digest()[:16] for text in joined.to_pylist()]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each set member that is stable across blocks."""
        word_hashes = np.append(stable_hashes(self._distinct_words), np.uint64(0))
        hashes = np.zeros(len(self._rows), np.uint64)
        for column in self._rows.T:
            hashes = splitmix64_mix(hashes + word_hashes[column])
        return hashes[self.shingle]

    def half_keys(
        self, hashes: np.ndarray, num_bands: int, hashes_per_band: int
    ) -> np.ndarray:
        """Return one LSH half-key per text and band, combining that band's MinHash values."""
        non_empty = self.sizes > 0
        starts = sizes_to_offsets(self.sizes)[:-1][non_empty]
        seeds = np.arange(1, num_bands * hashes_per_band + 1, dtype=np.uint64)
        keys = np.zeros((len(self.sizes), num_bands), np.uint64)
        for i, multiplier in enumerate(splitmix64_mix(seeds) | np.uint64(1)):
            min_hashes = np.minimum.reduceat(hashes * multiplier, starts)
            band = i // hashes_per_band
            keys[non_empty, band] = splitmix64_mix(keys[non_empty, band] + min_hashes)
        return keys.view(np.int64)

    def parities(self, hashes: np.ndarray) -> np.ndarray:
        """Return a parity bitmap per text, where each shingle flips one bit (Sandes et al., 2020).

        The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric
        difference.
        """
        num_bits = 64 * PARITY_WORDS
        bit_idx = self.owner * num_bits + (hashes % np.uint64(num_bits)).astype(
            np.int64
        )
        flip_counts = np.zeros(len(self.sizes) * num_bits, np.uint8)
        np.add.at(flip_counts, bit_idx, np.uint8(1))
        return np.packbits(flip_counts & 1).view(np.int64).reshape(-1, PARITY_WORDS)


def overlaps(left: pa.Array, right: pa.Array, width: int) -> dict[str, np.ndarray]:
    """Return the exact `intersection` and `union` sizes of each text pair's shingle sets."""
    sets = ShingleSets(pa.concat_arrays([left, right]), width)
    members = np.sort(sets.owner % len(left) << 32 | sets.shingle)
    union = np.bincount(members[run_start_mask(members)] >> 32, minlength=len(left))
    return {
        "intersection": sets.sizes.reshape(2, -1).sum(axis=0) - union,
        "union": union,
    }
